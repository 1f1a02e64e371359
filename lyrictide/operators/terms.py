"""Term frequency aggregation over groups of messages.

Tokens are counted before they are stemmed. Each task computes partial counts, and the shuffle is
keyed by group and token, so a skewed group is distributed across the whole cluster. The stemmer
then runs once per token and group instead of once per occurrence.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lyrictide.functions.evaluation import evaluate_once
from lyrictide.functions.stemming import stem
from lyrictide.functions.text import tokenize_message
from lyrictide.operators import kernels
from lyrictide.operators.blocks import map_block_pairs
from lyrictide.operators.joins import repartition_by_load
from lyrictide.operators.vocabulary import Vocabulary
from lyrictide.runtime import checkpointed, is_broadcastable

# Typical token length including its separator, used to estimate the token count of a text.
BYTES_PER_TOKEN = 6


def explode_with_marker(values: Column) -> Column:
    """Explode an array and add one null marker row, even if the array itself is null.

    The marker represents the source record, so one aggregation can count both records and tokens.
    """
    marker = F.array(F.lit(None).cast("string"))
    return F.explode(F.coalesce(F.concat(values, marker), marker))


def stem_distinct_tokens(messages: DataFrame) -> DataFrame:
    """Return each distinct ``token`` in the messages with its stem as ``term``."""
    tokens = messages.select(
        F.explode(tokenize_message("text")).alias("token")
    ).distinct()
    return tokens.withColumn("term", evaluate_once(stem("token")))


def with_stems(df: DataFrame, messages: DataFrame) -> DataFrame:
    """Explode ``df`` to one row per ``token`` in its text, with the stem as ``term``.

    The most frequent tokens in ``messages`` are stemmed once into a lookup table small enough to
    broadcast. The rest are stemmed inline, so token occurrences are never shuffled or sorted.
    """
    token = F.explode(tokenize_message("text")).alias("token")
    counts = checkpointed(
        messages.select(token).groupBy("token").count().filter("count > 1")
    )
    frequency_level = F.floor(F.log2("count")).alias("level")
    n_tokens, cutoff_level = 0, 0
    for level, n_level_tokens in sorted(
        counts.groupBy(frequency_level).count().collect(), reverse=True
    ):
        n_tokens += n_level_tokens
        if not is_broadcastable(counts, n_tokens):
            cutoff_level = level
            break
    stem_lookup = counts.filter(frequency_level > cutoff_level).select(
        "token", evaluate_once(stem("token")).alias("known")
    )
    occurrences = df.select("*", token).join(
        F.broadcast(checkpointed(stem_lookup)), "token", "left"
    )
    return occurrences.withColumn(
        "term", evaluate_once(F.coalesce("known", stem("token")))
    ).drop("known")


def repartition_by_author(messages: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the texts and ``repartition_by_load`` on ``user_id`` to bound the load per task.

    An author rarely repeats a word within an input split, so map-side partial counts would be
    larger than the texts and exhaust task memory.
    """
    texts = checkpointed(messages.select("seq", "user_id", "batch_id", "text"))
    estimated_tokens = F.ceil(F.sum(F.octet_length("text")) / BYTES_PER_TOKEN).alias(
        "load"
    )
    author_loads = checkpointed(texts.groupBy("user_id").agg(estimated_tokens))
    return repartition_by_load(texts, author_loads, "user_id", spread_by="seq")


def count_terms_per_message(
    messages: DataFrame, keys: Sequence[str], vocabulary: Vocabulary
) -> DataFrame:
    """Return each message's ``keys`` with the ``tf`` of every ``term`` and ``term_id`` in it.

    Each distinct token is stemmed only once, and terms are counted map-side within each message.
    """
    tokens_by_term = vocabulary.numbered(stem_distinct_tokens(messages)).groupBy(
        "term", "term_id"
    )
    word_forms = checkpointed(
        tokens_by_term.agg(F.collect_list("token").alias("forms"))
    )
    columns = ["seq", *keys]
    tokenized = messages.select(*columns, tokenize_message("text").alias("tokens"))
    count_schema = StructType.fromDDL("term string, term_id int, tf bigint")
    schema = StructType(tokenized.select(*columns).schema.fields + count_schema.fields)
    return map_block_pairs(
        word_forms, tokenized, partial(kernels.count_forms, columns=columns), schema
    )


def count_tokens(messages: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Return the ``tf`` of each ``token`` per key. The null token holds the key's row count."""
    tokens = messages.withColumn("token", explode_with_marker(tokenize_message("text")))
    return tokens.groupBy(*keys, "token").agg(F.count("*").alias("tf"))


def with_term_ids(
    tokens: DataFrame, vocabulary: Vocabulary, how: str = "inner"
) -> DataFrame:
    """Add the ``term_id`` of each ``token``. A left join keeps out-of-vocabulary tokens."""
    return vocabulary.numbered(tokens.withColumn("term", stem("token")), how).drop(
        "term"
    )


def sum_by_term(
    token_counts: DataFrame, keys: Sequence[str], vocabulary: Vocabulary
) -> DataFrame:
    """Aggregate the output of ``count_tokens`` into the ``tf`` of each ``term_id`` per key."""
    # Each key now has only a few word forms per term, so shuffle once by key and let downstream steps reuse it.
    return (
        with_term_ids(token_counts, vocabulary)
        .repartition(*keys)
        .groupBy(*keys, "term_id")
        .agg(F.sum("tf").alias("tf"))
    )


def count_terms(
    messages: DataFrame, keys: Sequence[str], vocabulary: Vocabulary
) -> DataFrame:
    """Group messages by key and return the ``tf`` of each ``term_id`` per group."""
    return sum_by_term(count_tokens(messages, keys), keys, vocabulary)
