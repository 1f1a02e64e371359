"""Reports on the feed's message volume and vocabulary coverage."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lyrictide.defaults import THEME_WORDS
from lyrictide.functions.clock import get_batch_id
from lyrictide.functions.stemming import stem
from lyrictide.functions.text import tokenize_message
from lyrictide.functions.themes import all_themes
from lyrictide.operators.messages import extract_messages, route_themes
from lyrictide.operators.ranking import most_frequent, top_k_with_ties
from lyrictide.operators.terms import (
    count_tokens,
    count_terms_per_message,
    with_term_ids,
)
from lyrictide.operators.vocabulary import Vocabulary
from lyrictide.runtime import broadcast_if_small, checkpointed


def compute_group_volume(
    messages: DataFrame, keys: Sequence[str], vocabulary: Vocabulary
) -> DataFrame:
    """Return message, author, token and term counts per group, and the top author's share."""
    tf = F.col("tf")
    is_marker = F.col("token").isNull()
    # Only marker rows, which count messages, are grouped by author; token rows are not.
    counts = count_tokens(
        messages, [*keys, F.when(is_marker, F.col("user_id")).alias("author")]
    )

    def sum_tf_if(condition):
        return F.sum(F.when(condition, tf).otherwise(0))

    top_author_count = F.max(F.when(F.col("author").isNotNull(), tf).otherwise(0))
    return (
        with_term_ids(counts, vocabulary, "left")
        .groupBy(*keys)
        .agg(
            sum_tf_if(is_marker).alias("n_messages"),
            F.count("author").alias("n_authors"),
            (top_author_count / sum_tf_if(is_marker)).alias("top_author_share"),
            sum_tf_if(~is_marker).alias("n_tokens"),
            sum_tf_if(F.col("term_id").isNotNull()).alias("n_hits"),
            F.count_distinct("term_id").alias("n_terms"),
        )
    )


def compare_batch_lengths(
    records: DataFrame,
    vocabulary: Vocabulary,
    lengths: Sequence[int] = (60, 120, 180, 240),
    theme_words: Sequence[str] = THEME_WORDS,
) -> DataFrame:
    """Return per-batch message and term statistics for each batch length and theme.

    The feed is counted once, in time slices sized to the GCD of ``lengths``, and then rolled up.
    """
    keys = ["batch_seconds", "theme"]
    slice_seconds = math.gcd(*lengths)
    exploded_lengths = F.explode(F.lit(list(lengths)))
    length = F.col("batch_seconds")
    messages = route_themes(
        extract_messages(records, batch_seconds=slice_seconds), theme_words
    )
    slice_counts = with_term_ids(
        count_tokens(messages, ["batch_id", "theme"]), vocabulary, "left"
    )
    batch_counts = (
        slice_counts.filter(F.col("token").isNull() | F.col("term_id").isNotNull())
        .withColumn("batch_seconds", exploded_lengths)
        .groupBy(*keys, F.floor(F.col("batch_id") * slice_seconds / length))
        .agg(
            F.sum(F.when(F.col("token").isNull(), F.col("tf"))).alias("n_messages"),
            F.count_distinct("term_id").alias("n_terms"),
        )
    )
    totals = batch_counts.groupBy(*keys).agg(
        F.count_if(F.col("n_terms") > 0).alias("n_fed"),
        F.max("n_messages").alias("max_messages"),
        F.sum("n_messages").alias("n_messages"),
        F.sum("n_terms").alias("n_terms"),
    )
    expected_batches = (
        records.agg(
            F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last")
        )
        .dropna()
        .withColumn("batch_seconds", exploded_lengths)
        .withColumn("theme", F.explode(F.lit(all_themes(theme_words))))
        .withColumn(
            "n_batches",
            get_batch_id("last", length) - get_batch_id("first", length) + 1,
        )
    )
    stats = expected_batches.join(totals, keys, "left").fillna(0)
    return stats.select(
        *keys,
        "n_batches",
        (F.col("n_batches") - F.col("n_fed")).alias("n_starved"),
        "max_messages",
        (F.col("n_messages") / F.col("n_batches")).alias("mean_messages"),
        (F.col("n_terms") / F.col("n_batches")).alias("mean_terms"),
    )


def find_recurring_terms(
    messages: DataFrame, vocabulary: Vocabulary, min_share: float = 0.5
) -> DataFrame:
    """Return the terms that occur in at least ``min_share`` of the non-empty batches."""
    markers = messages.select("batch_id").distinct()
    message_terms = count_terms_per_message(
        messages, ["batch_id", "user_id"], vocabulary
    )
    message_terms = message_terms.unionByName(markers, allowMissingColumns=True)
    batch_and_author_counts = message_terms.groupingSets(
        [["term_id", "batch_id"], ["term_id", "user_id"]],
        "term_id",
        "batch_id",
        "user_id",
    ).count()
    messages_per_batch = F.when(F.col("batch_id").isNotNull(), F.col("count"))
    term_stats = checkpointed(
        batch_and_author_counts.groupBy("term_id").agg(
            F.count("batch_id").alias("n_batches"),
            F.sum(messages_per_batch).alias("n_messages"),
            F.count("user_id").alias("n_authors"),
            F.min(messages_per_batch).alias("fewest"),
        )
    )
    # The marker (null term_id) occurs in every non-empty batch, so the maximum counts them all.
    n_active = term_stats.agg(F.max("n_batches")).scalar()
    min_messages = F.when(F.col("n_batches") == n_active, F.col("fewest")).otherwise(0)
    return vocabulary.named(
        term_stats.filter(F.col("n_batches") >= min_share * n_active)
    ).select(
        "term",
        "display",
        "n_batches",
        "n_messages",
        "n_authors",
        min_messages.alias("min_messages"),
    )


def find_unknown_stems(
    messages: DataFrame, known_terms: DataFrame, k: int = 100
) -> DataFrame:
    """Return the ``k`` most frequent stems missing from ``known_terms``, including ties.

    A second pass counts the messages containing these stems, so only distinct tokens are stemmed.
    """
    tokens = messages.select("seq", F.explode(tokenize_message("text")).alias("token"))
    token_counts = checkpointed(
        tokens.groupBy("token").count().withColumn("stem", stem("token"))
    )
    stem_counts = (
        token_counts.filter(F.col("stem") != "")
        .join(known_terms.select(F.col("term").alias("stem")), "stem", "left_anti")
        .groupBy("stem")
        .agg(
            most_frequent("token", "count").alias("example"),
            F.sum("count").alias("occurrences"),
        )
    )
    top_stems = checkpointed(top_k_with_ties(stem_counts, [], F.col("occurrences"), k))
    word_forms = checkpointed(
        token_counts.join(top_stems, "stem", "left_semi").select("token", "stem")
    )
    message_counts = (
        tokens.join(broadcast_if_small(word_forms), "token")
        .groupBy("stem")
        .agg(F.count_distinct("seq").alias("n_messages"))
    )
    return top_stems.join(message_counts, "stem")
