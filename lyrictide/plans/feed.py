"""Queries for each pipeline stage from the recorded feed to query vectors and corpus statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyrictide.functions import text
from lyrictide.functions.stemming import stem
from lyrictide.jobs.archive import store_corpus_statistics
from lyrictide.jobs.purge import purge_archive
from lyrictide.operators import archive, messages, suggestions
from lyrictide.operators.suggestions import GROUP_KEYS
from lyrictide.operators.terms import count_tokens
from lyrictide.operators.vectors import VECTOR_COLUMNS, with_weights
from lyrictide.operators.vocabulary import Vocabulary
from lyrictide.plans.common import build_vocabulary_from_tables
from lyrictide.runtime import new_work_folder
from lyrictide.sources.tables import Tables


def decode_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode each feed record into message text, or flag it as blank, malformed or missing text."""
    records = messages.with_batch_id(Tables(spark, sf_dir).read("feed_records"))
    return messages.decode(records).select("seq", "batch_id", "status", "text")


def route_themes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit each message once for the general theme and once per theme word it contains."""
    return messages.route_themes(_load_messages(spark, sf_dir)).select(
        "seq", "theme", "batch_id"
    )


def message_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean each message and split it into lowercase tokens."""
    return _load_messages(spark, sf_dir).select(
        "seq", text.tokenize_message("text").alias("tokens")
    )


def stem_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct token in the feed with its stem and occurrence count."""
    tokens = count_tokens(_load_messages(spark, sf_dir), []).filter(
        F.col("token").isNotNull()
    )
    return tokens.select(
        "token", stem("token").alias("stem"), F.col("tf").alias("occurrences")
    )


def theme_term_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return term weights per batch and theme, relative to the group's most frequent term."""
    counts, vocabulary = _compute_theme_counts(spark, sf_dir)
    weighted_terms = with_weights(counts, GROUP_KEYS).join(
        vocabulary.lookup("term_id", "term"), "term_id"
    )
    return weighted_terms.select(*GROUP_KEYS, "term", "tf", "max_tf", "weight")


def query_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one sparse vector per batch and theme, using the index's term IDs."""
    counts, vocabulary = _compute_theme_counts(spark, sf_dir)
    vectors = suggestions.build_query_vectors(counts, GROUP_KEYS, vocabulary)
    return vectors.select(
        *GROUP_KEYS, F.lit(vocabulary.width).alias("width"), *VECTOR_COLUMNS
    )


def top_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten terms by weight per batch and theme, including ties, with display words."""
    counts, vocabulary = _compute_theme_counts(spark, sf_dir)
    words = suggestions.find_top_words(counts, GROUP_KEYS, vocabulary)
    return words.select(*GROUP_KEYS, "term", "rank", "display", "weight")


def archive_blocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the range, messages and terms of each 10,000-line archive block."""
    tables = Tables(spark, sf_dir)
    return archive.block_report(
        tables.read("feed_records"), build_vocabulary_from_tables(tables)
    )


def corpus_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store and return each term's document frequency across complete archive blocks."""
    tables = Tables(spark, sf_dir)
    records = tables.read("feed_records")
    return store_corpus_statistics(
        records, build_vocabulary_from_tables(tables), new_work_folder(spark)
    )


def query_idf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each term's smoothed query-side IDF from the stored corpus statistics."""
    return archive.query_idf(corpus_statistics(spark, sf_dir))


def purge_deleted_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored archive after purging messages referenced by the feed's delete notices."""
    purged = purge_archive(
        Tables(spark, sf_dir).read("feed_records"), new_work_folder(spark)
    )
    return messages.with_batch_id(purged).select(
        "seq", "batch_id", "user_id", "payload"
    )


def _load_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return messages.extract_messages(Tables(spark, sf_dir).read("feed_records"))


def _compute_theme_counts(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, Vocabulary]:
    tables = Tables(spark, sf_dir)
    vocabulary = build_vocabulary_from_tables(tables)
    return (
        suggestions.count_theme_terms(tables.read("feed_records"), vocabulary),
        vocabulary,
    )
