"""Compute the service's main output: the top words and tracks per batch and theme."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lyrictide.defaults import BATCH_SECONDS, THEME_WORDS, TOP_K
from lyrictide.operators.archive import query_factors
from lyrictide.operators.index import Index
from lyrictide.operators.messages import extract_messages, route_themes
from lyrictide.operators.ranking import top_k_with_ties
from lyrictide.operators.scoring import find_top_tracks
from lyrictide.operators.terms import count_terms, count_terms_per_message
from lyrictide.operators.vectors import explode_entries, pack_vectors, with_weights
from lyrictide.operators.vocabulary import Vocabulary
from lyrictide.runtime import checkpointed

GROUP_KEYS = ["batch_id", "theme"]


@dataclass(frozen=True)
class Settings:
    """Themes and batch interval for grouping the feed, and the word and track limit per group."""

    theme_words: Sequence[str] = THEME_WORDS
    batch_seconds: int = BATCH_SECONDS
    top_k: int = TOP_K


def count_theme_terms(
    records: DataFrame, vocabulary: Vocabulary, settings: Settings = Settings()
) -> DataFrame:
    """Return the ``tf`` of each ``term_id`` per batch and theme of a stored feed."""
    messages = extract_messages(records, batch_seconds=settings.batch_seconds)
    return count_terms(
        route_themes(messages, settings.theme_words), GROUP_KEYS, vocabulary
    )


def count_theme_term_authors(
    records: DataFrame, vocabulary: Vocabulary, settings: Settings = Settings()
) -> DataFrame:
    """Count terms like ``count_theme_terms``, but with ``tf`` as the number of distinct authors.

    This weights all accounts equally, however active. Messages with no author each count once.
    """
    messages = extract_messages(records, batch_seconds=settings.batch_seconds)
    theme_messages = route_themes(messages, settings.theme_words)
    message_terms = count_terms_per_message(
        theme_messages, [*GROUP_KEYS, "user_id"], vocabulary
    )
    n_authors = F.count_distinct("user_id") + F.count_if(F.col("user_id").isNull())
    return message_terms.groupBy(*GROUP_KEYS, "term_id").agg(n_authors.alias("tf"))


def build_query_vectors(
    counts: DataFrame,
    keys: Sequence[str],
    vocabulary: Vocabulary,
    statistics: DataFrame | None = None,
) -> DataFrame:
    """Pack counts into one vector per key, applying message-side IDF if ``statistics`` is given.

    This IDF is off by default because it favours rare foreign words, making suggestions unstable.
    """
    if statistics is None:
        return pack_vectors(counts, keys)
    return pack_vectors(
        counts.join(query_factors(statistics, vocabulary), "term_id"), keys, "idf"
    )


def find_top_words(
    counts: DataFrame, keys: Sequence[str], vocabulary: Vocabulary, k: int = TOP_K
) -> DataFrame:
    """Return each key's most frequent terms and ties, with ``rank``, ``weight`` and ``display``."""
    return vocabulary.named(
        with_weights(top_k_with_ties(counts, keys, F.col("tf"), k), keys)
    )


def compute_batch_results(
    counts: DataFrame, index: Index, k: int = TOP_K, statistics: DataFrame | None = None
) -> DataFrame:
    """Compute the top words and tracks per batch and theme from term counts, as one DataFrame.

    For rows of ``kind`` word, ``entry``, ``label`` and ``score`` hold the term, display word and
    weight. For track rows they hold the track id, title and cosine, and ``artist`` is also set.
    """

    def to_result_schema(
        df: DataFrame, kind: str, entry: str, label: str, score: str
    ) -> DataFrame:
        return df.select(
            *GROUP_KEYS,
            F.lit(kind).alias("kind"),
            F.col(entry).alias("entry"),
            "rank",
            F.col(label).alias("label"),
            "artist",
            F.col(score).alias("score"),
        )

    vectors = checkpointed(
        build_query_vectors(counts, GROUP_KEYS, index.vocabulary, statistics)
    )
    words = find_top_words(
        vectors.select(*GROUP_KEYS, explode_entries("tfs", "tf")),
        GROUP_KEYS,
        index.vocabulary,
        k,
    )
    words = words.withColumn("artist", F.lit(None).cast("string"))
    tracks = find_top_tracks(
        vectors, GROUP_KEYS, index.tracks, k, carry=["artist", "title"]
    )
    words = to_result_schema(words, "word", "term", "display", "weight")
    return checkpointed(
        words.union(to_result_schema(tracks, "track", "track_id", "title", "score"))
    )


def select_track_results(results: DataFrame) -> DataFrame:
    """Return the track rows from ``compute_batch_results`` with track-specific column names."""
    return results.filter(F.col("kind") == "track").select(
        *GROUP_KEYS,
        F.col("entry").alias("track_id"),
        "rank",
        "artist",
        F.col("label").alias("title"),
        "score",
    )
