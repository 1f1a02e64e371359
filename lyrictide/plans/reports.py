"""Tuning reports on feed volume, vocabulary and track suggestions."""

from pyspark.sql import DataFrame, SparkSession

from lyrictide.operators import charts, feed_reports, sketches, word_trends
from lyrictide.operators.index import Index
from lyrictide.operators.messages import extract_messages, route_themes
from lyrictide.operators.scoring import find_top_tracks
from lyrictide.operators.suggestions import GROUP_KEYS, count_theme_terms
from lyrictide.operators.terms import count_terms
from lyrictide.operators.vocabulary import stop_stems
from lyrictide.plans.common import (
    build_index_from_tables,
    build_theme_vectors,
    build_vocabulary_from_tables,
)
from lyrictide.runtime import checkpointed
from lyrictide.sources.tables import Tables


def theme_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the feed volume per batch and theme, and how much of it comes from a single author."""
    tables = Tables(spark, sf_dir)
    return feed_reports.compute_group_volume(
        route_themes(_load_messages(tables)),
        GROUP_KEYS,
        build_vocabulary_from_tables(tables),
    )


def batch_length_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare message and term counts per theme for batch lengths of one to four minutes."""
    tables = Tables(spark, sf_dir)
    return feed_reports.compare_batch_lengths(
        tables.read("feed_records"), build_vocabulary_from_tables(tables)
    )


def theme_word_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return words that recur across enough batches to be candidates for new themes."""
    tables = Tables(spark, sf_dir)
    return feed_reports.find_recurring_terms(
        _load_messages(tables), build_vocabulary_from_tables(tables)
    )


def missing_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the feed's 100 most frequent out-of-vocabulary stems, excluding stop words."""
    tables = Tables(spark, sf_dir)
    terms = build_vocabulary_from_tables(tables).terms.select("term")
    known_terms = terms.union(stop_stems(tables.read("stopword_lines")))
    unknown_stems = feed_reports.find_unknown_stems(_load_messages(tables), known_terms)
    return unknown_stems.select("stem", "rank", "example", "occurrences", "n_messages")


def rising_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten words whose share of a theme grew most since the previous batch."""
    tables = Tables(spark, sf_dir)
    vocabulary = build_vocabulary_from_tables(tables)
    rising_terms = word_trends.find_rising_terms(
        count_theme_terms(tables.read("feed_records"), vocabulary)
    )
    return vocabulary.named(rising_terms).select(
        *GROUP_KEYS, "term", "rank", "display", "share", "previous_share"
    )


def theme_distinctive_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each theme's ten most distinctive words relative to the general feed."""
    tables = Tables(spark, sf_dir)
    vocabulary = build_vocabulary_from_tables(tables)
    term_counts = count_terms(
        route_themes(_load_messages(tables)), ["theme"], vocabulary
    )
    return vocabulary.named(word_trends.find_distinctive_terms(term_counts)).select(
        "theme", "term", "rank", "display", "tf", "lift", "score"
    )


def suggestion_turnover(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tracks that enter and leave each theme's suggestions between refreshes."""
    tables = Tables(spark, sf_dir)
    return charts.compute_turnover(
        _compute_suggestions(tables, build_index_from_tables(tables))
    )


def track_chart_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each consecutive run of a track in a theme's suggestions."""
    tables = Tables(spark, sf_dir)
    return charts.find_chart_runs(
        _compute_suggestions(tables, build_index_from_tables(tables))
    )


def artist_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank artists by suggestion count per theme, alongside their share of the index."""
    tables = Tables(spark, sf_dir)
    index = build_index_from_tables(tables)
    return charts.compute_artist_exposure(
        checkpointed(_compute_suggestions(tables, index, "artist")), index.tracks
    )


def approx_top_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each theme's top stems, including out-of-vocabulary ones, with a bounded sketch."""
    tables = Tables(spark, sf_dir)
    stopword_stems = checkpointed(stop_stems(tables.read("stopword_lines")))
    return sketches.estimate_frequent_stems(_load_messages(tables), stopword_stems)


def approx_theme_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each theme's distinct author count, per batch and cumulatively."""
    return sketches.estimate_theme_reach(
        route_themes(_load_messages(Tables(spark, sf_dir)))
    )


def approx_score_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate score quantiles over the whole index as a baseline for suggestion scores."""
    tables = Tables(spark, sf_dir)
    index = build_index_from_tables(tables)
    vectors = build_theme_vectors(tables, index.vocabulary)
    return sketches.estimate_score_quantiles(vectors, GROUP_KEYS, index.tracks)


def _load_messages(tables: Tables) -> DataFrame:
    return extract_messages(tables.read("feed_records"))


def _compute_suggestions(tables: Tables, index: Index, *carry: str) -> DataFrame:
    return find_top_tracks(
        build_theme_vectors(tables, index.vocabulary),
        GROUP_KEYS,
        index.tracks,
        carry=carry,
    )
