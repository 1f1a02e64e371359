"""Queries that score the recorded feed against the index."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyrictide.defaults import UNKNOWN_LABEL
from lyrictide.functions.payloads import may_have_point
from lyrictide.jobs.archive import backfill, store_corpus_statistics
from lyrictide.operators import scoring
from lyrictide.operators.charts import compute_list_overlap
from lyrictide.operators.index import Index
from lyrictide.operators.messages import extract_messages, with_region, filter_by_area
from lyrictide.operators.pages import answer_requests, compute_page_freshness
from lyrictide.operators.subgroups import with_subgroups
from lyrictide.operators.suggestions import (
    GROUP_KEYS,
    build_query_vectors,
    count_theme_terms,
    count_theme_term_authors,
    select_track_results,
)
from lyrictide.operators.terms import count_terms
from lyrictide.operators.vectors import VECTOR_COLUMNS, pack_vectors
from lyrictide.plans.common import (
    build_index_folder,
    build_index_from_tables,
    build_theme_vectors,
)
from lyrictide.runtime import checkpointed, new_work_folder
from lyrictide.sources.tables import Tables


def recommend_tracks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill and return the top ten tracks by lyrics similarity per batch and theme, including ties."""
    return select_track_results(_run_backfill(Tables(spark, sf_dir)))


def answer_theme_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the suggested words and tracks as of each logged theme request."""
    tables = Tables(spark, sf_dir)
    return answer_requests(tables.read("theme_requests"), _run_backfill(tables))


def suggestion_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the age of the suggestions served for each theme, and how often none were available."""
    tables = Tables(spark, sf_dir)
    return compute_page_freshness(tables.read("theme_requests"), _run_backfill(tables))


def recommend_exactly_ten(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an ordered playlist of ten tracks per batch and theme, breaking ties by lowest ID."""
    index, vectors = _build_index_and_vectors(Tables(spark, sf_dir))
    playlists = scoring.playlists(
        vectors, GROUP_KEYS, index.tracks, carry=["artist", "title"]
    )
    return playlists.select(
        *GROUP_KEYS, "position", "track_id", "artist", "title", "score"
    )


def cosine_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every indexed track against every batch and theme, including zero scores."""
    index, vectors = _build_index_and_vectors(Tables(spark, sf_dir))
    return scoring.score_all_pairs(vectors, GROUP_KEYS, index.tracks, count_shared=True)


def explain_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three terms that contribute most to each suggested track's score."""
    index, vectors = _build_index_and_vectors(Tables(spark, sf_dir))
    matches = scoring.find_top_tracks(
        vectors, GROUP_KEYS, index.tracks, carry=VECTOR_COLUMNS
    )
    terms = index.vocabulary.lookup("term_id", "term", "display")
    return scoring.explain_scores(vectors, GROUP_KEYS, matches, terms).select(
        *GROUP_KEYS, "track_id", "position", "term", "display", "contribution", "share"
    )


def diverse_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend ten diverse tracks per batch and theme, so that near-duplicates don't fill the list."""
    index, vectors = _build_index_and_vectors(Tables(spark, sf_dir))
    return scoring.build_diverse_playlists(vectors, GROUP_KEYS, index.tracks)


def recommend_with_query_idf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend tracks using query-side IDF to downweight terms that are common in the archive."""
    tables = Tables(spark, sf_dir)
    index_folder = new_work_folder(spark)
    output_folder = new_work_folder(spark)
    archive = tables.read("feed_records")
    store_corpus_statistics(
        archive, build_index_from_tables(tables, index_folder).vocabulary, output_folder
    )
    return select_track_results(
        backfill(archive, index_folder, output_folder, statistics_folder=output_folder)
    )


def query_idf_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare suggestions with and without query-side IDF, scoring both in a single index scan."""
    tables = Tables(spark, sf_dir)
    index = build_index_from_tables(tables)
    archive = tables.read("feed_records")
    statistics = store_corpus_statistics(
        archive, index.vocabulary, new_work_folder(spark)
    )
    counts = checkpointed(count_theme_terms(archive, index.vocabulary))
    tf_vectors = build_query_vectors(counts, GROUP_KEYS, index.vocabulary)
    tfidf_vectors = build_query_vectors(
        counts, GROUP_KEYS, index.vocabulary, statistics
    )
    vectors = tf_vectors.withColumn("weighted", F.lit(False)).union(
        tfidf_vectors.withColumn("weighted", F.lit(True))
    )
    return compute_list_overlap(
        scoring.find_top_tracks(
            checkpointed(vectors), [*GROUP_KEYS, "weighted"], index.tracks
        )
    )


def recommend_by_authors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend tracks counting each term once per author, so high-volume accounts can't dominate."""
    tables = Tables(spark, sf_dir)
    index = build_index_from_tables(tables)
    author_counts = count_theme_term_authors(
        tables.read("feed_records"), index.vocabulary
    )
    vectors = checkpointed(pack_vectors(author_counts, GROUP_KEYS))
    matches = scoring.find_top_tracks(
        vectors, GROUP_KEYS, index.tracks, carry=["artist", "title"]
    )
    return matches.select(*GROUP_KEYS, "track_id", "rank", "artist", "title", "score")


def recommend_by_genre(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten tracks per genre for each batch and theme."""
    tables = Tables(spark, sf_dir)
    index, vectors = _build_index_and_vectors(tables)
    tracks = with_subgroups(index.tracks, tables.read("track_tags"))
    matches = scoring.find_top_tracks(vectors, GROUP_KEYS, tracks, per="genre")
    return matches.select(*GROUP_KEYS, "track_id", "genre", "rank", "score")


def recommend_by_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten tracks per batch and language, scored against messages in the same language."""
    tables = Tables(spark, sf_dir)
    keys = ["batch_id", "lang"]
    index = build_index_from_tables(tables)
    messages = extract_messages(tables.read("feed_records"), "lang")
    vectors = _build_pooled_vectors(
        messages.filter(F.col("lang") != UNKNOWN_LABEL), keys, index
    )
    tracks = with_subgroups(index.tracks, tables.read("track_tags"))
    matches = scoring.find_top_tracks(vectors, keys, tracks, within=["lang"])
    return matches.select(*keys, "track_id", "rank", "score")


def recommend_by_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten tracks per batch and ten-degree grid cell in the service area."""
    tables = Tables(spark, sf_dir)
    keys = ["batch_id", "west", "south"]
    index = build_index_from_tables(tables)
    records = tables.read("feed_records").filter(may_have_point(F.col("payload")))
    geotagged_messages = with_region(
        filter_by_area(extract_messages(records, "coordinates"))
    )
    matches = scoring.find_top_tracks(
        _build_pooled_vectors(geotagged_messages, keys, index), keys, index.tracks
    )
    return matches.select(*keys, "track_id", "rank", "score")


def _run_backfill(tables: Tables) -> DataFrame:
    return backfill(
        tables.read("feed_records"),
        build_index_folder(tables),
        new_work_folder(tables.spark),
    )


def _build_index_and_vectors(tables: Tables) -> tuple[Index, DataFrame]:
    index = build_index_from_tables(tables)
    return index, build_theme_vectors(tables, index.vocabulary)


def _build_pooled_vectors(
    messages: DataFrame, keys: Sequence[str], index: Index
) -> DataFrame:
    return checkpointed(
        pack_vectors(count_terms(messages, keys, index.vocabulary), keys)
    )
