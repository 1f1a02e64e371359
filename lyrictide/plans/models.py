"""Modelling queries on the index: subgroups, clustering, nearest neighbours, classification and topics."""

from pyspark.sql import DataFrame, SparkSession

from lyrictide.jobs.subgroups import (
    complete_tags,
    store_clusters,
    store_subgroups,
    train_labeller,
)
from lyrictide.operators import latent_topics
from lyrictide.operators.clustering import compute_centre_similarities
from lyrictide.operators.joins import with_group_size
from lyrictide.operators.search import search_clusters
from lyrictide.operators.similar import find_similar_tracks
from lyrictide.operators.subgroups import SUBGROUP_KEYS
from lyrictide.operators.suggestions import GROUP_KEYS
from lyrictide.plans.common import (
    build_index_folder,
    build_index_from_tables,
    build_theme_vectors,
)
from lyrictide.runtime import empty_table, new_work_folder
from lyrictide.sources.tables import Tables


def track_subgroups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each track's language and genre, read back from an index partitioned by subgroup."""
    tables = Tables(spark, sf_dir)
    tracks = store_subgroups(tables.read("track_tags"), build_index_folder(tables))
    tracks_with_size = with_group_size(tracks, SUBGROUP_KEYS, "subgroup_size")
    return tracks_with_size.select("track_id", *SUBGROUP_KEYS, "subgroup_size")


def cluster_tracks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each track's cluster within its language and genre, and its similarity to the centroid."""
    tables = Tables(spark, sf_dir)
    clustering = store_clusters(tables.read("track_tags"), build_index_folder(tables))
    return compute_centre_similarities(clustering, SUBGROUP_KEYS)


def cluster_pruned_recommend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend ten tracks per batch and theme, scoring only the best-matching clusters."""
    tables = Tables(spark, sf_dir)
    folder = new_work_folder(spark)
    vectors = build_theme_vectors(
        tables, build_index_from_tables(tables, folder).vocabulary
    )
    clustering = store_clusters(tables.read("track_tags"), folder)
    matches = search_clusters(vectors, GROUP_KEYS, clustering)
    return matches.select(*GROUP_KEYS, "position", "track_id", "score", "n_scored")


def approx_similar_tracks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each track's ten approximate nearest neighbours by lyrics similarity."""
    return find_similar_tracks(build_index_from_tables(Tables(spark, sf_dir)).tracks)


def predict_track_genre(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each track's tagged genre and the genre predicted from its lyrics."""
    tables = Tables(spark, sf_dir)
    return train_labeller(
        tables.read("track_tags"), build_index_folder(tables), "genre"
    )


def predict_track_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each track's tagged language and the language predicted from its lyrics."""
    tables = Tables(spark, sf_dir)
    return train_labeller(tables.read("track_tags"), build_index_folder(tables), "lang")


def completed_subgroups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each track's stored subgroup after imputing missing tags with predicted labels."""
    tables = Tables(spark, sf_dir)
    folder = build_index_folder(tables)
    tags = complete_tags(tables.read("track_tags"), folder)
    subgroups = store_subgroups(tags, folder).select("track_id", *SUBGROUP_KEYS)
    return subgroups.join(
        tags.select("track_id", "lang_learned", "genre_learned"), "track_id"
    )


def latent_topic_recommend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend ten tracks per batch and theme by topic similarity rather than term overlap."""
    tables = Tables(spark, sf_dir)
    index = build_index_from_tables(tables)
    if index.tracks.isEmpty():
        return empty_table(
            spark, f"batch_id bigint, theme string, {latent_topics.PLAYLIST_SCHEMA}"
        )
    vectors = build_theme_vectors(tables, index.vocabulary)
    return latent_topics.build_topic_playlists(
        vectors, GROUP_KEYS, index, latent_topics.fit_topic_model(index)
    )
