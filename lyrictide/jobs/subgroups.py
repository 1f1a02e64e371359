"""Jobs that partition and cluster the stored index, and train classifiers for missing labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyrictide.operators import subgroups
from lyrictide.operators.clustering import Clustering, cluster_vectors
from lyrictide.operators.subgroups import (
    SUBGROUP_KEYS,
    subgroup_partition_name,
    with_subgroups,
)
from lyrictide.operators.vectors import VECTOR_COLUMNS
from lyrictide.runtime import checkpointed
from lyrictide.sources.stores import IndexStore


def store_subgroups(tags: DataFrame, index_folder: str) -> DataFrame:
    """Write the indexed tracks partitioned by language and genre, and return the stored table."""
    store = IndexStore(tags.sparkSession, index_folder)
    tracks = with_subgroups(store.load_tracks(), tags)
    partitioned = tracks.withColumn(
        "part", subgroup_partition_name(F.col("lang"), F.col("genre"))
    )
    # Rebalancing coalesces a small subgroup into one file and splits a large one across tasks.
    partitioned = partitioned.hint("rebalance", "part")
    return store.subgroups.write(partitioned, partition_by=["part"]).drop("part")


def load_subgroup(
    spark: SparkSession, index_folder: str, lang: str, genre: str
) -> DataFrame:
    """Return the tracks of one subgroup, scanning only its partition."""
    tracks = IndexStore(spark, index_folder).subgroups.load()
    return tracks.filter(
        F.col("part") == subgroup_partition_name(F.lit(lang), F.lit(genre))
    ).drop("part")


def store_clusters(tags: DataFrame, index_folder: str) -> Clustering:
    """Cluster each subgroup, write members and centres to the index and return the stored tables."""
    store = IndexStore(tags.sparkSession, index_folder)
    return _cluster_and_store(_load_labelled_vectors(store, tags), store)


def organise_index(tags: DataFrame, index_folder: str) -> Clustering:
    """Write the index partitioned by subgroup, then cluster those subgroups and store the result."""
    store = IndexStore(tags.sparkSession, index_folder)
    return _cluster_and_store(store_subgroups(tags, index_folder), store)


def load_clusters(spark: SparkSession, index_folder: str) -> Clustering:
    """Return the latest complete result of ``store_clusters``."""
    store = IndexStore(spark, index_folder)
    versions = [store.centres.newest_version()]
    return Clustering(
        store.members.read_versions(versions), store.centres.read_versions(versions)
    )


def train_labeller(tags: DataFrame, index_folder: str, label: str) -> DataFrame:
    """Train a ``lang`` or ``genre`` classifier on the lyrics and return predictions for all tracks.

    The model and its accuracy on the held-out tracks are stored with the index.
    """
    store = IndexStore(tags.sparkSession, index_folder)
    tracks = subgroups.with_split(_load_labelled_vectors(store, tags), label)
    model = store.classifier(label).write(subgroups.train_classifier(tracks, label))
    predictions = subgroups.classify(tracks, model).select(
        "track_id", label, "split", "predicted"
    )
    predictions = checkpointed(predictions)
    store.accuracy(label).write(subgroups.compute_test_accuracy(predictions, label))
    return predictions


def complete_tags(tags: DataFrame, index_folder: str) -> DataFrame:
    """Return one tag per indexed track, imputing missing editorial labels with predictions.

    ``lang_learned`` and ``genre_learned`` flag the imputed labels. The result is a drop-in
    replacement for ``tags``.
    """

    def impute_label(label: str) -> DataFrame:
        is_imputed = (F.col("split") == "unlabelled") & F.col("predicted").isNotNull()
        return train_labeller(tags, index_folder, label).select(
            "track_id",
            F.when(is_imputed, F.col("predicted")).otherwise(F.col(label)).alias(label),
            is_imputed.alias(f"{label}_learned"),
        )

    return (
        impute_label("lang")
        .join(impute_label("genre"), "track_id")
        .withColumn("tag_id", F.lit(0))
    )


def label_tracks(tracks: DataFrame, index_folder: str, label: str) -> DataFrame:
    """Add ``predicted`` to new track vectors using the model stored by ``train_labeller``."""
    model = IndexStore(tracks.sparkSession, index_folder).classifier(label).load()
    return subgroups.classify(tracks, model)


def _load_labelled_vectors(store: IndexStore, tags: DataFrame) -> DataFrame:
    return checkpointed(
        with_subgroups(store.load_tracks().select("track_id", *VECTOR_COLUMNS), tags)
    )


def _cluster_and_store(tracks: DataFrame, store: IndexStore) -> Clustering:
    clustering = cluster_vectors(tracks, SUBGROUP_KEYS)
    version = store.members.next_version()
    members = store.members.write(clustering.members, version)
    return Clustering(members, store.centres.write(clustering.centres, version))
