"""Incremental maintenance of track clusters from a stream of catalog lines.

A micro-batch updates only the incoming tracks and the centroids. A replaced track's old vector is
subtracted from its centroid, a new vector is added to the nearest centroid in its subgroup, and a
subgroup that has grown seeds new clusters from some of its incoming tracks. Other tracks are not
reassigned, so a falling mean similarity indicates when full reclustering is worthwhile.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lyrictide.jobs.subgroups import load_clusters
from lyrictide.operators import catalog
from lyrictide.operators.clustering import Clustering, update_clusters
from lyrictide.operators.index import build_index_rows
from lyrictide.operators.subgroups import SUBGROUP_KEYS, with_subgroups
from lyrictide.runtime import checkpointed
from lyrictide.sources.stores import CENTRE_SCHEMA, MEMBER_SCHEMA, IndexStore
from lyrictide.sources.versions import UpsertTable, VersionedTable
from lyrictide.streaming.runner import start

# Sentinel line number for the initially clustered tracks, so that any incoming line replaces them.
MIN_LINE_NO = -(2**63)


def start_cluster_maintenance(
    catalog_lines: DataFrame,
    metadata_lines: DataFrame,
    exclusion_lines: DataFrame,
    tags: DataFrame,
    index_folder: str,
    output_folder: str,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Start from the clusters stored with the index and apply a stream of catalog updates."""
    spark = catalog_lines.sparkSession
    vocabulary = IndexStore(spark, index_folder).load().vocabulary
    metadata = checkpointed(catalog.track_metadata(metadata_lines))
    members, centroids = _cluster_tables(spark, output_folder)
    if not centroids.versions():
        initial = load_clusters(spark, index_folder)
        members.merge(initial.members.withColumn("line_no", F.lit(MIN_LINE_NO)), 0)
        centroids.write(initial.centres, 0)

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        version = epoch + 1
        incoming = catalog.drop_excluded(
            catalog.last_line_per_track(batch_df), exclusion_lines
        )
        incoming = checkpointed(incoming)
        existing = checkpointed(
            members.look_up(incoming.select("track_id"), before=version)
        )
        stored_lines = existing.select(
            "track_id", F.col("line_no").alias("stored_line_no")
        )
        upserts = incoming.join(stored_lines, "track_id", "left").filter(
            F.col("stored_line_no").isNull()
            | (F.col("line_no") > F.col("stored_line_no"))
        )
        removed = existing.join(upserts, "track_id", "left_semi").filter(
            F.col("cluster_id").isNotNull()
        )
        added = with_subgroups(build_index_rows(upserts, vocabulary, metadata), tags)
        update = update_clusters(
            centroids.read(before=version), removed, added, SUBGROUP_KEYS, version
        )

        # If a track's new line is unusable, keep a tombstone row with no cluster so that older
        # lines can't restore the track.
        member_rows = upserts.select("track_id", "line_no").join(
            update.members, "track_id", "left"
        )
        members.merge(member_rows, version)
        centroids.write(update.centres, version)

    valid_lines = catalog.get_valid_track_lines(catalog_lines, vocabulary)
    return start(
        valid_lines.writeStream.foreachBatch(process_batch),
        output_folder,
        trigger_seconds,
    )


def read_maintained_clusters(spark: SparkSession, output_folder: str) -> Clustering:
    """Return the members and centroids as of the last committed micro-batch."""
    members, centroids = _cluster_tables(spark, output_folder)
    version = centroids.newest_version()
    current_members = members.read(before=version + 1).filter(
        F.col("cluster_id").isNotNull()
    )
    return Clustering(
        current_members.drop("line_no"), centroids.read_versions([version])
    )


def _cluster_tables(
    spark: SparkSession, folder: str
) -> tuple[UpsertTable, VersionedTable]:
    schema = f"{MEMBER_SCHEMA}, line_no bigint"
    return (
        UpsertTable(spark, f"{folder}/members", schema, catalog.last_line_per_track),
        VersionedTable(spark, f"{folder}/centres", CENTRE_SCHEMA),
    )
