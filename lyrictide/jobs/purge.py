"""Apply the feed's delete notices to the stored archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyrictide.functions.evaluation import evaluate_once
from lyrictide.functions.payloads import deleted_message_id
from lyrictide.operators.messages import decode, with_batch_id
from lyrictide.runtime import broadcast_if_small
from lyrictide.sources.scratch import Scratch
from lyrictide.sources.tables import SCHEMAS
from lyrictide.sources.versions import VersionedTable


def purge_archive(archive: DataFrame, output_folder: str) -> DataFrame:
    """Write the archive with every copy of a deleted message removed, and return the stored table.

    The output has the ``feed_records`` schema, so backfills and profiles can read it directly.
    Delete notices are retained, so the purge is safe to rerun. Payloads are parsed once, and only
    ids are joined.
    """
    spark = archive.sparkSession
    is_message = F.col("status") == "message"
    is_textless = F.col("status") == "textless"
    message_id = F.when(is_message, F.col("id")).when(
        is_textless, deleted_message_id(F.col("payload"))
    )
    with Scratch(spark) as scratch:
        ids = scratch.store(
            decode(with_batch_id(archive), "id")
            .select(
                "seq",
                "batch_id",
                is_message.alias("is_message"),
                evaluate_once(message_id).alias("id"),
            )
            .dropna(subset="id")
        )
        delete_notices = ids.filter(~F.col("is_message")).select("id").distinct()
        deleted = scratch.store(
            ids.filter("is_message").join(scratch.store(delete_notices), "id")
        )
        deleted_counts = deleted.groupBy("batch_id").agg(
            F.count("*").alias("n_deleted")
        )
        purged_batches_table(spark, output_folder).write(deleted_counts)
        retained = archive.join(
            broadcast_if_small(deleted.select("seq")), "seq", "left_anti"
        )
        return purged_archive_table(spark, output_folder).write(retained)


def purged_archive_table(spark: SparkSession, output_folder: str) -> VersionedTable:
    """Return the purged archive table."""
    return VersionedTable(
        spark, f"{output_folder}/feed_records", SCHEMAS["feed_records"]
    )


def purged_batches_table(spark: SparkSession, output_folder: str) -> VersionedTable:
    """Return the table of batches that had messages deleted and need rescoring."""
    schema = "batch_id bigint, n_deleted bigint"
    return VersionedTable(spark, f"{output_folder}/purged_batches", schema)
