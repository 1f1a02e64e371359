"""Streaming publishers and consumers for broker topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lyrictide.defaults import BATCH_SECONDS, LIVE_TOPIC, SERVICE_AREA, BoundingBox
from lyrictide.functions.payloads import may_have_point, needs_repair
from lyrictide.operators.messages import decode, with_batch_id, filter_by_area
from lyrictide.sources.batches import BatchLog
from lyrictide.sources.text_files import stream_recordings
from lyrictide.sources.topics import RECORD_KEYS, Topic, to_feed_records
from lyrictide.streaming.runner import start
from lyrictide.streaming.windows import log_first_deliveries

CONSUMED_SCHEMA = (
    "partition_no int, record_offset bigint, batch_id bigint, repaired boolean, status string, "
    "text string"
)


def start_feed_publisher(
    feed: DataFrame,
    topic: Topic,
    job_folder: str,
    area: BoundingBox = SERVICE_AREA,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Publish, unchanged, each ``payload`` that is a valid JSON object with a point in ``area``.

    Keep-alive lines and most other records without a point are filtered out before parsing.
    """
    records = feed.select("payload").filter(may_have_point(F.col("payload")))
    records_in_area = filter_by_area(decode(records, "coordinates"), area)
    return start(topic.writer(records_in_area), job_folder, trigger_seconds)


def start_archive_publisher(
    spark: SparkSession,
    recordings_folder: str,
    topic: Topic,
    job_folder: str,
    files_per_trigger: int | None = None,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Publish the lines of each new file in ``recordings_folder``, processing each file once."""
    lines = stream_recordings(spark, recordings_folder, files_per_trigger)
    return start(topic.writer(lines), job_folder, trigger_seconds)


def count_payload_copies(records: DataFrame) -> DataFrame:
    """Return each distinct ``payload`` of a topic with its record count in ``copies``."""
    payload = F.col("payload").cast("string").alias("payload")
    return records.groupBy(payload).agg(F.count("*").alias("copies"))


def start_consumer(
    records: DataFrame,
    output_folder: str,
    topic_name: str = LIVE_TOPIC,
    batch_seconds: int = BATCH_SECONDS,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Repair, decode, deduplicate and store the records of one topic, in any arrival order.

    Duplicates are detected from the partitions and offsets already stored for each batch, so no
    other state is needed.
    """
    feed = records.filter(F.col("topic") == topic_name)
    feed = to_feed_records(feed.withColumn("repaired", needs_repair(F.col("payload"))))
    decoded = decode(with_batch_id(feed, batch_seconds)).drop("payload", "record_key")
    log = _record_log(records.sparkSession, output_folder)

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        log_first_deliveries(batch_df, RECORD_KEYS, log, epoch)

    return start(
        decoded.writeStream.foreachBatch(process_batch), output_folder, trigger_seconds
    )


def read_consumed(spark: SparkSession, output_folder: str) -> DataFrame:
    """Return the records that ``start_consumer`` has stored."""
    return _record_log(spark, output_folder).read().drop("epoch")


def _record_log(spark: SparkSession, output_folder: str) -> BatchLog:
    return BatchLog(spark, f"{output_folder}/records", CONSUMED_SCHEMA)
