"""Per-batch counters with no watermark, so late records are always counted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lyrictide.defaults import BATCH_SECONDS
from lyrictide.functions.clock import seconds_between
from lyrictide.functions.payloads import parse_utc_timestamp
from lyrictide.operators.messages import (
    STATUSES,
    decode,
    extract_messages,
    route_themes,
    with_batch_id,
)
from lyrictide.operators.pages import route_requests
from lyrictide.operators.suggestions import GROUP_KEYS, Settings
from lyrictide.runtime import checkpointed
from lyrictide.sources.batches import BatchLog, BatchTable, batch_ids_of
from lyrictide.sources.versions import UpsertTable
from lyrictide.streaming.runner import start

STATUS_COUNTERS = dict(
    zip(("n_messages", "n_textless", "n_malformed", "n_blank"), STATUSES)
)
HEALTH_COUNTERS = ("n_records", *STATUS_COUNTERS, "n_late")


def start_feed_health(
    feed: DataFrame,
    output_folder: str,
    batch_seconds: int = BATCH_SECONDS,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Count each batch's records by status, and its messages more than ``batch_seconds`` late."""
    delay = seconds_between(parse_utc_timestamp(F.col("created_at")), "arrived_at")
    is_late = F.col("text").isNotNull() & (delay > batch_seconds)
    totals = (
        decode(with_batch_id(feed, batch_seconds), "created_at")
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("n_records"),
            *[
                F.count_if(F.col("status") == s).alias(name)
                for name, s in STATUS_COUNTERS.items()
            ],
            F.count_if(is_late).alias("n_late"),
        )
    )
    table = _health_table(feed.sparkSession, output_folder)
    writer = totals.writeStream.outputMode("update").foreachBatch(table.merge)
    return start(writer, output_folder, trigger_seconds)


def read_feed_health(spark: SparkSession, output_folder: str) -> DataFrame:
    """Return the counts of every batch from the first to the last, filling gaps with zeros."""
    counts = _health_table(spark, output_folder).read()
    first, last = counts.agg(F.min("batch_id"), F.max("batch_id")).first()
    if first is None:
        return counts
    return (
        spark.range(first, last + 1)
        .toDF("batch_id")
        .join(counts, "batch_id", "left")
        .fillna(0)
    )


def start_theme_demand(
    requests: DataFrame,
    feed: DataFrame,
    output_folder: str,
    settings: Settings = Settings(),
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Count the requests, requesting users and messages per batch and theme.

    Each micro-batch logs its distinct requests and message counts by batch, and only the affected
    batches are re-aggregated. Neither stream is buffered for a stream-stream join.
    """
    spark = feed.sparkSession
    event_keys = [*GROUP_KEYS, "request_id", "user_id"]
    schema = "batch_id bigint, theme string, request_id bigint, user_id bigint, n_messages bigint"
    log = BatchLog(spark, f"{output_folder}/events", schema)

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        n_messages = F.count_if(F.col("request_id").isNull()).alias("n_messages")
        new_events = checkpointed(batch_df.groupBy(*event_keys).agg(n_messages))
        all_events = log.before(epoch, batch_ids_of(new_events)).union(new_events)
        log.add(new_events, epoch)
        totals = all_events.groupBy(*GROUP_KEYS).agg(
            F.count_distinct("request_id").alias("n_requests"),
            F.count_distinct("user_id").alias("n_users"),
            F.sum("n_messages").alias("n_messages"),
        )
        _demand_table(spark, output_folder).replace(totals)

    request_events = route_requests(requests, settings).select(*event_keys)
    messages = extract_messages(feed, batch_seconds=settings.batch_seconds)
    message_events = route_themes(messages, settings.theme_words).select(*GROUP_KEYS)
    writer = request_events.unionByName(
        message_events, allowMissingColumns=True
    ).writeStream.foreachBatch(process_batch)
    return start(writer, output_folder, trigger_seconds)


def read_theme_demand(spark: SparkSession, output_folder: str) -> DataFrame:
    """Return the current counts written by ``start_theme_demand``."""
    return _demand_table(spark, output_folder).read()


def _health_table(spark: SparkSession, folder: str) -> UpsertTable:
    def get_max_counters(df: DataFrame) -> DataFrame:
        # Running totals never decrease, so a counter's maximum stored value is its current one.
        return df.groupBy("batch_id").agg(
            *[F.max(name).alias(name) for name in HEALTH_COUNTERS]
        )

    schema = ", ".join(f"{name} bigint" for name in ("batch_id", *HEALTH_COUNTERS))
    return UpsertTable(spark, f"{folder}/health", schema, get_max_counters)


def _demand_table(spark: SparkSession, folder: str) -> BatchTable:
    schema = "batch_id bigint, theme string, n_requests bigint, n_users bigint, n_messages bigint"
    return BatchTable(spark, f"{folder}/demand", schema)
