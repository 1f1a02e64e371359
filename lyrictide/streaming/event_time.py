"""Top words windowed by event time rather than arrival time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lyrictide.functions.clock import seconds_between
from lyrictide.functions.payloads import parse_utc_timestamp
from lyrictide.operators.messages import decode
from lyrictide.operators.suggestions import GROUP_KEYS, Settings, find_top_words
from lyrictide.operators.vocabulary import Vocabulary
from lyrictide.sources.batches import BatchTable
from lyrictide.streaming.runner import start
from lyrictide.streaming.windows import Update, on_touched_windows

WORDS_SCHEMA = (
    "batch_id bigint, theme string, term string, rank int, display string, tf bigint, "
    "weight double"
)
QUARANTINE_SCHEMA = "arrived_at timestamp, payload string, reason string"


def start_event_time_words(
    feed: DataFrame,
    vocabulary: Vocabulary,
    output_folder: str,
    settings: Settings = Settings(),
    max_delay_seconds: int = 600,
    trigger_seconds: int | None = None,
) -> list[StreamingQuery]:
    """Start one query for the top words and one for quarantined messages.

    Each message's event time is compared with its own arrival time, so which messages are
    quarantined doesn't depend on micro-batch boundaries.
    """
    table = _words_table(feed.sparkSession, output_folder)

    def publish(update: Update) -> None:
        table.replace(
            find_top_words(update.counts, GROUP_KEYS, vocabulary, settings.top_k)
        )

    is_valid = F.col("reason").isNull()
    messages = _with_quarantine_reason(feed, max_delay_seconds).filter(
        F.col("text").isNotNull()
    )
    valid_df = messages.filter(is_valid).select(
        F.col("written_at").alias("arrived_at"), "text"
    )
    words_writer = on_touched_windows(
        valid_df, vocabulary, output_folder, publish, settings
    )

    quarantine_writer = (
        messages.filter(~is_valid)
        .select("arrived_at", "payload", "reason")
        .writeStream.format("parquet")
        .option("path", f"{output_folder}/set_aside/messages")
    )
    return [
        start(words_writer, output_folder, trigger_seconds),
        start(quarantine_writer, f"{output_folder}/set_aside", trigger_seconds),
    ]


def read_event_time_words(spark: SparkSession, output_folder: str) -> DataFrame:
    """Return the top words of every window."""
    return (
        _words_table(spark, output_folder)
        .read()
        .withColumnRenamed("batch_id", "window_id")
    )


def read_quarantined_messages(spark: SparkSession, output_folder: str) -> DataFrame:
    """Return the messages quarantined as ``undated``, ``late`` or ``early``."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(
        f"{output_folder}/set_aside/messages"
    )


def _with_quarantine_reason(feed: DataFrame, max_delay_seconds: int) -> DataFrame:
    delay = seconds_between("written_at", "arrived_at")
    reason = (
        F.when(delay.isNull(), "undated")
        .when(delay > max_delay_seconds, "late")
        .when(delay < -max_delay_seconds, "early")
    )
    decoded = decode(feed, "created_at").withColumn(
        "written_at", parse_utc_timestamp(F.col("created_at"))
    )
    return decoded.withColumn("reason", reason)


def _words_table(spark: SparkSession, output_folder: str) -> BatchTable:
    return BatchTable(spark, f"{output_folder}/words", WORDS_SCHEMA)
