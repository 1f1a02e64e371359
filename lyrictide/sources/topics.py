"""Topics that carry raw payloads from the producers to the scoring stream."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lyrictide.defaults import LIVE_TOPIC
from lyrictide.functions.payloads import repair_utf8
from lyrictide.sources.folders import make_folder

# A record's unique key within its topic. Rows with the same key are duplicate deliveries.
RECORD_KEYS = ["partition_no", "record_offset"]

# Maps the columns of Spark's Kafka source to their names in the ``topic_records`` schema.
KAFKA_COLUMNS = {
    "offset": "record_offset",
    "partition": "partition_no",
    "topic": "topic",
    "timestamp": "appended_at",
    "key": "record_key",
    "value": "payload",
}


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the ``topic_records`` schema."""
    return df.select(
        *[F.col(source).alias(target) for source, target in KAFKA_COLUMNS.items()]
    )


def to_feed_records(records: DataFrame) -> DataFrame:
    """Convert broker records to feed records, using the append time as the arrival time."""
    return records.withColumnRenamed("appended_at", "arrived_at").withColumn(
        "payload", repair_utf8(F.col("payload"))
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package.

    Spark's Kafka sink delivers at least once: a micro-batch that fails midway is sent again.
    """

    brokers: str
    name: str = LIVE_TOPIC
    starting_offsets: str = "latest"
    records_per_trigger: int = 10_000_000

    def source_options(self) -> dict[str, str]:
        """Return the Kafka source options for subscribing to the topic."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "maxOffsetsPerTrigger": str(self.records_per_trigger),
        }

    def sink_options(self) -> dict[str, str]:
        """Return the Kafka sink options for publishing to the topic."""
        return {"kafka.bootstrap.servers": self.brokers, "topic": self.name}

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the topic's records as a streaming DataFrame."""
        return from_kafka(
            spark.readStream.format("kafka").options(**self.source_options()).load()
        )

    def writer(self, payloads: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes each ``payload`` unchanged and without a key."""
        values = payloads.select(F.col("payload").alias("value"))
        return values.writeStream.format("kafka").options(**self.sink_options())


@dataclass(frozen=True)
class FolderTopic:
    """A folder-backed topic. The file sink's commit log provides exactly-once delivery."""

    folder: str

    SCHEMA = "appended_at timestamp, record_key binary, payload binary"

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the records published so far."""
        return spark.read.schema(self.SCHEMA).parquet(self.folder)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the topic's records as a streaming DataFrame."""
        make_folder(spark, self.folder)
        return spark.readStream.schema(self.SCHEMA).parquet(self.folder)

    def writer(self, payloads: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes each ``payload`` unchanged and without a key."""
        records = payloads.select(
            F.current_timestamp().alias("appended_at"),
            F.lit(None).cast("binary").alias("record_key"),
            F.col("payload").cast("binary"),
        )
        return records.writeStream.format("parquet").option("path", self.folder)


Topic = KafkaTopic | FolderTopic
