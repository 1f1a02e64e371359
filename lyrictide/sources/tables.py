"""Readers for the service's raw Parquet input tables, using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

LINES_SCHEMA = "line_no bigint, line_text string"
SCHEMAS = {
    "feed_records": "seq bigint, arrived_at timestamp, user_id bigint, payload string",
    "topic_records": (
        "record_offset bigint, partition_no int, topic string, appended_at timestamp, "
        "record_key binary, payload binary"
    ),
    "catalog_lines": "line_no bigint, file_no int, line_text string",
    "metadata_lines": LINES_SCHEMA,
    "exclusion_lines": LINES_SCHEMA,
    "display_lines": LINES_SCHEMA,
    "stopword_lines": LINES_SCHEMA,
    "idf_lines": LINES_SCHEMA,
    "track_tags": "tag_id bigint, track_id string, lang string, genre string",
    "theme_requests": "request_id bigint, requested_at timestamp, user_id bigint, theme string",
    "listeners": "user_id bigint, theme_word string, profile_weight double",
    "user_contacts": "user_id bigint, contact_id bigint",
    "documents": "doc_id bigint, text string",
}

# Tables whose rows take much longer to parse and tokenise than to shuffle.
TEXT_HEAVY_TABLES = {"feed_records", "catalog_lines", "metadata_lines", "documents"}


class Tables:
    """Reads input tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def read(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        df = self._scan(name)
        return (
            self._spread(df)
            if name in TEXT_HEAVY_TABLES and self._has_few_splits(df)
            else df
        )

    def stream(self, name: str, files_per_trigger: int | None = None) -> DataFrame:
        """Read a table as a file stream, oldest file first, including files added later."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        # A plain streaming source path must be a folder; a glob can also match a single file.
        df = reader.parquet(f"{self.folder}/{{{name}.parquet}}")
        if name in TEXT_HEAVY_TABLES and (
            files_per_trigger or self._has_few_splits(self._scan(name))
        ):
            return self._spread(df)
        return df

    def _scan(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def _has_few_splits(self, df: DataFrame) -> bool:
        return (
            1.5 * df.rdd.getNumPartitions()
            <= self.spark.sparkContext.defaultParallelism
        )

    def _spread(self, df: DataFrame) -> DataFrame:
        """Repartition by the unique first column so that all cores are used."""
        return df.repartition(self.spark.sparkContext.defaultParallelism, df.columns[0])
