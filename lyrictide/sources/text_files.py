"""Readers that load text files as numbered lines, for formats where line order matters."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lyrictide.functions.lines import strip_carriage_return
from lyrictide.runtime import broadcast_if_small, checkpointed

SPLIT_KEYS = ["file_no", "path", "split_start"]
MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Return each line's ``line_text`` with its 1-based ``line_no`` and ``file_no``.

    ``file_no`` is the position in ``paths``; files within a folder are ordered by name. Lines are
    split on LF and keep any trailing CR. Input splits are scanned once to count their lines and
    again whenever the result is used. The lines are neither copied nor shuffled: only one row per
    split is sorted.
    """
    # Pin the setting so every scan produces the same splits, even if the executor count changes.
    if spark.conf.get(MIN_PARTITIONS_CONF, None) is None:
        spark.conf.set(MIN_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    paths = [paths] if isinstance(paths, str) else paths
    scans = [_scan(spark, path, file_no) for file_no, path in enumerate(paths, start=1)]
    lines = reduce(DataFrame.unionByName, scans)

    running_line_count = F.sum("n_lines").over(Window.orderBy(*SPLIT_KEYS))
    split_offsets = checkpointed(
        lines.groupBy(*SPLIT_KEYS)
        .agg(F.count("*").alias("n_lines"), F.max("row_id").alias("last_row_id"))
        .select(*SPLIT_KEYS, (running_line_count - F.col("last_row_id")).alias("shift"))
    )
    return lines.join(broadcast_if_small(split_offsets), SPLIT_KEYS).select(
        (F.col("row_id") + F.col("shift")).alias("line_no"), "file_no", "line_text"
    )


def _scan(spark: SparkSession, path: str, file_no: int) -> DataFrame:
    return spark.read.text(path, lineSep="\n").select(
        F.lit(file_no).alias("file_no"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line_text"),
    )


def create_lines_df(spark: SparkSession, lines: Sequence[str]) -> DataFrame:
    """Convert an in-memory word list to a DataFrame of ``line_no`` and ``line_text``."""
    return spark.range(1).select(
        F.posexplode(F.lit(list(lines))).alias("line_no", "line_text")
    )


def read_archive(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read archived JSON Lines files into ``seq`` and ``payload`` columns."""
    return read_lines(spark, paths).select(
        F.col("line_no").alias("seq"),
        strip_carriage_return(F.col("line_text")).alias("payload"),
    )


def stream_recordings(
    spark: SparkSession, folder: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the files that arrive in ``folder``, with one ``payload`` row per line."""
    reader = spark.readStream
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.text(folder).select(F.col("value").alias("payload"))
