"""Incremental IDF over the message stream, treating each batch as a document."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lyrictide.functions.weights import compute_smoothed_idf
from lyrictide.operators.suggestions import Settings
from lyrictide.operators.vectors import with_weights
from lyrictide.operators.vocabulary import Vocabulary
from lyrictide.runtime import checkpointed
from lyrictide.sources.batches import BatchTable
from lyrictide.sources.versions import VersionedTable
from lyrictide.streaming.runner import start
from lyrictide.streaming.windows import Update, count_log, on_touched_windows, summed

FREQUENCY_SCHEMA = (
    "term string, batch_freq bigint, n_batches bigint, last_batch_id bigint"
)
WEIGHT_SCHEMA = "batch_id bigint, term string, n_earlier bigint, batch_freq bigint, idf double, weight double"


def start_running_idf(
    feed: DataFrame,
    vocabulary: Vocabulary,
    output_folder: str,
    settings: Settings = Settings(),
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Weight each batch's terms by their IDF over earlier batches, and update the frequencies.

    When more records arrive for a batch, it and all later batches are retracted from the
    frequencies and recomputed. For an in-order feed, this affects only the latest batch.
    """
    spark = feed.sparkSession
    frequencies = VersionedTable(
        spark, f"{output_folder}/frequencies", FREQUENCY_SCHEMA
    )
    log = count_log(spark, output_folder)
    weights = _weight_table(spark, output_folder)

    def read_counts_before(epoch: int, batch_ids: list[int]) -> DataFrame:
        return checkpointed(
            vocabulary.named(summed(log.before(epoch, batch_ids), vocabulary))
        )

    def publish(update: Update) -> None:
        epoch, batch_ids, _ = update
        prior_freqs = frequencies.read(before=epoch)
        last_batch_id = prior_freqs.agg(F.max("last_batch_id")).first()[0]
        if last_batch_id is not None and batch_ids[0] <= last_batch_id:
            if batch_ids[0] < last_batch_id:
                batch_ids = sorted(
                    {*batch_ids, *(b for b in log.batch_ids() if b > batch_ids[0])}
                )
            prior_freqs = checkpointed(
                update_batch_frequencies(
                    read_counts_before(epoch, batch_ids), prior_freqs, -1
                )
            )
        counts = read_counts_before(epoch + 1, batch_ids)
        weights.replace(compute_running_weights(counts, prior_freqs))
        max_batch_id = F.lit(batch_ids[-1]).cast("bigint")
        frequencies.write(
            update_batch_frequencies(counts, prior_freqs).withColumn(
                "last_batch_id", max_batch_id
            ),
            epoch,
        )

    unthemed_settings = replace(settings, theme_words=())
    writer = on_touched_windows(
        feed, vocabulary, output_folder, publish, unthemed_settings
    )
    return start(writer, output_folder, trigger_seconds)


def compute_running_weights(counts: DataFrame, prior_freqs: DataFrame) -> DataFrame:
    """Compute each new batch's TF-IDF from ``prior_freqs`` and the new batches preceding it."""
    n_preceding = F.row_number().over(Window.orderBy("batch_id")) - 1
    n_preceding_with_term = (
        F.row_number().over(Window.partitionBy("term").orderBy("batch_id")) - 1
    )
    batches = counts.select("batch_id").distinct()
    return (
        with_weights(counts, ["batch_id"])
        .join(
            batches.withColumn(
                "n_earlier", _get_batch_count(prior_freqs) + n_preceding
            ),
            "batch_id",
        )
        .join(prior_freqs.select("term", "batch_freq"), "term", "left")
        .withColumn(
            "batch_freq", F.coalesce("batch_freq", F.lit(0)) + n_preceding_with_term
        )
        .withColumn(
            "idf", compute_smoothed_idf(F.col("n_earlier"), F.col("batch_freq"))
        )
        .withColumn("weight", F.col("weight") * F.col("idf"))
    )


def update_batch_frequencies(
    counts: DataFrame, prior_freqs: DataFrame, sign: int = 1
) -> DataFrame:
    """Return ``prior_freqs`` plus the batches in ``counts``, or minus them if ``sign`` is -1."""
    n_batches = counts.agg(F.count_distinct("batch_id")).scalar()
    return (
        counts.select("term", F.lit(sign).alias("batch_freq"))
        .union(prior_freqs.select("term", "batch_freq"))
        .groupBy("term")
        .agg(F.sum("batch_freq").alias("batch_freq"))
        .withColumn("n_batches", _get_batch_count(prior_freqs) + sign * n_batches)
    )


def read_running_weights(spark: SparkSession, output_folder: str) -> DataFrame:
    """Return the weighted terms of every batch."""
    return _weight_table(spark, output_folder).read()


def _get_batch_count(frequencies: DataFrame):
    return F.coalesce(frequencies.agg(F.max("n_batches")).scalar(), F.lit(0))


def _weight_table(spark: SparkSession, output_folder: str) -> BatchTable:
    return BatchTable(spark, f"{output_folder}/weights", WEIGHT_SCHEMA)
