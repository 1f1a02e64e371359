"""Streaming upserts into tables keyed by message, author or track.

The keys never expire, so they are persisted in tables rather than in the state store. Each
micro-batch is reduced to one row per key before it is written, and records may arrive in any order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lyrictide.defaults import BATCH_SECONDS
from lyrictide.operators import catalog
from lyrictide.operators.messages import extract_messages
from lyrictide.operators.terms import count_terms_per_message
from lyrictide.operators.vocabulary import Vocabulary
from lyrictide.runtime import checkpointed
from lyrictide.sources.versions import UpsertTable, VersionedTable
from lyrictide.streaming.runner import start


def first_deliveries_table(spark: SparkSession, output_folder: str) -> UpsertTable:
    """Return the table of each message's first delivery and its delivery count."""

    def deduplicate_messages(df: DataFrame) -> DataFrame:
        fallback_key = F.when(F.col("message_id").isNull(), F.col("seq"))
        first_delivery = F.min_by(
            F.struct("seq", "message_id", "batch_id", "text"), "seq"
        )
        return (
            df.groupBy("message_id", fallback_key)
            .agg(first_delivery.alias("first"), F.sum("deliveries").alias("deliveries"))
            .select("first.*", "deliveries")
        )

    schema = (
        "seq bigint, message_id bigint, batch_id bigint, text string, deliveries bigint"
    )
    return UpsertTable(spark, f"{output_folder}/messages", schema, deduplicate_messages)


def start_delivery_deduplication(
    feed: DataFrame,
    output_folder: str,
    batch_seconds: int = BATCH_SECONDS,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Deduplicate messages by id, with no time limit between duplicate deliveries."""
    deliveries = extract_messages(feed, "id", batch_seconds=batch_seconds).select(
        "seq",
        F.col("id").alias("message_id"),
        "batch_id",
        "text",
        F.lit(1).alias("deliveries"),
    )
    table = first_deliveries_table(feed.sparkSession, output_folder)
    return start(
        deliveries.writeStream.foreachBatch(table.merge), output_folder, trigger_seconds
    )


def author_terms_table(spark: SparkSession, output_folder: str) -> UpsertTable:
    """Return the table of term counts per author."""

    def aggregate_term_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id", "term").agg(
            F.sum("tf").alias("tf"),
            F.sum("n_messages").alias("n_messages"),
            F.max("last_batch_id").alias("last_batch_id"),
        )

    schema = "user_id bigint, term string, tf bigint, n_messages bigint, last_batch_id bigint"
    return UpsertTable(
        spark, f"{output_folder}/author_terms", schema, aggregate_term_counts
    )


def start_author_terms(
    feed: DataFrame,
    vocabulary: Vocabulary,
    output_folder: str,
    batch_seconds: int = BATCH_SECONDS,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Add each message's terms to its author's running counts."""
    messages = extract_messages(
        feed.filter(F.col("user_id").isNotNull()), batch_seconds=batch_seconds
    )
    table = author_terms_table(feed.sparkSession, output_folder)

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        counts = count_terms_per_message(batch_df, ["user_id", "batch_id"], vocabulary)
        increments = {"n_messages": F.lit(1), "last_batch_id": F.col("batch_id")}
        table.merge(counts.withColumns(increments), epoch)

    return start(
        messages.writeStream.foreachBatch(process_batch), output_folder, trigger_seconds
    )


def catalog_frequencies_table(
    spark: SparkSession, output_folder: str
) -> VersionedTable:
    """Return the table of each term's ``df`` and ``total_tf`` over the tracks seen so far."""
    schema = "term_id int, term string, df bigint, total_tf bigint"
    return VersionedTable(spark, f"{output_folder}/frequencies", schema)


def start_catalog_frequencies(
    catalog_lines: DataFrame,
    vocabulary: Vocabulary,
    exclusion_lines: DataFrame,
    output_folder: str,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Add incoming tracks to the frequencies and retract the lines they replace."""
    spark = catalog_lines.sparkSession
    frequencies = catalog_frequencies_table(spark, output_folder)
    schema = "track_id string, line_no bigint, indices array<int>, counts array<bigint>"
    tracks = UpsertTable(
        spark, f"{output_folder}/tracks", schema, catalog.last_line_per_track
    )

    def compute_deltas(track_lines: DataFrame, sign: int) -> DataFrame:
        counts = catalog.track_term_counts(track_lines, vocabulary, "term")
        return counts.select("term_id", "term", F.lit(sign), F.col("tf") * sign)

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        incoming = tracks.merge(catalog.drop_excluded(batch_df, exclusion_lines), epoch)
        existing = checkpointed(
            tracks.look_up(incoming.select("track_id"), before=epoch)
        )
        latest = catalog.last_line_per_track(existing.unionByName(incoming))
        combined = (
            frequencies.read(before=epoch)
            .union(compute_deltas(existing, -1))
            .union(compute_deltas(latest, 1))
        )
        totals = combined.groupBy("term_id", "term").agg(
            F.sum("df").alias("df"), F.sum("total_tf").alias("total_tf")
        )
        frequencies.write(totals.filter(F.col("df") > 0), epoch)

    valid_lines = catalog.get_valid_track_lines(catalog_lines, vocabulary)
    return start(
        valid_lines.writeStream.foreachBatch(process_batch),
        output_folder,
        trigger_seconds,
    )
