"""Parse raw feed records into messages and assign themes, for both batch and streaming input."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lyrictide.defaults import BATCH_SECONDS, SERVICE_AREA, THEME_WORDS, BoundingBox
from lyrictide.functions import payloads
from lyrictide.functions.clock import get_batch_id
from lyrictide.functions.evaluation import evaluate_once
from lyrictide.functions.themes import match_themes
from lyrictide.runtime import shuffle_partitions

STATUSES = ("message", "textless", "malformed", "blank")


def decode(records: DataFrame, *fields: str) -> DataFrame:
    """Parse each record's ``payload`` and add ``status``, ``text`` and the requested ``fields``.

    No record is dropped and none can fail the job. ``text`` is null unless the status is
    ``message``; the other fields are null for blank and malformed records.
    """
    payload, fields = F.col("payload"), ("text", *fields)
    envelope = payloads.parse_envelope(payload, fields)
    parsed = F.col("parsed")
    status = (
        F.when(payloads.is_keep_alive(payload), "blank")
        .when(parsed.isNull(), "malformed")
        .when(parsed["text"].isNull(), "textless")
        .otherwise("message")
    )
    return (
        records.withColumn("envelope", evaluate_once(envelope))
        .withColumn("parsed", payloads.unwrap_envelope(F.col("envelope"), payload))
        .select(
            *records.columns,
            status.alias("status"),
            *[f"parsed.{name}" for name in fields],
        )
    )


def with_batch_id(records: DataFrame, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Add the ``batch_id`` of the batch in which each record arrived."""
    return records.withColumn("batch_id", get_batch_id("arrived_at", batch_seconds))


def extract_messages(
    records: DataFrame, *fields: str, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Return the decoded records that have non-null ``text``, with their ``batch_id``."""
    return decode(with_batch_id(records, batch_seconds), *fields).filter(
        F.col("text").isNotNull()
    )


def iter_spans_newest_first(
    records: DataFrame,
    batch_seconds: int = BATCH_SECONDS,
    initial_batches: int = 2,
    growth_factor: int = 16,
) -> Iterator[DataFrame]:
    """Split a stored feed into one or more growing, batch-aligned time spans, newest first.

    A search for the latest matching batch can stop early, and each span scans only its own files.
    """
    batch_id = get_batch_id("arrived_at", batch_seconds)
    min_batch_id, max_batch_id = records.agg(F.min(batch_id), F.max(batch_id)).first()
    n_batches = initial_batches
    while max_batch_id is not None and max_batch_id - n_batches >= min_batch_id:
        max_batch_id -= n_batches
        is_newer = F.col("arrived_at") >= F.timestamp_seconds(
            F.lit((max_batch_id + 1) * batch_seconds)
        )
        span = records.filter(is_newer)
        if n_batches == initial_batches:
            # Repartition because the first span covers few files, which would leave most cores idle.
            span = span.repartition(shuffle_partitions(records.sparkSession))
        yield span
        records = records.filter(~is_newer)
        n_batches = n_batches * growth_factor
    yield records


def route_themes(messages: DataFrame, words: Sequence[str] = THEME_WORDS) -> DataFrame:
    """Explode to one row per matching ``theme``; rows without text get the general theme."""
    exploded = messages.withColumn(
        "theme", F.explode(match_themes(F.col("text"), words))
    )
    return exploded.filter(F.col("theme").isNotNull())


def filter_by_area(decoded: DataFrame, area: BoundingBox = SERVICE_AREA) -> DataFrame:
    """Filter to records sent from within ``area``. Requires decoded ``coordinates``."""
    return decoded.filter(payloads.in_area(F.col("coordinates"), area))


def with_region(decoded: DataFrame, degrees: int = 10) -> DataFrame:
    """Add ``west`` and ``south``, the corner of the grid cell containing the record's point."""
    point = F.col("coordinates")
    corners = {"west": payloads.longitude(point), "south": payloads.latitude(point)}
    return decoded.withColumns(
        {
            name: (F.floor(value / degrees) * degrees).cast("int")
            for name, value in corners.items()
        }
    )
