"""Time bucketing. Batches are aligned to the Unix epoch, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lyrictide.defaults import BATCH_SECONDS


def get_batch_id(
    timestamp: Column | str, batch_seconds: Column | int = BATCH_SECONDS
) -> Column:
    """Return the id of the batch that contains ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / batch_seconds)


def last_closed_batch_id(
    timestamp: Column | str, batch_seconds: int = BATCH_SECONDS
) -> Column:
    """Return the id of the latest closed batch as of ``timestamp``."""
    return get_batch_id(timestamp, batch_seconds) - 1


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1_000_000
