"""Helper for starting a streaming query with a checkpoint location and trigger."""

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(
    writer: DataStreamWriter, folder: str, trigger_seconds: int | None
) -> StreamingQuery:
    """Start a query that triggers every ``trigger_seconds``, or uses ``availableNow`` if None."""
    if trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.option("checkpointLocation", f"{folder}/checkpoint").start()
