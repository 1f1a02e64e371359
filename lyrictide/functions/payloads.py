"""Decode, parse and extract fields from the JSON payloads of feed records."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lyrictide.defaults import BoundingBox

# Top-level fields that a job can request. Unrequested fields are never materialized.
FIELD_TYPES = {
    "text": "string",
    "id": "bigint",
    "created_at": "string",
    "lang": "string",
    "coordinates": "struct<coordinates: array<double>>",
}
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
UTC_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def parse_envelope(payload: Column, fields: Iterable[str]) -> Column:
    """Parse ``payload`` inside an envelope so that ``unwrap_envelope`` can validate it.

    Spark's parser stops after the first value and ignores trailing content. The payload is
    therefore wrapped in an array between two sentinels, which are the first and third elements
    only if it is exactly one JSON value. The sentinel is the payload's own hash, so the payload
    cannot contain it.
    """
    fields_ddl = "".join(f"{name}: {FIELD_TYPES[name]}, " for name in fields)
    sentinel = F.concat(F.lit('{"seal":"'), _payload_checksum(payload), F.lit('"}'))
    envelope = F.concat(
        F.lit('{"items":['), F.concat_ws(",", sentinel, payload, sentinel), F.lit("]}")
    )
    schema = f"items array<struct<{fields_ddl}seal: string>>, corrupt string"
    return F.from_json(envelope, schema, STRICT_JSON_OPTIONS)


def unwrap_envelope(envelope: Column, payload: Column) -> Column:
    """Return the parsed fields, or null if the payload is not exactly one complete JSON object."""
    leading, parsed, trailing = (F.get(envelope["items"], i) for i in range(3))
    sentinels_match = (leading["seal"] == _payload_checksum(payload)) & (
        trailing["seal"] == leading["seal"]
    )
    return F.when(envelope["corrupt"].isNull() & sentinels_match, parsed)


def _payload_checksum(payload: Column) -> Column:
    return F.hex(F.xxhash64(payload))


def deleted_message_id(payload: Column) -> Column:
    """Return the message id if a well-formed payload is a deletion notice, otherwise null."""
    notice = F.from_json(
        payload, "delete struct<status: struct<id: bigint>>", STRICT_JSON_OPTIONS
    )
    return notice["delete"]["status"]["id"]


def is_keep_alive(payload: Column) -> Column:
    """Check whether a record is a keep-alive (null or empty payload)."""
    return payload.isNull() | (payload == "")


def repair_utf8(raw: Column) -> Column:
    """Decode bytes as UTF-8, replacing each maximal invalid subsequence with one U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def needs_repair(raw: Column) -> Column:
    """Check for invalid UTF-8 that ``repair_utf8`` would replace; false for null."""
    return F.coalesce(~F.is_valid_utf8(raw.cast("string")), F.lit(False))


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a timestamp like ``2024-03-09T23:13:09Z``; null for other formats or invalid dates."""
    return F.when(text.rlike(UTC_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def may_have_point(payload: Column) -> Column:
    """Pre-filter payloads without parsing: one with a point must contain a JSON array."""
    return payload.contains("[")


def longitude(coordinates: Column) -> Column:
    """Return the longitude (first coordinate) of a payload's point."""
    return F.get(coordinates["coordinates"], 0)


def latitude(coordinates: Column) -> Column:
    """Return the latitude (second coordinate) of a payload's point."""
    return F.get(coordinates["coordinates"], 1)


def in_area(coordinates: Column, area: BoundingBox) -> Column:
    """Check whether a payload's point has exactly two coordinates and lies within ``area``."""
    return (
        (F.array_size(coordinates["coordinates"]) == 2)
        & longitude(coordinates).between(area.west, area.east)
        & latitude(coordinates).between(area.south, area.north)
    )
