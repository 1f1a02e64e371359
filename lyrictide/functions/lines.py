"""Parse, validate and format the lines of the index's input files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Catalog: "%term,term,..." and "T...,unused,index:count,...".
HEADER_PREFIX = "%"
TRACK_PREFIX = "T"
TRACK_LINE_PATTERN = r"^[^,]*+,[^,]*+(?:,\d{1,9}+:\d{1,9}+)*+\z"

# Display words: "stem<SEP>word". Metadata: "track id<SEP>song id<SEP>artist<SEP>title".
SEPARATOR = "<SEP>"
METADATA_LINE_PATTERN = r"(?s)^(.+)<SEP>.+<SEP>(.+)<SEP>(.+)\z"

# IDF values: one decimal number.
IDF_LINE_PATTERN = r"^\s*\+?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def strip_carriage_return(line: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def parse_header_terms(line: Column) -> Column:
    """Return the terms of a header line, in order."""
    return F.split(F.substr(line, F.lit(len(HEADER_PREFIX) + 1)), ",")


def parse_track_line(line: Column) -> Column:
    """Parse a track line into ``track_id``, ``indices`` and ``counts``; null if malformed."""
    pairs = F.substr(line, F.length(F.substring_index(line, ",", 2)) + 1)

    def extract_numbers(strip_pattern: str, element_type: str) -> Column:
        values = F.array_remove(
            F.split(F.regexp_replace(pairs, strip_pattern, ""), ","), ""
        )
        return values.cast(f"array<{element_type}>")

    fields = F.struct(
        F.substring_index(line, ",", 1).alias("track_id"),
        extract_numbers(r":\d+", "int").alias("indices"),
        extract_numbers(r"\d+:", "bigint").alias("counts"),
    )
    return F.when(line.rlike(TRACK_LINE_PATTERN), fields)


def track_line_error(line: Column, fields: Column, header_length: int) -> Column:
    """Return the first validation error code for a track line; null if it is valid."""
    indices = fields["indices"]
    out_of_range = (F.array_min(indices) < 1) | (F.array_max(indices) > header_length)
    return (
        F.when(~line.contains(","), "too_few_fields")
        .when(fields.isNull(), "bad_pair")
        .when(out_of_range, "index_out_of_range")
        .when(F.array_min(fields["counts"]) == 0, "zero_count")
        .when(F.size(F.array_distinct(indices)) < F.size(indices), "repeated_index")
    )


def parse_display_line(line: Column) -> Column:
    """Split a line on its first separator into ``term`` and ``display``; null if either is empty."""
    term = F.substring_index(line, SEPARATOR, 1)
    display = F.substr(line, F.length(term) + len(SEPARATOR) + 1)
    fields = F.struct(term.alias("term"), display.alias("display"))
    return F.when((term != "") & (display != ""), fields)


def is_complete_metadata(line: Column) -> Column:
    """Check whether a metadata line has four non-empty fields."""
    return line.rlike(METADATA_LINE_PATTERN)


def parse_metadata_line(line: Column) -> Column:
    """Parse a metadata line into ``[track_id, artist, title]``, or ``[line]`` if it is incomplete.

    Extra separators become part of the earliest field. Lines never contain a newline, so it is
    safe to use as a temporary delimiter.
    """
    return F.split(F.regexp_replace(line, METADATA_LINE_PATTERN, "$1\n$2\n$3"), "\n")


def parse_idf_line(line: Column) -> Column:
    """Parse a line of the IDF file as a double; null if malformed."""
    return F.when(line.rlike(IDF_LINE_PATTERN), line.try_cast("double"))


def format_header_line(terms: Column) -> Column:
    """Format an array of terms as a catalog header."""
    return F.concat(F.lit(HEADER_PREFIX), F.array_join(terms, ","))


def format_track_line(numeric_id: Column, indices: Column, counts: Column) -> Column:
    """Format parallel index and count arrays as the catalog line for track ``T<numeric_id>``."""
    pairs = F.zip_with(
        indices, counts, lambda index, count: F.concat_ws(":", index, count)
    )
    return F.concat(
        F.lit(TRACK_PREFIX), F.concat_ws(",", numeric_id, numeric_id, pairs)
    )


def format_display_line(term: Column, display: Column) -> Column:
    """Format a stem and its display word as one line."""
    return F.concat_ws(SEPARATOR, term, display)
