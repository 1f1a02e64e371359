"""Parsing and validation for the word-count catalog and track metadata."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lyrictide.functions import lines
from lyrictide.functions.evaluation import evaluate_once
from lyrictide.operators.ranking import latest_per_key
from lyrictide.operators.vocabulary import (
    Vocabulary,
    parse_first_header,
    parse_distinct_values,
)
from lyrictide.runtime import checkpointed


def validate_track_lines(catalog_lines: DataFrame, header_length: int) -> DataFrame:
    """Return each track line with its parsed ``fields`` and error in ``fault`` (null if valid)."""
    line = F.col("line_text")
    return (
        _extract_line_content(catalog_lines.filter(line.startswith(lines.TRACK_PREFIX)))
        .withColumn("fields", evaluate_once(lines.parse_track_line(line)))
        .withColumn(
            "fault", lines.track_line_error(line, F.col("fields"), header_length)
        )
    )


def get_valid_track_lines(
    catalog_lines: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return ``line_no``, ``track_id``, ``indices`` and ``counts`` for each valid track line."""
    validated = validate_track_lines(catalog_lines, vocabulary.header_length)
    return validated.filter(F.col("fault").isNull()).select("line_no", "fields.*")


def last_line_per_track(rows: DataFrame) -> DataFrame:
    """Deduplicate by ``track_id``, keeping the row with the highest ``line_no``."""
    return latest_per_key(rows, ["track_id"], "line_no")


def get_latest_tracks(catalog_lines: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the last valid line for each track across all catalog files."""
    return last_line_per_track(get_valid_track_lines(catalog_lines, vocabulary))


def drop_excluded(tracks: DataFrame, exclusion_lines: DataFrame) -> DataFrame:
    """Drop tracks whose id exactly matches a line in the exclusion list."""
    return tracks.join(
        parse_distinct_values(exclusion_lines, "track_id"), "track_id", "left_anti"
    )


def track_term_counts(
    tracks: DataFrame, vocabulary: Vocabulary, *term_columns: str
) -> DataFrame:
    """Return ``track_id``, ``term_id``, ``tf`` and ``term_columns`` for in-vocabulary terms."""
    return (
        _explode_pairs(tracks)
        .join(
            vocabulary.lookup("source_term_id", "term_id", *term_columns),
            "source_term_id",
        )
        .select("track_id", "term_id", "tf", *term_columns)
    )


def compute_pruning_losses(tracks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each pruned term's track count, occurrence count and ``share`` of all occurrences."""
    term_stats = checkpointed(
        _explode_pairs(tracks)
        .groupBy("source_term_id")
        .agg(F.count("*").alias("n_tracks"), F.sum("tf").alias("occurrences"))
    )
    share = F.col("occurrences") / term_stats.agg(F.sum("occurrences")).scalar()
    return (
        vocabulary.header.filter(F.col("term_id").isNull())
        .select("source_term_id", "term", "pruned_as")
        .join(term_stats.withColumn("share", share), "source_term_id", "left")
        .fillna(0)
    )


def track_metadata(metadata_lines: DataFrame) -> DataFrame:
    """Return the ``artist`` and ``title`` for each ``track_id`` from its last complete line."""
    names = ("track_id", "artist", "title")
    fields = F.col("fields")
    complete_lines = (
        _extract_line_content(metadata_lines)
        .withColumn(
            "fields", evaluate_once(lines.parse_metadata_line(F.col("line_text")))
        )
        .filter(F.size(fields) == len(names))
        .select(
            "line_no", *[fields[index].alias(name) for index, name in enumerate(names)]
        )
    )
    return last_line_per_track(complete_lines).drop("line_no")


def find_unusable_tracks(
    tracks: DataFrame, vocabulary: Vocabulary, metadata: DataFrame
) -> DataFrame:
    """Return the tracks that can't be indexed, with ``no_lyrics`` and ``no_metadata`` flags."""
    tracks_with_lyrics = (
        track_term_counts(tracks, vocabulary).select("track_id").distinct()
    )
    return (
        tracks.select("track_id")
        .join(
            tracks_with_lyrics.withColumn("no_lyrics", F.lit(False)), "track_id", "left"
        )
        .join(
            metadata.select("track_id", F.lit(False).alias("no_metadata")),
            "track_id",
            "left",
        )
        .fillna(True)
        .filter(F.col("no_lyrics") | F.col("no_metadata"))
    )


def find_rejected_lines(
    catalog_lines: DataFrame, display_lines: DataFrame, metadata_lines: DataFrame
) -> DataFrame:
    """Return the malformed lines skipped by the index build, each with its ``reason``."""
    line = F.col("line_text")
    mapping_error = F.when(lines.parse_display_line(line).isNull(), "bad_mapping")
    metadata_error = F.when(~lines.is_complete_metadata(line), "incomplete")

    def select_rejected(source: str, validated: DataFrame) -> DataFrame:
        return validated.filter(F.col("fault").isNotNull() & (line != "")).select(
            F.lit(source).alias("source"),
            "line_no",
            F.col("fault").alias("reason"),
            line,
        )

    return (
        select_rejected(
            "catalog",
            validate_track_lines(
                catalog_lines, parse_first_header(catalog_lines).count()
            ),
        )
        .union(
            select_rejected(
                "display",
                _extract_line_content(display_lines).withColumn("fault", mapping_error),
            )
        )
        .union(
            select_rejected(
                "metadata",
                _extract_line_content(metadata_lines).withColumn(
                    "fault", metadata_error
                ),
            )
        )
    )


def _explode_pairs(tracks: DataFrame) -> DataFrame:
    pairs = F.inline(F.arrays_zip("indices", "counts")).alias("source_term_id", "tf")
    return tracks.select("track_id", pairs)


def _extract_line_content(file_lines: DataFrame) -> DataFrame:
    return file_lines.select(
        "line_no", lines.strip_carriage_return(F.col("line_text")).alias("line_text")
    )
