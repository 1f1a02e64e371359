"""The vocabulary: the catalog header terms used for matching."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lyrictide.functions import lines
from lyrictide.functions.stemming import stem
from lyrictide.functions.text import is_matchable_term
from lyrictide.operators.ranking import latest_per_key
from lyrictide.runtime import broadcast_if_small, checkpointed


@dataclass(frozen=True)
class Vocabulary:
    """A pruned catalog header with its total and retained term counts.

    ``header`` has one row per header term. ``term_id`` is null for pruned terms and is a
    zero-based index for the ``width`` retained terms.
    """

    header: DataFrame
    header_length: int
    width: int

    @classmethod
    def of(cls, header: DataFrame) -> "Vocabulary":
        """Create a vocabulary from the stored or checkpointed output of ``prune_header``."""
        header_length, width = header.agg(F.count("*"), F.count("term_id")).first()
        return cls(header, header_length, width)

    @property
    def terms(self) -> DataFrame:
        """The header rows retained after pruning."""
        return self.header.filter(F.col("term_id").isNotNull())

    def lookup(self, *columns: str) -> DataFrame:
        """Return ``columns`` of the retained terms as a lookup table, broadcast if small enough."""
        return broadcast_if_small(self.terms.select(*columns), self.width)

    def numbered(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add the ``term_id`` of each ``term``. Use a left join to keep out-of-vocabulary terms."""
        return df.join(self.lookup("term", "term_id"), "term", how)

    def named(self, df: DataFrame) -> DataFrame:
        """Add the ``term`` and the ``display`` word of each ``term_id``."""
        return df.join(self.lookup("term_id", "term", "display"), "term_id")


def parse_distinct_values(value_lines: DataFrame, output_column: str) -> DataFrame:
    """Return the distinct values from a file with one value per line."""
    return value_lines.select(
        lines.strip_carriage_return(F.col("line_text")).alias(output_column)
    ).distinct()


def stop_stems(stopword_lines: DataFrame) -> DataFrame:
    """Return the distinct stems of the stop words as ``term``."""
    words = stopword_lines.select(
        lines.strip_carriage_return(F.col("line_text")).alias("token")
    )
    return words.select(stem("token").alias("term")).distinct()


def parse_first_header(catalog_lines: DataFrame) -> DataFrame:
    """Parse the catalog's first header line into rows of ``source_term_id`` and ``term``."""
    header_terms = (
        catalog_lines.filter(F.col("line_text").startswith(lines.HEADER_PREFIX))
        .agg(
            lines.strip_carriage_return(F.min_by("line_text", "line_no")).alias("line")
        )
        .select(
            F.posexplode(lines.parse_header_terms(F.col("line"))).alias("place", "term")
        )
    )
    return header_terms.select((F.col("place") + 1).alias("source_term_id"), "term")


def parse_display_words(display_lines: DataFrame) -> DataFrame:
    """Return each ``term`` with the ``display`` word from its last valid line."""
    fields = lines.parse_display_line(
        lines.strip_carriage_return(F.col("line_text"))
    ).alias("fields")
    valid_lines = display_lines.select("line_no", fields).filter(
        F.col("fields").isNotNull()
    )
    return latest_per_key(
        valid_lines.select("line_no", "fields.*"), ["term"], "line_no"
    ).drop("line_no")


def prune_header(header: DataFrame, stopword_lines: DataFrame) -> DataFrame:
    """Assign each header term a ``term_id``, or record why it was pruned in ``pruned_as``."""
    stop_words = stop_stems(stopword_lines).withColumn("is_stop_word", F.lit(True))
    prune_reason = (
        F.when(F.col("is_stop_word"), "stop_word")
        .when(~is_matchable_term(F.col("term")), "not_plain_letters")
        .when(F.col("display").isNull(), "no_display_word")
    )
    # The unpartitioned window covers only one header line's terms, regardless of catalog size.
    running_count = F.count_if(prune_reason.isNull()).over(
        Window.orderBy("source_term_id")
    )
    return header.join(stop_words, "term", "left").select(
        F.when(prune_reason.isNull(), running_count - 1).cast("int").alias("term_id"),
        "source_term_id",
        "term",
        "display",
        prune_reason.alias("pruned_as"),
    )


def build_catalog_header(
    catalog_lines: DataFrame, display_lines: DataFrame, stopword_lines: DataFrame
) -> DataFrame:
    """Return the pruned catalog header with display words."""
    header = parse_first_header(catalog_lines).join(
        parse_display_words(display_lines), "term", "left"
    )
    return prune_header(header, stopword_lines)


def build_catalog_vocabulary(
    catalog_lines: DataFrame, display_lines: DataFrame, stopword_lines: DataFrame
) -> Vocabulary:
    """Build a catalog's vocabulary, for jobs that don't need track vectors."""
    return Vocabulary.of(
        checkpointed(build_catalog_header(catalog_lines, display_lines, stopword_lines))
    )


def parse_idf_lines(idf_lines: DataFrame) -> DataFrame:
    """Parse a file with one line per vocabulary term into rows of ``term_id`` and ``idf``."""
    return idf_lines.select(
        (F.row_number().over(Window.orderBy("line_no")) - 1).alias("term_id"),
        lines.parse_idf_line(F.col("line_text")).alias("idf"),
    )


def with_idf(header: DataFrame, idf: DataFrame) -> DataFrame:
    """Add each term's ``idf``, defaulting to 0 when missing."""
    return header.join(idf.select("term_id", "idf"), "term_id", "left").fillna(
        {"idf": 0.0}
    )
