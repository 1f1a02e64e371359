"""Input files for building an index."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lyrictide.defaults import ENGLISH_STOP_WORDS
from lyrictide.sources.tables import Tables
from lyrictide.sources.text_files import create_lines_df, read_lines


@dataclass(frozen=True)
class IndexInputs:
    """Numbered lines of each input file. The build derives ``exclusions`` or ``idf`` if omitted."""

    catalog: DataFrame
    display: DataFrame
    stopwords: DataFrame
    metadata: DataFrame
    exclusions: DataFrame | None = None
    idf: DataFrame | None = None

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        catalog: Sequence[str],
        display: str,
        metadata: str,
        stopwords: str | None = None,
        exclusions: str | None = None,
        idf: str | None = None,
    ) -> "IndexInputs":
        """Read LF or CRLF text files. Later ``catalog`` files take precedence over earlier ones."""
        return cls(
            read_lines(spark, catalog),
            read_lines(spark, display),
            (
                read_lines(spark, stopwords)
                if stopwords
                else create_lines_df(spark, ENGLISH_STOP_WORDS)
            ),
            read_lines(spark, metadata),
            read_lines(spark, exclusions) if exclusions else None,
            read_lines(spark, idf) if idf else None,
        )

    @classmethod
    def from_tables(cls, tables: Tables, derive: bool = False) -> "IndexInputs":
        """Read the inputs from their tables, omitting exclusions and IDF if ``derive`` is set."""
        return cls(
            tables.read("catalog_lines"),
            tables.read("display_lines"),
            tables.read("stopword_lines"),
            tables.read("metadata_lines"),
            None if derive else tables.read("exclusion_lines"),
            None if derive else tables.read("idf_lines"),
        )
