"""Setup steps shared by the named queries."""

from pyspark.sql import DataFrame

from lyrictide.jobs.indexing import build_index
from lyrictide.operators.index import Index
from lyrictide.operators.suggestions import (
    GROUP_KEYS,
    build_query_vectors,
    count_theme_terms,
)
from lyrictide.operators.vocabulary import Vocabulary, build_catalog_vocabulary
from lyrictide.runtime import checkpointed, new_work_folder
from lyrictide.sources.index_inputs import IndexInputs
from lyrictide.sources.tables import Tables


def build_vocabulary_from_tables(tables: Tables) -> Vocabulary:
    """Return the catalog's vocabulary."""
    return build_catalog_vocabulary(
        tables.read("catalog_lines"),
        tables.read("display_lines"),
        tables.read("stopword_lines"),
    )


def build_index_from_tables(tables: Tables, folder: str | None = None) -> Index:
    """Build the index from the supplied files in ``folder``, which defaults to a new work folder."""
    return build_index(
        IndexInputs.from_tables(tables), folder or new_work_folder(tables.spark)
    )


def build_index_folder(tables: Tables) -> str:
    """Build the index in a new work folder and return the path for downstream jobs to load."""
    folder = new_work_folder(tables.spark)
    build_index_from_tables(tables, folder)
    return folder


def build_theme_vectors(tables: Tables, vocabulary: Vocabulary) -> DataFrame:
    """Build a query vector for each batch and theme in the feed."""
    counts = count_theme_terms(tables.read("feed_records"), vocabulary)
    return checkpointed(build_query_vectors(counts, GROUP_KEYS, vocabulary))
