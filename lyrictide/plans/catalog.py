"""Queries on the catalog files and the index built from them."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyrictide.defaults import MAX_TRACKS
from lyrictide.jobs import indexing
from lyrictide.operators import catalog
from lyrictide.operators import index as index_operators
from lyrictide.operators.vectors import VECTOR_COLUMNS, compute_document_frequencies
from lyrictide.operators.vocabulary import Vocabulary
from lyrictide.plans.common import (
    build_index_folder,
    build_index_from_tables,
    build_vocabulary_from_tables,
)
from lyrictide.runtime import checkpointed, new_work_folder
from lyrictide.sources.index_inputs import IndexInputs
from lyrictide.sources.stores import IndexStore
from lyrictide.sources.tables import Tables


def pruned_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the header terms used for matching, reindexed from 0, with their display words."""
    terms = build_vocabulary_from_tables(Tables(spark, sf_dir)).terms
    return terms.select("term_id", "source_term_id", "term", "display")


def catalog_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return vocabulary term counts from each track's last valid line, omitting excluded tracks."""
    tables = Tables(spark, sf_dir)
    vocabulary = build_vocabulary_from_tables(tables)
    return catalog.track_term_counts(
        _load_included_tracks(tables, vocabulary), vocabulary
    )


def track_metadata(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one artist and title per track ID, from its last complete metadata line."""
    return catalog.track_metadata(Tables(spark, sf_dir).read("metadata_lines"))


def catalog_idf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each term's document frequency and IDF in the current catalog, to refresh the IDF file."""
    tables = Tables(spark, sf_dir)
    vocabulary = build_vocabulary_from_tables(tables)
    frequencies = _compute_catalog_frequencies(tables, vocabulary)
    n_tracks = F.coalesce(frequencies.agg(F.max("n_texts")).scalar(), F.lit(0))
    all_terms = vocabulary.terms.join(frequencies, "term_id", "left").fillna({"df": 0})
    return all_terms.select("term_id", "term", "df", n_tracks.alias("n_tracks"), "idf")


def derive_exclusions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return tracks with no usable lyrics or no metadata, and write them as an exclusion list."""
    inputs = IndexInputs.from_tables(Tables(spark, sf_dir), derive=True)
    return indexing.derive_exclusions(inputs, new_work_folder(spark))


def rejected_input_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the quarantine table of malformed index input lines and their rejection reasons."""
    input_lines = map(
        Tables(spark, sf_dir).read, ("catalog_lines", "display_lines", "metadata_lines")
    )
    return indexing.quarantine_lines(*input_lines, new_work_folder(spark))


def build_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the index from the supplied files and read it back as one row per track and term."""
    index = build_index_from_tables(Tables(spark, sf_dir))
    return index.postings("term", "display").select(
        "track_id", "term_id", "term", "display", "weight", "norm", "artist", "title"
    )


def build_index_derived(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the index with an exclusion list and IDF values derived from the catalog."""
    inputs = IndexInputs.from_tables(Tables(spark, sf_dir), derive=True)
    index = indexing.build_index(inputs, new_work_folder(spark))
    return index.postings("idf").select("track_id", "term_id", "idf", "weight", "norm")


def index_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index the first catalog file, upsert the later files and return the outcome for each track."""
    inputs = IndexInputs.from_tables(Tables(spark, sf_dir))
    folder = new_work_folder(spark)
    is_first_file = F.col("file_no") == 1
    indexing.build_index(
        replace(inputs, catalog=inputs.catalog.filter(is_first_file)), folder
    )
    updates = inputs.catalog.filter(~is_first_file)
    return indexing.upsert_index(updates, inputs.metadata, inputs.exclusions, folder)


def track_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one sparse vector per indexed track, for loading into a similarity service."""
    index = build_index_from_tables(Tables(spark, sf_dir))
    return index.tracks.select(
        "track_id", F.lit(index.vocabulary.width).alias("width"), *VECTOR_COLUMNS
    )


def capped_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the tracks loaded when the index size is capped to limit scoring cost."""
    index = IndexStore(spark, build_index_folder(Tables(spark, sf_dir))).load(
        max_tracks=MAX_TRACKS
    )
    n_terms = F.size("term_ids").alias("n_terms")
    return index.tracks.select("track_id", "artist", "title", n_terms, "norm")


def idf_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much each track's vector would change if IDF were recomputed from the catalog."""
    tables = Tables(spark, sf_dir)
    index = build_index_from_tables(tables)
    return index_operators.compute_idf_drift(
        index, _compute_catalog_frequencies(tables, index.vocabulary)
    )


def pruning_losses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each pruned header term with its pruning reason and the loss in lyrics coverage."""
    tables = Tables(spark, sf_dir)
    vocabulary = build_vocabulary_from_tables(tables)
    return catalog.compute_pruning_losses(
        _load_included_tracks(tables, vocabulary), vocabulary
    )


def _load_included_tracks(tables: Tables, vocabulary: Vocabulary) -> DataFrame:
    tracks = catalog.get_latest_tracks(tables.read("catalog_lines"), vocabulary)
    return catalog.drop_excluded(tracks, tables.read("exclusion_lines"))


def _compute_catalog_frequencies(tables: Tables, vocabulary: Vocabulary) -> DataFrame:
    tracks = checkpointed(_load_included_tracks(tables, vocabulary))
    return checkpointed(
        compute_document_frequencies(
            catalog.track_term_counts(tracks, vocabulary), "track_id"
        )
    )
