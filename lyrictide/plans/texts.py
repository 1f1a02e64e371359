"""Queries that build a catalog or an index from raw text documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyrictide.functions.lines import TRACK_PREFIX
from lyrictide.jobs import indexing
from lyrictide.operators import prose
from lyrictide.runtime import new_work_folder
from lyrictide.sources.tables import Tables


def build_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a catalog header from the documents' 5,000 most frequent stems and display words."""
    return prose.build_header_report(
        prose.build_bags_of_words(Tables(spark, sf_dir).read("documents"))
    )


def export_bag_of_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the documents as catalog files and return the written lines."""
    documents = Tables(spark, sf_dir).read("documents")
    catalog_folder, _ = indexing.export_catalog(documents, new_work_folder(spark))
    return spark.read.text(catalog_folder).toDF("line_text")


def build_index_from_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index the documents directly and return the postings, one row per document and term."""
    tables = Tables(spark, sf_dir)
    index = indexing.build_index_from_texts(
        tables.read("documents"), tables.read("stopword_lines"), new_work_folder(spark)
    )
    doc_id = (
        F.substr("track_id", F.lit(len(TRACK_PREFIX) + 1))
        .cast("bigint")
        .alias("doc_id")
    )
    return index.postings("term").select(doc_id, "term_id", "term", "weight", "norm")
