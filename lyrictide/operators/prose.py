"""Convert raw text to the catalog's bag-of-words format: a header and per-document term counts.

Documents are scanned twice, first to select the terms and then to count them per document. This is
cheaper than caching every token between the two passes, and only distinct tokens are stemmed.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lyrictide.defaults import HEADER_TERMS
from lyrictide.functions import lines
from lyrictide.functions.stemming import stem
from lyrictide.functions.text import tokenize_document
from lyrictide.operators.ranking import most_frequent, top_k_exact
from lyrictide.runtime import broadcast_if_small, checkpointed


@dataclass(frozen=True)
class BagsOfWords:
    """A ``header`` of the most frequent stems, and their ``counts`` per ``doc_id``."""

    header: DataFrame
    counts: DataFrame


def build_bags_of_words(
    documents: DataFrame, n_terms: int = HEADER_TERMS
) -> BagsOfWords:
    """Select the ``n_terms`` most frequent stems in ``documents`` and count them per document."""
    tokens = documents.select(
        "doc_id", F.explode(tokenize_document("text")).alias("token")
    )
    token_counts = checkpointed(
        tokens.groupBy("token").count().withColumn("term", stem("token"))
    )
    terms = (
        token_counts.filter(F.col("term") != "")
        .groupBy("term")
        .agg(
            most_frequent("token", "count").alias("display"),
            F.sum("count").alias("occurrences"),
        )
    )
    top_terms = terms.orderBy(F.desc("occurrences"), "term").limit(n_terms)
    ranked_terms = top_k_exact(top_terms, [], F.col("occurrences"), "term", n_terms)
    header = checkpointed(ranked_terms.withColumnRenamed("position", "source_term_id"))

    token_lookup = token_counts.join(broadcast_if_small(header, n_terms), "term")
    token_lookup = checkpointed(token_lookup.select("token", "source_term_id"))
    counts = (
        tokens.join(broadcast_if_small(token_lookup), "token")
        .groupBy("doc_id", "source_term_id")
        .agg(F.count("*").alias("tf"))
    )
    return BagsOfWords(header, counts)


def build_header_report(bags: BagsOfWords) -> DataFrame:
    """Return each header term with its ``occurrences`` and document frequency (``n_docs``)."""
    doc_frequencies = bags.counts.groupBy("source_term_id").agg(
        F.count("*").alias("n_docs")
    )
    return bags.header.join(doc_frequencies, "source_term_id").select(
        "source_term_id", "term", "display", "occurrences", "n_docs"
    )


def format_catalog_lines(bags: BagsOfWords) -> DataFrame:
    """Return the lines of a catalog file. The first partition contains only the header."""

    def collect_sorted(value_column: str):
        return F.sort_array(
            F.collect_list(F.struct("source_term_id", value_column))
        ).alias("entries")

    header = bags.header.agg(collect_sorted("term")).select(
        lines.format_header_line(F.col("entries.term"))
    )
    track_line = lines.format_track_line(
        F.col("doc_id"), F.col("entries.source_term_id"), F.col("entries.tf")
    )
    tracks = bags.counts.groupBy("doc_id").agg(collect_sorted("tf")).select(track_line)
    return header.union(tracks).toDF("value")


def format_display_lines(bags: BagsOfWords) -> DataFrame:
    """Return the lines of the display-word file that accompanies ``format_catalog_lines``."""
    return bags.header.select(
        lines.format_display_line(F.col("term"), F.col("display")).alias("value")
    )
