"""Remove lines that are exact or near duplicates of an earlier line in the corpus."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lyrictide.llm.documents import (
    DOC_KEY,
    add_doc_key,
    restore_doc_columns,
    join_annotations,
    remove_lines,
)
from lyrictide.llm.set_join import find_earlier_matches
from lyrictide.sources.scratch import Scratch


def dedup_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove duplicate lines from ``text`` and add their 0-based indices as ``removed_lines``.

    Lines are compared as sets of lowercase words. A line is removed if its Jaccard similarity to
    any earlier line is at least ``threshold``. The earlier line can be in any document and may
    itself have been removed. The similarity join is exact and uses only built-in functions.

    Lines without words are kept, so null and empty texts are unchanged. Long texts and lines are
    not truncated. A document with every line removed is kept with an empty text. Rows with the same
    id and text count as one document and get the same result. See ``documents`` for the ordering of
    duplicate and null ids, and for handling of other columns and empty tables.
    """
    keyed_docs = add_doc_key(docs)
    lines = keyed_docs.select(
        *DOC_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    with Scratch(docs.sparkSession) as scratch:
        words = line_words(F.col("line"))
        duplicates = find_earlier_matches(
            lines, [*DOC_KEY, "line_no"], words, threshold, scratch
        )
        removals = duplicates.groupBy(*DOC_KEY).agg(
            F.collect_list("line_no").alias("removed")
        )
        keyed_docs = join_annotations(keyed_docs, removals)
    return restore_doc_columns(
        keyed_docs,
        docs,
        text=remove_lines(F.col("text"), F.col("removed")),
        removed_lines=F.coalesce(F.sort_array("removed"), F.array().cast("array<int>")),
    )


def line_words(line: Column) -> Column:
    """Lowercase a line and split it into words on ASCII whitespace."""
    # Most lines use only spaces as separators and can skip the regex split.
    has_other_whitespace = reduce(or_, map(line.contains, "\t\v\f\r"))
    regex_tokens = F.split(F.lower(line), r"\s")
    tokens = F.when(has_other_whitespace, regex_tokens).otherwise(
        F.split(F.lower(line), " ")
    )
    return F.array_remove(tokens, "")
