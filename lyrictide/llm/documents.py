"""Document keys and output conventions shared by the corpus operators.

* A document is identified by its ``doc_id`` and its text, so ids may be null or duplicated.
  Documents are ordered by id, nulls last, and then by a hash of the text.
* A null text is treated as an empty string.
* Input columns pass through unchanged, whatever their names, unless a result column of the same
  name replaces them.
* An empty input produces an empty result with the usual schema.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lyrictide.functions.evaluation import let
from lyrictide.runtime import broadcast_if_small, checkpointed

DOC_KEY = ["doc_no", "doc_hash"]
NULL_ID_SENTINEL = 2**63 - 1
# The number of array elements that use about as much memory as one short row.
ITEMS_PER_ROW = 4


def add_doc_key(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Select ``DOC_KEY``, ``text`` and ``extra_cols``, nesting the other columns in ``rest``."""
    col_names = [name.lower() for name in docs.columns]
    renamed = docs.select("*", *extra_cols.values()).toDF(
        *[f"_{i}" for i in range(len(col_names))], *extra_cols
    )
    doc_id = F.col(f"_{col_names.index('doc_id')}").cast("bigint")
    text = F.col(f"_{col_names.index('text')}").cast("string")
    return renamed.select(
        F.coalesce(doc_id, F.lit(NULL_ID_SENTINEL)).alias("doc_no"),
        F.xxhash64(text).alias("doc_hash"),
        text.alias("text"),
        F.struct(
            *[f"_{i}" for i, name in enumerate(col_names) if name != "text"]
        ).alias("rest"),
        *extra_cols,
    )


def restore_doc_columns(
    keyed_docs: DataFrame, docs: DataFrame, **result_cols: Column
) -> DataFrame:
    """Restore the original columns of rows from ``add_doc_key(docs)`` and add ``result_cols``."""
    result_cols = {"text": F.col("text")} | result_cols
    col_names = [name.lower() for name in docs.columns]
    original_cols = [
        result_cols.get(name.lower(), F.col(f"rest._{i}")).alias(name)
        for i, name in enumerate(docs.columns)
    ]
    new_cols = [
        value.alias(name)
        for name, value in result_cols.items()
        if name not in col_names
    ]
    return keyed_docs.select(*original_cols, *new_cols)


def join_annotations(
    df: DataFrame, annotations: DataFrame, on: Sequence[str] = DOC_KEY
) -> DataFrame:
    """Checkpoint ``annotations`` and left-join them to ``df``.

    Annotations hold numbers and numeric arrays. They are broadcast if their estimated size is
    small, which avoids shuffling the texts.
    """
    annotations = checkpointed(annotations)
    array_sizes = [
        F.size(name) for name, dtype in annotations.dtypes if dtype.startswith("array")
    ]
    size_in_rows = (
        annotations.agg(F.sum(1 + sum(array_sizes, F.lit(0)) / ITEMS_PER_ROW)).first()[
            0
        ]
        or 0
    )
    return df.join(broadcast_if_small(annotations, size_in_rows), list(on), "left")


def to_doc_id(doc_no: Column) -> Column:
    """Convert ``doc_no`` back to a ``doc_id``, mapping the sentinel to null."""
    return F.nullif(doc_no, F.lit(NULL_ID_SENTINEL))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def alphanumeric_words(text: Column) -> Column:
    """Split ``text`` into lowercase alphanumeric words; a null text gives an empty array."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return F.array_remove(words, "")


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the zero-based ``line_numbers``; a null array leaves ``text`` unchanged."""

    def join_remaining_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")

    return F.when(line_numbers.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction, so that ties compare exactly as integers."""
    if not 0 < threshold <= 1:
        raise ValueError(f"A threshold must be above 0 and at most 1, not {threshold}.")
    return Fraction(threshold).limit_denominator(10_000)
