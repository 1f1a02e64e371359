"""Quality filtering based on text metrics and per-host boilerplate removal.

Boilerplate such as menus, footers and banners recurs across documents from the same host. These
lines are detected by document frequency and removed. Documents that were mostly boilerplate are
rejected.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lyrictide.functions.evaluation import let, evaluate_once
from lyrictide.llm.batches import apply_text_kernel, struct_array
from lyrictide.llm.documents import (
    DOC_KEY,
    add_doc_key,
    restore_doc_columns,
    text_or_empty,
    join_annotations,
    remove_lines,
)
from lyrictide.llm.words import WordSpans, byte_class, mix64
from lyrictide.runtime import broadcast_if_small, checkpointed
from lyrictide.sources.scratch import Scratch

SYMBOL_BYTES = byte_class(rb"[#*$%&|<>]")
CONTINUATION_BYTES = byte_class(rb"[\x80-\xBF]")
REPEAT_WINDOW = 3
METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_repeat_words bigint"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for removing boilerplate lines and rejecting documents.

    A line is removed if it appears in more than ``max_documents`` of a host's documents, or in more
    than ``max_host_share`` of them and at least ``min_documents``. A document is rejected if these
    lines exceed ``max_removed_share`` of its characters, if it has fewer than ``min_words``, or if
    more than ``max_repeat_percent`` of its words are in repeated n-grams. Values exactly at a limit
    pass.
    """

    max_documents: int = 100
    max_host_share: float = 0.01
    min_documents: int = 5
    max_removed_share: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50


def evaluate_quality(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and add quality metrics and flags for the input text.

    Words are split on ASCII whitespace. The added columns are ``n_words``; ``word_chars``, the
    code points in words; ``n_symbols``; ``n_dup_lines``, the non-blank lines that duplicate an
    earlier one; ``n_repeat_words``, the words in trigrams that occur more than once;
    ``base_failed``; ``n_lines_removed``; ``n_chars_removed``; ``depleted``; and ``kept``.

    Null and empty texts have no words and fail; long texts are not truncated. Null hosts count as
    one host. Rows with the same id, text and host count as one document and get the same result.
    See ``documents`` for handling of null ids, other columns and empty tables.
    """
    keyed_docs = add_doc_key(docs, host=F.xxhash64(host_col))
    with Scratch(docs.sparkSession) as scratch:
        lines = scratch.store(_hash_lines(keyed_docs))
        frequent_lines = scratch.store(_find_frequent_lines(lines, limits))
        removals = (
            lines.join(
                broadcast_if_small(frequent_lines), ["host", "line_hash"], "left_semi"
            )
            .distinct()
            .groupBy(*DOC_KEY, "host")
            .agg(
                F.collect_list("line_no").alias("removed"),
                F.sum("length").alias("lost"),
            )
        )
        docs_with_metrics = keyed_docs.select(
            "*",
            F.length(text_or_empty()).alias("length"),
            _count_duplicate_lines(text_or_empty()).alias("n_dup_lines"),
            evaluate_once(
                apply_text_kernel(_compute_metrics, METRICS_SCHEMA, text_or_empty())
            ).alias("measures"),
        )
        annotated_docs = join_annotations(
            docs_with_metrics, removals, on=[*DOC_KEY, "host"]
        )

    n_words = F.col("measures.n_words")
    n_repeat_words = F.col("measures.n_repeat_words")
    is_repetitive = 100 * n_repeat_words > limits.max_repeat_percent * n_words
    base_failed = (n_words < limits.min_words) | is_repetitive
    n_chars_removed = F.coalesce("lost", F.lit(0))
    exceeds_removal_limit = n_chars_removed > limits.max_removed_share * F.col("length")
    return restore_doc_columns(
        annotated_docs,
        docs,
        text=remove_lines(F.col("text"), F.col("removed")),
        n_words=n_words,
        word_chars=F.col("measures.word_chars"),
        n_symbols=F.col("measures.n_symbols"),
        n_dup_lines=F.col("n_dup_lines"),
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=~(base_failed | exceeds_removal_limit),
        n_lines_removed=F.coalesce(F.array_size("removed"), F.lit(0)).cast("bigint"),
        n_chars_removed=n_chars_removed,
        depleted=exceeds_removal_limit,
    )


def normalise_line(line: Column) -> Column:
    """Lowercase a line, collapse and trim whitespace, and replace each run of digits with 0."""
    collapsed = F.regexp_replace(F.lower(line), r"\s(?:\s+|(?<! ))", " ")
    return F.trim(F.regexp_replace(collapsed, "[0-9]+", "0"))


def _hash_lines(keyed_docs: DataFrame) -> DataFrame:
    lines = keyed_docs.select(
        *DOC_KEY, "host", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    return lines.filter(F.col("line").rlike(r"\S")).select(
        *DOC_KEY,
        "host",
        "line_no",
        F.xxhash64(normalise_line(F.col("line"))).alias("line_hash"),
        F.length("line").alias("length"),
    )


def _find_frequent_lines(lines: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return each host's line hashes whose document frequency exceeds the limits.

    Counts are aggregated by document first to avoid skew from a large host or a common line.
    """
    host_sizes = lines.groupBy("host").agg(
        F.count_distinct(*DOC_KEY).alias("host_size")
    )
    doc_frequencies = lines.groupBy("host", "line_hash").agg(
        F.count_distinct(*DOC_KEY).alias("n_docs")
    )
    n_docs = F.col("n_docs")
    exceeds_max_docs = n_docs > limits.max_documents
    return (
        doc_frequencies.filter(exceeds_max_docs | (n_docs >= limits.min_documents))
        .join(broadcast_if_small(checkpointed(host_sizes)), "host")
        .filter(
            exceeds_max_docs | (n_docs > limits.max_host_share * F.col("host_size"))
        )
        .select("host", "line_hash")
    )


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    ).cast("bigint")


def _compute_metrics(texts: pa.Array) -> pa.Array:
    words = WordSpans(texts)
    word_bytes = words.sum_by_text(words.ends - words.starts)
    return struct_array(
        n_words=words.counts,
        word_chars=word_bytes - words.count_bytes(CONTINUATION_BYTES),
        n_symbols=words.count_bytes(SYMBOL_BYTES),
        n_repeat_words=words.sum_by_text(_in_repeated_window(words)),
    )


def _in_repeated_window(words: WordSpans) -> np.ndarray:
    starts = np.flatnonzero(words.words_left() >= REPEAT_WINDOW)
    window_hashes = (
        words.grams(REPEAT_WINDOW)[-1] ^ mix64(words.owners().view(np.uint64))
    )[starts]
    order = np.argsort(window_hashes)
    duplicate_indices = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    covered = np.zeros(len(words.starts), np.int64)
    for offset in range(REPEAT_WINDOW):
        covered[repeated_starts + offset] = 1
    return covered
