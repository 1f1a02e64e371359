"""Detect license names and notices using n-gram matching and diagonal voting.

Word n-grams from the corpus are joined to an index of template n-grams. Each hit votes for a
diagonal: its document position minus its template position. An exact copy of a template puts its
votes on one diagonal, while an edited copy spreads them over a few neighbouring ones. Candidate
spans with enough votes are then verified by word-level alignment with their template.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lyrictide.llm.batches import list_array, apply_row_function, apply_text_kernel
from lyrictide.llm.documents import (
    DOC_KEY,
    threshold_to_fraction,
    add_doc_key,
    restore_doc_columns,
    text_or_empty,
    join_annotations,
)
from lyrictide.llm.license_templates import TEMPLATES, LicenseTemplate
from lyrictide.llm.words import WordSpans, byte_class

WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
# Lowercases A-Z and maps word separators to spaces.
NORMALISATION_TABLE = bytes(
    value if WORD_BYTES[value] else 0x20 for value in bytes(range(256)).lower()
)
# Shorter templates must match exactly, since one changed word can name a different license.
MIN_EDITABLE_WORDS = 10
SCAN_SCHEMA = (
    "n_words bigint, matches array<struct<label: string, template: string, first_word: bigint, "
    "n_words: bigint, similarity: double>>"
)


@dataclass(frozen=True)
class _CompiledTemplate:
    template: LicenseTemplate
    words: list[bytes]
    gram_size: int
    max_edits: int

    @property
    def n_grams(self) -> int:
        return len(self.words) - self.gram_size + 1

    @property
    def min_votes(self) -> int:
        """Lower bound on a match's votes, as each edit changes at most ``gram_size`` n-grams."""
        return self.n_grams - self.gram_size * self.max_edits


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = 0.75,
    gram_size: int = 3,
) -> DataFrame:
    """Add ``n_words`` and the license template ``matches``, ordered by position in the text.

    Words are runs of digits, ASCII letters of either case and non-ASCII characters. A match has the
    ``label`` and name of its ``template``, its span as ``first_word`` (0-based) and ``n_words``,
    and a ``similarity`` of 1 - word edit distance / template length. Fuzzy matches are allowed down
    to ``min_similarity``, with edits capped so that at least one n-gram stays intact. When notices
    overlap, a fuzzy match is dropped in favour of a better one, with ties broken by template order.

    Null and empty texts have no words or matches; long texts are not truncated. Duplicate rows get
    the same result. See ``documents`` for handling of null ids, other columns and empty tables.
    """
    patterns = [
        _compile_template(template, min_similarity, gram_size) for template in templates
    ]
    gram_sizes = sorted({pattern.gram_size for pattern in patterns})
    keyed_docs = add_doc_key(docs)

    def hash_ngrams(texts: pa.Array) -> pa.Array:
        words = WordSpans(pc.ascii_lower(texts), WORD_BYTES)
        ngrams = words.grams(gram_sizes[-1])
        words_left = words.words_left()
        hashes = np.stack(
            [np.where(words_left >= size, ngrams[size - 1], 0) for size in gram_sizes],
            1,
        )
        return list_array(hashes.view(np.int64).ravel(), words.bounds * len(gram_sizes))

    ngrams = apply_text_kernel(hash_ngrams, "array<bigint>", text_or_empty())
    votes = (
        keyed_docs.select(*DOC_KEY, F.posexplode_outer(ngrams).alias("gram_no", "gram"))
        # Small enough to broadcast: about one row per template word.
        .join(
            F.broadcast(_build_template_ngrams(docs.sparkSession, patterns)), "gram"
        ).withColumn(
            "diagonal",
            F.floor(F.col("gram_no") / len(gram_sizes)) - F.col("template_word"),
        )
    )
    candidates = (
        _find_candidate_spans(votes)
        .groupBy(*DOC_KEY)
        .agg(F.collect_list("span").alias("spans"))
    )

    def verify_candidates(
        text: bytes, spans: list[dict] | None
    ) -> tuple[int, list[tuple]]:
        words = text.translate(NORMALISATION_TABLE).split()
        return len(words), _verify_spans(words, spans or [], patterns)

    scan_result = apply_row_function(
        verify_candidates, SCAN_SCHEMA, text_or_empty().cast("binary"), F.col("spans")
    )
    annotated_docs = join_annotations(keyed_docs, candidates)
    return restore_doc_columns(
        annotated_docs,
        docs,
        n_words=scan_result["n_words"],
        matches=scan_result["matches"],
    )


def _compile_template(
    template: LicenseTemplate, min_similarity: float, gram_size: int
) -> _CompiledTemplate:
    words = template.text.encode().translate(NORMALISATION_TABLE).split()
    if not words:
        raise ValueError(f"The template {template.name!r} has no words.")
    gram_size = min(gram_size, len(words))
    similarity_edit_limit = math.floor(
        (1 - threshold_to_fraction(min_similarity)) * len(words)
    )
    ngram_edit_limit = len(words) // gram_size - 1
    max_edits = (
        min(similarity_edit_limit, ngram_edit_limit)
        if len(words) >= MIN_EDITABLE_WORDS
        else 0
    )
    return _CompiledTemplate(template, words, gram_size, max_edits)


def _build_template_ngrams(
    spark: SparkSession, patterns: list[_CompiledTemplate]
) -> DataFrame:
    rows = []
    for pattern_id, pattern in enumerate(patterns):
        words = WordSpans(pa.array([b" ".join(pattern.words)]), WORD_BYTES)
        ngrams = (
            words.grams(pattern.gram_size)[-1][: pattern.n_grams]
            .view(np.int64)
            .tolist()
        )
        metadata = {
            "pattern": pattern_id,
            "length": len(pattern.words),
            "max_edits": pattern.max_edits,
            "min_votes": pattern.min_votes,
        }
        rows += [
            {"gram": ngram, "template_word": pos} | metadata
            for pos, ngram in enumerate(ngrams)
        ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _find_candidate_spans(votes: DataFrame) -> DataFrame:
    """Merge diagonals at most ``max_edits`` apart and return spans of bands with enough votes."""
    group_cols = [*DOC_KEY, "pattern", "length", "max_edits", "min_votes"]
    window = Window.partitionBy(*DOC_KEY, "pattern").orderBy("diagonal")
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > F.col(
        "max_edits"
    )
    start = F.greatest(F.min("diagonal") - F.col("max_edits"), F.lit(0))
    end = F.max("diagonal") + F.col("length") + F.col("max_edits")
    return (
        votes.groupBy(*group_cols, "diagonal")
        .count()
        .withColumn("band", F.count_if(is_new_band).over(window))
        .groupBy(*group_cols, "band")
        .agg(F.sum("count").alias("n_votes"), start.alias("start"), end.alias("end"))
        .filter(F.col("n_votes") >= F.col("min_votes"))
        .select(*DOC_KEY, F.struct("pattern", "start", "end").alias("span"))
    )


def _verify_spans(
    words: list[bytes], spans: list[dict], patterns: list[_CompiledTemplate]
) -> list[tuple]:
    alignments = set()
    for span in spans:
        pattern = patterns[span["pattern"]]
        offset = span["start"]
        edits, start, end = find_best_alignment(
            pattern.words, words[offset : span["end"]]
        )
        if edits <= pattern.max_edits:
            alignments.add(
                (
                    edits / len(pattern.words),
                    span["pattern"],
                    offset + start,
                    offset + end,
                )
            )

    matches, covered = [], bytearray(len(words))
    for error_rate, pattern_id, start, end in sorted(alignments):
        if not error_rate or 2 * covered.count(1, start, end) <= end - start:
            covered[start:end] = b"\x01" * (end - start)
            label, name, _ = patterns[pattern_id].template
            matches.append((label, name, start, end - start, 1 - error_rate))
    return sorted(matches, key=lambda match: match[2:4])


def find_best_alignment(
    template_words: list[bytes], words: list[bytes]
) -> tuple[int, int, int]:
    """Return (edit distance, start, end) for the span of ``words`` closest to ``template_words``.

    Each dynamic programming cell stores ``edits * stride + start``, so taking a minimum also
    propagates the start offset.
    """
    if template_words == words:
        return 0, 0, len(words)
    word_to_id = {word: word_id for word_id, word in enumerate(template_words)}
    word_ids = np.array([word_to_id.get(word, -1) for word in words], np.int64)
    stride = len(words) + 1
    row = np.arange(stride)
    insertion_costs = row * stride
    for word in template_words:
        substitution_costs = row[:-1] + stride * (word_ids != word_to_id[word])
        row = row + stride
        row[1:] = np.minimum(row[1:], substitution_costs)
        row = np.minimum.accumulate(row - insertion_costs) + insertion_costs
    end = int(row.argmin())
    return *divmod(int(row[end]), stride), end
