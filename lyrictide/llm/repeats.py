"""Exact substring deduplication: find maximal repeats in a corpus and remove them from its texts.

A suffix array of a whole corpus is many times its size, and most entries belong to no repeat.
Candidate regions are therefore found first, then partitioned by anchor (see ``anchors``):

1. Count the anchors. A window can only repeat if its anchor does, so each text is reduced to its
   runs of such windows. Identical runs are deduplicated.
2. Create buckets only for anchors that occur in different contexts. A maximal repeat starts where
   its occurrences differ to the left, so no other anchor can start one.
3. Scan each bucket, which holds the runs from its anchor onward, for maximal repeats using enhanced
   suffix arrays (see ``suffix_array``) and exact byte comparison.

A bucket that would exceed ``bucket_bytes`` is never materialized. The windows of its runs are
partitioned by their own digests instead, which finds the same repeated bytes and balances the load
regardless of skew.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from lyrictide.llm.anchors import AnchorSelector
from lyrictide.llm.batches import map_records, apply_row_function
from lyrictide.llm.documents import (
    DOC_KEY,
    to_doc_id,
    add_doc_key,
    restore_doc_columns,
    text_or_empty,
)
from lyrictide.llm.suffix_array import (
    Suffix,
    build_enhanced_suffix_array,
    find_maximal_repeats,
    subset_lcp_array,
)
from lyrictide.runtime import broadcast_if_small, checkpointed
from lyrictide.sources.scratch import Scratch

BUCKET_BYTES = 64 << 20
# Task memory overhead per suffix, excluding the bytes of its run.
SUFFIX_BYTES = 600

# "places" is a flat array of offset triples within a run: anchor start, first window, last window.
RUN_SCHEMA = (
    "doc_no bigint, doc_hash bigint, offset int, run_id binary, bytes binary, "
    "buckets array<struct<anchor: bigint, places: array<int>>>"
)
SEGMENT_SCHEMA = "anchor bigint, run_id binary, has_copies boolean, skipped int, bytes binary, places array<int>"
OCCURRENCE_SCHEMA = "group_id binary, length int, run_id binary, start int"
SPAN_REMOVAL_SCHEMA = (
    "kept_bytes binary, removed_spans array<struct<start: bigint, end: bigint>>"
)


class _RunSegment(NamedTuple):
    """A run without its ``skipped`` leading bytes, with each anchor's first and last window."""

    run_id: bytes
    skipped: int
    text: bytes
    windows: dict[int, tuple[int, int]]


def remove_repeats(
    docs: DataFrame, min_length: int = 200, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add the ``removed_spans`` of each text's UTF-8 bytes, and the ``kept_bytes`` between them.

    A byte is removed if it lies in a substring of ``min_length`` bytes that also occurs elsewhere,
    in the same document or another. All occurrences are removed, including the first. Spans are
    maximal and may split a multibyte character. ``bucket_bytes`` doesn't change the result.

    Null and empty texts keep no bytes and have no spans. Long texts are not truncated. A duplicate
    row counts as another occurrence of its text. See ``documents`` for null ids, other columns and
    empty tables.
    """
    keyed_docs = add_doc_key(docs)
    with Scratch(docs.sparkSession) as scratch:
        occurrences, run_locations = _find_occurrences(
            keyed_docs, min_length, bucket_bytes, scratch, longest_only=True
        )
        spans = F.collect_set(F.array("start", F.col("start") + F.col("length")))
        doc_occurrences = _map_to_documents(
            scratch.store(_merge_overlaps(occurrences)), run_locations
        )
        doc_spans = doc_occurrences.groupBy(*DOC_KEY).agg(spans.alias("covers"))
        keyed_docs = keyed_docs.join(checkpointed(doc_spans), DOC_KEY, "left")
    result = apply_row_function(
        _remove_spans, SPAN_REMOVAL_SCHEMA, _text_bytes(), F.col("covers")
    )
    return restore_doc_columns(
        keyed_docs,
        docs,
        kept_bytes=result["kept_bytes"],
        removed_spans=result["removed_spans"],
    )


def find_repeat_groups(
    docs: DataFrame, min_length: int = 200, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return every occurrence of every maximal repeat of at least ``min_length`` bytes.

    The columns are ``group_id``, ``length``, ``doc_id``, the byte offset ``start`` and
    ``is_maximal``. The last is false only for repeats that start in a bucket exceeding
    ``bucket_bytes``, which are reported as one group per window. A periodic text has many nested
    repeats, and all are listed. Edge cases are handled as in ``remove_repeats``.
    """
    with Scratch(docs.sparkSession) as scratch:
        run_results = _find_occurrences(
            add_doc_key(docs), min_length, bucket_bytes, scratch, longest_only=False
        )
        occurrences = _map_to_documents(*run_results)
        doc_id = to_doc_id(F.col("doc_no")).alias("doc_id")
        group_id = F.lower(F.hex("group_id")).alias("group_id")
        return checkpointed(
            occurrences.select(group_id, "length", doc_id, "start", "is_maximal")
        )


def _text_bytes() -> Column:
    return text_or_empty().cast("binary")


def _find_occurrences(
    keyed_docs: DataFrame,
    min_length: int,
    bucket_bytes: int,
    scratch: Scratch,
    longest_only: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return the repeat occurrences in the distinct runs, and those runs' document locations."""
    if min_length < 1:
        raise ValueError("A repeat has at least one byte.")
    anchoring = AnchorSelector(min_length)
    candidate_docs = keyed_docs.select(*DOC_KEY, _text_bytes()).join(
        _find_repeated_anchors(keyed_docs, anchoring, scratch), DOC_KEY
    )
    all_runs = scratch.store(
        map_records(candidate_docs, partial(_extract_runs, anchoring), RUN_SCHEMA)
    )
    runs = scratch.store(
        all_runs.groupBy("run_id").agg(
            (F.count("*") > 1).alias("has_copies"),
            F.any_value("bytes").alias("bytes"),
            F.any_value("buckets").alias("buckets"),
        )
    )

    run_buckets = runs.select(
        "run_id", F.length("bytes").alias("size"), F.inline("buckets")
    )
    skewed_anchors = scratch.store(_find_skewed_anchors(run_buckets, bucket_bytes))
    n_skewed = skewed_anchors.count()
    runs_to_scan = runs.withColumn("spilled", F.array().cast("array<bigint>"))
    if n_skewed:
        skewed_runs = run_buckets.join(
            broadcast_if_small(skewed_anchors, n_skewed), "anchor"
        ).groupBy("run_id")
        skewed_runs = skewed_runs.agg(
            F.collect_list("anchor").alias("spilled"),
            F.min(F.col("places")[1]).alias("first"),
        )
        runs_to_scan = runs.join(skewed_runs.drop("first"), "run_id", "left")

    segments = map_records(
        runs_to_scan, _split_into_segments, SEGMENT_SCHEMA
    ).repartition("anchor")
    scan = partial(_scan_buckets, anchoring, longest_only)
    occurrences = map_records(
        segments.sortWithinPartitions("anchor", "run_id"), scan, OCCURRENCE_SCHEMA
    )
    occurrences = occurrences.withColumn("is_maximal", F.lit(True))
    if n_skewed:
        windows = _find_repeated_windows(runs.join(skewed_runs, "run_id"), min_length)
        occurrences = occurrences.unionByName(
            windows.withColumn("is_maximal", F.lit(False))
        )
    return scratch.store(occurrences), all_runs.select(*DOC_KEY, "offset", "run_id")


def _map_to_documents(occurrences: DataFrame, run_locations: DataFrame) -> DataFrame:
    start = (F.col("offset") + F.col("start")).cast("bigint")
    return occurrences.join(run_locations, "run_id").withColumn("start", start)


def _merge_overlaps(occurrences: DataFrame) -> DataFrame:
    """Merge overlapping occurrences in each run before they fan out to the run's duplicates."""
    run_window = Window.partitionBy("run_id").orderBy("start")
    end = F.col("start") + F.col("length")
    prev_max_end = F.max(end).over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.withColumn("follows_gap", F.col("start") > prev_max_end)
        .withColumn("span_no", F.count_if("follows_gap").over(run_window))
        .groupBy("run_id", "span_no")
        .agg(
            F.min("start").alias("start"), (F.max(end) - F.min("start")).alias("length")
        )
    )


def _find_repeated_anchors(
    keyed_docs: DataFrame, anchoring: AnchorSelector, scratch: Scratch
) -> DataFrame:
    """Return, per document, the indices of its repeated anchors and of those that need a bucket."""

    def hash_anchors(text: bytes) -> tuple[list[int], list[int]]:
        positions, _ = anchoring.elect(text)
        return anchoring.hashes(text, positions), anchoring.context_hashes(
            text, positions
        )

    hashes = apply_row_function(
        hash_anchors, "anchor array<bigint>, context array<bigint>", _text_bytes()
    )
    doc_anchors = scratch.store(
        keyed_docs.select(*DOC_KEY, hashes.alias("all")).select(*DOC_KEY, "all.*")
    )
    occurrences = doc_anchors.select(
        *DOC_KEY, "context", F.posexplode("anchor").alias("number", "anchor")
    )
    # Nothing comes before a text's first window, so any repeat that starts there is left-maximal.
    context = F.col("context")[F.col("number")]
    is_first_anchor = F.col("number") == 0
    min_context = F.min(F.when(is_first_anchor, -1).otherwise(context))
    max_context = F.max(context)
    repeated_anchors = scratch.store(
        occurrences.groupBy("anchor")
        .agg(
            F.count("*").alias("n_uses"),
            (min_context != max_context).alias("is_diverse"),
        )
        .filter(F.col("n_uses") > 1)
        .drop("n_uses")
    )
    return scratch.store(
        occurrences.join(repeated_anchors, "anchor")
        .groupBy(*DOC_KEY)
        .agg(
            F.sort_array(F.collect_list("number")).alias("repeated"),
            F.collect_list(F.when(F.col("is_diverse"), F.col("number"))).alias(
                "diverse"
            ),
        )
    )


def _extract_runs(
    anchoring: AnchorSelector, records: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield the runs of consecutive windows whose anchors are repeated.

    Windows adjacent to a run are unique, so the runs have the same maximal repeats as the texts.
    """
    for doc_no, doc_hash, text, repeated, diverse in records:
        (positions, first_windows), diverse = anchoring.elect(text), set(diverse)
        for _, pairs in groupby(
            enumerate(dict.fromkeys(repeated)), lambda pair: pair[1] - pair[0]
        ):
            indices = [idx for _, idx in pairs]
            start = first_windows[indices[0]]
            run = text[
                start : first_windows[indices[-1] + 1] - 1 + anchoring.min_length
            ]
            bucketed_indices = [idx for idx in indices if idx in diverse]
            buckets = defaultdict(list)
            for anchor_idx, anchor in zip(
                bucketed_indices,
                anchoring.hashes(text, [positions[i] for i in bucketed_indices]),
            ):
                pos = positions[anchor_idx]
                first = first_windows[anchor_idx]
                last = first_windows[anchor_idx + 1] - 1
                buckets[anchor] += pos - start, first - start, last - start
            yield doc_no, doc_hash, start, xxh3_128_digest(run), run, list(
                buckets.items()
            )


def _find_skewed_anchors(run_buckets: DataFrame, bucket_bytes: int) -> DataFrame:
    """Return the anchors of oversized buckets and of runs that fan out to too many buckets."""
    n_bytes = F.col("size") - F.col("places")[1] + F.size("places") / 3 * SUFFIX_BYTES
    run_buckets = run_buckets.select("anchor", "run_id", n_bytes.alias("n_bytes"))

    def find_oversized(key: str) -> DataFrame:
        totals = run_buckets.groupBy(key).agg(F.sum("n_bytes").alias("total"))
        return totals.filter(F.col("total") > bucket_bytes).select(key)

    large_run_anchors = run_buckets.join(
        find_oversized("run_id"), "run_id", "left_semi"
    ).select("anchor")
    return find_oversized("anchor").union(large_run_anchors).distinct()


def _split_into_segments(runs: Iterator[tuple]) -> Iterator[tuple]:
    """Yield a segment per run and non-skewed bucket, starting one byte before its first window."""
    for run_id, has_copies, run, buckets, skewed_anchors in runs:
        skewed_anchors = set(skewed_anchors or ())
        for bucket in buckets:
            if bucket["anchor"] not in skewed_anchors:
                offset = max(bucket["places"][1] - 1, 0)
                yield bucket["anchor"], run_id, has_copies, offset, run[
                    offset:
                ], bucket["places"]


def _scan_buckets(
    anchoring: AnchorSelector, longest_only: bool, pieces: Iterator[tuple]
) -> Iterator:
    for _, bucket in groupby(pieces, itemgetter(0)):
        segments_by_anchor = defaultdict(list)
        for _, run_id, has_copies, offset, text, positions in bucket:
            positions = [pos - offset for pos in positions]
            windows = dict(zip(positions[::3], zip(positions[1::3], positions[2::3])))
            anchor = text[positions[0] : positions[0] + anchoring.size]
            # One extra entry represents all duplicates of a run.
            segments_by_anchor[anchor] += [
                _RunSegment(run_id, offset, text, windows)
            ] * (1 + has_copies)
        for anchor, segments in segments_by_anchor.items():
            yield from _scan(anchor, segments, anchoring, longest_only)


def _scan(
    anchor: bytes,
    pieces: list[_RunSegment],
    anchoring: AnchorSelector,
    longest_only: bool,
) -> list:
    suffix_array, lcp = build_enhanced_suffix_array(
        [segment.text for segment in pieces], anchor
    )
    ranks = []
    suffixes = []
    lookback = anchoring.reach
    for rank, (segment_idx, pos) in enumerate(suffix_array):
        if windows := pieces[segment_idx].windows.get(pos):
            left_context = pieces[segment_idx].text[max(pos - lookback, 0) : pos][::-1]
            ranks.append(rank)
            suffixes.append(Suffix(segment_idx, pos, left_context, *windows))

    lcp = subset_lcp_array(lcp, ranks)
    occurrences = set()
    repeats = find_maximal_repeats(suffixes, lcp, anchoring.min_length, longest_only)
    for group_no, (length, starts) in enumerate(repeats):
        group_id = xxh3_128_digest(anchor, group_no)
        for segment_idx, start in starts:
            occurrences.add(
                (
                    group_id,
                    length,
                    pieces[segment_idx].run_id,
                    pieces[segment_idx].skipped + start,
                )
            )
    return (
        _drop_nested_occurrences(occurrences) if longest_only else sorted(occurrences)
    )


def _drop_nested_occurrences(occurrences: set[tuple]) -> list[tuple]:
    """Drop occurrences contained in another occurrence in the same run."""
    retained, max_end_by_run = [], {}
    for occurrence in sorted(occurrences, key=itemgetter(3, 2, 1)):
        _, length, run_id, start = occurrence
        if start + length > max_end_by_run.get(run_id, 0):
            max_end_by_run[run_id] = start + length
            retained.append(occurrence)
    return retained


def _find_repeated_windows(runs: DataFrame, min_length: int) -> DataFrame:
    """Return the windows that occur more than once in these runs, starting at offset ``first``."""

    def hash_windows(records: Iterator[tuple]) -> Iterator[tuple]:
        for run_id, has_copies, run, first_window in records:
            for start in range(first_window, len(run) - min_length + 1):
                yield xxh3_128_digest(
                    run[start : start + min_length]
                ), run_id, start, has_copies

    schema = "group_id binary, run_id binary, start int, has_copies boolean"
    windows = map_records(
        runs.select("run_id", "has_copies", "bytes", "first"), hash_windows, schema
    )
    is_repeated = (F.count("*") > 1) | F.bool_or("has_copies")
    repeated_groups = (
        windows.groupBy("group_id").agg(is_repeated.alias("twice")).filter("twice")
    )
    repeated_groups = checkpointed(repeated_groups.select("group_id"))
    return windows.join(
        broadcast_if_small(repeated_groups), "group_id", "left_semi"
    ).select("group_id", F.lit(min_length).alias("length"), "run_id", "start")


def _remove_spans(
    text: bytes, covers: list[list[int]] | None
) -> tuple[bytes, list[tuple[int, int]]]:
    bounds = []
    for start, end in sorted(covers or []):
        if bounds and start <= bounds[-1]:
            bounds[-1] = max(bounds[-1], end)
        else:
            bounds += start, end
    gaps = zip([0, *bounds[1::2]], [*bounds[::2], len(text)])
    return b"".join(text[start:end] for start, end in gaps), list(
        zip(bounds[::2], bounds[1::2])
    )
