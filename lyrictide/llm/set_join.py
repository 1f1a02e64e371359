"""Find records similar to an earlier record with an exact Jaccard self-join in built-in functions.

The tokens of each set are sorted by ascending frequency. Two similar sets must then share one of
their first few tokens (prefix filter), have similar sizes (length filter), and have enough tokens
left after the first shared one (positional filter); see Xiao et al., "Efficient Similarity Joins
for Near Duplicate Detection", 2008. Their parity bitmaps can't differ in more bits than the sets do
in tokens. Sets are partitioned by size, so those of very different sizes are never compared. The
filters have no false negatives, and the remaining candidates are verified on the actual tokens.

Each record needs only one earlier match, which avoids generating all pairs of a similar group:

1. Identical sets are deduplicated by a partial aggregate on their digest.
2. A semi-join on the prefixes finds the few sets that have any candidate. Hot tokens, which are too
   frequent for one task, are excluded from the join, and their sets bypass this filter.
3. Where many sets share a token, each is verified against the closest of a few early
   representatives. Unmatched sets are retried with many more representatives, as long as that is
   fewer than the whole bucket.
4. Only the sets that are still unmatched are joined to all their earlier candidates. Large sets
   saturate their bitmaps, so a pair must also share a minimum number of prefix tokens that depends
   on the set sizes (count filter).
5. To assign classes (connected components), those matches are linked into trees, and only sets in
   different trees are compared again.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lyrictide.functions.evaluation import evaluate_once
from lyrictide.llm.components import min_label_components
from lyrictide.llm.documents import threshold_to_fraction
from lyrictide.runtime import broadcast_if_small, shuffle_partitions
from lyrictide.sources.scratch import Scratch

# Tokens are counted in hash slots. The slot count scales with the job, up to a 4 MiB table.
SLOTS_PER_TASK = 1 << 12
MIN_SLOTS, MAX_SLOTS = 1 << 18, 1 << 22
LEVEL_SHIFT = 56
# Representatives per bucket in the first round, and the multiplier for each later round.
INITIAL_REPRESENTATIVES = 4
REPRESENTATIVE_GROWTH_FACTOR = 16
MIN_HOT_COUNT = 1_000
# Larger sets need a two-word bitmap for the filter to stay selective.
ONE_WORD_SIZE = 56
# Sets are partitioned by the logarithm of their size to this base.
PARTITION_BASE = 3.0
# Cap on the number of shared tokens required by the count filter.
MAX_SHARED = 8
SUMMARY_COLUMNS = ["size", "prefix", "parity", "odd_parity"]


def find_earlier_matches(
    records: DataFrame,
    order: Sequence[str],
    tokens: Column,
    threshold: float,
    scratch: Scratch,
    with_classes: bool = False,
) -> DataFrame:
    """Return records whose ``tokens`` have Jaccard similarity >= ``threshold`` to an earlier one's.

    The non-null ``order`` columns identify and order the records; rows with the same key are one
    record. The result contains those columns, the key of one earlier match as the struct ``match``,
    and the ``similarity`` to it. Empty sets match nothing. The result reads ``scratch`` tables.

    ``with_classes`` adds ``first``, the earliest record in the connected component. Records linked
    to an earlier one only through later ones are then returned too, with a null ``match``.
    """
    share = threshold_to_fraction(threshold)
    order_key = F.struct(*order)
    with Scratch(records.sparkSession) as temp_scratch:
        hashes = F.array_distinct(F.transform(tokens, lambda token: F.xxhash64(token)))
        hashed = temp_scratch.store(records.select(*order, hashes.alias("hashes")))
        rarity = _Rarity.count(hashed.select(F.explode("hashes").alias("hash")))
        summaries = scratch.store(_summarise_records(hashed, order, rarity, share))
    summaries = summaries.filter(F.col("size") > 0)

    def deduplicate_sets(digests: DataFrame) -> DataFrame:
        selected = summaries.join(
            broadcast_if_small(scratch.store(digests)), "digest", "left_semi"
        )
        summary_aggs = [F.any_value(name).alias(name) for name in SUMMARY_COLUMNS]
        return scratch.store(
            selected.groupBy("digest").agg(
                F.min(order_key).alias("place"), *summary_aggs
            )
        )

    duplicate_sets = deduplicate_sets(
        summaries.groupBy("digest").count().filter(F.col("count") > 1)
    )
    unique_sets = summaries.join(
        broadcast_if_small(duplicate_sets.select("digest")), "digest", "left_anti"
    )
    sets = unique_sets.select("digest", *SUMMARY_COLUMNS).union(
        duplicate_sets.select("digest", *SUMMARY_COLUMNS)
    )

    min_hot_key = rarity.hot_level << LEVEL_SHIFT
    hot_digests = summaries.filter(F.array_max("prefix") >= min_hot_key).select(
        "digest"
    )
    candidates = deduplicate_sets(
        _with_candidates(sets, share, min_hot_key).union(hot_digests).distinct()
    )
    candidate_keys = broadcast_if_small(candidates.select("digest", "place.*"))
    contents = scratch.store(records.join(candidate_keys, list(order)).drop(*order))
    filter_similar = partial(_similar_pairs, contents, tokens, share, scratch)
    near_matches = _find_near_matches(
        candidates, partial(_verify_pairs, filter_similar), share, scratch
    )

    matches = scratch.store(
        duplicate_sets.select("digest", "place").join(near_matches, "digest", "full")
    )
    is_exact_duplicate = F.coalesce(order_key > F.col("place"), F.lit(False))
    has_match = is_exact_duplicate | F.col("match").isNotNull()
    extra_columns = []
    if with_classes:
        classes = _assign_classes(candidates, matches, filter_similar, share, scratch)
        matches = scratch.store(matches.join(classes, "digest", "full"))
        has_match |= F.col("first").isNotNull()
        extra_columns = [F.coalesce("first", "place").alias("first")]
    return (
        summaries.select(*order, "digest")
        .join(broadcast_if_small(matches), "digest")
        .filter(has_match)
        .select(
            *order,
            F.when(is_exact_duplicate, F.col("place"))
            .otherwise(F.col("match"))
            .alias("match"),
            F.when(is_exact_duplicate, 1.0)
            .otherwise(F.col("similarity"))
            .alias("similarity"),
            *extra_columns,
        )
        .distinct()
    )


@dataclass(frozen=True)
class _Rarity:
    """Token frequency per hash slot across all records, stored as one byte on a log scale.

    Any fixed token order keeps the join exact, so slot collisions only affect performance.
    """

    levels: DataFrame
    n_slots: int
    hot_level: int

    @staticmethod
    def count(uses: DataFrame) -> "_Rarity":
        n_tasks = shuffle_partitions(uses.sparkSession)
        n_slots = min(max(SLOTS_PER_TASK << n_tasks.bit_length(), MIN_SLOTS), MAX_SLOTS)
        counts = uses.groupBy(
            F.col("hash").bitwiseAND(n_slots - 1).alias("slot")
        ).count()
        packed = F.shiftleft("slot", 8) + F.floor(2 * F.log2("count"))
        slots, n_tokens = counts.agg(
            F.collect_list(packed.cast("int")), F.sum("count")
        ).first()
        levels = bytearray(n_slots)
        for slot in slots:
            levels[slot >> 8] = slot & 0xFF
        # Prefixes hold about a fifth of all tokens, so a hot token could double a task's workload.
        tokens_per_task = (n_tokens or 0) / 5 / n_tasks
        hot_level = math.floor(2 * math.log2(max(tokens_per_task, MIN_HOT_COUNT)))
        table = pa.table({"levels": [np.frombuffer(levels, np.int8)]})
        return _Rarity(uses.sparkSession.createDataFrame(table), n_slots, hot_level)

    def with_keys(self, records: DataFrame) -> DataFrame:
        """Add ``keys``, a sorted array with one sort key for each of ``hashes``, rarest first."""
        level_offsets = F.lit([level << LEVEL_SHIFT for level in range(128)])

        def sort_key(token_hash: Column) -> Column:
            level = F.col("levels")[token_hash.bitwiseAND(self.n_slots - 1)]
            key = level_offsets[level].bitwiseOR(
                F.shiftrightunsigned(token_hash, 64 - LEVEL_SHIFT)
            )
            # Keys are never null. Marking them non-nullable lets Spark sort them as primitives.
            return F.coalesce(key, F.lit(0))

        # A subquery's array is sent to tasks packed, whereas a literal has an object per slot.
        with_levels = records.withColumn("levels", self.levels.scalar())
        return with_levels.withColumn(
            "keys", F.sort_array(F.transform("hashes", sort_key))
        ).drop("levels")


def _summarise_records(
    records: DataFrame, order: Sequence[str], rarity: _Rarity, share: Fraction
) -> DataFrame:
    """Reduce each record to what the filters need, which is about a fifth of its tokens.

    Spark interprets lambdas for every token, so values are looked up rather than computed.
    """
    size = F.size("keys")
    prefix = F.slice("keys", 1, (size - _min_overlap(size, share) + 1).cast("int"))
    bit_masks = [1 << position for position in range(63)] + [-1 << 63]

    def build_parity_bitmap(masks: list[int]) -> Column:
        def toggle_bit(bitmap: Column, key: Column) -> Column:
            return bitmap.bitwiseXOR(F.lit(masks)[key.bitwiseAND(len(masks) - 1)])

        return F.aggregate("keys", F.lit(0).cast("bigint"), toggle_bit)

    return rarity.with_keys(records).select(
        *order,
        F.xxhash64("keys").alias("digest"),
        size.alias("size"),
        prefix.alias("prefix"),
        build_parity_bitmap(bit_masks).alias("parity"),
        F.when(size > ONE_WORD_SIZE, build_parity_bitmap([0] * 64 + bit_masks)).alias(
            "odd_parity"
        ),
    )


def _min_overlap(size: Column, share: Fraction) -> Column:
    return F.ceil(size.cast("bigint") * share.numerator / share.denominator)


def _build_prefix_entries(
    sets: DataFrame, share: Fraction, *kept: str, below: int = 2**63 - 1
) -> DataFrame:
    """Return a row for each prefix token in each size partition that may hold a smaller match."""

    def size_partition(size: Column) -> Column:
        return F.floor(F.log(PARTITION_BASE, size))

    size = F.col("size")
    partitions = F.sequence(
        size_partition(_min_overlap(size, share)), size_partition(size)
    )
    return (
        sets.withColumn("partition", F.explode(partitions))
        .select("*", F.posexplode("prefix").alias("position", "token"))
        .filter(F.col("token") < below)
        .withColumn("bucket", F.hash("token", "partition"))
        # Keep the source column order so both sides of a self-join can reuse one shuffle.
        .select("digest", *kept, "size", "parity", "odd_parity", "position", "bucket")
    )


def _bitmap_distance() -> Column:
    """Return a lower bound on the size of the symmetric difference of sets a and b."""
    parity_diff = F.col("a.parity").bitwiseXOR(F.col("b.parity"))
    odd_diff = F.coalesce(
        F.col("a.odd_parity").bitwiseXOR(F.col("b.odd_parity")), F.lit(0)
    )
    return F.bit_count(odd_diff) + F.bit_count(parity_diff.bitwiseXOR(odd_diff))


def _min_prefix_overlap(share: Fraction) -> Column:
    """Return the minimum number of prefix tokens that matching sets a and b must share.

    The m-th shared token is followed by the remaining overlap. It lies in a prefix as long as that
    remainder is at least the number of tokens after the prefix.
    """
    size_a = F.col("a.size").cast("bigint")
    size_b = F.col("b.size")
    overlap = _min_overlap(size_a + size_b, share / (1 + share))
    prefix_overlap = overlap - _min_overlap(F.greatest(size_a, size_b), share) + 1
    return F.greatest(F.least(prefix_overlap, F.lit(MAX_SHARED)), F.lit(1))


def _filter_by_prefix_overlap(candidate_pairs: DataFrame) -> DataFrame:
    """Return the distinct pairs that co-occur in at least ``least_shared`` buckets."""
    pair_counts = candidate_pairs.groupBy(
        "digest", "other", "match", "least_shared"
    ).count()
    return pair_counts.filter(F.col("count") >= F.col("least_shared")).select(
        "digest", "other", "match"
    )


def _passes_filters(share: Fraction, counting: bool = False) -> Column:
    """Return the join condition for entries a and b, with the most selective filter first.

    A matching pair passes on its first shared token or, with ``counting``, on each of its first
    ``_min_prefix_overlap`` shared tokens.
    """
    # Floats are cheaper than overflow-checked integers. Erring low only adds pairs to verify.
    threshold = float(share) - 1e-9
    size_a = F.col("a.size").cast("double")
    size_b = F.col("b.size").cast("double")
    overlap = threshold / (1 + threshold) * (size_a + size_b)
    if counting:
        overlap -= _min_prefix_overlap(share) - 1
    prefix_filter = F.col("a.bucket") == F.col("b.bucket")
    bitmap_filter = _bitmap_distance() <= (1 - threshold) / (1 + threshold) * (
        size_a + size_b
    )
    length_filter = (size_a >= threshold * size_b) & (size_b >= threshold * size_a)
    positional_filter = (size_a - F.col("a.position") >= overlap) & (
        size_b - F.col("b.position") >= overlap
    )
    return prefix_filter & bitmap_filter & length_filter & positional_filter


def _with_candidates(sets: DataFrame, share: Fraction, first_hot: int) -> DataFrame:
    cold_entries = _build_prefix_entries(sets, share, below=first_hot)
    join_condition = _passes_filters(share) & (F.col("a.digest") != F.col("b.digest"))
    candidates = cold_entries.alias("a").join(
        cold_entries.hint("merge").alias("b"), join_condition, "left_semi"
    )
    return candidates.select("digest")


def _find_earlier_candidates(
    probes: DataFrame, index: DataFrame, share: Fraction, counting: bool = False
) -> DataFrame:
    join_condition = _passes_filters(share, counting) & (
        F.col("b.place") < F.col("a.place")
    )
    return (
        probes.alias("a")
        .join(index.hint("merge").alias("b"), join_condition)
        .select(
            F.col("a.digest").alias("digest"),
            F.col("b.digest").alias("other"),
            F.col("b.place").alias("match"),
            _bitmap_distance().alias("distance"),
            _min_prefix_overlap(share).alias("least_shared"),
        )
    )


def _find_near_matches(
    candidates: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    share: Fraction,
    scratch: Scratch,
) -> DataFrame:
    """Return a verified earlier ``match`` for each candidate set that has one."""
    entries, n_representatives = (
        _build_prefix_entries(candidates, share, "place"),
        INITIAL_REPRESENTATIVES,
    )
    bucket_sizes = (
        entries.groupBy("bucket")
        .count()
        .filter(F.col("count") > n_representatives * REPRESENTATIVE_GROWTH_FACTOR)
    )
    bucket_sizes = scratch.store(bucket_sizes)
    n_large_buckets, max_bucket_size = bucket_sizes.agg(
        F.count("*"), F.max("count")
    ).first()

    def filter_to_large_buckets(df: DataFrame) -> DataFrame:
        buckets = bucket_sizes.filter(
            F.col("count") > n_representatives * REPRESENTATIVE_GROWTH_FACTOR
        )
        return df.join(
            broadcast_if_small(buckets, n_large_buckets), "bucket", "left_semi"
        )

    probes, match_dfs = entries, []
    while (
        n_large_buckets
        and max_bucket_size > n_representatives * REPRESENTATIVE_GROWTH_FACTOR
    ):
        closest_pairs = (
            _find_earlier_candidates(
                filter_to_large_buckets(probes),
                _select_representatives(
                    filter_to_large_buckets(entries), n_representatives
                ),
                share,
            )
            .groupBy("digest")
            .agg(F.min(F.struct("distance", "match", "other")).alias("closest"))
            .select("digest", "closest.other", "closest.match")
        )
        match_dfs.append(scratch.store(verify(closest_pairs)))
        candidates = candidates.join(match_dfs[-1], "digest", "left_anti")
        probes, n_representatives = (
            _build_prefix_entries(candidates, share, "place"),
            n_representatives * REPRESENTATIVE_GROWTH_FACTOR,
        )
    pairs = _filter_by_prefix_overlap(
        _find_earlier_candidates(probes, entries, share, counting=True)
    )
    return reduce(DataFrame.union, match_dfs, verify(pairs))


def _select_representatives(entries: DataFrame, n_representatives: int) -> DataFrame:
    """Salt each bucket into ``n_representatives`` groups and return the earliest entry of each."""
    salt = F.pmod(F.hash("bucket", "digest"), F.lit(n_representatives))
    entry = F.struct("place", "position", "digest", "size", "parity", "odd_parity")
    earliest = entries.groupBy("bucket", salt).agg(F.min(entry).alias("first"))
    return earliest.select("bucket", "first.*")


def _assign_classes(
    candidates: DataFrame,
    matches: DataFrame,
    similar: Callable[[DataFrame], DataFrame],
    share: Fraction,
    scratch: Scratch,
) -> DataFrame:
    """Label each candidate with ``first``, the earliest order key in its connected component.

    The earliest member of each component is omitted.
    """

    def merge_components(sets: DataFrame, edges: DataFrame) -> DataFrame:
        min_labels = broadcast_if_small(
            min_label_components(edges, scratch).toDF("first", "lower")
        )
        with_labels = sets.join(min_labels, "first", "left")
        return with_labels.withColumn("first", F.coalesce("lower", "first")).drop(
            "lower"
        )

    matched = candidates.join(matches.select("digest", "match").dropna(), "digest")
    known_edges = matched.select(F.col("place").alias("a"), F.col("match").alias("b"))
    trees = scratch.store(
        merge_components(candidates.withColumn("first", F.col("place")), known_edges)
    )
    entries = _build_prefix_entries(trees, share, "first")
    multi_tree_buckets = scratch.store(
        entries.groupBy("bucket", "first")
        .count()
        .groupBy("bucket")
        .agg(F.max_by("first", "count").alias("largest"), F.count("*").alias("n_trees"))
        .filter(F.col("n_trees") > 1)
    )
    entries = entries.join(broadcast_if_small(multi_tree_buckets), "bucket")
    # An edge between two trees has at least one endpoint outside the largest tree in its bucket.
    probes = entries.filter(F.col("first") != F.col("largest"))
    is_cross_tree = (F.col("b.first") == F.col("b.largest")) | (
        F.col("b.first") < F.col("a.first")
    )
    # Which endpoint that is varies by bucket, so put them in canonical order before counting.
    edge = F.struct(
        F.least("a.first", "b.first").alias("a"),
        F.greatest("a.first", "b.first").alias("b"),
    )
    pairs = _filter_by_prefix_overlap(
        probes.alias("a")
        .join(
            entries.hint("merge").alias("b"),
            _passes_filters(share, counting=True) & is_cross_tree,
        )
        .select(
            F.least("a.digest", "b.digest").alias("digest"),
            F.greatest("a.digest", "b.digest").alias("other"),
            edge.alias("match"),
            _min_prefix_overlap(share).alias("least_shared"),
        )
    )
    classes = merge_components(trees, similar(pairs).select("match.*").distinct())
    return classes.filter(F.col("first") < F.col("place")).select("digest", "first")


def _verify_pairs(
    similar: Callable[[DataFrame], DataFrame], pairs: DataFrame
) -> DataFrame:
    """Return each digest's earliest match among the ``pairs`` that meet the threshold."""
    return (
        similar(pairs)
        .groupBy("digest")
        .agg(F.min(F.struct("match", "similarity")).alias("best"))
        .select("digest", "best.*")
    )


def _similar_pairs(
    contents: DataFrame,
    tokens: Column,
    share: Fraction,
    scratch: Scratch,
    pairs: DataFrame,
) -> DataFrame:
    """Return all ``pairs`` that meet the threshold, with their Jaccard similarity.

    Only the ``contents`` rows referenced by a pair are shuffled.
    """
    pairs = scratch.store(pairs)
    pair_digests = pairs.select(F.explode(F.array("digest", "other")).alias("digest"))
    contents = contents.join(broadcast_if_small(pair_digests), "digest", "left_semi")
    contents = contents.dropDuplicates(["digest"])
    overlap = F.size(F.array_intersect("tokens", "other_tokens")).cast("bigint")
    union_size = F.size("tokens") + F.size("other_tokens") - F.col("overlap")
    similarity = (F.col("overlap") / union_size).alias("similarity")
    return (
        pairs.join(contents, "digest")
        .select(*pairs.columns, F.array_distinct(tokens).alias("tokens"))
        .join(contents.withColumnRenamed("digest", "other"), "other")
        .select(
            "digest", "match", "tokens", F.array_distinct(tokens).alias("other_tokens")
        )
        .withColumn("overlap", evaluate_once(overlap))
        .filter(share.denominator * F.col("overlap") >= share.numerator * union_size)
        .select("digest", "match", similarity)
    )
