"""Tests for the set similarity join, using synthetic sets."""

from fractions import Fraction
from functools import reduce
from operator import xor

from pyspark.sql import functions as F

from lyrictide.llm import set_join
from lyrictide.sources.scratch import Scratch
from tests.support import create_df, get_physical_plan, collect_sorted_tuples


def test_prunes_large_sets_with_low_overlap_before_verification(spark, monkeypatch):
    similar_pairs = set_join._similar_pairs
    candidate_counts = []

    def record_candidate_count(*args):
        candidate_counts.append(args[-1].count())
        return similar_pairs(*args)

    def get_shared_tokens(a, b):
        start = 1_000 * min(a, b) + 4 * max(a, b)
        return range(-start - 4, -start)

    # Each pair of these sets shares four tokens that appear in no other set.
    rows = [
        (a, [t for b in range(101) if b != a for t in get_shared_tokens(a, b)])
        for a in range(101)
    ]
    # Sets 201 and 202 both match set 200 exactly at the similarity threshold.
    rows += [
        (200, list(range(900))),
        (201, list(range(100, 1_000))),
        (202, list(range(720))),
    ]
    monkeypatch.setattr(set_join, "_similar_pairs", record_candidate_count)
    sets_df = create_df(spark, rows, "id int, items array<int>")
    with Scratch(spark) as scratch:
        matches_df = set_join.find_earlier_matches(
            sets_df, ["id"], F.col("items"), 0.8, scratch, True
        )
        clusters = collect_sorted_tuples(
            matches_df.select("id", F.col("first.id").alias("first"))
        )
    assert clusters == [(201, 200), (202, 200)]
    assert sum(candidate_counts) <= 4


def test_set_summaries_use_lookups_without_per_token_strings(spark):
    common_hashes = [i * 0x9E3779B97F4A7C15 % 2**64 - 2**63 for i in range(1, 201)]
    rare_hashes = [-1, 63, 2**63 - 2]
    hashed_df = create_df(
        spark,
        [(0, common_hashes + rare_hashes), (1, common_hashes)],
        "id int, hashes array<bigint>",
    )
    rarity = set_join._Rarity.count(hashed_df.select(F.explode("hashes").alias("hash")))
    summaries_df = set_join._summarise_records(
        hashed_df.repartition(2), ["id"], rarity, Fraction(4, 5)
    )
    plan = get_physical_plan(summaries_df)
    assert "substring" not in plan and "shiftleft" not in plan
    # The frequency levels must not be expanded in the plan text or copied into every row.
    assert len(plan) < set_join.MIN_SLOTS and " AS levels" not in plan

    levels = dict.fromkeys(common_hashes, 2) | dict.fromkeys(rare_hashes, 0)
    keys = sorted(
        (level << 56) + (token % 2**64 >> 8) for token, level in levels.items()
    )
    summary = min(summaries_df.collect())
    assert summary["prefix"] == keys[:41]
    assert summary["parity"] % 2**64 == reduce(xor, [1 << key % 64 for key in keys])
    assert summary["odd_parity"] % 2**64 == reduce(
        xor, [(key >> 6 & 1) << key % 64 for key in keys]
    )
