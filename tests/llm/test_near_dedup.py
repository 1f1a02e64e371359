import random

import numpy as np
import pytest

from lyrictide.llm.components import connected_components
from lyrictide.llm.near_dedup import NearDedupConfig, group_near_duplicates
from lyrictide.llm.superminhash import compute_signatures
from lyrictide.llm.words import GOLDEN_GAMMA, mix64
from lyrictide.sources.scratch import Scratch
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    replace_random_words,
    collect_in_input_order,
    make_edge_case_rows,
    generate_text,
)
from tests.support import create_df, group_rows


def make_near_duplicate_texts():
    base = generate_text("base", 200)
    passage = generate_text("passage", 90)
    chain = [generate_text("chain", 150)]
    for seed in range(12):
        chain.append(replace_random_words(chain[-1], seed, 3))
    numbers = [str(number) for number in range(13)]
    return [
        *[replace_random_words(base, seed, 1 + seed % 7) for seed in range(60)],
        *[f"{passage} {generate_text(seed, 30)}" for seed in range(30)],
        *reversed(chain),
        *[base.upper().replace("Ö", "ö").replace(" ", "\n")] * 3,
        # Sharing 8 of 10 shingles is exactly at the threshold; 6 of 10 is below it.
        *[" ".join(numbers[:end]) for end in (13, 11, 9)],
        *["two words", "Two\twords", "words two"],
    ]


@pytest.mark.parametrize("tile_docs", [256, 4])
def test_near_duplicate_groups_match_brute_force(spark, tile_docs):
    rows = list(enumerate(make_near_duplicate_texts())) + make_edge_case_rows()
    config = NearDedupConfig(shingle_words=4, tile_docs=tile_docs)
    results = collect_in_input_order(
        group_near_duplicates(documents(spark, rows), config)
    )
    groups = brute_force.find_near_duplicate_groups([text for _, text in rows], 4, 0.8)
    for (doc_id, text), group, result in zip(rows, groups, results, strict=True):
        min_doc_id = min(rows[member][0] for member in group)
        assert result["n_shingles"] == len(brute_force.shingles(text, 4))
        assert (result["component_id"], result["kept"]) == (
            min_doc_id,
            min_doc_id == doc_id,
        )


def test_finds_connected_components_across_tasks(spark):
    rng = random.Random(4)
    edges = [(node, node + 1) for node in range(60)] + [
        (100, node) for node in range(101, 140)
    ]
    edges += [(rng.randrange(150, 250), rng.randrange(150, 250)) for _ in range(50)]
    with Scratch(spark) as scratch:
        labels_df = connected_components(
            create_df(spark, edges, "a bigint, b bigint"), scratch, 30
        )
        groups = group_rows(labels_df, "component").values()
    expected = brute_force.find_connected_components(250, edges)
    actual = {frozenset(row["node"] for row in rows) for rows in groups}
    assert actual == {frozenset(expected[node]) for node, _ in edges}


def test_early_termination_preserves_signatures():
    n_slots = 24
    offsets = np.array([0, 1, 1, 6, 46, 346])
    elements = mix64(np.arange(offsets[-1], dtype=np.uint64))
    salts = np.arange(1, n_slots + 1, dtype=np.uint64) * GOLDEN_GAMMA
    for start, end, signature in zip(
        offsets, offsets[1:], compute_signatures(elements, offsets, n_slots)
    ):
        expected = [2**64 - 1] * n_slots
        for element in elements[start:end]:
            slots = list(range(n_slots))
            for rank, hash_value in enumerate(mix64(element + salts).tolist()):
                swap_idx = rank + (hash_value % 2**32 * (n_slots - rank) >> 32)
                slots[rank], slots[swap_idx] = slots[swap_idx], slots[rank]
                expected[slots[rank]] = min(
                    expected[slots[rank]], rank << 56 | hash_value >> 8
                )
        assert signature.tolist() == expected


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    n_slots, n_pairs = 128, 600
    unions = mix64(np.arange(30 * n_pairs, dtype=np.uint64)).reshape(n_pairs, 30)
    offsets = np.arange(n_pairs + 1) * 24
    signatures_a = compute_signatures(unions[:, :24].ravel(), offsets, n_slots)
    signatures_b = compute_signatures(unions[:, 6:].ravel(), offsets, n_slots)
    estimates = (signatures_a == signatures_b).mean(axis=1)
    jaccard = 18 / 30
    assert estimates.mean() == pytest.approx(jaccard, abs=0.005)
    assert estimates.var() < 0.7 * jaccard * (1 - jaccard) / n_slots
