from itertools import combinations

import pytest
from pyspark.sql import functions as F

from lyrictide.llm.spot_signatures import (
    SpotSignatureConfig,
    fingerprint,
    fingerprint_documents,
    jaccard_similarity,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    VOCABULARY,
    documents,
    replace_random_words,
    collect_in_input_order,
    make_edge_case_rows,
    generate_text,
)
from tests.support import create_df, get_physical_plan, collect_dicts

WORDS = VOCABULARY + ["the", "The", "a", "is", "der", "de,"] * 5


def spots(text, rules=SpotSignatureConfig()):
    return brute_force.spot_signatures(
        text, rules.anchors, rules.spot_distance, rules.chain_length
    )


@pytest.mark.parametrize(
    "rules, threshold",
    [(SpotSignatureConfig(), 0.0), (SpotSignatureConfig(("the", "a"), 2, 3), 0.5)],
)
def test_similarity_matches_jaccard_of_spot_signatures(spark, rules, threshold):
    base = generate_text(0, 200, WORDS)
    pairs = [(base, replace_random_words(base, seed, 3 * seed)) for seed in range(12)]
    pairs += [
        (base, base[:200]),
        (base, f"Home | Shop | {base}"),
        ("the", "the a"),
        ("x y", "y z"),
    ]
    pairs += [(None, ""), ("", base), ("?!", "the end")]
    pairs_df = create_df(spark, pairs, "first string, second string")
    fingerprints = [fingerprint(F.col(name), rules) for name in pairs_df.columns]
    for row in collect_dicts(
        pairs_df.withColumn("likeness", jaccard_similarity(*fingerprints, threshold))
    ):
        expected = brute_force.jaccard(
            spots(row["first"], rules), spots(row["second"], rules)
        )
        assert row["likeness"] == pytest.approx(
            expected if expected >= threshold else 0
        )


def test_each_duplicate_references_an_earlier_match(spark):
    bases = [generate_text(seed, 40 + 25 * seed, WORDS) for seed in range(12)]
    texts = [
        replace_random_words(base, seed, 2 * seed)
        for seed in range(8)
        for base in bases
    ]
    rows = list(enumerate(texts + texts[:3])) + make_edge_case_rows()
    fingerprinted_df = fingerprint_documents(documents(spark, rows))
    results = collect_in_input_order(fingerprinted_df)
    signature_sets = [spots(text) for _, text in rows]

    for i, result in enumerate(results[: len(texts) + 3]):
        scores = [
            brute_force.jaccard(signature_sets[i], earlier)
            for earlier in signature_sets[:i]
        ]
        if max(scores, default=0) >= 0.8:
            assert result["duplicate_likeness"] == scores[result["duplicate_of"]] >= 0.8
        else:
            assert result["duplicate_of"] is None
    assert [result["duplicate_of"] for result in results[len(texts) + 3 :]] == [
        None
    ] * 13
    assert [len(result["fingerprint"].split()) for result in results] == list(
        map(len, signature_sets)
    )
    assert results[0]["fingerprint"] == results[len(texts)]["fingerprint"]
    assert "Python" not in get_physical_plan(fingerprinted_df)


def test_duplicate_clusters_include_transitive_matches(spark):
    def make_text(prefix, start):
        return " ".join(f"{prefix}{i}" for i in range(start, start + 100))

    # The first two texts are connected only transitively, through the third.
    texts = [make_text("x", start) for start in (0, 20, 10, 20)]
    texts += [
        make_text("y", 10 * step) for step in (4, 0, 8, 2, 6, 1, 3, 5, 7, 9, 10, 11, 30)
    ]
    texts += [
        replace_random_words(make_text("z", 0), seed, 1 + seed % 9)
        for seed in range(90, 0, -1)
    ]
    texts += ["all alone", "same words", "same words"]
    signature_sets, expected = list(map(spots, texts)), list(range(len(texts) + 2))
    for a, b in combinations(range(len(texts)), 2):
        if brute_force.jaccard(signature_sets[a], signature_sets[b]) >= 0.8:
            min_label, max_label = sorted((expected[a], expected[b]))
            expected = [
                min_label if label == max_label else label for label in expected
            ]

    results = collect_in_input_order(
        fingerprint_documents(documents(spark, enumerate([*texts, "", None])))
    )
    assert [result["duplicate_class"] for result in results] == expected
    assert expected[:4] == [0] * 4 and results[1]["duplicate_of"] is None
