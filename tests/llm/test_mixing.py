import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lyrictide.llm import mixing
from lyrictide.llm.topics import classify_topic
from tests.llm.brute_force import words
from tests.llm.corpus import documents, collect_in_input_order, make_edge_case_rows
from tests.support import create_df, get_physical_plan, collect_dicts

CELL_SCHEMA = "cell array<string>, n_tokens bigint"


def compute_token_shares(rows, group_col, weight_col):
    totals = Counter()
    for row in rows:
        totals[row[group_col]] += row["n_tokens"] * row[weight_col]
    return {value: total / totals.total() for value, total in totals.items()}


def test_sample_matches_target_marginals(spark):
    rng = random.Random(2)
    sources = rng.choices(["big", "small", None], [6, 2, 2], k=6000)
    rows = [
        (
            n,
            "word " * rng.randint(5, 40),
            rng.choice(["en", "de", "en" if s else "de"]),
            s,
        )
        for n, s in enumerate(sources)
    ]
    targets = {
        "source": {"big": 2, "small": 1, None: 1},
        "lang": 0.0,
        "topic": {"0": 3, "1": 2},
    }
    docs = documents(spark, rows).withColumn("topic", F.col("doc_id") % 2)
    mixed_df = mixing.mix_sources(docs, targets, token_share=0.4)
    results = collect_in_input_order(mixed_df)

    expected_shares = {
        "source": {"big": 0.5, "small": 0.25, None: 0.25},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": {0: 0.6, 1: 0.4},
    }
    for column, shares in expected_shares.items():
        assert compute_token_shares(results, column, "probability") == pytest.approx(
            shares, abs=1e-4
        )
        assert compute_token_shares(results, column, "kept") == pytest.approx(
            shares, abs=0.03
        )
    expected_tokens = sum(row["n_tokens"] * row["probability"] for row in results)
    assert expected_tokens == pytest.approx(
        0.4 * sum(row["n_tokens"] for row in results)
    )
    assert "Python" not in get_physical_plan(mixed_df)


@pytest.mark.parametrize("cells_per_task", [1, 100])
def test_fully_samples_underrepresented_values_and_excludes_unlisted_values(
    spark, monkeypatch, cells_per_task
):
    monkeypatch.setattr(mixing, "CELLS_PER_TASK", cells_per_task)
    cells_df = create_df(
        spark, [(["a", "x"], 800), (["b", "x"], 100), (["c", "x"], 100)], CELL_SCHEMA
    )
    results = collect_dicts(
        mixing.calibrate(cells_df, [{"a": 1, "b": 1, "absent": 5}, 1.0], 0.5, 1e-3)
    )
    rates = {row["cell"][0]: row["probability"] for row in results}
    assert rates["b"] == 1 and rates["c"] == 0 and 250 / 800 < rates["a"] <= 400 / 800


def test_counts_tokens_and_samples_edge_case_rows(spark):
    rows = make_edge_case_rows()
    results = collect_in_input_order(
        mixing.mix_sources(documents(spark, rows), {"source": 1.0}, 0.5)
    )
    assert [row["n_tokens"] for row in results] == [
        len(words(text)) for _, text in rows
    ]
    assert [row["probability"] for row in results] == pytest.approx([0.5] * len(rows))
    assert len({row["kept"] for row in results if row["doc_id"] == 9006}) == 1


def test_assigns_topic_with_most_keyword_matches(spark):
    texts = ["A song, an ALBUM and a court.", "music law", "nothing of note", "", None]
    docs = documents(spark, list(enumerate(texts)))
    docs = docs.withColumn("topic", classify_topic(F.col("text")))
    assert [row["topic"] for row in collect_in_input_order(docs)] == [
        "culture",
        "legal",
        *["general"] * 3,
    ]
