import random
import re

import pytest

from lyrictide.llm import set_join
from lyrictide.llm.line_dedup import dedup_lines, line_words
from tests.llm import brute_force
from tests.llm.corpus import (
    VOCABULARY,
    documents,
    replace_random_words,
    collect_in_input_order,
    make_edge_case_rows,
    generate_text,
)
from tests.support import get_physical_plan

TEN_WORD_LINE = "a b c d e f g h i j"
EXAMPLE_ROWS = [
    (2, f"{TEN_WORD_LINE}\n\nJ  I\tH G F E D C B A a"),
    (1, "a b c d e f g h\np q r s t u v w x y"),
    (3, "p q r s t u v\np q r s t u v w x z\nq r s t u v w x z zz"),
]


def make_random_rows():
    rng = random.Random(1)
    long_line = generate_text(0, 400, [f"t{i}" for i in range(2000)])
    lines = [
        generate_text(seed, rng.randint(1, 14), VOCABULARY[:14]) for seed in range(400)
    ]
    lines += [
        replace_random_words(long_line, seed, rng.randint(1, 60)) for seed in range(80)
    ]
    rng.shuffle(lines)
    return [
        (100 + start, "\n".join(lines[start : start + 6]))
        for start in range(0, len(lines), 6)
    ]


@pytest.mark.parametrize("threshold, hot_count", [(0.8, 1000), (0.5, 20)])
def test_dedup_lines_matches_brute_force(spark, monkeypatch, threshold, hot_count):
    monkeypatch.setattr(set_join, "MIN_HOT_COUNT", hot_count)
    monkeypatch.setattr(set_join, "shuffle_partitions", lambda _: 10**6)
    rows = EXAMPLE_ROWS + make_random_rows() + make_edge_case_rows()
    deduped_df = dedup_lines(documents(spark, rows), threshold)
    expected = brute_force.find_repeated_lines(rows, threshold)
    results = collect_in_input_order(deduped_df)

    for (doc_id, text), result in zip(rows, results, strict=True):
        removed = expected[doc_id, text]
        remaining_lines = [
            line for i, line in enumerate((text or "").split("\n")) if i not in removed
        ]
        assert result["removed_lines"] == removed
        assert result["text"] == (text and "\n".join(remaining_lines))
    assert "Python" not in get_physical_plan(deduped_df)
    if threshold == 0.8:
        # An 8/10 word overlap is exactly at the threshold. Later lines are also compared
        # against lines that were already removed.
        assert [result["removed_lines"] for result in results[:3]] == [
            [0, 2],
            [],
            [1, 2],
        ]


def test_line_words_splits_on_ascii_whitespace(spark):
    lines = ["", " ", "A b", " a  B ", "a\tb\r", "\va \f b", "a\xa0b", None]
    docs = documents(spark, list(enumerate(lines)))
    actual = [
        row["words"]
        for row in collect_in_input_order(
            docs.withColumn("words", line_words(docs["text"]))
        )
    ]
    assert actual == [[], [], *[["a", "b"]] * 4, ["a\xa0b"], None]


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        dedup_lines(documents(spark, EXAMPLE_ROWS), 0)


def test_candidate_join_reuses_shuffle_exchange(spark, monkeypatch):
    plans = []
    with_candidates = set_join._with_candidates

    def capture_plan(*args):
        candidates_df = with_candidates(*args)
        candidates_df.toArrow()
        plans.append(get_physical_plan(candidates_df))
        return candidates_df

    monkeypatch.setattr(set_join, "_with_candidates", capture_plan)
    dedup_lines(documents(spark, EXAMPLE_ROWS))
    assert re.search(r"ReusedExchange .*hashpartitioning\(bucket", plans[0])
