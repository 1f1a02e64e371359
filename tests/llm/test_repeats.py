import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lyrictide.llm.anchors import AnchorSelector
from lyrictide.llm.repeats import BUCKET_BYTES, remove_repeats, find_repeat_groups
from lyrictide.llm.suffix_array import build_enhanced_suffix_array
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    replace_random_words,
    collect_in_input_order,
    make_edge_case_rows,
    generate_text,
)
from tests.support import group_rows

BINARY_TEXTS = st.lists(
    st.text("ab", max_size=40).map(str.encode), min_size=1, max_size=4
)


def make_rows_with_repeats():
    passage = generate_text("passage", 150)
    base = generate_text("base", 600)
    texts = [
        f"{generate_text(seed, 40)} {passage} {generate_text(-seed, 40)}"
        for seed in range(1, 12)
    ]
    texts += [replace_random_words(base, seed, 5) for seed in range(12)] + [base, base]
    texts += [f"<{passage[::-1][:200]}>", f"[{passage[::-1][:200]}]"]
    texts += [f"<{base[::-1][:199]}>", f"[{base[::-1][:199]}]"]
    texts += [
        "x" * 200,
        "y" * 201,
        "again and again.\n" * 400,
        "é" * 150 + "a",
        "é" * 150 + "ü",
    ]
    texts += [f"{generate_text('self', 60)} | {generate_text('self', 60)}"]
    return list(enumerate(texts))


@pytest.mark.parametrize("bucket_bytes", [BUCKET_BYTES, 8_000])
def test_remove_repeats_matches_brute_force(spark, bucket_bytes):
    rows = make_rows_with_repeats() + make_edge_case_rows()
    texts = [(text or "").encode() for _, text in rows]
    results = collect_in_input_order(
        remove_repeats(documents(spark, rows), bucket_bytes=bucket_bytes)
    )
    expected = brute_force.find_repeated_spans(texts, 200)
    for text, spans, result in zip(texts, expected, results, strict=True):
        assert [
            (span["start"], span["end"]) for span in result["removed_spans"]
        ] == spans
        for start, end in reversed(spans):
            text = text[:start] + text[end:]
        assert result["kept_bytes"] == text


def test_repeat_groups_contain_all_occurrences_of_maximal_repeats(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 70))) for _ in range(40)]
    texts += [texts[3], texts[3], "ab" * 25, "a" * 30]
    groups = group_rows(
        find_repeat_groups(documents(spark, list(enumerate(texts))), 11), "group_id"
    )
    actual = [
        (rows[0]["length"], frozenset((row["doc_id"], row["start"]) for row in rows))
        for rows in groups.values()
    ]
    assert len(actual) == len(set(actual)) > 100
    assert set(actual) == brute_force.find_maximal_repeats(
        [text.encode() for text in texts], 11
    )


@settings(deadline=None)
@given(BINARY_TEXTS, st.sampled_from([b"a", b"ab", b"aba"]))
def test_suffix_array_is_sorted_with_correct_lcp_values(texts, anchor):
    texts = [*texts, anchor]
    suffix_array, lcp = build_enhanced_suffix_array(texts, anchor)
    suffixes = [texts[idx][pos:] for idx, pos in suffix_array]
    all_suffixes = [text[pos:] for text in texts for pos in range(len(text))]
    assert suffixes == sorted(
        suffix for suffix in all_suffixes if suffix.startswith(anchor)
    )
    for previous, suffix, length in zip(suffixes, suffixes[1:], lcp[1:]):
        assert length == max(
            n for n in range(len(previous) + 1) if suffix.startswith(previous[:n])
        )


@settings(deadline=None)
@given(BINARY_TEXTS, st.integers(1, 18))
def test_identical_windows_select_same_anchor(texts, min_length):
    selector = AnchorSelector(min_length)
    offset_by_window = {}
    for text in texts:
        anchor_positions, window_bounds = selector.elect(text)
        assert window_bounds[-1] == max(len(text) - min_length + 1, 0)
        for pos, first_window, end_window in zip(
            anchor_positions, window_bounds, window_bounds[1:]
        ):
            for start in range(first_window, end_window):
                offset = offset_by_window.setdefault(
                    text[start : start + min_length], pos - start
                )
                assert offset == pos - start and 0 <= offset < selector.reach
