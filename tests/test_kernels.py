"""Tests for the per-task kernels, using small tiles to exercise every tile boundary."""

from functools import partial
from unittest.mock import patch

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lyrictide.operators import kernels
from tests.brute_force import sort_by_score, cosine, length, rank_top_k
from tests.support import assert_same_rows, collect_sorted_tuples

patch_small_tiles = patch.multiple(
    kernels, CHUNK_ROWS=7, PANEL_ROWS=2, GATHERED_CELLS=40
)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)

# Use few distinct terms and weights so that ties are common.
VECTORS = st.dictionaries(
    st.integers(0, 11), st.sampled_from([0.0, 0.7, 1.0]), min_size=1
)
VECTORS = VECTORS.filter(length)
TRACKS = st.lists(VECTORS | st.just({3: 1.0}), min_size=1, max_size=30)
QUERIES = st.lists(VECTORS, min_size=1, max_size=5)


def create_vector_table(vectors, key):
    columns = {
        key: [-n for n in range(len(vectors))],
        "term_ids": [sorted(vector) for vector in vectors],
        "weights": [[vector[term] for term in sorted(vector)] for vector in vectors],
        "norm": [length(vector) for vector in vectors],
    }
    return pa.table(columns)


def run_selector(queries, tracks, selector):
    query_table = create_vector_table(queries, "query")
    track_table = create_vector_table(tracks, "track")
    pair_tables = kernels.emit_pairs(
        query_table,
        [track_table[:17], track_table[17:]],
        selector,
        ["query"],
        ["track"],
    )
    return [row for table in pair_tables for row in collect_sorted_tuples(table)]


@patch_small_tiles
@deterministic_settings
@given(QUERIES, TRACKS)
def test_every_pair_is_scored_once(queries, tracks):
    expected = [
        (-q, -t, float(cosine(query, track)), len(query.keys() & track.keys()))
        for q, query in enumerate(queries)
        for t, track in enumerate(tracks)
    ]
    actual = run_selector(
        queries, tracks, partial(kernels.select_all, count_shared=True)
    )
    assert_same_rows(actual, expected)
    assert all(0 <= score <= 1 for _, _, score, _ in actual)


@patch_small_tiles
@deterministic_settings
@given(QUERIES, TRACKS, st.integers(1, 4))
def test_per_task_top_k_matches_brute_force_ranking(queries, tracks, k):
    top_k_rows = run_selector(queries, tracks, partial(kernels.select_leaders, k=k))
    tie_broken_rows = run_selector(
        queries, tracks, partial(kernels.select_first, k=k, tie_break="track")
    )
    for q, query in enumerate(queries):
        all_scores = {-t: cosine(query, track) for t, track in enumerate(tracks)}
        top_k_scores = {
            track_id: score
            for query_id, track_id, score in top_k_rows
            if query_id == -q
        }
        tie_broken_scores = {
            track_id: score
            for query_id, track_id, score in tie_broken_rows
            if query_id == -q
        }
        assert_same_rows(rank_top_k(top_k_scores, k), rank_top_k(all_scores, k))
        assert_same_rows(
            sort_by_score(tie_broken_scores)[:k], sort_by_score(all_scores)[:k]
        )


@patch_small_tiles
@deterministic_settings
@given(
    st.sets(st.text("ab😋", min_size=1, max_size=3), min_size=1),
    st.lists(st.text("ab😋\0", max_size=5), min_size=1),
)
def test_words_do_not_match_across_text_boundaries(words, texts):
    text_table = pa.table({"seq": range(len(texts)), "text": texts})
    matches = pa.concat_tables(
        kernels.find_words(pa.table({"word": list(words)}), [text_table], ["seq"])
    )
    expected = [
        (seq, word) for seq, text in enumerate(texts) for word in words if word in text
    ]
    assert_same_rows(matches, expected)
