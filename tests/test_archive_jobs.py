import math
import random

import pytest
from pyspark.sql import functions as F
from lyrictide.operators.archive import block_report, query_idf
from lyrictide.operators.numbering import with_row_index
from lyrictide.operators.pages import answer_requests
from lyrictide.operators.suggestions import select_track_results
from lyrictide.sources.stores import RESULT_SCHEMA
from tests.support import FIRST_BATCH_ID, at, create_df, collect_sorted_tuples

EXAMPLE_TOP_TWO = [
    ("all", "TRA", 1, 0.821532),
    ("all", "TRD", 1, 0.821532),
    ("food", "TRA", 2, 0.579284),
    ("food", "TRC", 1, 0.901002),
    ("food", "TRD", 2, 0.579284),
    ("love", "TRA", 2, 0.582203),
    ("love", "TRC", 1, 0.704309),
    ("love", "TRD", 2, 0.582203),
]


def collect_suggestions(results_df):
    return collect_sorted_tuples(
        select_track_results(results_df).select(
            "theme", "track_id", "rank", F.round("score", 6)
        )
    )


def test_row_index_is_consecutive_for_sparse_keys(spark):
    rng = random.Random(3)
    keys = [
        *rng.sample(range(-500, 5_000), 2_000),
        *range(2**62, 2**62 + 3_000),
        -(2**63),
    ]
    rng.shuffle(keys)
    df = create_df(spark, [(key,) for key in keys], "seq bigint").repartition(5)
    expected = [(key, row_index) for row_index, key in enumerate(sorted(keys))]
    assert collect_sorted_tuples(with_row_index(df, "seq")) == expected


def test_request_uses_last_closed_batch_and_falls_back_to_older_tracks(spark):
    word_rows = [
        ("love", "word", f"w{n:02}", 1 + (n < 11), f"W{n}", None, 1.0)
        for n in range(12)
    ]
    track_rows = [
        ("love", "track", f"T{n}", 1, f"Title {n}", f"Artist {n}", 0.5) for n in (2, 1)
    ]
    results_df = create_df(
        spark, [(*row, FIRST_BATCH_ID) for row in word_rows + track_rows], RESULT_SCHEMA
    )
    cases = [
        (239.9, "Love"),
        (240, "Love"),
        (9_000, "Love"),
        (240, "love"),
        (240, None),
    ]
    requests = [
        (n, at(seconds), None, theme) for n, (seconds, theme) in enumerate(cases)
    ]

    expected_tracks = (FIRST_BATCH_ID, ["Artist 1", "Artist 2"], ["Title 1", "Title 2"])
    assert collect_sorted_tuples(
        answer_requests(create_df(spark, requests * 2, "theme_requests"), results_df)
    ) == [
        (0, "Theme: Love", [], None, [], []),
        (1, "Theme: Love", ["W11", *[f"W{n}" for n in range(9)]], *expected_tracks),
        (2, "Theme: Love", [], *expected_tracks),
        (3, "No Theme", [], None, [], []),
        (4, "No Theme", [], None, [], []),
    ]
