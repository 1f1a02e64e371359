"""Test reports on inputs small enough to verify by hand, using the ``example`` vocabulary."""

import math

import pytest

from lyrictide.jobs.purge import purge_archive, purged_batches_table
from lyrictide.operators import charts, feed_reports, word_trends
from lyrictide.operators.index import compute_idf_drift
from lyrictide.operators.messages import extract_messages
from lyrictide.operators.pages import compute_page_freshness
from lyrictide.operators.scoring import explain_scores
from lyrictide.operators.sketches import estimate_score_quantiles
from lyrictide.operators.suggestions import count_theme_term_authors
from lyrictide.sources.stores import RESULT_SCHEMA, TRACK_SCHEMA, IndexStore
from tests.brute_force import create_vector_df
from tests.support import (
    FIRST_BATCH_ID,
    assert_same_rows,
    at,
    create_df,
    make_message_payload,
    collect_dicts,
    session_settings,
    collect_sorted_tuples,
)

LOVE, DANCE, NIGHT, FOOD = range(4)
SUGGESTION_SCHEMA = "batch_id bigint, theme string, track_id string, rank int, artist string, score double"


@pytest.fixture(scope="module")
def suggestions(spark):
    tracks_by_batch = {1: "ab", 2: "bc", 4: "ba"}
    rows = [
        (batch_id, "all", track, rank, "Duo" if track in "ab" else "Solo", 1 / rank)
        for batch_id, tracks in tracks_by_batch.items()
        for rank, track in enumerate(tracks, start=1)
    ]
    return create_df(spark, rows, SUGGESTION_SCHEMA)


@pytest.fixture(scope="module")
def feed(spark):
    posts = [
        (0, 1, "Love loving zebras"),
        (10, 1, "Love night"),
        (70, None, "Love zebra zebra"),
        (80, 2, "yak"),
        (500, 2, "Love dancing"),
    ]
    rows = [
        (seq, at(time), user, make_message_payload(text))
        for seq, (time, user, text) in enumerate(posts)
    ]
    return create_df(spark, rows, "feed_records")


def test_turnover_compares_with_previous_list_across_batch_gaps(suggestions):
    expected = [
        (1, "all", None, 2, 2, 0),
        (2, "all", 1, 2, 1, 1),
        (4, "all", 2, 2, 1, 1),
    ]
    assert collect_sorted_tuples(charts.compute_turnover(suggestions)) == expected


def test_chart_run_ends_when_track_is_missing_from_batch(suggestions):
    assert collect_sorted_tuples(charts.find_chart_runs(suggestions).drop("theme")) == [
        ("a", 1, 1, 1, 1, 1.0),
        ("a", 4, 4, 1, 2, 0.5),
        ("b", 1, 2, 2, 1, 0.75),
        ("b", 4, 4, 1, 1, 1.0),
        ("c", 2, 2, 1, 2, 0.5),
    ]


def test_artist_exposure_compares_suggestion_share_with_catalog_share(
    spark, suggestions
):
    tracks = create_df(
        spark, [("Duo",), ("Duo",), ("Solo",), ("Unheard",)], "artist string"
    )
    expected = [("all", "Duo", 1, 5, 2, 3, 5 / 3), ("all", "Solo", 2, 1, 1, 1, 2 / 3)]
    assert_same_rows(charts.compute_artist_exposure(suggestions, tracks), expected)


def test_lists_are_compared_by_overlap_and_rank(suggestions):
    rankings = suggestions.filter("batch_id < 3").selectExpr(
        "0 AS batch_id",
        "theme",
        "track_id",
        "rank",
        "score",
        "batch_id = 2 AS weighted",
    )
    assert_same_rows(
        charts.compute_list_overlap(rankings), [(0, "all", 2, 2, 1, 1 / 3, False)]
    )
    rank_changes = charts.compare_first_and_final_ranks(
        rankings.filter("NOT weighted"), rankings.filter("weighted")
    )
    expected = [("a", 1, None, None), ("b", 2, 1, 1.0), ("c", None, 2, 0.5)]
    assert collect_sorted_tuples(rank_changes.drop("batch_id", "theme")) == expected


def test_rising_terms_compare_only_consecutive_batches(spark):
    rows = [
        (1, LOVE, 3),
        (1, FOOD, 1),
        (2, LOVE, 2),
        (2, FOOD, 2),
        (2, NIGHT, 1),
        (4, DANCE, 1),
    ]
    counts = create_df(spark, rows, "batch_id bigint, term_id int, tf bigint")
    rising = word_trends.find_rising_terms(counts.selectExpr("*", "'all' AS theme"))
    actual = rising.select("batch_id", "term_id", "rank", "share", "previous_share")
    assert_same_rows(actual, [(2, NIGHT, 1, 0.2, 0.0), (2, FOOD, 2, 0.4, 0.25)])


def test_distinctive_terms_have_higher_share_than_in_overall_feed(spark):
    rows = [("all", LOVE, 6), ("all", FOOD, 2), ("food", LOVE, 2), ("food", FOOD, 2)]
    counts = create_df(spark, rows, "theme string, term_id int, tf bigint")
    actual = word_trends.find_distinctive_terms(counts)
    expected = [("food", FOOD, 2.0, math.log(2) / 2)]
    assert_same_rows(actual.select("theme", "term_id", "lift", "score"), expected)


def test_volume_counts_messages_authors_and_tokens(feed, example_index):
    volume = feed_reports.compute_group_volume(
        extract_messages(feed), ["batch_id"], example_index.vocabulary
    )
    expected = [
        (FIRST_BATCH_ID, 4, 2, 0.5, 9, 5, 2),
        (FIRST_BATCH_ID + 2, 1, 1, 1.0, 2, 2, 2),
    ]
    assert collect_sorted_tuples(volume) == expected


def test_shorter_batches_are_empty_more_often(feed, example_index):
    comparison = feed_reports.compare_batch_lengths(
        feed, example_index.vocabulary, (60, 240), ()
    )
    expected = [(60, "all", 9, 6, 2, 5 / 9, 5 / 9), (240, "all", 3, 1, 4, 5 / 3, 4 / 3)]
    assert_same_rows(comparison, expected)


def test_recurring_terms_meet_minimum_batch_share(feed, example_index):
    recurring = feed_reports.find_recurring_terms(
        extract_messages(feed), example_index.vocabulary, min_share=0.6
    )
    assert collect_sorted_tuples(recurring) == [("love", "love", 2, 4, 2, 1)]


def test_unknown_stems_use_most_frequent_form_as_example(spark, feed):
    known_terms = create_df(spark, [("love",), ("night",), ("danc",)], "term string")
    actual = feed_reports.find_unknown_stems(extract_messages(feed), known_terms)
    columns = "stem", "example", "occurrences", "n_messages", "rank"
    assert collect_sorted_tuples(actual.select(*columns)) == [
        ("yak", "yak", 1, 1, 2),
        ("zebra", "zebra", 3, 2, 1),
    ]


def test_authors_are_counted_once_per_term(feed, example_index):
    author_counts = count_theme_term_authors(feed, example_index.vocabulary).filter(
        f"batch_id = {FIRST_BATCH_ID}"
    )
    assert collect_sorted_tuples(author_counts.drop("batch_id")) == [
        ("all", LOVE, 2),
        ("all", NIGHT, 1),
    ]


def test_page_age_is_measured_from_end_of_track_batch(spark):
    results = create_df(
        spark, [("all", "track", "a", 1, "", "", 1.0, FIRST_BATCH_ID)], RESULT_SCHEMA
    )
    requests = [
        (request_id, at(time), None, None)
        for request_id, time in enumerate((100, 250, 500))
    ]
    ages = compute_page_freshness(
        create_df(spark, requests + requests[2:], "theme_requests"), results
    )
    assert collect_sorted_tuples(ages) == [("all", 3, 1, 1, 135.0, 260.0)]


def test_explain_scores_returns_per_term_contributions(spark, example_index):
    queries = create_vector_df(spark, {1: {LOVE: 3.0, NIGHT: 4.0}}, "query int")
    track = {(1, "a", 2 / 3): {LOVE: 2.0, NIGHT: 1.0, FOOD: 2.0}}
    matches = create_vector_df(spark, track, "query int, track_id string, score double")
    terms = example_index.vocabulary.lookup("term_id", "term")
    explained = explain_scores(queries, ["query"], matches, terms)
    expected = [(1, "love", 0.4, 0.6), (2, "night", 4 / 15, 0.4)]
    assert_same_rows(
        explained.select("position", "term", "contribution", "share"), expected
    )


def test_idf_drift_compares_track_vectors_under_old_and_new_idf(spark, example_index):
    new_idf = create_df(
        spark, [(term, 1.0) for term in range(4)], "term_id int, idf double"
    )
    drift = compute_idf_drift(example_index, new_idf).filter("track_id = 'TRB'")
    assert_same_rows(drift, [("TRB", 5**0.5, 2**0.5, 3 / 10**0.5)])


@pytest.mark.usefixtures("either_placement")
def test_quantiles_stay_accurate_after_merging_many_sketches(spark):
    scores = [max(n - 2_000, 0) / 4_000 for n in range(6_000)]
    vectors = {f"T{n}": {0: s, 1: (1 - s * s) ** 0.5} for n, s in enumerate(scores)}
    queries = create_vector_df(spark, {1: {0: 1.0}}, "query int")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        tracks = create_vector_df(spark, vectors, "track_id string")
        (row,) = collect_dicts(estimate_score_quantiles(queries, ["query"], tracks))
    assert (row["n_tracks"], row["n_positive"]) == (6_000, 3_999)
    assert [row["p50"], row["p90"], row["p99"]] == pytest.approx(
        [0.25, 0.85, 0.985], abs=0.0045
    )


def test_purge_removes_all_copies_of_deleted_message(spark, tmp_path):
    # The delete notices and the truncated line are synthetic.
    large_id = 2**62 + 1
    template = '{"delete":{"status":{"id":%s}}}'
    deleted = [
        make_message_payload("a", id=large_id),
        make_message_payload("a", id=large_id),
    ]
    notices = [
        template % large_id,
        template % large_id,
        template % '"7"',
        template % "8.0",
        (template % 9)[:-1],
    ]
    retained = [
        make_message_payload("a", id=value) for value in (large_id - 1, 7, 8, 9, None)
    ]
    retained += ["", f'{{"id":{large_id}}}']
    rows = [
        (n, at(240 * n), 1, payload)
        for n, payload in enumerate(deleted + notices + retained)
    ]
    purged = purge_archive(create_df(spark, rows, "feed_records"), str(tmp_path))
    assert collect_sorted_tuples(purged) == rows[2:]
    purged_batches = purged_batches_table(spark, str(tmp_path)).load()
    assert collect_sorted_tuples(purged_batches) == [
        (FIRST_BATCH_ID, 1),
        (FIRST_BATCH_ID + 1, 1),
    ]
    assert collect_sorted_tuples(purge_archive(purged, str(tmp_path))) == rows[2:]


def test_small_upsert_writes_only_a_patch(spark, example_index, tmp_path):
    def create_track_df(title, ids):
        rows = [(f"T{n}", "", title, [1], [0], [1.0], 1.0) for n in ids]
        return create_df(spark, rows, TRACK_SCHEMA)

    def upsert(changed_ids, upserted_ids):
        merged = store.upsert(
            create_track_df("", changed_ids).select("track_id"),
            create_track_df("new", upserted_ids),
        )
        assert_same_rows(merged, store.load().tracks)
        return (
            dict(collect_sorted_tuples(merged.groupBy("title").count())),
            store.tracks.versions(),
        )

    store = IndexStore(spark, str(tmp_path))
    store.save(
        example_index.vocabulary.header, lambda _: create_track_df("old", range(30))
    )
    assert upsert([0, 1], [0]) == ({"new": 1, "old": 28}, [0])
    assert upsert([1, 30], [1, 30]) == ({"new": 3, "old": 28}, [0])
    assert upsert([2], []) == ({"new": 3, "old": 27}, [0, 1])
