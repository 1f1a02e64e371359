import random

import pytest
from pyspark.sql import functions as F

from lyrictide.operators import scoring
from lyrictide.operators.ranking import top_k_exact, top_k_with_ties
from lyrictide.plans.recommend import diverse_suggestions
from tests.brute_force import (
    sort_by_score,
    cosine,
    rank_top_k,
    create_vector_df,
    collect_vectors,
)
from tests.support import assert_same_rows, create_df, collect_sorted_tuples


def make_random_vectors(count, seed, max_terms):
    rng = random.Random(seed)
    return [
        {
            term: rng.uniform(0.4, 3)
            for term in rng.sample(range(60), rng.randint(1, max_terms))
        }
        for _ in range(count)
    ]


# A third of the tracks share one vector. One track has a zero-weight term; one query has no match.
DUPLICATE_VECTOR = {3: 1.0, 4: 2.0}
TRACKS = {
    f"T{n:04}": v if n % 3 else DUPLICATE_VECTOR
    for n, v in enumerate(make_random_vectors(1_300, 1, 8))
}
TRACKS |= {"Tzero": {70: 0.0, 71: 1.0}, "Té": {72: 1.0}}
QUERIES = dict(
    enumerate(
        [
            *make_random_vectors(9, 2, 40),
            DUPLICATE_VECTOR,
            {70: 1.0},
            {72: 1.0},
            {999: 1.0},
        ]
    )
)
GENRES = {track: ("rock", "", "folk", "rock")[n % 4] for n, track in enumerate(TRACKS)}


def compute_expected_scores(query, genre=None):
    return {
        t: cosine(query, v) for t, v in TRACKS.items() if genre in (None, GENRES[t])
    }


@pytest.fixture
def tracks(spark):
    vectors = {(track, GENRES[track]): vector for track, vector in TRACKS.items()}
    return create_vector_df(
        spark, vectors, "track_id string, genre string"
    ).repartition(2)


@pytest.fixture
def queries(spark):
    return create_vector_df(spark, QUERIES, "query int")


def test_top_k_cutoff_ties_are_kept_or_broken_by_name(spark):
    rows = zip("aaabbb", "xzyxyz", (5, 4, 4, 5, 5, 4))
    df = create_df(spark, rows, "key string, name string, value int")
    with_ties = top_k_with_ties(df, ["key"], F.col("value"), 2).drop("value")
    assert collect_sorted_tuples(with_ties) == [*zip("aaabb", "xyzxy", (1, 2, 2, 1, 1))]
    without_ties = top_k_exact(df, ["key"], F.col("value"), "name", 2).drop("value")
    assert collect_sorted_tuples(without_ties) == [*zip("aabb", "xyxy", (1, 2, 1, 2))]


@pytest.mark.usefixtures("either_placement")
class TestBothPlacements:
    def test_top_tracks(self, queries, tracks):
        actual = scoring.find_top_tracks(queries, ["query"], tracks, k=5)
        expected = [
            (q, *row)
            for q, v in QUERIES.items()
            for row in rank_top_k(compute_expected_scores(v), 5)
        ]
        assert_same_rows(actual.select("query", "track_id", "rank", "score"), expected)

    def test_playlists(self, queries, tracks):
        actual = scoring.playlists(queries, ["query"], tracks, k=5)
        expected = [
            (q, position, *pair)
            for q, v in QUERIES.items()
            for position, pair in enumerate(
                sort_by_score(compute_expected_scores(v))[:5], start=1
            )
        ]
        assert_same_rows(
            actual.select("query", "position", "track_id", "score"), expected
        )

    def test_one_ranking_per_genre(self, queries, tracks):
        actual = scoring.find_top_tracks(queries, ["query"], tracks, k=3, per="genre")
        expected = [
            (q, genre, *row)
            for q, v in QUERIES.items()
            for genre in set(GENRES.values())
            for row in rank_top_k(compute_expected_scores(v, genre), 3)
        ]
        assert_same_rows(
            actual.select("query", "genre", "track_id", "rank", "score"), expected
        )

    def test_query_matches_only_tracks_in_same_genre(self, spark, tracks):
        query_vectors = {
            (q, ("rock", "", "polka")[q % 3]): v for q, v in QUERIES.items()
        }
        queries = create_vector_df(spark, query_vectors, "query int, genre string")
        actual = scoring.find_top_tracks(
            queries, ["query", "genre"], tracks, k=3, within=["genre"]
        )
        expected = [
            (*key, *row)
            for key, v in query_vectors.items()
            for row in rank_top_k(compute_expected_scores(v, key[1]), 3)
        ]
        assert_same_rows(
            actual.select("query", "genre", "track_id", "rank", "score"), expected
        )

    def test_score_all_pairs_includes_zero_scores_and_zero_weight_terms(
        self, queries, tracks
    ):
        actual = scoring.score_all_pairs(queries, ["query"], tracks, count_shared=True)
        expected = [
            (q, track, len(query.keys() & vector.keys()), float(cosine(query, vector)))
            for q, query in QUERIES.items()
            for track, vector in TRACKS.items()
        ]
        assert_same_rows(actual, expected)

    def test_assigns_each_track_to_one_nearest_centroid(self, spark, tracks):
        centroids = {f"c{q:02}": v for q, v in QUERIES.items()} | {
            "b": DUPLICATE_VECTOR
        }
        actual = scoring.assign_nearest_centres(
            create_vector_df(spark, centroids, "name string"), "name", tracks
        )
        expected = [
            (
                track,
                min(
                    centroids,
                    key=lambda c: (-round(cosine(centroids[c], vector), 9), c),
                ),
            )
            for track, vector in TRACKS.items()
        ]
        assert_same_rows(actual.select("track_id", "name"), expected)

    def test_supports_self_join(self, tracks):
        queries = tracks.filter("track_id = 'T0001'").withColumnRenamed(
            "track_id", "query"
        )
        actual = scoring.playlists(queries, ["query"], tracks, k=3).select(
            "track_id", "score"
        )
        assert_same_rows(
            actual, sort_by_score(compute_expected_scores(TRACKS["T0001"]))[:3]
        )

    def test_returns_no_rows_when_either_input_is_empty(self, queries, tracks):
        assert (
            collect_sorted_tuples(
                scoring.find_top_tracks(queries.limit(0), ["query"], tracks)
            )
            == []
        )
        assert (
            collect_sorted_tuples(
                scoring.find_top_tracks(queries, ["query"], tracks.limit(0))
            )
            == []
        )


def test_diverse_suggestions_follow_maximal_marginal_relevance(
    spark, small_dir, small_index, small_theme_vectors
):
    tracks = collect_vectors(small_index.tracks, "track_id")
    expected = []
    for group, query in collect_vectors(
        small_theme_vectors, "batch_id", "theme"
    ).items():
        candidates = dict(
            sort_by_score({t: cosine(query, v) for t, v in tracks.items()})[:50]
        )
        max_similarity = dict.fromkeys(candidates, 0.0)
        for position in range(1, min(10, len(candidates)) + 1):
            selected = min(
                candidates,
                key=lambda t: (
                    -round(0.7 * candidates[t] - 0.3 * max_similarity[t], 9),
                    t,
                ),
            )
            expected.append(
                (
                    *group,
                    position,
                    selected,
                    candidates.pop(selected),
                    max_similarity[selected],
                )
            )
            max_similarity = {
                t: max(max_similarity[t], cosine(tracks[t], tracks[selected]))
                for t in candidates
            }
    assert_same_rows(diverse_suggestions(spark, small_dir), expected)


def test_diverse_playlists_rank_duplicates_of_selected_track_last(spark):
    tracks = {"Ta": {0: 1.0}, "Tb": {0: 1.0}, "Tc": {1: 1.0}, "Td": {2: 1.0}}
    queries = create_vector_df(spark, {1: {0: 1.0, 1: 0.9}}, "query int")
    catalog = create_vector_df(spark, tracks, "track_id string")
    actual = scoring.build_diverse_playlists(queries, ["query"], catalog)
    expected = [(1, "Ta", 0.0), (2, "Tc", 0.0), (3, "Tb", 1.0)]
    assert (
        collect_sorted_tuples(actual.select("position", "track_id", "likeness"))
        == expected
    )
