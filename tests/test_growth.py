"""Check that shuffle size, storage and task memory grow linearly with input, not quadratically.

All vectors and messages are synthetic.
"""

import math
import random

import pytest
from pyspark.sql import functions as F

from lyrictide.operators import (
    clustering,
    kernels,
    scoring,
    search,
    sketches,
    tastes,
    terms,
    word_neighbours,
)
from lyrictide.operators.vectors import compute_mean_vectors
from lyrictide.operators.vocabulary import Vocabulary
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    make_message_payload,
    get_physical_plan,
    session_settings,
)

VECTOR_SCHEMA = "term_ids array<int>, weights array<double>, norm double"
HEADER_SCHEMA = "term_id int, term string, display string"
NO_BROADCAST_CONF = {
    "spark.lyrictide.broadcastBytes": "0",
    "spark.lyrictide.blockBytes": "8000",
}
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
SMALL_TASK_CONF = {"spark.lyrictide.taskRows": "100"}
WORDS = ["cat", "dog", "fox", "hen", "owl"]


def make_vectors_df(spark, key, vector_ids, n_terms=8):
    rng, rows = random.Random(key), []
    for vector_id in vector_ids:
        weights = [rng.uniform(0.1, 1) for _ in range(n_terms)]
        rows.append(
            (
                vector_id,
                sorted(rng.sample(range(60), n_terms)),
                weights,
                math.hypot(*weights),
            )
        )
    return create_df(spark, rows, f"{key}, {VECTOR_SCHEMA}").coalesce(1)


def make_tracks_df(spark, n_tracks=400):
    return make_vectors_df(
        spark, "track_id string", [f"T{i:04d}" for i in range(n_tracks)]
    )


def make_profiles_df(spark, n_terms=30):
    return make_vectors_df(spark, "user_id bigint", range(20), n_terms)


@pytest.fixture
def circle_inputs(spark):
    """Build inputs for 200 listeners who each post every word once; user 0 follows all users."""
    user_ids = range(200)
    header_df = create_df(
        spark, [(n, w, w) for n, w in enumerate(WORDS)], HEADER_SCHEMA
    )
    return (
        create_df(
            spark,
            [(n, at(0), n, make_message_payload(" ".join(WORDS))) for n in user_ids],
            "feed_records",
        ),
        create_df(spark, [(user_id, None, None) for user_id in user_ids], "listeners"),
        create_df(spark, [(0, user_id) for user_id in user_ids], "user_contacts"),
        Vocabulary.of(header_df),
    )


def get_max_partition_rows(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def spy_on_first_argument(monkeypatch, module, function_name):
    """Patch a module function and return a list that records the first argument of each call."""
    original = getattr(module, function_name)
    captured_args = []

    def spy(first_arg, *args, **kwargs):
        captured_args.append(first_arg)
        return original(first_arg, *args, **kwargs)

    monkeypatch.setattr(module, function_name, spy)
    return captured_args


def test_non_broadcast_scoring_avoids_shuffle_and_emits_only_final_top_k(spark):
    inputs = make_profiles_df(spark), ["user_id"], make_tracks_df(spark)
    expected_df = scoring.find_top_tracks(*inputs, k=3)
    with session_settings(spark, NO_BROADCAST_CONF | SMALL_BATCH_CONF):
        candidates_df = scoring.select_top_k_candidates(*inputs, ["track_id"], k=3)
        assert "Exchange" not in get_physical_plan(candidates_df)
        assert candidates_df.count() == 20 * 3
        assert_same_rows(scoring.find_top_tracks(*inputs, k=3), expected_df)


def test_blending_prunes_tracks_that_cannot_reach_top_k_in_any_batch(spark):
    profiles = (
        make_profiles_df(spark)
        .limit(2)
        .withColumn("profile_weight", F.lit(0.5))
        .toArrow()
    )
    feed = make_vectors_df(spark, "batch_id bigint", range(4), 30).toArrow()
    tracks = make_tracks_df(spark, 2_000).toArrow()
    selections = list(
        kernels.select_blended_top_k(profiles, kernels.pieces(tracks, 100), 3, feed)
    )
    assert sum(mask.size for _, mask, _ in selections) < 2 * 4 * 2_000 / 4
    selected_scores = {
        score
        for _, mask, values in selections
        for score in values["score"][mask].round(9)
    }
    chunk = kernels.Chunk(tracks)
    blended_scores = 0.5 * chunk.cosines(profiles)[:, None] + 0.5 * chunk.cosines(feed)
    blended_scores.sort()
    assert set(blended_scores[..., -3:].round(9).flat) <= selected_scores


def test_pair_cosines_do_not_explode_terms(spark):
    profiles_df = make_profiles_df(spark, 5)
    tracks_df = make_tracks_df(spark, 30)
    expected_df = scoring.score_all_pairs(profiles_df, ["user_id"], tracks_df)
    scored_df = scoring.compute_pair_cosines(
        expected_df.drop("score"), profiles_df, ["user_id"], tracks_df
    )
    assert "Generate" not in get_physical_plan(scored_df)
    assert_same_rows(scored_df, expected_df)


def test_tracks_are_deduplicated_across_shortlists(spark, monkeypatch):
    track_counts = []

    def spy_on_playlists(queries_df, keys, tracks_df, *args, **kwargs):
        track_counts.append(tracks_df.count())
        return scoring.playlists(queries_df, keys, tracks_df, *args, **kwargs)

    monkeypatch.setattr(tastes, "playlists", spy_on_playlists)
    assert (
        tastes.build_playlists_from_shortlists(
            make_profiles_df(spark), make_tracks_df(spark)
        ).count()
        == 200
    )
    assert max(track_counts) <= 400


def test_postings_cosines_match_chunk_cosines(spark):
    profiles = make_profiles_df(spark, 3).toArrow()
    tracks = make_tracks_df(spark).toArrow()
    postings_cosines = kernels.Postings(tracks).cosines(profiles)
    assert abs(postings_cosines - kernels.Chunk(tracks).cosines(profiles)).max() < 1e-12


def test_clustering_checkpoints_centroids_but_not_tracks(spark, monkeypatch):
    checkpointed_dfs = spy_on_first_argument(monkeypatch, clustering, "checkpointed")
    clusters = clustering.cluster_vectors(make_tracks_df(spark, 100), tolerance=0)
    assert max(df.count() for df in checkpointed_dfs) <= 10
    assignments_df = scoring.assign_nearest_centres(
        clusters.centres, "cluster_id", make_tracks_df(spark, 100)
    )
    assert_same_rows(assignments_df.select(*clusters.members.columns), clusters.members)
    assert_same_rows(
        clusters.centres, compute_mean_vectors(clusters.members, ["cluster_id"])
    )


def test_search_over_many_centroids_uses_queries_as_build_side(spark, monkeypatch):
    build_side_dfs = spy_on_first_argument(monkeypatch, scoring, "map_block_pairs")
    queries_df = make_profiles_df(spark)
    items_df = make_tracks_df(spark).withColumn("size", F.lit(2))
    with session_settings(spark, SMALL_BATCH_CONF):
        top_items_df = search.select_top_until_quota(
            queries_df, ["user_id"], items_df, "track_id", 3, 9
        )
        expected_df = scoring.playlists(queries_df, ["user_id"], items_df, 5).drop(
            "position"
        )
        assert_same_rows(top_items_df.select(*expected_df.columns), expected_df)
    assert build_side_dfs[0].count() == 20


def test_pruned_search_does_not_checkpoint_cluster_members(spark, monkeypatch):
    checkpointed_dfs = spy_on_first_argument(monkeypatch, clustering, "checkpointed")
    queries_df = make_profiles_df(spark)
    tracks_df = make_tracks_df(spark, 100)
    with session_settings(spark, NO_BROADCAST_CONF):
        clusters = clustering.cluster_vectors(tracks_df, max_passes=1)
        results_df = search.search_clusters(queries_df, ["user_id"], clusters, effort=1)
    assert max(df.count() for df in checkpointed_dfs) <= 10
    assert_same_rows(
        results_df.drop("n_scored"),
        scoring.playlists(queries_df, ["user_id"], tracks_df),
    )


def test_contexts_are_checkpointed_as_one_row_per_token(spark, monkeypatch):
    checkpointed_dfs = spy_on_first_argument(
        monkeypatch, word_neighbours, "checkpointed"
    )
    texts = [("cat dog",), ("cat dog fox",), ("owl",), ("",), (None,)] * 30
    vectors_df = word_neighbours.build_context_vectors(
        create_df(spark, texts, "text string").repartition(3), 1
    )
    assert checkpointed_dfs[0].count() == 4
    smoothed_total = 60**0.75 + 90**0.75 + 30**0.75
    dog_neighbour_weights = [math.log(smoothed_total / 90**0.75)]
    dog_weights = sorted(math.log(n / 90 * smoothed_total / n**0.75) for n in (60, 30))
    expected = [
        ("cat", 60, dog_neighbour_weights),
        ("dog", 60, dog_weights),
        ("fox", 30, dog_neighbour_weights),
    ]
    assert_same_rows(
        vectors_df.select("token", "uses", F.sort_array("weights")), expected
    )


def test_related_word_search_uses_theme_words_as_build_side(spark, monkeypatch):
    build_side_dfs = spy_on_first_argument(monkeypatch, scoring, "map_block_pairs")
    texts = [("cat sleeps",), ("dog sleeps",), ("owl hoots",)] * 10
    theme_words_df = create_df(spark, [("cat",)], "theme_word string")
    related_df = word_neighbours.find_related_words(
        create_df(spark, texts, "text string"), theme_words_df, 100
    )
    assert_same_rows(related_df, [("cat", "dog", 1 / 3, 1)])
    assert build_side_dfs[0].count() == 1


def test_token_occurrences_are_not_shuffled_above_broadcast_limit(spark):
    texts_df = create_df(
        spark, [("cats cats cats cats dogs dogs cat owls hens the",)], "text string"
    )
    broadcast_conf = {
        "spark.lyrictide.broadcastRows": "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, broadcast_conf):
        stems_df = sketches.estimate_frequent_stems(
            texts_df, create_df(spark, [("the",)], "term string")
        )
        assert "hashpartitioning(token" not in get_physical_plan(stems_df)
    expected_counts = {"cat": 5, "dog": 2, "owl": 1, "hen": 1}
    assert_same_rows(
        stems_df, [("all", stem, 9, count) for stem, count in expected_counts.items()]
    )


def test_counts_terms_per_message_without_shuffle(
    spark, circle_inputs, either_placement
):
    rows = [(1, 7, "Cats cat dogs yak"), (2, None, "cat"), (3, 7, ""), (4, 7, None)]
    messages_df = create_df(spark, rows, "seq bigint, user_id bigint, text string")
    counts_df = terms.count_terms_per_message(
        messages_df, ["user_id"], circle_inputs[-1]
    )
    assert "Exchange" not in get_physical_plan(counts_df)
    assert_same_rows(
        counts_df, [(1, 7, "cat", 0, 2), (1, 7, "dog", 1, 1), (2, None, "cat", 0, 1)]
    )
