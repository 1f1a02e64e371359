"""Test clustering, approximate search and classification against exact results and invariants."""

import math
import random
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from lyrictide.jobs import subgroups as jobs
from lyrictide.operators import latent_topics, similar, subgroups
from lyrictide.operators.clustering import Clustering, cluster_vectors
from lyrictide.operators.index import Index
from lyrictide.operators.search import search_clusters
from lyrictide.operators.similar import find_similar_tracks
from lyrictide.operators.tastes import build_playlists_from_shortlists, build_shortlists
from lyrictide.operators.vocabulary import Vocabulary
from lyrictide.plans import models
from lyrictide.plans.sql import build_statement
from lyrictide.runtime import checkpointed
from lyrictide.sources.stores import IndexStore
from lyrictide.sources.tables import Tables
from tests.brute_force import (
    sort_by_score,
    cosine,
    compute_normalized_centroid,
    create_vector_df,
    collect_vectors,
)
from tests.support import (
    assert_same_rows,
    create_df,
    group_rows,
    get_physical_plan,
    collect_dicts,
    run_sql,
    session_settings,
    collect_sorted_tuples,
)

TRACK_KEY_SCHEMA = "track_id string, artist string, title string, tfs array<bigint>"


@pytest.fixture(scope="module")
def tracks(small_index):
    return collect_vectors(small_index.tracks, "track_id")


def compare_with_exact(actual, exact_scores, keys):
    """Validate each ranking; return recall and each total score as a fraction of the optimum."""
    actual = group_rows(actual.orderBy("position"), *keys)
    hits = []
    score_ratios = []
    exact_scores = group_rows(exact_scores, *keys)
    assert actual.keys() == exact_scores.keys()
    for key, rows in actual.items():
        scores = {row["track_id"]: row["score"] for row in exact_scores[key]}
        exact_top_k = sort_by_score(scores)[:10]
        expected_order = sort_by_score(
            {row["track_id"]: scores[row["track_id"]] for row in rows}
        )
        ranking = [(row["position"], row["track_id"], row["score"]) for row in rows]
        assert_same_rows(
            ranking, [(n, *pair) for n, pair in enumerate(expected_order, start=1)]
        )
        assert len(rows) == len(exact_top_k)
        hits += [row["score"] >= exact_top_k[-1][1] - 1e-9 for row in rows]
        score_ratios.append(
            sum(row["score"] for row in rows) / sum(score for _, score in exact_top_k)
        )
    return mean(hits), score_ratios


def test_clustering_satisfies_invariants_and_is_deterministic(
    spark, small_dir, small_index_dir, tracks
):
    clustered = models.cluster_tracks(spark, small_dir).toArrow()
    assert sorted(clustered["track_id"].to_pylist()) == sorted(tracks)
    converged, baseline_similarities = [], []
    for rows in group_rows(clustered, "lang", "genre").values():
        ids, max_clusters = sorted(row["track_id"] for row in rows), math.ceil(
            math.sqrt(len(rows))
        )
        members = {row["cluster_id"]: [] for row in rows}
        for row in rows:
            members[row["cluster_id"]].append(row["track_id"])
        assert len(members) <= max_clusters
        assert all(
            cluster_id == min(member_ids) for cluster_id, member_ids in members.items()
        )

        centroids = {
            cluster_id: compute_normalized_centroid(map(tracks.get, member_ids))
            for cluster_id, member_ids in members.items()
        }
        cluster_by_vector = {}
        for row in rows:
            vector = tracks[row["track_id"]]
            assert row["similarity"] == pytest.approx(
                cosine(vector, centroids[row["cluster_id"]])
            )
            assert (
                cluster_by_vector.setdefault(tuple(vector.items()), row["cluster_id"])
                == row["cluster_id"]
            )
            max_similarity = max(
                cosine(vector, centroid) for centroid in centroids.values()
            )
            converged.append(max_similarity <= row["similarity"] + 1e-6)
        for round_robin_cluster in (
            ids[start::max_clusters] for start in range(max_clusters)
        ):
            centroid = compute_normalized_centroid(map(tracks.get, round_robin_cluster))
            baseline_similarities += [
                cosine(tracks[track], centroid) for track in round_robin_cluster
            ]
    assert mean(converged) >= 0.95
    assert mean(clustered["similarity"].to_pylist()) >= 1.03 * mean(
        baseline_similarities
    )

    jobs.store_clusters(
        Tables(spark, small_dir).read("track_tags").repartition(3), small_index_dir
    )
    stored = jobs.load_clusters(spark, small_index_dir).members.select(
        "track_id", "cluster_id"
    )
    assert_same_rows(stored, clustered.select(["track_id", "cluster_id"]))


def test_clustering_iterates_until_convergence(spark):
    rng = random.Random(2)
    vectors = {
        f"T{n:02}": {t: rng.random() + 0.01 for t in range(3)} for n in range(30)
    }
    clustering = cluster_vectors(
        create_vector_df(spark, vectors, "track_id string"), tolerance=0
    )
    centroids = collect_vectors(clustering.centres, "cluster_id")
    for track, cluster_id in collect_sorted_tuples(
        clustering.members.select("track_id", "cluster_id")
    ):
        assert cluster_id == max(
            centroids, key=lambda c: cosine(centroids[c], vectors[track])
        )


def test_pruned_suggestions_approximate_exact_results_on_tiny_index(spark, tiny_dir):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        actual = models.cluster_pruned_recommend(spark, tiny_dir)
        exact = run_sql(build_statement("theme_scores"), tiny_dir)
        recall, score_ratios = compare_with_exact(actual, exact, ["batch_id", "theme"])
    assert recall >= 0.7
    assert min(score_ratios) >= 0.75


def test_pruned_suggestions_approximate_exact_results(spark, small_dir, tracks):
    actual = models.cluster_pruned_recommend(spark, small_dir)
    exact = run_sql(build_statement("theme_scores"), small_dir)
    recall, score_ratios = compare_with_exact(actual, exact, ["batch_id", "theme"])
    assert recall >= 0.7
    assert min(score_ratios) >= 0.75
    assert actual.agg(F.avg("n_scored")).first()[0] <= len(tracks) / 2


@pytest.mark.usefixtures("either_placement")
def test_cluster_search_returns_all_matches_for_selective_query(spark):
    rng = random.Random(4)
    vectors = {
        f"T{n:03}": dict.fromkeys(rng.sample(range(50), 4), 1.0) for n in range(400)
    }
    for track in rng.sample(sorted(vectors), 7):
        vectors[track][99] = 0.1
    coarse = cluster_vectors(
        create_vector_df(spark, vectors, "track_id string"), max_passes=0
    )
    clustering = Clustering(checkpointed(coarse.members), checkpointed(coarse.centres))
    queries = create_vector_df(spark, {1: {99: 1.0}, 2: {1_000: 1.0}}, "query int")
    actual = search_clusters(queries, ["query"], clustering).select("query", "track_id")
    assert collect_sorted_tuples(actual) == [
        (1, track) for track, vector in vectors.items() if 99 in vector
    ]


@pytest.mark.usefixtures("either_placement")
def test_playlists_fall_back_to_term_lookup_when_shortlist_is_insufficient(spark):
    rng = random.Random(13)

    def make_random_vector(terms, n_terms):
        return {term: rng.uniform(0.4, 1) for term in rng.sample(terms, n_terms)}

    tracks = {f"T{n:03}": make_random_vector(range(60), 8) for n in range(200)}
    tracks |= {f"Trare{n}": {100 + n: 1.0, 999: 50.0} for n in range(4)}
    outliers = {-1: dict.fromkeys(range(100, 130), 1.0), -2: {7: 1.0}, -3: {500: 1.0}}
    profiles = {
        user: make_random_vector(range(60), 30) for user in range(20)
    } | outliers
    actual = build_playlists_from_shortlists(
        create_vector_df(spark, profiles, "user_id bigint"),
        create_vector_df(spark, tracks, "track_id string"),
        n_tastes=1,
    )
    playlists = group_rows(actual.orderBy("position"), "user_id")
    for user, profile in profiles.items():
        exact_top_k = sort_by_score(
            {track: cosine(profile, v) for track, v in tracks.items()}
        )[:10]
        track_ids = [row["track_id"] for row in playlists.get((user,), [])]
        assert len(track_ids) == len(exact_top_k)
        assert user not in outliers or track_ids == [track for track, _ in exact_top_k]


@pytest.mark.parametrize("size", ["tiny", "small"])
def test_similar_tracks_approximate_exact_nearest_neighbours(spark, request, size):
    data_dir, index = (
        request.getfixturevalue(f"{size}_{name}") for name in ("dir", "index")
    )
    tracks = collect_vectors(index.tracks, "track_id")
    row_index = {track: n for n, track in enumerate(tracks)}
    unit_vectors = np.zeros((len(tracks), index.vocabulary.width))
    for track, vector in tracks.items():
        unit_vectors[row_index[track], list(vector)] = list(vector.values())
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, 0)

    actual = np.zeros_like(cosines)
    for row in collect_dicts(models.approx_similar_tracks(spark, data_dir)):
        assert row["position"] <= 10 and row["score"] > 0
        actual[row_index[row["track_id"]], row_index[row["similar_id"]]] += row["score"]
    assert np.allclose(actual[actual > 0], cosines[actual > 0])
    assert actual.sum() >= 0.8 * np.sort(cosines)[:, -10:].sum()
    assert (actual.max(axis=1) >= 0.9).sum() >= 0.95 * (
        cosines.max(axis=1) >= 0.9
    ).sum()


def test_similar_tracks_are_independent_of_session_settings(spark, tiny_index):
    expected = find_similar_tracks(tiny_index.tracks).toArrow()
    for n_partitions, batch_rows in (("1", "7"), ("200", "10000")):
        settings = {
            "spark.sql.shuffle.partitions": n_partitions,
            "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
        }
        with session_settings(spark, settings):
            assert_same_rows(find_similar_tracks(tiny_index.tracks), expected)


def test_duplicate_tracks_are_neighbours_ordered_by_id(spark):
    vectors = {f"T{n:03}": {1: 1.0, 2: 1.0} for n in range(200)}
    vectors |= {"Tnear": {1: 1.0}, "Talone": {9: 1.0}}
    expected = [
        (track, position, *pair)
        for track, vector in vectors.items()
        for position, pair in enumerate(
            sort_by_score(
                {t: cosine(vector, v) for t, v in vectors.items() if t != track}
            )[:3],
            start=1,
        )
    ]
    assert_same_rows(
        find_similar_tracks(create_vector_df(spark, vectors, "track_id string"), k=3),
        expected,
    )


def test_finds_near_duplicates_when_all_tracks_share_highest_weighted_term(
    spark, monkeypatch
):
    monkeypatch.setattr(similar, "LANE_ROWS", 100)
    rng, vectors = random.Random(12), {}
    for n in range(600):
        original = {0: 4.0} | {
            term: rng.uniform(1, 3) for term in rng.sample(range(1, 400), 30)
        }
        vectors[f"T{n}a"] = original
        vectors[f"T{n}b"] = {
            term: w * rng.uniform(0.9, 1.1) for term, w in original.items()
        }
    tracks = create_vector_df(spark, vectors, "track_id string")
    neighbours = collect_sorted_tuples(find_similar_tracks(tracks))
    top_hits = [
        track[:-1] == other[:-1]
        for track, position, other, _ in neighbours
        if position == 1
    ]
    assert len(top_hits) == len(vectors) and mean(top_hits) >= 0.99
    assert_same_rows(find_similar_tracks(tracks.repartition(3)), neighbours)


@pytest.mark.parametrize(
    ("query", "label"),
    [(models.predict_track_genre, "genre"), (models.predict_track_language, "lang")],
)
def test_classifier_beats_majority_class_baseline_on_held_out_tracks(
    spark, small_dir, tracks, query, label
):
    predictions = query(spark, small_dir).toArrow()
    assert sorted(predictions["track_id"].to_pylist()) == sorted(tracks)
    groups = group_rows(predictions, "split", label)
    train = {name: rows for (split, name), rows in groups.items() if split == "train"}
    test = [
        row for (split, _), rows in groups.items() if split == "test" for row in rows
    ]
    centroids = {
        name: compute_normalized_centroid(tracks[r["track_id"]] for r in rows)
        for name, rows in train.items()
    }
    for row in test:
        assert row["track_id"][-1] in "012" and row[label] != "unknown"
        vector = tracks[row["track_id"]]
        assert row["predicted"] == max(
            centroids, key=lambda name: cosine(centroids[name], vector)
        )
    majority_class = max(train, key=lambda name: len(train[name]))
    accuracy = mean(row["predicted"] == row[label] for row in test)
    assert accuracy > mean(row[label] == majority_class for row in test)


def test_stored_model_classifies_new_tracks_without_test_label_leakage(spark, tmp_path):
    vectors = {
        "T3": {1: 1.0},
        "T4": {2: 1.0},
        "T0": {1: 1.0},
        "T1": {2: 1.0},
        "T5": {2: 3.0},
    }
    tracks = create_vector_df(
        spark, {(t, "", "", ()): v for t, v in vectors.items()}, TRACK_KEY_SCHEMA
    )
    store = IndexStore(spark, str(tmp_path))
    store.tracks.write(tracks)
    genres = [
        ("T3", "folk"),
        ("T3", "rock"),
        ("T4", "soul"),
        ("T0", "rock"),
        ("T1", "polka"),
    ]
    tags = create_df(
        spark,
        [(n, t, None, genre) for n, (t, genre) in enumerate(genres)],
        "track_tags",
    )

    assert collect_sorted_tuples(jobs.train_labeller(tags, str(tmp_path), "genre")) == [
        ("T0", "rock", "test", "rock"),
        ("T1", "polka", "test", "soul"),
        ("T3", "rock", "train", "rock"),
        ("T4", "soul", "train", "soul"),
        ("T5", "unknown", "unlabelled", "soul"),
    ]
    assert collect_sorted_tuples(store.accuracy("genre").load()) == [(2, 1, 0.5)]
    new_tracks = create_vector_df(
        spark, {"Tnew": {2: 1.0, 7: 5.0}, "Tforeign": {8: 1.0}}, "track_id string"
    )
    labelled = jobs.label_tracks(new_tracks, str(tmp_path), "genre").select(
        "track_id", "predicted"
    )
    assert collect_sorted_tuples(labelled) == [("Tforeign", "rock"), ("Tnew", "soul")]
    untrained_predictions = subgroups.classify(
        new_tracks, store.classifier("lang").read()
    )
    assert collect_sorted_tuples(untrained_predictions.select("predicted")) == [
        (None,),
        (None,),
    ]

    completed = jobs.complete_tags(tags, str(tmp_path)).filter(
        "track_id IN ('T1', 'T5')"
    )
    assert collect_sorted_tuples(completed.drop("tag_id")) == [
        ("T1", "unknown", False, "polka", False),
        ("T5", "unknown", False, "soul", True),
    ]


def test_load_subgroup_prunes_partitions_for_edge_case_labels(spark, example_index_dir):
    labels = {
        "TRA": ("en", ""),
        "TRB": ("en", "r&b/" + "x" * 300),
        "TRC": (None, "007"),
    }
    tags = create_df(
        spark,
        [(n, t, *pair) for n, (t, pair) in enumerate(labels.items())],
        "track_tags",
    )
    jobs.store_subgroups(tags, example_index_dir)
    for track, (lang, genre) in labels.items():
        loaded = jobs.load_subgroup(spark, example_index_dir, lang or "unknown", genre)
        assert collect_sorted_tuples(loaded.select("track_id", "genre")) == [
            (track, genre)
        ]
        assert "PartitionFilters: [isnotnull(part" in get_physical_plan(loaded)


def test_topics_match_tracks_without_query_term_overlap(spark):
    def create_term_count_df(vectors, key_schema):
        df = create_vector_df(spark, vectors, key_schema)
        return df.withColumn("tfs", F.col("weights").cast("array<bigint>"))

    # Three synthetic topics of 30 terms each; each track samples its terms from one topic.
    rng = random.Random(6)
    vectors = {
        (f"T{n:03}", "artist", f"topic {n % 3}"): {
            30 * (n % 3) + t: 1.0 for t in rng.sample(range(30), 8)
        }
        for n in range(300)
    }
    header = create_df(
        spark, [(t, f"{t // 30}-{t}") for t in range(90)], "term_id int, display string"
    )
    tracks = create_term_count_df(
        vectors, "track_id string, artist string, title string"
    )
    index = Index(Vocabulary.of(header), tracks)
    query_vectors = {
        topic: {30 * topic + t: 4.0 for t in range(3)} for topic in range(3)
    }

    model = latent_topics.fit_topic_model(index, n_topics=4)
    queries = create_term_count_df(query_vectors, "query int")
    actual = collect_dicts(
        latent_topics.build_topic_playlists(queries, ["query"], index, model)
    )
    assert len(actual) == 30
    assert all(row["title"] == f"topic {row['query']}" for row in actual)
    assert all(
        word[0] == str(row["query"]) for row in actual for word in row["topic_words"]
    )
    track_vectors = {track: vector for (track, _, _), vector in vectors.items()}
    assert any(
        cosine(query_vectors[row["query"]], track_vectors[row["track_id"]]) == 0
        for row in actual
    )


def test_topic_model_is_fitted_on_all_tracks(spark):
    n_tracks = 6_000
    tracks = spark.range(n_tracks).selectExpr(
        "array(int(id)) AS term_ids", "array(1L) AS tfs"
    )
    header = spark.range(n_tracks + 1).selectExpr("int(id) AS term_id")
    model = latent_topics.fit_topic_model(
        Index(Vocabulary.of(header), tracks), n_topics=1
    )
    assert model[:-1] == pytest.approx(model[0, 0]) and model[0, 0] > 10 * model[-1, 0]


@pytest.mark.usefixtures("either_placement")
def test_shortlist_contains_top_tracks_within_size_tolerance(spark):
    vectors = {f"T{n:04}": {0: n / 2_000, 1: 1.0} for n in range(2_000)}
    taste_centroids = create_vector_df(spark, {1: {0: 1.0}}, "cluster_id int")
    shortlist = build_shortlists(
        taste_centroids, create_vector_df(spark, vectors, "track_id string"), 500
    )
    ids = [track for track, in collect_sorted_tuples(shortlist.select("track_id"))]
    assert 500 <= len(ids) <= 510 and ids == sorted(vectors)[-len(ids) :]


def test_topic_suggestions_have_above_average_similarity_to_feed(spark, small_dir):
    group_keys = ["batch_id", "theme"]
    cosines = group_rows(
        run_sql(build_statement("cosine_scores"), small_dir), *group_keys
    )
    playlists = group_rows(models.latent_topic_recommend(spark, small_dir), *group_keys)
    assert playlists.keys() == cosines.keys()
    suggested_scores, baseline_scores = [], []
    for key, rows in playlists.items():
        assert sorted(row["position"] for row in rows) == list(range(1, 11))
        scores = {row["track_id"]: row["score"] for row in cosines[key]}
        suggested_scores += [scores[row["track_id"]] for row in rows]
        baseline_scores.append(mean(scores.values()))
    # Topic matching does not rank by term overlap, so individual playlists may score below average.
    assert mean(suggested_scores) > 1.3 * mean(baseline_scores)


def test_completed_subgroups_preserve_editor_labels(spark, tiny_dir):
    tagged = group_rows(
        run_sql(build_statement("track_subgroups"), tiny_dir), "track_id"
    )
    completed = group_rows(models.completed_subgroups(spark, tiny_dir), "track_id")
    assert completed.keys() == tagged.keys()
    for track, (row,) in completed.items():
        for label in ("lang", "genre"):
            editor_label = tagged[track][0][label]
            assert (
                row[f"{label}_learned"]
                == (editor_label == "unknown")
                == (row[label] != editor_label)
            )
