"""Approximate top-k tracks for large numbers of listeners, using shared candidate shortlists.

Listeners are clustered by profile. Only the centroids are scored against the full index; members
are scored against their centroid's top tracks. Listeners with too few terms or matches for this to
work well fall back to per-term shortlists. Shortlist length scales with the square root of the
index size, and reported scores are always exact cosine similarities.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lyrictide.defaults import TOP_K
from lyrictide.functions.weights import quantize_score
from lyrictide.operators import kernels
from lyrictide.operators.clustering import sample_seeds
from lyrictide.operators.kernels import SCORE_LEVELS
from lyrictide.operators.ranking import top_k_exact
from lyrictide.operators.scoring import (
    Groups,
    assign_nearest_centres,
    compute_pair_cosines,
    playlists,
    compute_score_histograms,
    select_pairs,
)
from lyrictide.operators.vectors import (
    VECTOR_COLUMNS,
    vector_fingerprint,
    compute_mean_vectors,
    explode_normalised_entries,
)
from lyrictide.runtime import broadcast_if_small, checkpointed, shuffle_partitions

# With fewer terms, a profile's top tracks are chance overlaps that no centroid can predict.
MIN_PROFILE_TERMS = 24

# Partial scores can underestimate the cosine, so rescore this many tracks per playlist position.
CANDIDATES_PER_POSITION = 5


def build_playlists_from_shortlists(
    profiles: DataFrame,
    tracks: DataFrame,
    k: int = TOP_K,
    n_tastes: int | None = None,
    effort: float = 25,
) -> DataFrame:
    """Return ``k`` tracks by ``position`` for each materialised profile, or all matches if fewer.

    A shortlist has about ``effort * sqrt(n_tracks)`` tracks, capped at half of all tracks.
    The cluster count ``n_tastes`` defaults to about twice the square root of the listener count.
    """
    # Ties are broken by lowest id, so duplicates beyond the first k only waste shortlist slots.
    fingerprinted = tracks.select(
        "track_id", *VECTOR_COLUMNS, vector_fingerprint().alias("fingerprint")
    )
    eligible_tracks = top_k_exact(
        fingerprinted, ["fingerprint"], F.lit(0), "track_id", k
    )
    tracks = checkpointed(eligible_tracks.select("track_id", *VECTOR_COLUMNS))
    n_tracks = tracks.count()
    length = max(k, min(effort * math.sqrt(n_tracks), n_tracks / 2))

    members = cluster_profiles(
        profiles.filter(F.size("term_ids") >= MIN_PROFILE_TERMS), n_tastes
    )
    shortlists = build_shortlists(
        checkpointed(compute_mean_vectors(members, ["cluster_id"])), tracks, length
    )
    # A track can be on many shortlists. Collect their cluster ids so its vector is stored once.
    track_clusters = shortlists.groupBy("track_id").agg(
        F.collect_list("cluster_id").alias("cluster_ids")
    )
    cluster_groups = Groups(F.array("cluster_id"), F.col("cluster_ids"))
    n_partitions = shuffle_partitions(tracks.sparkSession)
    candidates = tracks.repartition(n_partitions, "track_id").join(
        track_clusters, "track_id"
    )
    matches = checkpointed(
        playlists(members, ["user_id"], candidates, k, groups=cluster_groups)
    )

    complete_users = matches.filter(F.col("position") == k).select("user_id")
    fallback_profiles = checkpointed(
        profiles.join(complete_users, "user_id", "left_anti")
    )
    fallback_matches = build_playlists_by_term(fallback_profiles, tracks, length, k)
    return matches.join(complete_users, "user_id", "left_semi").unionByName(
        fallback_matches
    )


def cluster_profiles(profiles: DataFrame, n_tastes: int | None = None) -> DataFrame:
    """Assign each profile the ``cluster_id`` of the nearest sampled seed profile."""
    n_tastes = n_tastes or 1 + 2 * math.isqrt(profiles.count())
    seeds = checkpointed(sample_seeds(profiles, [], F.lit(n_tastes), key="user_id"))
    return checkpointed(
        assign_nearest_centres(seeds, "cluster_id", profiles, key="user_id").drop(
            "score"
        )
    )


def build_shortlists(
    centroids: DataFrame, tracks: DataFrame, length: float
) -> DataFrame:
    """Return at least the top ``length`` tracks for each materialised centroid."""
    thresholds = _compute_score_thresholds(
        compute_score_histograms(centroids, ["cluster_id"], tracks),
        "cluster_id",
        length,
    )
    with_thresholds = checkpointed(centroids.join(thresholds, "cluster_id"))
    keys = ["cluster_id", "cut"]
    return select_pairs(
        with_thresholds, keys, tracks, ["track_id"], kernels.select_above
    )


def build_playlists_by_term(
    profiles: DataFrame, tracks: DataFrame, length: float, k: int
) -> DataFrame:
    """Build playlists for materialised profiles from each term's ``length`` top-weighted tracks."""
    query_terms = explode_normalised_entries(profiles, ["user_id"], "query_weight")
    terms = broadcast_if_small(checkpointed(query_terms.select("term_id").distinct()))
    postings = explode_normalised_entries(tracks, ["track_id"], "weight").filter(
        "weight > 0"
    )
    postings = postings.join(terms, "term_id")
    level = F.floor(F.col("weight") * SCORE_LEVELS).alias("level")
    thresholds = checkpointed(
        _compute_score_thresholds(
            postings.groupBy("term_id", level).count(), "term_id", length
        )
    )
    top_postings = postings.join(broadcast_if_small(thresholds), "term_id").filter(
        "weight >= cut"
    )
    entries = F.sort_array(F.collect_list(F.struct("term_id", "weight")))
    pruned_vectors = top_postings.groupBy("track_id").agg(
        entries["term_id"].alias("term_ids"),
        entries["weight"].alias("weights"),
        F.lit(1.0).alias("norm"),
    )
    # A track's shortlisted terms are in one row, so its scores need no cross-task aggregation.
    n_candidates = CANDIDATES_PER_POSITION * k
    candidates = playlists(
        profiles, ["user_id"], pruned_vectors, n_candidates, layout=kernels.Postings
    )
    rescored = compute_pair_cosines(
        candidates.select("user_id", "track_id"), profiles, ["user_id"], tracks
    )
    return top_k_exact(rescored, ["user_id"], quantize_score("score"), "track_id", k)


def _compute_score_thresholds(
    histograms: DataFrame, key: str, length: float
) -> DataFrame:
    """Return each key's highest threshold (``cut``) that retains its top ``length`` scores."""
    window = Window.partitionBy(key).orderBy(F.desc("level"))
    return (
        histograms.withColumn("n_above", F.sum("count").over(window) - F.col("count"))
        .filter(F.col("n_above") < length)
        .groupBy(key)
        .agg((F.min("level") / SCORE_LEVELS).alias("cut"))
    )
