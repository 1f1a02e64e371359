"""Find each track's approximate nearest neighbours without an all-pairs comparison.

Similar lyrics share some of their top-weighted terms. Each vector is indexed under each of its top
terms and sorted by the remaining ones, which places it near the vectors that share most of them. It
is then scored only within its runs, which are sliding windows over that order (the sorted
neighbourhood method of Hernández and Stolfo 1995). Runs overlap by half and span term boundaries.
Their size is fixed, so common terms add no cost and tracks with rare terms still get enough
candidates. Run ids depend only on the data, so results are independent of session configuration.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lyrictide.defaults import TOP_K
from lyrictide.functions.evaluation import evaluate_once
from lyrictide.functions.weights import quantize_score
from lyrictide.operators.joins import salted_join, with_group_size
from lyrictide.operators.ranking import top_k_exact
from lyrictide.operators.scoring import find_neighbours_in_runs
from lyrictide.operators.vectors import VECTOR_COLUMNS, vector_fingerprint
from lyrictide.runtime import broadcast_if_small, checkpointed

# Lower bound on the run size, which is otherwise the square root of the vector count.
MIN_RUN_ROWS = 128

# Maximum number of vectors per term to sort in one window partition.
LANE_ROWS = 100_000


def find_similar_tracks(
    tracks: DataFrame, k: int = TOP_K, n_terms: int = 6
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each materialised track as ``similar_id``.

    Identical vectors are deduplicated first, so duplicate lyrics add no search cost. Ties are
    broken by lowest id, so only the first ``k + 1`` tracks per vector can be neighbours. The extra
    one is needed because a track is excluded from its own results.
    """
    vectors, track_mapping = _deduplicate_vectors(tracks)
    run_rows = max(MIN_RUN_ROWS, math.isqrt(vectors.count()))
    half_run_id = F.floor(F.col("place") / (run_rows // 2))
    run_ids = F.explode(F.array(half_run_id, half_run_id + 1))
    postings = _index_by_top_terms(vectors, n_terms).withColumn("run", run_ids)
    candidates = find_neighbours_in_runs(
        postings.join(vectors, "vector_id"), "vector_id", k + 1
    )
    # Deduplicate pairs: a vector belongs to several runs, which may return the same neighbour.
    candidates = candidates.repartition("vector_id").groupBy("vector_id", "near_id")
    candidates = candidates.agg(F.max("score").alias("score"))
    nearest_vectors = top_k_exact(
        candidates, ["vector_id"], quantize_score("score"), "near_id", k + 1
    )

    eligible_tracks = top_k_exact(
        track_mapping, ["vector_id"], F.lit(0), "track_id", k + 1
    ).select(F.col("vector_id").alias("near_id"), F.col("track_id").alias("similar_id"))
    nearest_tracks = nearest_vectors.drop("position").join(eligible_tracks, "near_id")
    shortlist = top_k_exact(
        nearest_tracks, ["vector_id"], quantize_score("score"), "similar_id", k + 1
    )
    sorted_neighbours = F.sort_array(
        F.collect_list(F.struct("position", "similar_id", "score"))
    )
    neighbour_lists = shortlist.groupBy("vector_id").agg(
        sorted_neighbours.alias("near")
    )
    other_tracks = F.filter(
        "near", lambda neighbour: neighbour["similar_id"] != F.col("track_id")
    )
    return (
        salted_join(track_mapping, neighbour_lists, "vector_id", "track_id")
        .select(
            "track_id", F.posexplode(F.slice(other_tracks, 1, k)).alias("place", "near")
        )
        .select(
            "track_id",
            (F.col("place") + 1).alias("position"),
            "near.similar_id",
            "near.score",
        )
    )


def _deduplicate_vectors(tracks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct vectors, keyed by lowest track id, and the track-to-vector mapping."""
    tracks = tracks.withColumn("fingerprint", vector_fingerprint())
    canonical = F.min_by(
        F.struct(F.col("track_id").alias("vector_id"), *VECTOR_COLUMNS), "track_id"
    )
    vectors = tracks.groupBy("fingerprint").agg(canonical.alias("first"))
    vectors = checkpointed(vectors.select("fingerprint", "first.*"))
    track_mapping = salted_join(
        tracks.select("fingerprint", "track_id"),
        vectors.select("fingerprint", "vector_id"),
        "fingerprint",
        "track_id",
    )
    return vectors.drop("fingerprint"), checkpointed(track_mapping.drop("fingerprint"))


def _index_by_top_terms(vectors: DataFrame, n_terms: int) -> DataFrame:
    """Return each ``vector_id`` with a global sort position (``place``) per top-weighted term."""
    sorted_terms = F.sort_array(F.arrays_zip("weights", "term_ids"), asc=False)[
        "term_ids"
    ]
    postings = (
        vectors.select(
            "vector_id",
            evaluate_once(F.slice(sorted_terms, 1, n_terms)).alias("heaviest"),
        )
        .withColumn("term_id", F.explode("heaviest"))
        .withColumn("others", F.array_remove("heaviest", F.col("term_id")))
    )
    # Salt skewed terms by the next term, then salt any still-oversized bucket by vector id.
    bucket_keys = ["term_id"]
    for salt_column, salt_source in {
        "by_term": F.get("others", 0),
        "by_id": F.col("vector_id"),
    }.items():
        n_buckets = F.ceil(F.col("n_filed") / LANE_ROWS)
        with_size = with_group_size(postings, bucket_keys, "n_filed")
        postings = with_size.withColumn(
            salt_column, F.pmod(F.xxhash64(salt_source), n_buckets)
        ).drop("n_filed")
        bucket_keys.append(salt_column)
    n_preceding = F.sum("count").over(Window.orderBy(*bucket_keys)) - F.col("count")
    offsets = checkpointed(
        postings.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, n_preceding.alias("start"))
    )
    local_index = (
        F.row_number().over(
            Window.partitionBy(*bucket_keys).orderBy("others", "vector_id")
        )
        - 1
    )
    with_offset = postings.join(broadcast_if_small(offsets), bucket_keys)
    return with_offset.select(
        "vector_id", (F.col("start") + local_index).alias("place")
    )
