"""Spherical k-means over track vectors, for all subgroups at once (Dhillon and Modha 2001).

Tracks are packed into blocks once. Each iteration streams the centres through every block, and
tasks emit only per-cluster partial sums. No subgroup or cluster has to fit in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lyrictide.functions.weights import l2_norm
from lyrictide.operators import kernels
from lyrictide.operators.blocks import (
    pack_build_blocks,
    map_stream_blocks,
    pack_stream_blocks,
    sum_by_key,
)
from lyrictide.operators.joins import with_group_size
from lyrictide.operators.ranking import latest_per_key
from lyrictide.operators.scoring import Groups, score_all_pairs, assign_nearest_centres
from lyrictide.operators.vectors import (
    EPSILON,
    VECTOR_COLUMNS,
    to_singleton_means,
    combine_means,
)
from lyrictide.runtime import broadcast_if_small, checkpointed, shuffle_partitions

# With only one hash bucket per seed, empty buckets would give small subgroups too few clusters.
BUCKETS_PER_SEED = 4


@dataclass(frozen=True)
class Clustering:
    """Tracks with their ``cluster_id``, and each cluster's ``size`` and mean unit vector."""

    members: DataFrame
    centres: DataFrame


def max_cluster_count(n_tracks: Column) -> Column:
    """Return a subgroup's maximum cluster count: the square root of its size, rounded up."""
    return F.ceil(F.sqrt(n_tracks))


def sample_seeds(
    vectors: DataFrame, within: Sequence[str], n_seeds: Column, key: str = "track_id"
) -> DataFrame:
    """Sample up to ``n_seeds`` vectors with distinct term sets per subgroup as initial centres.

    Vectors are hashed into a few buckets per seed and one candidate is kept per bucket. This makes
    the sample deterministic and shrinks large subgroups before they are ranked.
    """
    bucketed = vectors.select(
        *within,
        n_seeds.alias("n_seeds"),
        F.pmod(F.xxhash64("term_ids"), BUCKETS_PER_SEED * n_seeds).alias("lot"),
        F.struct(F.hash("term_ids"), key).alias("draw"),
        F.col(key).alias("cluster_id"),
        *VECTOR_COLUMNS,
    )
    return (
        latest_per_key(bucketed, [*within, "lot"], "draw")
        .withColumn(
            "turn", F.row_number().over(Window.partitionBy(*within).orderBy("lot"))
        )
        .filter(F.col("turn") <= F.col("n_seeds"))
        .select(*within, "cluster_id", *VECTOR_COLUMNS)
    )


def cluster_vectors(
    tracks: DataFrame,
    within: Sequence[str] = (),
    tolerance: float = 0.04,
    max_passes: int = 50,
) -> Clustering:
    """Cluster materialized ``tracks``, labelling each cluster with its lowest track id.

    Iterates until the fraction of tracks that would be reassigned is at most ``tolerance``, or
    ``max_passes`` is reached.
    """
    tracks = tracks.select("track_id", *within, *VECTOR_COLUMNS)
    tracks_with_size = with_group_size(tracks, within, "n_tracks")
    seeds = sample_seeds(tracks_with_size, within, max_cluster_count(F.col("n_tracks")))
    group_columns = (
        [Groups.equal_in(*within).of_many.alias(kernels.GROUP_COLUMN)] if within else []
    )
    blocks = pack_build_blocks(tracks.select("*", *group_columns))

    def pack_centres(centres: DataFrame, iteration: int) -> DataFrame:
        vectors = centres.select("cluster_id", *VECTOR_COLUMNS, *group_columns)
        return pack_stream_blocks(vectors.withColumn("turn", F.lit(iteration)))

    # Assignments can be derived from ``centre_blocks``, so no iteration has to materialize them.
    centre_blocks = pack_centres(seeds, 0)
    centres = _recompute_centres(tracks, within, blocks, centre_blocks)
    for iteration in range(1, max_passes + 1):
        next_blocks = pack_centres(centres, iteration)
        next_centres = _recompute_centres(
            tracks, within, blocks, centre_blocks.union(next_blocks)
        )
        if (
            next_centres.agg(F.sum("n_moved") / F.sum("size")).first()[0] or 0
        ) <= tolerance:
            break
        centre_blocks, centres = next_blocks, next_centres
    schema_template = tracks.select(F.col("track_id").alias("cluster_id"), "*")
    members = map_stream_blocks(
        blocks, centre_blocks, kernels.assign_tracks, schema_template.schema
    )
    return _label_and_sort_clusters(members, centres)


def _recompute_centres(
    tracks: DataFrame, within: Sequence[str], blocks: DataFrame, centres: DataFrame
) -> DataFrame:
    """Compute the mean, lowest ``track_id`` and ``n_moved`` of the tracks nearest each centre."""
    aggs = dict.fromkeys([*within, "track_id"], "min") | dict.fromkeys(
        ["size", "n_moved"], "sum"
    )
    zero = F.lit(0).cast("bigint")
    schema_template = tracks.withColumns(
        {"cluster_id": F.col("track_id"), "size": zero, "n_moved": zero}
    )
    kernel = partial(kernels.tally_clusters, totals=aggs)
    partial_sums = map_stream_blocks(
        blocks, centres, kernel, schema_template.drop("norm").schema
    )
    nonzero = F.filter(
        F.arrays_zip("term_ids", "weights"), lambda entry: entry["weights"] > EPSILON
    )
    means = F.transform("kept", lambda entry: entry["weights"] / F.col("size"))
    return checkpointed(
        sum_by_key(partial_sums, "cluster_id", aggs, blocks.rdd.getNumPartitions())
        .withColumn("kept", nonzero)
        .withColumns({"term_ids": F.col("kept.term_ids"), "weights": means})
        .withColumn("norm", l2_norm("weights"))
        .select(*within, "cluster_id", "size", *VECTOR_COLUMNS, "track_id", "n_moved")
    )


def _label_and_sort_clusters(members: DataFrame, centres: DataFrame) -> Clustering:
    labels = checkpointed(centres.select("cluster_id", F.col("track_id").alias("name")))
    labels, centres = broadcast_if_small(labels), centres.drop("track_id", "n_moved")

    def relabel(df: DataFrame) -> DataFrame:
        labelled = df.join(labels, "cluster_id").withColumn("cluster_id", F.col("name"))
        return labelled.select(*df.columns)

    # Searches read a cluster's tracks together. Adding track_id lets a huge cluster span partitions.
    n_partitions = shuffle_partitions(members.sparkSession)
    partitioned = relabel(members).repartitionByRange(
        n_partitions, "cluster_id", "track_id"
    )
    return Clustering(partitioned.sortWithinPartitions("cluster_id"), relabel(centres))


def update_clusters(
    centres: DataFrame,
    removed: DataFrame,
    added: DataFrame,
    within: Sequence[str],
    step: int,
) -> Clustering:
    """Return assignments for ``added`` tracks, and all centres after the additions and removals.

    A subgroup that is now below its maximum cluster count is seeded from its added tracks.
    New cluster ids combine the seed's id with ``step``, as an older cluster may use the same id.
    """
    keys = [*within, "cluster_id"]

    def update_means(means: DataFrame, tracks: DataFrame, sign: int) -> DataFrame:
        delta = to_singleton_means(tracks, keys, sign)
        return combine_means(means.select(*delta.columns).union(delta), keys)

    added = checkpointed(added.select("track_id", *within, *VECTOR_COLUMNS))
    remaining = checkpointed(update_means(centres, removed, -1))
    spare_capacity = (
        remaining.select(*keys, "size")
        .unionByName(
            added.select(*within, F.lit(1).alias("size")), allowMissingColumns=True
        )
        .groupBy(*within)
        .agg((max_cluster_count(F.sum("size")) - F.count("cluster_id")).alias("room"))
        .filter(F.col("room") > 0)
    )
    candidates = added.join(
        broadcast_if_small(checkpointed(spare_capacity)), list(within)
    )
    seeds = sample_seeds(candidates, within, F.col("room"))
    seeds = seeds.withColumn("cluster_id", F.concat("cluster_id", F.lit(f"@{step}")))
    all_centres = checkpointed(remaining.select(*seeds.columns).union(seeds))
    members = checkpointed(
        assign_nearest_centres(all_centres, "cluster_id", added, within).drop("score")
    )
    return Clustering(members, update_means(remaining, members, 1))


def compute_centre_similarities(
    clustering: Clustering, carry: Sequence[str] = ()
) -> DataFrame:
    """Return each track's ``cluster_id`` and its ``similarity`` to that cluster's centre."""
    cluster_keys = ["cluster_id"]
    members = clustering.members.sortWithinPartitions(*cluster_keys)
    scores = score_all_pairs(
        clustering.centres, cluster_keys, members, carry, within=cluster_keys
    )
    return scores.select(
        "track_id", *carry, "cluster_id", F.col("score").alias("similarity")
    )
