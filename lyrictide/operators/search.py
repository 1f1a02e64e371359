"""Approximate nearest neighbour search that scores only the tracks in top-ranked clusters.

The dot product of a query and a centroid is the mean score of that cluster's tracks. Clusters are
probed in descending order of this score until they cover enough tracks. A cluster with a positive
mean has at least one positive-scoring track, and at least ``k`` such clusters are probed, so result
lists are never shorter than with exact search. Reported scores are exact cosine similarities.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lyrictide.defaults import TOP_K
from lyrictide.functions.weights import quantize_score
from lyrictide.operators import kernels
from lyrictide.operators.clustering import Clustering
from lyrictide.operators.scoring import Groups, playlists, select_pairs
from lyrictide.operators.vectors import VECTOR_COLUMNS
from lyrictide.runtime import checkpointed


def search_clusters(
    queries: DataFrame,
    keys: Sequence[str],
    clustering: Clustering,
    k: int = TOP_K,
    effort: float = 0.87,
) -> DataFrame:
    """Return the approximate top ``k`` tracks and ``n_scored`` for each materialised query.

    About ``n ** effort`` of ``n`` tracks are scored: 41% of a thousand and 17% of a million.
    """
    n_tracks = clustering.centres.agg(F.sum("size")).first()[0] or 0
    centroids = clustering.centres.withColumn("norm", F.lit(1.0))
    probes = (
        select_top_until_quota(
            queries, keys, centroids, "cluster_id", k, math.ceil(n_tracks**effort)
        )
        .groupBy(*keys)
        .agg(
            F.collect_list("cluster_id").alias("cluster_ids"),
            F.sum("size").alias("n_scored"),
        )
    )
    routed = checkpointed(
        queries.select(*keys, *VECTOR_COLUMNS).join(probes, list(keys))
    )
    cluster_groups = Groups(F.col("cluster_ids"), F.col("cluster_id"))
    return playlists(
        routed, [*keys, "n_scored"], clustering.members, k, groups=cluster_groups
    )


def select_top_until_quota(
    queries: DataFrame,
    keys: Sequence[str],
    items: DataFrame,
    label: str,
    min_count: int,
    min_size: int,
    layout: type = kernels.Chunk,
) -> DataFrame:
    """Select each query's top items until both ``min_count`` and a total ``min_size`` are reached.

    Items are scanned in their existing partitions, and each task emits only possible candidates.
    """
    selector = partial(
        kernels.select_until, min_count=min_count, min_size=min_size, layout=layout
    )
    candidates = select_pairs(queries, keys, items, [label, "size"], selector)
    window = Window.partitionBy(*keys).orderBy(quantize_score("score").desc(), label)
    preceding_size = F.sum("size").over(window) - F.col("size")
    within_quota = (F.row_number().over(window) <= min_count) | (
        preceding_size < min_size
    )
    return (
        candidates.withColumn("wanted", within_quota)
        .filter("wanted")
        .select(label, "size", *keys, "score")
    )
