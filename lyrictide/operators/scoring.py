"""Cosine similarity between query vectors and track vectors.

A pooled query contains most of the vocabulary, so joining on term would produce about one row per
query, track and track term. These operators instead multiply blocks of vectors within each task
(see ``blocks``) and emit only the pairs that can affect the result. All results are exact.
Queries and centroids are read more than once, so they should be stored or checkpointed.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from lyrictide.defaults import TOP_K
from lyrictide.functions.weights import quantize_score
from lyrictide.operators import kernels
from lyrictide.operators.blocks import map_block_pairs
from lyrictide.operators.ranking import top_k_exact, top_k_with_ties_skew_safe
from lyrictide.operators.vectors import (
    VECTOR_COLUMNS,
    explode_entries,
    explode_normalised_entries,
)

# Memory used by each candidate pair buffered in a task.
BYTES_PER_CANDIDATE = 128


class Groups(NamedTuple):
    """Group labels that determine which rows are compared.

    ``of_few`` is an array of labels for the small side; ``of_many`` is a label or an array of
    labels for the large side. Two rows are paired once for each label they share.
    """

    of_few: Column
    of_many: Column

    @classmethod
    def equal_in(cls, *columns: str) -> "Groups | None":
        """Pair only rows that match on ``columns``; with no columns, return None (all pairs)."""
        if not columns:
            return None
        label = F.to_json(F.struct(*columns))
        return cls(F.array(label), label)


def select_pairs(
    small_df: DataFrame,
    few_columns: Sequence[str],
    large_df: DataFrame,
    many_columns: Sequence[str],
    selector: kernels.Selector,
    value_ddl: str = "score double",
    groups: Groups | None = None,
    merge: Callable[[DataFrame], DataFrame] | None = None,
    n_leaders: int | None = None,
    n_rankings: int = 1,
) -> DataFrame:
    """Return both sides' named columns and the ``value_ddl`` fields for pairs ``selector`` keeps.

    If ``n_leaders`` is set, each task emits only its final top ``n_leaders`` candidates for each of
    the ``n_rankings`` rankings per row of ``small_df``.
    """
    small_labels = [groups.of_few.alias(kernels.GROUPS_COLUMN)] if groups else []
    large_labels = [groups.of_many.alias(kernels.GROUP_COLUMN)] if groups else []
    small_df = small_df.select(
        *dict.fromkeys([*few_columns, *VECTOR_COLUMNS]), *small_labels
    )
    large_df = large_df.select(
        *dict.fromkeys([*many_columns, *VECTOR_COLUMNS]), *large_labels
    )
    if groups and isinstance(large_df.schema[kernels.GROUP_COLUMN].dataType, ArrayType):
        large_df = large_df.withColumnRenamed(
            kernels.GROUP_COLUMN, kernels.GROUPS_COLUMN
        )
    schema = StructType(
        [small_df.schema[name] for name in few_columns]
        + [large_df.schema[name] for name in many_columns]
        + StructType.fromDDL(value_ddl).fields
    )
    kernel = partial(
        kernels.emit_pairs,
        selector=selector,
        few_columns=few_columns,
        many_columns=many_columns,
    )
    if n_leaders:
        kernel = partial(kernels.emit_leaders, kernel=kernel, k=n_leaders)
    # A selector that needs a merge step holds a chunk's scores for all of ``small_df`` in memory.
    scores_per_row = kernels.CHUNK_ROWS if merge else kernels.PANEL_ROWS
    overhead = 8 * scores_per_row + BYTES_PER_CANDIDATE * (n_leaders or 0) * n_rankings
    return map_block_pairs(small_df, large_df, kernel, schema, overhead, merge)


def select_top_k_candidates(
    queries: DataFrame,
    keys: Sequence[str],
    tracks: DataFrame,
    track_columns: Sequence[str],
    k: int = TOP_K,
    groups: Groups | None = None,
    per: str | None = None,
) -> DataFrame:
    """Return a superset of each query's top ``k`` positive scores, including ties."""
    selector = partial(kernels.select_leaders, k=k, per=per)
    return select_pairs(
        queries, keys, tracks, track_columns, selector, groups=groups, n_leaders=k
    )


def find_top_tracks(
    queries: DataFrame,
    keys: Sequence[str],
    tracks: DataFrame,
    k: int = TOP_K,
    carry: Sequence[str] = (),
    within: Sequence[str] = (),
    per: str | None = None,
) -> DataFrame:
    """Return each query's tracks with a positive ``score`` and ``rank`` up to ``k``, keeping ties.

    ``carry`` lists extra track columns to return. A query is compared only with tracks that match
    it on the ``within`` columns. If ``per`` names a track column, each value is ranked separately.
    """
    partition_keys = [per] if per else []
    columns = ["track_id", *carry, *partition_keys]
    candidates = select_top_k_candidates(
        queries, keys, tracks, columns, k, Groups.equal_in(*within), per
    )
    return top_k_with_ties_skew_safe(
        candidates, [*keys, *partition_keys], quantize_score("score"), k
    )


def playlists(
    queries: DataFrame,
    keys: Sequence[str],
    tracks: DataFrame,
    k: int = TOP_K,
    carry: Sequence[str] = (),
    id_column: str = "track_id",
    groups: Groups | None = None,
    layout: type = kernels.Chunk,
) -> DataFrame:
    """Return each query's top ``k`` tracks with their ``position``, breaking ties by lowest id."""
    selector = partial(kernels.select_first, k=k, tie_break=id_column, layout=layout)
    columns = [id_column, *carry]
    candidates = select_pairs(
        queries, keys, tracks, columns, selector, groups=groups, n_leaders=k
    )
    return top_k_exact(candidates, keys, quantize_score("score"), id_column, k)


def score_all_pairs(
    queries: DataFrame,
    keys: Sequence[str],
    tracks: DataFrame,
    carry: Sequence[str] = (),
    within: Sequence[str] = (),
    count_shared: bool = False,
) -> DataFrame:
    """Return every query-track ``score``, including zeros, and optionally ``shared_terms``."""
    selector = partial(kernels.select_all, count_shared=count_shared)
    value_ddl = "shared_terms int, score double" if count_shared else "score double"
    groups = Groups.equal_in(*within)
    return select_pairs(
        queries, keys, tracks, ["track_id", *carry], selector, value_ddl, groups
    )


def assign_nearest_centres(
    centroids: DataFrame,
    label: str,
    vectors: DataFrame,
    within: Sequence[str] = (),
    key: str = "track_id",
) -> DataFrame:
    """Add the ``label`` and ``score`` of the nearest centroid to each vector.

    Only centroids that match on ``within`` are considered; vectors with no match are dropped.
    """

    def merge(candidates: DataFrame) -> DataFrame:
        return top_k_exact(candidates, [key], quantize_score("score"), label, 1).drop(
            "position"
        )

    selector = partial(kernels.select_nearest, label=label)
    groups = Groups.equal_in(*within)
    return select_pairs(
        centroids,
        [label],
        vectors,
        vectors.columns,
        selector,
        groups=groups,
        merge=merge,
    )


def find_neighbours_in_runs(vectors: DataFrame, key: str, k: int) -> DataFrame:
    """Return each vector's ``k`` nearest neighbours within its ``run`` as ``near_id``.

    Runs must be small.
    """
    selector = partial(kernels.select_first, k=k, tie_break="near_id")
    kernel = partial(
        kernels.emit_pairs,
        selector=selector,
        few_columns=[key],
        many_columns=["near_id"],
    )
    join_input = vectors.select(
        "run", key, F.col(key).alias("near_id"), *VECTOR_COLUMNS
    )
    schema = join_input.select(
        key, "near_id", F.lit(0.0).alias("score")
    ).schema.toNullable()
    self_join_kernel = kernels.wrap_self_join_kernel(
        kernel, key, to_arrow_schema(schema)
    )
    return join_input.groupBy("run").applyInArrow(self_join_kernel, schema)


def compute_pair_cosines(
    pairs: DataFrame, queries: DataFrame, keys: Sequence[str], tracks: DataFrame
) -> DataFrame:
    """Add the cosine ``score``, including zeros, to distinct query-track pairs.

    Vectors stay packed, so the shuffle has one row per pair rather than one per term.
    """
    query_vectors = queries.select(*keys, F.struct(*VECTOR_COLUMNS).alias("query"))
    joined = pairs.join(tracks.select("track_id", *VECTOR_COLUMNS), "track_id").join(
        query_vectors, list(keys)
    )

    def get_unit_weight(vector: Column, term_id: Column) -> Column:
        position = F.array_position(vector["term_ids"], term_id).cast("int")
        return F.element_at(vector["weights"], position) / vector["norm"]

    def add_term_product(acc: Column, term_id: Column) -> Column:
        return acc + get_unit_weight(F.col("query"), term_id) * get_unit_weight(
            F.struct(*VECTOR_COLUMNS), term_id
        )

    cosine = F.aggregate(
        F.array_intersect("query.term_ids", "term_ids"), F.lit(0.0), add_term_product
    )
    return joined.select(*pairs.columns, F.least(cosine, F.lit(1.0)).alias("score"))


def compute_score_histograms(
    queries: DataFrame, keys: Sequence[str], tracks: DataFrame
) -> DataFrame:
    """Return each query's track ``count`` per score ``level``, without emitting a row per pair."""
    value_ddl = "level int, count bigint"
    overhead = 8 * kernels.SCORE_LEVELS
    partials = _compute_partial_summaries(
        queries, keys, tracks, kernels.count_levels, value_ddl, overhead
    )
    return partials.groupBy(*keys, "level").agg(F.sum("count").alias("count"))


def compute_score_spreads(
    queries: DataFrame, keys: Sequence[str], tracks: DataFrame
) -> DataFrame:
    """Summarise each query's scores as a ``kernels.Spread``, without emitting a row per pair."""
    value_ddl = (
        "n_tracks bigint, n_positive bigint, max_score double, points array<double>"
    )
    overhead = 8 * kernels.SUMMARY_POINTS * kernels.TILES_PER_SUMMARY
    partials = _compute_partial_summaries(
        queries, keys, tracks, kernels.summarise_scores, value_ddl, overhead
    )
    return partials.groupBy(*keys).applyInArrow(
        kernels.make_spread_merger(keys), partials.schema
    )


def _compute_partial_summaries(
    queries: DataFrame,
    keys: Sequence[str],
    tracks: DataFrame,
    kernel: Callable,
    value_ddl: str,
    bytes_per_query: int,
) -> DataFrame:
    small_df = queries.select(*keys, *VECTOR_COLUMNS)
    large_df = tracks.select("track_id", *VECTOR_COLUMNS)
    schema = StructType(
        [small_df.schema[name] for name in keys] + StructType.fromDDL(value_ddl).fields
    )
    return map_block_pairs(
        small_df, large_df, partial(kernel, keys=keys), schema, bytes_per_query
    )


def explain_scores(
    queries: DataFrame,
    keys: Sequence[str],
    matches: DataFrame,
    terms: DataFrame,
    k: int = 3,
) -> DataFrame:
    """Return the ``k`` terms with the highest ``contribution`` to each match, and their ``share``.

    ``matches`` must include the track vector columns. ``terms`` maps ``term_id`` to ``term``.
    """
    unit_weight = F.col("weight") / F.col("norm")
    query_terms = explode_normalised_entries(queries, keys, "query_weight")
    contributions = (
        matches.select(*keys, "track_id", "score", "norm", explode_entries())
        .join(query_terms, [*keys, "term_id"])
        .withColumn("contribution", F.col("query_weight") * unit_weight)
        .where(F.col("contribution") > 0)
        .join(terms, "term_id")
    )
    top_terms = top_k_exact(
        contributions, [*keys, "track_id"], quantize_score("contribution"), "term", k
    )
    return top_terms.withColumn("share", F.col("contribution") / F.col("score"))


def build_diverse_playlists(
    queries: DataFrame,
    keys: Sequence[str],
    tracks: DataFrame,
    k: int = TOP_K,
    n_candidates: int = 50,
    relevance: float = 0.7,
    novelty: float = 0.3,
) -> DataFrame:
    """Select ``k`` diverse tracks from each query's top candidates by maximal marginal relevance.

    Each step maximises ``relevance * score - novelty * likeness``, where ``likeness`` is the
    highest cosine similarity to an already selected track (Carbonell and Goldstein 1998).
    """
    candidates = playlists(queries, keys, tracks, n_candidates, carry=VECTOR_COLUMNS)
    template = candidates.select(
        *keys, "position", "track_id", "score", F.lit(0.0).alias("likeness")
    )
    mmr_selector = kernels.make_mmr_selector(k, relevance, novelty, template.columns)
    return (
        candidates.drop("position")
        .groupBy(*keys)
        .applyInArrow(mmr_selector, template.schema.toNullable())
    )
