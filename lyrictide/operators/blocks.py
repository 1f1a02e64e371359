"""Block nested-loop joins that apply an Arrow kernel to all pairs of rows from two DataFrames.

Scoring a pooled vector against a catalog, or a word list against a feed, has no selective join key.
Instead of materializing the cross join, a kernel receives a block from each side as Arrow tables
and returns only the results it needs. Blocks are distributed using one of three strategies:

* If the build side is at most ``spark.lyrictide.broadcastBytes``, it is broadcast and the stream
  side is processed in its existing partitions, without a shuffle.
* Otherwise both sides are checkpointed once as packed blocks. Each task loads one build block, of
  up to ``spark.lyrictide.blockBytes``, and scans a stripe (coalesced partition) of the stream side.
  Rows are not replicated on disk, so disk usage scales with input size, not the number of pairs.
* If each stream row has a group key, both sides are instead shuffled by that key into blocks of
  the same size, with one task per block pair. Large groups are split into more blocks.

In every case, a task holds its build rows and one stream batch in memory.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegralType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from lyrictide.operators import kernels
from lyrictide.operators.kernels import GROUP_COLUMN, GROUPS_COLUMN
from lyrictide.runtime import (
    broadcast_if_small,
    checkpointed,
    empty_table,
    get_size_limit,
)

# Serialize the kernels with the tasks, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(kernels)

Kernel = Callable[[pa.Table, Iterable[pa.Table]], Iterator[pa.Table]]

# Each stripe emits its own top-k results, so the stripe count doesn't grow with the input.
MIN_STRIPES = 2
TASKS_PER_CORE = 2
# Stream blocks are smaller than build blocks by this factor.
STREAM_TO_BUILD_RATIO = 4
# ``monotonically_increasing_id`` starts each partition at a multiple of this.
IDS_PER_PARTITION = 1 << 33


def map_block_pairs(
    build_df: DataFrame,
    stream_df: DataFrame,
    kernel: Kernel,
    schema: StructType,
    build_row_overhead: int = 0,
    merge: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Run ``kernel`` over block pairs that together cover each pair of rows exactly once.

    If ``stream_df`` has a group key in ``GROUP_COLUMN``, its rows are paired only with the rows of
    ``build_df`` whose ``GROUPS_COLUMN`` array contains that key.

    ``build_df`` is read more than once and should be stored or checkpointed. Rows on each side must
    be distinguishable by their string, integer or boolean columns. ``build_row_overhead`` is the
    kernel's working memory in bytes per build row. ``merge`` is applied to the output if
    ``build_df`` is too large to broadcast, for kernels that emit partial results per build block.
    """
    spark = build_df.sparkSession
    schema = schema.toNullable()
    build_bytes = _total_bytes(build_df, build_row_overhead)
    if not build_bytes:
        return empty_table(spark, schema)
    if build_bytes <= get_size_limit(spark, "broadcastBytes"):
        # Spark broadcasts the rows as part of the task closure and releases them along with it.
        map_fn = kernels.wrap_broadcast_kernel(
            kernel, build_df.toArrow().combine_chunks(), to_arrow_schema(schema)
        )
        return stream_df.mapInArrow(map_fn, schema)

    if GROUP_COLUMN in stream_df.columns:
        output = _map_grid(build_df, stream_df, kernel, schema, build_row_overhead)
    else:
        n_blocks = 1 + build_bytes // get_size_limit(spark, "blockBytes")
        n_tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        n_stripes = max(MIN_STRIPES, n_tasks // n_blocks)
        build_blocks = pack_build_blocks(build_df, n_blocks)
        output = map_stream_blocks(
            build_blocks, pack_stream_blocks(stream_df), kernel, schema, n_stripes
        )
    return merge(output) if merge else output


def pack_build_blocks(df: DataFrame, n_blocks: int | None = None) -> DataFrame:
    """Pack materialized rows into one block per partition, clustered by group key if present."""
    spark = df.sparkSession
    if not n_blocks:
        min_blocks = 1 + _total_bytes(df) // get_size_limit(spark, "blockBytes")
        n_blocks = max(min_blocks, spark.sparkContext.defaultParallelism)
    if group_columns := [
        name for name in (GROUP_COLUMN, GROUPS_COLUMN) if name in df.columns
    ]:
        return _pack_rows(
            df.repartitionByRange(n_blocks, *group_columns, _row_hash(df)), math.inf
        )
    return _pack_rows(df.repartition(n_blocks, _row_hash(df)), math.inf)


def pack_stream_blocks(df: DataFrame) -> DataFrame:
    """Pack rows into small blocks within their existing partitions."""
    return _pack_rows(
        df, get_size_limit(df.sparkSession, "blockBytes") / STREAM_TO_BUILD_RATIO
    )


def map_stream_blocks(
    build_blocks: DataFrame,
    stream_blocks: DataFrame,
    kernel: Kernel,
    schema: StructType,
    n_stripes: int = 1,
) -> DataFrame:
    """Run ``kernel`` on each packed build block with each stripe of packed stream blocks."""
    schema = schema.toNullable()
    stripes = stream_blocks.toDF("passing").coalesce(n_stripes)
    pairs = stripes.crossJoin(build_blocks.toDF("held").hint("shuffle_replicate_nl"))
    is_first = F.monotonically_increasing_id() % IDS_PER_PARTITION == 0
    pairs = pairs.withColumn("held", F.when(is_first, F.col("held")))
    return pairs.mapInArrow(
        kernels.wrap_packed_kernel(kernel, to_arrow_schema(schema)), schema
    )


def sum_by_key(
    vectors: DataFrame, key: str, totals: dict[str, str], n_partitions: int
) -> DataFrame:
    """Merge the partial sums from ``kernels.sum_vectors`` by key, shuffling them as packed rows."""
    partial_sums = vectors.select(key, *totals, "term_ids", "weights")
    schema = partial_sums.schema.toNullable()
    map_fn = partial(
        kernels.sum_sorted, key=key, totals=totals, schema=to_arrow_schema(schema)
    )
    return (
        partial_sums.repartition(n_partitions, key)
        .sortWithinPartitions(key)
        .mapInArrow(map_fn, schema)
    )


def _pack_rows(df: DataFrame, max_bytes: float) -> DataFrame:
    pack = partial(kernels.pack_blocks, max_bytes=max_bytes)
    return checkpointed(df.mapInArrow(pack, "block binary"))


def _map_grid(
    build_df: DataFrame,
    stream_df: DataFrame,
    kernel: Kernel,
    schema: StructType,
    build_row_overhead: int,
) -> DataFrame:
    build_df, stream_df, n_pairs = _with_grid(build_df, stream_df, build_row_overhead)
    pair_id = (
        F.col("first_pair")
        + F.col("few_block") * F.col("many_blocks")
        + F.col("many_block")
    )

    def replicate_to_pairs(df: DataFrame, side: str, other_side: str) -> DataFrame:
        other_block_ids = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)
        )
        return (
            df.withColumn(f"{side}_block", F.pmod(_row_hash(df), f"{side}_blocks"))
            .withColumn(f"{other_side}_block", other_block_ids)
            .select(
                pair_id.cast("int").alias("pair"), F.struct(*df.columns).alias(side)
            )
        )

    return (
        replicate_to_pairs(build_df, "few", "many")
        .unionByName(
            replicate_to_pairs(stream_df, "many", "few"), allowMissingColumns=True
        )
        .repartitionById(n_pairs, "pair")
        .sortWithinPartitions(F.col("few").isNull())
        .mapInArrow(
            kernels.wrap_block_pair_kernel(kernel, to_arrow_schema(schema)), schema
        )
    )


def _with_grid(
    build_df: DataFrame, stream_df: DataFrame, build_row_overhead: int
) -> tuple[DataFrame, DataFrame, int]:
    """Add ``few_blocks``, ``many_blocks`` and ``first_pair`` to both sides and count block pairs.

    Group keys are hashed into buckets, each with its own grid of build (``few``) by stream
    (``many``) blocks. A row in many small groups is thus replicated per bucket, not per group.
    """
    block_bytes = get_size_limit(build_df.sparkSession, "blockBytes")
    n_buckets = 1 + _total_bytes(stream_df) // block_bytes

    def hash_to_bucket(group_key: Column) -> Column:
        return F.pmod(F.hash(group_key), F.lit(n_buckets))

    def estimate_block_counts(
        df: DataFrame, output_column: str, row_overhead: int = 0
    ) -> DataFrame:
        n_blocks = F.round(F.sum(_row_bytes(df) + row_overhead) / block_bytes).cast(
            "bigint"
        )
        return df.groupBy("bin").agg(
            F.greatest(n_blocks, F.lit(1)).alias(output_column)
        )

    build_df = build_df.withColumn(
        "bin", F.explode(F.array_distinct(F.transform(GROUPS_COLUMN, hash_to_bucket)))
    )
    stream_df = stream_df.withColumn("bin", hash_to_bucket(F.col(GROUP_COLUMN)))
    build_block_counts = estimate_block_counts(
        build_df, "few_blocks", build_row_overhead
    )
    grids = build_block_counts.join(
        estimate_block_counts(stream_df, "many_blocks"), "bin"
    )
    pairs_per_bucket = F.col("few_blocks") * F.col("many_blocks")
    first_pair = F.sum(pairs_per_bucket).over(Window.orderBy("bin")) - pairs_per_bucket
    grids = checkpointed(grids.withColumn("first_pair", first_pair))
    n_grids, n_pairs = grids.agg(F.count("*"), F.sum(pairs_per_bucket)).first()
    grids = broadcast_if_small(grids, n_grids)
    return build_df.join(grids, "bin"), stream_df.join(grids, "bin"), n_pairs or 1


def _total_bytes(df: DataFrame, row_overhead: int = 0) -> int:
    return df.agg(F.sum(_row_bytes(df) + row_overhead)).first()[0] or 0


def _row_hash(df: DataFrame) -> Column:
    # Exclude floating-point columns, whose low-order bits can differ when a task is retried.
    exact_types = (StringType, IntegralType, BooleanType)
    return F.xxhash64(
        *[field.name for field in df.schema if isinstance(field.dataType, exact_types)]
    )


def _row_bytes(df: DataFrame) -> Column:
    total = F.lit(8 * len(df.columns)).cast("bigint")
    for field in df.schema:
        match field.dataType:
            case StringType():
                size = F.octet_length(field.name)
            case ArrayType(elementType=StringType()):
                size = F.octet_length(F.array_join(field.name, "    "))
            case ArrayType():
                size = 8 * F.array_size(field.name)
            case _:
                continue
        total += F.coalesce(size, F.lit(0))
    return total
