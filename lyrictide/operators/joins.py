"""Join and repartitioning helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lyrictide.runtime import (
    broadcast_if_small,
    checkpointed,
    is_broadcastable,
    shuffle_partitions,
    get_size_limit,
    estimate_task_count,
)

# Use several salts per task so that hash collisions don't unbalance the partitions.
SALTS_PER_TASK = 4
# Number of slices of a hot key that fit in one task.
SLICES_PER_TASK = 2


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str | Sequence[str],
    spread_by: str,
    n_tasks: int | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup`` on a salted ``key``, distributing hot keys across tasks.

    Intended for joins whose output is far larger than their input, which Spark's own skew handling
    can't predict. Lookup rows are replicated only for the salts that occur with their key, so rare
    keys add almost no overhead.
    """
    keys = [key] if isinstance(key, str) else list(key)
    n_tasks = n_tasks or shuffle_partitions(df.sparkSession)
    join_keys = [*keys, "salt"]
    salted = df.withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), F.lit(SALTS_PER_TASK * n_tasks))
    )
    replicated = lookup.join(salted.select(*join_keys).distinct(), keys)
    # Repartition explicitly, or Spark would size the join by its small inputs and use too few tasks.
    return (
        salted.repartition(n_tasks, *join_keys)
        .join(replicated.hint("merge"), join_keys)
        .drop("salt")
    )


def repartition_by_load(
    df: DataFrame, loads: DataFrame, key: str, spread_by: str
) -> tuple[DataFrame, int]:
    """Repartition ``df`` by ``key`` and a new ``slice`` column; return it with the task count.

    ``loads`` must be materialized and give each key's ``load``, the number of narrow rows it
    expands to. The task count scales with the total load, and only keys too large for one task are
    split into multiple slices. Grouping by both columns needs no further shuffle.
    """
    spark = df.sparkSession
    n_slices = F.ceil(
        F.col("load") * SLICES_PER_TASK / get_size_limit(spark, "taskRows")
    )
    total_load, n_hot_keys = loads.agg(F.sum("load"), F.count_if(n_slices > 1)).first()
    hot_keys = loads.filter(n_slices > 1).select(key, n_slices.alias("n_slices"))
    sliced = (
        df.join(broadcast_if_small(hot_keys, n_hot_keys), key, "left")
        .withColumn(
            "slice", F.pmod(F.xxhash64(spread_by), F.coalesce("n_slices", F.lit(1)))
        )
        .drop("n_slices")
    )
    n_tasks = estimate_task_count(spark, total_load or 0)
    return sliced.repartition(n_tasks, key, "slice"), n_tasks


def prefilter_by_keys(df: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to the materialized ``filter_keys`` if they are small enough to broadcast.

    This is only an optimization. The caller must still join on the key after aggregating.
    """
    if not is_broadcastable(filter_keys):
        return df
    return df.join(F.broadcast(filter_keys), filter_keys.columns, "left_semi")


def with_group_size(
    df: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    """Add the row count per group of non-null ``keys``, without moving a group into one task."""
    if not keys:
        return df.withColumn(output_column, F.lit(df.count()))
    group_sizes = checkpointed(df.groupBy(*keys).agg(F.count("*").alias(output_column)))
    return df.join(broadcast_if_small(group_sizes), list(keys))
