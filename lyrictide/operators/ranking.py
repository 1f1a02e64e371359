"""Select the top-k or latest rows per key.

Spark applies rank limits and partial aggregation within each partition before the shuffle, so a
skewed key sends only each partition's top rows to the final task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lyrictide.runtime import broadcast_if_small, checkpointed, is_broadcastable


def top_k_with_ties(
    df: DataFrame, keys: Sequence[str], value: Column, k: int
) -> DataFrame:
    """Return each key's rows with ``rank`` up to ``k`` by descending ``value``, including ties."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(value.desc()))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def top_k_with_ties_skew_safe(
    df: DataFrame, keys: Sequence[str], value: Column, k: int
) -> DataFrame:
    """Compute ``top_k_with_ties`` for non-null keys with any number of ties, such as duplicates.

    Unless the input is broadcastable, rank only its distinct values and join the ranks back.
    """
    df = checkpointed(df)
    if is_broadcastable(df):
        return top_k_with_ties(df, keys, value, k)
    with_level = df.withColumn("level", value)
    join_keys = [*keys, "level"]
    top_levels = top_k_with_ties(
        with_level.groupBy(*join_keys).count(), keys, F.col("level"), k
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy(F.desc("level"))
    )
    ranks = top_levels.select(
        *join_keys, (running_count - F.col("count") + 1).alias("rank")
    )
    ranks = checkpointed(ranks.filter(F.col("rank") <= k))
    ranked = with_level.join(broadcast_if_small(ranks), join_keys)
    return ranked.select(*df.columns, F.col("rank").cast("int"))


def top_k_exact(
    df: DataFrame, keys: Sequence[str], value: Column, tie_break: str, k: int
) -> DataFrame:
    """Return each key's top ``k`` rows by ``value``, with ``position``.

    Ties are broken by ascending ``tie_break``.
    """
    position = F.row_number().over(
        Window.partitionBy(*keys).orderBy(value.desc(), tie_break)
    )
    return df.withColumn("position", position).filter(F.col("position") <= k)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the full row with the highest ``order_by`` for each key, preserving null values."""
    value_columns = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), order_by).alias("latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def most_frequent(value: str, count: str) -> Column:
    """Aggregate to the non-null ``value`` with the highest ``count``, taking the lowest on ties."""
    sort_key = F.struct((-F.col(count)).alias("rarity"), F.col(value).alias("value"))
    return F.min(F.when(F.col(value).isNotNull(), sort_key))["value"]
