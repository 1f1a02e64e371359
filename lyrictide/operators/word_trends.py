"""Trending and distinctive terms, relative to the previous batch or the general feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lyrictide.defaults import GENERAL_THEME, TOP_K
from lyrictide.functions.weights import quantize_score
from lyrictide.operators.ranking import top_k_with_ties
from lyrictide.operators.suggestions import GROUP_KEYS


def find_rising_terms(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the terms whose ``share`` of a theme grew most since the immediately preceding batch."""
    # Emit each count for both its own batch and the next to avoid a self-join.
    exploded = counts.withColumn("age", F.explode(F.lit([0, 1])))
    paired_counts = (
        exploded.withColumn("batch_id", F.col("batch_id") + F.col("age"))
        .groupBy(*GROUP_KEYS, "term_id")
        .agg(
            F.sum(F.col("tf") * (1 - F.col("age"))).alias("tf"),
            F.sum(F.col("tf") * F.col("age")).alias("previous_tf"),
        )
    )

    def compute_share(count_column: str):
        return F.try_divide(
            count_column, F.sum(count_column).over(Window.partitionBy(*GROUP_KEYS))
        )

    shares = paired_counts.withColumns(
        {"share": compute_share("tf"), "previous_share": compute_share("previous_tf")}
    )
    growth = quantize_score(F.col("share") - F.col("previous_share"))
    return top_k_with_ties(shares.filter(growth > 0), GROUP_KEYS, growth, k)


def find_distinctive_terms(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the terms that contribute most to a theme's KL divergence from the general theme.

    ``counts`` has one row per theme and term.
    """
    share = F.col("share")
    general_share = F.max(F.when(F.col("theme") == GENERAL_THEME, share))
    scored = (
        counts.withColumn(
            "share", F.col("tf") / F.sum("tf").over(Window.partitionBy("theme"))
        )
        .withColumn("lift", share / general_share.over(Window.partitionBy("term_id")))
        .withColumn("score", share * F.ln("lift"))
    )
    return top_k_with_ties(
        scored.filter(quantize_score("score") > 0),
        ["theme"],
        quantize_score("score"),
        k,
    )
