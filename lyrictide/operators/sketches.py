"""Approximate aggregates from fixed-size sketches. Tasks shuffle only sketches, never raw rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lyrictide.defaults import THEME_WORDS
from lyrictide.operators.messages import route_themes
from lyrictide.operators.scoring import compute_score_spreads
from lyrictide.operators.suggestions import GROUP_KEYS
from lyrictide.operators.terms import with_stems
from lyrictide.runtime import broadcast_if_small

# Number of counters in the frequent-items sketch. Count error is at most 3.5 / 16,384 of all items.
TRACKED_STEMS = 10_000

# An HLL sketch with 2 ** 14 registers has a standard error of 0.8%.
AUTHOR_SKETCH_BITS = 14


def estimate_frequent_stems(
    messages: DataFrame,
    ignored_terms: DataFrame,
    min_share: float = 0.002,
    theme_words: Sequence[str] = THEME_WORDS,
) -> DataFrame:
    """Return stems estimated to reach ``min_share`` of a theme, excluding ``ignored_terms``."""
    stems = with_stems(route_themes(messages, theme_words), messages).filter(
        F.col("term") != ""
    )
    filtered_stems = stems.join(broadcast_if_small(ignored_terms), "term", "left_anti")
    k = min(int(2 / min_share), TRACKED_STEMS)
    top_stems = F.call_function("approx_top_k", "term", F.lit(k), F.lit(TRACKED_STEMS))
    return (
        filtered_stems.groupBy("theme")
        .agg(F.count("*").alias("n_tokens"), top_stems.alias("leaders"))
        .select("theme", "n_tokens", F.inline("leaders").alias("stem", "estimate"))
        .filter(F.col("estimate") >= min_share * F.col("n_tokens"))
        .select("theme", "stem", "n_tokens", "estimate")
    )


def estimate_theme_reach(theme_messages: DataFrame) -> DataFrame:
    """Estimate each theme's distinct author count, per batch and cumulatively."""
    cumulative_window = Window.partitionBy("theme").orderBy("batch_id")
    batch_sketches = theme_messages.groupBy(*GROUP_KEYS).agg(
        F.count("*").alias("n_messages"),
        F.hll_sketch_agg("user_id", AUTHOR_SKETCH_BITS).alias("sketch"),
    )
    return batch_sketches.select(
        *GROUP_KEYS,
        "n_messages",
        F.hll_sketch_estimate("sketch").alias("authors"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "authors_so_far"
        ),
    )


def estimate_score_quantiles(
    queries: DataFrame,
    keys: Sequence[str],
    tracks: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Return the exact counts, exact maximum and approximate quantiles of each query's scores.

    Tasks summarise the scores as they compute them. Quantile rank error is at most 0.3%.
    """
    summaries = compute_score_spreads(queries, keys, tracks)
    last_index = F.size("points") - 1
    quantiles = {
        f"p{p}": F.col("points")[F.round(last_index * p / 100).cast("int")]
        for p in percentiles
    }
    return summaries.withColumns(quantiles).drop("points")
