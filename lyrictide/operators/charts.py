"""Metrics for changes in stored suggestions over time and for artist exposure.

Window partitions here hold at most one row per batch, so they grow with time, not traffic volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lyrictide.operators.suggestions import GROUP_KEYS


def compute_turnover(suggestions: DataFrame) -> DataFrame:
    """Count the tracks that entered and left each list since the theme's previous list."""
    last_seen = F.lag("batch_id").over(
        Window.partitionBy("theme", "track_id").orderBy("batch_id")
    )
    # Only the latest ``last_seen`` among a list's tracks can match the theme's previous batch.
    list_stats = (
        suggestions.withColumn("last_seen", last_seen)
        .groupBy(*GROUP_KEYS, "last_seen")
        .count()
        .groupBy(*GROUP_KEYS)
        .agg(
            F.sum("count").alias("n_tracks"),
            F.max("last_seen").alias("last_seen"),
            F.max_by("count", "last_seen").alias("n_seen"),
        )
    )
    theme_window = Window.partitionBy("theme").orderBy("batch_id")
    previous_batch_id = F.lag("batch_id").over(theme_window)
    n_retained = F.when(
        F.col("last_seen") == previous_batch_id, F.col("n_seen")
    ).otherwise(0)
    return list_stats.select(
        *GROUP_KEYS,
        previous_batch_id.alias("previous_batch_id"),
        "n_tracks",
        (F.col("n_tracks") - n_retained).alias("n_entered"),
        (F.lag("n_tracks", default=0).over(theme_window) - n_retained).alias("n_left"),
    )


def find_chart_runs(suggestions: DataFrame) -> DataFrame:
    """Return each run of consecutive batches in which a track was suggested for a theme."""
    keys = ["theme", "track_id"]
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("batch_id"))
    return (
        suggestions.withColumn("run", F.col("batch_id") - row_number)
        .groupBy(*keys, "run")
        .agg(
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
            F.count("*").alias("n_batches"),
            F.min("rank").alias("best_rank"),
            F.avg("score").alias("mean_score"),
        )
        .drop("run")
    )


def compute_artist_exposure(suggestions: DataFrame, tracks: DataFrame) -> DataFrame:
    """Rank artists per theme and divide their share of suggestions by their share of ``tracks``."""
    artist_stats = suggestions.groupBy("theme", "artist").agg(
        F.count("*").alias("n_suggestions"),
        F.count_distinct("track_id").alias("n_tracks"),
        F.count_distinct("batch_id").alias("n_batches"),
    )
    # Rank the distinct suggestion counts, since a theme has far fewer of them than artists.
    theme_window = Window.partitionBy("theme")
    n_artists = F.col("count")
    n_ranked_higher = (
        F.sum(n_artists).over(theme_window.orderBy(F.desc("n_suggestions"))) - n_artists
    )
    share = F.col("n_suggestions") / F.sum(n_artists * F.col("n_suggestions")).over(
        theme_window
    )
    rank_lookup = artist_stats.groupBy("theme", "n_suggestions").count()
    rank_lookup = rank_lookup.withColumns(
        {"rank": (n_ranked_higher + 1).cast("int"), "share": share}
    )

    indexed_counts = tracks.groupBy("artist").agg(F.count("*").alias("n_indexed"))
    exposure = F.col("share") / (F.col("n_indexed") / tracks.agg(F.count("*")).scalar())
    return (
        artist_stats.join(rank_lookup, ["theme", "n_suggestions"])
        .join(indexed_counts, "artist")
        .withColumn("exposure", exposure)
        .select(
            "theme",
            "artist",
            "rank",
            "n_suggestions",
            "n_tracks",
            "n_batches",
            "exposure",
        )
    )


def compute_list_overlap(suggestions: DataFrame) -> DataFrame:
    """Compute the overlap between the ``weighted`` and unweighted lists per batch and theme."""
    weighted = F.col("weighted")
    in_both = F.col("in_plain") & F.col("in_weighted")
    tracks = suggestions.groupBy(*GROUP_KEYS, "track_id").agg(
        F.bool_or(~weighted).alias("in_plain"),
        F.bool_or(weighted).alias("in_weighted"),
        F.max("rank").alias("worst_rank"),
    )
    return tracks.groupBy(*GROUP_KEYS).agg(
        F.count_if("in_plain").alias("n_plain"),
        F.count_if("in_weighted").alias("n_weighted"),
        F.count_if(in_both).alias("n_shared"),
        (F.count_if(in_both) / F.count("*")).alias("overlap"),
        F.bool_or(in_both & (F.col("worst_rank") == 1)).alias("same_leader"),
    )


def compare_first_and_final_ranks(
    first_df: DataFrame, final_df: DataFrame
) -> DataFrame:
    """Full outer join each suggestion's ``first_rank`` with its final ``rank`` and ``score``.

    ``first_rank`` is null for tracks added by late-arriving records. ``rank`` and ``score`` are
    null for tracks that dropped out of the list.
    """
    join_keys = [*GROUP_KEYS, "track_id"]
    first_ranks = first_df.select(*join_keys, F.col("rank").alias("first_rank"))
    return first_ranks.join(
        final_df.select(*join_keys, "rank", "score"), join_keys, "full"
    )
