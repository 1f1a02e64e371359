"""Build the current and historical pages shown to visitors from per-batch results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lyrictide.functions.clock import last_closed_batch_id, seconds_between
from lyrictide.functions.themes import all_themes, resolve_theme, theme_label
from lyrictide.operators.joins import salted_join
from lyrictide.operators.suggestions import GROUP_KEYS, Settings
from lyrictide.runtime import checkpointed


def get_current_results(results: DataFrame, last_batch_id: int) -> DataFrame:
    """Return the last batch's words and each theme's tracks from its latest batch with tracks."""
    words = results.filter(
        (F.col("kind") == "word") & (F.col("batch_id") == last_batch_id)
    )
    tracks = results.filter(F.col("kind") == "track")
    latest = tracks.groupBy("theme").agg(F.max("batch_id").alias("batch_id"))
    return words.unionByName(
        tracks.join(F.broadcast(latest), GROUP_KEYS)
    )  # one row per theme


def build_theme_pages(current: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Return one page per theme from ``get_current_results``, including themes with no results."""
    theme_names = F.lit(all_themes(settings.theme_words))
    themes = current.sparkSession.range(1).select(F.explode(theme_names).alias("theme"))
    return (
        themes.join(
            _collect_word_lists(current, settings.top_k).drop("batch_id"),
            "theme",
            "left",
        )
        .join(_collect_track_lists(current), "theme", "left")
        .select("theme", *_page_columns(settings.theme_words))
    )


def route_requests(requests: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Resolve each request's form value to a ``theme`` and add the last closed ``batch_id``."""
    return requests.withColumns(
        {
            "theme": resolve_theme(F.col("theme"), settings.theme_words),
            "batch_id": last_closed_batch_id("requested_at", settings.batch_seconds),
        }
    )


def answer_requests(
    requests: DataFrame, results: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return the page as of each request's time, using the stored results of all batches.

    Pages are computed once per requested batch and theme rather than once per request.
    """
    routed = route_requests(requests, settings).select("request_id", *GROUP_KEYS)
    as_of_batches = checkpointed(_find_track_batches_as_of(routed, results))
    track_keys = as_of_batches.select(
        "theme", F.col("track_batch_id").alias("batch_id")
    )
    tracks = _collect_track_lists(results.join(track_keys, GROUP_KEYS, "left_semi"))
    pages = as_of_batches.join(
        _collect_word_lists(results, settings.top_k), GROUP_KEYS, "left"
    )
    pages = pages.join(tracks, ["theme", "track_batch_id"], "left")
    responses = salted_join(
        routed.distinct(), pages, GROUP_KEYS, spread_by="request_id"
    )
    return responses.select("request_id", *_page_columns(settings.theme_words))


def compute_page_freshness(
    requests: DataFrame, results: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return per-theme counts of requests with missing or stale tracks, and track age statistics.

    Track age is the time from the end of the batch that produced the tracks to the request.
    """
    routed = route_requests(requests, settings).select(
        "request_id", "requested_at", *GROUP_KEYS
    )
    batch_end = F.timestamp_seconds((F.col("batch_id") + 1) * settings.batch_seconds)
    wait = seconds_between(batch_end, "requested_at")
    request_stats = (
        routed.distinct()
        .groupBy(*GROUP_KEYS)
        .agg(
            F.count("*").alias("n"),
            F.avg(wait).alias("mean_wait"),
            F.max(wait).alias("max_wait"),
        )
    )

    n = F.col("n")
    lag = (F.col("batch_id") - F.col("track_batch_id")) * settings.batch_seconds
    total_age = F.sum(n * (lag + F.col("mean_wait")))
    n_with_tracks = F.sum(F.when(lag >= 0, n))
    return (
        request_stats.join(_find_track_batches_as_of(routed, results), GROUP_KEYS)
        .groupBy("theme")
        .agg(
            F.sum(n).alias("n_requests"),
            F.sum(F.when(lag.isNull(), n).otherwise(0)).alias("n_without_tracks"),
            F.sum(F.when(lag > 0, n).otherwise(0)).alias("n_carried_over"),
            (total_age / n_with_tracks).alias("mean_age_seconds"),
            F.max(lag + F.col("max_wait")).alias("max_age_seconds"),
        )
    )


def _find_track_batches_as_of(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Return the latest ``track_batch_id`` as of each requested batch and theme.

    The window runs over one row per batch and theme, regardless of the number of requests.
    """
    track_batches = results.filter(F.col("kind") == "track").select(
        *GROUP_KEYS, F.col("batch_id").alias("track_batch_id")
    )
    running_max = F.max("track_batch_id").over(
        Window.partitionBy("theme").orderBy("batch_id")
    )
    return (
        track_batches.unionByName(
            requests.select(*GROUP_KEYS), allowMissingColumns=True
        )
        .groupBy(*GROUP_KEYS)
        .agg(
            F.bool_or(F.col("track_batch_id").isNull()).alias("is_asked"),
            F.max("track_batch_id").alias("track_batch_id"),
        )
        .withColumn("track_batch_id", running_max)
        .filter("is_asked")
        .drop("is_asked")
    )


def _collect_by_rank(*columns: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("rank", "entry", *columns)))


def _collect_word_lists(results: DataFrame, max_words: int) -> DataFrame:
    words = F.slice(_collect_by_rank("label")["label"], 1, max_words)
    return (
        results.filter(F.col("kind") == "word")
        .groupBy(*GROUP_KEYS)
        .agg(words.alias("words"))
    )


def _collect_track_lists(results: DataFrame) -> DataFrame:
    tracks = _collect_by_rank("artist", "label")
    return (
        results.filter(F.col("kind") == "track")
        .groupBy("theme", F.col("batch_id").alias("track_batch_id"))
        .agg(tracks["artist"].alias("artists"), tracks["label"].alias("titles"))
    )


def _page_columns(theme_words: Sequence[str]) -> list[Column]:
    def coalesce_to_empty(name: str) -> Column:
        return F.coalesce(name, F.array()).alias(name)

    return [
        theme_label(F.col("theme"), theme_words).alias("label"),
        coalesce_to_empty("words"),
        F.col("track_batch_id"),
        coalesce_to_empty("artists"),
        coalesce_to_empty("titles"),
    ]
