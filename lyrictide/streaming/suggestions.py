"""Main streaming job: compute each batch's top words and tracks, and update the serving table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lyrictide.jobs.subgroups import load_clusters
from lyrictide.operators.pages import get_current_results
from lyrictide.operators.search import search_clusters
from lyrictide.operators.suggestions import GROUP_KEYS, Settings, compute_batch_results
from lyrictide.operators.vectors import pack_vectors
from lyrictide.runtime import checkpointed
from lyrictide.sources.batches import BatchTable
from lyrictide.sources.stores import IndexStore, ResultStore, statistics_table
from lyrictide.streaming.runner import start
from lyrictide.streaming.windows import Update, on_touched_windows


def start_suggestions(
    feed: DataFrame,
    index_folder: str,
    output_folder: str,
    settings: Settings = Settings(),
    *,
    slide_seconds: int | None = None,
    delivery_key: Sequence[str] = (),
    statistics_folder: str | None = None,
    max_tracks: int | None = None,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Score a stream of ``arrived_at`` and ``payload`` against the index loaded at startup.

    A batch is published as soon as it has records, and republished whenever more arrive. With
    ``slide_seconds``, batches are sliding windows that start at that interval. Records are
    deduplicated on ``delivery_key``, if given. Use ``ResultStore`` to read the output.
    """
    spark = feed.sparkSession
    index = IndexStore(spark, index_folder).load(max_tracks)
    statistics = (
        statistics_table(spark, statistics_folder).load() if statistics_folder else None
    )
    store = ResultStore(spark, output_folder)

    def publish(update: Update) -> None:
        results = compute_batch_results(
            update.counts, index, settings.top_k, statistics
        )
        store.write_batches(results)
        refresh_serving_table(store, results, update.batch_ids, update.epoch)

    writer = on_touched_windows(
        feed,
        index.vocabulary,
        output_folder,
        publish,
        settings,
        slide_seconds,
        delivery_key,
    )
    return start(writer, output_folder, trigger_seconds)


def refresh_serving_table(
    store: ResultStore, results: DataFrame, batch_ids: list[int], epoch: int
) -> None:
    """Merge the new or updated ``results`` for ``batch_ids`` into the serving table.

    Each micro-batch writes its own version containing all themes. Readers therefore get a
    consistent snapshot of words and tracks, and a replay never overwrites a newer version.
    """
    served_batch_id = store.served_batch_id(before=epoch)
    last_batch_id = max(
        batch_ids if served_batch_id is None else [served_batch_id, *batch_ids]
    )
    unchanged = store.read_current(before=epoch).filter(
        ~F.col("batch_id").isin(batch_ids)
    )
    current = get_current_results(results.unionByName(unchanged), last_batch_id)
    store.write_current(current, last_batch_id, epoch)


def start_pruned_suggestions(
    feed: DataFrame,
    index_folder: str,
    output_folder: str,
    settings: Settings = Settings(),
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Build a playlist per batch and theme, using the stored index clusters to prune the search."""
    spark = feed.sparkSession
    vocabulary = IndexStore(spark, index_folder).load().vocabulary
    clustering = load_clusters(spark, index_folder)
    table = pruned_playlists_table(spark, output_folder)

    def publish(update: Update) -> None:
        vectors = checkpointed(pack_vectors(update.counts, GROUP_KEYS))
        table.replace(search_clusters(vectors, GROUP_KEYS, clustering, settings.top_k))

    writer = on_touched_windows(feed, vocabulary, output_folder, publish, settings)
    return start(writer, output_folder, trigger_seconds)


def pruned_playlists_table(spark: SparkSession, output_folder: str) -> BatchTable:
    """Return the playlist table written by ``start_pruned_suggestions``."""
    schema = (
        "batch_id bigint, theme string, position int, track_id string, score double, "
        "n_scored bigint"
    )
    return BatchTable(spark, f"{output_folder}/playlists", schema)
