"""Queries that run a streaming job over the recorded tables and return its stored output."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyrictide.jobs.archive import store_profiles
from lyrictide.jobs.indexing import build_index
from lyrictide.jobs.subgroups import organise_index, store_clusters
from lyrictide.operators.clustering import compute_centre_similarities
from lyrictide.operators.subgroups import SUBGROUP_KEYS
from lyrictide.operators.suggestions import select_track_results
from lyrictide.plans.common import (
    build_index_folder,
    build_index_from_tables,
    build_vocabulary_from_tables,
)
from lyrictide.runtime import new_work_folder
from lyrictide.sources.index_inputs import IndexInputs
from lyrictide.sources.stores import ResultStore
from lyrictide.sources.tables import Tables
from lyrictide.sources.topics import FolderTopic
from lyrictide.streaming import (
    broker,
    event_time,
    monitoring,
    personal,
    running_idf,
    upserts,
)
from lyrictide.streaming.application import run_application
from lyrictide.streaming.cluster_upkeep import (
    read_maintained_clusters,
    start_cluster_maintenance,
)
from lyrictide.streaming.suggestions import (
    pruned_playlists_table,
    start_pruned_suggestions,
    start_suggestions,
)

SLIDE_SECONDS = 60


def stream_recommend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top words and tracks that the main stream publishes per batch and theme."""
    return _run_suggestion_stream(Tables(spark, sf_dir)).read_batches()


def stream_current_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the final serving table: the last batch's words and each theme's latest tracks."""
    serving_df = _run_suggestion_stream(Tables(spark, sf_dir)).read_current()
    return serving_df.select(
        "theme", "kind", "entry", "batch_id", "rank", "label", "artist", "score"
    )


def stream_sliding_recommend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each theme's suggestions over a four-minute window that slides every minute."""
    tracks = select_track_results(
        _run_suggestion_stream(Tables(spark, sf_dir), SLIDE_SECONDS).read_batches()
    )
    window_start = (F.col("batch_id") * SLIDE_SECONDS).alias("window_start")
    return tracks.select(window_start, "theme", "track_id", "rank", "score")


def stream_pruned_recommend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stream's top ten tracks per batch and theme, using cluster pruning."""
    tables = Tables(spark, sf_dir)
    folder = new_work_folder(spark)
    index_folder = build_index_folder(tables)
    organise_index(tables.read("track_tags"), index_folder)
    start_pruned_suggestions(
        tables.stream("feed_records"), index_folder, folder
    ).awaitTermination()
    return pruned_playlists_table(spark, folder).read()


def stream_blended_recommend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listener's top ten tracks per batch, blending their profile with the feed."""
    tables = Tables(spark, sf_dir)
    store_folder = new_work_folder(spark)
    folder = new_work_folder(spark)
    listeners = tables.read("listeners")
    contacts = tables.read("user_contacts")
    vocabulary = build_index_from_tables(tables, store_folder).vocabulary
    store_profiles(
        tables.read("feed_records"), listeners, contacts, vocabulary, store_folder
    )
    feed = tables.stream("feed_records")
    personal.start_blended_suggestions(
        feed, store_folder, store_folder, listeners, folder
    ).awaitTermination()
    return personal.blended_table(spark, folder).read()


def topic_to_theme_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the service end to end over the topic and return the five theme pages."""
    tables = Tables(spark, sf_dir)
    inputs = IndexInputs.from_tables(tables)
    records = tables.stream("topic_records")
    return run_application(inputs, records, new_work_folder(spark))


def publish_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the service area's feed records to a topic and count the copies of each payload."""
    folder = new_work_folder(spark)
    feed = Tables(spark, sf_dir).stream("feed_records")
    topic = FolderTopic(f"{folder}/topic")
    broker.start_feed_publisher(feed, topic, folder).awaitTermination()
    return broker.count_payload_copies(topic.read(spark))


def consume_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the live topic's deduplicated records with invalid UTF-8 repaired and text decoded."""
    folder = new_work_folder(spark)
    broker.start_consumer(
        Tables(spark, sf_dir).stream("topic_records"), folder
    ).awaitTermination()
    return broker.read_consumed(spark, folder)


def stream_feed_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count messages, notices, malformed records and late messages per batch; zero-fill outages."""
    feed = Tables(spark, sf_dir).stream("feed_records")
    folder = new_work_folder(spark)
    monitoring.start_feed_health(feed, folder).awaitTermination()
    return monitoring.read_feed_health(spark, folder)


def stream_theme_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare page requests with message counts per batch and theme to spot low-volume themes."""
    tables = Tables(spark, sf_dir)
    folder = new_work_folder(spark)
    requests = tables.stream("theme_requests")
    feed = tables.stream("feed_records")
    monitoring.start_theme_demand(requests, feed, folder).awaitTermination()
    return monitoring.read_theme_demand(spark, folder)


def stream_event_time_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each theme's top words by event time, dropping messages over ten minutes late."""
    tables = Tables(spark, sf_dir)
    feed = tables.stream("feed_records")
    folder = new_work_folder(spark)
    for query in event_time.start_event_time_words(
        feed, build_vocabulary_from_tables(tables), folder
    ):
        query.awaitTermination()
    return event_time.read_event_time_words(spark, folder)


def stream_running_query_idf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each batch's terms, weighted by a running IDF over the earlier batches."""
    tables = Tables(spark, sf_dir)
    feed = tables.stream("feed_records")
    folder = new_work_folder(spark)
    running_idf.start_running_idf(
        feed, build_vocabulary_from_tables(tables), folder
    ).awaitTermination()
    return running_idf.read_running_weights(spark, folder)


def stream_first_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate messages, returning each one's first delivery and its delivery count."""
    feed = Tables(spark, sf_dir).stream("feed_records")
    folder = new_work_folder(spark)
    upserts.start_delivery_deduplication(feed, folder).awaitTermination()
    return upserts.first_deliveries_table(spark, folder).read()


def stream_author_term_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the per-author term counts maintained by the stream."""
    tables = Tables(spark, sf_dir)
    folder = new_work_folder(spark)
    feed = tables.stream("feed_records")
    upserts.start_author_terms(
        feed, build_vocabulary_from_tables(tables), folder
    ).awaitTermination()
    return upserts.author_terms_table(spark, folder).read()


def stream_listener_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build listener profiles from the stream's author term counts without rescanning the feed."""
    tables = Tables(spark, sf_dir)
    folder = new_work_folder(spark)
    feed = tables.stream("feed_records")
    vocabulary = build_vocabulary_from_tables(tables)
    upserts.start_author_terms(feed, vocabulary, folder).awaitTermination()
    listeners = tables.read("listeners")
    contacts = tables.read("user_contacts")
    return personal.refresh_profiles(listeners, contacts, vocabulary, folder)


def stream_custom_theme_recommend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten tracks that the stream maintains for each listener's custom theme word."""
    tables = Tables(spark, sf_dir)
    folder = new_work_folder(spark)
    feed = tables.stream("feed_records")
    listeners = tables.read("listeners")
    query = personal.start_custom_themes(
        feed, listeners, build_index_folder(tables), folder
    )
    query.awaitTermination()
    return personal.read_custom_themes(listeners, folder)


def stream_catalog_frequencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each term's document frequency and total count, updated as catalog lines arrive."""
    tables = Tables(spark, sf_dir)
    folder = new_work_folder(spark)
    upserts.start_catalog_frequencies(
        tables.stream("catalog_lines"),
        build_vocabulary_from_tables(tables),
        tables.read("exclusion_lines"),
        folder,
    ).awaitTermination()
    return upserts.catalog_frequencies_table(spark, folder).read()


def stream_cluster_upkeep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the first catalog file, stream in the rest and return each track's cluster."""
    tables = Tables(spark, sf_dir)
    index_folder = new_work_folder(spark)
    folder = new_work_folder(spark)
    inputs = IndexInputs.from_tables(tables)
    tags = tables.read("track_tags")
    is_first_file = F.col("file_no") == 1
    build_index(
        replace(inputs, catalog=inputs.catalog.filter(is_first_file)), index_folder
    )
    store_clusters(tags, index_folder)
    catalog_updates = tables.stream("catalog_lines").filter(~is_first_file)
    start_cluster_maintenance(
        catalog_updates, inputs.metadata, inputs.exclusions, tags, index_folder, folder
    ).awaitTermination()
    return compute_centre_similarities(
        read_maintained_clusters(spark, folder), SUBGROUP_KEYS
    )


def _run_suggestion_stream(
    tables: Tables, slide_seconds: int | None = None
) -> ResultStore:
    feed = tables.stream("feed_records")
    folder = new_work_folder(tables.spark)
    query = start_suggestions(
        feed, build_index_folder(tables), folder, slide_seconds=slide_seconds
    )
    query.awaitTermination()
    return ResultStore(tables.spark, folder)
