"""Streaming tests that deliver input in chunks, restart between chunks and replay a micro-batch."""

import random
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from lyrictide.jobs.indexing import build_index
from lyrictide.jobs.subgroups import organise_index, store_clusters
from lyrictide.operators.search import search_clusters
from lyrictide.operators.suggestions import GROUP_KEYS, select_track_results
from lyrictide.plans import streams
from lyrictide.plans.common import build_theme_vectors
from lyrictide.plans.sql import build_statement
from lyrictide.sources.index_inputs import IndexInputs
from lyrictide.sources.stores import RESULT_SCHEMA, ResultStore
from lyrictide.sources.tables import Tables
from lyrictide.sources.topics import FolderTopic
from lyrictide.streaming import broker, event_time, monitoring, running_idf, upserts
from lyrictide.streaming.application import run_application, score_topic
from lyrictide.streaming.cluster_upkeep import (
    read_maintained_clusters,
    start_cluster_maintenance,
)
from lyrictide.streaming.suggestions import (
    pruned_playlists_table,
    refresh_serving_table,
    start_pruned_suggestions,
    start_suggestions,
)
from tests.brute_force import (
    cosine,
    compute_normalized_centroid,
    reference_decode,
    collect_vectors,
)
from tests.support import (
    FIRST_BATCH_ID,
    create_arrow_table,
    assert_same_rows,
    at,
    create_df,
    group_rows,
    make_message_payload,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)


class StreamReplayer:
    """Replays tables into a streaming job one chunk at a time."""

    def __init__(self, spark, work_dir, source_dir):
        self.spark, self.source_dir = spark, source_dir
        self.inbox = work_dir / "inbox"
        self.output = str(work_dir / "output")
        self.pieces = {}

    def stream(self, table_name, sort_key=None, pieces=None):
        """Prepare a table's input chunks and return a streaming DataFrame that reads them.

        Unless ``pieces`` supplies the chunks, the source table is sorted by ``sort_key``
        (or shuffled if there is none) and split in two.
        """
        if pieces is None:
            table = pq.read_table(f"{self.source_dir}/{table_name}.parquet")
            shuffled_indices = random.Random(9).sample(range(len(table)), len(table))
            table = (
                table.sort_by(sort_key) if sort_key else table.take(shuffled_indices)
            )
            self.pieces[table_name] = [
                table[: len(table) * 3 // 5],
                table[len(table) * 3 // 5 :],
            ]
        else:
            self.pieces[table_name] = [
                create_arrow_table(rows, table_name) for rows in pieces
            ]
        (self.inbox / f"{table_name}.parquet").mkdir(parents=True)
        return Tables(self.spark, self.inbox).stream(table_name, files_per_trigger=1)

    def deliver(self, chunk_index):
        for table_name, chunks in self.pieces.items():
            pq.write_table(
                chunks[chunk_index],
                self.inbox / f"{table_name}.parquet" / f"{chunk_index}.parquet",
            )

    def run(self, start):
        n_chunks = max(map(len, self.pieces.values()))
        for chunk_index in range(n_chunks):
            if chunk_index == 1:
                self.forget_last_commit()
            self.deliver(chunk_index)
            queries = start()
            for query in queries if isinstance(queries, list) else [queries]:
                query.awaitTermination()

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash after a micro-batch write."""
        commits_dir = Path(self.output, "checkpoint", "commits")
        last_epoch = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for filename in (f"{last_epoch}", f".{last_epoch}.crc"):
            (commits_dir / filename).unlink(missing_ok=True)

    def has_state(self):
        return Path(self.output, "checkpoint", "state").exists()

    def assert_equals_sql(self, result_df, statement_name):
        expected = run_sql(build_statement(statement_name), self.source_dir)
        assert_same_rows(result_df.select(*expected.column_names), expected)


@pytest.fixture
def replay(spark, tmp_path, tiny_dir):
    return StreamReplayer(spark, tmp_path, tiny_dir)


def test_suggestions_and_serving_table_match_sql(spark, replay, tiny_index_dir):
    feed = replay.stream("feed_records", "arrived_at")
    replay.run(lambda: start_suggestions(feed, tiny_index_dir, replay.output))
    store = ResultStore(spark, replay.output)
    replay.assert_equals_sql(store.read_batches(), "stream_recommend")
    replay.assert_equals_sql(store.read_current(), "stream_current_results")


def test_pruned_suggestions_match_batch_results(
    spark, replay, tiny_dir, tiny_index_dir, tiny_index
):
    tables = Tables(spark, tiny_dir)
    feed = replay.stream("feed_records", "arrived_at")
    clustering = organise_index(tables.read("track_tags"), tiny_index_dir)
    replay.run(lambda: start_pruned_suggestions(feed, tiny_index_dir, replay.output))
    expected = search_clusters(
        build_theme_vectors(tables, tiny_index.vocabulary), GROUP_KEYS, clustering
    )
    assert_same_rows(
        pruned_playlists_table(spark, replay.output).read().select(*expected.columns),
        expected,
    )


def test_sliding_window_suggestions_match_sql(spark, replay, tiny_index_dir):
    feed = replay.stream("feed_records", "arrived_at")
    replay.run(
        lambda: start_suggestions(feed, tiny_index_dir, replay.output, slide_seconds=60)
    )
    tracks_df = select_track_results(ResultStore(spark, replay.output).read_batches())
    windows_df = tracks_df.withColumn("window_start", F.col("batch_id") * 60)
    replay.assert_equals_sql(windows_df, "stream_sliding_recommend")


def test_serving_table_clears_words_retains_tracks_and_ignores_stale_epochs(
    spark, tmp_path
):
    store = ResultStore(spark, str(tmp_path))

    def refresh(epoch, batch_id, *themes):
        theme_kind_pairs = [
            (theme, kind) for theme in themes for kind in ("word", "track")
        ]
        rows = [
            (*pair, "entry", 1, "label", None, 1.0, batch_id)
            for pair in theme_kind_pairs
        ]
        refresh_serving_table(
            store, create_df(spark, rows, RESULT_SCHEMA), [batch_id], epoch
        )
        return collect_sorted_tuples(
            store.read_current().select("kind", "theme", "batch_id")
        )

    refresh(0, 1, "all", "food")
    expected_tracks = [("track", "all", 2), ("track", "food", 1)]
    assert refresh(1, 2, "all") == [*expected_tracks, ("word", "all", 2)]
    assert refresh(2, 3) == expected_tracks
    assert refresh(1, 2, "all", "food") == expected_tracks
    # Late records update their batch's tracks but don't restore its words.
    assert refresh(3, 2, "all", "food") == [("track", "all", 2), ("track", "food", 2)]


def test_event_time_words_match_sql(spark, replay, tiny_index):
    feed = replay.stream("feed_records", "arrived_at")
    replay.run(
        lambda: event_time.start_event_time_words(
            feed, tiny_index.vocabulary, replay.output
        )
    )
    words_df = event_time.read_event_time_words(spark, replay.output)
    replay.assert_equals_sql(words_df, "stream_event_time_words")


def test_message_at_lateness_threshold_is_counted_after_future_dated_message(
    spark, replay, example_index
):
    def make_record(text, timestamp):
        created_at = (
            timestamp
            if isinstance(timestamp, str)
            else f"{at(timestamp):%Y-%m-%dT%H:%M:%SZ}"
        )
        return 0, at(839), 1, make_message_payload(text, created_at=created_at)

    first_chunk = [
        make_record("night", 1_439),
        make_record("food", 1_440),
        make_record("food", "yesterday"),
    ]
    second_chunk = [
        make_record("love", 239),
        make_record("food", 238),
        (0, at(839), 1, ""),
    ]
    feed = replay.stream("feed_records", pieces=[first_chunk, second_chunk])
    replay.run(
        lambda: event_time.start_event_time_words(
            feed, example_index.vocabulary, replay.output
        )
    )
    words_df = event_time.read_event_time_words(spark, replay.output)
    assert collect_sorted_tuples(
        words_df.select(F.col("window_id") - FIRST_BATCH_ID, "theme", "term")
    ) == [
        (0, "all", "love"),
        (0, "love", "love"),
        (5, "all", "night"),
    ]
    reasons_df = event_time.read_quarantined_messages(spark, replay.output).select(
        "reason"
    )
    assert collect_sorted_tuples(reasons_df) == [("early",), ("late",), ("undated",)]


@pytest.mark.parametrize("order", ["arrived_at", None])
def test_running_idf_matches_sql(spark, replay, tiny_index, order):
    feed = replay.stream("feed_records", order)
    replay.run(
        lambda: running_idf.start_running_idf(
            feed, tiny_index.vocabulary, replay.output
        )
    )
    weights_df = running_idf.read_running_weights(spark, replay.output)
    replay.assert_equals_sql(weights_df, "stream_running_query_idf")


def test_feed_health_handles_out_of_order_input(spark, replay):
    feed = replay.stream("feed_records")
    replay.run(lambda: monitoring.start_feed_health(feed, replay.output))
    health_df = monitoring.read_feed_health(spark, replay.output)
    replay.assert_equals_sql(health_df, "stream_feed_health")


def test_theme_demand_handles_out_of_order_input(spark, replay):
    requests = replay.stream("theme_requests")
    feed = replay.stream("feed_records")
    replay.run(lambda: monitoring.start_theme_demand(requests, feed, replay.output))
    demand_df = monitoring.read_theme_demand(spark, replay.output)
    replay.assert_equals_sql(demand_df, "stream_theme_demand")
    assert not replay.has_state()


def test_delivery_deduplication_handles_out_of_order_input(spark, replay):
    feed = replay.stream("feed_records")
    replay.run(lambda: upserts.start_delivery_deduplication(feed, replay.output))
    table = upserts.first_deliveries_table(spark, replay.output)
    replay.assert_equals_sql(table.read(), "stream_first_deliveries")


def test_author_term_counts_handle_out_of_order_input(spark, replay, tiny_index):
    feed = replay.stream("feed_records")
    replay.run(
        lambda: upserts.start_author_terms(feed, tiny_index.vocabulary, replay.output)
    )
    table = upserts.author_terms_table(spark, replay.output)
    replay.assert_equals_sql(table.read(), "stream_author_term_counts")


def test_catalog_frequencies_retract_superseded_lines(
    spark, replay, example_dir, example_index
):
    first_chunk = [(10, 2, "TA,1,2:5,6:1"), (20, 2, "TB,1,2:1"), (30, 2, "TC,1,8:2")]
    second_chunk = [
        (11, 2, "TA,1,2:2"),
        (19, 2, "TB,1,4:9"),
        (31, 2, "TC,1"),
        (40, 2, "TRZ,1,2:1"),
    ]
    third_chunk = [(12, 2, "TA,1,2:"), (29, 2, "TC,1,8:7")]
    catalog_stream = replay.stream(
        "catalog_lines", pieces=[first_chunk, second_chunk, third_chunk]
    )
    exclusions_df = Tables(spark, example_dir).read("exclusion_lines")
    vocabulary = example_index.vocabulary
    replay.run(
        lambda: upserts.start_catalog_frequencies(
            catalog_stream, vocabulary, exclusions_df, replay.output
        )
    )
    frequencies_table = upserts.catalog_frequencies_table(spark, replay.output)
    assert collect_sorted_tuples(frequencies_table.read()) == [(0, "love", 2, 3)]


def test_cluster_maintenance_yields_full_index_and_correct_centroids(
    spark, replay, tiny_dir, tiny_index, tmp_path
):
    tables = Tables(spark, tiny_dir)
    index_dir = str(tmp_path / "index")
    inputs = IndexInputs.from_tables(tables)
    tags_df = tables.read("track_tags")
    initial_index = build_index(
        replace(inputs, catalog=inputs.catalog.filter("file_no = 1")), index_dir
    )
    n_initial_clusters = store_clusters(tags_df, index_dir).centres.count()

    # Update two indexed tracks: change one, and empty the other before sending a stale version of it.
    expected_vectors = collect_vectors(tiny_index.tracks, "track_id")
    changed_id, emptied_id = sorted(
        collect_vectors(initial_index.tracks, "track_id").keys()
        & expected_vectors.keys()
    )[:2]
    term = tiny_index.vocabulary.terms.filter("idf > 0").first()
    term_count_pair = f"{term.source_term_id}:1"
    new_rows = collect_sorted_tuples(inputs.catalog.filter("file_no = 2"))
    chunks = [
        [
            *new_rows[1::2],
            (2**40, 2, f"{changed_id},1,{term_count_pair}"),
            (2**40 + 2, 2, f"{emptied_id},1"),
        ],
        [*new_rows[::2], (2**40 + 1, 2, f"{emptied_id},1,{term_count_pair}")],
    ]
    expected_vectors[changed_id] = {term.term_id: term.idf}
    del expected_vectors[emptied_id]

    catalog_stream = replay.stream("catalog_lines", pieces=chunks)
    replay.run(
        lambda: start_cluster_maintenance(
            catalog_stream,
            inputs.metadata,
            inputs.exclusions,
            tags_df,
            index_dir,
            replay.output,
        )
    )
    clustering = read_maintained_clusters(spark, replay.output)
    assert collect_vectors(clustering.members, "track_id") == expected_vectors
    members = group_rows(clustering.members, "cluster_id")
    centroids = collect_dicts(clustering.centres)
    assert len(centroids) == len(members) > n_initial_clusters
    for centroid in centroids:
        member_vectors = [
            expected_vectors[row["track_id"]]
            for row in members[centroid["cluster_id"],]
        ]
        centroid_vector = dict(zip(centroid["term_ids"], centroid["weights"]))
        assert centroid["size"] == len(member_vectors)
        assert cosine(
            centroid_vector, compute_normalized_centroid(member_vectors)
        ) == pytest.approx(1)


def test_feed_publisher_matches_sql_and_writes_null_keys(spark, replay):
    feed = replay.stream("feed_records")
    topic = FolderTopic(f"{replay.output}/topic")
    replay.run(lambda: broker.start_feed_publisher(feed, topic, replay.output))
    replay.assert_equals_sql(
        broker.count_payload_copies(topic.read(spark)), "publish_feed"
    )
    assert collect_sorted_tuples(topic.read(spark).select("record_key").distinct()) == [
        (None,)
    ]


def test_archive_publisher_sends_each_line_exactly_once(spark, replay, tmp_path):
    # The malformed line is synthetic test data.
    files = [
        ["", "  ", '{"text":"é', make_message_payload("a")],
        [make_message_payload("a"), ""],
        ["last"],
    ]
    topic = FolderTopic(f"{replay.output}/topic")
    archive_dir = tmp_path / "recordings"
    archive_dir.mkdir()
    for file_index, lines in enumerate(files):
        (archive_dir / f"{file_index}.jsonl").write_text(
            "".join(f"{line}\n" for line in lines), "utf-8"
        )
        publisher = broker.start_archive_publisher(
            spark, str(archive_dir), topic, replay.output
        )
        publisher.awaitTermination()
        if file_index == 0:
            replay.forget_last_commit()
    assert dict(
        collect_sorted_tuples(broker.count_payload_copies(topic.read(spark)))
    ) == Counter(sum(files, []))


def get_expected_consumed_rows(rows):
    consumed = {}
    for offset, partition, topic, appended_at, _, raw in rows:
        if topic == "messages":
            text = (raw or b"").decode(errors="replace")
            batch_id = int(appended_at.timestamp()) // 240
            repaired = text.encode() != (raw or b"")
            consumed[partition, offset] = (batch_id, repaired, *reference_decode(text))
    return [
        (*partition_offset, *values) for partition_offset, values in consumed.items()
    ]


def test_consumer_deduplicates_records_and_repairs_invalid_utf8(spark, replay):
    # The invalid bytes are synthetic test data.
    payloads = [None, b"", b"\xff\x00", b'{"text":"a\xf0\x9f\x98b\xed\xa0\x80"}\n']
    payloads += ['{"text":"�"}'.encode()] * 2
    rows = [
        (n, 0, "messages", at(9_000 - 900 * n), None, raw)
        for n, raw in enumerate(payloads)
    ]
    extra_rows = [
        (0, 1, "messages", at(0), b"key", b"{}"),
        (9, 0, "Messages", at(0), None, b"{}"),
    ]
    stream = replay.stream("topic_records", pieces=[rows[:4] * 2, rows + extra_rows])
    replay.run(lambda: broker.start_consumer(stream, replay.output))
    assert_same_rows(
        broker.read_consumed(spark, replay.output),
        get_expected_consumed_rows(rows + extra_rows),
    )
    assert not replay.has_state()


def test_consume_topic_matches_reference(spark, small_dir):
    rows = collect_sorted_tuples(pq.read_table(f"{small_dir}/topic_records.parquet"))
    assert_same_rows(
        streams.consume_topic(spark, small_dir), get_expected_consumed_rows(rows)
    )


def write_topic_as_feed(source_dir, target_dir):
    """Symlink the line tables and write the ``messages`` topic's distinct records as the feed."""
    for table_path in Path(source_dir).glob("*_lines.parquet"):
        (target_dir / table_path.name).symlink_to(table_path)
    distinct_records = set(
        collect_sorted_tuples(pq.read_table(f"{source_dir}/topic_records.parquet"))
    )
    feed_rows = [
        (seq, appended_at, None, (raw or b"").decode(errors="replace"))
        for seq, (_, _, topic, appended_at, _, raw) in enumerate(distinct_records)
        if topic == "messages"
    ]
    pq.write_table(
        create_arrow_table(feed_rows, "feed_records"),
        target_dir / "feed_records.parquet",
    )
    return target_dir


def test_score_topic_does_not_drop_out_of_order_records(
    spark, tiny_dir, tiny_index_dir, tmp_path
):
    rows = collect_sorted_tuples(pq.read_table(f"{tiny_dir}/topic_records.parquet"))
    rows = random.Random(3).sample(rows + rows[::3], len(rows + rows[::3]))
    replay = StreamReplayer(spark, tmp_path, write_topic_as_feed(tiny_dir, tmp_path))
    stream = replay.stream(
        "topic_records", pieces=[rows[start::5] for start in range(5)]
    )
    replay.run(lambda: score_topic(stream, tiny_index_dir, replay.output))
    store = ResultStore(spark, replay.output)
    replay.assert_equals_sql(store.read_batches(), "stream_recommend")
    replay.assert_equals_sql(store.read_current(), "stream_current_results")
    assert not replay.has_state()


def test_topic_to_theme_pages_matches_sql(spark, small_dir, tmp_path):
    write_topic_as_feed(small_dir, tmp_path)
    current_results = run_sql(
        build_statement("stream_current_results") + " ORDER BY rank, entry", tmp_path
    )
    grouped_results = group_rows(current_results, "theme", "kind")

    pages = collect_dicts(streams.topic_to_theme_pages(spark, small_dir))
    assert sorted(page["theme"] for page in pages) == [
        "all",
        "food",
        "love",
        "shop",
        "sport",
    ]
    for page in pages:
        words, tracks = (
            grouped_results.get((page["theme"], kind), []) for kind in ("word", "track")
        )
        assert page["words"] == [row["label"] for row in words[:10]]
        assert page["artists"] == [row["artist"] for row in tracks]
        assert page["titles"] == [row["label"] for row in tracks]
        assert page["track_batch_id"] == tracks[0]["batch_id"]


def test_application_resumes_and_ignores_redeliveries(spark, replay, example_dir):
    def make_record(offset, seconds, text):
        return (
            offset,
            0,
            "messages",
            at(seconds),
            None,
            make_message_payload(text).encode(),
        )

    first_chunk = [
        make_record(1, 10, "food"),
        make_record(3, 700, "night night"),
        make_record(4, 710, "dancing"),
    ]
    second_chunk = [
        *first_chunk[2:] * 3,
        make_record(2, 690, "love, Love"),
        (1, 0, "old", at(5_000), None, b""),
    ]
    stream = replay.stream("topic_records", pieces=[first_chunk, second_chunk])
    inputs = IndexInputs.from_tables(Tables(spark, example_dir))

    def run_and_collect_pages(chunk_index):
        replay.deliver(chunk_index)
        pages_df = run_application(inputs, stream, replay.output)
        return {
            row[0]: row[1:]
            for row in collect_sorted_tuples(
                pages_df.select("label", "words", "track_batch_id")
            )
        }

    assert run_and_collect_pages(0)["No Theme"] == (
        ["night", "dance"],
        FIRST_BATCH_ID + 2,
    )
    assert run_and_collect_pages(1) == {
        "No Theme": (["love", "night", "dance"], FIRST_BATCH_ID + 2),
        "Theme: Food": ([], FIRST_BATCH_ID),
        "Theme: Love": (["love"], FIRST_BATCH_ID + 2),
        "Theme: Shop": ([], None),
        "Theme: Sport": ([], None),
    }
