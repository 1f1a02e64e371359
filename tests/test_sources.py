import gzip
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lyrictide.runtime import get_shared_folder
from lyrictide.sources.folders import exists
from lyrictide.sources.scratch import Scratch
from lyrictide.sources.tables import SCHEMAS
from lyrictide.sources.text_files import read_lines
from lyrictide.sources.topics import KafkaTopic, from_kafka
from lyrictide.sources.versions import UpsertTable, VersionedTable
from tests.support import (
    create_df,
    get_physical_plan,
    session_settings,
    collect_sorted_tuples,
)


def test_lines_are_numbered_across_splits_files_and_folders(spark, tmp_path):
    first_file_lines = [f"line {n}\r" if n % 7 else "" for n in range(600)]
    (tmp_path / "z.txt").write_bytes("\n".join(first_file_lines).encode())
    (tmp_path / "more").mkdir()
    (tmp_path / "more" / "b.txt").write_text("last\n")
    (tmp_path / "more" / "a.txt.gz").write_bytes(gzip.compress(b"zipped\n\n"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines = read_lines(spark, [str(tmp_path / "z.txt"), str(tmp_path / "more")])
        assert "FileScan text" in get_physical_plan(lines)
        lines = lines.toArrow()
    expected = [(1, line) for line in first_file_lines] + [
        (2, "zipped"),
        (2, ""),
        (2, "last"),
    ]
    assert collect_sorted_tuples(lines) == [
        (line_no, *line) for line_no, line in enumerate(expected, start=1)
    ]


def test_versioned_table_reads_only_committed_versions(spark, tmp_path):
    table_dir = tmp_path / "table"
    table = VersionedTable(spark, str(table_dir), "id bigint")
    assert collect_sorted_tuples(table.read()) == []
    first_version_df = table.write(spark.range(1))
    table.write(spark.range(5, 6))
    assert (
        collect_sorted_tuples(first_version_df),
        collect_sorted_tuples(table.read()),
    ) == ([(0,)], [(5,)])
    assert table.superseded() == [table.path(0)]

    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    spark.range(9).write.options(**no_success_marker).parquet(table.path(2))
    assert collect_sorted_tuples(table.read()) == [(5,)]
    assert (
        collect_sorted_tuples(table.write(spark.range(7, 8)))
        == collect_sorted_tuples(table.read())
        == [(7,)]
    )


def test_latest_version_is_resolved_without_listing_versions(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for version in range(3):
        table.write(spark.range(version, version + 1))
    monkeypatch.delattr(VersionedTable, "versions")
    assert (
        collect_sorted_tuples(table.read()),
        collect_sorted_tuples(table.read(before=2)),
    ) == ([(2,)], [(1,)])
    assert (
        collect_sorted_tuples(table.write(spark.range(3, 4)))
        == collect_sorted_tuples(table.load())
        == [(3,)]
    )


def test_upsert_table_merge_is_idempotent_across_compactions(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    schema = "key string, n bigint"
    table = UpsertTable(spark, str(tmp_path), schema, sum_by_key, fold_every=2)
    for epoch in (0, 1, 1, 2, 3, 4, 4):
        table.merge(
            create_df(
                spark, [("all", 1), ("all", 1), (f"k{epoch % 2}", epoch)], schema
            ),
            epoch,
        )

    assert collect_sorted_tuples(table.read()) == [("all", 10), ("k0", 6), ("k1", 4)]
    assert collect_sorted_tuples(
        table.look_up(create_df(spark, [("k1",)], "key string"), before=3)
    ) == [("k1", 1)]
    assert table.base.versions() == [1, 3]
    assert table.superseded() == [
        table.base.path(1),
        *map(table.changes.path, range(4)),
    ]


def test_kafka_records_match_topic_table_schema(spark):
    kafka_schema = (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int"
    )
    records_df = from_kafka(create_df(spark, [], kafka_schema))
    assert records_df.dtypes == create_df(spark, [], SCHEMAS["topic_records"]).dtypes

    topic = KafkaTopic("broker.example:9092", "feed")
    server_options = {"kafka.bootstrap.servers": "broker.example:9092"}
    offset_options = {"startingOffsets": "latest", "maxOffsetsPerTrigger": "10000000"}
    assert topic.source_options() == server_options | offset_options | {
        "subscribe": "feed"
    }
    assert topic.sink_options() == server_options | {"topic": "feed"}


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with Scratch(spark) as scratch:
        stored_df = scratch.store(spark.range(3))
        assert collect_sorted_tuples(stored_df) == [(0,), (1,), (2,)]
        files = stored_df.inputFiles()
    assert files and not any(exists(spark, file) for file in files)
    assert exists(spark, get_shared_folder(spark))
