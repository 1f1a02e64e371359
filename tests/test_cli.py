from lyrictide.cli import main
from lyrictide.jobs.subgroups import load_clusters, load_subgroup
from lyrictide.sources.stores import IndexStore, ResultStore
from lyrictide.streaming.monitoring import read_feed_health
from tests import example
from tests.support import at, make_message_payload, collect_sorted_tuples


def run(command, *args, **options):
    argv = [command, *args]
    for name, value in options.items():
        values = value if isinstance(value, list) else [value]
        argv += ["--" + name.replace("_", "-"), *values]
    main([str(arg) for arg in argv])


def test_end_to_end_pipeline_from_text_files_to_pages(spark, tmp_path, capsys):
    files = example.write_as_files(tmp_path)
    index_dir, topic_dir, output_dir = (
        tmp_path / name for name in ("index", "topic", "output")
    )
    first_catalog, second_catalog = files.pop("catalog")
    del files["stopwords"]
    run("build-index", catalog=first_catalog, index=index_dir, **files)
    run(
        "upsert-index",
        catalog=second_catalog,
        metadata=files["metadata"],
        index=index_dir,
    )
    assert IndexStore(spark, str(index_dir)).load().tracks.count() == 5

    recordings_dir = tmp_path / "recordings"
    recordings_dir.mkdir()
    points_by_text = {"the best food": [8.5, 47.4], "best dancing": [-80, 30]}
    lines = [
        make_message_payload(text, coordinates={"coordinates": point})
        for text, point in points_by_text.items()
    ]
    (recordings_dir / "feed.jsonl").write_text("\n".join(lines))
    run(
        "publish-feed",
        recordings=recordings_dir,
        topic=topic_dir,
        area=[5, 45, 11, 48],
        output=tmp_path,
    )
    run("stream", topic=topic_dir, index=index_dir, output=output_dir, themes="best")

    current_df = (
        ResultStore(spark, str(output_dir)).read_current().filter("theme = 'best'")
    )
    assert collect_sorted_tuples(current_df.select("label")) == [
        ("Title C",),
        ("food",),
    ]
    run("pages", output=output_dir, themes="best")
    assert "Theme: Best" in capsys.readouterr().out
    run("watch-feed", topic=topic_dir, output=tmp_path / "health")
    assert collect_sorted_tuples(
        read_feed_health(spark, str(tmp_path / "health")).select("n_messages")
    ) == [(1,)]


def test_query_command_saves_result(spark, example_dir, tmp_path):
    run("query", "track_metadata", tables=example_dir, save=tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(
        example.METADATA_LINES
    )
