"""Command-line interface with one subcommand per job and one for named queries."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lyrictide import defaults
from lyrictide.jobs import archive, indexing, subgroups
from lyrictide.jobs.purge import purge_archive, purged_archive_table
from lyrictide.operators.listeners import profile_tracks
from lyrictide.operators.pages import build_theme_pages
from lyrictide.operators.suggestions import Settings
from lyrictide.plans import (
    catalog,
    feed,
    models,
    personal,
    recommend,
    reports,
    streams,
    texts,
)
from lyrictide.runtime import build_session
from lyrictide.sources.index_inputs import IndexInputs
from lyrictide.sources.stores import IndexStore, ResultStore, personal_tracks_table
from lyrictide.sources.tables import SCHEMAS
from lyrictide.sources.text_files import read_archive, read_lines, stream_recordings
from lyrictide.sources.topics import FolderTopic, KafkaTopic, Topic, to_feed_records
from lyrictide.streaming import broker, monitoring
from lyrictide.streaming.personal import start_blended_suggestions
from lyrictide.streaming.suggestions import start_pruned_suggestions, start_suggestions

Arguments = argparse.Namespace

OPTIONS = {
    "--index": {"required": True, "help": "folder of the index"},
    "--output": {
        "required": True,
        "help": "folder of the job's results and checkpoint",
    },
    "--catalog": {
        "required": True,
        "nargs": "+",
        "help": "catalog files, the later ones winning",
    },
    "--display": {"required": True, "help": "file of stem<SEP>word lines"},
    "--metadata": {
        "required": True,
        "help": "file of id<SEP>song<SEP>artist<SEP>title lines",
    },
    "--stopwords": {"help": "file of stop words (default: common English ones)"},
    "--exclusions": {"help": "file of track ids to leave out"},
    "--idf": {"help": "file of IDF values (default: derived from the catalog)"},
    "--archive": {
        "required": True,
        "help": "Parquet table with arrived_at and payload",
    },
    "--documents": {"required": True, "help": "Parquet table with doc_id and text"},
    "--tags": {
        "required": True,
        "help": "Parquet table with tag_id, track_id, lang and genre",
    },
    "--listeners": {"required": True, "help": "Parquet table with user_id"},
    "--contacts": {
        "required": True,
        "help": "Parquet table with user_id and contact_id",
    },
    "--learn-labels": {
        "action": "store_true",
        "help": "fill in missing labels from the lyrics",
    },
    "--recordings": {
        "required": True,
        "help": "folder of files with one JSON object per line",
    },
    "--block-lines": {"type": int, "default": defaults.BLOCK_LINES},
    "--terms": {"type": int, "default": defaults.HEADER_TERMS},
    "--themes": {
        "nargs": "*",
        "default": defaults.THEME_WORDS,
        "help": "the theme words",
    },
    "--batch-seconds": {"type": int, "default": defaults.BATCH_SECONDS},
    "--top": {
        "type": int,
        "default": defaults.TOP_K,
        "help": "words and tracks per theme",
    },
    "--statistics": {
        "help": "output of corpus-statistics, to switch message-side IDF on"
    },
    "--max-tracks": {"type": int, "help": "load no more tracks than this"},
    "--topic": {
        "required": True,
        "help": "Kafka topic, or a folder if there are no --brokers",
    },
    "--brokers": {"help": "Kafka bootstrap servers"},
    "--area": {
        "type": float,
        "nargs": 4,
        "default": defaults.SERVICE_AREA,
        "help": "W S E N",
    },
    "--slide-seconds": {
        "type": int,
        "help": "start a batch this often, so that batches overlap",
    },
    "--trigger-seconds": {
        "type": int,
        "help": "keep running (default: stop when caught up)",
    },
    "--profiles": {"required": True, "help": "output folder of personalise"},
    "--half-life": {
        "type": float,
        "help": "let words fade by half in this many batches",
    },
}
SETTINGS_OPTIONS = "--themes --batch-seconds --top"
SCORING_OPTIONS = f"--index --output --statistics --max-tracks {SETTINGS_OPTIONS}"
TOPIC_OPTIONS = "--topic --brokers --trigger-seconds"


def build_index(spark: SparkSession, args: Arguments) -> None:
    """Build the index from the catalog's text files."""
    inputs = IndexInputs.from_files(
        spark,
        args.catalog,
        args.display,
        args.metadata,
        args.stopwords,
        args.exclusions,
        args.idf,
    )
    indexing.build_index(inputs, args.index)
    indexing.quarantine_lines(
        inputs.catalog, inputs.display, inputs.metadata, args.index
    )


def upsert_index(spark: SparkSession, args: Arguments) -> None:
    """Upsert tracks from new catalog files into the index."""
    exclusions = read_lines(spark, args.exclusions) if args.exclusions else None
    indexing.upsert_index(
        read_lines(spark, args.catalog),
        read_lines(spark, args.metadata),
        exclusions,
        args.index,
    )


def organise_index(spark: SparkSession, args: Arguments) -> None:
    """Partition the index by language and genre, and cluster each subgroup."""
    tags = _table(spark, "track_tags", args.tags)
    if args.learn_labels:
        tags = subgroups.complete_tags(tags, args.index)
    subgroups.organise_index(tags, args.index)


def export_catalog(spark: SparkSession, args: Arguments) -> None:
    """Convert raw texts to catalog and display-word files, and print the output paths."""
    documents = _table(spark, "documents", args.documents)
    print(*indexing.export_catalog(documents, args.output, args.terms), sep="\n")


def corpus_statistics(spark: SparkSession, args: Arguments) -> None:
    """Count the blocks of the recordings that contain each term."""
    vocabulary = IndexStore(spark, args.index).load().vocabulary
    lines = read_archive(spark, args.recordings)
    archive.store_corpus_statistics(lines, vocabulary, args.output, args.block_lines)


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Compute the top words and tracks for every batch in a stored archive."""
    records = _table(spark, "feed_records", args.archive)
    archive.backfill(
        records,
        args.index,
        args.output,
        _build_settings(args),
        args.statistics,
        args.max_tracks,
    )


def personalise(spark: SparkSession, args: Arguments) -> None:
    """Write each listener's profile and the tracks most similar to it."""
    index = IndexStore(spark, args.index).load(args.max_tracks)
    inputs = *_load_social_inputs(spark, args), index.vocabulary, args.output
    if args.half_life:
        profiles = archive.store_recent_profiles(*inputs, args.half_life)
    else:
        profiles = archive.store_profiles(*inputs)
    personal_tracks_table(spark, args.output).write(
        profile_tracks(profiles, index, args.top)
    )


def backtest(spark: SparkSession, args: Arguments) -> None:
    """Show how well suggestions at each profile weight predict listeners' later messages."""
    _, mean_metrics = archive.store_backtest(
        *_load_social_inputs(spark, args), args.index, args.output
    )
    mean_metrics.orderBy("profile_percent").show()


def purge(spark: SparkSession, args: Arguments) -> None:
    """Write a copy of the archive without deleted messages, and print its path."""
    purge_archive(_table(spark, "feed_records", args.archive), args.output)
    table = purged_archive_table(spark, args.output)
    print(table.path(table.newest_version()))


def publish_feed(spark: SparkSession, args: Arguments) -> None:
    """Publish the collector's records from the service area to the topic."""
    records = stream_recordings(spark, args.recordings)
    area = defaults.BoundingBox(*args.area)
    broker.start_feed_publisher(
        records, _build_topic(args), args.output, area, args.trigger_seconds
    ).awaitTermination()


def publish_archive(spark: SparkSession, args: Arguments) -> None:
    """Publish every recorded line to the topic."""
    broker.start_archive_publisher(
        spark,
        args.recordings,
        _build_topic(args),
        args.output,
        trigger_seconds=args.trigger_seconds,
    ).awaitTermination()


def consume(spark: SparkSession, args: Arguments) -> None:
    """Repair, decode and store each record of a Kafka topic exactly once."""
    if not args.brokers:
        raise SystemExit(
            "consume needs --brokers: the records of a folder have no offsets."
        )
    records = _build_topic(args).stream(spark)
    broker.start_consumer(
        records, args.output, args.topic, args.batch_seconds, args.trigger_seconds
    ).awaitTermination()


def watch_feed(spark: SparkSession, args: Arguments) -> None:
    """Monitor per-batch counts of messages, notices, malformed records and late messages."""
    monitoring.start_feed_health(
        to_feed_records(_build_topic(args).stream(spark)),
        args.output,
        args.batch_seconds,
        args.trigger_seconds,
    ).awaitTermination()


def stream(spark: SparkSession, args: Arguments) -> None:
    """Score the topic's messages and keep the serving table up to date."""
    start_suggestions(
        to_feed_records(_build_topic(args).stream(spark)),
        args.index,
        args.output,
        _build_settings(args),
        slide_seconds=args.slide_seconds,
        statistics_folder=args.statistics,
        max_tracks=args.max_tracks,
        trigger_seconds=args.trigger_seconds,
    ).awaitTermination()


def stream_pruned(spark: SparkSession, args: Arguments) -> None:
    """Score the topic's messages against an organised index, using cluster pruning."""
    feed = to_feed_records(_build_topic(args).stream(spark))
    start_pruned_suggestions(
        feed, args.index, args.output, _build_settings(args), args.trigger_seconds
    ).awaitTermination()


def stream_blended(spark: SparkSession, args: Arguments) -> None:
    """Blend each batch of the topic's messages with each listener's stored profile."""
    start_blended_suggestions(
        to_feed_records(_build_topic(args).stream(spark)),
        args.index,
        args.profiles,
        _table(spark, "listeners", args.listeners),
        args.output,
        args.batch_seconds,
        args.top,
        args.trigger_seconds,
    ).awaitTermination()


def pages(spark: SparkSession, args: Arguments) -> None:
    """Show the current page of each theme."""
    current = ResultStore(spark, args.output).read_current()
    build_theme_pages(current, _build_settings(args)).show(
        len(args.themes) + 1, truncate=False, vertical=True
    )


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query over a folder of input tables."""
    result = named_queries()[args.name](spark, args.tables)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


COMMANDS = {
    build_index: "--catalog --display --metadata --stopwords --exclusions --idf --index",
    upsert_index: "--catalog --metadata --exclusions --index",
    organise_index: "--tags --index --learn-labels",
    export_catalog: "--documents --terms --output",
    corpus_statistics: "--recordings --index --block-lines --output",
    backfill: f"--archive {SCORING_OPTIONS}",
    personalise: "--archive --listeners --contacts --index --output --max-tracks --top --half-life",
    backtest: "--archive --listeners --contacts --index --output",
    purge: "--archive --output",
    publish_feed: f"--recordings --area --output {TOPIC_OPTIONS}",
    publish_archive: f"--recordings --output {TOPIC_OPTIONS}",
    consume: f"{TOPIC_OPTIONS} --output --batch-seconds",
    watch_feed: f"{TOPIC_OPTIONS} --output --batch-seconds",
    stream: f"{TOPIC_OPTIONS} {SCORING_OPTIONS} --slide-seconds",
    stream_pruned: f"{TOPIC_OPTIONS} --index --output {SETTINGS_OPTIONS}",
    stream_blended: f"{TOPIC_OPTIONS} --index --profiles --listeners --output --batch-seconds --top",
    pages: f"--output {SETTINGS_OPTIONS}",
}


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions in ``lyrictide.plans``, keyed by name."""
    return {
        name: function
        for module in (
            catalog,
            texts,
            feed,
            recommend,
            personal,
            reports,
            models,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="lyrictide")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        handler: Callable[[SparkSession, Arguments], None],
    ) -> argparse.ArgumentParser:
        name = handler.__name__.replace("_", "-")
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        command.add_argument(
            "--conf", action="append", default=[], help="Spark setting, KEY=VALUE"
        )
        return command

    for handler, options in COMMANDS.items():
        command = add_command(handler)
        for option in options.split():
            command.add_argument(option, **OPTIONS[option])
    command = add_command(query)
    query_names = sorted(named_queries())
    command.add_argument(
        "name", choices=query_names, metavar="name", help="%(choices)s"
    )
    command.add_argument("--tables", required=True, help="folder of the input tables")
    command.add_argument(
        "--save", help="new folder for the result (default: show its first rows)"
    )

    args = parser.parse_args(argv)
    options = {
        key: value
        for key, _, value in (setting.partition("=") for setting in args.conf)
    }
    args.run(build_session(options=options), args)


def _table(spark: SparkSession, name: str, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def _load_social_inputs(spark: SparkSession, args: Arguments) -> list[DataFrame]:
    return [
        _table(spark, "feed_records", args.archive),
        _table(spark, "listeners", args.listeners),
        _table(spark, "user_contacts", args.contacts),
    ]


def _build_settings(args: Arguments) -> Settings:
    return Settings(tuple(args.themes), args.batch_seconds, args.top)


def _build_topic(args: Arguments) -> Topic:
    return (
        KafkaTopic(args.brokers, args.topic)
        if args.brokers
        else FolderTopic(args.topic)
    )
