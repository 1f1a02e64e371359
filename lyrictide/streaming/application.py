"""End-to-end pipeline: index build, streaming scoring and page lookup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lyrictide.defaults import LIVE_TOPIC
from lyrictide.jobs.indexing import build_index
from lyrictide.operators.pages import build_theme_pages
from lyrictide.operators.suggestions import Settings
from lyrictide.sources.index_inputs import IndexInputs
from lyrictide.sources.stores import ResultStore
from lyrictide.sources.topics import RECORD_KEYS, to_feed_records
from lyrictide.streaming.suggestions import start_suggestions


def run_application(
    inputs: IndexInputs,
    records: DataFrame,
    folder: str,
    topic_name: str = LIVE_TOPIC,
    settings: Settings = Settings(),
) -> DataFrame:
    """Build the index, process all available broker records and return the theme pages.

    Calling it again with the same ``folder`` resumes from the checkpoint.
    """
    index_folder = f"{folder}/index"
    output_folder = f"{folder}/results"
    build_index(inputs, index_folder)
    score_topic(
        records, index_folder, output_folder, topic_name, settings
    ).awaitTermination()
    return build_theme_pages(
        ResultStore(records.sparkSession, output_folder).read_current(), settings
    )


def score_topic(
    records: DataFrame,
    index_folder: str,
    output_folder: str,
    topic_name: str = LIVE_TOPIC,
    settings: Settings = Settings(),
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Maintain suggestions for one topic, counting each record once however late it arrives.

    A lagging partition doesn't block output. Its late records update the batches they belong to.
    """
    return start_suggestions(
        to_feed_records(records.filter(F.col("topic") == topic_name)),
        index_folder,
        output_folder,
        settings,
        delivery_key=RECORD_KEYS,
        trigger_seconds=trigger_seconds,
    )
