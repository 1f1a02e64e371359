"""Test the physical plan properties that the main jobs rely on to scale."""

from pyspark.sql import functions as F

from lyrictide.operators.archive import block_report
from lyrictide.operators.catalog import get_latest_tracks
from lyrictide.operators.numbering import with_row_index
from lyrictide.operators.ranking import top_k_with_ties_skew_safe
from lyrictide.operators.scoring import (
    select_top_k_candidates,
    playlists,
    find_top_tracks,
)
from lyrictide.operators.suggestions import (
    GROUP_KEYS,
    build_query_vectors,
    count_theme_terms,
)
from lyrictide.sources.tables import SCHEMAS
from tests.support import get_physical_plan, session_settings, collect_sorted_tuples


def read_table(spark, data_dir, name):
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def test_feed_is_parsed_once_and_partially_aggregated_before_shuffle(
    spark, small_dir, small_index
):
    counts = count_theme_terms(
        read_table(spark, small_dir, "feed_records"), small_index.vocabulary
    )
    plan = get_physical_plan(
        build_query_vectors(counts, GROUP_KEYS, small_index.vocabulary)
    )
    assert plan.count("from_json(") == 1
    assert plan.count("Exchange hashpartitioning") == 2
    assert "ReadSchema: struct<arrived_at:timestamp,payload:string>" in plan
    before_first_shuffle = plan.split("Exchange hashpartitioning")[-1]
    assert "partial_count" in before_first_shuffle
    assert "EndsWith" not in before_first_shuffle


def test_scoring_shuffles_only_top_k_candidates(small_index, small_theme_vectors):
    plan = get_physical_plan(
        playlists(small_theme_vectors, GROUP_KEYS, small_index.tracks)
    )
    _, before_shuffle = plan.split("Exchange")
    assert before_shuffle.index("WindowGroupLimit") < before_shuffle.index("MapInArrow")
    assert "title" not in plan


def test_ranking_with_ties_shuffles_only_top_k_candidates(
    small_index, small_theme_vectors
):
    inputs = small_theme_vectors, GROUP_KEYS, small_index.tracks
    pre_checkpoint_plan = get_physical_plan(
        select_top_k_candidates(*inputs, ["track_id"])
    )
    plan = get_physical_plan(find_top_tracks(*inputs)) + pre_checkpoint_plan
    _, before_shuffle = plan.split("Exchange")
    assert before_shuffle.index("WindowGroupLimit") < before_shuffle.index("MapInArrow")
    assert "title" not in plan


def test_large_tie_groups_are_ranked_without_shuffle(spark):
    df = spark.range(3_000, numPartitions=6).withColumn("key", F.lit("only"))
    with session_settings(spark, {"spark.lyrictide.broadcastRows": "100"}):
        ranked = top_k_with_ties_skew_safe(
            df, ["key"], F.greatest(F.col("id"), F.lit(2_997)), 3
        )
    assert collect_sorted_tuples(ranked.groupBy("rank").count()) == [
        (1, 1),
        (2, 1),
        (3, 2_998),
    ]
    assert "hashpartitioning" not in get_physical_plan(ranked)


def test_track_lines_use_filter_pushdown_and_are_parsed_once(
    spark, small_dir, small_index
):
    tracks = get_latest_tracks(
        read_table(spark, small_dir, "catalog_lines"), small_index.vocabulary
    )
    plan = get_physical_plan(tracks)
    assert "StringStartsWith(line_text,T)" in plan
    assert plan.count("RLIKE") == 1
    assert "partial_max_by" in plan


def test_row_index_window_is_partitioned_by_range(spark, small_dir):
    plan = get_physical_plan(
        with_row_index(
            read_table(spark, small_dir, "feed_records").select("seq"), "seq"
        )
    )
    assert "row_number() windowspecdefinition(range" in plan


def test_archive_texts_are_parsed_once_and_never_sorted(spark, small_dir, small_index):
    archive = read_table(spark, small_dir, "feed_records")
    plan = get_physical_plan(block_report(archive, small_index.vocabulary))
    assert plan.count("from_json(") == 1
    assert "partial_count" in plan.split("from_json(")[0].split("Exchange")[-1]
    assert "Window" not in plan


def test_vocabulary_over_row_limit_is_not_broadcast(spark, small_dir, small_index):
    limits = {
        "spark.lyrictide.broadcastRows": "100",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, limits):
        counts = count_theme_terms(
            read_table(spark, small_dir, "feed_records"), small_index.vocabulary
        )
        assert "Broadcast" not in get_physical_plan(counts)
