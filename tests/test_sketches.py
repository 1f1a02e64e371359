import itertools
import random
from collections import Counter
from statistics import mean

from pyspark.sql import functions as F

from lyrictide.operators import sketches
from lyrictide.plans import reports
from lyrictide.plans.sql import build_statement
from tests.support import create_df, group_rows, collect_dicts, run_sql


def assert_frequent_stems(rows, counts):
    total = counts.total()
    estimates = {row["stem"]: row["estimate"] for row in rows}
    assert {row["n_tokens"] for row in rows} == {total}
    assert all(
        abs(value - counts[stem]) <= 0.001 * total for stem, value in estimates.items()
    )
    assert all(counts[stem] >= 0.001 * total for stem in estimates)
    assert all(
        stem in estimates for stem, count in counts.items() if count >= 0.003 * total
    )


def test_frequent_stem_estimates_are_within_error_bounds(spark, small_dir):
    stop_stems = {
        row["term"]
        for row in collect_dicts(run_sql(build_statement("stop_stems"), small_dir))
    } | {""}
    tokens_by_seq = group_rows(run_sql(build_statement("token_uses"), small_dir), "seq")
    messages_by_theme = group_rows(
        run_sql(build_statement("route_themes"), small_dir), "theme"
    )
    actual = group_rows(reports.approx_top_words(spark, small_dir), "theme")
    assert actual.keys() == messages_by_theme.keys()
    for theme, messages in messages_by_theme.items():
        stems = (
            token["stem"]
            for row in messages
            for token in tokens_by_seq.get((row["seq"],), [])
        )
        assert_frequent_stems(
            actual[theme], Counter(stem for stem in stems if stem not in stop_stems)
        )


def test_frequent_stems_when_cardinality_exceeds_sketch_capacity(spark):
    words = [
        "".join(letters) for letters in itertools.product("bcfhjkpqvwxz", repeat=5)
    ][:80_000]
    words += [
        word
        for rank, word in enumerate(words[:300], start=1)
        for _ in range(6_000 // rank)
    ]
    random.Random(8).shuffle(words)
    texts = [
        (" ".join(words[n : n + 50]) + " the ''s",) for n in range(0, len(words), 50)
    ]
    actual = sketches.estimate_frequent_stems(
        create_df(spark, texts, "text string").repartition(4),
        create_df(spark, [("the",)], "term string"),
    )
    assert_frequent_stems(collect_dicts(actual), Counter(words))


def test_theme_reach_estimates_are_within_error_bounds(spark, small_dir):
    sql = f"SELECT * FROM ({build_statement('route_themes')}) JOIN feed_records USING (seq)"
    messages_by_group = group_rows(run_sql(sql, small_dir), "theme", "batch_id")
    actual = group_rows(
        reports.approx_theme_reach(spark, small_dir), "theme", "batch_id"
    )
    assert actual.keys() == messages_by_group.keys()
    seen_authors, count_pairs = {}, []
    for (theme, batch_id), messages in sorted(messages_by_group.items()):
        (row,), authors = actual[theme, batch_id], {m["user_id"] for m in messages} - {
            None
        }
        seen_authors[theme] = seen_authors.get(theme, set()) | authors
        assert row["n_messages"] == len(messages)
        count_pairs += [
            (row["authors"], len(authors)),
            (row["authors_so_far"], len(seen_authors[theme])),
        ]
    assert all(
        abs(estimate - exact) <= max(0.1 * exact, 3) for estimate, exact in count_pairs
    )
    assert (
        mean(
            abs(estimate - exact) <= max(0.05 * exact, 1)
            for estimate, exact in count_pairs
        )
        >= 0.9
    )


def test_theme_reach_handles_null_authors_and_high_cardinality(spark):
    batch_id = F.col("id") % 3
    messages = spark.range(300_000).select(
        batch_id.alias("batch_id"),
        F.lit("all").alias("theme"),
        F.when(batch_id > 0, F.col("id")).alias("user_id"),
    )
    no_authors, first, second = collect_dicts(
        sketches.estimate_theme_reach(messages).orderBy("batch_id")
    )
    assert (no_authors["authors"], no_authors["authors_so_far"]) == (0, 0)
    assert abs(first["authors"] / 100_000 - 1) < 0.05
    assert abs(second["authors_so_far"] / 200_000 - 1) < 0.05


def test_score_quantiles_are_within_error_bounds(spark, small_dir):
    exact = group_rows(
        run_sql(build_statement("cosine_scores"), small_dir), "batch_id", "theme"
    )
    actual = group_rows(
        reports.approx_score_quantiles(spark, small_dir), "batch_id", "theme"
    )
    assert actual.keys() == exact.keys()
    for group, (row,) in actual.items():
        scores = [round(pair["score"], 9) for pair in exact[group]]
        assert (row["n_tracks"], row["n_positive"]) == (
            len(scores),
            sum(s > 0 for s in scores),
        )
        assert round(row["max_score"], 9) == max(scores)
        for quantile, column in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = round(row[column], 9)
            assert (
                sum(score < value for score in scores)
                <= (quantile + 0.005) * len(scores) + 1
            )
            assert (
                sum(score <= value for score in scores)
                >= (quantile - 0.005) * len(scores) - 1
            )
