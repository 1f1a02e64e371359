from pyspark.sql import functions as F

from lyrictide.llm.quality import QualityThresholds, evaluate_quality
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    collect_in_input_order,
    make_edge_case_rows,
    generate_text,
)


def test_quality_metrics_match_brute_force(spark):
    vocabulary = [
        "a",
        "A",
        "b\n",
        "\n",
        "é#",
        "<|>",
        "\t",
        "c\r\n",
        "averyveryverylongword",
    ]
    texts = [generate_text(seed, 3 * seed, vocabulary) for seed in range(60)]
    numbers = " ".join(map(str, range(30)))
    # Boundary cases: exactly half of the words are repeated, then just over half.
    texts += [
        f"{numbers} {'x ' * 30}",
        f"{numbers} {'x ' * 31}",
        generate_text(1, 49),
        generate_text(1, 50),
    ]
    rows = list(enumerate(texts)) + make_edge_case_rows()
    results = collect_in_input_order(
        evaluate_quality(documents(spark, rows).withColumn("kept", F.lit("stale")))
    )
    for (_, text), result in zip(rows, results, strict=True):
        expected = brute_force.compute_text_metrics(text)
        assert {name: result[name] for name in expected} == expected
        assert result["kept"] == (not result["base_failed"] and not result["depleted"])
    assert [result["base_failed"] for result in results[60:64]] == [
        False,
        True,
        True,
        False,
    ]


def test_line_frequency_counts_distinct_documents_per_host(spark, either_placement):
    footer = generate_text("footer", 40)
    bodies = [generate_text(seed, 60) for seed in range(12)]
    rows = [(n, f"{bodies[n]}\n{footer} page {n}", "en", None) for n in range(4)]
    rows += [
        (4, f"{generate_text(99, 20)}\n {footer.upper()}\tPage  1234 ", "en", None)
    ]
    rows += [(n, f"{bodies[n]}\n{footer} page {n}", "en", "other") for n in range(5, 8)]
    # Duplicate rows and lines repeated within a document do not increase the document frequency.
    rows += [
        (8, f"{footer} page 1\n{generate_text(8, 200)}\n{footer} page 2", "en", "other")
    ] * 2
    results = collect_in_input_order(evaluate_quality(documents(spark, rows)))
    assert [result["text"] for result in results[:4]] == bodies[:4]
    assert [result["n_lines_removed"] for result in results] == [1] * 5 + [0] * 5
    assert [result["kept"] for result in results] == [True] * 4 + [False] + [True] * 5


def test_removes_lines_above_host_share_or_document_count_threshold(spark):
    lines = (
        ["rare"] * 2
        + ["common"] * 3
        + ["everywhere"] * 4
        + ["x" * n for n in range(1, 12)]
    )
    rows = [(i, line, "en", "large") for i, line in enumerate(lines)]
    rows += [(100 + i, line, "en", "small") for i, line in enumerate(lines[:5])]
    thresholds = QualityThresholds(max_documents=3, max_host_share=0.4, min_documents=2)
    results = collect_in_input_order(
        evaluate_quality(documents(spark, rows), limits=thresholds)
    )
    removed = {
        (row[1], row[3]) for row, result in zip(rows, results) if result["depleted"]
    }
    assert removed == {("everywhere", "large"), ("common", "small")}
