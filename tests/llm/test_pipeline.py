import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lyrictide.llm.licenses import scan_licenses
from lyrictide.llm.repeats import remove_repeats
from lyrictide.llm.spot_signatures import fingerprint_documents
from lyrictide.llm.token_counts import count_tokens
from tests.llm.corpus import (
    VOCABULARY,
    documents,
    collect_in_input_order,
    make_edge_case_rows,
    generate_text,
)

WORDS = [first + second for first in VOCABULARY for second in VOCABULARY]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    bodies = [generate_text(seed, 120, WORDS) for seed in range(40)]
    rows = [(n, f"{body}\nSign up now", "en", "site") for n, body in enumerate(bodies)]
    body_words = bodies[2].split(" ")
    rows += [
        (100, "too short", "en", "site"),
        (101, bodies[0], "de", "mirror"),
        (102, f"{bodies[1]}\n{generate_text('own', 60, WORDS)}", "de", "mirror"),
        (
            103,
            f"{' '.join(body_words[:60])}\n{' '.join(body_words[60:])}",
            "de",
            "mirror",
        ),
        *make_edge_case_rows(),
    ]
    docs = documents(spark, rows).withColumns(
        {"n_chars": F.length("text"), "kept": F.lit("mine")}
    )
    input_columns, outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        outputs[name] = collect_in_input_order(docs)
    ids = {name: [row["doc_id"] for row in output] for name, output in outputs.items()}

    edge_case_ids = [9005, 9006, 9006, 9007, 9007, None, -5]
    assert ids["quality_rules"] == [*range(40), 101, 102, 103, *edge_case_ids]
    assert [row["text"] for row in outputs["quality_rules"][:40]] == bodies
    assert ids["line_dedup"] == [*range(40), 102, 103, *edge_case_ids]
    assert outputs["line_dedup"][40]["text"] == generate_text("own", 60, WORDS)
    assert ids["near_dedup"] == [*range(40), 102, 9005, *edge_case_ids[2:]]
    assert set() < set(ids["mixing"]) < set(ids["near_dedup"])
    assert all(row["n_chars"] == len(row["text"]) for row in outputs["mixing"])
    assert ids["byte_bpe"] == ids["mixing"]
    assert all(
        row["round_trips"] and row["kept"] == "mine" for row in outputs["byte_bpe"]
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in result_df.columns and collect_in_input_order(result_df) == []


@pytest.mark.parametrize(
    "operator, column",
    [
        (remove_repeats, "kept_bytes"),
        (scan_licenses, "matches"),
        (lambda docs: count_tokens(docs, ["a"]), "n_tokens"),
        (fingerprint_documents, "fingerprint"),
    ],
)
def test_standalone_operators_handle_empty_input(spark, operator, column):
    result_df = operator(documents(spark, []))
    assert column in result_df.columns and collect_in_input_order(result_df) == []
