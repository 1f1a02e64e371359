import re

import pytest
from pyspark.sql import functions as F

from lyrictide.llm.license_templates import NOTICES
from lyrictide.llm.licenses import find_best_alignment, scan_licenses
from lyrictide.llm.queries import license_labels
from tests.llm.brute_force import ascii_lower
from tests.llm.corpus import (
    documents,
    collect_in_input_order,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_dicts

NOTICE_TEXT_BY_LABEL = {template.label: template.text for template in NOTICES}
BASE_LICENSE_LABELS = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def test_detects_exact_and_edited_notices(spark):
    # These edits to the notice are synthetic test data.
    reworded = (
        NOTICE_TEXT_BY_LABEL["mit"]
        .replace("hereby ", "")
        .replace("a copy of", "one or more copies of")
    )
    texts = [
        f"{generate_text(1, 20)}\n{NOTICE_TEXT_BY_LABEL['bsd'].upper()} {generate_text(2, 20)}",
        f"{generate_text(3, 30_000)} {reworded}",
        NOTICE_TEXT_BY_LABEL["lgpl"],
        " ".join(reversed(NOTICE_TEXT_BY_LABEL["isc"].split())),
        NOTICE_TEXT_BY_LABEL["mit"][:120],
        "Under CC BY-NC 4.0. All rights reserved.",
    ]
    rows = list(enumerate(texts)) + make_edge_case_rows()
    results = collect_in_input_order(
        scan_licenses(documents(spark, rows).withColumn("matches", F.lit(1)))
    )
    bsd, mit, lgpl, scrambled, truncated, cc_by_nc, *edge_cases = [
        row["matches"] for row in results
    ]

    assert [tuple(match.values()) for match in bsd] == [
        ("bsd", "bsd notice", 20, 21, 1.0)
    ]
    assert [(match["label"], match["first_word"]) for match in mit] == [("mit", 30_000)]
    assert mit[0]["similarity"] == pytest.approx(
        1 - 5 / len(re.findall(r"\w+", NOTICE_TEXT_BY_LABEL["mit"]))
    )
    assert {match["template"] for match in lgpl} == {
        "lgpl notice",
        "lgpl name",
        "gpl name",
    }
    assert [match["label"] for match in cc_by_nc] == ["cc-by-nc", "all-rights-reserved"]
    assert scrambled == truncated == [] and edge_cases == [[]] * len(
        make_edge_case_rows()
    )


def test_reports_every_license_name_occurrence(spark, tmp_path):
    vocabulary = [
        "MIT",
        "mit",
        "license",
        "License.",
        "_apache",
        "general",
        "PUBLIC-",
        "é",
        "MİT",
        "7",
    ]
    texts = [generate_text(seed, 60, vocabulary) for seed in range(60)] + [
        "mit license " * 3,
        "mit",
        "",
        None,
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    results = collect_dicts(license_labels(spark, str(tmp_path)).orderBy("doc_id"))
    for text, result in zip(texts, results, strict=True):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        label_by_pos = {
            pos: label
            for pos in range(len(words))
            for phrase, label in BASE_LICENSE_LABELS.items()
            if words[pos : pos + len(phrase.split())] == phrase.split()
        }
        assert (result["n_words"], result["n_base"]) == (len(words), len(label_by_pos))
        assert result["first_word"] == min(label_by_pos, default=None)
        assert result["last_word"] == max(label_by_pos, default=None)
        assert (
            result["base_labels"]
            == result["labels"]
            == ",".join(sorted({*label_by_pos.values()}))
        )
        assert result["score"] == bool(label_by_pos)


@pytest.mark.parametrize(
    "words, expected",
    [
        ("x a b c d y", (0, 1, 5)),
        ("a b x c d", (1, 0, 5)),
        ("x x a c d", (1, 2, 5)),
        ("", (4, 0, 0)),
    ],
)
def test_alignment_counts_word_edits(words, expected):
    assert find_best_alignment(b"a b c d".split(), words.encode().split()) == expected
