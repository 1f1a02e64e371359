"""Small synthetic corpora for tests."""

import random

from pyspark.sql import functions as F

from tests.support import create_df

SCHEMA = "row_no bigint, doc_id bigint, text string, lang string, source string"
VOCABULARY = [
    start + end for start in "bcdfghklmnprstvwz" for end in ("a", "eo", "ium", "ör")
]

# Names that collide with the operators' intermediate columns or need careful quoting.
CONFLICTING_COLUMN_NAMES = (
    "doc_no doc_hash rest _0 _1 host removed lost length measures cell values spans covers chunks "
    "head match similarity line pos col count a.b"
).split()


def generate_text(seed, n_words, vocabulary=VOCABULARY):
    return " ".join(random.Random(seed).choices(vocabulary, k=n_words))


def replace_random_words(text, seed, n_edits):
    """Replace ``n_edits`` randomly chosen words with newly generated ones."""
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows():
    """Return (doc_id, text) rows with nulls, blanks, a very long text and duplicate rows and IDs."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\n\x0b\x0c "),
        (9003, "One"),
        (9004, "ÉTÉ été \U0001f600 漢字 a b \x00 İ\r\nlast"),
        (9005, generate_text("long", 30_000, [f"w{i}" for i in range(20_000)])),
        (9006, generate_text("twice", 70)),
        (9006, generate_text("twice", 70)),
        (9007, generate_text("one id", 60)),
        (9007, generate_text("two texts", 60)),
        (None, generate_text("no id", 60)),
        (None, None),
        (-5, generate_text("negative", 55)),
    ]


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text[, lang[, source]]) tuples.

    Adds a row number and the ``CONFLICTING_COLUMN_NAMES`` columns to detect name collisions.
    """
    padded_rows = [
        (row_no, *row, *(None,) * (4 - len(row))) for row_no, row in enumerate(rows)
    ]
    return create_df(spark, padded_rows, SCHEMA).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


def collect_in_input_order(df):
    """Collect rows in input order and assert that the conflicting columns are unchanged."""
    rows = sorted(df.toArrow().to_pylist(), key=lambda row: row["row_no"])
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
    return rows
