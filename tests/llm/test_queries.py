"""Tests for the columns that the production queries derive from operator output."""

from hashlib import sha256

import pytest

from lyrictide.llm import queries
from tests.llm.corpus import documents, generate_text
from tests.support import collect_sorted_tuples

PASSAGE = generate_text("passage", 80)
TEXTS = ["Hello world", None, f"<{PASSAGE}>", f"[{PASSAGE}] and [{PASSAGE}"]


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    documents(spark, list(enumerate(TEXTS))).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_bpe_round_trip_hashes_token_ids_and_decoded_bytes(spark, folder):
    hello_row, null_row, *other_rows = collect_sorted_tuples(
        queries.byte_bpe_round_trip(spark, folder)
    )
    assert hello_row == (0, 2, sha256_hex("15496 995"), sha256_hex("Hello world"))
    assert null_row == (1, 0, sha256_hex(""), sha256_hex(""))
    assert [row[3] for row in other_rows] == [sha256_hex(text) for text in TEXTS[2:]]


def test_repeated_spans_counts_removed_bytes_and_hashes_remainder(spark, folder):
    n_bytes = len(PASSAGE.encode())
    assert collect_sorted_tuples(queries.repeated_spans(spark, folder)) == [
        (0, 11, 0, 0, sha256_hex("Hello world")),
        (1, 0, 0, 0, sha256_hex("")),
        (2, n_bytes + 2, n_bytes, 1, sha256_hex("<>")),
        (3, 2 * n_bytes + 8, 2 * n_bytes + 2, 2, sha256_hex("] and ")),
    ]


def test_word_piece_counts_use_published_vocabulary(spark, folder):
    hello_row, null_row, *other_rows = collect_sorted_tuples(
        queries.word_piece_counts(spark, folder)
    )
    assert (hello_row, null_row) == ((0, 2, 2, 0), (1, 0, 0, 0))
    assert all(n_words < n_tokens for _, n_words, n_tokens, _ in other_rows)
