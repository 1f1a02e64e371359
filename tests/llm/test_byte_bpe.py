import sys

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lyrictide.llm import byte_bpe
from lyrictide.llm.queries import load_byte_ranks
from tests.llm.corpus import documents, collect_in_input_order, make_edge_case_rows
from tests.support import create_df, collect_dicts

EDGE_CASE_TEXTS = [
    "I'll've  said 'tis   \n\n they're''re 1234 <|endoftext|>" * 9,
    "a" * 500 + " " * 300 + "'" * 200 + "s",
    "".join(map(chr, range(0x540, 0x590))) * 3,
]


@pytest.fixture(scope="module")
def ranks():
    return load_byte_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "library",
        pat_str=byte_bpe.PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def splitter():
    return byte_bpe.PreTokenizer(byte_bpe.unicode_stand_ins())


@pytest.mark.parametrize("chunking", [{}, {"chunk_chars": 37, "overlap": 9}])
def test_encoding_matches_tiktoken_and_round_trips(spark, ranks, library, chunking):
    rows = list(enumerate(EDGE_CASE_TEXTS)) + make_edge_case_rows()
    encoded_df = byte_bpe.encode(documents(spark, rows), ranks, **chunking)
    for (_, text), result in zip(
        rows, collect_in_input_order(byte_bpe.decode(encoded_df, ranks)), strict=True
    ):
        assert result["token_ids"] == library.encode_ordinary(text or "")
        assert result["decoded"] == (text or "").encode()


@settings(max_examples=1000, deadline=None)
@given(st.text("  \n''lrvest1é!", max_size=40), st.integers(1, 9), st.integers(0, 9))
def test_chunked_pretokenization_matches_single_pass(splitter, text, stride, overlap):
    chunks = [
        {
            "start": start,
            "lengths": splitter.packed_lengths(text[start : start + stride + overlap]),
        }
        for start in range(0, len(text), stride)
    ]
    assert list(splitter.stitch(text, chunks)) == splitter.pieces(text)


def test_character_classes_match_tiktoken_across_unicode_planes(splitter, library):
    code_points = [
        cp for cp in range(0, sys.maxunicode, 53) if not 0xD800 <= cp < 0xE000
    ]
    text = "".join(f"{chr(cp)}'s " for cp in code_points)
    ids = [
        token
        for piece in splitter.pieces(text)
        for token in library.encode_ordinary(piece)
    ]
    assert ids == library.encode_ordinary(text)


def test_decode_returns_raw_bytes_or_null_for_unknown_ids(spark, ranks):
    id_lists = [[ranks[b"\xff"], ranks[b"a"]], [], None, [1, None], [-1], [len(ranks)]]
    df = create_df(spark, list(enumerate(id_lists)), "row_no int, token_ids array<int>")
    decoded = [
        row["decoded"]
        for row in collect_dicts(byte_bpe.decode(df, ranks).orderBy("row_no"))
    ]
    assert decoded == [b"\xffa", b"", None, None, None, None]
