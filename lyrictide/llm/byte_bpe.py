"""Byte-level BPE encoding over overlapping chunks, and decoding back to bytes.

A long text is split into overlapping chunks, which Spark pre-tokenises independently and in
parallel. The split pattern has no lookbehind, so a chunk's boundaries are correct from the first
one it shares with the preceding text. The chunks are stitched at that boundary, and each pre-token
is then encoded separately.
"""

import base64
import re
import sys
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lyrictide.llm.batches import (
    WordCache,
    list_array,
    map_records,
    apply_batch_kernel,
    apply_row_function,
)
from lyrictide.llm.documents import (
    DOC_KEY,
    add_doc_key,
    restore_doc_columns,
    text_or_empty,
)

# The pre-tokenisation pattern used by the GPT-2 family of vocabularies.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# No match of the pattern depends on more than this many characters after its end.
LOOKAHEAD = 2
CHUNK_SCHEMA = "doc_no bigint, doc_hash bigint, start int, chunk string"


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }


def encode(
    docs: DataFrame,
    ranks: dict[bytes, int],
    chunk_chars: int = 32_000,
    overlap: int = 256,
) -> DataFrame:
    """Encode each text into a ``token_ids`` column, without special tokens.

    The ids don't depend on ``chunk_chars`` or ``overlap``. Short texts need no stitching and are
    encoded without a shuffle. Null and empty texts produce an empty list. Every input row produces
    one output row, including duplicates and rows with null ids. An existing ``token_ids`` column is
    replaced, and an empty input produces an empty result.
    """
    if chunk_chars < 1 or overlap < 0:
        raise ValueError(
            "Chunks need at least one character, and can't overlap by less than 0."
        )
    spark = docs.sparkSession
    pretokenizer = PreTokenizer(unicode_stand_ins())
    encoding_bc = spark.sparkContext.broadcast(_build_encoding(r"(?s).+", ranks))
    id_cache = WordCache(
        lambda piece: array("i", encoding_bc.value.encode_ordinary(piece)).tobytes()
    )

    def encode_pieces(texts: Iterable[Iterable[str]]) -> pa.Array:
        packed_ids = [b"".join(map(id_cache.__getitem__, pieces)) for pieces in texts]
        offsets = np.cumsum([0, *map(len, packed_ids)]) // 4
        return list_array(np.frombuffer(b"".join(packed_ids), np.int32), offsets)

    def encode_unchunked(texts: pa.Array) -> pa.Array:
        return encode_pieces(map(pretokenizer.pieces, texts.to_pylist()))

    def encode_chunked(texts: pa.Array, chunks: pa.Array) -> pa.Array:
        return encode_pieces(
            map(pretokenizer.stitch, texts.to_pylist(), chunks.to_pylist())
        )

    def split_into_chunks(records: Iterator[tuple]) -> Iterator[tuple]:
        for *key, text in records:
            for start in range(0, len(text), chunk_chars):
                yield *key, start, text[start : start + chunk_chars + overlap]

    keyed_docs = add_doc_key(docs)
    is_long = F.octet_length(text_or_empty()) > chunk_chars
    chunks = (
        map_records(
            keyed_docs.filter(is_long).select(*DOC_KEY, "text"),
            split_into_chunks,
            CHUNK_SCHEMA,
        )
        .dropDuplicates(
            [*DOC_KEY, "start"]
        )  # The shuffle also spreads a text's chunks across tasks.
        .withColumn(
            "lengths",
            apply_row_function(pretokenizer.packed_lengths, "binary", F.col("chunk")),
        )
        .groupBy(*DOC_KEY)
        .agg(F.collect_list(F.struct("start", "lengths")).alias("chunks"))
    )
    unchunked_ids = apply_batch_kernel(encode_unchunked, "array<int>", text_or_empty())
    chunked_ids = apply_batch_kernel(
        encode_chunked, "array<int>", F.col("text"), F.sort_array("chunks")
    )
    return restore_doc_columns(
        keyed_docs.filter(~is_long), docs, token_ids=unchunked_ids
    ).union(
        restore_doc_columns(
            keyed_docs.filter(is_long).join(chunks, DOC_KEY),
            docs,
            token_ids=chunked_ids,
        )
    )


def decode(df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add a ``decoded`` column with the concatenated raw bytes of the ``token_ids``.

    The bytes may not be valid UTF-8. The result is null if the list is null, or contains a null or
    an out-of-vocabulary id. An existing ``decoded`` column is replaced.
    """
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    n_ranks = max(tokens_by_rank) + 1
    vocab = pa.array(
        [tokens_by_rank.get(rank) for rank in range(n_ranks + 1)], pa.binary()
    )
    vocab_bc = df.sparkSession.sparkContext.broadcast(vocab)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.fill_null(-1).to_numpy()
        tokens = vocab_bc.value.take(
            np.where((ids >= 0) & (ids < n_ranks), ids, n_ranks)
        )
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(id_lists.offsets, tokens), b""
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)

    return df.withColumn(
        "decoded", apply_batch_kernel(decode_batch, "binary", F.col("token_ids"))
    )


class PreTokenizer:
    """Splits texts with ``PRETOKENIZER_PATTERN``, applying ``stand_ins`` only while matching."""

    def __init__(self, stand_ins: dict[int, str]):
        self.pattern = regex.compile(PRETOKENIZER_PATTERN)
        self.stand_ins = stand_ins
        min_char = chr(min(self.stand_ins, default=sys.maxunicode))
        self.may_disagree = re.compile(f"[{min_char}-{chr(sys.maxunicode)}]")

    def pieces(self, text: str) -> list[str]:
        """Split ``text`` into pre-tokens that concatenate back to the original."""
        normalised = self._as_tiktoken_sees(text)
        matches = self.pattern.findall(normalised)
        if normalised is text:
            return matches
        return [
            text[start:end]
            for start, end in pairwise(accumulate(map(len, matches), initial=0))
        ]

    def packed_lengths(self, chunk: str) -> bytes:
        """Return the lengths of a chunk's pre-tokens, packed as 32-bit integers."""
        return array("i", map(len, self.pieces(chunk))).tobytes()

    def stitch(self, text: str, chunks: list[dict]) -> Iterator[str]:
        """Yield the pre-tokens of ``text``, given the ``start`` and ``lengths`` of its chunks.

        If adjacent chunks share no boundary, e.g. inside a word longer than their overlap, matching
        resumes from the last confirmed boundary until it realigns with a chunk's boundaries.
        """
        normalised, pos = self._as_tiktoken_sees(text), 0
        for chunk in chunks:
            bounds = list(
                accumulate(array("i", chunk["lengths"]), initial=chunk["start"])
            )
            del bounds[bisect_right(bounds, bounds[-1] - LOOKAHEAD) :]
            while (sync_idx := bisect_left(bounds, pos)) < len(bounds) and bounds[
                sync_idx
            ] != pos:
                start = pos
                pos = self.pattern.match(normalised, pos).end()
                yield text[start:pos]
            for start, pos in pairwise(bounds[sync_idx:]):
                yield text[start:pos]
        yield from self.pieces(text[pos:])

    def _as_tiktoken_sees(self, text: str) -> str:
        if text.isascii() or not self.may_disagree.search(text):
            return text
        return text.translate(self.stand_ins)


def _build_encoding(pattern: str, ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def unicode_stand_ins() -> dict[int, str]:
    """Build a translation table for characters that ``regex`` and tiktoken classify differently.

    Each maps to a substitute from the class that tiktoken assigns it. This is needed because the
    two libraries may use different Unicode versions.
    """
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    characters = code_points.astype("<u4").tobytes().decode("utf-32-le")
    byte_ranks = {bytes([value]): value for value in range(256)}
    stand_ins = {}
    for pattern, substitute in ((r"\p{L}+", "x"), (r"\p{N}+", "0")):
        probe = _build_encoding(pattern, byte_ranks)
        tiktoken_chars = set(probe.decode(probe.encode_ordinary(characters)))
        regex_chars = set("".join(regex.findall(pattern, characters)))
        stand_ins = (
            dict.fromkeys(map(ord, regex_chars - tiktoken_chars), "?") | stand_ins
        )
        stand_ins |= dict.fromkeys(map(ord, tiktoken_chars - regex_chars), substitute)
    return stand_ins
