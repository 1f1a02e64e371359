"""Compute 64-bit word and n-gram hashes for a batch of texts, without allocating substrings."""

import re

import numpy as np
import pyarrow as pa

from lyrictide.llm.batches import get_string_offsets

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def byte_class(pattern: bytes) -> bytes:
    """Return a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers with the SplitMix64 finaliser."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def prefix_sums(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of ``counts`` with a leading zero."""
    return np.cumulative_sum(counts, include_initial=True)


class WordSpans:
    """Word spans in non-null texts, where a word is a maximal run of ``word_bytes``.

    ``starts`` and ``ends`` are offsets into ``data``, the concatenated UTF-8 bytes of all texts.
    The words of text ``i`` have indices from ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = NOT_SPACE):
        offsets = get_string_offsets(texts)
        self.data = bytes(
            memoryview(texts.buffers()[2] or b"")[offsets[0] : offsets[-1]]
        )
        self.offsets = offsets - offsets[0]

        is_word_byte = self.marks(word_bytes)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(is_word_byte > continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def marks(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in ``data`` that belong to the given byte class."""
        return np.frombuffer(self.data.translate(class_table), bool)

    def count_bytes(self, class_table: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to the given byte class."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.marks(class_table)), self.offsets)
        )

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.diff(prefix_sums(values)[self.bounds])

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def words_left(self) -> np.ndarray:
        """Count the words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))

    def hashes(self) -> np.ndarray:
        """Hash each word, eight bytes at a time."""
        lengths = self.ends - self.starts
        n_blocks = (lengths + 7) >> 3
        block_offsets = prefix_sums(n_blocks)
        byte_offsets = (
            np.arange(block_offsets[-1]) - np.repeat(block_offsets[:-1], n_blocks)
        ) << 3
        sliding_windows = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        blocks = sliding_windows[np.repeat(self.starts, n_blocks) + byte_offsets]
        blocks[block_offsets[1:] - 1] <<= ((-lengths & 7) << 3).view(np.uint64)
        hash_sums = prefix_sums(
            mix64(blocks + byte_offsets.view(np.uint64) * GOLDEN_GAMMA)
        )
        return mix64(np.diff(hash_sums[block_offsets]) + lengths.view(np.uint64))

    def grams(self, max_n: int) -> list[np.ndarray]:
        """Hash the 1- to ``max_n``-grams starting at each word, truncated at its text's end."""
        hashes = self.hashes()
        n_remaining = self.words_left()
        ngrams = [hashes]
        for offset in range(1, max_n):
            extended = ngrams[-1] * GOLDEN_GAMMA + np.roll(hashes, -offset)
            ngrams.append(np.where(n_remaining > offset, extended, ngrams[-1]))
        return ngrams
