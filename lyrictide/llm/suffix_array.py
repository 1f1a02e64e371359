"""Find maximal repeats around one anchor with a stack-based scan of enhanced suffix arrays.

The longest common prefix (LCP) intervals of a suffix array nest like the nodes of a suffix tree.
Each represents a right-maximal repeat and contains all its occurrences. The repeat is maximal if
the bytes preceding those occurrences also differ (Abouelhoda et al., "Replacing suffix trees with
enhanced suffix arrays", 2004).

A task has only the suffixes that pass through its anchor. Those that start at the anchor are sorted
once. Those that start further left keep that order as long as they match up to the anchor, so their
arrays are derived from it, and only at the positions where their left contexts diverge.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np


class Suffix(NamedTuple):
    """A suffix of text ``text_no`` that starts with the anchor at offset ``at``.

    ``left`` holds the preceding bytes in reverse order. The anchor is responsible for repeats that
    start at offsets ``first`` through ``last``.
    """

    text_no: int
    at: int
    left: bytes
    first: int
    last: int


def common_prefix_length(a: bytes, a_start: int, b: bytes, b_start: int) -> int:
    """Return the length of the common prefix of two suffixes, in time linear in that length."""
    length, step = 0, 256
    while True:
        a_chunk = a[a_start + length : a_start + length + step]
        b_chunk = b[b_start + length : b_start + length + step]
        if a_chunk != b_chunk or len(a_chunk) < step:
            size = min(len(a_chunk), len(b_chunk))
            diff_bits = int.from_bytes(a_chunk[:size]) ^ int.from_bytes(b_chunk[:size])
            return length + size - (diff_bits.bit_length() + 7) // 8
        length, step = length + step, 2 * step


def build_enhanced_suffix_array(
    texts: list[bytes], anchor: bytes
) -> tuple[list[tuple[int, int]], list[int]]:
    """Return the suffix array and LCP array of the suffixes that start with ``anchor``.

    Suffixes are (text index, offset) pairs, and each LCP value is relative to the previous suffix.
    Texts are split into phrases from one anchor to the end of the next, so periodic texts cost no
    more than other texts.
    """
    positions, phrases, successors = [], [], []
    for text_no, text in enumerate(texts):
        pos = text.find(anchor)
        while pos >= 0:
            next_pos = text.find(anchor, pos + 1)
            positions.append((text_no, pos))
            phrases.append(
                text[pos : next_pos + len(anchor)] if next_pos >= 0 else text[pos:]
            )
            successors.append(len(positions) if next_pos >= 0 else -1)
            pos = next_pos
    order = _sort_suffixes(phrases, successors)
    ranks = sorted(range(len(order)), key=order.__getitem__)

    # Kasai's algorithm: the rest of this suffix's LCP is a lower bound for the text's next suffix.
    lcp, match_length = [0] * len(order), 0
    for (text_no, pos), rank, successor in zip(positions, ranks, successors):
        if rank:
            prev_text_no, prev_pos = positions[order[rank - 1]]
            match_length += common_prefix_length(
                texts[text_no],
                pos + match_length,
                texts[prev_text_no],
                prev_pos + match_length,
            )
            lcp[rank] = match_length
        match_length = (
            lcp[rank] - (positions[successor][1] - pos) if successor >= 0 else 0
        )
        if match_length < len(anchor):
            match_length = 0
    return [positions[suffix_idx] for suffix_idx in order], lcp


def _sort_suffixes(phrases: list[bytes], successors: list[int]) -> list[int]:
    """Return the stable sort order of the phrase sequences, computed by prefix doubling."""
    if max(successors) < 0:
        return sorted(range(len(phrases)), key=phrases.__getitem__)
    phrase_ranks = {phrase: rank for rank, phrase in enumerate(sorted(set(phrases)), 1)}
    ranks = np.array([*map(phrase_ranks.get, phrases), 0])
    jump_pointers = np.array([*successors, -1])
    while jump_pointers.max() >= 0:
        ranks = np.unique(
            ranks * len(ranks) + ranks[jump_pointers], return_inverse=True
        )[1]
        jump_pointers = jump_pointers[jump_pointers]
    return np.argsort(ranks[:-1], kind="stable").tolist()


def subset_lcp_array(lcp: list[int], ranks: list[int]) -> list[int]:
    """Return the LCP array for the subset of suffixes at the given ranks."""
    if len(ranks) == len(lcp):
        return lcp
    rank_pairs = pairwise(ranks)
    return [0] + [
        lcp[b] if a + 1 == b else min(lcp[a + 1 : b + 1]) for a, b in rank_pairs
    ]


def iter_lcp_intervals(
    lcp: list[int], min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the length, first rank and last rank of each LCP interval, children before parents."""
    stack = []
    for rank, next_lcp in enumerate([*lcp[1:], 0]):
        first = rank
        while stack and stack[-1][0] > next_lcp:
            length, first = stack.pop()
            yield length, first, rank
        if next_lcp >= min_length and (not stack or stack[-1][0] < next_lcp):
            stack.append((next_lcp, first))


def find_maximal_repeats(
    suffixes: list[Suffix], lcp: list[int], min_length: int, longest_only: bool
) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Yield the length and occurrences of each maximal repeat the anchor is responsible for.

    With ``longest_only``, a position is reported only for the longest repeat that starts there,
    which keeps the output size linear.
    """
    stack = [(suffixes, lcp)]
    while stack:
        suffixes, lcp = stack.pop()
        left_contexts = [suffix.left for suffix in suffixes]
        left_length = common_prefix_length(min(left_contexts), 0, max(left_contexts), 0)
        preceding_bytes = [
            context[left_length : left_length + 1] for context in left_contexts
        ]

        owned_ranks = [
            rank
            for rank, s in enumerate(suffixes)
            if s.first <= s.at - left_length <= s.last
        ]
        if len(owned_ranks) > 1:
            intervals = iter_lcp_intervals(
                subset_lcp_array(lcp, owned_ranks), min_length - left_length
            )
            starts = [
                (suffixes[rank].text_no, suffixes[rank].at - left_length)
                for rank in owned_ranks
            ]
            for length, ranks in _left_diverse_intervals(
                intervals, [preceding_bytes[r] for r in owned_ranks], longest_only
            ):
                yield length + left_length, [starts[rank] for rank in ranks]

        extensions = defaultdict(list)
        for rank, suffix in enumerate(suffixes):
            if suffix.at - left_length > suffix.first:
                extensions[preceding_bytes[rank]].append(rank)
        for ranks in extensions.values():
            if len(ranks) > 1:
                stack.append(
                    ([suffixes[rank] for rank in ranks], subset_lcp_array(lcp, ranks))
                )


def _left_diverse_intervals(
    intervals: Iterator[tuple[int, int, int]],
    preceding_bytes: list[bytes],
    longest_only: bool,
) -> Iterator[tuple[int, Sequence[int]]]:
    """Yield the length and ranks of each interval whose ``preceding_bytes`` are not all equal."""
    # The start of a text is treated as distinct from everything, including another text's start.
    change_counts = list(
        accumulate([a != b or not b for a, b in pairwise(preceding_bytes)], initial=0)
    )
    pending_ranks, n_seen = [], 0
    for length, first, last in intervals:
        if change_counts[first] == change_counts[last]:
            continue
        if longest_only:
            pending_ranks += range(n_seen, last + 1)
            split_idx = bisect_left(pending_ranks, first)
            n_seen = last + 1
            yield length, pending_ranks[split_idx:]
            del pending_ranks[split_idx:]
        else:
            yield length, range(first, last + 1)
