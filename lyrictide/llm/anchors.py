"""Content-defined anchors for partitioning the suffixes of a corpus across tasks.

In every window of ``min_length`` bytes, one substring of just over half that length is selected by
content alone (a minimizer). Identical windows get the same anchor at the same relative offset, and
adjacent windows usually share an anchor, so a text has about four anchors per window length.
"""

from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from lyrictide.llm.words import GOLDEN_GAMMA

LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class AnchorSelector:
    """Selects and hashes the anchors for windows of ``min_length`` bytes."""

    min_length: int

    @property
    def size(self) -> int:
        """The anchor length in bytes."""
        return self.min_length // 2 + 1

    @property
    def reach(self) -> int:
        """The number of candidate anchor positions in a window."""
        return self.min_length - self.size + 1

    def elect(self, text: bytes) -> tuple[list[int], list[int]]:
        """Return the anchor offsets and the index of each anchor's first window.

        The second list ends with the total number of windows, as an exclusive upper bound.
        """
        if len(text) < self.min_length:
            return [], [0]
        n_positions = len(text) - self.size + 1
        prefixes = np.ndarray(n_positions, "<u8", text + bytes(8), strides=(1,))
        minimizers = (prefixes << np.uint64(8 * max(8 - self.size, 0))) * GOLDEN_GAMMA
        minimizers &= ~LOW_32_BITS_MASK
        minimizers |= np.arange(n_positions, dtype=np.uint64)
        width = 1
        while width < self.reach:
            step = min(width, self.reach - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        first_windows = [
            0,
            *(np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1).tolist(),
        ]
        return (minimizers[first_windows] & LOW_32_BITS_MASK).tolist(), [
            *first_windows,
            len(minimizers),
        ]

    def hashes(self, text: bytes, positions: list[int]) -> list[int]:
        """Hash the anchors that start at ``positions``."""
        size = self.size
        return [xxh3_64_intdigest(text[pos : pos + size]) >> 1 for pos in positions]

    def context_hashes(self, text: bytes, positions: list[int]) -> list[int]:
        """Hash each anchor's left context, from one byte before its earliest possible window."""
        reach = self.reach
        return [
            xxh3_64_intdigest(text[pos - reach if pos > reach else 0 : pos]) >> 1
            for pos in positions
        ]
