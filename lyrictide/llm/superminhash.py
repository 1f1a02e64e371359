"""Shingle sets and their SuperMinHash signatures (Ertl, "SuperMinHash", 2017).

Each element assigns the ranks 0, 1, 2, ... to the signature slots using its own permutation, and
each slot keeps the minimum of rank plus a random fraction. An element that is the minimum in one
slot is therefore less likely to be the minimum in another, which reduces the estimator's variance.
Once all slots of a set are filled, higher ranks cannot change them, so that set terminates early.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lyrictide.llm.words import GOLDEN_GAMMA, WordSpans, mix64, prefix_sums

MAX_SLOTS = 255
EMPTY_SLOT = np.iinfo(np.uint64).max


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, plus the set offsets.

    A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    words = WordSpans(pc.ascii_lower(texts))
    ngrams = words.grams(shingle_size)[-1]
    n_shingles = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    sets = []
    for start, count in zip(words.bounds.tolist(), n_shingles.tolist()):
        shingles = np.sort(ngrams[start : start + count])
        is_first = np.ones(count, bool)
        np.not_equal(shingles[1:], shingles[:-1], out=is_first[1:])
        sets.append(shingles[is_first])
    return np.concatenate(sets), prefix_sums(
        np.array([len(shingles) for shingles in sets])
    )


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, n_slots: int
) -> np.ndarray:
    """Return one signature of ``n_slots`` values per set; empty sets get all ``EMPTY_SLOT``."""
    sizes = np.diff(offsets)
    signatures = np.full((len(sizes), n_slots), EMPTY_SLOT)
    active_sets = np.flatnonzero(sizes)
    row_offsets = np.repeat(active_sets * n_slots, sizes[active_sets])
    for rank, salt in enumerate(
        np.arange(1, n_slots + 1, dtype=np.uint64) * GOLDEN_GAMMA
    ):
        # One step of each element's Fisher-Yates shuffle selects the slot for this rank.
        hashes = mix64(elements + salt)
        swap_indices = rank + (
            (hashes.view(np.int64) & 0xFFFFFFFF) * (n_slots - rank) >> 32
        )
        slots = swap_indices if rank == 0 else permutations.swap(rank, swap_indices)
        values = np.uint64(rank << 56) | (hashes >> np.uint64(8))
        np.minimum.at(signatures.ravel(), row_offsets + slots, values)

        unfilled = signatures[active_sets].max(axis=1) == EMPTY_SLOT
        if not unfilled.any():
            break
        remaining = (
            slice(None) if unfilled.all() else np.repeat(unfilled, sizes[active_sets])
        )
        active_sets = active_sets[unfilled]
        elements = elements[remaining]
        row_offsets = row_offsets[remaining]
        if rank == 0:
            # Large sets are already complete, so only elements of small sets need this memory.
            permutations = _SlotPermutations(swap_indices[remaining], n_slots)
        else:
            permutations.rows = permutations.rows[remaining]
    return signatures


class _SlotPermutations:
    """Fisher-Yates state tracking each element's unassigned slots after its first swap."""

    def __init__(self, first_swap_indices: np.ndarray, n_slots: int):
        self.n_rows = len(first_swap_indices)
        self.rows = np.arange(self.n_rows)
        self.slots = np.empty((n_slots, self.n_rows), np.uint8)
        self.slots[:] = np.arange(n_slots, dtype=np.uint8)[:, None]
        self.swap(0, first_swap_indices)

    def swap(self, rank: int, swap_indices: np.ndarray) -> np.ndarray:
        flat_slots = self.slots.ravel()
        flat_indices = swap_indices * self.n_rows + self.rows
        selected_slots = flat_slots[flat_indices]
        flat_slots[flat_indices] = self.slots[rank][self.rows]
        return selected_slots


def band_hashes(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into ``n_bands`` equal LSH bands and hash them, salted by position."""
    slot_salts = np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    bands = mix64(signatures + slot_salts).reshape(len(signatures), n_bands, -1)
    return bands.sum(axis=2).view(np.int64)
