"""SuperMinHash signatures (Ertl, 2017), vectorized over many sets.

Each element generates its own permutation of the signature slots and gives the j-th slot the candidate value j + r,
with r uniform in [0, 1). Each slot keeps its minimum. As with MinHash, two sets agree on a slot with a probability
equal to their Jaccard similarity. However, one element is unlikely to supply the minimum for several slots, which
reduces the variance by up to half for sets smaller than the signature.
"""

import numpy as np

from surebook.llm.texts import HASH_INCREMENT, mix64

EMPTY_SLOT = np.iinfo(np.uint64).max


def compute_signatures(hash_sets: list[np.ndarray], num_slots: int) -> np.ndarray:
    """Return one signature of ``num_slots`` values per hash set, with j in the upper 32 bits and r in the lower.

    An empty set's signature is filled with ``EMPTY_SLOT``. Iteration j computes the j-th candidate of all elements at
    once. A set stops early once all its slots are filled, because later candidates are larger. Each set therefore
    costs about size + num_slots * ln(num_slots) random draws rather than size * num_slots.
    """
    signatures = np.full((len(hash_sets), num_slots), EMPTY_SLOT)
    sizes = np.array([len(hash_set) for hash_set in hash_sets])
    elements = np.concatenate(hash_sets)
    set_ids = np.repeat(np.arange(len(hash_sets)), sizes)
    is_active = sizes > 0
    swaps = np.empty((0, len(elements)), np.min_scalar_type(num_slots))
    for j in range(num_slots):
        draws = mix64(elements + (j + 1) * HASH_INCREMENT % 2**64)
        swap = (j + ((draws >> 32) * (num_slots - j) >> 32)).astype(swaps.dtype)
        np.minimum.at(
            signatures.reshape(-1),
            set_ids * num_slots + _slots_at(swap, swaps),
            draws & 0xFFFFFFFF | j << 32,
        )
        is_active[is_active] = (signatures[is_active] == EMPTY_SLOT).any(axis=1)
        pending = np.flatnonzero(is_active[set_ids])
        if not len(pending):
            break
        elements = elements[pending]
        set_ids = set_ids[pending]
        swaps = np.vstack([swaps, swap]).take(pending, axis=1)
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and hash each band."""
    keys = np.zeros((len(signatures), num_bands), np.uint64)
    for column in np.hsplit(signatures, signatures.shape[1] // num_bands):
        keys = mix64(keys ^ column)
    return keys


def _slots_at(positions: np.ndarray, swaps: np.ndarray) -> np.ndarray:
    """Look up a position in each element's Fisher-Yates shuffle. Undoing the swaps avoids storing the permutation."""
    slots = positions.copy()
    swapped_indices = np.flatnonzero((swaps == positions).any(axis=0))
    traced_slots = slots[swapped_indices]
    swap_history = swaps.take(swapped_indices, axis=1)
    for step in reversed(range(len(swaps) if len(swapped_indices) else 0)):
        traced_slots[swap_history[step] == traced_slots] = step
    slots[swapped_indices] = traced_slots
    return slots
