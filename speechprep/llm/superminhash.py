"""Word shingle sets and their SuperMinHash signatures (Ertl, 2017).

Each element generates its own random permutation of the slots and gives its j-th slot the candidate value j plus a
random fraction; each slot stores the minimum. As with MinHash, the probability that two sets match in a slot equals
their Jaccard similarity, but one element is unlikely to supply the minimum of several slots, which lowers the variance.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from speechprep.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    mix,
    window_hashes,
    word_hashes,
)

FRACTION_BITS = 40
EMPTY_SLOT = 2**64 - 1
SLOT_TYPE = np.dtype("<u2")


def shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `n_words`-word shingles, after ASCII lowercasing.

    A text with fewer words produces a single shingle, and a text with no words produces none.
    """
    hashes, offsets = word_hashes(pc.ascii_lower(texts))
    shingle_hashes = window_hashes(hashes, n_words)
    return [
        (
            distinct(shingle_hashes[start : end - n_words + 1])
            if end - start >= n_words
            else window_hashes(hashes[start:end], int(end - start))
        )
        for start, end in pairwise(offsets)
    ]


def signatures(sets: Sequence[np.ndarray], n_slots: int) -> np.ndarray:
    """Compute one signature row per set, keeping the lowest 16 bits of each slot's value.

    Each step is vectorized across all elements. A set terminates early once all its slots are filled, since later
    candidate values are always higher. A large set therefore needs one step per element, regardless of `n_slots`.
    """
    values = np.full((len(sets), n_slots), EMPTY_SLOT, np.uint64)
    elements = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    permutations = row_offsets = None
    for step in range(n_slots):
        random = mix(elements + step * GOLDEN_GAMMA % 2**64)
        swap_indices = step + (
            (random >> FRACTION_BITS) * (n_slots - step) >> 64 - FRACTION_BITS
        ).astype(np.intp)
        slots = permutations[row_offsets + swap_indices] if step else swap_indices
        candidates = random & (2**FRACTION_BITS - 1) | step << FRACTION_BITS
        np.minimum.at(values.reshape(-1), set_indices * n_slots + slots, candidates)

        is_active = (values.max(axis=1) == EMPTY_SLOT)[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
        swap_indices = swap_indices[is_active]
        if not len(elements):
            break
        if step:
            row_offsets = row_offsets[is_active]
        else:
            permutations = np.tile(
                np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), len(elements)
            )
            row_offsets = np.arange(len(elements)) * n_slots
        # Skip the other half of the Fisher-Yates swap, since it is never read again.
        permutations[row_offsets + swap_indices] = permutations[row_offsets + step]
    return values.astype(SLOT_TYPE)
