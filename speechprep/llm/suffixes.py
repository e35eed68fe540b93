"""Kernels for finding duplicate windows: minimizer-based segmentation and a depth-limited radix sort of suffixes."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from speechprep.llm.arrays import reduce_windows, mix, run_start_mask, window_hashes

POSITION_BITS = 24


class Segments(NamedTuple):
    """Runs of windows that share an anchor. Each holds the windows of text `owner` that start in [`start`, `end`).

    `anchor` is the anchor's hash, and `lead` is its offset from the start of the run's first window.
    """

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    lead: np.ndarray


def cut_at_anchors(texts: Sequence[bytes], window: int, anchor_bytes: int) -> Segments:
    """Split texts into segments. Each text must have at least `window` bytes, and the total must be under 2^24.

    A window's anchor is its minimizer: the leftmost substring of length `anchor_bytes` with the smallest hash. It
    depends only on the window's bytes, so identical windows have the same anchor at the same offset.
    """
    sizes = np.array([len(text) for text in texts])
    offsets = np.cumsum(sizes) - sizes
    limits = offsets + sizes - window + 1
    hashes = window_hashes(
        mix(np.arange(256))[np.frombuffer(b"".join(texts), np.uint8)], anchor_bytes
    )
    keys = hashes >> POSITION_BITS << POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    minimizers = reduce_windows(
        keys, window - anchor_bytes + 1, lambda left, right, _: np.minimum(left, right)
    )

    is_boundary = np.append(run_start_mask(minimizers), True)
    is_boundary[offsets] = is_boundary[limits] = True
    boundaries = np.flatnonzero(is_boundary)
    text_idx = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    in_bounds = boundaries[:-1] < limits[text_idx]
    text_idx = text_idx[in_bounds]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds]
    anchors = (minimizers[starts] & (2**POSITION_BITS - 1)).astype(np.intp)
    return Segments(
        text_idx,
        starts - offsets[text_idx],
        ends - offsets[text_idx],
        hashes[anchors].view(np.int64),
        anchors - starts,
    )


def find_duplicate_prefixes(
    content: bytes, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return the `suffixes` (positions in `content`) that share a `depth`-byte prefix with another, sorted by prefix.

    Each pass sorts the remaining tied groups by their next radix digit and splits them where it differs. Singleton
    groups are dropped, so later passes only process duplicated text.
    """
    eight_bytes = np.ndarray(len(content), ">u8", content + bytes(8), strides=1).astype(
        np.uint64
    )
    group_ids = np.zeros(len(suffixes), np.uint64)
    offset = 0
    while offset < depth and len(suffixes):
        # A digit is as many bytes as fit in the sort key alongside the group id.
        width = min((63 - int(group_ids[-1]).bit_length()) // 8, depth - offset)
        keys = group_ids << 8 * width | eight_bytes[offset:][suffixes] >> 64 - 8 * width
        # Keys are nearly sorted after the first pass, which the stable sort exploits.
        order = np.argsort(keys, stable=offset > 0)
        is_run_start = run_start_mask(keys[order])
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        suffixes = suffixes[order[is_tied]]
        group_ids = np.cumsum(is_run_start[is_tied], dtype=np.uint64)
        offset += width
    return suffixes
