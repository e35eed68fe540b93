"""Byte-pair encoding (BPE) tokenization with a ranked subword vocabulary."""

import heapq
import re
from collections.abc import Mapping

# Pre-tokenization: each chunk extends to the next space, and merges never cross chunk boundaries.
CHUNK_PATTERN = re.compile(" [^ ]*|[^ ]+")


def bpe_merge(chunk: str, ranks: Mapping[str, int]) -> list[str]:
    """Split a chunk into code points, then repeatedly merge the adjacent pair that forms the lowest-ranked token.

    Ties go to the leftmost pair. A heap of candidate merges avoids quadratic runtime on text
    without spaces.
    """
    end_by_start = {start: start + 1 for start in range(len(chunk))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    merge_heap = []

    def push_candidate(boundary):
        if boundary in start_by_end and boundary in end_by_start:
            start = start_by_end[boundary]
            end = end_by_start[boundary]
            if (rank := ranks.get(chunk[start:end])) is not None:
                heapq.heappush(merge_heap, (rank, start, boundary, end))

    for boundary in range(1, len(chunk)):
        push_candidate(boundary)
    while merge_heap:
        _, start, boundary, end = heapq.heappop(merge_heap)
        if end_by_start.get(start) == boundary and end_by_start.get(boundary) == end:
            del end_by_start[boundary], start_by_end[boundary]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [chunk[start:end] for start, end in end_by_start.items()]
