"""Find word pairs at edit distance 1 using a trie of character frequency vectors.

A word's vector counts its characters in each of a few groups, and trie level g branches on the count of group g. An
edit decrements at most one count and increments at most one, so the search budget is one deficit and one surplus.
The deficit comes first for one of the two words. Only that order is searched, so each pair is found once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from speechprep.llm.arrays import distinct, mix, ranges, run_start_mask, runs

N_GROUPS = 16
LETTERS_AT_ONCE = 2**20


@dataclass(frozen=True)
class Budget:
    deficit: int = 1
    surplus: int = 1

    def steps(self) -> Iterator[tuple[int, "Budget"]]:
        """Yield each allowed delta between a child's count and the query's count, with the remaining budget."""
        yield 0, self
        if self.deficit:
            yield -1, Budget(0, self.surplus)
        elif self.surplus:
            yield 1, EXHAUSTED_BUDGET


EXHAUSTED_BUDGET = Budget(0, 0)


@dataclass(frozen=True)
class Spellings:
    """Words stored as a flat array of code points. Word i is `letters[starts[i]:][:lengths[i]]`."""

    letters: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: pa.Array | pa.ChunkedArray) -> "Spellings":
        letters = np.frombuffer("".join(np.asarray(words)).encode("utf-32-le"), "<i4")
        lengths = np.asarray(pc.utf8_length(words), np.int64)
        return cls(letters, np.cumsum(lengths) - lengths, lengths)

    def vectors(self) -> np.ndarray:
        bin_ids = (
            np.repeat(np.arange(len(self.starts)) * N_GROUPS, self.lengths)
            + self.letters % N_GROUPS
        )
        return np.bincount(bin_ids, minlength=len(self.starts) * N_GROUPS).reshape(
            -1, N_GROUPS
        )

    def halves(self, n_deletions: int) -> np.ndarray:
        """Hash each word's prefix and suffix, sized as the halves of a word `n_deletions` characters shorter."""
        word_ids, positions = ranges(np.zeros_like(self.starts), self.lengths)
        lengths = np.maximum(self.lengths - n_deletions, 0)
        ends = self.starts + self.lengths
        forward_sums, backward_sums = (
            np.append(np.uint64(0), np.cumsum(mix(offsets << 32 | self.letters)))
            for offsets in (positions, positions - self.lengths[word_ids])
        )
        prefix_hashes = (
            forward_sums[self.starts + lengths // 2] - forward_sums[self.starts]
        )
        return np.stack(
            [
                prefix_hashes,
                backward_sums[ends] - backward_sums[ends - (lengths + 1) // 2],
            ]
        )


class CountTrie:
    """A trie over lexicographically sorted vectors. Each level's nodes are the sorted keys `parent << 32 | count`."""

    def __init__(self, vectors: np.ndarray):
        self.keys = []
        self.first_rows = []
        nodes = np.zeros(len(vectors), np.int64)
        for counts in vectors.T:
            keys = nodes << 32 | counts
            is_new = run_start_mask(keys)
            self.keys.append(np.append(keys[is_new], 2**63 - 1))
            self.first_rows.append(np.append(np.flatnonzero(is_new), len(vectors)))
            nodes = np.cumsum(is_new) - 1

    def search(
        self, vectors: np.ndarray, budget: Budget = Budget(), with_gaps: bool = False
    ) -> np.ndarray:
        """Return a 3 x N array of matches: the query vector's index and the matched leaf's start and end rows.

        The search is depth-first and batches all queries that use their budget the same way. `with_gaps` adds an empty
        range for each branch that is within budget but missing from the trie.
        """
        matches = [np.empty((3, 0), np.int64)]
        stack = [(0, budget, np.arange(len(vectors)), np.zeros(len(vectors), np.int64))]
        while stack:
            level, budget, query_ids, nodes = stack.pop()
            keys = self.keys[level]
            first_rows = self.first_rows[level]
            counts = vectors[query_ids, level]
            for delta, remaining_budget in budget.steps():
                is_valid = counts + delta >= 0
                active_ids = query_ids[is_valid]
                lookup_keys = nodes[is_valid] << 32 | counts[is_valid] + delta
                children = np.searchsorted(keys, lookup_keys)
                exists = keys[children] == lookup_keys
                if with_gaps:
                    matches.append(
                        [active_ids[~exists], *[first_rows[children[~exists]]] * 2]
                    )
                active_ids = active_ids[exists]
                children = children[exists]
                if level == N_GROUPS - 1:
                    matches.append(
                        [active_ids, first_rows[children], first_rows[children + 1]]
                    )
                elif len(active_ids):
                    stack.append((level + 1, remaining_budget, active_ids, children))
        return np.hstack(matches)


def trie_order(vectors: np.ndarray) -> np.ndarray:
    return np.lexsort(vectors.T[::-1])


class WordTrie:
    """An index of distinct words stored in the leaves of a `CountTrie`.

    A leaf may hold many anagrams. A single edit leaves one half of a word unchanged, so words are also indexed by the
    hashes of their halves.
    """

    def __init__(self, words: pa.Array | pa.ChunkedArray):
        self.spellings = Spellings.of(words)
        vectors = self.spellings.vectors()
        order = trie_order(vectors)
        self.trie = CountTrie(vectors[order])
        first_rows = self.trie.first_rows[-1]
        half_hashes = (
            self.spellings.halves(0)[:, order]
            + mix(np.repeat(first_rows[:-1], np.diff(first_rows)))
        ).ravel()
        hash_order = np.argsort(half_hashes)
        self.halves = half_hashes[hash_order]
        self.holders = np.tile(order, 2)[hash_order]

    def near(
        self, words: pa.Array | pa.ChunkedArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of pairs at edit distance 1, as indices into `words` and into the trie's words.

        Each pair matches in exactly one direction.
        """
        queries = Spellings.of(words)
        query_ids, leaves, _ = self.trie.search(queries.vectors())
        half_hashes = np.vstack([queries.halves(0), queries.halves(1)])
        # One half of the shorter word is also a half of the longer one.
        half_hashes = half_hashes[
            [[0], [1], [2]] + np.outer([0, 0, 1], queries.lengths % 2),
            np.arange(len(words)),
        ]
        query_order = np.argsort(query_ids, kind="stable")
        lookup_keys = (
            half_hashes[:, query_ids[query_order]] + mix(leaves[query_order])
        ).T.ravel()
        query_ids = np.repeat(query_ids[query_order], len(half_hashes))
        match_starts = np.searchsorted(self.halves, lookup_keys)
        has_match = self.halves.take(match_starts, mode="clip") == lookup_keys
        query_ids = query_ids[has_match]
        match_starts = match_starts[has_match]
        n_candidates = (
            np.searchsorted(self.halves, lookup_keys[has_match], side="right")
            - match_starts
        )

        n_letters = np.bincount(query_ids, n_candidates, len(words)) * (
            queries.lengths + 1
        )
        for start, end in runs((np.cumsum(n_letters) // LETTERS_AT_ONCE)[query_ids]):
            range_ids, positions = ranges(
                match_starts[start:end], n_candidates[start:end]
            )
            pair_query_ids, candidate_ids = np.divmod(
                distinct(
                    query_ids[start:end][range_ids] << 32 | self.holders[positions]
                ),
                2**32,
            )
            is_one_edit = _is_one_edit_down(
                queries, pair_query_ids, self.spellings, candidate_ids
            )
            yield pair_query_ids[is_one_edit], candidate_ids[is_one_edit]


def _is_one_edit_down(
    words: Spellings, own: np.ndarray, others: Spellings, other: np.ndarray
) -> np.ndarray:
    """Check whether one deletion or substitution turns each query word (`own`) into its candidate (`other`).

    Candidates must be the same length or one character shorter. A substitution within a character group leaves both
    words in the same leaf, so it only counts if the new code point is smaller.
    """
    lengths = others.lengths[other]
    n_deletions = words.lengths[own] - lengths
    pair_ids, positions = ranges(np.zeros_like(lengths), lengths)
    letters = others.letters[others.starts[other][pair_ids] + positions]
    query_offsets = words.starts[own][pair_ids] + positions
    prefix_lengths = lengths.copy()
    differs = words.letters[query_offsets] != letters
    np.minimum.at(prefix_lengths, pair_ids[differs], positions[differs])

    aligned_letters = words.letters[query_offsets + n_deletions[pair_ids]]
    is_substitution = (positions == prefix_lengths[pair_ids]) & (
        n_deletions[pair_ids] == 0
    )
    is_reverse_pair = (letters > aligned_letters) & (
        (letters - aligned_letters) % N_GROUPS == 0
    )
    is_invalid = np.where(
        is_substitution,
        is_reverse_pair,
        (positions >= prefix_lengths[pair_ids]) & (letters != aligned_letters),
    )
    return (np.bincount(pair_ids[is_invalid], minlength=len(own)) == 0) & (
        prefix_lengths < words.lengths[own]
    )
