"""Word-level edit distance and alignment between a reference text and a hypothesis."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrow_udf,
    decode,
    levenshtein,
    lpad,
    transform,
    unhex,
    when,
)

from speechprep.functions.text import WORD_SEPARATORS

# Start of the Unicode supplementary planes, which provide about a million contiguous code points.
FIRST_SYMBOL = 0x10000

MAX_BLOCK_CELLS = 2**22
PAIR, DELETE, INSERT = 0, 1, 2


def word_edit_distance(reference: Column, hypothesis: Column) -> Column:
    """Compute the Levenshtein distance between two word arrays entirely in the JVM.

    Spark's `levenshtein` operates on characters, so each word is encoded as one character based on its first
    position in the reference. Words absent from the reference can share a character because they never match.
    """

    def encode_as_chars(word_list):
        codes = transform(
            word_list,
            lambda word: F.hex(array_position(reference, word) + FIRST_SYMBOL),
        )
        return decode(
            unhex(array_join(transform(codes, lambda code: lpad(code, 8, "0")), "")),
            "UTF-32",
        )

    return when(reference == hypothesis, 0).otherwise(
        levenshtein(encode_as_chars(reference), encode_as_chars(hypothesis))
    )


def word_errors(reference: Column, hypothesis: Column) -> Column:
    """Return a struct of `ref_words`, `hyp_words`, `edits` and `substitutions` for two texts, treating null as empty.

    Ties between minimum-edit alignments are broken by maximizing matched words, which is equivalent to
    minimizing substitutions.
    """

    @arrow_udf("ref_words int, hyp_words int, edits int, substitutions int")
    def count_errors(references: pa.Array, hypotheses: pa.Array) -> pa.Array:
        ref, hyp, _ = _encode_words(references, hypotheses)
        edits, substitutions = np.zeros((2, len(references)), np.int32)
        for pair_ids in _bucket_pairs_by_length(ref, hyp):
            # A substitution costs one more than an insertion or deletion, so the total cost encodes both counts.
            gap_cost = int(ref.counts[pair_ids].max()) + 1
            for ref_pos, costs, _, _ in _iter_edit_distance_rows(
                ref.padded(pair_ids), hyp.padded(pair_ids), gap_cost, gap_cost + 1
            ):
                batch_indices = np.flatnonzero(ref.counts[pair_ids] == ref_pos)
                finished_ids = pair_ids[batch_indices]
                edits[finished_ids], substitutions[finished_ids] = np.divmod(
                    costs[hyp.counts[finished_ids], batch_indices], gap_cost
                )
        field_names = ["ref_words", "hyp_words", "edits", "substitutions"]
        return pa.StructArray.from_arrays(
            [ref.counts, hyp.counts, edits, substitutions], field_names
        )

    return count_errors(reference, hypothesis)


def substituted_words(reference: Column, hypothesis: Column) -> Column:
    """Return the `ref_word` and `hyp_word` of each substitution in a minimum-edit alignment.

    The backtrace breaks ties by preferring a match or substitution, then a deletion, then an insertion.
    """

    @arrow_udf("array<struct<ref_word: string, hyp_word: string>>")
    def find_substitutions(references: pa.Array, hypotheses: pa.Array) -> pa.Array:
        ref, hyp, vocab = _encode_words(references, hypotheses)
        steps = [
            step
            for pair_ids in _bucket_pairs_by_length(ref, hyp)
            for step in _backtrace_substitutions(ref, hyp, pair_ids)
        ]
        substitutions = np.concatenate([np.zeros((3, 0), np.int64), *steps], axis=1)
        row_indices, ref_codes, hyp_codes = substitutions[
            :, np.argsort(substitutions[0], kind="stable")
        ]
        word_pairs = pa.StructArray.from_arrays(
            [vocab.take(ref_codes), vocab.take(hyp_codes)], ["ref_word", "hyp_word"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(row_indices, np.arange(len(references) + 1)), word_pairs
        )

    return find_substitutions(reference, hypothesis)


class _EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts, concatenated into a flat array."""

    codes: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    def padded(self, text_indices: np.ndarray) -> np.ndarray:
        """Return codes with shape (max_words, n_texts). Padding values are arbitrary and never affect results."""
        return self.codes.take(
            self.starts[text_indices]
            + np.arange(self.counts[text_indices].max())[:, None],
            mode="clip",
        )


def _encode_words(
    references: pa.Array, hypotheses: pa.Array
) -> tuple[_EncodedWords, _EncodedWords, pa.Array]:
    texts = pa.concat_arrays([references, hypotheses]).fill_null("")
    for separator in WORD_SEPARATORS.replace(" ", ""):
        texts = pc.replace_substring(texts, separator, " ")
    tokens = pc.split_pattern(texts, " ")
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.dictionary_encode()
    codes = encoded.indices.to_numpy()[is_word]
    offsets = np.append(0, np.cumsum(is_word))[tokens.offsets.to_numpy()].astype(
        np.int32
    )
    starts = offsets[:-1]
    counts = np.diff(offsets)
    n = len(references)
    return (
        _EncodedWords(codes, starts[:n], counts[:n]),
        _EncodedWords(codes, starts[n:], counts[n:]),
        encoded.dictionary,
    )


def _bucket_pairs_by_length(
    ref: _EncodedWords, hyp: _EncodedWords
) -> Iterator[np.ndarray]:
    """Yield index batches of text pairs whose lengths are within a factor of two, to limit padding overhead."""
    ref_bits = np.frexp(ref.counts)[1]
    hyp_bits = np.frexp(hyp.counts)[1]
    bucket_keys = ref_bits * 64 + hyp_bits
    for bucket_key in np.unique(bucket_keys).tolist():
        pair_ids = np.flatnonzero(bucket_keys == bucket_key)
        batch_size = max(1, MAX_BLOCK_CELLS >> sum(divmod(bucket_key, 64)))
        yield from (
            pair_ids[start : start + batch_size]
            for start in range(0, len(pair_ids), batch_size)
        )


def _iter_edit_distance_rows(
    ref_codes: np.ndarray, hyp_codes: np.ndarray, gap_cost: int, sub_cost: int
) -> Iterator[tuple]:
    """Yield the rows of the edit-distance matrix, vectorized over a batch of text pairs.

    Each item is (reference words consumed, minimum costs, match/substitution costs, deletion costs).
    """
    dtype = (
        np.int32
        if (len(ref_codes) + len(hyp_codes) + 1) * sub_cost < 2**31
        else np.int64
    )
    gap_offsets = np.arange(len(hyp_codes) + 1, dtype=dtype)[:, None] * gap_cost
    costs = np.repeat(gap_offsets, hyp_codes.shape[1], axis=1)
    yield 0, costs, None, None
    for ref_pos, ref_word in enumerate(ref_codes, start=1):
        diagonal_costs = costs[:-1] + (hyp_codes != ref_word) * dtype(sub_cost)
        deletion_costs = costs + gap_cost
        min_costs = np.concatenate(
            [deletion_costs[:1], np.minimum(diagonal_costs, deletion_costs[1:])]
        )
        # Each insertion adds `gap_cost` along the row; subtracting the offsets reduces this to a cumulative minimum.
        costs = np.minimum.accumulate(min_costs - gap_offsets) + gap_offsets
        yield ref_pos, costs, diagonal_costs, deletion_costs


def _backtrace_substitutions(
    ref: _EncodedWords, hyp: _EncodedWords, pair_ids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the pair indices, reference codes and hypothesis codes of the substitutions at each backtrace step."""
    ref_codes = ref.padded(pair_ids)
    hyp_codes = hyp.padded(pair_ids)
    backpointers = np.empty((len(ref_codes), len(hyp_codes), len(pair_ids)), np.uint8)
    for ref_pos, costs, diagonal_costs, deletion_costs in _iter_edit_distance_rows(
        ref_codes, hyp_codes, 1, 1
    ):
        if ref_pos:
            backpointers[ref_pos - 1] = np.select(
                [costs[1:] == diagonal_costs, costs[1:] == deletion_costs[1:]],
                [PAIR, DELETE],
                INSERT,
            )
    i = ref.counts[pair_ids] - 1
    j = hyp.counts[pair_ids] - 1
    batch_indices = np.arange(len(pair_ids))
    while (is_active := (i >= 0) & (j >= 0)).any():
        i = i[is_active]
        j = j[is_active]
        batch_indices = batch_indices[is_active]
        edit_op = backpointers[i, j, batch_indices]
        ref_word = ref_codes[i, batch_indices]
        hyp_word = hyp_codes[j, batch_indices]
        yield np.stack([pair_ids[batch_indices], ref_word, hyp_word])[
            :, (edit_op == PAIR) & (ref_word != hyp_word)
        ]
        i = i - (edit_op != INSERT)
        j = j - (edit_op != DELETE)
