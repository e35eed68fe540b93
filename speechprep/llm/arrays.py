"""Shared executor-side helpers for chunking text, encoding and hashing words, and grouping sorted rows."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from speechprep.llm.documents import shuffle_partition_count

CHUNK_BYTES = 2**20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

LOW_BYTES = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def iter_text_chunks(texts: pa.Array, n_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `n_bytes` without splitting any text. Nulls become empty strings."""
    chunk_ids = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // n_bytes
    for start, end in runs(chunk_ids):
        yield texts[start:end].fill_null("")


def release_memory() -> None:
    """Release memory freed by this worker's earlier tasks, which the Arrow and NumPy allocators would retain."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply `func` to a text column chunk by chunk in an Arrow UDF."""

    def process_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_text_chunks(texts)])

    # Marked nondeterministic only to stop Spark from re-evaluating the UDF for a filter on its result.
    return arrow_udf(process_chunks, return_type).asNondeterministic()(text)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], Iterable[dict]],
    schema: StructType | str,
    order_by: Sequence[Column | str] = (),
    min_rows: int = 1,
) -> DataFrame:
    """Repartition by the integer `key` and build a DataFrame from the columns that `func` yields.

    `func` receives one complete group at a time, or enough complete groups to reach `min_rows` rows. The caller must
    keep group sizes bounded.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_groups(batches):
        for group in rebatch_by_key(batches, key, min_rows):
            for columns in func(group):
                yield from pa.table(columns, arrow_schema).to_batches()

    return (
        df.repartition(shuffle_partition_count(df), key)
        .sortWithinPartitions(key, *order_by)
        .mapInArrow(process_groups, schema)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int = 1
) -> Iterator[pa.Table]:
    """Yield tables of consecutive rows, split only at `key` boundaries. All but the last have at least `min_rows`."""
    buffered, n_buffered, last_key = [], 0, None
    for batch in batches:
        keys, offset = batch[key].to_numpy(), 0
        for start, _ in runs(keys):
            if n_buffered + start - offset >= min_rows and keys[start] != last_key:
                yield pa.Table.from_batches([*buffered, batch[offset:start]])
                buffered, n_buffered, offset = [], 0, start
            last_key = keys[start]
        buffered.append(batch[offset:])
        n_buffered += len(keys) - offset
    if n_buffered:
        yield pa.Table.from_batches(buffered)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and exclusive end index of each run of equal values."""
    return pairwise([*np.flatnonzero(run_start_mask(values)).tolist(), len(values)])


def distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def as_bytes(texts: pa.Array) -> list[bytes]:
    return np.asarray(texts.cast(pa.large_binary())).tolist()


def ranges(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand and concatenate integer ranges, returning the range index and value of each element."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts + lengths - np.cumsum(lengths))[range_ids],
    )


def pack_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column with the bytes of `values[offsets[i]:offsets[i + 1]]` in row i."""
    buffers = [
        (offsets * values.itemsize).astype(np.int32),
        np.ascontiguousarray(values),
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def unpack_rows(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a `pack_rows` column into values and offsets, treating nulls as empty rows."""
    rows = as_bytes(column.fill_null(b""))
    return (
        np.frombuffer(b"".join(rows), dtype),
        np.cumsum([0, *map(len, rows)]) // np.dtype(dtype).itemsize,
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string by summing all its 8-byte blocks, each mixed with its position."""
    strings = strings.cast(pa.large_binary())
    _, offsets, content = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    padded = content.to_pybytes() + bytes(8)
    block_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

    n_blocks = np.diff(bounds) // 8 + 1
    first_blocks = np.cumsum(n_blocks) - n_blocks
    starts = np.repeat(bounds[:-1] - 8 * first_blocks, n_blocks) + np.arange(
        0, 8 * n_blocks.sum(), 8
    )
    remaining_bytes = np.repeat(bounds[1:], n_blocks) - starts
    blocks = block_view[starts] & LOW_BYTES[np.minimum(remaining_bytes, 8)]
    return np.add.reduceat(mix(blocks ^ mix(remaining_bytes)), first_blocks)


def reduce_windows(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values in log2(width) passes of `combine(left, right, span)`.

    The left and right subwindows may overlap.
    """
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:], span)
        span += step
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash of each sliding window of `width` hashes."""
    return reduce_windows(
        hashes,
        width,
        lambda left, right, span: left * pow(GOLDEN_GAMMA, span, 2**64) + right,
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize as in `Words` and return the flattened `string_hashes` of the words, plus each text's offset."""
    tokens, is_word, offsets = _split_words(texts)
    return string_hashes(tokens)[is_word], offsets


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values,
        is_word,
        np.append(0, np.cumsum(is_word))[tokens.offsets.to_numpy()],
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words, split on ASCII whitespace. Text i is `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens, is_word, offsets = _split_words(texts)
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))
