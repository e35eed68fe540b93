"""Order the shingles of each text by ascending corpus frequency.

There are about as many shingles as words, so they are not exploded into rows for counting. Each block of texts
pre-aggregates its counts and sends one packed request to each hash bucket. The bucket sums the counts and responds with
the block's shingles that occur more than once. This avoids skew: a block sends each shingle once, however frequent.

A *token* is a shingle hash with its rounded log frequency in the top byte, so a plain sort puts rare shingles first.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, monotonically_increasing_id, octet_length

from speechprep.functions.numbers import floor_div, total
from speechprep.llm.arrays import (
    map_groups,
    pack_rows,
    iter_text_chunks,
    unpack_rows,
    rebatch_by_key,
)
from speechprep.llm.documents import shuffle_partition_count
from speechprep.llm.superminhash import shingle_sets
from speechprep.runtime.scratch import stage

BLOCK_BYTES = 8 * 2**20
BYTES_PER_ROW = 64

# Hash bits that identify a shingle within its bucket. A collision only makes the shingles appear more frequent.
FINGERPRINT_BITS = 32


def store_texts(df: DataFrame) -> DataFrame:
    """Stage the input table for `frequency_ordered_sets`. Expects hash-ordered rows with a `text` column."""
    metadata = {
        "serial": monotonically_increasing_id(),
        "n_bytes": octet_length("text") + BYTES_PER_ROW,
    }
    return stage(df.withColumns(metadata), "texts")


def frequency_ordered_sets(
    texts: DataFrame,
    n_words: int,
    prefix_length: Callable[[int], int],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `node`, `n_shingles` and the sorted `tokens` shared with other texts, per `node` from `store_texts`.

    Unique shingles are omitted but rank first in the ordering. If they fill the entire prefix, `tokens` is null.
    """
    n_texts, n_bytes = texts.select(count("*"), total("n_bytes")).first()
    texts_per_block = max(block_bytes * n_texts // max(n_bytes, 1), 1)
    blocks = texts.select(
        "node", "text", floor_div(col("serial"), texts_per_block).alias("block")
    )
    bucket_bits = max(
        n_bytes // block_bytes, 2 * shuffle_partition_count(texts)
    ).bit_length()
    unused_bits = 64 - bucket_bits - FINGERPRINT_BITS

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_key(batches, "block"):
            keys, counts = np.unique(
                np.concatenate(_shingle_block(block, n_words)) >> unused_bits,
                return_counts=True,
            )
            buckets, starts = np.unique(keys >> FINGERPRINT_BITS, return_index=True)
            offsets = np.append(starts, len(keys))
            yield pa.record_batch(
                {
                    "bucket": buckets.astype(np.int64),
                    "block": pa.repeat(block["block"][0], len(buckets)),
                    "prints": pack_rows(keys.astype(np.uint32), offsets),
                    "counts": pack_rows(counts.astype(np.uint32), offsets),
                }
            )

    def build_token_sets(group: pa.Table) -> Iterator[dict]:
        block = group.filter(group["node"].is_valid())
        responses = group.filter(group["node"].is_null())
        fingerprints, offsets = unpack_rows(responses["prints"], np.uint32)
        buckets = np.repeat(
            responses["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
        )
        # Deduplicate: a block that spans several input splits gets one response per split.
        keys, first_idx = np.unique(
            buckets << FINGERPRINT_BITS | fingerprints, return_index=True
        )
        keys, log_freqs = (
            np.append(keys, np.uint64(2**64 - 1)),
            unpack_rows(responses["grades"], np.uint8)[0][first_idx],
        )

        def encode_tokens(shingles: np.ndarray) -> bytes | None:
            indices = np.searchsorted(keys, shingles >> unused_bits)
            is_shared = keys[indices] == shingles >> unused_bits
            if not len(shingles) or len(shingles) - np.count_nonzero(
                is_shared
            ) >= prefix_length(len(shingles)):
                return None
            return np.sort(
                log_freqs[indices[is_shared]].astype(np.uint64) << 56
                | shingles[is_shared] >> 8
            ).tobytes()

        sets = _shingle_block(block, n_words)
        yield {
            "node": block["node"],
            "n_shingles": list(map(len, sets)),
            "tokens": list(map(encode_tokens, sets)),
        }

    requests = blocks.mapInArrow(
        count_shingles, "bucket bigint, block bigint, prints binary, counts binary"
    )
    responses = map_groups(
        requests,
        "bucket",
        _find_shared_fingerprints,
        "bucket bigint, block bigint, prints binary, grades binary",
    )
    combined = blocks.unionByName(
        stage(responses, "shingle-frequencies"), allowMissingColumns=True
    )
    return stage(
        map_groups(
            combined,
            "block",
            build_token_sets,
            "node bigint, n_shingles bigint, tokens binary",
        ),
        "sets",
    )


def _shingle_block(block: pa.Table, n_words: int) -> list[np.ndarray]:
    chunks = (
        chunk for texts in block["text"].chunks for chunk in iter_text_chunks(texts)
    )
    return [shingles for chunk in chunks for shingles in shingle_sets(chunk, n_words)]


def _find_shared_fingerprints(questions: pa.Table) -> Iterator[dict]:
    fingerprints, offsets = unpack_rows(questions["prints"], np.uint32)
    _, inverse = np.unique(fingerprints, return_inverse=True)
    frequencies = np.bincount(inverse, unpack_rows(questions["counts"], np.uint32)[0])[
        inverse
    ]
    shared = np.flatnonzero(frequencies > 1)
    log_freqs = np.minimum(np.ceil(4 * np.log2(frequencies[shared])), 127).astype(
        np.uint8
    )
    offsets = np.searchsorted(shared, offsets)
    yield {
        "bucket": questions["bucket"],
        "block": questions["block"],
        "prints": pack_rows(fingerprints[shared], offsets),
        "grades": pack_rows(log_freqs, offsets),
    }
