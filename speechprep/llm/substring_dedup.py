"""Remove all duplicate substrings from the corpus by sorting suffixes on their first `window` bytes.

A full suffix array would be several times the size of the corpus and mostly unused. Instead, suffixes are first
bucketed by anchor (see `suffixes.cut_at_anchors`), which guarantees that identical windows share a bucket:

1. Count anchors, about one per 85 bytes. Windows whose anchor occurs only once need no sorting.
2. Shuffle the rest as segments, each packing many windows into one string. Identical segments are combined before the
   shuffle, and buckets that are still oversized are split by the bytes around their anchor.
3. Radix-sort each bucket's suffixes on the raw bytes. Groups with equal prefixes are the duplicate windows.

Hashes only determine which suffixes are compared, so the result is exact. Steps 1 and 3 both report *unique* windows.
Each has a single source document, which an aggregation can carry along, so there is never a join back to all the
documents that contain a frequent substring.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from speechprep.errors import InputError
from speechprep.functions.structs import let
from speechprep.llm.arrays import as_bytes, map_groups
from speechprep.llm.documents import KEY_COLUMNS, key_columns, join_document_results
from speechprep.llm.suffixes import cut_at_anchors, find_duplicate_prefixes
from speechprep.operators.skew import size_aware_join
from speechprep.runtime.scratch import stage

ANCHOR_BYTES = 32
MAX_WINDOW = 2**16
WINDOWS_PER_CHUNK = 2**16
SEGMENTS_PER_BATCH = 1000
SPLIT_FACTOR = 8

RANGE_SCHEMA = "key_id bigint, key_hash bigint, start int, end int"


@dataclass(frozen=True)
class SubstringDedupConfig:
    """`window` is the minimum duplicate length in bytes; `bucket_segments` caps distinct segments per sorted bucket."""

    window: int = 200
    bucket_segments: int = 10_000

    def __post_init__(self):
        if not 0 < self.window <= MAX_WINDOW:
            raise InputError(f"a window has 1 to {MAX_WINDOW} bytes")

    @property
    def anchor_bytes(self) -> int:
        return min(ANCHOR_BYTES, (self.window + 1) // 2)


def remove_duplicate_substrings(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Add `n_bytes`, `spans` (`start` and `end` of each maximal removed range), `n_removed` and `kept_bytes`.

    A byte of the UTF-8 text is removed if it lies in a window that also occurs elsewhere in the input, in the same
    text or another, overlapping or not. All occurrences are removed, and duplicate rows match each other regardless of
    id. Windows never cross documents. Null text is treated as empty, and texts shorter than a window are unchanged.
    Spans may end mid-character, so `kept_bytes` is binary. Long texts are searched in full, in segments distributed
    across tasks. Empty input gives empty output. Other columns pass through unless they collide with an output column.
    """
    texts = docs.select("doc_id", "text")
    n_bytes = coalesce(octet_length("text"), lit(0))
    n_windows = greatest(n_bytes - (config.window - 1), lit(0))

    full_ranges = texts.withColumn(
        "ranges", array(struct(lit(0).alias("start"), n_windows.alias("end")))
    )
    anchors = (
        _extract_segments(full_ranges, config, with_content=False)
        .groupBy("bucket")
        .agg(count("*").alias("copies"), *_owner_range_aggs())
    )
    unique_by_anchor = stage(
        _merge_ranges_by_document(anchors.filter("copies = 1")), "lone-anchors"
    )

    candidates = join_document_results(
        texts,
        unique_by_anchor,
        lambda result: {
            "ranges": _complement_ranges(result.starts, result.ends, n_windows)
        },
    )
    buckets = _split_oversized_buckets(
        _extract_segments(candidates, config, with_content=True), config
    )
    unique_by_sort = map_groups(
        buckets,
        "bucket",
        lambda batch: _find_unique_windows(batch, config.window),
        RANGE_SCHEMA,
        min_rows=SEGMENTS_PER_BATCH,
    )
    unique_ranges = unique_by_sort.unionByName(
        unique_by_anchor.select(
            *KEY_COLUMNS, inline(_zip_ranges(col("starts"), col("ends")))
        )
    )

    def build_spans(result: Column) -> dict[str, Column]:
        return {
            "spans": _covered_byte_ranges(
                _complement_ranges(result.starts, result.ends, n_windows), config.window
            )
        }

    with_spans = join_document_results(
        docs,
        stage(_merge_ranges_by_document(unique_ranges), "single-windows"),
        build_spans,
    )
    return with_spans.withColumns(
        {
            "n_bytes": n_bytes.cast("bigint"),
            "n_removed": aggregate(
                "spans",
                lit(0).cast("bigint"),
                lambda acc, span: acc + span.end - span.start,
            ),
            "kept_bytes": _extract_range_bytes(
                _complement_ranges(col("spans.start"), col("spans.end"), n_bytes)
            ),
        }
    )


def _owner_range_aggs() -> list[Column]:
    """Return aggregates for a group's document key and range. The values are only meaningful for single-row groups."""
    return [F.min(name).alias(name) for name in (*KEY_COLUMNS, "start", "end")]


def _extract_segments(
    docs: DataFrame, config: SubstringDedupConfig, with_content: bool
) -> DataFrame:
    """Return the segments in `ranges`: document key, range, `bucket`, and optionally `lead`, `content` and `copies`."""

    def segment_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in _iter_range_chunks(batches, config.window):
            key_ids, key_hashes, chunk_offsets, texts = zip(*chunks)
            segments = cut_at_anchors(texts, config.window, config.anchor_bytes)
            offsets = np.array(chunk_offsets)[segments.owner]
            columns = {
                "key_id": np.array(key_ids)[segments.owner],
                "key_hash": np.array(key_hashes)[segments.owner],
                "start": (offsets + segments.start).astype(np.int32),
                "end": (offsets + segments.end).astype(np.int32),
                "bucket": segments.anchor,
            }
            if with_content:
                spans = zip(
                    segments.owner.tolist(),
                    segments.start.tolist(),
                    (segments.end + config.window - 1).tolist(),
                )
                contents = pa.array(
                    [texts[text_idx][start:end] for text_idx, start, end in spans]
                ).dictionary_encode()
                _, first_idx, copies = np.unique(
                    contents.indices.to_numpy(), return_index=True, return_counts=True
                )
                columns = {name: values[first_idx] for name, values in columns.items()}
                columns |= {
                    "lead": segments.lead[first_idx].astype(np.int32),
                    "content": contents.dictionary,
                    "copies": copies,
                }
            yield pa.record_batch(columns)

    schema = f"{RANGE_SCHEMA}, bucket bigint" + (
        ", lead int, content binary, copies bigint" if with_content else ""
    )
    with_ranges = docs.filter(size("ranges") > 0).select(
        *key_columns(), col("text").cast("binary"), "ranges"
    )
    return with_ranges.mapInArrow(segment_batches, schema)


def _iter_range_chunks(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[list[tuple]]:
    """Yield chunks in lists of about WINDOWS_PER_CHUNK bytes. A long range's split points depend only on that range."""
    buffer, n_bytes = [], 0
    for batch in batches:
        keys = zip(batch["key_id"].to_pylist(), batch["key_hash"].to_pylist())
        for key, text_scalar, ranges in zip(
            keys, batch["text"], batch["ranges"].to_pylist()
        ):
            text = text_scalar.as_py()
            for span in ranges:
                for offset in range(span["start"], span["end"], WINDOWS_PER_CHUNK):
                    chunk = text[
                        offset : min(offset + WINDOWS_PER_CHUNK, span["end"])
                        + window
                        - 1
                    ]
                    buffer.append((*key, offset, chunk))
                    n_bytes += len(chunk)
                    if n_bytes >= WINDOWS_PER_CHUNK:
                        yield buffer
                        buffer, n_bytes = [], 0
    if buffer:
        yield buffer


def _split_oversized_buckets(
    segments: DataFrame, config: SubstringDedupConfig
) -> DataFrame:
    """Return distinct segments with their `copies`, in buckets of at most `bucket_segments`."""
    finished, width = [], config.window
    while True:
        combined = segments.groupBy("bucket", "lead", "content").agg(
            F.sum("copies").alias("copies"), *_owner_range_aggs()
        )
        segments = stage(combined, "segments")
        oversized = stage(
            segments.groupBy("bucket")
            .count()
            .filter(col("count") > config.bucket_segments),
            "crowded",
        )
        if width == 1 or oversized.isEmpty():
            return reduce(DataFrame.unionByName, finished, segments)
        with_counts = size_aware_join(
            segments, oversized, ["bucket"], ["content"], "left"
        )
        finished.append(with_counts.filter(col("count").isNull()).drop("count"))
        width = max(width // SPLIT_FACTOR, 1)
        segments = _split_into_bands(
            with_counts.filter(col("count").isNotNull()), width, config.window
        )


def _split_into_bands(segments: DataFrame, width: int, window: int) -> DataFrame:
    """Split segments into bands by the anchor's offset within each window, with `width` offsets per band.

    All windows in a band cover the same `window - width + 1` bytes around the anchor, which key the new bucket.
    Identical windows therefore stay together, and at width 1 only identical windows do.
    """
    lead, band = col("lead"), col("band")
    min_lead = lead - (octet_length("content") - window)
    bands = sequence((min_lead / width).cast("int"), (lead / width).cast("int"))
    first_lead = least(lead, (band + 1) * width - 1)
    offset = lead - first_lead
    n_windows = first_lead - greatest(min_lead, band * width) + 1
    shared_bytes = substring("content", lead - band * width + 1, window - width + 1)
    return segments.withColumn("band", explode(bands)).withColumns(
        {
            "start": col("start") + offset,
            "end": col("start") + offset + n_windows,
            "bucket": xxhash64("bucket", band, shared_bytes),
            "lead": first_lead,
            "content": substring("content", offset + 1, n_windows + (window - 1)),
        }
    )


def _find_unique_windows(segments: pa.Table, window: int) -> Iterator[dict]:
    """Yield the ranges of windows that occur exactly once. `segments` must contain complete buckets."""
    contents = as_bytes(segments["content"])
    sizes = np.array([len(content) for content in contents])
    offsets = np.cumsum(sizes) - sizes
    is_window_start = np.arange(sizes.sum()) <= np.repeat(
        offsets + sizes - window, sizes
    )
    is_unique = is_window_start & np.repeat(segments["copies"].to_numpy() == 1, sizes)
    is_unique[
        find_duplicate_prefixes(
            b"".join(contents), np.flatnonzero(is_window_start), window
        )
    ] = False

    positions = np.flatnonzero(is_unique)
    segment_idx = np.repeat(np.arange(len(sizes)), sizes)[positions]
    # Position plus segment index increases by exactly one only within a run.
    is_run_start = np.diff(positions + segment_idx, prepend=-2) != 1
    segment_idx = segment_idx[is_run_start]
    shift = segments["start"].to_numpy()[segment_idx] - offsets[segment_idx]
    keys = {name: segments[name].take(segment_idx) for name in KEY_COLUMNS}
    yield {
        **keys,
        "start": positions[is_run_start] + shift,
        "end": positions[np.roll(is_run_start, -1)] + 1 + shift,
    }


def _merge_ranges_by_document(ranges: DataFrame) -> DataFrame:
    """Collect each document's ranges as sorted `starts` and `ends`, merging adjacent ones. They must not overlap."""
    starts = collect_list("start")
    ends = collect_list("end")
    return ranges.groupBy(*KEY_COLUMNS).agg(
        sort_array(array_except(starts, ends)).alias("starts"),
        sort_array(array_except(ends, starts)).alias("ends"),
    )


def _zip_ranges(starts: Column, ends: Column) -> Column:
    return arrays_zip(starts, ends).cast("array<struct<start int, end int>>")


def _complement_ranges(starts: Column, ends: Column, limit: Column) -> Column:
    """Return the complement of sorted ranges between 0 and `limit`. Null is treated as no ranges."""
    empty = array().cast("array<int>")
    gap_starts = array_prepend(coalesce(ends, empty), 0)
    gap_ends = array_append(coalesce(starts, empty), limit)
    return _zip_ranges(
        array_except(gap_starts, gap_ends), array_except(gap_ends, gap_starts)
    )


def _covered_byte_ranges(ranges: Column, window: int) -> Column:
    """Return the maximal byte ranges covered by sorted window ranges."""

    def merge_ranges(ranges: Column) -> Column:
        def has_gap(left: Column, right: Column) -> Column:
            return coalesce(right.start - left.end >= window, lit(True))

        first_spans = F.filter(
            ranges, lambda span, i: has_gap(get(ranges, i - 1), span)
        )
        last_spans = F.filter(ranges, lambda span, i: has_gap(span, get(ranges, i + 1)))
        return _zip_ranges(
            first_spans.start, transform(last_spans.end, lambda end: end + (window - 1))
        )

    return let(ranges, merge_ranges)


def _extract_range_bytes(ranges: Column) -> Column:
    def concat_ranges(content: Column) -> Column:
        # array_join only accepts strings; these casts preserve the raw bytes.
        parts = transform(
            ranges,
            lambda span: substring(content, span.start + 1, span.end - span.start),
        )
        return array_join(parts.cast("array<string>"), "").cast("binary")

    return let(coalesce("text", lit("")).cast("binary"), concat_ranges)
