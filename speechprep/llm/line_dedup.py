"""Remove boilerplate lines, such as menus and footers, from all but the newest of the documents that share them.

The corpus is added to a `LineRunStore` in batches of descending ids, so a line that earlier batches have identified as
shared is never written to a new run. Only hashes and line numbers are shuffled until the final step, which joins the
line numbers to drop back to the documents.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_percentile,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    get,
    inline,
    lit,
    octet_length,
    replace,
    sequence,
    size,
    split,
    transform,
    when,
)

from speechprep.errors import InputError
from speechprep.functions.structs import let
from speechprep.llm.arrays import as_bytes, map_texts
from speechprep.llm.documents import (
    KEY_COLUMNS,
    key_columns,
    shuffle_partition_count,
    join_document_results,
)
from speechprep.llm.line_runs import LineRunStore
from speechprep.operators.skew import size_aware_join
from speechprep.runtime.scratch import create_scratch_dir, stage

MAX_ID = 2**63 - 1


def hash_lines(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """Return `KEY_COLUMNS`, a 0-based `line_no` and a 128-bit `line_hash` per line of at least `min_chars` code points.

    Lines are trimmed of ASCII whitespace and ASCII-lowercased before they are measured and hashed.
    """

    def compute_line_hashes(texts: pa.Array) -> pa.ListArray:
        lines = pc.split_pattern(texts, "\n")
        normalized = pc.ascii_lower(pc.ascii_trim_whitespace(lines.values))
        eligible_indices = np.flatnonzero(
            pc.utf8_length(normalized).to_numpy() >= min_chars
        )
        doc_offsets = lines.offsets.to_numpy()
        offsets = np.searchsorted(eligible_indices, doc_offsets)
        line_numbers = pa.array(
            eligible_indices - np.repeat(doc_offsets[:-1], np.diff(offsets)), pa.int32()
        )
        hashes = pa.array(
            map(xxhash.xxh3_128_digest, as_bytes(normalized.take(eligible_indices))),
            pa.binary(),
        )
        entries = pa.StructArray.from_arrays(
            [line_numbers, hashes], ["line_no", "line_hash"]
        )
        return pa.ListArray.from_arrays(offsets, entries)

    lines = map_texts(
        compute_line_hashes, "text", "array<struct<line_no int, line_hash binary>>"
    )
    return docs.select(*key_columns(), lines.alias("lines")).select(
        *KEY_COLUMNS, inline("lines")
    )


def drop_shared_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_documents: int = 3,
    n_batches: int = 4,
    seen: LineRunStore | None = None,
) -> DataFrame:
    """Remove shared lines from `text`, and add `n_lines` (the original line count) and `n_dropped`.

    A line from `hash_lines` that appears in at least `min_documents` documents is dropped from all but the one with the
    largest `doc_id`, which keeps every occurrence. Rows that share an id count as one document, and a null id sorts
    lowest. A null or empty text counts as one empty line and is unchanged; very long texts are not truncated. Rows are
    never dropped or added, and the result does not depend on `n_batches`. Other columns pass through unless they have
    the same name as an output column.

    `seen` holds the stored runs of earlier crawls and is updated with this one. The output for this crawl is then the
    same as if all crawls had been deduplicated together, without rereading the earlier texts.
    """
    spark = docs.sparkSession
    seen = seen or LineRunStore(
        spark,
        create_scratch_dir(spark, "line-runs"),
        shuffle_partition_count(docs),
        min_documents,
    )
    if not 0 < min_documents <= seen.depth:
        raise InputError(
            "min_documents must be positive, and no more than the depth of the runs"
        )
    lines = stage(hash_lines(docs, min_chars), "line-hashes")
    for batch_filter in _descending_id_range_filters(lines, n_batches):
        seen.add(lines.filter(batch_filter))

    shared_lines = seen.read().filter(array_size("holders") >= min_documents)
    latest_doc_ids = shared_lines.select("line_hash", get("holders", 0).alias("keeper"))
    lines_to_drop = size_aware_join(
        lines, latest_doc_ids, ["line_hash"], KEY_COLUMNS
    ).filter(col("key_id") < col("keeper"))
    drops_by_document = lines_to_drop.groupBy(*KEY_COLUMNS).agg(
        collect_set("line_no").alias("line_nos")
    )
    return join_document_results(
        docs, stage(drops_by_document, "dropped-lines"), _line_removal_columns
    )


def _descending_id_range_filters(lines: DataFrame, n_batches: int) -> list[Column]:
    """Return filters for descending id ranges that contain roughly equal numbers of lines."""
    fractions = [batch / n_batches for batch in range(1, n_batches + 1)]
    (quantiles,) = lines.select(approx_percentile("key_id", fractions, 100)).first()
    upper_bounds = sorted({*(quantiles or [])[:-1], MAX_ID}, reverse=True)
    key_id = col("key_id")
    return [
        *(
            (key_id <= upper) & (key_id > lower)
            for upper, lower in pairwise(upper_bounds)
        ),
        key_id <= upper_bounds[-1],
    ]


def _line_removal_columns(found: Column) -> dict[str, Column]:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = array_except(
            sequence(lit(0), size(lines) - 1), found.line_nos
        )
        return array_join(
            transform(remaining_line_nos, lambda line_no: get(lines, line_no)), "\n"
        )

    n_newlines = octet_length("text") - octet_length(replace("text", lit("\n")))
    return {
        "text": when(found.isNull(), col("text")).otherwise(
            let(split("text", "\n"), join_remaining_lines)
        ),
        "n_lines": coalesce(n_newlines, lit(0)).cast("bigint") + 1,
        "n_dropped": coalesce(array_size(found.line_nos), lit(0)).cast("bigint"),
    }
