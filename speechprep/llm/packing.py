"""Pack documents into training sequences using sum-of-squares bin packing (Csirik et al., 2006).

Let N(g) be the number of open sequences with a gap of g free tokens. Each piece is placed to minimize the sum of
N(g)^2. This keeps many gap sizes available, so later pieces can find an exact fit. Pieces are hash-partitioned into
pools, and each pool is packed independently, longest first. This takes one shuffle, and only lengths go to Python.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from speechprep.errors import InputError
from speechprep.functions.numbers import total
from speechprep.llm.documents import unwrap_rows, wrap_rows
from speechprep.llm.tokens import tokenize_pieces
from speechprep.operators.numbering import number_rows
from speechprep.runtime.scratch import stage

DOCUMENTS_PER_POOL = 10_000
MISSING_GAP_PENALTY = 2**30


class SumOfSquaresPacker:
    def __init__(self, capacity: int):
        self.capacity, self.n_sequences = capacity, 0
        self.open = defaultdict(list)
        # Change in the objective from removing or adding a sequence at each gap. Empty and full sequences are excluded.
        self.fewer = np.append(np.full(capacity, MISSING_GAP_PENALTY), 0).astype(
            np.int32
        )
        self.more = np.append(0, np.ones(capacity)).astype(np.int32)

    def place(self, length: int) -> tuple[int, int]:
        """Place the next piece and return its sequence and offset. Ties are broken by the smallest gap."""
        if length is None or not 0 < length <= self.capacity:
            raise InputError(
                f"a piece has {length} tokens, but must have 1 to {self.capacity}"
            )
        remaining = int((self.fewer[length:] + self.more[:-length]).argmin())
        gap = remaining + length
        if gap == self.capacity:
            sequence, self.n_sequences = self.n_sequences, self.n_sequences + 1
        else:
            sequence = self.open[gap].pop()
            self._recount(gap)
        if remaining:
            self.open[remaining].append(sequence)
            self._recount(remaining)
        return sequence, self.capacity - gap

    def _recount(self, gap: int) -> None:
        count = len(self.open[gap])
        self.fewer[gap], self.more[gap] = (
            1 - 2 * count if count else MISSING_GAP_PENALTY
        ), 2 * count + 1


def plan_pools(
    docs: DataFrame, documents_per_pool: int = DOCUMENTS_PER_POOL
) -> tuple[int, bool]:
    """Compute `n_pools` and `is_skewed` for `pack_pieces`. Only `doc_id` is read, since duplicate rows share it.

    Each pool leaves about one sequence partially filled, so larger pools pack more tightly but run in fewer tasks.
    """
    hot_key_count = count_if(col("count") > documents_per_pool)
    n_rows, n_hot_keys = (
        docs.groupBy("doc_id").count().select(total("count"), hot_key_count).first()
    )
    return math.ceil(max(n_rows, 1) / documents_per_pool), n_hot_keys > 0


def pack_pieces(
    pieces: DataFrame, max_tokens: int, n_pools: int, is_skewed: bool = False
) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with a `length` from 1 to `max_tokens`.

    Pieces in a sequence are contiguous from offset 0. Ties in length are broken by row hash and duplicate rows are
    placed separately, so the layout is independent of input order and partitioning. Ids may be null or duplicated.
    Empty input returns empty output. Other columns are preserved unless an output column replaces them.

    Duplicate rows hash to the same pool. Set `is_skewed` if they could overload it; pieces are then numbered and
    assigned to pools round-robin, at the cost of an extra shuffle.
    """

    def pack_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_pool = packer = None
        for pools, lengths in batches:
            placements = []
            for pool, length in zip(pools.to_pylist(), lengths.to_pylist()):
                if pool != current_pool:
                    current_pool = pool
                    packer = SumOfSquaresPacker(max_tokens)
                sequence, offset = packer.place(length)
                placements.append((sequence * n_pools + pool, offset))
            yield pa.array(
                placements,
                pa.struct([("sequence_id", pa.int64()), ("offset", pa.int64())]),
            )

    # The UDF is order-dependent. Mark it nondeterministic so Spark cannot drop the sort or push a filter below it.
    pack_udf = arrow_udf(
        pack_batches, "sequence_id bigint, offset bigint"
    ).asNondeterministic()
    hashable_cols = [
        pieces[i]
        for i, (_, dtype) in enumerate(pieces.dtypes)
        if not re.search("map<|variant", dtype)
    ]
    keyed = wrap_rows(pieces, draw=xxhash64(*hashable_cols))
    if is_skewed:
        with_row_ids = stage(
            keyed.withColumn("serial", monotonically_increasing_id()), "pieces"
        )
        keyed = number_rows(with_row_ids, ["draw", "serial"]).select(
            "row", col("position").alias("draw")
        )
    pooled = keyed.withColumn("pool", pmod("draw", lit(n_pools)).cast("int"))
    sorted_pieces = pooled.repartitionById(n_pools, "pool").sortWithinPartitions(
        "pool", desc("row.length"), "draw"
    )
    packed = sorted_pieces.select(
        "row", pack_udf("pool", "row.length").alias("place")
    ).select("row", "place.*")
    return unwrap_rows(packed, "sequence_id", "offset")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    eos_id: int,
    documents_per_pool: int = DOCUMENTS_PER_POOL,
) -> DataFrame:
    """Tokenize documents and pack them into sequences. Only documents longer than one sequence are split."""
    pieces = tokenize_pieces(docs, tokenizer_path, max_tokens, eos_id)
    return pack_pieces(pieces, max_tokens, *plan_pools(docs, documents_per_pool))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids` and the `doc_ids` and `offsets` of its pieces."""
    pieces = sort_array(collect_list(struct("offset", "doc_id")))
    token_ids = expr("listagg(ids) WITHIN GROUP (ORDER BY offset)")
    return packed.groupBy("sequence_id").agg(
        token_ids.alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )
