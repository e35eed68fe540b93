import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit, xxhash64

from speechprep.llm import queries
from speechprep.llm.sharding import (
    DIMENSION_WEIGHTS,
    assign_shards,
    measure_loads,
    place,
    write_shards,
)
from tests.helpers import collect_by_key, make_df, collect_rows, read_table_rows
from tests.llm.corpus import documents, collect_in_order, edge_case_rows, generate_text


def loads_by_shard(rows: list[dict]) -> pd.DataFrame:
    """Sum the loads per shard, asserting that slots are contiguous and duplicate texts share a shard."""
    pdf = pd.DataFrame(rows).assign(n_rows=1)
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in pdf.groupby("shard").slot
    )
    assert (pdf.groupby("text", dropna=False).shard.nunique() == 1).all()
    return pdf.groupby("shard")[["size", "n_tokens", "n_rows"]].sum()


def test_place_selects_shard_with_capacity_in_dominant_dimension():
    residual = np.array([[0.9, 0.2], [0.3, 0.7]])
    assert place(np.array([[0.1, 0.5], [0.5, 0.1], [0.2, 0.0]]), residual).tolist() == [
        1,
        0,
        0,
    ]
    assert np.allclose(residual, [[0.2, 0.1], [0.2, 0.2]])


def test_lanes_balance_all_load_dimensions_despite_hot_key(spark):
    texts = [
        ("x" * (1 + n % 23) + " ") * (1 + n * n % 41) + str(n) for n in range(4000)
    ] + [generate_text(0, 40)] * 2000
    sharded_df = assign_shards(
        measure_loads(documents(spark, enumerate(texts))), 8, groups_per_lane=500
    )
    loads = loads_by_shard(collect_in_order(sharded_df, len(texts))).sort_values(
        "n_rows"
    )
    assert loads.n_rows.iloc[-1] == 2000
    assert (loads[:-1].max() / loads[:-1].mean() < 1.03).all()


@pytest.mark.parametrize(
    ("crowd", "groups_per_lane"),
    [
        ([""] * 3000, 50_000),
        ([None] * 3000 + ["ok"] * 40, 150),
        (["Not found"] * 10_000, 50_000),
    ],
    ids=["empty", "null", "short"],
)
def test_shard_sizes_stay_balanced_with_many_short_duplicates(
    spark, data_dir, crowd, groups_per_lane
):
    texts = [doc["text"] for doc in read_table_rows(data_dir, "documents")] + crowd
    docs_df = make_df(spark, enumerate(texts), "doc_id bigint, text string")
    sizes = loads_by_shard(
        collect_rows(assign_shards(measure_loads(docs_df), 16, groups_per_lane))
    )["size"]
    assert len(sizes) == 16
    assert sizes.max() / sizes.min() < 1.02


def test_single_lane_matches_sequential_packing(spark):
    texts = [generate_text(n, 20 + n * n % 300) for n in range(1500)]
    loads_df = measure_loads(
        make_df(spark, enumerate(texts + texts[:50] * 4), "doc_id bigint, text string")
    )
    pdf = (
        assign_shards(loads_df, 5)
        .withColumns({"tie": xxhash64("group"), "n_rows": lit(1)})
        .toPandas()
    )
    group_loads = pdf.groupby("tie")[["size", "n_tokens", "n_rows"]].sum()
    weighted = group_loads / group_loads.sum() * 5 * DIMENSION_WEIGHTS

    residuals = [np.array(DIMENSION_WEIGHTS) for _ in range(5)]
    assignments = dict(zip(pdf.tie, pdf.shard))
    for group_hash, load in sorted(
        zip(weighted.index, weighted.to_numpy()),
        key=lambda item: (-sum(item[1]), item[0]),
    ):
        min_capacity = min(load[0], max(residual[0] for residual in residuals)) - 1e-12
        scores = {
            shard: residual.clip(0) @ load
            for shard, residual in enumerate(residuals)
            if residual[0] >= min_capacity
        }
        assert scores[assignments[group_hash]] == pytest.approx(max(scores.values()))
        residuals[assignments[group_hash]] -= load


def test_edge_case_assignments_are_independent_of_partitioning(spark, tmp_path):
    loads_df = measure_loads(documents(spark, edge_case_rows()))
    sharded_df = assign_shards(loads_df, 3)
    repartitioned_df = assign_shards(loads_df.repartition(2, "text"), 3)
    rows = collect_in_order(sharded_df, len(edge_case_rows()))
    assert len(loads_by_shard(rows)) == 3
    assert [row["size"] for row in rows] == [
        len((text or "").encode()) + 1 for _, text, _ in edge_case_rows()
    ]

    write_shards(repartitioned_df, f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert set(written_df["doc_id", "text", "shard", "slot"].collect()) == {
        (row["doc_id"], row["text"], row["shard"], row["slot"]) for row in rows
    }


def test_empty_input(spark):
    assert assign_shards(measure_loads(documents(spark, [])), 4).collect() == []


def test_balanced_shards_on_stored_documents(spark, data_dir):
    assignments = collect_by_key(queries.balanced_shards(spark, data_dir), "doc_id")
    rows = [
        doc | assignments[doc["doc_id"]]
        for doc in read_table_rows(data_dir, "documents")
    ]
    assert all(row["text_crc32"] == zlib.crc32(row["text"].encode()) for row in rows)
    loads = loads_by_shard(rows)
    assert list(loads.index) == list(range(16))
    assert (loads.max() / loads.mean() < 1.05).all()
    assert loads["size"].max() / loads["size"].min() < 1.02
