from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from speechprep.errors import InputError
from speechprep.llm import queries as production
from speechprep.llm import search
from tests.helpers import make_df, read_table_rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k) -> Counter:
    neighbors = Counter()
    candidates = [row for row in candidates if None not in row]
    for query_id, query in (row for row in queries if None not in row):
        scored = [
            (-sum(x * y for x, y in zip(query, vec)), vec_id)
            for vec_id, vec in candidates
            if vec_id != query_id
        ]
        neighbors.update(
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        )
    return neighbors


def spark_top_k(spark, queries, candidates, k, **block_options) -> Counter:
    colliding_columns = dict.fromkeys(
        ["count", "key", "tile", "score", "rank", "is_query", "to_beat"], lit("ignored")
    )
    input_dfs = (
        make_df(spark, rows, VECTORS_SCHEMA).withColumns(colliding_columns)
        for rows in (queries, candidates)
    )
    return Counter(search.top_k(*input_dfs, k, **block_options).collect())


def test_upper_bounds_hold_and_tighten_with_finer_segments():
    vectors = np.random.default_rng(0).integers(-300, 300, (50, 70))
    statistics = [
        search.segment_statistics(vectors, width) for width in search.segment_widths(70)
    ]
    bounds = [matrix @ matrix.T for matrix in (*statistics, vectors)]
    assert len(bounds) == 4
    assert all(
        (coarse >= fine - 1e-6).all() for coarse, fine in zip(bounds, bounds[1:])
    )
    assert (bounds[-2] >= bounds[-1]).all()


@pytest.mark.parametrize("blocks", [{}, {"block_bytes": 4000}])
def test_top_k_handles_ties_duplicates_and_edge_cases(spark, blocks):
    vectors = np.random.default_rng(1).integers(-2, 3, (900, 9))
    vectors[::3] = vectors[0]
    edge_cases = [
        (None, [9] * 9),
        (901, None),
        (902, []),
        (903, [5]),
        (904, [3] * 12),
        (904, [3] * 12),
        (904, [-3] * 9),
    ]
    candidates = [*enumerate(vectors.tolist()), *edge_cases]
    queries = candidates[:70] + edge_cases
    assert spark_top_k(spark, queries, candidates, 5, **blocks) == brute_force_top_k(
        queries, candidates, 5
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, [1])], [(1, [2**31, 1]), (2, [2**31, 2]), (3, [2**31, 3])]]
)
def test_fewer_than_k_candidates(spark, rows):
    assert spark_top_k(spark, rows, rows, 5) == brute_force_top_k(rows, rows, 5)


def test_inner_products_are_exact_or_raise_on_overflow():
    assert search.inner_products(
        np.array([[2**31, 1]]), np.array([[2**31, 1]])
    ).tolist() == [[2**62 + 1]]
    with pytest.raises(InputError, match="64 bits"):
        search.inner_products(np.array([[2**40]]), np.array([[-(2**40)]]))


def test_bounds_prune_most_smooth_vectors_and_initial_threshold_prunes_more(
    monkeypatch,
):
    random_walks = np.random.default_rng(2).normal(size=(20_000, 64)).cumsum(axis=1)
    vectors = np.floor(
        256 * random_walks / np.linalg.norm(random_walks, axis=1, keepdims=True)
    ).astype(np.int64)
    ids = np.arange(len(vectors))
    fifth_best = np.sort(vectors[:400] @ vectors[400:].T)[:, -5]
    columns = {
        "vec_id": ids,
        "key": ids,
        "copies": ids**0,
        "is_query": ids < 400,
        "vector": list(vectors),
    }
    original_inner_products = search.inner_products
    scored_fractions = []

    def inner_products_spy(left, right):
        scored_fractions[-1] += len(left) * len(right) / (400 * 19_600)
        return original_inner_products(left, right)

    monkeypatch.setattr(search, "inner_products", inner_products_spy)
    for thresholds in (pa.nulls(len(ids), pa.int64()), np.resize(fifth_best, len(ids))):
        scored_fractions.append(0)
        neighbors = pa.concat_tables(
            map(
                pa.table,
                search.search_tile(pa.table(columns | {"to_beat": thresholds}), 5),
            )
        )
        assert (
            neighbors.to_pandas().groupby("query_id").score.min().tolist()
            == fifth_best.tolist()
        )
    assert scored_fractions[1] < scored_fractions[0] < 0.15


def test_nearest_vectors_on_stored_embeddings(spark, data_dir):
    rows = read_table_rows(data_dir, "embeddings")
    vectors = [
        (row["vec_id"], np.floor(256 * np.array(row["embedding"])).astype(int).tolist())
        for row in rows
    ]
    expected = brute_force_top_k(
        [row for row in vectors if row[0] % 50 == 0], vectors, 5
    )
    assert Counter(production.nearest_vectors(spark, data_dir).collect()) == expected


def test_only_finite_vectors_are_quantized(spark):
    vectors = [
        [0.5, -0.001, 0.0],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf"), 1.0],
    ]
    embeddings_df = make_df(
        spark, [(vector,) for vector in vectors], "embedding array<float>"
    )
    quantized = [
        row[0]
        for row in embeddings_df.select(search.quantize("embedding", 256)).collect()
    ]
    assert quantized == [[128, -1, 0], [], None, None, None, None]
