import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from speechprep.llm import queries
from speechprep.llm.mixing import cyclic_weights, mix_sources, explode_copies
from tests.helpers import (
    collect_by_key,
    make_df,
    get_executed_plan,
    collect_rows,
    read_table_rows,
)
from tests.llm.corpus import (
    documents,
    collect_in_order,
    edge_case_rows,
    generate_text,
    split_words,
)

ROWS = [
    (n, generate_text(n, 5 + n * n % 90), "hot" if n % 3 else f"s{n % 4}")
    for n in range(300)
] + edge_case_rows()


def expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sizes if s not in capped
        )
        newly_capped = {
            s: 2 * size
            for s, size in sizes.items()
            if s not in capped and weights[s] * scale > 2 * size
        }
        if not newly_capped:
            return {source: weights[source] * scale for source in sizes} | capped
        capped |= newly_capped


def assert_balanced(rows: list[dict]) -> None:
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in group)
        for source, group in rows_by_source.items()
    }
    for source, target in expected_targets(sizes).items():
        group = rows_by_source[source]
        assert all(
            (row["source_size"], row["target"])
            == pytest.approx((sizes[source], target))
            for row in group
        )
        assert sum(row["size"] * row["rate"] for row in group) == pytest.approx(
            target, rel=1e-4
        )
        assert all(
            math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"]) <= 2
            for row in group
        )
        assert (
            abs(sum(row["size"] * row["copies"] for row in group) - target)
            <= max(row["size"] for row in group) / 2
        )
        tilts = [
            math.log(row["rate"]) / row["size"]
            for row in group
            if 1e-300 < row["rate"] < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts), rel=1e-6, abs=1e-12)


@pytest.fixture(scope="module")
def mixed(spark):
    docs_df = documents(spark, ROWS)
    return mix_sources(docs_df, cyclic_weights(docs_df, (3, 1, 2)), budget=1.5)


def test_exponentially_tilted_rates_meet_targets_on_edge_cases(mixed):
    rows = collect_in_order(mixed, len(ROWS))
    assert [row["size"] for row in rows] == [
        len(split_words(text)) for _, text, _ in ROWS
    ]
    assert all(row["copies"] == 0 for row in rows if row["size"] == 0)
    assert_balanced(rows)


def test_rates_match_bisection_reference(mixed):
    for _, group in mixed.where("size > 0").toPandas().groupby("source", dropna=False):
        low, high = -1, 1
        for _ in range(80):
            rates = np.exp(
                np.minimum((tilt := (low + high) / 2) * group["size"], math.log(2))
            )
            low, high = (
                (tilt, high)
                if rates @ group["size"] < group.target.iloc[0]
                else (low, tilt)
            )
        assert group.rate.tolist() == pytest.approx(rates.tolist(), rel=1e-3)


def test_explodes_copies_without_python_udfs(mixed):
    exploded_df = explode_copies(mixed)
    assert not any(
        keyword in get_executed_plan(exploded_df)
        for keyword in ("Python", "Pandas", "Arrow")
    )
    expected = [
        (row["row_no"], copy)
        for row in collect_rows(mixed)
        for copy in range(row["copies"])
    ]
    assert Counter(exploded_df["row_no", "copy"].collect()) == Counter(expected)


def test_mix_is_independent_of_partitioning(spark, mixed):
    docs_df = documents(spark, ROWS).repartition(5, "text")
    remixed_df = mix_sources(docs_df, cyclic_weights(docs_df, (3, 1, 2)), budget=1.5)
    assert collect_in_order(remixed_df, len(ROWS)) == collect_in_order(mixed, len(ROWS))


def test_assigns_source_weights_in_code_point_order(spark):
    sources = ["B", "a", "é", "\uffee", "😀", None]
    weights_df = cyclic_weights(
        make_df(spark, [(source,) for source in sources * 2], "source string"),
        (3, 1, 2),
    )
    assert dict(weights_df.collect()) == dict(zip(sources, [3, 1, 2, 3, 1, 2]))


def test_excludes_sources_without_weight_and_enforces_max_copies(spark):
    docs_df = make_df(
        spark,
        [(1, "a", 10), (2, "b", 10), (3, "c", 10), (4, "a", None)],
        "doc_id int, source string, n int",
    )
    weights_df = make_df(
        spark, [("a", 1.0), ("b", 0.0), ("absent", 5.0)], "source string, weight double"
    )
    mixed_df = mix_sources(docs_df, weights_df, budget=9, max_copies=3, size=col("n"))
    assert dict(mixed_df["doc_id", "copies"].collect()) == {1: 3, 2: 0, 3: 0, 4: 0}


def test_empty_input(spark):
    docs_df = documents(spark, [])
    assert mix_sources(docs_df, cyclic_weights(docs_df, (1,))).collect() == []


def test_query_meets_targets_on_documents_table(spark, data_dir):
    results_by_id = collect_by_key(queries.source_mix(spark, data_dir), "doc_id")
    sizes = {
        doc["doc_id"]: len(split_words(doc["text"]))
        for doc in read_table_rows(data_dir, "documents")
    }
    assert {doc_id: row["size"] for doc_id, row in results_by_id.items()} == sizes
    assert all(
        row["taken"] == row["size"] * row["copies"] for row in results_by_id.values()
    )
    assert_balanced(list(results_by_id.values()))
