import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from speechprep.errors import InputError
from speechprep.llm import queries
from speechprep.llm.jaccard_join import group_similar, jaccard_join, cluster_sets
from speechprep.llm.prefix_filter import SUFFIX_WORDS, JaccardThreshold, filter_pairs
from speechprep.llm.rare_first import frequency_ordered_sets, store_texts
from speechprep.operators import skew
from tests.helpers import collect_by_key, make_df, read_table_rows
from tests.llm import by_hand
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    collect_in_order,
    edge_case_rows,
    generate_text,
    template_pages,
)


def similarity_edge_case_rows() -> list[tuple]:
    """Build pairs at and just below 0.9, a transitive chain, a borderline cluster, templated pages and a hot key."""
    words = [f"n{n}" for n in range(2000)]
    texts = [
        " ".join(words[start:end])
        for start, end in [(0, 102), (0, 92), (200, 302), (200, 291)]
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(400, 600, 5)]
    texts += [
        apply_random_edits(generate_text(1, 200), 1 + n % 4, n) for n in range(100)
    ] + template_pages(100, 3)
    texts += [generate_text(3, 30)] * 120 + [
        generate_text(3, 30).replace("k", "K").replace(" ", "\n\t")
    ]
    texts += ["a b", "A  b", "b a", "é", "É", "", generate_text(-6, 200_000) + " more"]
    return [*enumerate(texts), (None, generate_text(3, 30)), *edge_case_rows()]


def build_shingle_sets(spark, texts, n_words, threshold, block_bytes=4000):
    table = store_texts(make_df(spark, enumerate(texts), "node bigint, text string"))
    return frequency_ordered_sets(table, n_words, threshold.prefix_length, block_bytes)


@pytest.mark.parametrize(
    ("block_weight", "max_broadcast"), [(1_500_000, 1_000_000), (20_000, 30)]
)
def test_groups_match_all_pairs_reference(
    spark, monkeypatch, block_weight, max_broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_broadcast)
    rows = similarity_edge_case_rows()
    grouped_df = group_similar(
        documents(spark, rows),
        3,
        JaccardThreshold(90, block_weight),
        block_bytes=block_weight,
    )
    actual = [
        (row["n_shingles"], row["component_id"])
        for row in collect_in_order(grouped_df, len(rows))
    ]
    assert actual == by_hand.find_similar_groups(rows, 3, 90)
    assert [component_id for _, component_id in actual[:4]] == [0, 0, 2, 3]


@pytest.mark.parametrize("min_percent", [35, 75, 100])
def test_join_returns_each_similar_pair_once(spark, min_percent):
    rng = random.Random(min_percent)
    texts = {
        " ".join(rng.choices("abcdefghijklmnopqrst", range(20, 0, -1), k=1 + n % 25))
        for n in range(250)
    }
    docs_df = documents(spark, enumerate(sorted(texts))).withColumns(
        {"NODE": lit("old"), "digest": lit("own")}
    )
    members_df, edges_df = jaccard_join(
        docs_df, 1, JaccardThreshold(min_percent, 30_000)
    )
    row_no_by_node = {
        row["node"]: row["row_no"]
        for row in collect_in_order(members_df, len(texts))
        if row["digest"] == "own"
    }
    actual = [
        (tuple(sorted([row_no_by_node[row.a], row_no_by_node[row.b]])), row.n_shared)
        for row in edges_df.collect()
    ]
    expected = by_hand.find_similar_pairs(
        [by_hand.get_shingles(text, 1) for text in sorted(texts)], min_percent
    )
    assert sorted(actual) == sorted(expected.items()) != []


def test_tokens_are_ordered_by_global_frequency(spark):
    texts = [generate_text(n, 60) for n in range(100)]
    shingles = [by_hand.get_shingles(text, 1) for text in texts]
    frequencies = Counter(
        shingle for doc_shingles in shingles for shingle in doc_shingles
    )
    for row in build_shingle_sets(spark, texts, 1, JaccardThreshold(1)).collect():
        shared_freqs = sorted(
            frequencies[shingle]
            for shingle in shingles[row.node]
            if frequencies[shingle] > 1
        )
        assert (np.frombuffer(row.tokens, np.uint64) >> 56).tolist() == np.ceil(
            4 * np.log2(shared_freqs)
        ).tolist()


@pytest.mark.parametrize(
    ("name", "most", "beyond"),
    [("size", 90, 89), ("position", 5, 6), ("odd_parts", 10, 11)],
)
def test_length_position_and_suffix_filters_each_prune_pairs(name, most, beyond):
    def make_entry(node, size=100, position=0, odd_parts=0):
        entry = dict.fromkeys(("node", "component", "previous"), node) | {
            "tile": 0,
            "is_left": node == 0,
        }
        entry |= {
            "size": size,
            "position": position,
            "slack": JaccardThreshold(90).slack(size, position),
        }
        return entry | {"parities": (2**odd_parts - 1).to_bytes(8 * SUFFIX_WORDS)}

    tiles = (
        pa.Table.from_pylist([make_entry(0), make_entry(1, **{name: value})])
        for value in (most, beyond)
    )
    assert [len(filter_pairs(tile, JaccardThreshold(90))[0]) for tile in tiles] == [
        1,
        0,
    ]


def test_near_duplicate_cluster_needs_linear_comparisons_without_repeats(spark):
    threshold = JaccardThreshold(90, 150_000)
    texts = [apply_random_edits(generate_text(1, 200), 1, n) for n in range(1500)]
    overlaps_df, components_df = cluster_sets(
        build_shingle_sets(spark, texts, 3, threshold, 200_000), threshold
    )
    assert components_df.groupBy("component").count().first()["count"] == 1500
    pairs = overlaps_df["a", "b"].collect()
    assert len(pairs) == len(set(pairs)) < 4 * 1500


def test_empty_input(spark):
    assert group_similar(documents(spark, [])).collect() == []


def test_rejects_invalid_parameters(spark):
    with pytest.raises(InputError, match="similarity"):
        JaccardThreshold(0)
    with pytest.raises(InputError, match="one word"):
        group_similar(documents(spark, []), 0)


def test_query_matches_reference_on_documents_table(spark, data_dir):
    results_by_id = collect_by_key(
        queries.similar_document_groups(spark, data_dir), "doc_id"
    )
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(data_dir, "documents")
    ]
    actual = [
        (results_by_id[doc_id]["n_shingles"], results_by_id[doc_id]["component_id"])
        for doc_id, _ in rows
    ]
    assert actual == by_hand.find_similar_groups(rows, 3, 90)
