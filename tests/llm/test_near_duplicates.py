from collections import Counter

import numpy as np
import pytest

from speechprep.llm import near_duplicates, queries
from speechprep.llm.arrays import GOLDEN_GAMMA, mix
from speechprep.llm.components import connected_components
from speechprep.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from speechprep.llm.superminhash import FRACTION_BITS, signatures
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
    """Build pairs at and just below the threshold, a transitive chain, a borderline cluster, templated pages and a hot key."""
    words = [f"w{n}" for n in range(2000)]
    texts = [
        " ".join(words[start:end])
        for start, end in [(0, 103), (0, 83), (200, 303), (200, 282)]
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(400, 700, 8)]
    texts += [
        apply_random_edits(generate_text(1, 200), 1 + n % 6, n) for n in range(120)
    ]
    texts += [
        f"{generate_text(2, 100)} {generate_text(1000 + n, 5 + n % 40)}"
        for n in range(120)
    ]
    texts += [generate_text(3, 30)] * 140 + [
        generate_text(3, 30).replace("k", "K").replace(" ", "\n\t")
    ]
    texts += ["a b", "A  b", "b a", "é", "É"]
    return [*enumerate(texts), (None, generate_text(3, 30)), *edge_case_rows()]


def reference_superminhash(elements: np.ndarray, n_slots: int) -> list[int]:
    """Compute a SuperMinHash signature from each element's full permutation, without early stopping."""
    signature = [2**64] * n_slots
    for element in elements.tolist():
        permutation = list(range(n_slots))
        draws = mix(
            np.array(
                [(element + step * GOLDEN_GAMMA) % 2**64 for step in range(n_slots)],
                np.uint64,
            )
        )
        for step, draw in enumerate(draws.tolist()):
            high_bits, fraction = divmod(draw, 2**FRACTION_BITS)
            swap_index = step + high_bits * (n_slots - step) // 2 ** (
                64 - FRACTION_BITS
            )
            permutation[step], permutation[swap_index] = (
                permutation[swap_index],
                permutation[step],
            )
            signature[permutation[step]] = min(
                signature[permutation[step]], step * 2**FRACTION_BITS + fraction
            )
    return [value % 2**16 for value in signature]


def test_early_stopping_preserves_signatures():
    sets = [mix(np.arange(size) + 1000 * size) for size in (1, 2, 7, 40, 600)]
    assert signatures(sets, 32).tolist() == [
        reference_superminhash(elements, 32) for elements in sets
    ]


def test_signatures_estimate_similarity_with_less_variance_than_minhash():
    elements = mix(np.arange(2000 * 30)).reshape(2000, 30)
    estimates = (
        signatures(elements[:, :27], 160) == signatures(elements[:, 3:], 160)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.003)
    assert estimates.var() < 0.7 * (0.8 * 0.2 / 160)


@pytest.mark.parametrize(
    ("block_weight", "max_broadcast"), [(500_000, 1_000_000), (20_000, 30)]
)
def test_groups_match_all_pairs_reference(
    spark, monkeypatch, block_weight, max_broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_broadcast)
    rows = similarity_edge_case_rows()
    grouped_df = group_near_duplicates(
        documents(spark, rows),
        SimilarityConfig(shingle_words=4, block_weight=block_weight),
    )
    actual = collect_in_order(grouped_df, len(rows))
    assert [
        (row["n_shingles"], row["component_id"]) for row in actual
    ] == by_hand.find_similar_groups(rows, 4, 80)
    assert [row["kept"] for row in actual[:4]] == [True, False, True, True]


def test_templated_pages_need_few_comparisons_without_repeats(spark, monkeypatch):
    captured = []
    original_link = near_duplicates.link_neighbourhoods
    monkeypatch.setattr(
        near_duplicates,
        "link_neighbourhoods",
        lambda *args: captured.append(original_link(*args)) or captured[0],
    )
    suffix_lengths = [5, 5] + [18, 22, 40] * 100
    texts = [
        " ".join([generate_text(2, 103), *(f"own{n}x{k}" for k in range(length))])
        for n, length in enumerate(suffix_lengths)
    ]
    rows = list(enumerate(texts + template_pages(500, 20)))
    actual = collect_in_order(
        group_near_duplicates(
            documents(spark, rows), SimilarityConfig(shingle_words=4)
        ),
        len(rows),
    )

    assert [
        (row["n_shingles"], row["component_id"]) for row in actual
    ] == by_hand.find_similar_groups(rows, 4, 80)
    pairs = captured[0].overlaps["a", "b"].collect()
    assert len(pairs) == len(set(pairs)) < len(rows)


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (5, generate_text(1, 50)),
        (5, generate_text(1, 50)),
        (5, generate_text(1, 51)),
        (9, generate_text(1, 50)),
        (None, generate_text(1, 52)),
    ]
    rows += [
        (9, generate_text(2, 50)),
        (None, generate_text(3, 50)),
        (1, None),
        (2, None),
        (3, ""),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [5, 9, None, 1, 2, 3]
    )


def test_connected_components_are_merged_across_tasks(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(-1, -2), (-2, -1)]
    )
    labels = dict(
        connected_components(
            make_df(spark, edges, "a bigint, b bigint"), links_per_task=120
        ).collect()
    )
    expected = by_hand.partition({node for edge in edges for node in edge}, edges)
    assert {
        node: {other for other in labels if labels[other] == labels[node]}
        for node in labels
    } == expected


def test_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_on_documents_table(spark, data_dir):
    results_by_id = collect_by_key(
        queries.near_duplicate_groups(spark, data_dir), "doc_id"
    )
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(data_dir, "documents")
    ]
    actual = [
        (results_by_id[doc_id]["n_shingles"], results_by_id[doc_id]["component_id"])
        for doc_id, _ in rows
    ]
    assert actual == by_hand.find_similar_groups(rows, 4, 80)
