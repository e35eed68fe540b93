"""Tests for spelling variant detection. All misspellings are synthetic test data."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from speechprep.errors import InputError
from speechprep.llm import count_trie
from speechprep.llm.count_trie import CountTrie, WordTrie, trie_order
from speechprep.llm.spelling_variants import (
    count_words,
    group_variants,
    extract_words,
    find_variant_pairs,
)
from speechprep.operators import skew
from tests import brute_force
from tests.helpers import assert_same_rows, make_df
from tests.llm import by_hand
from tests.llm.corpus import documents, lower_ascii, edge_case_rows

COUNTS_SCHEMA = "word string, n bigint"


def pairs_in_trie(words: list[str]) -> list[list[str]]:
    batches = WordTrie(pa.array(words, pa.string())).near(pa.array(words, pa.string()))
    return sorted(
        sorted([words[a], words[b]])
        for left_ids, right_ids in batches
        for a, b in zip(left_ids, right_ids)
    )


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.text("abqé😀", max_size=5), max_size=40, unique=True))
def test_trie_finds_each_single_edit_pair_once(words):
    expected = [
        list(pair)
        for pair in itertools.combinations(sorted(words), 2)
        if brute_force.edits(*pair) == 1
    ]
    assert pairs_in_trie(words) == expected


def test_search_returns_exactly_the_leaves_within_edit_budget():
    vectors = np.random.default_rng(0).poisson(0.15, (400, count_trie.N_GROUPS))
    vectors = vectors[trie_order(vectors)]
    actual = {
        (query, row)
        for query, low, high in CountTrie(vectors).search(vectors).T
        for row in range(low, high)
    }
    excess_counts = np.maximum(vectors - vectors[:, None], 0).sum(axis=2)
    within_budget = np.argwhere((excess_counts <= 1) & (excess_counts.T <= 1))
    assert actual == {
        (query, row)
        for query, row in within_budget
        if tuple(vectors[row]) <= tuple(vectors[query])
    }


def test_anagram_leaf_avoids_all_pairs_comparison(monkeypatch):
    batch_sizes = []
    verify = count_trie._is_one_edit_down
    monkeypatch.setattr(count_trie, "LETTERS_AT_ONCE", 50_000)
    monkeypatch.setattr(
        count_trie,
        "_is_one_edit_down",
        lambda *args: batch_sizes.append(len(args[1])) or verify(*args),
    )
    words = [*map("".join, itertools.permutations("abcdefg")), "abcdef"]
    assert len(pairs_in_trie(words)) == 7
    assert max(batch_sizes) < 10_000 < sum(batch_sizes) < 40 * len(words)


@pytest.mark.parametrize(
    ("words_per_slice", "max_broadcast"), [(200_000, 1_000_000), (150, 3)]
)
def test_group_variants_matches_reference(
    spark, monkeypatch, words_per_slice, max_broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_broadcast)
    rng = random.Random(0)
    counts = {
        "".join(rng.choices("abcqÉé", k=rng.randint(4, 7))): 3 << rng.randrange(6)
        for _ in range(2000)
    }
    counts |= {
        "".join(word): 3 + word.count("q")
        for word in itertools.product("aq", repeat=10)
    }
    counts |= {"z" * (5 + n): 3 * 2**n for n in range(12)} | {
        "y" * 3000: 3,
        "y" * 2999 + "ÿ": 6,
        "y" * 2999: 6,
    }
    words_df = make_df(spark, counts.items(), COUNTS_SCHEMA).withColumns(
        dict.fromkeys(["form", "best", "slice"], lit(0))
    )
    assert_same_rows(
        group_variants(words_df, words_per_slice=words_per_slice),
        by_hand.expected_variants(counts),
    )


def test_large_leaf_is_split_across_partitions(spark):
    words_df = make_df(
        spark,
        [("".join(word), 3) for word in itertools.product("aq", repeat=11)],
        COUNTS_SCHEMA,
    )
    partition_counts = (
        find_variant_pairs(words_df, 256)
        .groupBy(spark_partition_id())
        .count()
        .toPandas()["count"]
    )
    assert partition_counts.sum() == 11 * 2**10
    assert partition_counts.max() < partition_counts.sum() / 5


def test_word_counts_on_edge_cases(spark):
    rows = [
        (1, "Naïve NAÏVE naïve, naïve×2 Ābcde ābcdef_bcdef bcdef four four four")
    ] * 2 + edge_case_rows()
    reference_counts = Counter(
        lower_ascii(word)
        for _, text, *_ in rows
        for word in re.findall("[A-Za-z\xc0-\xff]+", text or "")
    )
    counts_df = count_words(
        extract_words(documents(spark, rows).withColumn("word", lit(0))), 5, 2
    )
    assert dict(counts_df.collect()) == {
        word: n for word, n in reference_counts.items() if len(word) >= 5 and n >= 2
    }


def test_empty_input(spark):
    assert (
        group_variants(count_words(extract_words(documents(spark, [])))).collect() == []
    )


def test_rejects_min_ratio_that_allows_cycles(spark):
    with pytest.raises(InputError, match="circle"):
        group_variants(make_df(spark, [], COUNTS_SCHEMA), min_ratio=1)
