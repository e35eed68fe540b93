import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from speechprep.llm import queries
from speechprep.llm.substring_dedup import (
    SubstringDedupConfig,
    remove_duplicate_substrings,
)
from speechprep.llm.suffixes import cut_at_anchors, find_duplicate_prefixes
from tests.helpers import collect_by_key, read_table_rows
from tests.llm.corpus import documents, collect_in_order, edge_case_rows, generate_text


def reference_substring_dedup(texts, window: int) -> list[dict]:
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + window]
        for data in contents
        for start in range(len(data) - window + 1)
    )
    results = []
    for content in contents:
        mask = bytearray(len(content))
        for start in range(len(content) - window + 1):
            if counts[content[start : start + window]] > 1:
                mask[start : start + window] = b"x" * window
        kept_bytes = bytes(
            byte for byte, is_removed in zip(content, mask) if not is_removed
        )
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        results.append(
            {
                "n_bytes": len(content),
                "n_removed": mask.count(b"x"),
                "spans": spans,
                "kept_bytes": kept_bytes,
            }
        )
    return results


def assert_dedup_matches_reference(
    spark, rows, config: SubstringDedupConfig
) -> list[dict]:
    actual = collect_in_order(
        remove_duplicate_substrings(documents(spark, rows), config), len(rows)
    )
    for row, expected in zip(
        actual, reference_substring_dedup([row[1] for row in rows], config.window)
    ):
        assert {name: row[name] for name in expected} == expected
    return actual


@settings(max_examples=200, deadline=None, database=None)
@given(st.text("a\0é", max_size=80).map(str.encode), st.integers(1, 13))
def test_radix_sort_returns_duplicate_windows_in_order(content, depth):
    windows = [
        content[start : start + depth] for start in range(len(content) - depth + 1)
    ]
    offsets = find_duplicate_prefixes(content, np.arange(len(windows)), depth).tolist()
    assert len(set(offsets)) == len(offsets)
    assert [windows[start] for start in offsets] == sorted(
        window for window in windows if windows.count(window) > 1
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.text("ab", min_size=7, max_size=40).map(str.encode), min_size=1, max_size=5
    )
)
def test_identical_windows_have_same_anchor(texts):
    anchors, covered = {}, []
    for text_idx, start, end, anchor, anchor_offset in zip(
        *cut_at_anchors(texts, 7, 3)
    ):
        for pos in range(start, end):
            window_anchor = (anchor, anchor_offset - (pos - start))
            assert (
                anchors.setdefault(texts[text_idx][pos : pos + 7], window_anchor)
                == window_anchor
            )
            covered.append((text_idx, pos))
    assert covered == [
        (text_idx, pos)
        for text_idx, text in enumerate(texts)
        for pos in range(len(text) - 6)
    ]


def test_dedup_handles_boundaries_overlaps_and_edge_cases(spark):
    hex_a, hex_b, hex_c = (
        hashlib.sha256(bytes([n])).hexdigest()[:40] for n in range(3)
    )
    texts = [
        f"<{hex_a}{hex_b}>",
        f"({hex_b}-{hex_a})",
        f"[{hex_c[:39]}]",
        hex_c[:39],
        hex_c[20:],
        hex_c[:20],
    ]
    texts += ["z" * 41, "y" * 40, f"é{hex_c[::-1]}é", f"©{hex_c[::-1]}è"]
    texts += [generate_text(-6, 30_000)[::-1] * 2, "ab" * 100_000]
    actual = assert_dedup_matches_reference(
        spark, [*enumerate(texts), *edge_case_rows()], SubstringDedupConfig(window=40)
    )
    assert [row["kept_bytes"] for row in actual[:2]] == [b"<>", b"(-)"]
    assert [row["n_removed"] for row in actual[2:10]] == [0, 0, 0, 0, 41, 0, 42, 42]


@pytest.mark.parametrize(
    "repeats", [SubstringDedupConfig(), SubstringDedupConfig(bucket_segments=8)]
)
def test_dedup_handles_passages_shared_by_many_documents(spark, repeats):
    passages = [generate_text(1, 60), generate_text(2, 25), ""]
    texts = [
        f"{generate_text(100 + n, n % 50)} {passages[n % 3]} {generate_text(500 + n % 170, n % 37)}"
        for n in range(200)
    ]
    assert_dedup_matches_reference(spark, list(enumerate(texts)), repeats)


@pytest.mark.parametrize(
    "repeats",
    [
        SubstringDedupConfig(window=1),
        SubstringDedupConfig(window=11, bucket_segments=3),
    ],
)
def test_dedup_handles_random_texts_with_small_alphabet(spark, repeats):
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab", k=n)) + chr(64 + n) for n in range(60)]
    assert_dedup_matches_reference(spark, list(enumerate(texts)), repeats)


def test_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_repeated_passage_removal_on_stored_documents(spark, data_root):
    actual = collect_by_key(
        queries.repeated_passage_removal(spark, f"{data_root}/sf0.001"), "doc_id"
    )
    docs = read_table_rows(f"{data_root}/sf0.001", "documents")
    for doc, expected in zip(
        docs, reference_substring_dedup([doc["text"] for doc in docs], 200)
    ):
        digest = hashlib.sha256(expected["kept_bytes"]).hexdigest()
        assert list(actual[doc["doc_id"]].values())[1:] == [
            expected["n_bytes"],
            expected["n_removed"],
            len(expected["spans"]),
            digest,
        ]
