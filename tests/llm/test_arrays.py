import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import floor, sqrt

from speechprep.llm.arrays import (
    Words,
    map_groups,
    mix,
    string_hashes,
    iter_text_chunks,
    window_hashes,
    word_hashes,
)
from speechprep.llm.documents import bounded_sample
from speechprep.runtime.session import settings as spark_settings
from tests.llm.corpus import split_words


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab é\t\n\x0b\x1c\xa0", max_size=12)))
def test_chunking_and_tokenization_preserve_all_words(texts):
    actual = []
    for chunk in iter_text_chunks(pa.array(texts, pa.string()), n_bytes=16):
        words = Words.of(chunk)
        actual += pa.ListArray.from_arrays(
            words.offsets, words.vocabulary.take(words.codes)
        ).to_pylist()
    assert actual == [split_words(text) for text in texts]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 1), max_size=200), st.integers(1, 9))
def test_window_hashes_match_only_for_equal_windows(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    hashes = window_hashes(mix(np.array(values, int)), width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "é", "\x00", "a" * 8, "b" * 8]), max_size=5).map(
            "".join
        ),
        min_size=2,
    )
)
def test_string_hashes_match_only_for_equal_strings_at_any_offset(strings):
    hashes = string_hashes(pa.array(strings)).tolist()
    assert (
        len(set(zip(strings, hashes, strict=True)))
        == len(set(strings))
        == len(set(hashes))
    )
    assert string_hashes(pa.array(strings)[1:]).tolist() == hashes[1:]

    hashed_words, offsets = word_hashes(pa.array([" \t".join(strings), "", strings[0]]))
    assert hashed_words[: offsets[1]].tolist() == [
        hash_value for string, hash_value in zip(strings, hashes) if string
    ]
    assert np.diff(offsets)[1:].tolist() == [0, bool(strings[0])]


def test_map_groups_keeps_groups_intact_across_arrow_batches(spark):
    def count_rows(group):
        yield {"keys": [group["key"].unique().to_pylist()], "n_rows": [len(group)]}

    df = spark.range(400).withColumn("key", floor(sqrt("id")))
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        group_counts = map_groups(
            df, "key", count_rows, "keys array<bigint>, n_rows bigint"
        ).collect()
    assert sorted(group_counts) == [([key], 2 * key + 1) for key in range(20)]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(spark.range(1000, numPartitions=n), 50).collect() for n in (1, 7)
    )
    assert first == second
    assert len(first) == 50
