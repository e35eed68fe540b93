"""Group spelling variants by mapping each rare word to a much more frequent word at edit distance 1.

The `count_trie` trie is range-partitioned into *slices* of roughly equal word count, one per task. Its upper levels,
down to the slice boundaries, form a small routing trie, used to send each word only to slices that may hold a match.
"""

import itertools
import math
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from speechprep.errors import InputError
from speechprep.llm.arrays import distinct, ranges, runs, string_hashes
from speechprep.llm.count_trie import (
    EXHAUSTED_BUDGET,
    CountTrie,
    Spellings,
    WordTrie,
    trie_order,
)
from speechprep.llm.documents import bounded_sample
from speechprep.operators.skew import size_aware_join
from speechprep.runtime.scratch import stage
from speechprep.runtime.session import parallelism

LATIN_LETTERS = "A-Za-z\u00c0-\u00ff"

WORDS_PER_SLICE = 200_000
SAMPLED_PER_SLICE = 64


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return `doc_id` and `word` for each maximal run of at least `min_length` `letters`, lowercasing only A-Z.

    Texts are never truncated. Null or empty texts produce no words, and duplicate rows produce duplicate words.
    """
    matches = regexp_extract_all(
        "text", lit(f"[{letters}]{{{max(min_length, 1)},}}+"), 0
    )
    return docs.select("doc_id", explode(matches).alias("word")).withColumn(
        "word", _lower_ascii(col("word"))
    )


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return each non-null `word` of at least `min_length` code points with its count `n`, if at least `min_count`."""
    counts = (
        occurrences.filter(length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    return stage(counts.filter(col("n") >= min_count), "word-counts")


def group_variants(
    words: DataFrame, min_ratio: float = 2, words_per_slice: int = WORDS_PER_SLICE
) -> DataFrame:
    """Return only `word`, `form`, `root`, `n`, `n_near` and `form_n` for each row from `count_words`.

    Words are neighbours if they differ by one inserted, deleted or substituted code point; `n_near` is the neighbour
    count. `form` is the most frequent neighbour (ties broken by code-point order) if its count is at least `min_ratio`
    times `n`, otherwise null. `root` is the end of the chain of forms. Words can be any length, and empty input gives
    empty output.
    """
    if min_ratio <= 1:
        raise InputError(
            "a form must be more frequent than its variants, or forms could lead in a circle"
        )

    def make_edge(word: str, other: str, other_n: str) -> Column:
        return struct(
            col(word).alias("word"),
            (-col(other_n)).alias("rarity"),
            col(other).alias("near"),
        )

    neighbours = (
        find_variant_pairs(words, words_per_slice)
        .select(
            inline(
                array(
                    make_edge("word", "other", "other_n"),
                    make_edge("other", "word", "n"),
                )
            )
        )
        .groupBy("word")
        .agg(count("*").alias("n_near"), F.min(struct("rarity", "near")).alias("best"))
    )
    has_form = -col("best.rarity") >= min_ratio * col("n")
    forms = (
        words["word", "n"]
        .join(neighbours, "word", "left")
        .select(
            "word",
            when(has_form, col("best.near")).alias("form"),
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            when(has_form, -col("best.rarity")).alias("form_n"),
        )
    )
    return _with_roots(stage(forms, "forms")).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def find_variant_pairs(
    words: DataFrame, words_per_slice: int = WORDS_PER_SLICE
) -> DataFrame:
    """Return `word`, `n`, `other` and `other_n` once per unordered pair of `count_words` rows at edit distance 1.

    Slice boundaries are estimated from a sample of `SAMPLED_PER_SLICE` words per task and do not affect the result.
    """
    n_slices = max(
        math.ceil(words.count() / words_per_slice), parallelism(words.sparkSession)
    )
    sample_df = bounded_sample(words.select("word"), n_slices * SAMPLED_PER_SLICE)
    sample = Spellings.of(sample_df.toArrow()["word"]).vectors()
    boundaries = trie_order(sample)[
        np.arange(1, n_slices if len(sample) else 1) * len(sample) // n_slices
    ]
    routing_trie = CountTrie(sample[boundaries])

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = Spellings.of(batch["word"]).vectors()
            primary_slices = np.empty(len(batch), np.int64)
            # If a leaf spans several slices, hash-partition its words across them.
            word_idx, lows, highs = routing_trie.search(
                vectors, EXHAUSTED_BUDGET, with_gaps=True
            )
            primary_slices[word_idx] = lows + string_hashes(batch["word"]).view(
                np.int64
            )[word_idx] % (highs - lows + 1)
            word_idx, lows, highs = routing_trie.search(vectors, with_gaps=True)
            range_idx, slices = ranges(lows, highs - lows + 1)
            word_idx, slices = np.divmod(
                distinct(word_idx[range_idx] * n_slices + slices), n_slices
            )
            routing = {
                "slice": slices.astype(np.int32),
                "is_guest": slices != primary_slices[word_idx],
            }
            yield pa.record_batch(
                {
                    "word": batch["word"].take(word_idx),
                    "n": batch["n"].take(word_idx),
                    **routing,
                }
            )

    counts = words.select("word", col("n").cast("bigint"))
    routed = counts.mapInArrow(
        route, "word string, n bigint, slice int, is_guest boolean"
    )
    partitioned = routed.repartitionById(n_slices, "slice").sortWithinPartitions(
        "slice", "is_guest"
    )
    return partitioned.mapInArrow(
        _search_slices, "word string, n bigint, other string, other_n bigint"
    )


def _search_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find pairs per slice, indexing its own words in memory and streaming probes from other slices batch by batch."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in runs(
                2 * batch["slice"].to_numpy() + np.asarray(batch["is_guest"])
            ):
                yield batch[start:end]

    for _, slice_batches in itertools.groupby(
        split_batches(), lambda chunk: chunk["slice"][0]
    ):
        indexed = None
        for is_probe_only, probe_batches in itertools.groupby(
            slice_batches, lambda chunk: chunk["is_guest"][0].as_py()
        ):
            if not is_probe_only:
                probe_batches = list(probe_batches)
                indexed = pa.concat_batches(probe_batches)
                trie = WordTrie(indexed["word"])
            for batch in probe_batches if indexed else ():
                for probe_idx, match_idx in trie.near(batch["word"]):
                    matches = {
                        "other": indexed["word"].take(match_idx),
                        "other_n": indexed["n"].take(match_idx),
                    }
                    yield pa.record_batch(
                        {
                            "word": batch["word"].take(probe_idx),
                            "n": batch["n"].take(probe_idx),
                            **matches,
                        }
                    )


def _with_roots(forms: DataFrame) -> DataFrame:
    """Resolve roots by pointer doubling, iterating only over words that both are a form and have one."""
    edges = forms.filter(col("form").isNotNull())
    inner_nodes = edges.join(
        edges.select(col("form").alias("word")).distinct(), "word", "left_semi"
    )
    pointers = stage(
        inner_nodes.select(
            "word", col("form").alias("root"), lit(True).alias("has_moved")
        ),
        "roots",
    )

    def advance_roots(df: DataFrame) -> DataFrame:
        next_roots = pointers.select(
            col("word").alias("root"), col("root").alias("further")
        )
        joined = size_aware_join(df, next_roots, ["root"], ["word"], "left")
        updates = {
            "root": coalesce("further", "root"),
            "has_moved": col("further").isNotNull(),
        }
        return joined.withColumns(updates).drop("further")

    while not pointers.filter("has_moved").isEmpty():
        pointers = stage(advance_roots(pointers), "roots")
    return advance_roots(forms.withColumn("root", coalesce("form", "word")))


def _lower_ascii(word: Column) -> Column:
    is_ascii = length(word) == octet_length(word)
    return when(is_ascii, lower(word)).otherwise(
        translate(word, string.ascii_uppercase, string.ascii_lowercase)
    )
