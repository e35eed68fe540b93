from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from speechprep.operators.batching import collate, shuffle_epoch
from speechprep.operators.splits import split
from speechprep.queries import datasets as queries
from speechprep.queries.samples_sql import VALID_SAMPLES
from tests import brute_force
from tests.helpers import (
    assert_stratified_split,
    collect_by_key,
    make_df,
    collect_rows,
    run_sql,
    read_table_rows,
)


def held_out(split_df) -> set[int]:
    return {row.id for row in split_df.filter("split = 'validation'").collect()}


@pytest.mark.parametrize(
    ("n", "share", "expected"),
    [(103, 0.1, 11), (103, 0.15, 16), (100, 0.07, 7), (1, 0.1, 1), (0, 0.1, 0)],
)
def test_validation_set_has_exact_size(spark, n, share, expected):
    assert len(held_out(split(spark.range(n), "id", share))) == expected


def test_split_depends_on_seed_not_partitioning(spark):
    validation_ids = held_out(split(spark.range(5000, numPartitions=1), "id"))
    assert validation_ids == held_out(
        split(spark.range(4999, -1, -1).repartition(7), "id")
    )
    assert len(validation_ids & held_out(split(spark.range(5000), "id", seed=1))) < 100
    assert all(
        70 < count < 130
        for count in Counter(key // 1000 for key in validation_ids).values()
    )


def test_stratified_split_handles_skewed_small_and_null_strata(spark):
    speaker_id = when(col("id") % 3 == 0, -1).when(
        col("id") % 7 != 0, floor(F.pow("id", 0.75))
    )
    split_df = split(
        spark.range(3001).withColumn("speaker_id", speaker_id),
        "id",
        0.15,
        stratify_by="speaker_id",
    )
    assert_stratified_split(collect_rows(split_df), 15, "speaker_id")


@pytest.mark.parametrize(
    ("query", "percent", "stratum"),
    [(queries.split_random, 10, None), (queries.split_stratified, 15, "speaker_id")],
)
def test_split_covers_all_manifest_rows(spark, data_dir, query, percent, stratum):
    split_rows = collect_by_key(query(spark, data_dir), "row_no")
    column = stratum or "recording_id"
    expected = {
        row["row_no"]: row[column] for row in read_table_rows(data_dir, "manifest")
    }
    assert {key: row[column] for key, row in split_rows.items()} == expected
    assert_stratified_split(split_rows.values(), percent, stratum)


def test_collate_strips_bos_only_if_all_sequences_in_batch_have_it(spark):
    cases = [
        ([[1, 5, 6], [1, 7]], [[5, 6], [7, -100]]),
        ([[1, 5], [2]], [[1, 5], [2, -100]]),
        ([[1], []], [[1], [-100]]),
        ([[1], [1]], [[], []]),
        ([[]], [[]]),
    ]
    rows = [
        (batch_no, position, labels)
        for batch_no, (batch, _) in enumerate(cases)
        for position, labels in enumerate(batch)
    ]
    collated_df = collate(
        make_df(spark, rows, "batch_no int, place int, labels array<int>"), bos_id=1
    )
    assert [row.labels for row in sorted(collated_df.collect())] == [
        labels for _, batch in cases for labels in batch
    ]


def test_shuffle_is_deterministic_and_differs_between_epochs(spark):
    first_epoch, first_epoch_rerun, second_epoch = (
        collect_by_key(
            shuffle_epoch(spark.range(200, numPartitions=n), "id", epoch), "id"
        )
        for n, epoch in [(1, 0), (6, 0), (1, 1)]
    )
    assert first_epoch == first_epoch_rerun != second_epoch


def test_training_batches_number_and_pad_all_valid_samples(spark, data_dir):
    encode = brute_force.make_encoder(read_table_rows(data_dir, "vocab"))
    labels_by_row_no = {
        row["row_no"]: encode(row["transcription"])[1:]
        for row in run_sql(VALID_SAMPLES, data_dir)
    }
    epoch_rows = collect_rows(
        queries.training_batches(spark, data_dir).orderBy("sample_no")
    )
    assert sorted(row["row_no"] for row in epoch_rows) == sorted(labels_by_row_no)
    for sample_no, row in enumerate(epoch_rows):
        labels, batch = (
            labels_by_row_no[row["row_no"]],
            epoch_rows[sample_no // 4 * 4 :][:4],
        )
        padding = [-100] * (max(sample["n_tokens"] for sample in batch) - len(labels))
        assert list(row.values())[1:] == [
            sample_no,
            sample_no // 4,
            sample_no // 32 + 1,
            len(labels),
            labels + padding,
        ]
