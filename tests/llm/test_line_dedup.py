import random
from collections import defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from speechprep.errors import InputError
from speechprep.llm.line_dedup import drop_shared_lines
from speechprep.llm.line_runs import MERGE_SETTINGS, LineRunStore
from speechprep.runtime.session import overridden
from tests.helpers import make_df, get_executed_plan
from tests.llm.corpus import (
    documents,
    collect_in_order,
    lower_ascii,
    edge_case_rows,
    generate_text,
)

FOOTER = "é" * 19 + "a"
PAIR = "only two documents have this"
SHORT = "é" * 19


def batch(spark, key_id: int, hash_values):
    return make_df(
        spark,
        [(bytes([value]), key_id) for value in hash_values],
        "line_hash binary, key_id bigint",
    )


@pytest.mark.parametrize("n_batches", [1, 4])
def test_keeps_shared_lines_only_in_latest_document(spark, n_batches):
    cases = [
        (1, f"a\n{FOOTER}\n\n \t{FOOTER[:-1]}A\r\n", "a\n\n", 5, 2),
        (2, FOOTER, "", 1, 1),
        (2, f"{PAIR}\n{SHORT}\n{PAIR}", None, 3, 0),
        (3, f"{PAIR}\n{SHORT}", None, 2, 0),
        (3, f"{PAIR}\n{SHORT}", None, 2, 0),
        (4, f" {SHORT} \n{FOOTER.upper()}\n\xa0{FOOTER}", None, 3, 0),
        (5, f"{FOOTER}\nb\n" * 3, "b\n" * 3, 7, 3),
        (None, f"{FOOTER}\nc", "c", 2, 1),
        (90, f"{FOOTER}\n{FOOTER}", None, 2, 0),
        *(
            (doc_id, text, None, (text or "").count("\n") + 1, 0)
            for doc_id, text, _ in edge_case_rows()
        ),
    ]
    deduped_df = drop_shared_lines(
        documents(spark, [case[:2] for case in cases]), n_batches=n_batches
    )
    assert [
        (row["text"], row["n_lines"], row["n_dropped"])
        for row in collect_in_order(deduped_df, len(cases))
    ] == [
        (text if expected is None else expected, n_lines, n_dropped)
        for _, text, expected, n_lines, n_dropped in cases
    ]


def test_drops_shared_lines_from_long_document(spark):
    rows = [(1, f"{FOOTER}\nb\n" * 100_000), (2, FOOTER)]
    first, second = collect_in_order(
        drop_shared_lines(documents(spark, rows), min_documents=2), 2
    )
    assert (first["text"], first["n_dropped"], second["text"]) == (
        "b\n" * 100_000,
        100_000,
        FOOTER,
    )


def test_runs_are_sorted_compacted_and_reusable_across_stores(spark, tmp_path):
    runs, levels = [], []
    for i in range(5):
        store = LineRunStore(
            spark, f"{tmp_path}/line runs", n_buckets=3, depth=1, runs=runs
        )
        added_df = store.add(batch(spark, -i, range(10 * i + 10)))
        assert sorted(added_df.collect()) == [
            (bytes([line]), [-i]) for line in range(10 * i, 10 * i + 10)
        ]
        runs = store.runs
        levels.append([run.level for run in runs])
    assert levels == [[0], [1], [1, 0], [2], [2, 0]]
    assert sorted(store.read().collect()) == [
        (bytes([line]), [-(line // 10)]) for line in range(50)
    ]
    buckets = [
        pq.read_table(part)[0].to_pylist()
        for part in Path(urlparse(runs[0].path).path).glob("part-*")
    ]
    assert len(buckets) == 3
    assert all(bucket == sorted(bucket) for bucket in buckets)
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]


def test_incremental_deduplication_matches_full_recompute(spark, tmp_path):
    rng = random.Random(0)
    lines = [generate_text(n, 2 + n % 6) for n in range(150)]
    docs = [
        (rng.randrange(150), "\n".join(rng.choices(lines, range(150), k=4)))
        for _ in range(120)
    ]
    runs, doc_ids_by_line = [], defaultdict(set)

    def should_keep(line, doc_id):
        doc_ids = doc_ids_by_line[lower_ascii(line)]
        return len(line) < 20 or len(doc_ids) < 3 or doc_id == max(doc_ids)

    for crawl in (docs[:50], docs[50:], docs[40:60]):
        for doc_id, line in (
            (doc_id, line) for doc_id, text in crawl for line in text.split("\n")
        ):
            doc_ids_by_line[lower_ascii(line)].add(doc_id)
        store = LineRunStore(spark, str(tmp_path), n_buckets=3, depth=3, runs=runs)
        actual = collect_in_order(
            drop_shared_lines(documents(spark, crawl), n_batches=1, seen=store),
            len(crawl),
        )
        expected = [
            "\n".join(line for line in text.split("\n") if should_keep(line, doc_id))
            for doc_id, text in crawl
        ]
        assert (
            [row["text"] for row in actual] == expected != [text for _, text in crawl]
        )
        runs = store.runs
    with pytest.raises(InputError, match="depth"):
        drop_shared_lines(documents(spark, docs), min_documents=4, seen=store)


def test_only_incoming_batch_is_shuffled(spark, tmp_path, monkeypatch):
    store = LineRunStore(spark, str(tmp_path), n_buckets=8, depth=3)
    plans = []
    store.add(batch(spark, 1, range(20)))
    original_write = store._write
    monkeypatch.setattr(
        store,
        "_write",
        lambda df, level: plans.append(get_executed_plan(df))
        or original_write(df, level),
    )
    with overridden(spark, MERGE_SETTINGS):
        store.add(batch(spark, 0, range(30)))
    merge_plan, compaction_plan = plans
    assert "SortMergeJoin" in merge_plan and "LeftAnti" in merge_plan
    assert (
        "Exchange"
        not in merge_plan[merge_plan.index("LocalTableScan") :] + compaction_plan
    )
    assert "row_number(), 3, Partial" in merge_plan


def test_empty_input(spark):
    assert drop_shared_lines(documents(spark, [])).collect() == []
