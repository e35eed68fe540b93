from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from speechprep.runtime.scratch import stage
from tests.helpers import make_arrow_table, collect_rows
from tests.llm.corpus import COLLIDING_COLUMNS, edge_case_rows, generate_text

EXTRA_COLUMNS = [
    *COLLIDING_COLUMNS,
    *"score label weight fold copies rate n_lines n_dropped kept component_id node length ids".split(),
]
DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, source string, n_chars bigint"
    + "".join(f", {name} string" for name in EXTRA_COLUMNS)
)
FOOTER = "a footer that many of these pages have"


def write_tables(folder, rows, labels) -> str:
    docs = [
        (doc_id, text, source, text and len(text) or None, *EXTRA_COLUMNS)
        for doc_id, text, source in rows
    ]
    pq.write_table(
        make_arrow_table(docs, DOCUMENTS_SCHEMA), folder / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table(labels, "doc_id bigint, toxic int"), folder / "labels.parquet"
    )
    return str(folder)


@pytest.fixture
def written(monkeypatch) -> dict:
    """Capture the output DataFrame of each pipeline stage, keyed by stage name."""
    outputs = {}
    monkeypatch.setattr(
        corpus_pipeline,
        "stage",
        lambda df, name: outputs.setdefault(name, stage(df, name)),
    )
    return outputs


def test_pipeline_applies_every_stage(spark, tmp_path, written):
    # The toxic phrase is synthetic test data.
    rows = [
        (
            n,
            f"{generate_text(n, 50)}{' you idiot' * (n % 10 == 0)}\n{FOOTER}",
            "ab"[n % 2],
        )
        for n in range(100, 200)
    ]
    rows += [(300, generate_text(101, 50) + " more", "a"), *edge_case_rows()]
    data_dir = write_tables(
        tmp_path, rows, [(n, int(n % 10 == 0)) for n in range(100, 200)]
    )
    original_conf = spark.conf.getAll
    pieces = collect_rows(corpus_pipeline.run(spark, data_dir))
    assert spark.conf.getAll == original_conf

    del written["packing"]
    assert all(
        df.dtypes == spark.createDataFrame([], DOCUMENTS_SCHEMA).dtypes
        for df in written.values()
    )
    filtered, line_deduped, doc_deduped, mixed = (
        collect_rows(df) for df in written.values()
    )
    id_counts = [
        Counter(row["doc_id"] for row in output)
        for output in (filtered, line_deduped, doc_deduped, mixed)
    ]
    assert Counter(row[0] for row in rows) - id_counts[0] == Counter(
        range(100, 200, 10)
    )
    assert id_counts[1] == id_counts[0]
    assert [row["doc_id"] for row in line_deduped if FOOTER in (row["text"] or "")] == [
        199
    ]
    assert all(
        row["n_chars"] == len(row["text"]) for row in line_deduped if row["text"]
    )
    assert id_counts[1] - id_counts[2] == Counter([300, -7])
    assert set(id_counts[3]) < set(id_counts[2])
    assert max(Counter(row["text"] for row in mixed).values()) == 2
    assert all(
        row[name] == name
        for row in filtered + line_deduped + doc_deduped + mixed
        for name in EXTRA_COLUMNS
    )
    assert (
        Counter(piece["doc_id"] for piece in pieces if piece["piece"] == 0)
        == id_counts[3]
    )


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], [])).collect() == []
