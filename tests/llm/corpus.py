"""Small test documents. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Names that collide with the operators' intermediate and output columns.
COLLIDING_COLUMNS = "row key_id key_hash own_key finding derived results count bucket tile position _salt stays Size".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lower_ascii(text: str) -> str:
    return text.encode().lower().decode()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi nu pe ra si tu vé wo ßa da".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(
        rng.choices([word, f"{word},", f"{word.title()}."], [20, 1, 1])[0]
        for word in words
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate rows and duplicate IDs."""
    return [
        (-1, None, "a"),
        (-2, "", None),
        (-3, " \t\n\x0b\x0c\r", "a"),
        (-4, "one", "b"),
        (-5, "no\xa0break\u2003here \x1c\x85 \x00 😀 ÉÉ", "b"),
        (-6, generate_text(-6, 200_000), "a"),
        (-7, generate_text(-7, 60), "b"),
        (-7, generate_text(-7, 60), "b"),
        (-8, generate_text(-8, 60), None),
        (-8, generate_text(-88, 60), "a"),
        (None, generate_text(-9, 60), "a"),
        (None, None, None),
    ]


def documents(spark, rows) -> DataFrame:
    """Create a multi-partition DataFrame of `DOCUMENTS_SCHEMA` rows, adding a `row_no` key and `COLLIDING_COLUMNS`."""
    numbered_rows = [(row_no, *row) for row_no, row in enumerate(rows)]
    docs_df = make_df(
        spark, numbered_rows, f"row_no int, {DOCUMENTS_SCHEMA}"
    ).repartition(3, "row_no")
    return docs_df.withColumns({name: lit("untouched") for name in COLLIDING_COLUMNS})


def collect_in_order(df: DataFrame, n_rows: int) -> list[dict]:
    """Collect by `row_no`, asserting that each `documents` row appears once and passthrough columns are unchanged."""
    rows = sorted(df.toArrow().to_pylist(), key=lambda row: row["row_no"])
    assert [row["row_no"] for row in rows] == list(range(n_rows))
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    assert all(
        row[name] == "untouched"
        for row in rows
        for name in COLLIDING_COLUMNS
        if name != "Size"
    )
    return rows


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def template_pages(n_pages: int, n_values: int) -> list[str]:
    """Generate 200-word texts that differ only in ten slots, each filled with one of `n_values` values."""
    rng = random.Random(n_pages)
    return [
        " ".join(
            f"slot{n}is{rng.randrange(n_values)}" if n % 20 == 10 else f"w{n}"
            for n in range(200)
        )
        for _ in range(n_pages)
    ]
