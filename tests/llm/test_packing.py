import math
import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from speechprep.errors import InputError
from speechprep.llm import packing, queries, tokens
from speechprep.llm.tokens import text_encoder, tokenize_pieces
from tests.helpers import make_df, collect_rows, read_table_rows
from tests.llm.corpus import documents, edge_case_rows, generate_text

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "'s",
    "'",
    "e\u0301",
    "\u0301",
    "İ",
    "Σ",
    "ß",
    "É",
    "Ab",
    "1",
    ".",
    "!?",
]
EDGE_CASE_FRAGMENTS += [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\xa0",
    "\x85",
    "\x00" * 24,
    "a" * 23,
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.tokenizer_path())


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def sequence_lengths(pieces: list[dict]) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    return list(lengths.values())


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_text_encoder_matches_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "N_SLOTS", 16)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encode = text_encoder(tokenizer)

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(
                st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
            ).map("".join),
            min_size=1,
        )
    )
    def check(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (
            encode(pa.array(texts)).to_pylist()
            == encode(pa.array(texts)).to_pylist()
            == expected
        )

    check()


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(fill_levels) -> int:
        return sum(
            count**2 for level, count in Counter(fill_levels).items() if 0 < level < 20
        )

    packer = packing.SumOfSquaresPacker(20)
    fill_levels = Counter()
    for length in random.Random(0).choices(range(1, 21), k=300):
        candidates = [
            seq_id
            for seq_id in range(len(fill_levels) + 1)
            if fill_levels[seq_id] + length <= 20
        ]
        min_cost = min(
            sum_of_squares((fill_levels + Counter({seq_id: length})).values())
            for seq_id in candidates
        )
        sequence_id, offset = packer.place(length)
        assert offset == fill_levels[sequence_id]
        fill_levels[sequence_id] += length
        assert sum_of_squares(fill_levels.values()) == min_cost
    with pytest.raises(InputError, match="21 tokens"):
        packer.place(21)


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    rows = [(n, generate_text(n, n % 70)) for n in range(200)] + [
        (200, "a " * 63),
        (201, "a " * 64),
        *edge_case_rows(),
    ]
    pieces_df = tokenize_pieces(
        documents(spark, rows), queries.tokenizer_path(), max_tokens=64, end_id=1
    )
    packed_df = packing.pack_pieces(pieces_df, max_tokens=64, n_pools=3).cache()
    pieces = sorted(collect_rows(packed_df), key=lambda piece: piece["piece"])
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_rows(packing.assemble_sequences(packed_df))
    }
    packed_df.unpersist()
    assert max(sequence_lengths(pieces)) == 64

    restored = defaultdict(bytearray)
    for piece in pieces:
        assert (
            4 * piece["start"]
            == len(restored[piece["row_no"]])
            == 4 * 64 * piece["piece"]
        )
        restored[piece["row_no"]] += sequences[piece["sequence_id"]][
            4 * piece["offset"] :
        ][: 4 * piece["length"]]
    encodings = tokenizer.encode_batch_fast(
        [row[1] or "" for row in rows], add_special_tokens=False
    )
    assert restored == {
        row_no: pack_ids([*encoding.ids, 1])
        for row_no, encoding in enumerate(encodings)
    }


def test_ten_pools_pack_within_one_percent_of_lower_bound(spark):
    rng = random.Random(0)
    lengths = [min(int(rng.lognormvariate(6, 1.2)) + 1, 4096) for _ in range(20_000)]
    pieces_df = make_df(spark, enumerate(lengths), "doc_id bigint, length bigint")
    assert packing.plan_pools(pieces_df, 2000) == (10, False)
    packed_lengths = sequence_lengths(
        collect_rows(packing.pack_pieces(pieces_df, 4096, 10))
    )
    assert (sum(packed_lengths), max(packed_lengths)) == (sum(lengths), 4096)
    assert len(packed_lengths) <= 1.01 * sum(lengths) / 4096


def test_skewed_duplicate_rows_are_distributed_across_pools(spark):
    rows = [(n, generate_text(n, n % 9), "a") for n in range(200)] + [
        (None, "one and the same", "a")
    ] * 100
    docs_df = documents(spark, rows).select("doc_id", "text")
    assert packing.plan_pools(docs_df, 50) == (6, True)
    assert packing.plan_pools(docs_df.dropna(), 50) == (4, False)

    pieces, coalesced_pieces = (
        collect_rows(
            packing.pack_documents(
                df, queries.tokenizer_path(), 64, 1, documents_per_pool=50
            ).drop("ids")
        )
        for df in (docs_df, docs_df.coalesce(1))
    )
    assert sorted(map(str, pieces)) == sorted(map(str, coalesced_pieces))
    assert Counter(
        piece["doc_id"] for piece in pieces if piece["piece"] == 0
    ) == Counter(row[0] for row in rows)
    assert max(sequence_lengths(pieces)) == 64
    assert (
        max(
            Counter(
                piece["sequence_id"] % 6 for piece in pieces if piece["doc_id"] is None
            ).values()
        )
        == 17
    )


def test_empty_input(spark):
    assert (
        packing.pack_documents(
            documents(spark, []), queries.tokenizer_path(), 64, 1
        ).collect()
        == []
    )


def test_packed_sequences_on_stored_documents(spark, data_dir, tokenizer):
    pieces = collect_rows(queries.packed_sequences(spark, data_dir))
    expected = []
    for doc in read_table_rows(data_dir, "documents"):
        ids = [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), 4096):
            piece_ids = ids[start : start + 4096]
            expected.append(
                (
                    doc["doc_id"],
                    start // 4096,
                    start,
                    len(piece_ids),
                    zlib.crc32(pack_ids(piece_ids)),
                )
            )
    assert sorted(tuple(piece.values())[:5] for piece in pieces) == sorted(expected)
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 4096
    assert len(lengths) <= math.ceil(1.01 * sum(lengths) / 4096)
