"""Tokenize full texts with a `tokenizers` file and split the ids into pieces that fit a training sequence."""

import functools
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, explode, make_valid_utf8, octet_length
from tokenizers import Tokenizer

from speechprep.llm.arrays import Words, mix, release_memory, iter_text_chunks
from speechprep.llm.documents import with_derived_columns

ID_TYPE = np.dtype("<u4")
ID_LIST_TYPE = pa.list_(pa.uint32())

# A slot of the word cache takes 40 bytes if ids fit into 16 bits, so a Python worker's cache is at most 64 MB.
N_SLOTS = 1_600_000
KEY_BYTES = 24
IDS_PER_SLOT = 7
KEY_TYPE = np.dtype(("u8", KEY_BYTES // 8))

LETTERS = "".join(
    letter
    for letter in map(chr, [*range(0x80), *range(0xC0, 0x100)])
    if letter.isalpha()
)
PUNCTUATION_MARKS = '.,;:!?")*#$%&'
PLAIN_WORD_PATTERN = f"^[{LETTERS}]+[{PUNCTUATION_MARKS}]{{0,8}}$"

# Word-level encoding is used only if it produces the same ids as full-text encoding on this text.
PROBE_TEXT = f" It's 2024, isn't\tit?  Straße;\n\nÉté. (a-b) {LETTERS}{PUNCTUATION_MARKS[:8]} {' '.join(LETTERS)}: "


def text_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that encodes texts as token ids, without added special tokens, truncation or padding."""
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode_full = functools.partial(_encode_full_texts, tokenizer)
    if (
        getattr(tokenizer.model, "end_of_word_suffix", None)
        and tokenizer.normalizer
        and tokenizer.pre_tokenizer
    ):
        encode_by_word = _WordEncoder(tokenizer).encode
        if encode_by_word(pa.array([PROBE_TEXT])) == encode_full(
            pa.array([PROBE_TEXT])
        ):
            return encode_by_word
    return encode_full


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    return pa.array(
        [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ],
        ID_LIST_TYPE,
    )


class _WordEncoder:
    """Caching encoder for tokenizers that mark word ends and drop whitespace, so per-word ids can be concatenated.

    Normalization and pre-tokenization dominate tokenizer run time. Words repeat, so their ids are stored in a
    direct-mapped cache, where a hash collision evicts the previous entry. Words of Latin letters need no
    pre-tokenization, so on a cache miss they are passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer):
        id_type = np.min_scalar_type(max(tokenizer.get_vocab().values()))
        self.slots = np.zeros(
            N_SLOTS,
            [("key", KEY_TYPE), ("n_ids", "i2"), ("ids", id_type, IDS_PER_SLOT)],
        )
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        split = tokenizer.pre_tokenizer.pre_tokenize_str
        normalize = tokenizer.normalizer.normalize_str
        self.spelling = [
            "".join(part for part, _ in split(normalize(chr(code))))
            for code in range(0x100)
        ]
        self.spelling[ord(" ")] = " "
        self.mark_ids = functools.lru_cache(1024)(
            lambda suffix: tokenizer.encode(suffix, add_special_tokens=False).ids
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = Words.of(texts)
        ids = self._look_up(words.vocabulary.cast(pa.string())).take(words.codes)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _look_up(self, words: pa.StringArray) -> pa.ListArray:
        # The cache key is the space-padded word. The truncated key of an oversized word never matches a stored key.
        padded = pc.binary_slice(
            pc.ascii_rpad(words, KEY_BYTES).cast(pa.binary()), 0, KEY_BYTES
        )
        keys = np.frombuffer(padded.buffers()[2], KEY_TYPE, len(words))
        slot_indices = mix(mix(mix(keys[:, 0]) + keys[:, 1]) + keys[:, 2]) % N_SLOTS
        stored = self.slots.take(slot_indices)
        is_hit = (stored["key"] == keys).all(axis=1) & (stored["n_ids"] > 0)
        n_ids = stored["n_ids"] * is_hit
        cached = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(n_ids)),
            stored["ids"][_slot_mask(n_ids)].astype(ID_TYPE),
        )

        misses = np.flatnonzero(~is_hit)
        is_plain = np.asarray(
            pc.match_substring_regex(words.take(misses), PLAIN_WORD_PATTERN)
        )
        plain_misses = misses[is_plain]
        other_misses = misses[~is_plain]
        parts = [
            self._encode_plain(words.take(plain_misses)),
            _encode_full_texts(self.tokenizer, words.take(other_misses)),
        ]
        misses = np.append(plain_misses, other_misses)
        computed = pa.concat_arrays(parts)
        lengths = computed.value_lengths().to_numpy()
        is_cacheable = (lengths <= IDS_PER_SLOT) & (
            pc.binary_length(words).to_numpy()[misses] < KEY_BYTES
        )
        entries = np.zeros(is_cacheable.sum(), self.slots.dtype)
        entries["key"], entries["n_ids"] = (
            keys[misses[is_cacheable]],
            lengths[is_cacheable],
        )
        entries["ids"][_slot_mask(lengths[is_cacheable])] = computed.filter(
            is_cacheable
        ).flatten()
        self.slots.put(slot_indices[misses[is_cacheable]].astype(np.intp), entries)

        source_indices = np.arange(len(words))
        source_indices[misses] = len(words) + np.arange(len(misses))
        return pa.concat_arrays([cached, computed]).take(source_indices)

    def _encode_plain(self, words: pa.StringArray) -> pa.ListArray:
        stems = (
            " ".join(np.asarray(pc.ascii_rtrim(words, PUNCTUATION_MARKS)))
            .translate(self.spelling)
            .split(" ")
        )
        punctuation_ids = map(self.mark_ids, np.asarray(pc.utf8_ltrim(words, LETTERS)))
        tokenized = zip(map(self.model.tokenize, stems), punctuation_ids)
        return pa.array(
            (
                [token.id for token in tokens] + suffix_ids
                for tokens, suffix_ids in tokenized
            ),
            ID_LIST_TYPE,
        )


def _slot_mask(n_ids: np.ndarray) -> np.ndarray:
    return np.arange(IDS_PER_SLOT) < n_ids[:, None]


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id` and emit one row per piece of `max_tokens` ids; the last may be shorter.

    `text` is replaced by `piece` (zero-based), `start` (token offset in the document), `length` and `ids`
    (little-endian uint32). A null or empty text produces one piece containing `end_id`. Rows are processed
    independently, without deduplication. The tokenizer file is needed only on the driver.
    """
    # Workers reuse a broadcast value across tasks, so storing the encoder in it also preserves the word cache.
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def split_into_pieces(text_ids: pa.ListScalar) -> list[tuple[int, bytes]]:
        ids = np.append(text_ids.values, end_id).astype(ID_TYPE)
        return list(
            enumerate(
                ids[start : start + max_tokens].tobytes()
                for start in range(0, len(ids), max_tokens)
            )
        )

    def tokenize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if "encode" not in broadcast.value:
            release_memory()
            broadcast.value["encode"] = text_encoder(
                Tokenizer.from_str(broadcast.value["definition"])
            )
        arrow_type = pa.list_(pa.struct([("piece", pa.int32()), ("ids", pa.binary())]))
        for texts in batches:
            for chunk in iter_text_chunks(texts):
                yield pa.array(
                    [
                        split_into_pieces(ids)
                        for ids in broadcast.value["encode"](chunk)
                    ],
                    arrow_type,
                )

    def build_piece_columns(piece_struct: Column) -> dict[str, Column]:
        return {
            "piece": piece_struct.piece,
            "start": piece_struct.piece.cast("bigint") * max_tokens,
            "length": (octet_length(piece_struct.ids) / ID_TYPE.itemsize).cast(
                "bigint"
            ),
            "ids": piece_struct.ids,
        }

    tokenize_udf = arrow_udf(
        tokenize_batches, "array<struct<piece int, ids binary>>"
    ).asNondeterministic()
    tokenized = docs.withColumn("text", tokenize_udf(make_valid_utf8("text")))
    return with_derived_columns(tokenized, explode("text"), build_piece_columns).drop(
        "text"
    )
