"""Subword encoding and decoding using a vocabulary table of `token`, `token_id` and `is_special`.

A token's id is also its BPE merge rank. Vocabularies ship with a model and do not grow with the corpus,
so they are normally broadcast. Those that exceed the size limit are joined instead.
"""

from __future__ import annotations

import functools
import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    flatten,
    from_json,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from speechprep.errors import InputError
from speechprep.functions.labels import GENERATION_LIMIT
from speechprep.functions.numbers import next_prime, safe_divide
from speechprep.functions.subwords import CHUNK_PATTERN, bpe_merge
from speechprep.functions.text import word_count
from speechprep.operators.skew import salted_join

PAD = "<pad>"
UNKNOWN = "<unk>"
BOS = "<bos>"
EOS = "<eos>"

# Prefix of every label sequence: the start, language and task tokens.
PROMPT = (BOS, "<hi>", "<transcribe>")

MAX_BROADCAST_TOKENS = 300_000


class Tokenizer(ABC):
    def __init__(self, special_tokens: pa.Table):
        self._special_ids = _ids_by_token(special_tokens)

    @staticmethod
    def load(
        vocab: DataFrame, max_broadcast_tokens: int = MAX_BROADCAST_TOKENS
    ) -> Tokenizer:
        """Build a tokenizer, broadcasting `vocab` if its row count is within the limit, regardless of its id range."""
        vocab = vocab.select("token", col("token_id").cast("int"), "is_special")
        if (n_rows := vocab.count()) <= max_broadcast_tokens:
            table = vocab.toArrow()
            n_distinct = [
                pc.count_distinct(table[name]).as_py() for name in ("token", "token_id")
            ]
        else:
            table, n_distinct = (
                None,
                vocab.agg(count_distinct("token"), count_distinct("token_id")).first(),
            )
        if min(n_distinct) < n_rows:
            raise InputError(
                "every row of the vocabulary needs a token and an id of its own"
            )
        return JoinedTokenizer(vocab) if table is None else BroadcastTokenizer(table)

    def id_of(self, special_token: str) -> int:
        if special_token not in self._special_ids:
            raise InputError(f"the vocabulary lacks the special token {special_token}")
        return self._special_ids[special_token]

    def encode(self, df: DataFrame, text_col: str, into: str = "labels") -> DataFrame:
        """Encode `text_col` as token ids between the prompt and EOS, without truncation. Nulls are preserved."""
        prefix = lit([self.id_of(token) for token in PROMPT])
        suffix = lit([self.id_of(EOS)])
        return self.pieces(df, text_col, into).withColumn(
            into, concat(prefix, into, suffix)
        )

    def length_bound(self) -> Callable[[str], int]:
        """Return an executor-side function that gives a lower bound on a text's encoded length, excluding EOS."""
        return lambda text: len(PROMPT) + len(CHUNK_PATTERN.findall(text))

    @abstractmethod
    def pieces(self, df: DataFrame, text_col: str, into: str) -> DataFrame:
        """Add the subword ids of `text_col`, without the prompt or EOS."""

    @abstractmethod
    def decode(self, df: DataFrame, **ids_cols: str) -> DataFrame:
        """Decode each token id column into a text column, skipping special tokens and out-of-vocabulary ids."""


class BroadcastTokenizer(Tokenizer):
    """Tokenizer that ships the vocabulary with its tasks to avoid a shuffle."""

    def __init__(self, vocab: pa.Table):
        super().__init__(vocab.filter(vocab["is_special"]))
        self._ranks = _ids_by_token(vocab.filter(pc.invert(vocab["is_special"])))

    def length_bound(self) -> Callable[[str], int]:
        ranks = self._ranks
        return lambda text: len(PROMPT) + sum(
            len(bpe_merge(chunk, ranks)) for chunk in CHUNK_PATTERN.findall(text)
        )

    def pieces(self, df: DataFrame, text_col: str, into: str) -> DataFrame:
        ranks = self._ranks
        unknown_id = self.id_of(UNKNOWN)

        @arrow_udf("array<int>")
        def encode_subwords(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = _build_encoder(ranks, unknown_id)
            for texts in batches:
                yield pa.array(map(encode, texts.to_pylist()), pa.list_(pa.int32()))

        return df.withColumn(into, encode_subwords(text_col))

    def decode(self, df: DataFrame, **ids_cols: str) -> DataFrame:
        id_to_token = _build_token_lookup(
            {token_id: token for token, token_id in self._ranks.items()}
        )

        def decode_ids(ids_col):
            return _concat_tokens(ids_col, transform(ids_col, id_to_token))

        return df.withColumns(
            {name: decode_ids(ids_col) for name, ids_col in ids_cols.items()}
        )


class JoinedTokenizer(Tokenizer):
    """Tokenizer that joins each distinct text or id list to the vocabulary, so no task loads the full vocabulary."""

    def __init__(self, vocab: DataFrame):
        super().__init__(
            vocab.filter(
                col("is_special") & col("token").isin(PAD, UNKNOWN, *PROMPT, EOS)
            ).toArrow()
        )
        self._plain = vocab.filter(~col("is_special")).drop("is_special")

    def pieces(self, df: DataFrame, text_col: str, into: str) -> DataFrame:
        unknown_id = self.id_of(UNKNOWN)
        max_len = self._plain.agg(F.max(F.length("token"))).first()[0] or 1

        def substrings_at(start):
            return transform(
                sequence(lit(1), lit(max_len)),
                lambda length: substr(text_col, start, length),
            )

        @arrow_udf("array<int>")
        def encode_subwords(texts: pa.Array, tokens: pa.Array) -> pa.Array:
            vocabs = (
                {entry["token"]: entry["token_id"] for entry in entries or ()}
                for entries in tokens.to_pylist()
            )
            ids = (
                _build_encoder(ranks, unknown_id)(text)
                for ranks, text in zip(vocabs, texts.to_pylist())
            )
            return pa.array(ids, pa.list_(pa.int32()))

        substrings = array_distinct(
            flatten(transform(sequence(lit(1), F.length(text_col)), substrings_at))
        )
        tokens_df = self._with_tokens(df, text_col, substrings, "token")
        return tokens_df.withColumn(into, encode_subwords(text_col, "_tokens")).drop(
            "_tokens"
        )

    def decode(self, df: DataFrame, **ids_cols: str) -> DataFrame:
        for name, ids_col in ids_cols.items():
            text = _concat_tokens(ids_col, col("_tokens.token"))
            df = (
                self._with_tokens(df, ids_col, col(ids_col), "token_id")
                .withColumn(name, text)
                .drop("_tokens")
            )
        return df

    def _with_tokens(
        self, df: DataFrame, source_col: str, candidates: Column, join_key: str
    ) -> DataFrame:
        """Add `_tokens`, the vocabulary entries matching the `candidates` from `source_col`, in candidate order."""
        hashed = df.withColumn("_digest", sha2(to_json(struct(source_col)), 256))
        distinct_sources = hashed.select("_digest", source_col).distinct()
        exploded_candidates = distinct_sources.select(
            "_digest", posexplode(candidates).alias("place", join_key)
        )
        matched_tokens = (
            salted_join(exploded_candidates, self._plain, [join_key], ["_digest"])
            .groupBy("_digest")
            .agg(
                sort_array(collect_list(struct("place", "token", "token_id"))).alias(
                    "_tokens"
                )
            )
        )
        return salted_join(
            hashed, matched_tokens, ["_digest"], df.columns, "left"
        ).drop("_digest")


def _build_token_lookup(tokens: Mapping[int, str]) -> Callable[[Column], Column]:
    """Build an id-to-token lookup that returns null for unknown ids.

    Uses constant arrays because Spark map lookups are linear scans. Low ids index an array directly.
    The rest are bucketed into small maps by id modulo a prime.
    """

    def to_literal(values: list, schema: str) -> Column:
        return from_json(lit(json.dumps(values, ensure_ascii=False)), schema)

    n_low = 2 * len(tokens)
    low = to_literal(
        [tokens.get(token_id) for token_id in range(n_low)], "array<string>"
    )
    high_ids = [token_id for token_id in tokens if not 0 <= token_id < n_low]
    if not high_ids:
        return lambda token_id: get(low, token_id)
    buckets = [{} for _ in range(next_prime(len(high_ids)))]
    for token_id in high_ids:
        buckets[token_id % len(buckets)][token_id] = tokens[token_id]
    high = to_literal(buckets, "array<map<string, string>>").cast(
        "array<map<int, string>>"
    )
    return lambda token_id: coalesce(
        get(low, token_id), get(high, pmod(token_id, lit(len(buckets))))[token_id]
    )


def _concat_tokens(ids_col: str, tokens: Column) -> Column:
    return when(col(ids_col).isNotNull(), concat_ws("", tokens))


def _ids_by_token(vocab: pa.Table) -> dict[str, int]:
    return dict(zip(vocab["token"].to_pylist(), vocab["token_id"].to_pylist()))


def _build_encoder(
    ranks: Mapping[str, int], unknown_id: int
) -> Callable[[str | None], list[int] | None]:
    @functools.lru_cache(maxsize=2**17)
    def encode_chunk(chunk):
        return [ranks.get(subword, unknown_id) for subword in bpe_merge(chunk, ranks)]

    def encode(text):
        return (
            None
            if text is None
            else [
                id_
                for chunk in CHUNK_PATTERN.findall(text)
                for id_ in encode_chunk(chunk)
            ]
        )

    return encode


def compute_vocab_coverage(
    df: DataFrame, text_col: str, tokenizer: Tokenizer, group_cols: list[str]
) -> DataFrame:
    """Compute vocabulary coverage per group: subwords per word, unknown tokens and labels over the length limit."""
    n_subwords = array_size("pieces")
    n_unknown = n_subwords - array_size(
        array_remove("pieces", tokenizer.id_of(UNKNOWN))
    )
    return (
        tokenizer.pieces(
            df.filter(col(text_col).isNotNull()).select(*group_cols, text_col),
            text_col,
            "pieces",
        )
        .groupBy(group_cols)
        .agg(
            count("*").alias("n_utterances"),
            F.sum(n_subwords).alias("n_pieces"),
            F.sum(n_unknown).alias("n_unknown"),
            count_if(n_unknown > 0).alias("n_lossy"),
            count_if(n_subwords + len((*PROMPT, EOS)) > GENERATION_LIMIT).alias(
                "n_over_limit"
            ),
            safe_divide(F.sum(n_subwords), F.sum(word_count(col(text_col)))).alias(
                "pieces_per_word"
            ),
        )
    )
