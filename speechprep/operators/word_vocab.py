"""Word-level vocabulary. It grows with the corpus, so id assignment and encoding use shuffles, not broadcasts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from speechprep.functions.text import words
from speechprep.operators.numbering import number_rows
from speechprep.operators.skew import salted_join
from speechprep.operators.tokenizer import BOS, EOS, PAD, UNKNOWN

# Special tokens, ordered by token id.
SPECIAL_TOKENS = (PAD, UNKNOWN, BOS, EOS)


def build_vocab(df: DataFrame, text_col: str) -> DataFrame:
    """Build a vocabulary table of `token`, `token_id`, `is_special` and `n_uses`.

    Ids are assigned to special tokens first, then to all words by descending frequency.
    """
    word_counts = (
        df.select(explode(words(col(text_col))).alias("token"))
        .filter(~col("token").isin(*SPECIAL_TOKENS))
        .groupBy("token")
        .agg(count("*").alias("n_uses"))
    )
    word_tokens = number_rows(word_counts, [desc("n_uses"), "token"]).select(
        "token",
        (col("position") + len(SPECIAL_TOKENS)).alias("token_id"),
        lit(False).alias("is_special"),
        "n_uses",
    )
    special_tokens = df.sparkSession.range(1, numPartitions=1).select(
        posexplode(lit(list(SPECIAL_TOKENS))).alias("token_id", "token"),
        lit(True).alias("is_special"),
        lit(0).alias("n_uses"),
    )
    return word_tokens.unionByName(special_tokens)


def encode_words(
    df: DataFrame, key_col: str, text_col: str, vocab: DataFrame
) -> DataFrame:
    """Encode each non-null text as `word_ids` wrapped in BOS and EOS. `key_col` must be unique.

    Also returns `n_words` and the out-of-vocabulary count `n_unknown`.
    """
    occurrences = df.filter(col(text_col).isNotNull()).select(
        key_col, posexplode_outer(words(col(text_col))).alias("place", "token")
    )
    word_tokens = vocab.filter(~col("is_special")).select("token", "token_id")
    word_id = coalesce("token_id", lit(SPECIAL_TOKENS.index(UNKNOWN))).alias("id")
    word_ids = sort_array(
        collect_list(when(col("token").isNotNull(), struct("place", word_id)))
    )["id"]
    return (
        salted_join(occurrences, word_tokens, ["token"], [key_col], "left")
        .groupBy(key_col)
        .agg(
            concat(
                lit([SPECIAL_TOKENS.index(BOS)]),
                word_ids,
                lit([SPECIAL_TOKENS.index(EOS)]),
            ).alias("word_ids"),
            count("token").cast("int").alias("n_words"),
            (count("token") - count("token_id")).cast("int").alias("n_unknown"),
        )
    )
