"""Word tokenization and normalization of transcript text."""

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_size, arrow_udf, btrim, lit, regexp_extract_all

# The code points with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

WORD_SEPARATORS = " \t\r\n"


def strip(text: Column) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def words(text: Column) -> Column:
    """Split text into non-empty words on spaces, tabs and line breaks. Non-breaking spaces are not separators."""
    return regexp_extract_all(text, lit(f"[^{WORD_SEPARATORS}]+"), 0)


def word_count(text: Column) -> Column:
    return array_size(words(text))


def normalize(text: Column) -> Column:
    """Apply Unicode NFC, lowercase, then collapse and trim whitespace. Uses a UDF because Spark has no built-in NFC."""
    whitespace_pattern = re.compile(f"[{WHITE_SPACE}]+")

    @arrow_udf("string")
    def normalize_batch(texts: pa.Array) -> pa.Array:
        normalized_texts = [
            raw_text
            and whitespace_pattern.sub(
                " ", unicodedata.normalize("NFC", raw_text).lower()
            ).strip(" ")
            for raw_text in texts.to_pylist()
        ]
        return pa.array(normalized_texts, pa.string())

    return normalize_batch(text)
