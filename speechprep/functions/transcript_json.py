"""Text extraction from JSON transcript files with inconsistent schemas.

Valid files are parsed in the JVM as `VARIANT` values. That parser accepts trailing content, rejects duplicate keys,
reformats numbers and is lenient about some escapes. Only files that could be affected by these differences
fall back to the strict parser in Python's standard library.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    concat,
    exists,
    is_valid_utf8,
    isnull,
    lit,
    md5,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from speechprep.functions.structs import let

PARSED_SCHEMA = "damage string, is_list boolean, texts array<string>"

# Keys that may hold the text, in priority order.
TEXT_KEYS = ("transcription", "text")

# Serialized JSON values that do not count as text. Zero is handled separately.
FALSY_JSON_VALUES = ("null", "false", '""', "[]", "{}")

# Matches a \u without four hex digits, or an unpaired high or low surrogate.
SUSPECT_ESCAPE_PATTERN = (
    r"(?is)\\u(?:(?![0-9a-f]{4})|d[89ab]..(?!\\ud[c-f])|d[c-f](?<![^\\]\\ud[89ab].{6}))"
)

# Maximum nesting depth of transcript text: list -> object -> value.
TEXT_DEPTH = 3

_LONE_SURROGATE = re.compile("[\ud800-\udfff]")
_JSON_TOKEN_PATTERN = re.compile(r'(?s)"(?:[^"\\]++|\\.?)*+"?|[][{}]|[^][{}"]++')


def try_parse_native(content: Column) -> Column:
    """Parse in the JVM into the same struct as `parse_strictly`, or null if the file is corrupt or needs the fallback.

    The content is wrapped in a JSON array with its own digest as a sentinel second element. Any trailing content
    either invalidates the array or displaces the digest.
    """
    text = content.cast("string")
    digest = md5(content)
    wrapped = try_parse_json(concat(lit("["), text, lit(',"'), digest, lit('"]')))

    def extract_transcript(pair: Column) -> Column:
        value = try_variant_get(pair, "$[0]", "variant")
        segments = try_variant_get(pair, "$[0]", "array<variant>")
        is_object = try_variant_get(value, "$", "map<string, variant>").isNotNull()
        texts = transform(
            coalesce(segments, when(is_object, array(value)), array()), _variant_text
        )

        def build_result(texts: Column) -> Column:
            result = struct(lit(None), segments.isNotNull(), texts).cast(
                f"struct<{PARSED_SCHEMA}>"
            )
            return when(~exists(texts, isnull), result)

        return when(
            try_variant_get(pair, "$[1]", "string") == digest, let(texts, build_result)
        )

    return let(
        when(is_valid_utf8(text) & ~text.rlike(SUSPECT_ESCAPE_PATTERN), wrapped),
        extract_transcript,
    )


def _variant_text(segment: Column) -> Column:
    """Extract a segment's text, which may be empty. Return null for numbers, whose original formatting is lost."""
    values = (try_variant_get(segment, f"$.{key}", "variant") for key in TEXT_KEYS)
    selected_value = coalesce(
        *(when(~to_json(value).isin(*FALSY_JSON_VALUES), value) for value in values),
        segment,
    )

    def cast_to_text(variant: Column) -> Column:
        type_name = substring_index(schema_of_variant(variant), "<", 1)
        has_no_text = type_name.isin("VOID", "ARRAY", "OBJECT")
        return when(type_name.isin("STRING", "BOOLEAN"), variant.cast("string")).when(
            has_no_text, ""
        )

    return let(selected_value, cast_to_text)


class _RawJsonNumber(str):
    """A JSON number that preserves its original formatting. Zero is falsy."""

    def __bool__(self):
        return float(self) != 0


def _reject_constant(name):
    raise ValueError(f"{name} is not standard JSON")


def _extract_text(value) -> str:
    if isinstance(value, dict):
        value = next((value[key] for key in TEXT_KEYS if value.get(key)), None)
    if isinstance(value, bool):
        return json.dumps(value)
    return _LONE_SURROGATE.sub("\ufffd", str(value)) if isinstance(value, str) else ""


def _decode(text: str, decoder: json.JSONDecoder):
    """Decode JSON of any depth. On `RecursionError`, replace containers deeper than `TEXT_DEPTH` with empty lists."""
    try:
        return decoder.decode(text)
    except RecursionError:
        stack = [[]]
    for token in _JSON_TOKEN_PATTERN.findall(text):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            container_json = "".join(stack.pop())
            decoder.decode(container_json)
            stack[-1].append("[]" if len(stack) > TEXT_DEPTH else container_json)
    if len(stack) > 1:
        raise ValueError("a list or an object is never closed")
    return decoder.decode("".join(stack[0]))


def _parse(content: bytes | None, decoder: json.JSONDecoder) -> dict:
    if not content:
        return {"damage": "unreadable" if content is None else "empty_file"}
    try:
        value = _decode(content.decode("utf-8"), decoder)
    except UnicodeDecodeError:
        return {"damage": "not_utf8"}
    except ValueError:
        return {"damage": "bad_json"}
    if isinstance(value, list):
        return {"is_list": True, "texts": [_extract_text(segment) for segment in value]}
    return {
        "is_list": False,
        "texts": [_extract_text(value)] if isinstance(value, dict) else [],
    }


def parse_strictly(content: Column) -> Column:
    """Parse in Python into a struct of `damage` (null if valid), `is_list` and segment `texts`, which may be empty."""

    @arrow_udf(PARSED_SCHEMA)
    def parse_transcripts(contents: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(
            parse_int=_RawJsonNumber,
            parse_float=_RawJsonNumber,
            parse_constant=_reject_constant,
        )
        result_type = pa.struct(
            {
                "damage": pa.string(),
                "is_list": pa.bool_(),
                "texts": pa.list_(pa.string()),
            }
        )
        return pa.array(
            [_parse(raw_bytes, decoder) for raw_bytes in contents.to_pylist()],
            result_type,
        )

    return parse_transcripts(content)
