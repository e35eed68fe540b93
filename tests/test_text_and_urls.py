import sys
import unicodedata

from pyspark.sql.functions import array

from speechprep.functions.text import WHITE_SPACE, normalize, words
from speechprep.functions.urls import parse_url, repair_url
from tests.helpers import evaluate_expression

NBSP = "\N{NO-BREAK SPACE}"
BASE_URL = "https://storage.example.com/"


def test_whitespace_matches_unicode_separators_and_six_control_characters():
    separators = {
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code))[0] == "Z"
    }
    assert set(WHITE_SPACE) == separators | set("\t\n\v\f\r\x85")


def test_words_splits_only_on_spaces_tabs_and_line_breaks(spark):
    cases = {
        " a\tb\r\n c ": ["a", "b", "c"],
        f"a{NBSP}b\fc": [f"a{NBSP}b\fc"],
        "": [],
        " ": [],
        None: None,
    }
    assert evaluate_expression(spark, words, cases) == cases


def test_normalize_applies_nfc_lowercases_and_collapses_whitespace(spark):
    cases = {
        f" CAFE\N{COMBINING ACUTE ACCENT},{NBSP}\n Bar ": "caf\N{LATIN SMALL LETTER E WITH ACUTE}, bar",
        "\N{DEVANAGARI LETTER QA}": "\N{DEVANAGARI LETTER KA}\N{DEVANAGARI SIGN NUKTA}",
        "a\N{ZERO WIDTH JOINER}b\x1f": "a\N{ZERO WIDTH JOINER}b\x1f",
        f"{NBSP}\t": "",
        "": "",
        None: None,
    }
    assert evaluate_expression(spark, normalize, cases) == cases


def test_repair_url_rewrites_web_prefix_and_path(spark):
    cases = {
        f"{NBSP} {BASE_URL}b/hq_data/hi/1.wav\n": "gs://b/hq/hi/1.wav",
        f"{BASE_URL}b/hq_data/en/1.wav": "gs://b/hq_data/en/1.wav",
        f"{BASE_URL}{BASE_URL}b": "gs://gs://b",
        "gs://b/hq_data/hi/hq_data/hi/x": "gs://b/hq/hi/hq_data/hi/x",
        "http://storage.example.com/b/x.wav": "http://storage.example.com/b/x.wav",
        "   ": "",
        None: None,
    }
    assert evaluate_expression(spark, repair_url, cases) == cases


def test_repair_url_supports_custom_web_prefix(spark):
    cases = {
        "https://files.example.org/b/x": "gs://b/x",
        f"{BASE_URL}b/x": f"{BASE_URL}b/x",
    }
    assert (
        evaluate_expression(
            spark, lambda url: repair_url(url, "https://files.example.org/"), cases
        )
        == cases
    )


def test_parse_url_returns_bucket_and_path_or_error(spark):
    unparsable_urls = (
        f"{BASE_URL}b",
        "gs://b/",
        "gs:///f.wav",
        "GS://b/f",
        "http://storage.example.com/b/f",
        "",
        "see mail",
    )
    cases = {
        f" {BASE_URL}b/p/f.wav?x=%20\t": ["b", "p/f.wav?x=%20", None],
        f"{BASE_URL}b/{BASE_URL}f": ["b", "f", None],
        "gs://b/gs://f": ["b", "gs://f", None],
        "gs://b//": ["b", "/", None],
        None: [None, None, "null_url"],
        **{url: [None, None, "unparsable"] for url in unparsable_urls},
    }
    assert (
        evaluate_expression(spark, lambda url: array(*parse_url(url).values()), cases)
        == cases
    )
