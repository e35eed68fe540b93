import posixpath
import re
from urllib.parse import unquote, urlsplit

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from speechprep.errors import InputError
from speechprep.llm import queries, url_filter
from speechprep.llm.queries import SITE_POLICY
from speechprep.llm.wildcards import GlobAutomaton, escape
from tests.helpers import collect_by_key, make_df, get_executed_plan, read_table_rows

GLOB_TO_REGEX = {
    "**": ".*",
    "*": "[^/]*",
    "?": "[^/]",
    "[a-b/]": "[a-b/]",
    "[!a]": "[^a]",
    r"\*": r"\*",
    ".": r"\.",
}
GLOB_TO_REGEX |= {letter: letter for letter in "ab/é"}
GLOBS = url_filter.LOW_VALUE_GLOBS
RULES = [*url_filter.build_site_rules(SITE_POLICY), *url_filter.build_low_value_rules()]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(list(GLOB_TO_REGEX)), max_size=6), max_size=40),
    st.lists(st.text("ab/é*.😀\n", max_size=6), max_size=30),
)
def test_globs_match_equivalent_regexes(globs, texts):
    patterns = (
        "".join(map(GLOB_TO_REGEX.get, glob)).replace("[^/]*[^/]*", ".*")
        for glob in globs
    )
    regexes = [re.compile(pattern, re.DOTALL) for pattern in patterns]
    expected = [
        next((n for n, regex in enumerate(regexes) if regex.fullmatch(text)), -1)
        for text in texts
    ]
    automaton = GlobAutomaton.compile(["".join(glob) for glob in globs])
    assert (
        automaton.first_matches([text.encode() for text in texts]).tolist() == expected
    )


def test_patterns_span_machine_word_boundaries():
    literals = [f"[{n}]*?" * 30 for n in range(20)]
    automaton = GlobAutomaton.compile([escape(literal) for literal in literals])
    assert automaton.n_words > 40
    texts = [
        text.encode()
        for text in (*literals, literals[3][:-1], literals[3] + literals[4])
    ]
    assert automaton.first_matches(texts).tolist() == [*range(20), -1, -1]


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.ORG/es/a?b#c": (
            "www.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://casino.org/": ("casino.org", "/", "org/", "allow"),
        "http://casino.net/": ("casino.net", "/", None, "block"),
        "http://a.net/casino/x.com/de/": ("a.net", "/casino/x.com/de/", None, "allow"),
        "x://com/de/" + "é" * 5000: ("com", "/de/" + "é" * 5000, "com/de/", "block"),
        "http://example.org?u=http://a.com/de/": ("example.org", "", None, "allow"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = make_df(
        spark,
        [(url, 1, 2, 3) for url in expected] * 2,
        "url string, HOST int, verdict int, derived int",
    )
    classified_df = url_filter.classify_urls(pages_df, RULES)
    assert "Exchange" not in get_executed_plan(classified_df)
    rows = classified_df["url", "derived", "host", "path", "rule", "verdict"].collect()
    assert rows == [(url, 3, *outcome) for url, outcome in expected.items()] * 2


OBFUSCATED_URLS = [
    "http://a.net/x.EXE",
    "http://a.net/%77p-admin/",
    "http://a.net//wp-admin/",
    "http://a.net/./wp-admin/",
    "http://a.net/b/../../wp-admin/.",
    "http://a.net\\wp-admin\\",
    "http://a.xxx",
    "http://a.xxx.:80/",
    "http://u@ads.a.net",
    "http://%41ds.a.net/",
]
BENIGN_URLS = [
    "http://casino@a.net/",
    "http://a.net/wp-admin/../b",
    "http://a.net/x.exe/",
    "http://a.net/?x.exe",
]


def expected_verdict(url: str | None) -> tuple[str | None, str]:
    parts = urlsplit(url if "://" in (url or "") else "")
    for verdict, site in sorted(SITE_POLICY, key=lambda rule: -len(rule[1])):
        domain, _, path_prefix = site.partition("/")
        if f".{parts.netloc.lower()}".endswith(f".{domain}") and parts.path.startswith(
            f"/{path_prefix}"
        ):
            return site, verdict
    parts = urlsplit(parts.geturl().replace("\\", "/"))
    path = unquote(parts.path).lower()
    path = posixpath.normpath(f"/{path.lstrip('/')}").rstrip("/") + "/" * (
        posixpath.basename(path) in ("", ".", "..")
    )
    canonical_url = f".{unquote(parts.hostname or '').lower().strip('.')}{path}"
    patterns = (
        re.sub(
            r"\[.*?]|\*\*|[*.]",
            lambda match: GLOB_TO_REGEX.get(match[0], match[0]),
            glob,
        )
        for glob in GLOBS
    )
    return None, (
        "block"
        if any(re.fullmatch(pattern, canonical_url) for pattern in patterns)
        else "allow"
    )


def test_blocks_obfuscated_urls_and_allows_benign_urls(spark):
    rows = url_filter.classify_urls(
        make_df(spark, zip(OBFUSCATED_URLS + BENIGN_URLS), "url string"), RULES
    ).collect()
    assert [row.verdict for row in rows] == ["block"] * len(OBFUSCATED_URLS) + [
        "allow"
    ] * len(BENIGN_URLS)
    assert all((row.rule, row.verdict) == expected_verdict(row.url) for row in rows)


def test_url_verdicts_on_stored_pages(spark, data_dir):
    actual = collect_by_key(queries.url_verdicts(spark, data_dir), "page_id")
    expected = {
        page["page_id"]: expected_verdict(page["url"])
        for page in read_table_rows(data_dir, "pages")
    }
    assert {
        page_id: (row["rule"], row["verdict"]) for page_id, row in actual.items()
    } == expected


def test_matches_very_long_urls_in_batch_of_short_urls():
    texts = [b".a/b.exe"] * 40 + [
        b".a/" + b"x" * 200_000 + suffix for suffix in (b".zip", b".zip ")
    ]
    expected = [GLOBS.index("*/**.exe")] * 40 + [GLOBS.index("*/**.zip"), -1]
    assert GlobAutomaton.compile(GLOBS).first_matches(texts).tolist() == expected


def test_reads_rules_from_table(spark):
    rows = [
        (1, "allow", "**", "all"),
        (2, "allow", "*.b/ok/**", "ok"),
        (1, "block", "*.b/**", "b"),
        (9, None, None),
    ]
    rules_df = make_df(
        spark, rows, "priority int, verdict string, glob string, name string"
    )
    pages_df = make_df(
        spark, [("x://a.b/OK/",), ("x://a.b:1",), ("x://c",)], "url string"
    )
    classified_df = url_filter.classify_urls(pages_df, url_filter.read_rules(rules_df))
    assert [row.rule for row in classified_df.collect()] == ["ok", "b", "all"]
    with pytest.raises(InputError, match="several passes"):
        url_filter.read_rules(rules_df, max_glob_bytes=10)


def test_domain_only_rule_with_default_verdict(spark):
    pages_df = make_df(spark, [("a://b.C",), ("a://c/d",), ("a://cc",)], "url string")
    classified_df = url_filter.classify_urls(
        pages_df, url_filter.build_site_rules([("allow", "C")]), default="block"
    )
    assert [row.verdict for row in classified_df.collect()] == [
        "allow",
        "allow",
        "block",
    ]


def test_empty_rules_or_pages(spark):
    assert (
        url_filter.classify_urls(make_df(spark, [("a://b/",)], "url string"), [])
        .first()
        .verdict
        == "allow"
    )
    assert (
        url_filter.classify_urls(make_df(spark, [], "url string"), RULES).collect()
        == []
    )


def test_rejects_unknown_verdict():
    with pytest.raises(InputError, match="verdict"):
        url_filter.UrlRule("deny", "**")
