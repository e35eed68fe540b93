"""Allow or block URLs using glob rules, all matched in one pass by a single automaton. The job is map-only.

Globs are matched against the `canonical` URL, so equivalent forms of a URL cannot bypass them. It consists of a dot,
the host and the path, without scheme, user, port, query or fragment. The leading dot lets `*.example.org/**` match a
domain and all its subdomains, but not `badexample.org`.
"""

import re
import string
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import batched
from urllib.parse import unquote_to_bytes

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    desc,
    lit,
    octet_length,
    regexp_extract,
    translate,
)

from speechprep.errors import InputError
from speechprep.functions.numbers import total
from speechprep.llm.arrays import as_bytes, map_texts
from speechprep.llm.documents import with_derived_columns
from speechprep.llm.wildcards import GlobAutomaton, escape

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Number of machine words of automaton state that a task holds in memory at once.
STATE_WORDS = 2**18

# Each glob byte adds one bit of automaton state, and every task holds the automaton in memory.
MAX_GLOB_BYTES = 500_000

# Hosts and paths that are seldom worth training on: advertising, spam, gambling, adult sites, logins and binaries.
LOW_VALUE_GLOBS = (
    "*.ads[.-]**",
    "*.adserver*.**",
    "*[.-]spam[.-]**",
    "*casino**",
    "*[.-]porn**",
    "*.xxx[./-]**",
    "*/wp-admin/**",
    "**/wp-login.php",
    "*/**.exe",
    "*/**.zip",
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule. `name` is written to the `rule` column when this rule determines a URL's verdict.

    The glob is matched against the lowercase `canonical` URL, or the uncanonicalized host and path if `as_written`.
    """

    verdict: str
    glob: str
    name: str | None = None
    as_written: bool = False

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise InputError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")


def build_site_rules(entries: Iterable[tuple[str, str]]) -> list[UrlRule]:
    """Rules from entries such as `("block", "example.org/es/")`, for a host, its subdomains and a start of the path.

    They take the path as it is written, and are ordered so that the longest wins, and `block` among equally long ones.
    """
    rules = []
    for verdict, site in sorted(
        entries, key=lambda entry: (-len(entry[1]), entry[0] != BLOCK, entry[1])
    ):
        host, slash, path = site.partition("/")
        path_glob = f"/{escape(path)}**"
        for suffix in [path_glob] if slash else [path_glob, ""]:
            rules.append(
                UrlRule(
                    verdict,
                    f"*.{escape(host.encode().lower().decode())}{suffix}",
                    site,
                    as_written=True,
                )
            )
    return rules


def build_low_value_rules() -> list[UrlRule]:
    return [UrlRule(BLOCK, glob) for glob in LOW_VALUE_GLOBS]


def read_rules(table: DataFrame, max_glob_bytes: int = MAX_GLOB_BYTES) -> list[UrlRule]:
    """Collect rules from rows of `priority`, `verdict`, `glob` and `name`. Highest priority wins; `block` wins ties.

    Rows with a null glob are ignored. Raises `InputError` if the total glob size is too large for one automaton.
    """
    table = table.dropna(subset="glob")
    if table.agg(total(octet_length("glob") + 1)).first()[0] > max_glob_bytes:
        raise InputError(
            f"the globs have more than {max_glob_bytes} bytes; filter by them in several passes"
        )
    ordered = table.orderBy(desc("priority"), desc("verdict"), "glob", "name")
    return [UrlRule(*row) for row in ordered["verdict", "glob", "name"].collect()]


def canonical(address: bytes) -> bytes:
    """Canonicalize `.<host><path>` using the resolution rules of browsers and servers.

    Strips the user, port and the host's trailing dot, decodes percent-escapes, converts backslashes to slashes,
    resolves empty and dot segments, and lowercases all ASCII letters. An empty path becomes a single slash.
    """
    authority, _, path = address[1:].replace(b"\\", b"/").partition(b"/")
    host = (
        unquote_to_bytes(re.sub(rb":\d*+\Z", b"", authority.rpartition(b"@")[2]))
        .replace(b"/", b"%2f")
        .strip(b".")
    )
    segments = []
    for segment in unquote_to_bytes(path).split(b"/"):
        if segment == b"..":
            del segments[-1:]
        elif segment not in (b"", b"."):
            segments.append(segment)
    is_directory = segment in (b"", b".", b"..")
    return b"/".join([b"." + host, *segments, *[b""] * is_directory]).lower()


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` of `url`, and the `rule`, `glob` and `verdict` of the first matching rule.

    The host spans from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased. The path follows it, up
    to a `?` or `#`. Both are empty if the URL is null or has no `://`. If no rule matches, `rule` and `glob` are null
    and the verdict is `default`. URLs are never truncated, and rows are matched independently, without deduplication.
    Empty input produces empty output. Other columns are preserved unless their names collide with an output column.
    """
    default_outcome = {"rule": None, "glob": None, "verdict": default}
    outcomes = [
        *(
            {"rule": rule.name, "glob": rule.glob, "verdict": rule.verdict}
            for rule in rules
        ),
        default_outcome,
    ]
    outcomes = pa.array(
        outcomes, pa.struct([(name, pa.string()) for name in default_outcome])
    )
    match_raw = _build_matcher(rules, as_written=True)
    match_canonical = _build_matcher(rules, as_written=False)

    def classify_batch(addresses: pa.Array) -> pa.Array:
        raw_urls = as_bytes(addresses)
        return outcomes.take(
            np.minimum(
                match_raw(raw_urls), match_canonical(list(map(canonical, raw_urls)))
            )
        )

    def extract_url_part(group: int) -> Column:
        return coalesce(regexp_extract("url", HOST_AND_PATH_PATTERN, group), lit(""))

    host = translate(
        extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
    )
    parsed = pages.withColumns({"host": host, "path": extract_url_part(2)})
    outcome = map_texts(
        classify_batch,
        concat(lit("."), "host", "path"),
        "rule string, glob string, verdict string",
    )
    return with_derived_columns(
        parsed, outcome, lambda result: {name: result[name] for name in default_outcome}
    )


def _build_matcher(
    rules: Sequence[UrlRule], as_written: bool
) -> Callable[[list[bytes]], np.ndarray]:
    """Build a matcher that returns each URL's first matching rule index for this `as_written` mode, or `len(rules)`."""
    rule_indices = [
        index for index, rule in enumerate(rules) if rule.as_written == as_written
    ]
    automaton = GlobAutomaton.compile([rules[index].glob for index in rule_indices])
    rule_indices, batch_size = np.array([*rule_indices, len(rules)]), max(
        STATE_WORDS // automaton.n_words, 1
    )
    return lambda urls: rule_indices[
        np.concatenate(
            [automaton.first_matches(batch) for batch in batched(urls, batch_size)]
        )
    ]
