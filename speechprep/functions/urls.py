"""Column expressions for repairing and parsing object URLs in the manifest."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    instr,
    left,
    length,
    lit,
    replace,
    substr,
    when,
)

from speechprep.functions.text import strip

# The object store's two URL prefixes, and the legacy and current recording folders.
WEB_PREFIX = "https://storage.example.com/"
STORE_SCHEME = "gs://"
LEGACY_FOLDER = "/hq_data/hi/"
CURRENT_FOLDER = "/hq/hi/"


def repair_url(url: Column, web_prefix: str = WEB_PREFIX) -> Column:
    """Trim whitespace, convert a web URL to an object store URL, and replace the legacy folder with the current one."""
    store_url = replace(strip(url), lit(web_prefix), lit(STORE_SCHEME))
    return replace(store_url, lit(LEGACY_FOLDER), lit(CURRENT_FOLDER))


def parse_url(url: Column, web_prefix: str = WEB_PREFIX) -> dict[str, Column]:
    """Parse a web or object store URL into `bucket_name`, `object_path` and `parse_error` columns."""
    trimmed_url = strip(url)
    full_path = when(
        trimmed_url.startswith(web_prefix),
        replace(trimmed_url, lit(web_prefix), lit("")),
    ).when(
        trimmed_url.startswith(STORE_SCHEME),
        substr(trimmed_url, lit(len(STORE_SCHEME) + 1)),
    )
    slash_pos = instr(full_path, "/")
    is_valid = (slash_pos > 1) & (slash_pos < length(full_path))
    return {
        "bucket_name": when(is_valid, left(full_path, slash_pos - 1)),
        "object_path": when(is_valid, substr(full_path, slash_pos + 1)),
        "parse_error": when(url.isNull(), "null_url")
        .when(is_valid, None)
        .otherwise("unparsable"),
    }


def object_url(bucket_name: Column, object_path: Column) -> Column:
    return concat(lit(STORE_SCHEME), bucket_name, lit("/"), object_path)
