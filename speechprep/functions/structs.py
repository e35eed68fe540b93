"""Helpers that evaluate expensive expressions only once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, get, inline, transform


def expand_struct_once(struct: Column) -> Column:
    """Expand a struct into columns using a generator, so it is evaluated only once.

    Predicate pushdown inlines a plain projection into every filter on it, which would parse each file or record twice.
    """
    return inline(array(struct))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would recompute or copy it per array element in a lambda."""
    return get(transform(array(value), body), 0)
