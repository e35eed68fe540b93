"""Arithmetic helpers with explicit handling of NaN, empty groups and division by zero."""

import itertools
import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null when `denominator` is zero."""
    return try_divide(numerator, denominator)


def percent(numerator: Column, denominator: Column | str) -> Column:
    return safe_divide(numerator * 100.0, denominator)


def total(value: Column | str) -> Column:
    """Sum the values, returning zero for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def floor_div(count: Column, divisor: int) -> Column:
    """Divide using integer arithmetic, avoiding the precision loss of double division on large counts."""
    return call_function("div", count, lit(divisor))


def ceil_div(count: Column, divisor: int) -> Column:
    return floor_div(count + (divisor - 1), divisor)


def next_prime(lower_bound: int) -> int:
    """Return the smallest odd prime greater than or equal to `lower_bound`."""
    return next(
        n
        for n in itertools.count(max(lower_bound, 3))
        if all(n % d for d in range(2, math.isqrt(n) + 1))
    )
