"""Small numeric and logical expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, md5, rint, to_json, unhex, zeroifnull

SCORE_DECIMALS = 6
_FIXED_POINT_SCALE = 2.0**16


def round_score(score: Column | str) -> Column:
    """Round a floating-point score so that summation order cannot break a true tie."""
    return F.round(score, SCORE_DECIMALS)


def digest(value: Column | str) -> Column:
    """Hash an array or struct of any size to a 16-byte MD5 key."""
    return unhex(md5(to_json(value)))


def any_of(conditions: Iterable[Column]) -> Column:
    """Return the logical OR of the conditions, or false if there are none."""
    return reduce(or_, conditions, lit(False))


def sum_of(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more expressions."""
    return reduce(add, terms)


def total(counts: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return zeroifnull(F.sum(counts))


def deterministic_sum(term: Column) -> Column:
    """Sum a column of doubles with a result that is independent of row order.

    Terms are rounded to multiples of 2^-16, which doubles add exactly up to a total of 2^37.
    """
    return F.sum(rint(term * _FIXED_POINT_SCALE)) / _FIXED_POINT_SCALE
