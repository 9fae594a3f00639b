"""Expressions for parsing tab-separated lines and formatting report text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    left,
    length,
    lit,
    substr,
    substring_index,
    when,
)

# Placeholder for null labels in reports.
MISSING_LABEL = "null"


def has_tab(line: Column) -> Column:
    """Check whether a line has the two tab-separated fields that the dump format requires."""
    return line.contains("\t")


def split_at_first_tab(
    line: Column, first_alias: str, second_alias: str
) -> list[Column]:
    """Split a line at the first tab without trimming; later tabs stay in the second field."""
    head = substring_index(line, "\t", 1)
    return [head.alias(first_alias), substr(line, length(head) + 2).alias(second_alias)]


def strip_trailing_cr(line: Column) -> Column:
    """Remove the single trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def format_label(label: Column) -> Column:
    """Return the label, or the string `null` if it is missing."""
    return coalesce(label, lit(MISSING_LABEL))


def format_label_list(labels: Column) -> Column:
    """Format an array of labels as `[A, B, C]` without escaping."""
    return concat(lit("["), array_join(labels, ", ", MISSING_LABEL), lit("]"))
