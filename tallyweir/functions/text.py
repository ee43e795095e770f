"""Text cleaning and name normalization."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    lit,
    lower,
    regexp_replace,
    split,
    when,
)

# The lookbehind avoids retrying the match at every position in a long run of interior whitespace.
_TRIM_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"
_CAMEL_CASE_BOUNDARY_PATTERN = r"(?<!^)(?=[A-Z])"


def null_if_in(text: Column, null_values: Sequence[str]) -> Column:
    """Replace values that exactly match one of `null_values` with null."""
    return when(~text.isin(*null_values), text)


def split_items(text: Column, separator: str) -> Column:
    """Split on a literal separator, preserving whitespace and empty items."""
    return split(text, re.escape(separator))


def distinct_items(items: Column | str) -> Column:
    """Remove duplicates and nulls from an array."""
    return array_except(items, array(lit(None)))


def flatten_lines(text: Column) -> Column:
    """Remove tabs and line breaks, then trim leading and trailing Unicode whitespace."""
    return regexp_replace(regexp_replace(text, r"[\t\r\n]++", ""), _TRIM_PATTERN, "")


def snake_case(name: Column) -> Column:
    """Convert to snake_case, starting a new word at every capital: `AISelect` becomes `a_i_select`."""
    return lower(regexp_replace(name, _CAMEL_CASE_BOUNDARY_PATTERN, "_"))


def snake_name(name: str) -> str:
    """Convert a column name using the same rules as `snake_case`."""
    return re.sub(_CAMEL_CASE_BOUNDARY_PATTERN, "_", name).lower()
