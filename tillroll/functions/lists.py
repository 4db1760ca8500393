"""Expressions for parsing manually entered, comma-separated lists such as '4, 12'.

An *item* is a comma-delimited substring and a *token* is an item with surrounding spaces trimmed. A null list has
no items, while '' has one empty item. A token parses as an ID only if it is all ASCII digits: '04' parses to 4,
while '4x', '+4' and numbers that overflow 64 bits are invalid.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName, as_column

# Anchor with \z because $ would also match before a trailing newline.
_DIGITS_ONLY_PATTERN = r"\A[0-9]+\z"
_NUMERIC_ITEM_PATTERN = r"(?:\A|,) *+([0-9]++) *+(?=,|\z)"
_NON_BLANK_ITEM_PATTERN = r"[^, ][^,]*"


def list_items(col: ColumnOrName, sep: str = ",") -> Column:
    """Split a list into an array of untrimmed items, including empty ones. Returns null for null input."""
    return F.split(col, re.escape(sep))


def item_count(col: ColumnOrName) -> Column:
    """Count the items in a list, including empty ones."""
    comma_count = F.octet_length(col) - F.octet_length(F.replace(col, F.lit(",")))
    return F.coalesce(comma_count + 1, F.lit(0))


def filled_item_count(col: ColumnOrName) -> Column:
    """Count the items that contain at least one non-space character."""
    return F.coalesce(F.regexp_count(col, F.lit(_NON_BLANK_ITEM_PATTERN)), F.lit(0))


def token_id(token: ColumnOrName) -> Column:
    """Parse a token as a bigint ID, returning null if it is invalid."""
    token = as_column(token)
    return F.when(token.rlike(_DIGITS_ONLY_PATTERN), token.try_cast("bigint"))


def listed_ids(col: ColumnOrName) -> Column:
    """Extract a list's IDs in order, keeping duplicates. The array is never null; IDs that overflow become null."""
    col = as_column(col)
    ids = F.regexp_extract_all(col, F.lit(_NUMERIC_ITEM_PATTERN), 1).try_cast(
        "array<bigint>"
    )
    return F.when(col != "", ids).otherwise(F.array())
