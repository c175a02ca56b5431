"""Predicates for detecting missing values in log records."""

from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, trim

# Placeholder strings that upstream systems write for missing values. Matching is case-sensitive.
MISSING_MARKERS = ("None", "NULL")

# Comparing against the eight case variants is cheaper than lowercasing every value.
_NAN_SPELLINGS = ["".join(letters) for letters in product("nN", "aA", "nN")]


def is_missing_text(column: str, exact_match: bool = False) -> Column:
    """Return true if the string is null, empty, NaN or contains a missing-value marker.

    The result is never null. With ``exact_match``, a marker must equal the entire string,
    so an ID such as ``xNULLx`` is not treated as missing.
    """
    text = col(column)
    is_missing = isnull(text) | (text == "") | trim(text).isin(_NAN_SPELLINGS)
    for marker in MISSING_MARKERS:
        is_missing |= (text == marker) if exact_match else text.contains(marker)
    return is_missing


def is_incomplete(exact_match: bool = False) -> Column:
    """Return true if a record is missing its contract, app name or duration. Never null."""
    return (
        isnull("total_duration")
        | is_missing_text("contract", exact_match)
        | is_missing_text("app_name", exact_match)
    )
