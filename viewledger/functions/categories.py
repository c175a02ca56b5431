"""Row-level expressions over the five category duration columns.

Null means that a category was not watched and is always distinct from zero seconds.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, create_map, expr, lit, try_element_at

from viewledger.schema import (
    DURATION_COLUMN_BY_CATEGORY,
    DURATION_COLUMNS,
    VIETNAMESE_NAMES,
)

_DURATION_COLUMNS_SQL = ", ".join(DURATION_COLUMNS)
_ROW_SUM_SQL = " + ".join(f"coalesce({name}, 0)" for name in DURATION_COLUMNS)
_MAX_DURATION_SQL = f"greatest({_DURATION_COLUMNS_SQL})"


def _matching_categories_sql(predicate: Callable[[str], str]) -> str:
    return ", ".join(
        f"if({predicate(column)}, '{category}', NULL)"
        for category, column in DURATION_COLUMN_BY_CATEGORY.items()
    )


def has_any_viewing() -> Column:
    """Return true if at least one category has a non-null duration."""
    return expr(f"coalesce({_DURATION_COLUMNS_SQL}) IS NOT NULL")


def total_seconds() -> Column:
    """Return the total seconds across all categories, or 0 if all are null."""
    return expr(_ROW_SUM_SQL)


def category_list(predicate: Callable[[str], str]) -> Column:
    """Concatenate matching categories with ``-``. ``predicate`` maps a column name to SQL."""
    return expr(f"concat_ws('-', {_matching_categories_sql(predicate)})")


def taste() -> Column:
    """Return the watched categories as a string such as ``Movie-Sport-TV``; empty if none."""
    return category_list(lambda column: f"{column} IS NOT NULL")


def taste_bitmask() -> Column:
    """Encode the watched categories as a bitmask, with Child as the least significant bit."""
    bit_exprs = (
        f"if({name} IS NULL, 0, {1 << position})"
        for position, name in enumerate(DURATION_COLUMNS)
    )
    return expr(" + ".join(bit_exprs))


def decode_taste_bitmask(bitmask: str) -> Column:
    """Decode a ``taste_bitmask`` value into its taste string."""
    return category_list(
        lambda column: f"getbit({bitmask}, {DURATION_COLUMNS.index(column)}) = 1"
    )


def top_categories() -> Column:
    """Return an array of the categories tied for the longest duration; all five if all are null."""
    categories_sql = _matching_categories_sql(
        lambda column: f"{column} <=> {_MAX_DURATION_SQL}"
    )
    return expr(f"array_compact(array({categories_sql}))")


def favourite_category() -> Column:
    """Return the category with the longest duration (the first on ties); null if all are null."""
    return expr(
        f"coalesce({_matching_categories_sql(lambda column: f'{column} = {_MAX_DURATION_SQL}')})"
    )


def display_name(
    category_col: str = "category", names: Mapping[str, str] = VIETNAMESE_NAMES
) -> Column:
    """Look up a category's display name, falling back to the category itself."""
    lookup = create_map(*[lit(text) for pair in names.items() for text in pair])
    return coalesce(try_element_at(lookup, col(category_col)), col(category_col))
