"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    concat_ws,
    expr,
    hour,
    lit,
    lpad,
    timestamp_add,
    to_date,
    translate,
)

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

_DAILY_FILE_SUFFIXES_SQL = ", ".join(f"'{digit}.json'" for digit in range(10))


def parse_file_date(file_name: str = "file_name") -> Column:
    """Parse the date from a ``YYYYMMDD.json`` file name; null for other names and invalid dates.

    This runs for every record, so it avoids regular expressions and datetime patterns.
    The cast validates the first seven digits and the date; the suffix check covers the rest.
    """
    year, month, day = (
        f"substring({file_name}, {span})" for span in ("1, 4", "5, 2", "7, 2")
    )
    return expr(
        f"if(substring({file_name}, 8) IN ({_DAILY_FILE_SUFFIXES_SQL}) AND {file_name} >= '0001', "
        f"try_cast(concat({year}, '-', {month}, '-', {day}) AS date), NULL)"
    )


def daily_file_name(date: Column) -> Column:
    """Return the expected log file name for a date."""
    return concat(translate(date.cast("string"), "-", ""), lit(".json"))


def month_label(date: Column | str) -> Column:
    """Format a date as a ``yyyy-MM`` month label."""
    return concat_ws("-", lpad(F.year(date), 4, "0"), lpad(F.month(date), 2, "0"))


def shift_month(month: Column | str, offset: int) -> Column:
    """Add ``offset`` months to a ``yyyy-MM`` label."""
    return month_label(add_months(to_date(month), offset))


def month_index(month: Column | str) -> Column:
    """Convert a ``yyyy-MM`` label to an integer index where consecutive months differ by one."""
    month_start = to_date(month)
    return F.year(month_start) * 12 + F.month(month_start)


def truncate_to_hour(timestamp: str) -> Column:
    """Truncate a ``timestamp_ntz`` column to the hour.

    ``date_trunc`` would convert through the session time zone and shift timestamps that
    fall in a daylight saving time gap.
    """
    midnight = to_date(timestamp).cast("timestamp_ntz")
    return timestamp_add("HOUR", hour(timestamp), midnight)
