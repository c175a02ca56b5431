"""Helpers for inspecting physical plans."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_formatted_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_plan_operators(df: DataFrame) -> list[str]:
    """Return the name of every operator in the physical plan."""
    return re.findall(r"^\(\d+\) (\w+)", get_formatted_plan(df), re.MULTILINE)
