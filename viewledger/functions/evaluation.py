"""Optimizer barrier that stops predicate pushdown from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so it is evaluated exactly once per row. Use it as a top-level column.

    Spark pushes a filter below the projection that defines its column and inlines the
    expression into each predicate. It cannot push a filter below a generator.
    """
    return explode(array(expr))
