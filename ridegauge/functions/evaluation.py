"""Helpers to prevent repeated evaluation of Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row, regardless of how often downstream filters reference it.

    When Catalyst pushes a predicate through a projection, it inlines the projected expression, which
    would reparse the same text for every reference. Wrapping the expression in a generator prevents this.
    """
    return F.explode(F.array(expr))
