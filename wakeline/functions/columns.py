"""Helpers for expensive column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def pushdown_barrier(*columns: Column) -> Column:
    """Project named columns, blocking predicate pushdown so later filters reuse the computed values.

    Spark pushes a filter through a plain projection by inlining the column's whole expression into
    each predicate. It cannot push a filter on a generator's output through the generator.
    """
    return inline(array(struct(*columns)))
