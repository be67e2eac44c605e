"""Joins of rows with a table of counted keys, where a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_counted(rows: DataFrame, table: DataFrame, key: str, frequent: Column, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``table``, which has one row for each ``key``, and keep hot keys off the shuffle.

    ``frequent`` marks the rows of ``table`` that are sent to every task.  The caller bounds their
    number: at most ``n`` keys can each hold an ``n``-th of all rows.  Both inputs are read twice, so
    they should be written tables.  ``how`` is ``inner`` or ``left``.
    """
    hot, others = F.broadcast(table.where(frequent)), table.where(~frequent)
    return rows.join(hot, key).unionByName(rows.join(hot, key, "left_anti").join(others, key, how))
