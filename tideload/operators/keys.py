"""Surrogate keys for rows a load adds to a table without an identity column.

New keys are ``start + monotonically_increasing_id()``: unique across the
whole DataFrame without a shuffle or a single-partition row number, and all
above every existing key when ``start`` is one more than the current maximum.
They are not dense.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def next_key_start(table: DataFrame, key_col: str) -> Column:
    """One more than the table's greatest key (1 for an empty table), as a scalar subquery."""
    return table.select((F.coalesce(F.max(key_col), F.lit(0)) + 1).alias("start")).scalar()


def with_new_keys(rows: DataFrame, key_col: str, start: Column | int) -> DataFrame:
    start_col = start if isinstance(start, Column) else F.lit(start)
    return rows.withColumn(key_col, (start_col + F.monotonically_increasing_id()).cast("bigint"))
