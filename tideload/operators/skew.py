"""Ordered running values that stay balanced when one key holds a large share of rows.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to one
task; with one process id or one topic partition carrying a third of the data
that task becomes the whole job.  These helpers split each key into buckets of
the ordering column, compute the running value inside each (key, bucket)
window, and carry the value from earlier buckets through a small per-bucket
table (one row per key and bucket), so no task holds more than one bucket of
one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_max(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    value: Column,
    bucket: "Column | str",
    out: str,
    strict: bool = False,
) -> DataFrame:
    """Add ``out``: the max of ``value`` over rows of the same keys ordered at or before this row.

    With ``strict=True`` only rows with a strictly smaller ``order_col`` count
    (``order_col`` must then be integral).  ``bucket`` must be non-decreasing in
    ``order_col`` within a key, e.g. the hour of a timestamp or an offset range.
    Passing the name of an existing column lets an input already partitioned
    by (keys, bucket) reach the window without another shuffle.
    """
    if isinstance(bucket, str):
        b = df.withColumnRenamed(bucket, "_bucket").withColumn("_value", value)
    else:
        b = df.withColumn("_bucket", bucket)
        b = b.withColumn("_value", value)
    upper = -1 if strict else Window.currentRow
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(order_col).rangeBetween(
        Window.unboundedPreceding, upper
    )
    b = b.withColumn("_in_bucket", F.max("_value").over(in_bucket))
    per_bucket = b.groupBy(*keys, "_bucket").agg(F.max("_value").alias("_bucket_max"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, "_bucket", F.max("_bucket_max").over(earlier).alias("_carry"))
    joined = b.join(carry, on=[*keys, "_bucket"], how="left")
    return joined.withColumn(out, F.greatest("_in_bucket", "_carry")).drop(
        "_bucket", "_value", "_in_bucket", "_carry"
    )


def competition_rank_desc(df: DataFrame, value_col: str, out: str = "rank") -> DataFrame:
    """``out`` = 1 + number of rows with a greater ``value_col`` (ties share a rank).

    Ranks come from the histogram of distinct values, which is far smaller than
    the rows, so no single task sorts the whole input.
    """
    hist = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.orderBy(F.col(value_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        value_col, (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).cast("int").alias(out)
    )
    return df.join(ranks, on=value_col, how="inner")
