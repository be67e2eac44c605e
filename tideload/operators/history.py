"""Histories: every version of a keyed row with the period in which it was valid.

A version is valid from its own time until the next later one of its key.  Versions may arrive in any
order: one that arrives late closes the period before it and ends where the next begins.  Versions
without a time count as earliest, and versions that share a time share their period.

A key may have any number of versions.  The next time is looked up within the hour first, and only the
hours of a key are put in order as a whole, so no task has to sort all versions of a frequent key.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Month in which a version became valid, by which history tables are partitioned.
PERIOD_MONTH = "valid_month"
PERIOD_COLUMNS = ["valid_to", "is_current", PERIOD_MONTH]
_EARLIEST = -(2**63)
_HOUR = 3_600_000_000


def with_periods(versions: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct versions with a ``valid_from`` time, plus ``valid_to``, ``is_current`` and ``valid_month``."""
    at = F.coalesce(F.unix_micros("valid_from"), F.lit(_EARLIEST))
    versions = versions.withColumn("_at", at)
    times = versions.select(*keys, "_at", F.floor(F.col("_at") / _HOUR).alias("_hour")).distinct()
    hours = times.groupBy(*keys, "_hour").agg(F.min("_at").alias("_first"))
    later_hour = F.lead("_first").over(Window.partitionBy(*keys).orderBy("_hour"))
    same_hour = F.lead("_at").over(Window.partitionBy(*keys, "_hour").orderBy("_at"))
    ends = (
        times.withColumn("_same_hour", same_hour)
        .join(hours.select(*keys, "_hour", later_hour.alias("_later_hour")), [*keys, "_hour"])
        .select(*keys, "_at", F.timestamp_micros(F.coalesce("_same_hour", "_later_hour")).alias("valid_to"))
    )
    columns = [c for c in versions.columns if c != "_at"]
    return versions.join(ends, [*keys, "_at"]).select(
        *columns, "valid_to", F.col("valid_to").isNull().alias("is_current"),
        F.date_format("valid_from", "yyyy-MM").alias(PERIOD_MONTH))


def merge_versions(history: DataFrame, versions: DataFrame, keys: list[str]) -> DataFrame:
    """The history of the keys that new ``versions`` belong to; ``changed`` marks rows it doesn't hold as they are."""
    known = history.join(versions.select(*keys).distinct(), keys, "left_semi")
    held = known.select(*versions.columns, F.struct("valid_to").alias("_held"))
    missing = versions.withColumn("_held", F.lit(None).cast(held.schema["_held"].dataType))
    each = held.unionByName(missing).groupBy(*versions.columns).agg(F.max("_held").alias("_held"))
    same = F.col("_held").isNotNull() & F.col("_held.valid_to").eqNullSafe(F.col("valid_to"))
    return with_periods(each, keys).withColumn("changed", ~same).drop("_held")


def changed_months(merged: DataFrame) -> list[str | None]:
    """Months that hold changed rows (one value for each month, at most)."""
    return [r[0] for r in merged.where("changed").select(PERIOD_MONTH).distinct().collect()]


def in_months(months: list[str | None]) -> Column:
    return reduce(or_, [F.col(PERIOD_MONTH).eqNullSafe(F.lit(m)) for m in months])
