"""Versions and merges keyed by a business key.

All of these reduce by key with aggregations that combine map-side (``max_by``
and friends), so a key holding a large share of the rows is pre-aggregated in
every task before the shuffle; rows with a NULL key never enter a join, so
they cannot pile up in one task either.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideload.operators.keys import next_key_start


def _keys_present(keys: list[str]) -> Column:
    return reduce(and_, [F.col(k).isNotNull() for k in keys])


def version_order(order_col: str) -> Column:
    """Ordering of versions: by ``order_col``, NULL counting as earliest."""
    return F.struct(F.col(order_col).isNotNull(), F.col(order_col))


def latest_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per non-NULL key: the row with the greatest ``order_col`` (ties: any)."""
    payload = [c for c in df.columns if c not in keys]
    agg = (
        df.filter(_keys_present(keys))
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*[F.col(f"`{c}`") for c in payload]), version_order(order_col)).alias("_v"))
    )
    return agg.select(*keys, *[F.col(f"_v.`{c}`").alias(c) for c in payload]).select(*df.columns)


def latest_ties(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Keys whose latest ``order_col`` is carried by two or more distinct rows."""
    d = df.filter(F.col(key).isNotNull() & F.col(order_col).isNotNull()).distinct()
    per_value = d.groupBy(key, order_col).agg(F.count(F.lit(1)).alias("n"))
    latest = per_value.groupBy(key).agg(F.max_by("n", order_col).alias("n_versions"), F.max(order_col).alias(order_col))
    return latest.filter(F.col("n_versions") >= 2).select(key, order_col, F.col("n_versions").cast("bigint"))


def upsert(
    target: DataFrame,
    winners: DataFrame,
    keys: list[str],
    key_col: str | None = None,
    key_start: Column | None = None,
) -> DataFrame:
    """Merge one winner row per key into ``target``.

    Target rows whose key matches take the winner's values in every column the
    two share (NULLs included) and keep the others; unmatched winners become
    new rows, with a fresh ``key_col`` when the target generates one and NULL
    in other columns the winners lack.  Columns are matched whatever their case
    and take the target's types.  Target rows with a NULL key pass through
    untouched without entering the join.
    """
    by_lower = {c.lower(): c for c in winners.columns}
    winners = winners.select(*[
        F.col(f"`{by_lower[f.name.lower()]}`").cast(f.dataType).alias(f.name)
        for f in target.schema.fields if f.name.lower() in by_lower
    ])
    shared = [c for c in winners.columns if c in target.columns and c not in keys and c != key_col]
    tgt_keyed = target.filter(_keys_present(keys)).withColumn("_in_t", F.lit(True))
    tgt_null = target.filter(~_keys_present(keys))
    w = winners.select(*keys, *[F.col(f"`{c}`").alias(f"_w_{c}") for c in shared], F.lit(True).alias("_in_w"))
    # One full join: matched rows update, target-only rows pass, winner-only rows are inserts.
    joined = tgt_keyed.join(w, on=keys, how="full")
    is_new = F.col("_in_t").isNull()
    if key_col is not None:
        start = key_start if key_start is not None else next_key_start(target, key_col)
        fresh = (start + F.monotonically_increasing_id()).cast("bigint")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(f"`{c}`"))
        elif c in shared:
            out.append(F.when(F.col("_in_w"), F.col(f"_w_{c}")).otherwise(F.col(f"`{c}`")).alias(c))
        elif c == key_col:
            out.append(F.when(is_new, fresh).otherwise(F.col(f"`{c}`")).alias(c))
        else:
            out.append(F.col(f"`{c}`"))
    return joined.select(*out).unionByName(tgt_null)


def change_kinds(source_latest: DataFrame, target: DataFrame, key: str, compare: list[str]) -> DataFrame:
    """``insert``, ``update``, ``unchanged`` or ``absent`` per non-NULL key of either side (NULL-safe compare)."""
    s = source_latest.select(key, *[F.col(c).alias(f"_s_{c}") for c in compare], F.lit(True).alias("_in_s"))
    t = target.filter(F.col(key).isNotNull()).select(key, *compare, F.lit(True).alias("_in_t"))
    j = t.join(s, on=key, how="full")
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in compare])
    per_key = j.groupBy(key).agg(
        F.max(F.coalesce("_in_t", F.lit(False))).alias("in_t"),
        F.max(F.coalesce("_in_s", F.lit(False))).alias("in_s"),
        F.max(F.coalesce("_in_t", F.lit(False)) & F.coalesce("_in_s", F.lit(False)) & ~same).alias("differs"),
    )
    change = (
        F.when(~F.col("in_t"), F.lit("insert"))
        .when(~F.col("in_s"), F.lit("absent"))
        .when(F.col("differs"), F.lit("update"))
        .otherwise(F.lit("unchanged"))
    )
    return per_key.select(key, change.alias("change"))
