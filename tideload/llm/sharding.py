"""Spread rows over shards through fixed virtual slots and a versioned slot-to-shard map.

A row's slot depends on its key alone and never changes.  Which shard serves a slot is written in a
map of a few thousand rows.  Rebalancing adds a version of the map that moves as few slots as it can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def with_slots(rows: DataFrame, keys: list[str], slots: int = 4096) -> DataFrame:
    """Add ``virtual_slot`` from a hash of ``keys``; null keys are keys like any other."""
    return rows.withColumn("virtual_slot", F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int"))


def balanced_map(slot_bytes: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """Assign slots (``virtual_slot, bytes``) to shards of near-equal bytes: ``virtual_slot, bytes, shard``.

    Slots stay with their shard of the ``previous`` map while it has room under the new average.
    All others go, largest first, to the shard with the fewest bytes so far.  The fold holds one
    entry per slot, however many rows the slots hold.
    """
    target = slot_bytes.agg((F.sum("bytes") / shards).alias("target"))
    if previous is None:
        sized = slot_bytes.withColumn("stays", F.lit(None).cast("int"))
    else:
        held = Window.partitionBy("old").orderBy(F.desc("bytes"), "virtual_slot")
        sized = (
            slot_bytes.join(previous.select("virtual_slot", F.col("shard").alias("old")), "virtual_slot", "left")
            .withColumn("filled", F.sum("bytes").over(held))
            .join(F.broadcast(target))
            .withColumn("stays", F.when((F.col("old") < shards) & (F.col("filled") <= F.col("target")), F.col("old")))
        )
    entry = F.struct(F.col("stays").isNull().alias("moves"), (-F.col("bytes")).alias("less"), "virtual_slot", "stays")
    folded = sized.agg(F.sort_array(F.collect_list(entry)).alias("entries")).selectExpr(f"""
        aggregate(entries,
          named_struct('loads', array_repeat(0L, {shards}),
                       'given', cast(array() as array<struct<virtual_slot: int, bytes: bigint, shard: int>>)),
          (state, e) -> transform(array(named_struct('loads', state.loads, 'given', state.given)), s ->
            transform(array(cast(coalesce(e.stays, array_position(s.loads, array_min(s.loads)) - 1) as int)), to ->
              named_struct(
                'loads', transform(s.loads, (l, i) -> if(i = to, l - e.less, l)),
                'given', array_append(s.given, named_struct('virtual_slot', e.virtual_slot,
                                                            'bytes', -e.less, 'shard', to))))[0])[0],
          state -> state.given) AS given""")
    return folded.selectExpr("inline(given)")


def save_map(slot_map: DataFrame, folder: str, version: int) -> None:
    """Store a version of the map; an existing version is never overwritten."""
    slot_map.coalesce(1).write.parquet(f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    schema = StructType.fromDDL("virtual_slot int, bytes bigint, shard int")
    return spark.read.schema(schema).parquet(f"{folder}/version={version}")


def place(rows: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``shard`` and its gapless ``position`` there, counted from 0.

    Rows are numbered within their virtual slot and slots are laid end to end, so no task sees a
    whole shard.  The map has one row per slot and is sent to every task.
    """
    counts = rows.groupBy("virtual_slot").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.join(slot_map, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    in_slot = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order))
    return (
        rows.withColumn("in_slot", in_slot)
        .join(F.broadcast(bases), "virtual_slot")
        .withColumn("position", F.col("base") + F.col("in_slot") - 1)
        .drop("in_slot", "base")
    )
