"""Merging an extract stream into a mart table, newest version per key winning.

The mart keeps the version (update time) of the source row applied to each
key in a column of its own, so the merge can refuse an older version that
arrives after a newer one: the result does not depend on arrival order or on
micro-batch boundaries.  Each micro-batch is one commit of the mart (of the
partitions it touches, when the mart is partitioned), and replaying a batch
after a restart leaves the mart as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideload.operators.merge import latest_per_key, version_order
from tideload.plans.runner import LakeTarget
from tideload.sinks.lake import LakeCatalog
from tideload.streaming.sources import with_trigger

VERSION_COLUMN = "applied_version"


def add_version_column(lake: LakeCatalog, table: str) -> None:
    if VERSION_COLUMN not in lake.read(table).columns:
        lake.sql(f"ALTER TABLE {lake.qualified(table)} ADD COLUMNS ({VERSION_COLUMN} TIMESTAMP)")


def merge_batch(lake: LakeCatalog, table: str, batch: DataFrame, key: str, order_col: str) -> None:
    """Apply one micro-batch: per key its newest row, if no newer version was applied before."""
    current = lake.read(table)
    winners = latest_per_key(batch, [key], order_col).withColumn(VERSION_COLUMN, F.col(order_col))
    applied = (
        current.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(version_order(VERSION_COLUMN)).alias("_applied"))
    )
    fresh = (
        winners.join(applied, on=key, how="left")
        .filter(F.col("_applied").isNull() | (version_order(order_col) >= F.col("_applied")))
        .drop("_applied")
    )
    LakeTarget(lake).upsert(table, fresh, [key])


def start_stream_upsert(
    stream: DataFrame,
    lake: LakeCatalog,
    table: str,
    key: str,
    order_col: str,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    add_version_column(lake, table)

    def commit(batch: DataFrame, batch_id: int) -> None:
        merge_batch(lake, table, batch, key, order_col)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(commit)
    return with_trigger(writer, trigger).start()
