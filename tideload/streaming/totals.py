"""Totals that follow corrections: each key counts once, with its latest version, while versions stream in.

Every micro-batch makes two commits.  The first adds *movements* to a table: for each key with a new latest
version, that version and the one it replaces.  The second books them in the totals: an addition to the
group of the new version, a withdrawal from the group of the old one.  Both tables name the micro-batch
that changed them last, so a batch that is repeated after a crash continues where it had stopped.

Sums are kept as exact decimals.  Values that a running sum could not give back, NaN and the infinities,
are counted instead, so a group that loses its only NaN has a number again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideload.sinks.lake import LakeCatalog
from tideload.streaming.sources import with_trigger

#: Amounts from here on count as infinite: the exact sum has 28 digits before the point for 10^10 amounts.
LARGEST = 1e18


def _parts(amount: Column, sign: Column) -> dict[str, Column]:
    """What one movement adds to each part of a total."""
    def count(condition: Column) -> Column:
        return F.when(condition, sign).otherwise(0).cast("long")

    finite = ~F.isnan(amount) & (F.abs(amount) < LARGEST)
    return {
        "n_postings": sign.cast("long"),
        "n_amounts": count(amount.isNotNull()),
        "n_nan": count(F.isnan(amount)),
        "n_infinite": count(~F.isnan(amount) & (amount >= LARGEST)),
        "n_negative_infinite": count(amount <= -LARGEST),
        "exact_sum": F.coalesce(F.when(finite, amount.try_cast("decimal(28,10)") * sign), F.lit(0)).cast("decimal(38,10)"),
    }


def _total() -> Column:
    """The total of a group from its parts, rounded to two decimals; NULL without any amount."""
    rising, falling = F.col("n_infinite") > 0, F.col("n_negative_infinite") > 0
    return (
        F.when(F.col("n_amounts") == 0, F.lit(None))
        .when((F.col("n_nan") > 0) | (rising & falling), F.lit(float("nan")))
        .when(rising, F.lit(float("inf")))
        .when(falling, F.lit(float("-inf")))
        .otherwise(F.round("exact_sum", 2).cast("double"))
    )


class LiveTotals:
    """Totals per group of the latest versions of a stream's rows.

    The table ``name`` has the group columns, ``n_postings``, ``total_amount`` and the total's parts.
    A key's latest version is the one with the greatest ``version`` columns, compared in turn, then the
    greatest group columns and amount; NULL is least and NaN greatest.  Rows with a NULL key don't count.
    Every ``settle_every`` micro-batches the movements are reduced to the latest version of each key.
    """

    def __init__(self, lake: LakeCatalog, name: str, key: str, version: list[str], groups: list[str], amount: str,
                 settle_every: int = 100):
        self.lake, self.name, self.moves = lake, name, f"{name}_movements"
        self.key, self.groups, self.amount, self.settle_every = key, groups, amount, settle_every
        self.row = F.struct(*dict.fromkeys([*version, *groups, amount]))

    def _latest(self, rows: DataFrame, column: Column, name: str) -> DataFrame:
        return rows.groupBy(self.key).agg(F.max(column).alias(name))

    def _create(self, batch: DataFrame) -> None:
        none = batch.limit(0)
        if not self.lake.exists(self.moves):
            moves = none.select(self.key, self.row.alias("added"), self.row.alias("taken"), F.lit("").alias("booked_in"))
            self.lake.create(self.moves, moves, partition_by=["booked_in"])
        if not self.lake.exists(self.name):
            totals = none.select(*self.groups, *[c.alias(n) for n, c in _parts(F.col(self.amount), F.lit(1)).items()])
            self.lake.create(self.name, totals.withColumn("total_amount", _total()), versioned=True)

    def apply(self, batch: DataFrame, step: str) -> None:
        """Count one micro-batch; ``step`` names it, and a step that is repeated counts once."""
        self._create(batch)
        if self.lake.versioned(self.moves).rows_of_step(step) is None:
            newest = self._latest(batch.where(F.col(self.key).isNotNull()), self.row, "added")
            held = self.lake.read(self.moves).join(newest.select(self.key), self.key, "left_semi")
            moved = newest.join(self._latest(held, F.col("added"), "taken"), self.key, "left").where(
                F.col("taken").isNull() | (F.col("added") > F.col("taken")))
            self.lake.append(self.moves, moved.withColumn("booked_in", F.lit(step)), (step, 0))
        if self.lake.versioned(self.name).rows_of_step(step) is None:
            self.lake.rewrite(self.name, self._booked(step), (step, 0))

    def _booked(self, step: str) -> DataFrame:
        """The totals with the movements of one step."""
        moves = self.lake.read(self.moves).where(F.col("booked_in") == step)
        sides = [moves.select(F.col(side), F.lit(sign).alias("sign")).where(F.col(side).isNotNull()).select(f"{side}.*", "sign")
                 for side, sign in (("added", 1), ("taken", -1))]
        parts = _parts(F.col(self.amount), F.col("sign"))
        moved = sides[0].unionByName(sides[1]).select(*self.groups, *[c.alias(n) for n, c in parts.items()])
        sums = [F.sum(n).cast("decimal(38,10)" if n == "exact_sum" else "long").alias(n) for n in parts]
        totals = self.lake.read(self.name).select(*moved.columns).unionByName(moved).groupBy(*self.groups).agg(*sums)
        return totals.where("n_postings > 0").withColumn("total_amount", _total())

    def settle(self) -> None:
        """Reduce the movements to the latest version of each key."""
        latest = self._latest(self.lake.read(self.moves), F.col("added"), "added")
        columns = self.lake.read(self.moves).schema
        self.lake.rewrite(self.moves, latest.select(
            self.key, "added", F.lit(None).cast(columns["taken"].dataType).alias("taken"), F.lit("settled").alias("booked_in")))

    def start(self, stream: DataFrame, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
        """Keep the totals current with a stream; started again with its checkpoint, it goes on where it stopped."""
        source = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]

        def count(batch: DataFrame, batch_id: int) -> None:
            self.apply(batch, f"{source}-{batch_id}")
            if batch_id % self.settle_every == self.settle_every - 1:
                self.settle()

        return with_trigger(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(count), trigger).start()
