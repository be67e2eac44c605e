"""The process log: one timestamped row per event of a load run.

Events are control-plane facts (a few per step).  They are appended to the log
table before each write to a target and when the job ends, so a run that
crashes leaves a trace.  Each row keeps its own event time; times never decrease
within a run.  A log table in a database gets each event when it happens.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("process_id", T.StringType()),
        T.StructField("log", T.StringType()),
        T.StructField("as_on", T.TimestampType()),
    ]
)


#: The log table of a database, unless another is named.
DATABASE_LOG_TABLE = "CMN_INTEGRATION_PROCESS_LOG"


class ProcessLog:
    """Events of one run; ``write`` stores an event at once, otherwise they wait to be appended."""

    def __init__(self, process_id: str, write: Callable[[tuple], None] | None = None):
        self.process_id = process_id
        self.write = write
        self.rows: list[tuple] = []
        self.written = 0

    def _now(self) -> dt.datetime:
        now = dt.datetime.now(dt.timezone.utc)
        if self.rows and self.rows[-1][2] > now:
            return self.rows[-1][2]
        return now

    def event(self, text: str) -> None:
        """Record an event now."""
        self.rows.append((self.process_id, text, self._now()))
        if self.write is not None:
            self.write(self.rows[-1])
            self.written = len(self.rows)

    def texts(self) -> list[str]:
        return [r[1] for r in self.rows]

    def waiting(self, spark: SparkSession) -> DataFrame:
        """Events not yet written to the log table."""
        return spark.createDataFrame(self.rows[self.written:], LOG_SCHEMA)
