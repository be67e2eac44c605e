"""Streaming landing tables and stateful views over job messages and the process log.

Every query is checkpointed: a restart on the same checkpoint resumes from
the recorded offsets and never from the latest ones, and file sinks commit
each micro-batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideload.functions import jobspec as J
from tideload.functions import logtext as L
from tideload.operators.merge import upsert
from tideload.sinks.lake import LakeCatalog
from tideload.streaming.sources import MESSAGE_KEY, with_trigger


def land(stream: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Append every row of ``stream`` to Parquet files at ``path`` (exactly once per checkpoint)."""
    writer = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return with_trigger(writer.outputMode("append"), trigger).start()


def job_messages_only(stream: DataFrame) -> DataFrame:
    """Messages whose key marks them as load jobs (NULL keys dropped)."""
    return stream.filter(J.is_job_key(F.col("msg_key")))


def dedup_messages(stream: DataFrame) -> DataFrame:
    """Each (topic, partition, offset) once, however far apart its copies arrive.

    Without a watermark the state keeps every message key seen; configure the
    RocksDB state store provider for large topics.
    """
    return stream.dropDuplicates(MESSAGE_KEY)


def hourly_counts(stream: DataFrame) -> DataFrame:
    """Messages per topic and UTC hour of broker time, copies included."""
    w = F.window(F.col("msg_ts"), "1 hour")
    return stream.groupBy(F.col("topic"), w.alias("w")).agg(F.count(F.lit(1)).alias("messages")).select(
        "topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "messages"
    )


def start_hourly_counts(
    stream: DataFrame, lake: LakeCatalog, table: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Keep ``table`` equal to the hourly counts so far.

    No watermark: late and out-of-order messages always reach their own
    window.  State holds one row per topic and hour, so it grows with time,
    not with message volume; each micro-batch commits the whole (small) result.
    """

    def commit(batch: DataFrame, batch_id: int) -> None:
        if lake.exists(table):
            lake.rewrite(table, batch)
        else:
            lake.create(table, batch)

    writer = hourly_counts(stream).writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    return with_trigger(writer.foreachBatch(commit), trigger).start()


def latest_status(stream: DataFrame) -> DataFrame:
    """Per process id, its latest log row (greatest text on equal times) and the run status it implies."""
    rows = stream.filter(F.col("log").isNotNull())
    return rows.groupBy("process_id").agg(F.max(F.struct("as_on", "log")).alias("last"))


def status_of(last_log) -> F.Column:
    return (
        F.when(L.starts_with(last_log, L.SUCCESS_PREFIX), F.lit("success"))
        .when(L.starts_with(last_log, L.FAILURE_PREFIX), F.lit("failure"))
        .otherwise(F.lit("running"))
    )


def start_live_status(
    stream: DataFrame, lake: LakeCatalog, table: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Keep ``table`` with one row per process id: latest event, its time and the status.

    The aggregation emits only process ids that changed in a micro-batch
    (update mode); each batch merges them into the table in one commit.
    """

    def commit(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "process_id",
            F.col("last.as_on").alias("last_event_at"),
            F.col("last.log").alias("last_log"),
            status_of(F.col("last.log")).alias("status"),
        )
        if not lake.exists(table):
            lake.create(table, rows)
        else:
            lake.rewrite(table, upsert(lake.read(table), rows, ["process_id"]))

    writer = latest_status(stream).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return with_trigger(writer.foreachBatch(commit), trigger).start()
