"""Loader runs reconstructed from the process log.

A run starts at a ``Spark process started, process-id:...`` row and holds the
rows of the same process id up to, not including, that id's next start.
Process ids are reused (``42`` and ``1`` by many jobs), so rows are assigned
to runs with :func:`tideload.operators.skew.running_max` over hourly buckets
instead of one window per process id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideload.functions import logtext as L
from tideload.functions.timecols import hour_bucket, seconds_between, utc_day
from tideload.io import read_table
from tideload.operators.skew import competition_rank_desc, running_max


def clean_log(process_log: DataFrame) -> DataFrame:
    """Distinct process-log rows with a log text, hash-partitioned by process id and hour.

    Partitioning by (process_id, hour) spreads a reused process id over many
    tasks and already satisfies both the de-duplication and the per-hour
    run windows, so the log is shuffled once.
    """
    rows = process_log.select("process_id", "log", "as_on").filter(F.col("log").isNotNull())
    rows = rows.withColumn("_hour", hour_bucket(F.col("as_on")))
    return rows.repartition("process_id", "_hour").distinct()


def assign_runs(log: DataFrame) -> DataFrame:
    """Add ``started_at``: the start of the run each row belongs to (NULL before the first start)."""
    start_ts = F.when(L.starts_with(F.col("log"), L.STARTED_PREFIX), F.col("as_on"))
    if "_hour" not in log.columns:
        log = log.withColumn("_hour", hour_bucket(F.col("as_on")))
    return running_max(log, ["process_id"], "as_on", start_ts, "_hour", "started_at")


def runs(process_log: DataFrame) -> DataFrame:
    """One row per run with its end, outcome, record total, loaded steps and last event."""
    rows = assign_runs(clean_log(process_log)).filter(F.col("started_at").isNotNull())
    log = F.col("log")
    succ = F.min(F.when(L.starts_with(log, L.SUCCESS_PREFIX), F.col("as_on")))
    fail = F.min(F.when(L.starts_with(log, L.FAILURE_PREFIX), F.col("as_on")))
    agg = rows.groupBy("process_id", "started_at").agg(
        succ.alias("_succ"),
        fail.alias("_fail"),
        F.sum(L.fetch_records(log)).cast("bigint").alias("total_records"),
        F.count(F.when(L.starts_with(log, L.LOADING_PREFIX), 1)).alias("steps_loaded"),
        F.max(F.struct("as_on", "log")).alias("_last"),
    )
    s, f = F.col("_succ"), F.col("_fail")
    outcome = (
        F.when(f.isNotNull() & (s.isNull() | (f <= s)), F.lit("failure"))
        .when(s.isNotNull(), F.lit("success"))
        .otherwise(F.lit("unfinished"))
    )
    return agg.select(
        "process_id",
        "started_at",
        F.least(s, f).alias("ended_at"),
        outcome.alias("outcome"),
        "total_records",
        "steps_loaded",
        F.col("_last.as_on").alias("last_event_at"),
        F.col("_last.log").alias("last_log"),
    )


def run_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start, end, outcome, records fetched and steps loaded of every run."""
    return runs(read_table(spark, tables_dir, "process_log")).select(
        "process_id", "started_at", "ended_at", "outcome", "total_records", "steps_loaded"
    )


def run_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of start: runs, failures, unfinished runs, mean and max duration of finished runs."""
    r = runs(read_table(spark, tables_dir, "process_log"))
    secs = seconds_between(F.col("started_at"), F.col("ended_at"))
    return r.groupBy(utc_day(F.col("started_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("outcome") == "failure", 1)).alias("failures"),
        F.count(F.when(F.col("outcome") == "unfinished", 1)).alias("unfinished"),
        F.avg(secs).alias("avg_seconds"),
        F.max(secs).alias("max_seconds"),
    )


def stalled_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs that never logged success or failure, with their last event."""
    r = runs(read_table(spark, tables_dir, "process_log"))
    return r.filter(F.col("outcome") == "unfinished").select(
        "process_id", "started_at", "last_event_at", "last_log"
    )


def fetch_events(process_log: DataFrame) -> DataFrame:
    """Distinct fetch events with their step and record count."""
    log = F.col("log")
    return (
        process_log.select("process_id", "log", "as_on")
        .filter(L.is_fetch_event(log))
        .distinct()
        .select("process_id", "as_on", L.fetch_step(log).alias("step"), L.fetch_records(log).alias("records"))
    )


def daily_loaded_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: fetch events, records fetched and empty fetches."""
    ev = fetch_events(read_table(spark, tables_dir, "process_log"))
    return ev.groupBy(utc_day(F.col("as_on")).alias("day")).agg(
        F.count(F.lit(1)).alias("fetch_events"),
        F.sum("records").cast("bigint").alias("records"),
        F.count(F.when(F.col("records") == 0, 1)).alias("empty_fetches"),
    )


def failure_reasons(process_log: DataFrame) -> DataFrame:
    """Distinct failure rows with their normalised reason.

    The reason is the text after the failure prefix, cut at the first line
    break, with every run of digits replaced by ``#`` and outer white space removed.
    """
    log = F.col("log")
    rest = F.substring(log, len(L.FAILURE_PREFIX) + 1, 1 << 30)
    first_line = F.regexp_extract(rest, r"\A[^\r\n]*", 0)
    reason = F.regexp_replace(F.regexp_replace(first_line, "[0-9]+", "#"), r"\A\s+|\s+\z", "")
    return (
        process_log.select("process_id", "log", "as_on")
        .filter(L.starts_with(log, L.FAILURE_PREFIX))
        .distinct()
        .select("process_id", reason.alias("reason"))
    )


def failure_reason_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure reasons ranked by how often they occur; ties share a rank."""
    counts = failure_reasons(read_table(spark, tables_dir, "process_log")).groupBy("reason").agg(
        F.count(F.lit(1)).alias("failures"), F.countDistinct("process_id").alias("processes")
    )
    return competition_rank_desc(counts, "failures").select("reason", "failures", "processes", "rank")


def logged_vs_ledger_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the log says were fetched against rows the step ledger says were written, per process id."""
    logged = fetch_events(read_table(spark, tables_dir, "process_log")).groupBy("process_id").agg(
        F.sum("records").cast("bigint").alias("logged_records")
    )
    ledger = (
        read_table(spark, tables_dir, "step_ledger")
        .distinct()
        .groupBy("process_id")
        .agg(F.sum("rows_written").cast("bigint").alias("ledger_records"))
    )
    both = logged.join(ledger, on="process_id", how="full")
    diff = F.coalesce(F.col("logged_records"), F.lit(0)) - F.coalesce(F.col("ledger_records"), F.lit(0))
    return both.select("process_id", "logged_records", "ledger_records", diff.cast("bigint").alias("difference"))


def row_count_anomaly(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> DataFrame:
    """Fetch events whose record count lies more than ``threshold`` sample deviations from its step's mean.

    Group statistics are aggregated first (partial aggregation keeps a hot
    process id balanced) and joined back to the events.
    """
    ev = fetch_events(read_table(spark, tables_dir, "process_log"))
    stats = (
        ev.groupBy("process_id", "step")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg("records").alias("_mean"),
            F.stddev_samp("records").alias("_sd"),
        )
        .filter((F.col("_n") >= 3) & (F.col("_sd") > 0))
    )
    z = (F.col("records") - F.col("_mean")) / F.col("_sd")
    return (
        ev.join(stats, on=["process_id", "step"], how="inner")
        .withColumn("z", z)
        .filter(F.abs(F.col("z")) > threshold)
        .select("process_id", "step", "as_on", "records", "z")
    )


_RUNS_SQL = """
WITH l AS (SELECT DISTINCT process_id, log, as_on FROM process_log WHERE log IS NOT NULL),
s AS (
  SELECT process_id, as_on AS started_at,
         lead(as_on) OVER (PARTITION BY process_id ORDER BY as_on) AS next_start
  FROM (SELECT DISTINCT process_id, as_on FROM l
        WHERE starts_with(log, 'Spark process started, process-id:'))),
r AS (
  SELECT s.process_id, s.started_at, l.log, l.as_on FROM s JOIN l
    ON l.process_id = s.process_id AND l.as_on >= s.started_at
   AND (s.next_start IS NULL OR l.as_on < s.next_start)),
g AS (
  SELECT process_id, started_at,
         min(as_on) FILTER (WHERE starts_with(log, 'Successfully completed loading data')) AS succ,
         min(as_on) FILTER (WHERE starts_with(log, 'Exception while loading records to the target:')) AS fail,
         sum(CASE WHEN regexp_full_match(log, 'Completed fetching records: [0-9]+, total records: [0-9]+')
                  THEN CAST(regexp_extract(log, 'total records: ([0-9]+)$', 1) AS BIGINT) END) AS total_records,
         count(*) FILTER (WHERE starts_with(log, 'Loading records to the target:')) AS steps_loaded,
         max(as_on) AS last_event_at,
         arg_max(log, (as_on, log)) AS last_log
  FROM r GROUP BY process_id, started_at),
runs AS (
  SELECT process_id, started_at,
         CASE WHEN succ IS NULL THEN fail WHEN fail IS NULL THEN succ ELSE least(succ, fail) END AS ended_at,
         CASE WHEN fail IS NOT NULL AND (succ IS NULL OR fail <= succ) THEN 'failure'
              WHEN succ IS NOT NULL THEN 'success' ELSE 'unfinished' END AS outcome,
         total_records, steps_loaded, last_event_at, last_log
  FROM g)
"""

# Runs per process id and start, as the process log records them.
RUN_OUTCOME_SUMMARY_SQL = _RUNS_SQL + """
SELECT process_id, started_at, ended_at, outcome, total_records, steps_loaded FROM runs
"""

# Daily run counts, failures, unfinished runs and durations of finished runs.
RUN_DURATION_STATS_SQL = _RUNS_SQL + """
SELECT CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS runs,
       count(*) FILTER (WHERE outcome = 'failure') AS failures,
       count(*) FILTER (WHERE outcome = 'unfinished') AS unfinished,
       avg(epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS avg_seconds,
       max(epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS max_seconds
FROM runs GROUP BY 1
"""

# Runs with neither a success nor a failure row, with their last event.
STALLED_RUNS_SQL = _RUNS_SQL + """
SELECT process_id, started_at, last_event_at, last_log FROM runs WHERE outcome = 'unfinished'
"""

_FETCH_EVENTS_SQL = """
WITH ev AS (
  SELECT process_id, as_on,
         CAST(regexp_extract(log, '^Completed fetching records: ([0-9]+)', 1) AS INTEGER) AS step,
         CAST(regexp_extract(log, 'total records: ([0-9]+)$', 1) AS BIGINT) AS records
  FROM (SELECT DISTINCT process_id, log, as_on FROM process_log)
  WHERE regexp_full_match(log, 'Completed fetching records: [0-9]+, total records: [0-9]+'))
"""

# Daily fetch events, records fetched and empty fetches.
DAILY_LOADED_ROWS_SQL = _FETCH_EVENTS_SQL + """
SELECT CAST(as_on AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS fetch_events,
       sum(records) AS records, count(*) FILTER (WHERE records = 0) AS empty_fetches
FROM ev GROUP BY 1
"""

# Normalised failure reasons ranked by frequency.
FAILURE_REASON_RANKING_SQL = """
WITH f AS (
  SELECT process_id,
         trim(regexp_replace(regexp_extract(substr(log, length('Exception while loading records to the target:') + 1), '^[^' || chr(13) || chr(10) || ']*', 0), '[0-9]+', '#', 'g'),
              ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS reason
  FROM (SELECT DISTINCT process_id, log, as_on FROM process_log)
  WHERE starts_with(log, 'Exception while loading records to the target:')),
c AS (SELECT reason, count(*) AS failures, count(DISTINCT process_id) AS processes FROM f GROUP BY reason)
SELECT reason, failures, processes, CAST(rank() OVER (ORDER BY failures DESC) AS INTEGER) AS rank FROM c
"""

# Logged record totals against ledger row totals per process id.
LOGGED_VS_LEDGER_COUNTS_SQL = _FETCH_EVENTS_SQL + """
, lg AS (SELECT process_id, sum(records) AS logged_records FROM ev GROUP BY process_id),
ld AS (SELECT process_id, CAST(sum(rows_written) AS BIGINT) AS ledger_records
       FROM (SELECT DISTINCT * FROM step_ledger) GROUP BY process_id)
SELECT coalesce(lg.process_id, ld.process_id) AS process_id, logged_records, ledger_records,
       coalesce(logged_records, 0) - coalesce(ledger_records, 0) AS difference
FROM lg FULL JOIN ld ON lg.process_id = ld.process_id
"""

# Fetch events more than three sample deviations from their step's mean count.
ROW_COUNT_ANOMALY_SQL = _FETCH_EVENTS_SQL + """
, st AS (SELECT process_id, step, avg(records) AS m, stddev_samp(records) AS sd, count(*) AS n
         FROM ev GROUP BY process_id, step)
SELECT ev.process_id, ev.step, ev.as_on, ev.records, (ev.records - st.m) / st.sd AS z
FROM ev JOIN st ON ev.process_id = st.process_id AND ev.step = st.step
WHERE st.n >= 3 AND st.sd > 0 AND abs((ev.records - st.m) / st.sd) > 3
"""
