"""Reports over job messages, the step ledger and connection profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideload.functions import jobspec as J
from tideload.functions.timecols import seconds_between, utc_day, utc_hour
from tideload.io import read_table
from tideload.operators.skew import running_max
from tideload.plans.profiles import with_write_family
from tideload.settings import new_namespace
from tideload.sinks.lake import LakeCatalog

MESSAGE_KEY = ["topic", "partition", "offset"]
STEP_KEY = ["topic", "partition", "offset", "step"]
# Offsets per bucket when a partition's messages are spread over tasks.
OFFSET_BUCKET = 1 << 16


def distinct_messages(job_messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); redelivered copies are identical."""
    return job_messages.dropDuplicates(MESSAGE_KEY)


def job_candidates(job_messages: DataFrame) -> DataFrame:
    """Distinct messages whose key marks them as load jobs, with the parsed ``job`` map."""
    return J.with_job(distinct_messages(job_messages.filter(J.is_job_key(F.col("msg_key")))))


def decoded_steps(job_messages: DataFrame) -> DataFrame:
    """Valid steps of job messages (see :func:`tideload.functions.jobspec.explode_steps`)."""
    return J.explode_steps(job_candidates(job_messages))


def message_redelivery_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message once: redelivered copies of a (topic, partition, offset) dropped."""
    return distinct_messages(read_table(spark, tables_dir, "job_messages"))


def key_prefix_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose key marks them as load jobs (case-sensitive, untrimmed prefix)."""
    return read_table(spark, tables_dir, "job_messages").filter(J.is_job_key(F.col("msg_key")))


def first_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first job message of each key, by (partition, offset, topic).

    A min-by aggregation is combined map-side, so a key carrying a quarter of
    the messages still spreads over every task.
    """
    m = key_prefix_filter(spark, tables_dir)
    first = m.groupBy("msg_key").agg(
        F.min_by(F.struct("topic", "partition", "offset", "value"), F.struct("partition", "offset", "topic")).alias("m")
    )
    return first.select("msg_key", "m.topic", "m.partition", "m.offset", "m.value")


def job_name(key):
    rest = F.substring(key, len(J.JOB_KEY_PREFIX) + 1, 1 << 30)
    return F.when(rest.startswith("-"), F.substring(rest, 2, 1 << 30)).otherwise(rest)


def message_volume_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job messages per UTC hour and job name (the key after the job prefix)."""
    m = distinct_messages(key_prefix_filter(spark, tables_dir))
    return m.groupBy(utc_hour(F.col("msg_ts")).alias("hour"), job_name(F.col("msg_key")).alias("job_name")).agg(
        F.count(F.lit(1)).alias("messages")
    )


def late_message_detection(spark: SparkSession, tables_dir: str, max_lag_seconds: int = 300) -> DataFrame:
    """Messages whose broker time lags the latest earlier offset of their partition by more than the limit."""
    m = distinct_messages(read_table(spark, tables_dir, "job_messages")).select(*MESSAGE_KEY, "msg_ts")
    bucket = F.floor(F.col("offset") / F.lit(OFFSET_BUCKET))
    with_prior = running_max(m, ["topic", "partition"], "offset", F.col("msg_ts"), bucket, "prior_max", strict=True)
    late = with_prior.filter(F.col("msg_ts") < F.col("prior_max") - F.expr(f"INTERVAL {max_lag_seconds} SECONDS"))
    return late.select(*MESSAGE_KEY, "msg_ts", seconds_between(F.col("msg_ts"), F.col("prior_max")).alias("lateness_seconds"))


def partition_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: greatest offset, last offset the ledger finished, and messages still waiting."""
    offsets = read_table(spark, tables_dir, "job_messages").select(*MESSAGE_KEY).distinct()
    finished = (
        read_table(spark, tables_dir, "step_ledger")
        .groupBy("topic", "partition")
        .agg(F.max("offset").alias("last_finished_offset"))
    )
    joined = offsets.join(finished, on=["topic", "partition"], how="left")
    lfo = F.col("last_finished_offset")
    return joined.groupBy("topic", "partition").agg(
        F.max("offset").alias("max_offset"),
        F.max(lfo).alias("last_finished_offset"),
        F.count(F.when(lfo.isNull() | (F.col("offset") > lfo), 1)).alias("backlog"),
    )


def job_spec_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per valid step of every job message, with profiles, query, target, mode, fields and parameters."""
    return decoded_steps(read_table(spark, tables_dir, "job_messages")).select(*J.STEP_COLUMNS)


def step_hook_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pre- and post-load statements of every valid step, in the order they run."""
    steps = decoded_steps(read_table(spark, tables_dir, "job_messages"))
    pre = steps.select(*STEP_KEY, F.lit("pre").alias("phase"), F.posexplode("pre_queries").alias("k", "statement"))
    post = steps.select(*STEP_KEY, F.lit("post").alias("phase"), F.posexplode("post_queries").alias("k", "statement"))
    return pre.unionByName(post).select(*STEP_KEY, "phase", F.col("k").cast("int").alias("k"), "statement")


def json_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level step-0 settings of every message whose value is a JSON object, whatever its key."""
    m = J.with_job(distinct_messages(read_table(spark, tables_dir, "job_messages"))).filter(F.col("job").isNotNull())

    def get(k):
        return F.try_element_at(F.col("job"), F.lit(k))

    return m.select(
        *MESSAGE_KEY,
        get("process_id").alias("process_id"),
        get("0-source").alias("source0"),
        get("0-target").alias("target0"),
        get("0-target-table").alias("target_table0"),
        get("0-mode").alias("mode0"),
    )


def rejected_messages(job_messages: DataFrame) -> DataFrame:
    """Job messages that cannot run, with the first reason that applies."""
    c = job_candidates(job_messages).withColumn("reason", J.rejection_reason(F.col("job")))
    return c.filter(F.col("reason").isNotNull()).select(*MESSAGE_KEY, "msg_key", "reason")


def pending_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid steps of runnable job messages that the step ledger does not record as finished."""
    c = job_candidates(read_table(spark, tables_dir, "job_messages"))
    runnable = c.filter(J.rejection_reason(F.col("job")).isNull())
    steps = J.explode_steps(runnable)
    ledger = read_table(spark, tables_dir, "step_ledger").select(*STEP_KEY)
    return steps.join(ledger, on=STEP_KEY, how="left_anti").select(*STEP_KEY, "process_id")


def rows_written_per_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily steps and rows written per target table, from finished steps matched to decoded jobs."""
    ledger = read_table(spark, tables_dir, "step_ledger").distinct()
    steps = decoded_steps(read_table(spark, tables_dir, "job_messages")).select(*STEP_KEY, "target_table")
    matched = ledger.join(steps, on=STEP_KEY, how="inner")
    return matched.groupBy("target_table", utc_day(F.col("finished_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("steps"), F.sum("rows_written").cast("bigint").alias("rows_written")
    )


def profile_write_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Database family, default write mode and name qualification of every connection profile."""
    p = with_write_family(read_table(spark, tables_dir, "conn_profiles"))
    return p.select("profile_name", "family", "default_mode", "qualify_with_database")


def target_table_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each step's target profile family and the table name its write goes to."""
    steps = decoded_steps(read_table(spark, tables_dir, "job_messages"))
    prof = with_write_family(read_table(spark, tables_dir, "conn_profiles"))
    j = steps.join(prof, steps["target"] == prof["profile_name"], "left")
    write_table = F.when(
        F.col("qualify_with_database"), F.concat(F.col("database_name"), F.lit("."), F.col("target_table"))
    ).otherwise(F.when(F.col("family").isNotNull(), F.col("target_table")))
    return j.select(*STEP_KEY, "target", "family", write_table.alias("write_table"))


# Messages once per (topic, partition, offset).
MESSAGE_REDELIVERY_DEDUP_SQL = """
SELECT msg_key, topic, "partition", "offset", msg_ts, value FROM job_messages
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
"""

# Messages whose key starts with the job prefix.
KEY_PREFIX_FILTER_SQL = """
SELECT * FROM job_messages WHERE starts_with(msg_key, 'integration-meta-for-spark')
"""

# First job message per key by (partition, offset, topic).
FIRST_PER_KEY_SQL = """
SELECT msg_key, topic, "partition", "offset", value FROM job_messages
WHERE starts_with(msg_key, 'integration-meta-for-spark')
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY "partition", "offset", topic) = 1
"""

# Hourly job messages per job name.
MESSAGE_VOLUME_HOURLY_SQL = """
WITH m AS (
  SELECT DISTINCT ON (topic, "partition", "offset") msg_key, msg_ts FROM job_messages
  WHERE starts_with(msg_key, 'integration-meta-for-spark')),
n AS (SELECT msg_ts, substr(msg_key, length('integration-meta-for-spark') + 1) AS rest FROM m)
SELECT date_trunc('hour', msg_ts) AS hour,
       CASE WHEN starts_with(rest, '-') THEN substr(rest, 2) ELSE rest END AS job_name,
       count(*) AS messages
FROM n GROUP BY 1, 2
"""

# Messages more than five minutes behind the latest earlier offset of their partition.
LATE_MESSAGE_DETECTION_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", msg_ts FROM job_messages),
p AS (SELECT *, max(msg_ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM m)
SELECT topic, "partition", "offset", msg_ts, (epoch_us(prior_max) - epoch_us(msg_ts)) / 1e6 AS lateness_seconds
FROM p WHERE msg_ts < prior_max - INTERVAL 5 MINUTE
"""

# Per topic partition: greatest offset, last finished offset and waiting messages.
PARTITION_BACKLOG_SQL = """
WITH f AS (SELECT topic, "partition", max("offset") AS lfo FROM step_ledger GROUP BY 1, 2),
o AS (SELECT DISTINCT topic, "partition", "offset" FROM job_messages)
SELECT o.topic, o."partition", max(o."offset") AS max_offset, max(f.lfo) AS last_finished_offset,
       count(*) FILTER (WHERE f.lfo IS NULL OR o."offset" > f.lfo) AS backlog
FROM o LEFT JOIN f ON o.topic = f.topic AND o."partition" = f."partition"
GROUP BY 1, 2
"""

# Family, default mode and qualification per connection profile.
PROFILE_WRITE_MODE_SQL = """
WITH p AS (
  SELECT profile_name,
         CASE WHEN contains(driver_class, 'mysql') THEN 'mysql'
              WHEN contains(driver_class, 'postgre') THEN 'postgresql'
              WHEN contains(driver_class, 'oracle') THEN 'oracle' ELSE 'other' END AS family
  FROM conn_profiles)
SELECT profile_name, family, CASE WHEN family = 'postgresql' THEN 'replace_slice' ELSE 'append' END AS default_mode,
       family = 'mysql' AS qualify_with_database
FROM p
"""

# Step-0 settings of every message whose value is a JSON object.
JSON_TO_TABLE_SQL = """
WITH m AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value FROM job_messages),
o AS (SELECT * FROM m WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)
SELECT topic, "partition", "offset",
       CASE json_type(value, '$.process_id') WHEN 'VARCHAR' THEN json_extract_string(value, '$.process_id')
            WHEN 'NULL' THEN NULL ELSE CAST(json_extract(value, '$.process_id') AS VARCHAR) END AS process_id,
       json_extract_string(value, '$."0-source"') AS source0,
       json_extract_string(value, '$."0-target"') AS target0,
       json_extract_string(value, '$."0-target-table"') AS target_table0,
       json_extract_string(value, '$."0-mode"') AS mode0
FROM o
"""

# Valid steps of runnable job messages that the step ledger does not record.
RESTART_PENDING_STEPS_SQL = """
WITH m AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value FROM job_messages
  WHERE starts_with(msg_key, 'integration-meta-for-spark')),
o AS (
  SELECT * FROM m
  WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
    AND coalesce(json_type(value, '$.process_id'), 'NULL') <> 'NULL'),
k AS (SELECT topic, "partition", "offset", value, unnest(json_keys(value)) AS key FROM o),
profile_ok AS (
  SELECT topic, "partition", "offset", CAST(split_part(key, '-', 1) AS INTEGER) AS n, split_part(key, '-', 2) AS kind
  FROM k
  WHERE regexp_full_match(key, '[0-9]+-(source|target)')
    AND coalesce(json_type(value, '$."' || key || '"'), 'NULL') <> 'NULL'
    AND json_extract_string(value, '$."' || key || '"') <> ''
    AND lower(json_extract_string(value, '$."' || key || '"')) <> 'null'),
good AS (
  SELECT topic, "partition", "offset", n FROM profile_ok GROUP BY ALL HAVING count(DISTINCT kind) = 2),
cands AS (
  SELECT o.topic, o."partition", o."offset", unnest(range(0, len(json_keys(o.value)) + 1)) AS n FROM o),
counts AS (
  SELECT c.topic, c."partition", c."offset", min(c.n) AS n_steps
  FROM cands c LEFT JOIN good g ON c.topic = g.topic AND c."partition" = g."partition" AND c."offset" = g."offset" AND c.n = g.n
  WHERE g.n IS NULL GROUP BY ALL),
bad AS (
  SELECT DISTINCT k.topic, k."partition", k."offset"
  FROM k JOIN counts c ON k.topic = c.topic AND k."partition" = c."partition" AND k."offset" = c."offset"
  WHERE regexp_full_match(k.key, '[0-9]+-field-.*')
    AND CAST(split_part(k.key, '-', 1) AS INTEGER) < c.n_steps
    AND coalesce(json_extract_string(k.value, '$."' || k.key || '".type'), '') NOT IN ('TEXT', 'INTEGER', 'NUMERIC', 'DATE')),
steps AS (
  SELECT c.topic, c."partition", c."offset", unnest(range(0, c.n_steps)) AS step,
         CASE WHEN json_type(o.value, '$.process_id') = 'VARCHAR'
              THEN nullif(json_extract_string(o.value, '$.process_id'), '')
              ELSE CAST(json_extract(o.value, '$.process_id') AS VARCHAR) END AS pid
  FROM counts c JOIN o ON c.topic = o.topic AND c."partition" = o."partition" AND c."offset" = o."offset"
  WHERE c.n_steps > 0
    AND NOT EXISTS (SELECT 1 FROM bad b WHERE b.topic = c.topic AND b."partition" = c."partition" AND b."offset" = c."offset"))
SELECT s.topic, s."partition", s."offset", CAST(s.step AS INTEGER) AS step, coalesce(s.pid, '1') AS process_id
FROM steps s
WHERE NOT EXISTS (SELECT 1 FROM step_ledger l WHERE l.topic = s.topic AND l."partition" = s."partition"
                  AND l."offset" = s."offset" AND l.step = s.step)
"""

# Rejected job messages with the first reason that applies.
MESSAGE_QUARANTINE_SQL = """
WITH m AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", msg_key, value FROM job_messages
  WHERE starts_with(msg_key, 'integration-meta-for-spark')),
v AS (SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_obj FROM m),
o AS (SELECT * FROM v WHERE is_obj),
k AS (SELECT topic, "partition", "offset", value, unnest(json_keys(value)) AS key FROM o),
profile_ok AS (
  SELECT topic, "partition", "offset", CAST(split_part(key, '-', 1) AS INTEGER) AS n, split_part(key, '-', 2) AS kind
  FROM k
  WHERE regexp_full_match(key, '[0-9]+-(source|target)')
    AND coalesce(json_type(value, '$."' || key || '"'), 'NULL') <> 'NULL'
    AND json_extract_string(value, '$."' || key || '"') <> ''
    AND lower(json_extract_string(value, '$."' || key || '"')) <> 'null'),
good AS (SELECT topic, "partition", "offset", n FROM profile_ok GROUP BY ALL HAVING count(DISTINCT kind) = 2),
cands AS (SELECT o.topic, o."partition", o."offset", unnest(range(0, len(json_keys(o.value)) + 1)) AS n FROM o),
counts AS (
  SELECT c.topic, c."partition", c."offset", min(c.n) AS n_steps
  FROM cands c LEFT JOIN good g ON c.topic = g.topic AND c."partition" = g."partition" AND c."offset" = g."offset" AND c.n = g.n
  WHERE g.n IS NULL GROUP BY ALL),
bad AS (
  SELECT DISTINCT k.topic, k."partition", k."offset"
  FROM k JOIN counts c ON k.topic = c.topic AND k."partition" = c."partition" AND k."offset" = c."offset"
  WHERE regexp_full_match(k.key, '[0-9]+-field-.*')
    AND CAST(split_part(k.key, '-', 1) AS INTEGER) < c.n_steps
    AND coalesce(json_extract_string(k.value, '$."' || k.key || '".type'), '') NOT IN ('TEXT', 'INTEGER', 'NUMERIC', 'DATE')),
pid AS (SELECT topic, "partition", "offset", coalesce(json_type(value, '$.process_id'), 'NULL') <> 'NULL' AS has_pid FROM o),
r AS (
  SELECT v.topic, v."partition", v."offset", v.msg_key,
         CASE WHEN NOT v.is_obj THEN 'bad_json'
              WHEN NOT p.has_pid THEN 'no_process_id'
              WHEN c.n_steps = 0 THEN 'no_steps'
              WHEN b.topic IS NOT NULL THEN 'bad_field_type' END AS reason
  FROM v
  LEFT JOIN pid p ON v.topic = p.topic AND v."partition" = p."partition" AND v."offset" = p."offset"
  LEFT JOIN counts c ON v.topic = c.topic AND v."partition" = c."partition" AND v."offset" = c."offset"
  LEFT JOIN bad b ON v.topic = b.topic AND v."partition" = b."partition" AND v."offset" = b."offset")
SELECT topic, "partition", "offset", msg_key, reason FROM r WHERE reason IS NOT NULL
"""

# Valid steps of job messages with their target profile and table (shared by the statements below).
_VALID_STEPS_SQL = """
WITH m AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value FROM job_messages
  WHERE starts_with(msg_key, 'integration-meta-for-spark')),
o AS (
  SELECT * FROM m
  WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
    AND coalesce(json_type(value, '$.process_id'), 'NULL') <> 'NULL'),
k AS (SELECT topic, "partition", "offset", value, unnest(json_keys(value)) AS key FROM o),
profile_ok AS (
  SELECT topic, "partition", "offset", CAST(split_part(key, '-', 1) AS INTEGER) AS n, split_part(key, '-', 2) AS kind
  FROM k
  WHERE regexp_full_match(key, '[0-9]+-(source|target)')
    AND coalesce(json_type(value, '$."' || key || '"'), 'NULL') <> 'NULL'
    AND json_extract_string(value, '$."' || key || '"') <> ''
    AND lower(json_extract_string(value, '$."' || key || '"')) <> 'null'),
good AS (SELECT topic, "partition", "offset", n FROM profile_ok GROUP BY ALL HAVING count(DISTINCT kind) = 2),
cands AS (SELECT o.topic, o."partition", o."offset", unnest(range(0, len(json_keys(o.value)) + 1)) AS n FROM o),
counts AS (
  SELECT c.topic, c."partition", c."offset", min(c.n) AS n_steps
  FROM cands c LEFT JOIN good g ON c.topic = g.topic AND c."partition" = g."partition" AND c."offset" = g."offset" AND c.n = g.n
  WHERE g.n IS NULL GROUP BY ALL),
steps AS (
  SELECT x.topic, x."partition", x."offset", CAST(x.step AS INTEGER) AS step,
         json_extract_string(x.value, '$."' || x.step || '-target"') AS target,
         json_extract_string(x.value, '$."' || x.step || '-target-table"') AS target_table
  FROM (SELECT c.topic, c."partition", c."offset", o.value, unnest(range(0, c.n_steps)) AS step
        FROM counts c JOIN o ON c.topic = o.topic AND c."partition" = o."partition" AND c."offset" = o."offset"
        WHERE c.n_steps > 0) x)
"""

# Each valid step's target family and the table its write goes to.
TARGET_TABLE_RESOLUTION_SQL = _VALID_STEPS_SQL + """
, p AS (
  SELECT profile_name, database_name,
         CASE WHEN contains(driver_class, 'mysql') THEN 'mysql'
              WHEN contains(driver_class, 'postgre') THEN 'postgresql'
              WHEN contains(driver_class, 'oracle') THEN 'oracle' ELSE 'other' END AS family
  FROM conn_profiles)
SELECT s.topic, s."partition", s."offset", s.step, s.target, p.family,
       CASE WHEN p.family = 'mysql' THEN p.database_name || '.' || s.target_table
            WHEN p.family IS NOT NULL THEN s.target_table END AS write_table
FROM steps s LEFT JOIN p ON s.target = p.profile_name
"""

# Daily finished steps and rows written per target table.
ROWS_WRITTEN_PER_TARGET_SQL = _VALID_STEPS_SQL + """
, l AS (SELECT DISTINCT * FROM step_ledger)
SELECT s.target_table, CAST(l.finished_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS steps,
       CAST(sum(l.rows_written) AS BIGINT) AS rows_written
FROM l JOIN steps s ON l.topic = s.topic AND l."partition" = s."partition" AND l."offset" = s."offset" AND l.step = s.step
GROUP BY 1, 2
"""

# Pre- and post-load statements of every valid step, up to the first missing or empty one.
STEP_HOOK_ORDER_SQL = _VALID_STEPS_SQL + """
, h AS (
  SELECT k.topic, k."partition", k."offset", CAST(split_part(k.key, '-', 1) AS INTEGER) AS step,
         CASE WHEN split_part(k.key, '-', 2) = 'pre' THEN 'pre' ELSE 'post' END AS phase,
         CAST(split_part(k.key, '-', 4) AS INTEGER) AS k,
         json_extract_string(k.value, '$."' || k.key || '"') AS statement
  FROM k WHERE regexp_full_match(k.key, '[0-9]+-(pre|post)-query-[0-9]+')),
present AS (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset", step, phase ORDER BY k) - 1 AS rn
  FROM h WHERE statement IS NOT NULL AND statement <> ''),
ends AS (
  SELECT topic, "partition", "offset", step, phase,
         coalesce(min(rn) FILTER (WHERE k <> rn), count(*)) AS end_k
  FROM present GROUP BY ALL)
SELECT s.topic, s."partition", s."offset", s.step, p.phase, CAST(p.k AS INTEGER) AS k, p.statement
FROM steps s
JOIN present p ON p.topic = s.topic AND p."partition" = s."partition" AND p."offset" = s."offset" AND p.step = s.step
JOIN ends e ON e.topic = p.topic AND e."partition" = p."partition" AND e."offset" = p."offset" AND e.step = p.step AND e.phase = p.phase
WHERE p.k < e.end_k
"""
