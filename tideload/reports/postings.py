"""Data-quality and reconciliation reports over the source extract and the mart table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideload.io import read_table, table_path
from tideload.operators.mapping import all_null
from tideload.operators.merge import change_kinds, latest_per_key, latest_ties
from tideload.settings import new_work_dir
from tideload.sources.lake import read_declared, sql_source

# Columns the source extract and the mart table share (besides the business key).
SHARED_VALUES = ["account_no", "branch_code", "business_date", "amount", "currency", "status", "memo"]

# The extract's declared schema.
SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("posting_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("account_no", T.StringType()),
        T.StructField("branch_code", T.StringType()),
        T.StructField("business_date", T.DateType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("memo", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)


def slice_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and amount totals of source and target per branch-day slice (NULL is its own group)."""
    keys = ["branch_code", "business_date"]

    def totals(df: DataFrame, p: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"{p}_rows"), F.sum("amount").alias(f"{p}_amount"))

    s = totals(read_table(spark, tables_dir, "load_source"), "src")
    t = totals(read_table(spark, tables_dir, "load_target"), "tgt").withColumnsRenamed({k: f"_t_{k}" for k in keys})
    cond = [s[k].eqNullSafe(t[f"_t_{k}"]) for k in keys]
    j = s.join(t, cond, "full")
    return j.select(
        *[F.coalesce(F.col(k), F.col(f"_t_{k}")).alias(k) for k in keys],
        F.coalesce("src_rows", F.lit(0)).alias("src_rows"),
        F.coalesce("tgt_rows", F.lit(0)).alias("tgt_rows"),
        "src_amount",
        "tgt_amount",
    )


def target_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business keys stored more than once in the mart table, with their surrogate keys.

    Keys are counted first (combined map-side); surrogate keys are gathered
    only for the keys that repeat.
    """
    t = read_table(spark, tables_dir, "load_target").filter(F.col("posting_id").isNotNull())
    dup = t.groupBy("posting_id").agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") >= 2)
    sks = t.join(dup.select("posting_id"), "posting_id", "left_semi").groupBy("posting_id").agg(
        F.sort_array(F.collect_list("posting_sk")).alias("posting_sks")
    )
    return dup.join(sks, "posting_id").select("posting_id", "n_rows", "posting_sks")


def upsert_key_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source keys whose latest update time is shared by two or more distinct rows."""
    return latest_ties(read_table(spark, tables_dir, "load_source"), "posting_id", "updated_at")


def latest_version_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extract reduced to its latest version per posting_id (NULL update times earliest)."""
    return latest_per_key(read_table(spark, tables_dir, "load_source"), ["posting_id"], "updated_at")


def change_capture_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business key: insert, update, unchanged or absent between extract and mart."""
    src = latest_per_key(read_table(spark, tables_dir, "load_source"), ["posting_id"], "updated_at")
    tgt = read_table(spark, tables_dir, "load_target")
    return change_kinds(src, tgt, "posting_id", SHARED_VALUES)


def canonical_code(value):
    return F.upper(F.regexp_replace(value, r"\A\s+|\s+\z", ""))


def slice_value_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code values that differ from their trimmed upper-case form, which exact slices silently miss."""
    src = read_table(spark, tables_dir, "load_source")
    long = src.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in ("branch_code", "currency", "status")])
        ).alias("v")
    ).select("v.column_name", "v.raw_value")
    variants = long.filter(F.col("raw_value").isNotNull() & (F.col("raw_value") != canonical_code(F.col("raw_value"))))
    return variants.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows")).select(
        "column_name", "raw_value", canonical_code(F.col("raw_value")).alias("canonical"), "rows"
    )


def flag_rows(df: DataFrame) -> DataFrame:
    """Add ``reject_reason``: ``all_null``, ``null_key`` or NULL for a valid row."""
    reason = F.when(all_null(df.columns), F.lit("all_null")).when(F.col("posting_id").isNull(), F.lit("null_key"))
    return df.withColumn("reject_reason", reason)


def ingest_validated(spark: SparkSession, path: str, clean_path: str, quarantine_path: str) -> DataFrame:
    """Read the extract under its declared schema, write valid rows and rejected rows apart.

    Returns both sets read back, each row with its reason (NULL when valid).
    """
    flagged = flag_rows(read_declared(spark, path, SOURCE_SCHEMA))
    flagged.filter(F.col("reject_reason").isNull()).drop("reject_reason").write.mode("errorifexists").parquet(clean_path)
    flagged.filter(F.col("reject_reason").isNotNull()).write.mode("errorifexists").parquet(quarantine_path)
    clean = spark.read.parquet(clean_path).withColumn("reject_reason", F.lit(None).cast("string"))
    return clean.unionByName(spark.read.parquet(quarantine_path))


def schema_validated_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extract read under its declared schema, valid and rejected rows written apart, with reasons."""
    work = new_work_dir(spark, "schema_validated_ingest")
    return ingest_validated(spark, table_path(tables_dir, "load_source"), f"{work}/clean", f"{work}/quarantine")


def approx_distinct_accounts_per_branch(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows and estimated distinct accounts per branch (HyperLogLog++, relative error ``rsd``)."""
    return read_table(spark, tables_dir, "load_source").groupBy("branch_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("account_no", rsd).cast("double").alias("approx_accounts"),
    )


def amount_quantiles_per_branch(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of amounts per branch, rank error about n / ``accuracy``."""
    amount = F.col("amount")
    value = F.when(amount.isNotNull() & ~F.isnan(amount), amount)
    q = read_table(spark, tables_dir, "load_source").groupBy("branch_code").agg(
        F.count(value).alias("n"), F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return q.select("branch_code", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def hot_account_detection(spark: SparkSession, tables_dir: str, min_share: float = 0.05) -> DataFrame:
    """Accounts holding at least ``min_share`` of the postings with an account, with their share.

    Counts are exact and combined map-side; the denominator is a scalar subquery.
    """
    src = read_table(spark, tables_dir, "load_source").filter(F.col("account_no").isNotNull())
    total = src.select(F.count(F.lit(1))).scalar()
    counts = src.groupBy("account_no").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("account_no", (F.col("n") / total).alias("est_share")).filter(F.col("est_share") >= min_share)


def source_column_profile(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact non-NULL count and estimated distinct values of every column, in one pass.

    Each row is unpivoted into (column, 64-bit hash of the value) pairs and
    aggregated per column: one small HyperLogLog per column and task, combined
    map-side.  Hashing keeps text exact and gives every NaN the same value.
    """
    src = read_table(spark, tables_dir, "load_source")
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))).alias("h"))
            for c in src.columns
        ]
    )
    long = src.select(F.explode(pairs).alias("p")).select("p.column_name", "p.h")
    return long.groupBy("column_name").agg(
        F.count("h").alias("non_nulls"), F.approx_count_distinct("h", rsd).cast("double").alias("approx_distinct")
    )


# The step query of the Spark-table source example.
POSTED_BRANCH_QUERY = (
    "SELECT branch_code, count(*) AS n_postings, count(DISTINCT account_no) AS n_accounts "
    "FROM load_source WHERE status = 'POSTED' GROUP BY branch_code"
)


def sql_query_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A step's SQL over Spark tables as its source relation."""
    return sql_source(spark, POSTED_BRANCH_QUERY, {"load_source": read_table(spark, tables_dir, "load_source")})


# Per branch-day slice: rows and amount totals of source and target.
SLICE_RECONCILIATION_SQL = """
WITH s AS (SELECT branch_code, business_date, count(*) AS src_rows, sum(amount) AS src_amount FROM load_source GROUP BY ALL),
t AS (SELECT branch_code, business_date, count(*) AS tgt_rows, sum(amount) AS tgt_amount FROM load_target GROUP BY ALL)
SELECT coalesce(s.branch_code, t.branch_code) AS branch_code, coalesce(s.business_date, t.business_date) AS business_date,
       coalesce(src_rows, 0) AS src_rows, coalesce(tgt_rows, 0) AS tgt_rows, src_amount, tgt_amount
FROM s FULL JOIN t ON s.branch_code IS NOT DISTINCT FROM t.branch_code AND s.business_date IS NOT DISTINCT FROM t.business_date
"""

# Business keys stored more than once in the mart table.
TARGET_DUPLICATE_KEYS_SQL = """
SELECT posting_id, count(*) AS n_rows, list_sort(list(posting_sk)) AS posting_sks
FROM load_target WHERE posting_id IS NOT NULL GROUP BY posting_id HAVING count(*) >= 2
"""

# Keys whose latest update time is carried by several distinct rows.
UPSERT_KEY_TIES_SQL = """
WITH d AS (SELECT DISTINCT * FROM load_source WHERE posting_id IS NOT NULL AND updated_at IS NOT NULL),
m AS (SELECT posting_id, max(updated_at) AS updated_at FROM d GROUP BY posting_id)
SELECT m.posting_id, m.updated_at, count(*) AS n_versions
FROM d JOIN m ON d.posting_id = m.posting_id AND d.updated_at = m.updated_at
GROUP BY m.posting_id, m.updated_at HAVING count(*) >= 2
"""

# Code values that differ from their canonical form.
SLICE_VALUE_VARIANTS_SQL = """
WITH v AS (
  SELECT 'branch_code' AS column_name, branch_code AS raw_value FROM load_source
  UNION ALL SELECT 'currency', currency FROM load_source
  UNION ALL SELECT 'status', status FROM load_source)
SELECT column_name, raw_value,
       upper(regexp_replace(raw_value, '^\\s+|\\s+$', '', 'g')) AS canonical, count(*) AS rows
FROM v WHERE raw_value IS NOT NULL AND raw_value <> upper(regexp_replace(raw_value, '^\\s+|\\s+$', '', 'g'))
GROUP BY 1, 2
"""

# The extract with each row's reject reason.
SCHEMA_VALIDATED_INGEST_SQL = """
SELECT *, CASE WHEN posting_id IS NULL AND batch_id IS NULL AND account_no IS NULL AND branch_code IS NULL
                    AND business_date IS NULL AND amount IS NULL AND currency IS NULL AND status IS NULL
                    AND memo IS NULL AND updated_at IS NULL THEN 'all_null'
               WHEN posting_id IS NULL THEN 'null_key' END AS reject_reason
FROM load_source
"""

# Branches of POSTED rows with their counts.
SQL_QUERY_SOURCE_SQL = """
SELECT branch_code, count(*) AS n_postings, count(DISTINCT account_no) AS n_accounts
FROM load_source WHERE status = 'POSTED' GROUP BY branch_code
"""

# Accounts holding at least 5% of the postings that have an account, with their exact share.
HOT_ACCOUNT_DETECTION_SQL = """
WITH a AS (SELECT account_no, count(*) AS n FROM load_source WHERE account_no IS NOT NULL GROUP BY account_no),
t AS (SELECT sum(n) AS total FROM a)
SELECT account_no, n / total AS est_share FROM a, t WHERE n / total >= 0.05
"""
