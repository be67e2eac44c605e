"""Running load jobs: steps in order, each with hooks, a read, a mapping and a write.

Rules a run keeps:

1. A step runs its pre-load statements, then its load, then its post-load
   statements.  An empty source skips only the load: hooks and later steps
   still run, and no delete or write touches the target.
2. A failure ends the job.  Earlier steps stay committed; the failure is
   logged and returned, and the caller moves on to the next job.
3. The source is read once: the mapped rows are staged and counted, then the
   target is committed from them: one catalog swap for an unpartitioned Spark
   table, the touched partitions of a partitioned one, one transaction for a
   JDBC table.
4. Every event is logged in order with its own time (:mod:`tideload.functions.logtext`).
5. A versioned Spark table keeps the last step that changed it with its data.  If the job
   dies before the step is recorded, running it again finds it done and changes nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from functools import reduce
from operator import and_
from typing import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tideload.files import remove_own
from tideload.functions import logtext as L
from tideload.operators.history import PERIOD_COLUMNS, PERIOD_MONTH, changed_months, in_months, merge_versions, with_periods
from tideload.operators.mapping import Field, map_columns, split_by_type
from tideload.operators.keys import next_key_start
from tideload.operators.merge import latest_per_key, upsert
from tideload.operators.slices import in_a_slice, replace_slice, replace_slices, slice_predicate, slice_values
from tideload.plans.audit import DATABASE_LOG_TABLE, ProcessLog
from tideload.plans.profiles import Profile
from tideload.plans.steps import MODES, DecodedJob, Step, decode_job_text
from tideload.sinks.lake import LakeCatalog


class StepError(ValueError):
    """A step cannot run as described."""


class JobRejected(ValueError):
    """A job cannot run at all (bad JSON, no process id, no steps, unknown field type)."""


class LakeTarget:
    """Spark catalog tables of one namespace as a step's target."""

    def __init__(self, lake: LakeCatalog, reject_suffix: str = "_rejected_keys"):
        self.lake = lake
        self.reject_suffix = reject_suffix
        #: Id and source rows of the step that is writing; a versioned table keeps them with its data.
        self.step: tuple[str, int] | None = None

    def rows_of_step(self, table: str | None, step_id: str) -> int | None:
        """Source rows of a step whose write the table already holds, else None."""
        versioned = self.lake.versioned(table) if table else None
        return versioned.rows_of_step(step_id) if versioned else None

    def execute(self, statement: str) -> None:
        self.lake.sql(statement)

    def schema(self, table: str):
        return self.lake.read(table).schema if self.lake.exists(table) else None

    def append(self, table: str, rows: DataFrame, files: str | None = None) -> None:
        self.lake.append(table, rows, self.step, files)

    def prepare_slice(self, table: str, fields, parameters):
        schema = self.schema(table)
        return slice_predicate(fields, parameters, schema), slice_values(fields, parameters, schema)

    def replace_slice(self, table: str, slice_, rows: DataFrame) -> None:
        """Delete the slice and add the rows in one commit.

        When the table is partitioned by slice columns and every new row lies
        in the slice's partition, only that partition is rewritten; otherwise
        the table is rewritten as a new version.
        """
        predicate, values = slice_
        if not self.lake.exists(table):
            self.lake.create(table, rows)
            return
        current = self.lake.read(table)
        aligned = self.lake.align(table, rows)
        by_lower = {k.lower(): v for k, v in values.items()}
        parts = self.lake.partition_columns(table)
        if parts and all(p.lower() in by_lower for p in parts):
            in_partition = reduce(and_, [F.col(f"`{p}`") == by_lower[p.lower()] for p in parts])
            if aligned.filter(~F.coalesce(in_partition, F.lit(False))).isEmpty():
                kept = current.filter(in_partition).filter(~F.coalesce(predicate, F.lit(False)))
                self.lake.overwrite_partitions(table, kept.unionByName(aligned), aligned=True, step=self.step)
                return
        self.lake.rewrite(table, replace_slice(current, predicate, aligned), self.step)

    def replace_slices(self, table: str, rows: DataFrame, keys: list[str]) -> None:
        """Replace every slice the rows hold, in one commit.

        A table partitioned by slice columns has only the partitions of those slices read and rewritten.
        """
        current, aligned = self.lake.read(table), in_a_slice(self.lake.align(table, rows), keys)
        parts = self.lake.partition_columns(table)
        if parts and set(parts) <= set(keys):
            touched = current.join(aligned.select(*parts).distinct(), parts, "left_semi").select(*current.columns)
            self.lake.overwrite_partitions(table, replace_slices(touched, aligned, keys), aligned=True, step=self.step)
        else:
            self.lake.rewrite(table, replace_slices(current, aligned, keys), self.step)

    def add_versions(self, table: str, rows: DataFrame, keys: list[str], order_by: str) -> None:
        """Add versions of keyed rows to a history table, in one commit; only months whose periods change are rewritten."""
        versions = rows.withColumnRenamed(order_by, "valid_from")
        if not self.lake.exists(table):
            self.lake.create(table, with_periods(versions.distinct(), keys), partition_by=[PERIOD_MONTH])
            return
        current = self.lake.read(table)
        versions = self.lake.align(table, versions).drop(*PERIOD_COLUMNS)
        staged_path = f"{self.lake.location()}/_history_{uuid.uuid4().hex[:12]}"
        merged = merge_versions(current, versions, keys)
        merged.write.parquet(staged_path)
        merged = self.lake.spark.read.schema(merged.schema).parquet(staged_path)
        months = changed_months(merged)
        if months:
            others = current.where(in_months(months)).join(versions.select(*keys).distinct(), keys, "left_anti")
            content = others.select(*current.columns).unionByName(merged.where(in_months(months)).drop("changed"))
            self.lake.overwrite_partitions(table, content, aligned=True, step=self.step)
        remove_own(self.lake.spark, staged_path)

    def upsert(self, table: str, winners: DataFrame, keys: list[str]) -> None:
        if not self.lake.exists(table):
            self.lake.create(table, winners)
            return
        current = self.lake.read(table)
        key_col = self.lake.generated_key(table)
        parts = self.lake.partition_columns(table)
        if not parts:
            self.lake.rewrite(table, upsert(current, winners, keys, key_col=key_col), self.step)
            return
        self._upsert_partitions(table, current, winners, keys, key_col, parts)

    def _upsert_partitions(self, table, current, winners, keys, key_col, parts) -> None:
        """Upsert touching only the partitions that hold a matched key or receive a winner.

        The partition list is metadata (one row per partition) and becomes a
        static filter, so only those partitions are read, merged and replaced.
        A partition left without rows (they moved to another one) goes.
        """
        types = {f.name: f.dataType for f in current.schema.fields}
        touched = current.join(winners.select(*keys), on=keys, how="left_semi").select(*parts)
        incoming = winners.select(
            *[F.col(f"`{p}`").cast(types[p]).alias(p) if p in winners.columns else F.lit(None).cast(types[p]).alias(p) for p in parts]
        )
        affected = [r.asDict() for r in touched.unionByName(incoming).distinct().collect()]
        if not affected:
            return
        in_affected = F.lit(False)
        for spec in affected:
            cond = F.lit(True)
            for p, v in spec.items():
                cond = cond & (F.col(f"`{p}`").isNull() if v is None else F.col(f"`{p}`") == F.lit(v))
            in_affected = in_affected | cond
        subset = current.filter(in_affected)
        start = next_key_start(current, key_col) if key_col else None
        merged = upsert(subset, winners, keys, key_col=key_col, key_start=start)
        staged_path = f"{self.lake.location()}/_upsert_{uuid.uuid4().hex[:12]}"
        merged.write.parquet(staged_path)
        staged = self.lake.spark.read.schema(merged.schema).parquet(staged_path)
        self.lake.overwrite_partitions(table, staged, aligned=True, emptied=affected, step=self.step)
        remove_own(self.lake.spark, staged_path)

    def reject(self, table: str, rows: DataFrame) -> None:
        self.lake.append(table + self.reject_suffix, rows)


@dataclass
class JobResult:
    process_id: str | None
    succeeded: bool
    error: str | None
    log: ProcessLog
    rows: dict[int, int] = field(default_factory=dict)


@dataclass
class LoadContext:
    """What a job needs to run: profiles, the lake namespace, a staging folder and JDBC hooks.

    With ``log_profile``, events go one by one to that database's ``log_table``, over a connection of
    their own, so a running or crashed job can be followed there.
    """

    spark: SparkSession
    profiles: dict[str, Profile]
    lake: LakeCatalog
    work_dir: str
    log_table: str | None = "process_log"
    jdbc_read_options: dict = field(default_factory=dict)
    jdbc_write_options: dict = field(default_factory=dict)
    targets: dict = field(default_factory=dict)
    drivers: dict = field(default_factory=dict)
    log_profile: str | None = None
    #: By step id, the folder and number of the source rows of appends to Spark tables that were staged together beforehand.
    ready: dict[str, tuple[str, int]] = field(default_factory=dict)

    def new_log(self, process_id: str) -> ProcessLog:
        if self.log_profile is None:
            return ProcessLog(process_id)
        if "log" not in self.targets:
            from tideload.sinks.jdbc import JdbcTarget

            self.targets["log"] = JdbcTarget(self.spark, self.profile(self.log_profile))
        database = self.targets["log"]
        table = DATABASE_LOG_TABLE if self.log_table in (None, "process_log") else self.log_table
        statement = f"INSERT INTO {table} (process_id, log, as_on) VALUES (?, ?, ?)"
        return ProcessLog(process_id, lambda row: database.execute(statement, row))

    def profile(self, name: str) -> Profile:
        if name not in self.profiles:
            raise StepError(f"unknown connection profile {name!r}")
        profile = self.profiles[name]
        if not profile.is_lake:
            self._check_driver(profile.driver_class)
        return profile

    def _check_driver(self, driver_class: str) -> None:
        """Fail fast, once per class, when a profile's JDBC driver is not on the classpath."""
        if driver_class not in self.drivers:
            try:
                self.spark._jvm.java.lang.Class.forName(driver_class)
                self.drivers[driver_class] = None
            except Exception:
                self.drivers[driver_class] = f"JDBC driver {driver_class} is not on the classpath"
        if self.drivers[driver_class]:
            raise StepError(self.drivers[driver_class])

    def target(self, profile: Profile):
        if profile.name not in self.targets:
            if profile.is_lake:
                self.targets[profile.name] = LakeTarget(self.lake)
            else:
                from tideload.sinks.jdbc import JdbcTarget

                self.targets[profile.name] = JdbcTarget(self.spark, profile, self.work_dir, self.jdbc_write_options)
        return self.targets[profile.name]

    def read_source(self, profile: Profile, query: str, fields: list[Field]) -> DataFrame:
        """The step's mapped rows; a database evaluates the field list itself, in its own dialect."""
        if profile.is_lake:
            return map_columns(self.lake.sql(query), fields)
        from tideload.sources.jdbc import mapped_query, read_query

        mapped = mapped_query(query, fields, profile.family)
        rows = read_query(self.spark, profile.jdbc_options(), mapped, **self.jdbc_read_options)
        return rows if mapped != query else map_columns(rows, fields)

    def redact(self, text: str) -> str:
        """Remove profile passwords from text bound for the log."""
        for p in self.profiles.values():
            if p.password:
                text = text.replace(p.password, "***")
        return text

    def close(self) -> None:
        """Close database connections opened for hooks and commits."""
        for target in self.targets.values():
            close = getattr(target, "close", None)
            if close is not None:
                close()

    def write_log(self, log: ProcessLog) -> None:
        """Append the events that the log table does not hold yet."""
        if self.log_table and log.write is None and len(log.rows) > log.written:
            self.lake.append(self.log_table, log.waiting(self.spark))
            log.written = len(log.rows)

    def new_stage_path(self) -> str:
        return f"{self.work_dir}/stage-{uuid.uuid4().hex[:12]}"


def _count_on_write(rows: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    return rows.observe(obs, F.count(F.lit(1)).alias("n")), obs


def _key_fields(step: Step) -> list[str]:
    return [f.target for f in step.fields if f.is_pk and not f.auto_incr]


def run_step(ctx: LoadContext, step: Step, log: ProcessLog) -> int:
    """Run one step; returns the number of source rows it loaded."""
    i = step.index
    source_profile, target_profile = ctx.profile(step.source), ctx.profile(step.target)
    target = ctx.target(target_profile)
    table = step.target_table and target_profile.write_table(step.target_table)
    if isinstance(target, LakeTarget) and step.step_id:
        done = target.rows_of_step(table, step.step_id)
        if done is not None:
            _run_post_queries(step, target, log)
            return done
    for k, statement in enumerate(step.pre_queries):
        log.event(L.PRE_QUERY.format(step=i, k=k))
        target.execute(statement)
    log.event(L.BUILDING.format(step=i))
    mode = step.mode or target_profile.default_mode
    if mode not in MODES:
        raise StepError(f"unknown write mode {mode!r}")
    if not step.query:
        raise StepError(f"step {i} has no query")
    predicate = None
    if mode == "replace_slice":
        if not table:
            raise StepError(f"step {i} has no target table")
        predicate = target.prepare_slice(table, step.fields, step.parameters)
    keys = _key_fields(step)
    if mode == "upsert" and not keys:
        raise StepError("an upsert needs at least one key field")
    if mode == "history" and not (keys and step.order_by and isinstance(target, LakeTarget)):
        raise StepError("a history needs a key field, an order-by column and a Spark table")
    source = ctx.read_source(source_profile, step.query, step.fields)
    log.event(L.FETCHING.format(step=i))

    files, n = ctx.ready.get(step.step_id, (None, 0))
    staged_path = files or ctx.new_stage_path()
    if not files:
        counted, obs = _count_on_write(source)
        counted.write.mode("errorifexists").parquet(staged_path)
        n = int(obs.get["n"])
    log.event(L.FETCHED.format(step=i, n=n))
    if n == 0:
        log.event(L.EMPTY.format(step=i))
    else:
        if not table:
            raise StepError(f"step {i} has no target table")
        staged = ctx.spark.read.schema(source.schema).parquet(staged_path)
        if isinstance(target, LakeTarget):
            target.step = (step.step_id, n) if step.step_id else None
        if step.typed:
            staged, misfits = split_by_type(staged, step.fields)
            ctx.lake.append(step.target_table + "_rejected_rows", misfits)
        log.event(L.LOADING.format(step=i))
        if mode == "replace_slice":
            log.event(L.DELETING)
        ctx.write_log(log)
        if files:
            target.append(table, staged, files)
        elif mode == "append":
            target.append(table, staged)
        elif mode == "replace_slice":
            target.replace_slice(table, predicate, staged)
        elif mode == "history":
            target.add_versions(table, _keyed(target, table, staged, keys), keys, step.order_by)
        else:
            _check_columns(target, table, staged, step.order_by)
            target.upsert(table, _winners(target, table, staged, keys, step.order_by), keys)
    if not files:
        remove_own(ctx.spark, staged_path)
    _run_post_queries(step, target, log)
    return n


def _run_post_queries(step: Step, target, log: ProcessLog) -> None:
    for k, statement in enumerate(step.post_queries):
        log.event(L.POST_QUERY.format(k=k))
        target.execute(statement)


def _check_columns(target, table: str, staged: DataFrame, order_by: str | None) -> None:
    """An upsert may bring its order column besides the target's own columns, and no other."""
    schema = target.schema(table)
    known = {c.lower() for c in [*(schema.names if schema else staged.columns), order_by or ""]}
    unknown = [c for c in staged.columns if c.lower() not in known]
    if unknown:
        raise StepError(f"table {table} has no column(s) {unknown}")


def _keyed(target, table: str, staged: DataFrame, keys: list[str]) -> DataFrame:
    """The rows with a whole key; the others go to the target's reject table."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(f"`{k}`").isNull()
    target.reject(table, staged.filter(null_key))
    return staged.filter(~null_key)


def _winners(target, table: str, staged: DataFrame, keys: list[str], order_by: str | None) -> DataFrame:
    """One source row per key; NULL-key rows go to the target's reject table."""
    keyed = _keyed(target, table, staged, keys)
    if order_by:
        return latest_per_key(keyed, keys, order_by)
    repeated = keyed.groupBy(*keys).count().filter(F.col("count") > 1)
    if not repeated.isEmpty():
        raise StepError("upsert keys repeat in the source and the step names no order-by column")
    return keyed


def run_steps(
    ctx: LoadContext,
    process_id: str,
    steps: list[Step],
    on_step_done: Callable[[Step, int], None] | None = None,
) -> JobResult:
    """Run a job's steps in order under one process id, logging every event."""
    log = ctx.new_log(process_id)
    result = JobResult(process_id, True, None, log)
    try:
        log.event(L.STARTED.format(pid=process_id))
        for step in steps:
            result.rows[step.index] = run_step(ctx, step, log)
            if on_step_done is not None:
                on_step_done(step, result.rows[step.index])
        log.event(L.SUCCESS)
    except Exception as exc:  # a failed job is logged and reported, never fatal to the caller
        result.succeeded = False
        result.error = ctx.redact(_message(exc))
        log.event(L.FAILURE.format(message=result.error))
    finally:
        ctx.close()
        ctx.write_log(log)
    return result


def _message(exc: Exception) -> str:
    text = getattr(exc, "getMessage", None)
    msg = text() if callable(text) else str(exc)
    return msg or exc.__class__.__name__


def run_job(ctx: LoadContext, job: DecodedJob, on_step_done=None) -> JobResult:
    """Run a decoded job; a rejected job logs its failure (when it has a process id) and raises."""
    if job.reason:
        if job.process_id is not None:
            log = ctx.new_log(job.process_id)
            log.event(L.FAILURE.format(message=f"rejected job: {job.reason}"))
            ctx.write_log(log)
        raise JobRejected(job.reason)
    return run_steps(ctx, job.process_id, job.steps, on_step_done)


def run_job_text(ctx: LoadContext, text: str, on_step_done=None) -> JobResult:
    """Run one job given as JSON text, with the same rules as a job message."""
    return run_job(ctx, decode_job_text(ctx.spark, text), on_step_done)
