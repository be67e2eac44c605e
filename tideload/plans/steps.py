"""Decoded job steps as small driver-side descriptions.

Decoding itself runs in Spark (:mod:`tideload.functions.jobspec`); only the
resulting step descriptions — profile names, SQL text, fields and parameters —
are brought to the driver, never table rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideload.functions import jobspec as J
from tideload.operators.mapping import Field, fields_from_specs

MODES = ("append", "replace_slice", "upsert", "history")


@dataclass
class Step:
    index: int
    process_id: str
    source: str
    target: str
    query: str | None = None
    target_table: str | None = None
    mode: str | None = None
    order_by: str | None = None
    typed: bool = False
    fields: list[Field] = field(default_factory=list)
    parameters: dict[str, str] = field(default_factory=dict)
    pre_queries: list[str] = field(default_factory=list)
    post_queries: list[str] = field(default_factory=list)
    message: tuple | None = None

    @property
    def step_id(self) -> str | None:
        """The step's place in its topic, which names it across restarts; None for a job outside a topic."""
        return None if self.message is None else "/".join(str(v) for v in (*self.message, self.index))

    @staticmethod
    def from_row(row) -> "Step":
        d = row.asDict()
        message = (d["topic"], d["partition"], d["offset"]) if "topic" in d else None
        return Step(
            index=d["step"],
            process_id=d["process_id"],
            source=d["source"],
            target=d["target"],
            query=d["query"],
            target_table=d["target_table"],
            mode=d["mode"],
            order_by=d["order_by"],
            typed=d["typed"] == "true",
            fields=fields_from_specs(d["fields"]),
            parameters=dict(d["parameters"] or {}),
            pre_queries=list(d["pre_queries"] or []),
            post_queries=list(d["post_queries"] or []),
            message=message,
        )


@dataclass
class DecodedJob:
    process_id: str | None
    steps: list[Step]
    reason: str | None
    message: tuple | None = None


def decode_messages(parsed: DataFrame) -> list[DecodedJob]:
    """Decode job messages carrying a ``job`` column (see :func:`jobspec.with_job`).

    Returns one :class:`DecodedJob` per message in (partition, offset, topic)
    order; rejected messages carry their reason and no steps.
    """
    keys = ["topic", "partition", "offset"]
    reason = J.rejection_reason(F.col("job"))
    heads = parsed.select(
        *keys,
        reason.alias("reason"),
        F.when(F.col("job").isNotNull(), J.process_id(F.col("job"))).alias("head_pid"),
    )
    steps = J.explode_steps(parsed.filter(reason.isNull()), keep=keys)
    # One Spark job: message heads and valid steps come back together.
    rows = heads.unionByName(steps, allowMissingColumns=True).collect()
    by_message: dict[tuple, list[Step]] = {}
    head_rows = []
    for r in rows:
        if r.step is None:
            head_rows.append(r)
        else:
            by_message.setdefault((r.topic, r.partition, r.offset), []).append(Step.from_row(r))
    jobs = []
    for h in sorted(head_rows, key=lambda h: (h.partition, h.offset, h.topic)):
        m = (h.topic, h.partition, h.offset)
        jobs.append(DecodedJob(h.head_pid, sorted(by_message.get(m, []), key=lambda s: s.index), h.reason, m))
    return jobs


def decode_job_text(spark: SparkSession, text: str) -> DecodedJob:
    """Decode one job given as JSON text, with the same rules as a message."""
    df = spark.createDataFrame([("", 0, 0, text)], "topic string, partition int, offset bigint, value string")
    job = decode_messages(J.with_job(df))[0]
    job.message = None
    for s in job.steps:
        s.message = None
    return job


def job_text(process_id: str, steps: list[dict]) -> str:
    """Build job JSON from step dicts (keys: source, target, query, target_table, mode,
    order_by, declared_types, fields, parameters, pre_queries, post_queries)."""
    import json

    job: dict = {"process_id": process_id}
    for i, s in enumerate(steps):
        job[f"{i}-source"] = s.get("source", "lake")
        job[f"{i}-target"] = s.get("target", "lake")
        job[f"{i}-query"] = s["query"]
        for key in ("target_table", "mode", "order_by", "declared_types"):
            if s.get(key) is not None:
                job[f"{i}-{key.replace('_', '-')}"] = s[key]
        for k, f in enumerate(s.get("fields", [])):
            job[f"{i}-field-{k}"] = {
                "id": f["id"],
                "targetField": f.get("targetField", f["id"]),
                "type": f.get("type", "TEXT"),
                "isPk": bool(f.get("isPk", False)),
                "autoIncr": bool(f.get("autoIncr", False)),
            }
        for name, value in (s.get("parameters") or {}).items():
            job[f"{i}-parameter-{name}"] = value
        for phase in ("pre", "post"):
            for k, stmt in enumerate(s.get(f"{phase}_queries", [])):
                job[f"{i}-{phase}-query-{k}"] = stmt
    return json.dumps(job)
