"""A straightforward Python decoder of job messages, used to check the Spark decoding."""

from __future__ import annotations

import json

PREFIX = "integration-meta-for-spark"
TYPES = {"TEXT", "INTEGER", "NUMERIC", "DATE"}


def parse(value):
    """The job as a dict of key -> exact text (numbers keep their digits), or None."""
    if value is None:
        return None
    try:
        obj = json.loads(value, parse_int=str, parse_float=str)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for k, v in obj.items():
        if v is None or isinstance(v, str):
            out[k] = v
        elif isinstance(v, bool):
            out[k] = "true" if v else "false"
        elif isinstance(v, (dict, list)):
            out[k] = v
        else:
            out[k] = str(v)
    return out


def _ok(v):
    return isinstance(v, str) and v != "" and v.lower() != "null"


def n_steps(job):
    n = 0
    while _ok(job.get(f"{n}-source")) and _ok(job.get(f"{n}-target")):
        n += 1
    return n


def hooks(job, step, infix):
    out, k = [], 0
    while True:
        v = job.get(f"{step}-{infix}-{k}")
        if v is None or v == "":
            return out
        out.append(v)
        k += 1


def fields(job, step):
    return [v for k, v in job.items() if k.startswith(f"{step}-field-")]


def reason(job):
    if job is None:
        return "bad_json"
    if job.get("process_id") is None:
        return "no_process_id"
    n = n_steps(job)
    if n == 0:
        return "no_steps"
    for s in range(n):
        for f in fields(job, s):
            if not isinstance(f, dict) or f.get("type") not in TYPES:
                return "bad_field_type"
    return None


def candidates(rows):
    """Distinct job-keyed messages: {(topic, partition, offset): (key, value)}."""
    out = {}
    for r in rows:
        if r["msg_key"] is not None and r["msg_key"].startswith(PREFIX):
            out[(r["topic"], r["partition"], r["offset"])] = (r["msg_key"], r["value"])
    return out


def steps(rows):
    """{(topic, partition, offset, step): (process_id, job)} for every valid step."""
    out = {}
    for key, (_, value) in candidates(rows).items():
        job = parse(value)
        if job is None or job.get("process_id") is None:
            continue
        pid = job["process_id"] or "1"
        for s in range(n_steps(job)):
            out[(*key, s)] = (pid, job)
    return out
