"""The process log's event texts, and column functions that read them back.

The wording is fixed: operators and dashboards match on it, so the loader
writes exactly these texts (``{step}``, ``{k}``, ``{n}`` and ``{pid}`` are
filled in).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event texts of a load run, in the order a run writes them.
STARTED = "Spark process started, process-id:{pid}"
PRE_QUERY = "Executing pre-executable query {step}, {k}"
BUILDING = "Building the query:{step}"
FETCHING = "Fetching records from source:{step}"
FETCHED = "Completed fetching records: {step}, total records: {n}"
EMPTY = "No records fetched, exiting: {step}"
LOADING = "Loading records to the target: {step}"
DELETING = "Deleting the existing records from greenplum/postgre"
POST_QUERY = "Executing post-executable query {k}"
SUCCESS = "Successfully completed loading data from source to target"
FAILURE = "Exception while loading records to the target:{message}"

# Prefixes that classify a log row.
STARTED_PREFIX = "Spark process started, process-id:"
SUCCESS_PREFIX = "Successfully completed loading data"
FAILURE_PREFIX = "Exception while loading records to the target:"
LOADING_PREFIX = "Loading records to the target:"

# A fetch event, matched over the whole text: step S and record count N.
FETCHED_PATTERN = r"\ACompleted fetching records: ([0-9]+), total records: ([0-9]+)\z"


def is_fetch_event(log: Column) -> Column:
    return F.coalesce(log.rlike(FETCHED_PATTERN), F.lit(False))


def fetch_step(log: Column) -> Column:
    """Step number S of a fetch event (NULL for other rows)."""
    return F.when(is_fetch_event(log), F.regexp_extract(log, FETCHED_PATTERN, 1).try_cast("int"))


def fetch_records(log: Column) -> Column:
    """Record count N of a fetch event (NULL for other rows)."""
    return F.when(is_fetch_event(log), F.regexp_extract(log, FETCHED_PATTERN, 2).try_cast("bigint"))


def starts_with(log: Column, prefix: str) -> Column:
    return F.coalesce(log.startswith(prefix), F.lit(False))
