"""Decoding job messages into steps, as Spark column expressions.

A job is a flat JSON object.  Step ``N`` is spread over keys that start with
``N-``: ``N-source`` and ``N-target`` (profile names), ``N-query``,
``N-target-table``, ``N-mode``, ``N-order-by``, ``N-declared-types``, field objects ``N-field-<k>``,
parameters ``N-parameter-<field>`` and hook lists ``N-pre-query-K`` /
``N-post-query-K``.  Steps count up from 0 and end at the first step whose
source or target profile is missing, empty or ``null`` in any case; hook
lists end at the first missing or empty statement.

The object is parsed once into ``map<string,string>``: scalar values keep
their exact JSON text (``1.10`` and a 19-digit number keep every digit), nested objects
stay JSON text in document order, and anything that is not a JSON object
(truncated text, text after the object, single quotes, arrays, scalars,
``null``) parses to NULL.  Of a repeated key, the last value counts.  Step and
list numbers are written without leading zeros and have at most nine digits;
other keys belong to no step.  Everything else is done with higher-order
functions, so decoding runs in the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Keys of job messages start with this marker; the test is case-sensitive and does not trim.
JOB_KEY_PREFIX = "integration-meta-for-spark"

_NUMBER = "(0|[1-9][0-9]{0,8})"

# The four types a field may declare.
DECLARED_TYPES = ("TEXT", "INTEGER", "NUMERIC", "DATE")

FIELD_TYPE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("targetField", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("isPk", T.BooleanType()),
        T.StructField("autoIncr", T.BooleanType()),
    ]
)
FIELDS_TYPE = T.ArrayType(FIELD_TYPE)


def job_map(value: Column) -> Column:
    """Parse job text to ``map<string,string>``; NULL unless it is a JSON object."""
    # The parser writes fractions and exponents anew.  Where there are any, it judges the text as it is,
    # and the values come from the text with its numbers as strings.
    exact = F.transform_values(_object(_numbers_as_text(value)), lambda _, v: _as_written(v))
    fractions = value.rlike(r"[:,\[]\s*-?[0-9]+[.eE]")
    job = _once(_object(value), lambda job: F.when(job.isNotNull() & fractions, exact).otherwise(job))

    def repeats(job: Column) -> Column:
        return F.size(F.array_distinct(F.map_keys(job))) < F.size(job)

    return _once(job, lambda job: F.when(repeats(job), _last_of_each_key(job)).otherwise(job))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _object(text: Column) -> Column:
    # As the only item of an array: text after the object then makes the whole malformed.
    items = F.from_json(
        F.concat(F.lit("["), text, F.lit("]")),
        T.ArrayType(T.MapType(T.StringType(), T.StringType())),
        {"allowSingleQuotes": "false"},
    )
    return _once(items, lambda items: F.when(F.size(items) == 1, items[0]))


#: Characters that JSON text never holds as they are: they mark numbers and stand for escaped signs.
_NUMBER_MARK, _QUOTE, _BACKSLASH = "\x01", "\x02", "\x03"


def _numbers_as_text(text: Column) -> Column:
    """JSON text with every number outside strings as a marked string."""
    plain = F.replace(F.replace(text, F.lit("\\\\"), F.lit(_BACKSLASH)), F.lit('\\"'), F.lit(_QUOTE))
    # Each match starts where the last one ended and skips whole strings.
    marked = F.regexp_replace(
        plain, r'\G([^"0-9-]*+(?:"[^"]*+"[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)', r'$1"\\u0001$2"')
    return F.replace(F.replace(marked, F.lit(_QUOTE), F.lit('\\"')), F.lit(_BACKSLASH), F.lit("\\\\"))


def _as_written(value: Column) -> Column:
    """A value with its marked numbers, its own or those of a nested object, as they were written."""
    nested = F.regexp_replace(value, r'"\\u0001([^"]*)"', "$1")
    return F.when(value.startswith(_NUMBER_MARK), F.substring(value, 2, 1 << 30)).otherwise(nested)


def _last_of_each_key(job: Column) -> Column:
    entries, keys = F.map_entries(job), F.map_keys(job)
    last = F.filter(
        entries, lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e["key"])
    )
    return F.map_from_entries(last)


def is_job_key(key: Column) -> Column:
    return F.coalesce(key.startswith(JOB_KEY_PREFIX), F.lit(False))


def _get(job: Column, key: Column) -> Column:
    return F.try_element_at(job, key)


def _step_key(step: Column, suffix: str) -> Column:
    return F.concat(step.cast("string"), F.lit(suffix))


def process_id(job: Column) -> Column:
    """The job's process id as text; an empty string becomes ``'1'``."""
    pid = _get(job, F.lit("process_id"))
    return F.when(pid == "", F.lit("1")).otherwise(pid)


def _profile_ok(value: Column) -> Column:
    return value.isNotNull() & (value != "") & (F.lower(value) != "null")


def step_is_valid(job: Column, step: Column) -> Column:
    src = _get(job, _step_key(step, "-source"))
    tgt = _get(job, _step_key(step, "-target"))
    return F.coalesce(_profile_ok(src) & _profile_ok(tgt), F.lit(False))


def _numbers_where(job: Column, pattern: str, keep) -> Column:
    """Leading step numbers of keys matching ``pattern`` whose value passes ``keep``."""
    picked = F.filter(F.map_entries(job), lambda e: e["key"].rlike(pattern) & keep(e["value"]))
    return F.transform(picked, lambda e: F.substring_index(e["key"], "-", 1).cast("int"))


def _first_missing(numbers: Column) -> Column:
    """Smallest n >= 0 that ``numbers`` does not contain."""
    return _once(numbers, lambda numbers: F.array_min(
        F.filter(F.sequence(F.lit(0), F.size(numbers)), lambda n: ~F.array_contains(numbers, n))))


def step_count(job: Column) -> Column:
    """Number of valid steps: the first step number whose profiles are not usable.

    One pass over the entries collects the step numbers with a usable source
    and with a usable target; the count is the first number missing from both.
    """
    def ok(v):
        return F.coalesce(_profile_ok(v), F.lit(False))

    sources = _numbers_where(job, rf"^{_NUMBER}-source$", ok)
    targets = _numbers_where(job, rf"^{_NUMBER}-target$", ok)
    return _first_missing(F.array_intersect(sources, targets))


def _step_numbers(job: Column) -> Column:
    """Numbers of the valid steps, as an array."""
    none = F.array().cast("array<int>")
    return _once(step_count(job), lambda n: F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(none))


def _list_until_empty(job: Column, step: Column, infix: str) -> Column:
    """``N-<infix>-K`` values for K = 0, 1, ... up to the first missing or empty one."""
    prefix = F.concat(step.cast("string"), F.lit(f"-{infix}-"))
    entries = F.filter(
        F.map_entries(job),
        lambda e: e["key"].startswith(prefix) & e["key"].rlike(f"^{_NUMBER}-{infix}-{_NUMBER}$"),
    )
    numbered = F.transform(
        entries, lambda e: F.struct(F.substring_index(e["key"], "-", -1).cast("int").alias("k"), e["value"].alias("v"))
    )

    def until_empty(numbered: Column) -> Column:
        present = F.transform(F.filter(numbered, lambda x: F.coalesce(x["v"], F.lit("")) != ""), lambda x: x["k"])
        return _once(_first_missing(present), lambda end: F.filter(numbered, lambda x: x["k"] < end))

    return F.transform(F.array_sort(_once(numbered, until_empty)), lambda x: x["v"])


def step_fields(job: Column, step: Column) -> Column:
    """The step's field objects, in document order."""
    prefix = _step_key(step, "-field-")
    texts = F.map_values(F.map_filter(job, lambda k, v: k.startswith(prefix)))
    return F.transform(texts, lambda v: F.from_json(v, FIELD_TYPE))


def step_parameters(job: Column, step: Column) -> Column:
    """``N-parameter-<name>`` entries as a map from ``<name>`` to the value text."""
    prefix = _step_key(step, "-parameter-")
    picked = F.map_filter(job, lambda k, v: k.startswith(prefix))
    return F.transform_keys(picked, lambda k, v: F.substring(k, F.length(prefix) + 1, F.length(k)))


def with_job(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the parsed job map as column ``job``, parsed once however often later columns use it."""
    # Filters on a plain column move below it, where each of its uses would parse the text anew.
    return messages.select("*", F.explode(F.array(job_map(F.col(value_col)))).alias("job"))


STEP_COLUMNS = [
    "topic", "partition", "offset", "step", "process_id", "source", "target", "query",
    "target_table", "mode", "order_by", "fields", "parameters",
]


def explode_steps(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per valid step of every job that has a process id.

    ``parsed`` must carry the ``job`` column of :func:`with_job`.  Columns named
    in ``keep`` are carried along; hook lists come as ``pre_queries`` and
    ``post_queries``.
    """
    keep = keep or ["topic", "partition", "offset"]
    job = F.col("job")
    usable = parsed.filter(job.isNotNull() & _get(job, F.lit("process_id")).isNotNull())
    steps = usable.select(
        *[F.col(c) for c in keep],
        job,
        F.explode(_step_numbers(job)).alias("step"),
    )
    s = F.col("step")
    return steps.select(
        *[F.col(c) for c in keep],
        s.cast("int").alias("step"),
        process_id(job).alias("process_id"),
        _get(job, _step_key(s, "-source")).alias("source"),
        _get(job, _step_key(s, "-target")).alias("target"),
        _get(job, _step_key(s, "-query")).alias("query"),
        _get(job, _step_key(s, "-target-table")).alias("target_table"),
        _get(job, _step_key(s, "-mode")).alias("mode"),
        _get(job, _step_key(s, "-order-by")).alias("order_by"),
        _get(job, _step_key(s, "-declared-types")).alias("typed"),
        step_fields(job, s).alias("fields"),
        step_parameters(job, s).alias("parameters"),
        _list_until_empty(job, s, "pre-query").alias("pre_queries"),
        _list_until_empty(job, s, "post-query").alias("post_queries"),
    )


def has_bad_field_type(fields: Column) -> Column:
    """True when a field declares a type other than the four known ones (or none)."""
    known = F.array(*[F.lit(t) for t in DECLARED_TYPES])
    return F.exists(
        fields, lambda f: ~F.coalesce(F.array_contains(known, f["type"]), F.lit(False))
    )


def rejection_reason(job: Column) -> Column:
    """Why a job message cannot run, or NULL when it is a valid job.

    First match wins: ``bad_json`` (not a JSON object), ``no_process_id``,
    ``no_steps`` (step 0 unusable) and ``bad_field_type`` (a field of a valid
    step declares an unknown type).
    """
    bad_field = F.exists(_step_numbers(job), lambda n: has_bad_field_type(step_fields(job, n)))
    return (
        F.when(job.isNull(), F.lit("bad_json"))
        .when(_get(job, F.lit("process_id")).isNull(), F.lit("no_process_id"))
        .when(~step_is_valid(job, F.lit(0)), F.lit("no_steps"))
        .when(bad_field, F.lit("bad_field_type"))
    )
