"""Column mapping of a load step: rename, compute, leave out and type its fields.

A step lists fields ``{id, targetField, type, isPk, autoIncr}`` in document
order.  ``id`` is a SQL expression over the source relation: usually a column
name, but a constant or any scalar expression works too.  Mapping is all or
nothing: when every target name equals its id (ignoring case) every source
column passes through unchanged; as soon as one differs, only the listed
fields survive, in field order, under their target names.  Generated
(``autoIncr``) fields are always left out so the target assigns them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from typing import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideload.functions.timecols import utc_day

# The types a field may declare and the Spark types they give.
DECLARED_SPARK_TYPES = {
    "TEXT": T.StringType(),
    "INTEGER": T.IntegerType(),
    "NUMERIC": T.DoubleType(),
    "DATE": T.DateType(),
}


@dataclass(frozen=True)
class Field:
    id: str
    target: str
    type: str | None = None
    is_pk: bool = False
    auto_incr: bool = False

    @staticmethod
    def from_spec(spec) -> "Field":
        """Build from a decoded field struct (Row) or a dict with the job's key names."""
        get = spec.get if isinstance(spec, Mapping) else (lambda k: getattr(spec, k, None))
        return Field(
            id=get("id"),
            target=get("targetField"),
            type=get("type"),
            is_pk=bool(get("isPk")),
            auto_incr=bool(get("autoIncr")),
        )


def fields_from_specs(specs: Iterable) -> list[Field]:
    return [Field.from_spec(s) for s in specs or []]


def names_differ(fields: list[Field]) -> bool:
    return any(f.id.lower() != f.target.lower() for f in fields)


def map_columns(source: DataFrame, fields: list[Field]) -> DataFrame:
    """Apply a step's field list to its source relation."""
    if not fields:
        return source
    if not names_differ(fields):
        generated = {f.id.lower() for f in fields if f.auto_incr}
        return source.select(*[F.col(f"`{c}`") for c in source.columns if c.lower() not in generated])
    return source.select(*[F.expr(f.id).alias(f.target) for f in fields if not f.auto_incr])


def declared_type(name: str | None) -> T.DataType:
    if name not in DECLARED_SPARK_TYPES:
        raise ValueError(f"unknown declared field type {name!r}")
    return DECLARED_SPARK_TYPES[name]


def cast_declared(df: DataFrame, fields: list[Field], lenient: bool = False) -> DataFrame:
    """Give mapped fields their declared types.

    Strict casts fail on a value that does not fit; ``lenient`` turns it into
    NULL instead.  A timestamp cast to DATE takes its UTC calendar day.
    """
    types = {f.target.lower(): declared_type(f.type) for f in fields if not f.auto_incr}
    current = dict((c.lower(), t) for c, t in ((s.name, s.dataType) for s in df.schema.fields))
    cols = []
    for c in df.columns:
        want = types.get(c.lower())
        col = F.col(f"`{c}`")
        if want is None or current[c.lower()] == want:
            cols.append(col)
        elif isinstance(want, T.DateType) and isinstance(current[c.lower()], (T.TimestampType, T.TimestampNTZType)):
            cols.append(utc_day(col).alias(c) if isinstance(current[c.lower()], T.TimestampType) else F.to_date(col).alias(c))
        else:
            cols.append((col.try_cast(want) if lenient else col.cast(want)).alias(c))
    return df.select(*cols)


#: How text spells a value of a declared type, white space around it aside.
_SPELLED = {
    "INTEGER": r"[+-]?[0-9]+",
    "NUMERIC": r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(NaN|Infinity)",
    "DATE": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def _typed_value(col: Column, have: T.DataType, name: str) -> tuple[Column, Column]:
    """The value in its declared type, and whether it fits there; NULL fits every type."""
    want = declared_type(name)
    if isinstance(want, T.StringType):
        return col.cast(want), F.lit(True)
    if isinstance(have, T.StringType):
        text = F.regexp_replace(col, r"^[ \t\r\n]+|[ \t\r\n]+$", "")
        value = F.when(text.rlike(rf"\A({_SPELLED[name]})\z"), text).try_cast(want)
    elif isinstance(want, T.DateType) and isinstance(have, T.TimestampType):
        value = utc_day(col)
    else:
        value = col.try_cast(want)
        if isinstance(want, T.IntegerType) and not isinstance(have, T.IntegralType):
            value = F.when(value == col, value)
    return value, col.isNull() | value.isNotNull()


def split_by_type(df: DataFrame, fields: list[Field]) -> tuple[DataFrame, DataFrame]:
    """Mapped rows whose fields all fit their declared types, in those types; and the others, unchanged.

    The others carry ``misfit``, the names of the fields that didn't fit.  Text fits INTEGER if it is
    digits after an optional sign and lies in the 32-bit range.  A timestamp's DATE is its UTC day.
    """
    names = {f.target.lower(): f.type for f in fields if not f.auto_incr and f.type}
    typed, fits = [], {}
    for f in df.schema.fields:
        col = F.col(f"`{f.name}`")
        if f.name.lower() in names:
            col, fits[f.name] = _typed_value(col, f.dataType, names[f.name.lower()])
        typed.append(col.alias(f.name))
    misfit = F.filter(F.array(*[F.when(~fit, F.lit(name)) for name, fit in fits.items()]), lambda n: n.isNotNull())
    all_fit = reduce(and_, fits.values(), F.lit(True))
    return df.filter(all_fit).select(*typed), df.filter(~all_fit).withColumn("misfit", misfit)


def not_all_null(columns: list[str]) -> Column:
    """True when at least one of the columns is not NULL (NaN and empty text are values)."""
    return reduce(or_, [F.col(f"`{c}`").isNotNull() for c in columns])


def drop_all_null_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Skip rows in which every (listed) column is NULL."""
    return df.filter(not_all_null(columns or df.columns))


def all_null(columns: list[str]) -> Column:
    return reduce(and_, [F.col(f"`{c}`").isNull() for c in columns])
