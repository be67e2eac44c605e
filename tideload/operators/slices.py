"""Slices of a target table: the rows whose key fields equal the job's parameters.

Only fields that are keys *and* have a parameter take part; a key without a
parameter and a parameter on a non-key field are ignored, and a job with no
condition at all is an error rather than a whole-table delete.  Comparison is
SQL equality, so NULL never matches: deleting a slice keeps rows with NULL in
a slice column.

:func:`replace_slices` does the same for any number of slices at once: those that
the new rows hold.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideload.functions.dates import date_literal
from tideload.operators.mapping import Field

# Parameter holding the date pattern of DATE slice values.
FORMAT_PARAMETER = "format"


class SliceError(ValueError):
    """The job's fields and parameters do not describe a usable slice."""


def slice_conditions(
    fields: list[Field], parameters: Mapping[str, str], schema: T.StructType | None = None
) -> list[Column]:
    return [F.col(f"`{name}`") == value for name, value in slice_values(fields, parameters, schema).items()]


def slice_values(
    fields: list[Field], parameters: Mapping[str, str], schema: T.StructType | None = None
) -> dict[str, Column]:
    """Target column -> typed literal of each slice condition, in field order."""
    types = {f.name.lower(): f.dataType for f in schema.fields} if schema is not None else {}
    conds: dict[str, Column] = {}
    for f in fields:
        if not f.is_pk or f.target not in parameters:
            continue
        value = parameters[f.target]
        col_type = types.get(f.target.lower())
        if f.type == "TEXT":
            conds[f.target] = F.lit(value)
        elif f.type in ("INTEGER", "NUMERIC"):
            default = T.LongType() if f.type == "INTEGER" else T.DoubleType()
            conds[f.target] = F.lit(value).cast(col_type or default)
        elif f.type == "DATE":
            if FORMAT_PARAMETER not in parameters:
                raise SliceError(f"DATE slice on {f.target!r} needs a '{FORMAT_PARAMETER}' parameter")
            conds[f.target] = date_literal(value, parameters[FORMAT_PARAMETER])
        else:
            raise SliceError(f"field {f.target!r} declares unknown type {f.type!r}")
    return conds


def slice_predicate(fields: list[Field], parameters: Mapping[str, str], schema: T.StructType | None = None) -> Column:
    """AND of typed equalities over key fields that carry a parameter.

    It is NULL for rows with a NULL slice column, which a filter treats as
    outside the slice; kept as plain equalities so filters reach the scan.
    """
    conds = slice_conditions(fields, parameters, schema)
    if not conds:
        raise SliceError("no slice conditions: no key field has a parameter")
    return reduce(and_, conds)


def select_slice(target: DataFrame, predicate: Column) -> DataFrame:
    return target.filter(predicate)


def delete_slice(target: DataFrame, predicate: Column) -> DataFrame:
    """Target rows outside the slice; rows with NULL in a slice column stay."""
    return target.filter(~F.coalesce(predicate, F.lit(False)))


def replace_slice(target: DataFrame, predicate: Column, rows: DataFrame) -> DataFrame:
    """Delete the slice and add ``rows`` (aligned to the target by name); rows outside the slice are added too."""
    return delete_slice(target, predicate).unionByName(rows)


def in_a_slice(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows that belong to a slice: none of its columns is NULL."""
    return rows.dropna(subset=keys)


def replace_slices(target: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Replace every slice that ``rows`` hold, a slice being one combination of values of ``keys``.

    Rows with a NULL in a slice column belong to no slice: the target's stay, and new ones are not added.
    """
    rows = in_a_slice(rows, keys)
    return target.join(rows.select(*keys).distinct(), keys, "left_anti").select(*target.columns).unionByName(rows)
