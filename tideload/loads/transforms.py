"""Step transforms applied to the posting tables: mapping, typing, null rows and slices.

These are the pieces a load step applies between reading its source and
writing its target, run here over whole tables with concrete field lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideload.io import read_table
from tideload.operators.mapping import Field, cast_declared, drop_all_null_rows, map_columns
from tideload.operators.slices import select_slice, slice_predicate


def column_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renamed fields keep only the listed columns, in field order."""
    fields = [Field("posting_id", "id"), Field("account_no", "account"), Field("amount", "value")]
    return map_columns(read_table(spark, tables_dir, "load_source"), fields)


def expression_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field ids that are expressions or constants rather than column names."""
    fields = [Field("posting_id", "id"), Field("upper(currency)", "ccy"), Field("'core'", "origin")]
    return map_columns(read_table(spark, tables_dir, "load_source"), fields)


def declared_type_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mapped fields cast to their declared types; values that do not fit become NULL."""
    fields = [
        Field("posting_id", "id", "INTEGER"),
        Field("account_no", "account", "TEXT"),
        Field("amount", "amount", "NUMERIC"),
        Field("updated_at", "day", "DATE"),
    ]
    mapped = map_columns(read_table(spark, tables_dir, "load_source"), fields)
    return cast_declared(mapped, fields, lenient=True)


def drop_all_null_rows_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of (amount, memo) with at least one value; NaN and empty text count as values."""
    return drop_all_null_rows(read_table(spark, tables_dir, "load_source").select("amount", "memo"))


def slice_predicate_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate keys of the mart rows in a branch and status slice; non-key and unset fields are ignored."""
    fields = [
        Field("branch_code", "branch_code", "TEXT", is_pk=True),
        Field("status", "status", "TEXT", is_pk=True),
        Field("currency", "currency", "TEXT", is_pk=True),
        Field("memo", "memo", "TEXT", is_pk=False),
    ]
    params = {"branch_code": "BR05", "status": "POSTED", "memo": "x"}
    target = read_table(spark, tables_dir, "load_target")
    return select_slice(target, slice_predicate(fields, params, target.schema)).select("posting_sk")


def date_parameter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate keys of the mart rows of one business day given as text with a date pattern."""
    fields = [Field("business_date", "business_date", "DATE", is_pk=True)]
    params = {"business_date": "02-03-2026", "format": "DD-MM-YYYY"}
    target = read_table(spark, tables_dir, "load_target")
    return select_slice(target, slice_predicate(fields, params, target.schema)).select("posting_sk")


# Listed fields under their target names.
COLUMN_MAPPING_SQL = "SELECT posting_id AS id, account_no AS account, amount AS value FROM load_source"
# Expression and constant fields.
EXPRESSION_MAPPING_SQL = "SELECT posting_id AS id, upper(currency) AS ccy, 'core' AS origin FROM load_source"
# Declared types with lenient casts.
DECLARED_TYPE_CAST_SQL = """
SELECT TRY_CAST(posting_id AS INTEGER) AS id, account_no AS account, amount,
       CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS day FROM load_source
"""
# Rows with an amount or a memo.
DROP_ALL_NULL_ROWS_SQL = "SELECT amount, memo FROM load_source WHERE amount IS NOT NULL OR memo IS NOT NULL"
# The branch and status slice of the mart.
SLICE_PREDICATE_SQL = "SELECT posting_sk FROM load_target WHERE branch_code = 'BR05' AND status = 'POSTED'"
# The business day slice of the mart.
DATE_PARAMETER_SQL = "SELECT posting_sk FROM load_target WHERE business_date = DATE '2026-03-02'"
