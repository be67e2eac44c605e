"""Spark-side sources: a step's SQL over catalog tables, and files read under a declared schema."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def sql_source(spark: SparkSession, query: str, views: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """The relation of a step's SQL, run by Spark.

    ``views`` registers DataFrames under the names the query uses; otherwise
    the query resolves against the session's current catalog database.
    Catalyst plans the whole query, so filters and projections reach the scans.
    """
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


class SchemaMismatch(ValueError):
    """A file's columns do not match the schema a job declares for it."""


def _columns(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _require(have: list[tuple[str, str]], want: list[tuple[str, str]], path: str) -> None:
    if have != want:
        raise SchemaMismatch(f"columns {have} of {path} do not match the declared schema")


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet under a declared schema, failing when the columns of any file differ.

    Spark fills missing columns with NULL when given a schema; checking the
    footer of every file first turns that silent loss into an error before any
    write.  Columns that a file's folders name (``day=2024-01-01``) are not in it.
    """
    want = _columns(schema)
    found = spark.read.parquet(path)
    _require(_columns(found.schema), want, path)
    files = [unquote(f) for f in found.inputFiles()]

    def check(file: str) -> None:
        folders = {unquote(part.split("=")[0]) for part in file.split("/")[:-1] if "=" in part}
        _require(_columns(spark.read.parquet(file).schema), [c for c in want if c[0] not in folders], file)

    if len(files) > 1:
        with ThreadPoolExecutor(16) as pool:
            list(pool.map(check, files))
    return spark.read.schema(schema).parquet(path)
