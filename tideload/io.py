"""Reading the input tables a job or report works on.

Every table is one Parquet dataset named ``<name>.parquet`` inside a tables
folder that the caller passes in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
