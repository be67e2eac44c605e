"""Intermediate tables of a run, kept in the cluster's shared folder so a lost executor takes none with it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tideload.settings import new_work_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and return it as read back: later steps neither repeat its work nor keep its lineage."""
    path = new_work_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
