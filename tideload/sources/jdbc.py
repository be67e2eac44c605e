"""Reading a SQL query's result from a JDBC database.

The database runs the whole query (it is wrapped as ``(query) src1``); Spark
adds only what it pushes down.  For parallelism the read is split into
ranges of a numeric column that hold about equally many rows, however unevenly
its values lie: the database counts rows by range, and ranges with too many are
divided and counted again.  Rows with a NULL partition column are read by the
first range.  The result does not depend on the number of ranges.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideload.operators.mapping import Field, names_differ

#: How a write family quotes a name; all others use double quotes.
_QUOTES = {"mysql": "`"}


def _reader(spark: SparkSession, options: Mapping[str, str], dbtable: str, fetchsize: int):
    return spark.read.format("jdbc").options(**options).option("dbtable", dbtable).option("fetchsize", str(fetchsize))


def _cuts(low: int, end: int, pieces: int) -> set[int]:
    return {low + (end - low) * i // pieces for i in range(pieces)}


def balanced_starts(run: Callable[[str], DataFrame], query: str, column: str, ranges: int) -> list[int]:
    """Whole numbers at which to begin up to ``ranges`` ranges of ``column``, so that none holds twice its share.

    Only rows that lie within one whole number stay together, however many.  ``run`` reads a subquery's
    result from the database: a few counts for each range.
    """
    low, high = run(f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM ({query}) b) bounds").first()
    if low is None:
        return []
    end = math.floor(high) + 1
    starts = sorted(_cuts(math.floor(low), end, 4 * ranges))
    while True:
        below = " ".join(f"WHEN {column} < {start} THEN {i}" for i, start in enumerate([*starts[1:], end]))
        places = f"SELECT CASE {below} END AS place FROM ({query}) b WHERE {column} IS NOT NULL"
        found = {int(r[0]): int(r[1]) for r in run(f"(SELECT place, COUNT(*) AS n FROM ({places}) p GROUP BY place) counts").collect()}
        counts = [found.get(i, 0) for i in range(len(starts))]
        share = sum(counts) / ranges
        large = [(a, b) for a, b, n in zip(starts, [*starts[1:], end], counts) if n > share / 2 and b - a > 1]
        if not large:
            break
        starts = sorted({*starts, *(cut for a, b in large for cut in _cuts(a, b, 8))})
    begun, held = [], math.inf
    for start, n in zip(starts, counts):
        if held + n > 1.5 * share:
            begun.append(start)
            held = 0
        held += n
    return begun


def _conditions(column: str, starts: list[int]) -> list[str]:
    """One condition for each range; the first takes NULLs too, and the outer ones are open."""
    lower = [f"{column} >= {start}" for start in starts]
    upper = [f"{column} < {start}" for start in starts[1:]]
    return [f"{upper[0]} OR {column} IS NULL", *(f"{a} AND {b}" for a, b in zip(lower[1:], upper[1:])), lower[-1]]


def read_query(
    spark: SparkSession,
    options: Mapping[str, str],
    query: str,
    partition_column: str | None = None,
    num_partitions: int | None = None,
    lower_bound=None,
    upper_bound=None,
    fetchsize: int = 10_000,
    custom_schema: str | None = None,
    casts: Mapping[str, str] | None = None,
) -> DataFrame:
    """The query's rows, read in up to ``num_partitions`` ranges of ``partition_column`` when given.

    Ranges hold about equally many rows, or are equally wide between ``lower_bound`` and ``upper_bound``
    where both are given, which spares the database the counting.

    ``casts`` converts columns after the read, for values the database keeps
    in another type (e.g. doubles kept as text where it has no NaN).
    """
    reader = _reader(spark, options, f"({query}) src1", fetchsize)
    if custom_schema:
        reader = reader.option("customSchema", custom_schema)
    starts = []
    if partition_column and (num_partitions or 1) > 1:
        if lower_bound is not None and upper_bound is not None:
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", str(lower_bound))
                .option("upperBound", str(upper_bound))
                .option("numPartitions", str(num_partitions))
            )
        else:
            starts = balanced_starts(lambda q: _reader(spark, options, q, 1000).load(), query, partition_column, num_partitions)
    if len(starts) > 1:
        settings = {**options, "fetchsize": str(fetchsize)} | ({"customSchema": custom_schema} if custom_schema else {})
        df = spark.read.jdbc(settings.pop("url"), f"({query}) src1", predicates=_conditions(partition_column, starts), properties=settings)
    else:
        df = reader.load()
    for name, typ in (casts or {}).items():
        df = df.withColumn(name, F.col(name).cast(typ))
    return df


def mapped_query(query: str, fields: list[Field], family: str = "other") -> str:
    """The step's query with its field list as the select list, for the source database to evaluate.

    A field's id is an expression in the database's own dialect: dividing whole numbers there may drop
    the fraction, which Spark's division would keep.  Generated fields are neither read nor delivered.
    A list that renames nothing leaves the query as it is.
    """
    if not fields or not names_differ(fields):
        return query
    quote = _QUOTES.get(family, '"')
    listed = ", ".join(
        f"{f.id} AS {quote}{f.target.replace(quote, 2 * quote)}{quote}" for f in fields if not f.auto_incr)
    return f"SELECT {listed} FROM ({query}) src0"
