"""Dependencies between the target tables of load jobs.

A step's query that reads another step's target table makes its own target
depend on that table.  Table names are taken from the ``FROM`` and ``JOIN``
clauses of step queries (identifiers compare case-insensitively).  Each table
gets the list of tables it reads directly and a level: 0 when it reads no
other target, otherwise one more than the highest level among the tables it
reads, so loading level by level respects every dependency.  Tables on a
dependency cycle, or downstream of one, have no level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideload.io import read_table
from tideload.reports.messages import decoded_steps

# Table names following FROM or JOIN in a step query.
TABLE_REFERENCE = r"(?i)\b(?:from|join)\s+([A-Za-z_][A-Za-z0-9_.$]*)"


def dependency_edges(steps: DataFrame) -> DataFrame:
    """(table_name, depends_on) pairs between distinct target tables."""
    written = steps.filter(F.col("target_table").isNotNull()).select(
        F.lower("target_table").alias("table_name"), "query"
    )
    targets = written.select("table_name").distinct()
    reads = written.select(
        "table_name", F.explode(F.regexp_extract_all(F.col("query"), F.lit(TABLE_REFERENCE), F.lit(1))).alias("src")
    ).select("table_name", F.lower("src").alias("depends_on"))
    return (
        reads.join(targets.withColumnRenamed("table_name", "depends_on"), "depends_on", "left_semi")
        .filter(F.col("table_name") != F.col("depends_on"))
        .distinct()
    )


def dependency_levels(targets: DataFrame, edges: DataFrame) -> DataFrame:
    """Longest-path level of every target, by rounds of relaxation until nothing changes.

    A level can only grow; in a graph without cycles it settles within as many
    rounds as there are tables, so any table still growing after that is on or
    behind a cycle and gets NULL.
    """
    spark = targets.sparkSession
    n = targets.count()
    levels = targets.select("table_name", F.lit(0).alias("level"))
    growing = None
    for round_no in range(n + 2):
        upstream = edges.join(levels.withColumnRenamed("table_name", "depends_on"), "depends_on").groupBy(
            "table_name"
        ).agg((F.max("level") + 1).alias("candidate"))
        new = levels.join(upstream, "table_name", "left").select(
            "table_name", F.greatest("level", F.coalesce("candidate", F.lit(0))).alias("level")
        )
        if round_no % 4 == 3 and spark.sparkContext.getCheckpointDir():
            new = new.checkpoint()
        changed = new.join(levels.withColumnRenamed("level", "old"), "table_name").filter(
            F.col("level") != F.col("old")
        )
        growing = changed.select("table_name")
        levels = new
        if changed.isEmpty():
            return levels
    return levels.join(growing.withColumn("cyclic", F.lit(True)), "table_name", "left").select(
        "table_name", F.when(F.col("cyclic").isNull(), F.col("level")).alias("level")
    )


def table_dependency_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target tables with the targets they read and the level at which they can be loaded."""
    from tideload.settings import shared_root

    shared_root(spark)
    steps = decoded_steps(read_table(spark, tables_dir, "job_messages"))
    # The graph is small (distinct target tables); checkpoint it so each relaxation round reads only it.
    edges = dependency_edges(steps).checkpoint()
    targets = (
        steps.filter(F.col("target_table").isNotNull())
        .select(F.lower("target_table").alias("table_name"))
        .distinct()
        .checkpoint()
    )
    deps = edges.groupBy("table_name").agg(F.sort_array(F.collect_set("depends_on")).alias("depends_on"))
    levels = dependency_levels(targets, edges)
    return levels.join(deps, "table_name", "left").select(
        "table_name",
        F.coalesce("depends_on", F.array().cast("array<string>")).alias("depends_on"),
        F.col("level").cast("int").alias("level"),
    )
