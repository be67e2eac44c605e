"""tideload: declarative table loads and loader analytics on Apache Spark.

A load job is a small JSON document made of numbered steps.  Each step reads a
source query (a Spark SQL query over catalog tables, or a query run by a JDBC
database), maps and types its columns, and appends to, replaces a slice of, or
upserts into a target table, with SQL hooks before and after the load and an
append-only process log.  Jobs run directly (:func:`tideload.plans.runner.run_job_text`)
or arrive as messages on a Structured Streaming source
(:mod:`tideload.streaming.loader`).

All data work is expressed with the DataFrame, SQL and streaming APIs; only
job descriptions (a few kilobytes each) ever reach the Spark driver.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
