"""Command line: run one job file, or run the loader on a message stream.

    spark-submit -m tideload run-job job.json --database mart --profiles conn_profiles.parquet \\
        --view load_source=/data/load_source.parquet
    spark-submit -m tideload loader --database mart --profiles conn_profiles.parquet \\
        --topic etl.jobs --kafka bootstrap.servers=broker:9092 --checkpoint /shared/loader-ck

The session comes from ``spark-submit`` (master, resources, ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tideload.plans.profiles import Profile, profiles_from_table
from tideload.plans.runner import LoadContext, run_job_text
from tideload.settings import new_work_dir
from tideload.sinks.lake import LakeCatalog


def _context(spark: SparkSession, args) -> LoadContext:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{args.database}`")
    profiles = {"lake": Profile("lake")}
    if args.profiles:
        profiles.update(profiles_from_table(spark.read.parquet(args.profiles)))
    for spec in args.view or []:
        name, path = spec.split("=", 1)
        spark.read.parquet(path).createOrReplaceTempView(name)
    return LoadContext(spark, profiles, LakeCatalog(spark, args.database), new_work_dir(spark, args.database))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tideload")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("run-job", "loader"):
        p = sub.add_parser(name)
        p.add_argument("--database", required=True, help="catalog database of lake targets and the process log")
        p.add_argument("--profiles", help="Parquet table of connection profiles")
        p.add_argument("--view", action="append", help="name=path: a Parquet table visible to step queries")
        if name == "run-job":
            p.add_argument("job", help="path of the job's JSON text")
        else:
            p.add_argument("--topic", help="Kafka topic of job messages")
            p.add_argument("--kafka", action="append", default=[], help="key=value consumer setting")
            p.add_argument("--files", help="folder of Parquet message files, instead of Kafka")
            p.add_argument("--checkpoint", required=True)
            p.add_argument("--interval", default=None, help="micro-batch interval, '1 minute' by default")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tideload {args.command}").getOrCreate()
    ctx = _context(spark, args)
    if args.command == "run-job":
        with open(args.job, encoding="utf-8") as fh:
            result = run_job_text(ctx, fh.read())
        for row in result.log.rows:
            print(f"{row[2].isoformat()} {row[0]} {row[1]}")
        return 0 if result.succeeded else 1
    from tideload.streaming.loader import TriggeredLoader
    from tideload.streaming.sources import file_messages, kafka_messages

    if args.files:
        stream = file_messages(spark, args.files)
    else:
        settings = dict(kv.split("=", 1) for kv in args.kafka)
        stream = kafka_messages(spark, args.topic, settings)
    TriggeredLoader(ctx).start(stream, args.checkpoint, args.interval).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
