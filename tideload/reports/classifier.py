"""Which jobs are likely to fail: a model learnt from past runs and their job messages.

Runs come from the process log (:func:`tideload.reports.runs.runs`).  A run
belongs to the latest job message with its process id received at or before
the run started — an as-of join, done with the skew-safe running max so a
reused process id does not gather in one task.  Features describe the job:
its name, source and target profiles, target table, write mode, step count, hooks, field
count and whether it decodes at all.  A logistic regression learns the
failure outcome of finished runs; every job message is scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideload.functions import jobspec as J
from tideload.functions.timecols import hour_bucket
from tideload.io import read_table
from tideload.operators.skew import running_max
from tideload.reports.messages import MESSAGE_KEY, distinct_messages, job_name
from tideload.reports.runs import runs
from tideload.settings import new_work_dir

CATEGORICAL = ["job_name", "source0", "target0", "mode0", "table0"]
NUMERIC = ["n_steps", "n_hooks", "n_fields", "decodes"]


def message_features(job_messages: DataFrame) -> DataFrame:
    m = J.with_job(distinct_messages(job_messages.filter(J.is_job_key(F.col("msg_key")))))
    job = F.col("job")
    n_steps = F.coalesce(J.step_count(job), F.lit(0))

    def get(k):
        return F.coalesce(F.try_element_at(job, F.lit(k)), F.lit("(none)"))

    keys = F.coalesce(F.map_keys(job), F.array().cast("array<string>"))
    return m.select(
        *MESSAGE_KEY,
        "msg_ts",
        J.process_id(job).alias("process_id"),
        job_name(F.col("msg_key")).alias("job_name"),
        get("0-source").alias("source0"),
        get("0-target").alias("target0"),
        get("0-mode").alias("mode0"),
        get("0-target-table").alias("table0"),
        n_steps.cast("double").alias("n_steps"),
        F.size(F.filter(keys, lambda k: k.contains("-pre-query-") | k.contains("-post-query-"))).cast("double").alias("n_hooks"),
        F.size(F.filter(keys, lambda k: k.contains("-field-"))).cast("double").alias("n_fields"),
        J.rejection_reason(job).isNull().cast("double").alias("decodes"),
    )


def labelled_runs(process_log: DataFrame, features: DataFrame) -> DataFrame:
    """Finished runs joined to the job message each one ran (as-of on process id and time)."""
    r = runs(process_log).filter(F.col("outcome") != "unfinished").select(
        "process_id", F.col("started_at").alias("ts"), (F.col("outcome") == "failure").cast("double").alias("label")
    )
    msgs = features.filter(F.col("process_id").isNotNull()).select("process_id", F.col("msg_ts").alias("ts"), F.lit(None).cast("double").alias("label"))
    events = r.withColumn("is_run", F.lit(True)).unionByName(msgs.withColumn("is_run", F.lit(False)))
    msg_ts = F.when(~F.col("is_run"), F.col("ts"))
    asof = running_max(events, ["process_id"], "ts", msg_ts, hour_bucket(F.col("ts")), "msg_ts")
    matched = asof.filter(F.col("is_run") & F.col("msg_ts").isNotNull()).select("process_id", "msg_ts", "label")
    # Several runs of one message: the message failed if any run failed.
    per_message = matched.groupBy("process_id", "msg_ts").agg(F.max("label").alias("label"))
    return features.join(per_message, ["process_id", "msg_ts"], "inner")


def failure_model(train: DataFrame):
    # One indexer for all categorical columns: their labels are counted in one pass.
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    lr = LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01)
    return Pipeline(stages=[indexer, encoder, assembler, lr]).fit(train)


def binned_auc(scored: DataFrame, bins: int = 1000) -> float:
    """Area under the ROC curve from per-bin counts of positives and negatives.

    Scores are cut into ``bins`` equal-width bins and counted with an
    aggregation combined map-side; only the bin table (at most ``bins`` rows)
    reaches the driver.  Pairs in the same bin count half, as ties.
    """
    b = F.least(F.floor(F.col("p") * bins), F.lit(bins - 1)).cast("int")
    counts = scored.groupBy(b.alias("bin")).agg(
        F.sum(F.col("label")).alias("pos"), F.sum(1 - F.col("label")).alias("neg")
    ).collect()
    rows = sorted((r.bin, r.pos or 0.0, r.neg or 0.0) for r in counts)
    total_pos = sum(r[1] for r in rows)
    total_neg = sum(r[2] for r in rows)
    if total_pos == 0 or total_neg == 0:
        return float("nan")
    below_neg, area = 0.0, 0.0
    for _, pos, neg in rows:
        area += pos * (below_neg + neg / 2)
        below_neg += neg
    return area / (total_pos * total_neg)


def run_failure_classifier(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    """Failure probability of every job message, with its run outcome where one is known.

    The model trains on 80% of labelled messages; ``holdout_auc`` reports its
    area under the ROC curve on the other 20%.
    """
    from tideload.settings import shared_root

    shared_root(spark)
    features = message_features(read_table(spark, tables_dir, "job_messages")).checkpoint()
    # Training iterates over the labelled rows many times: cut the run reconstruction from their lineage.
    labelled = labelled_runs(read_table(spark, tables_dir, "process_log"), features).checkpoint()
    train, test = labelled.randomSplit([0.8, 0.2], seed=seed)
    # The model is kept in the shared folder and scored from there; a freshly fitted model
    # carries its training summary, which cannot be shipped to tasks once the session observed metrics.
    path = new_work_dir(spark, "failure_model")
    failure_model(train).write().save(path)
    model = PipelineModel.load(path)
    auc = binned_auc(model.transform(test).select(vector_to_array("probability")[1].alias("p"), "label"))
    scored = model.transform(features).select(
        *MESSAGE_KEY, "process_id", "job_name", vector_to_array("probability")[1].alias("failure_probability")
    )
    outcome = labelled.select(*MESSAGE_KEY, "label")
    return scored.join(outcome, MESSAGE_KEY, "left").select(
        *MESSAGE_KEY, "process_id", "job_name", "failure_probability",
        F.col("label").alias("failed"), F.lit(float(auc)).alias("holdout_auc"),
    )


def loader_outcomes_by_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished runs per target profile and write mode of their job's first step, with the failure rate.

    Runs are matched to the job message they ran as in the failure model (as-of
    on process id and time); each message counts once, as failed when any of
    its runs failed.
    """
    features = message_features(read_table(spark, tables_dir, "job_messages"))
    labelled = labelled_runs(read_table(spark, tables_dir, "process_log"), features)
    return labelled.groupBy(F.col("target0").alias("target"), F.col("mode0").alias("mode")).agg(
        F.count(F.lit(1)).alias("jobs"),
        F.sum("label").cast("bigint").alias("failed"),
        F.avg("label").alias("failure_rate"),
    )
