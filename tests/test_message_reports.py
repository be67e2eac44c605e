import pyarrow.parquet as pq
import pytest

from tests import plain_decoder as P
from tests.conftest import data_dir
from pyspark.sql import functions as F

from tideload.functions.jobspec import job_map
from tideload.reports import messages as M


def _messages(scale):
    return pq.read_table(f"{data_dir(scale)}/job_messages.parquet").to_pylist()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_spec_decode_matches_plain_decoder(spark, scale):
    want = P.steps(_messages(scale))
    got = {(r.topic, r.partition, r.offset, r.step): r for r in M.job_spec_decode(spark, data_dir(scale)).collect()}
    assert set(got) == set(want)
    for key, (pid, job) in want.items():
        r, s = got[key], key[3]
        assert r.process_id == pid
        assert r.source == job.get(f"{s}-source") and r.target == job.get(f"{s}-target")
        assert r.query == job.get(f"{s}-query") and r.target_table == job.get(f"{s}-target-table")
        assert r.mode == job.get(f"{s}-mode") and r.order_by == job.get(f"{s}-order-by")
        assert [f.id for f in r.fields] == [f.get("id") for f in P.fields(job, s)]
        assert [f.type for f in r.fields] == [f.get("type") for f in P.fields(job, s)]
        params = {k.split("-parameter-", 1)[1]: v for k, v in job.items() if k.startswith(f"{s}-parameter-")}
        assert dict(r.parameters) == params


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_step_hook_order_matches_plain_decoder(spark, scale):
    want = set()
    for key, (_, job) in P.steps(_messages(scale)).items():
        for phase, infix in (("pre", "pre-query"), ("post", "post-query")):
            for k, stmt in enumerate(P.hooks(job, key[3], infix)):
                want.add((*key, phase, k, stmt))
    got = {tuple(r) for r in M.step_hook_order(spark, data_dir(scale)).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_restart_pending_steps_matches_plain_decoder(spark, scale):
    msgs = _messages(scale)
    ledger = {(r["topic"], r["partition"], r["offset"], r["step"]) for r in
              pq.read_table(f"{data_dir(scale)}/step_ledger.parquet").to_pylist()}
    want = {}
    for key, (pid, job) in P.steps(msgs).items():
        if P.reason(job) is None and key not in ledger:
            want[key] = pid
    got = {(r.topic, r.partition, r.offset, r.step): r.process_id for r in M.pending_steps(spark, data_dir(scale)).collect()}
    assert got == want


def test_json_to_table_keeps_exact_digits_and_escapes(spark, tmp_path):
    rows = [
        ("k", "t", 0, 1, '{"process_id": 1234567890123456789, "0-source": "caf\\u00e9", "0-target": "café"}'),
        ("k", "t", 0, 2, '[{"process_id": "1"}]'),
        ("k", "t", 0, 3, '{"process_id": null, "0-mode": "upsert"'),
        ("k", "t", 0, 4, '{"process_id": ""}'),
    ]
    df = spark.createDataFrame(rows, "msg_key string, topic string, partition int, offset bigint, value string")
    df.withColumn("msg_ts", df["offset"].cast("timestamp")).write.parquet(str(tmp_path / "job_messages.parquet"))
    out = {r.offset: r for r in M.json_to_table(spark, str(tmp_path)).collect()}
    assert set(out) == {1, 4}
    assert out[1].process_id == "1234567890123456789" and out[1].source0 == out[1].target0 == "café"
    assert out[4].process_id == ""


def test_dependency_levels_on_a_chain_with_a_cycle(spark):
    from tideload.reports.lineage import dependency_levels

    targets = spark.createDataFrame([(t,) for t in "abcdxy"], "table_name string")
    # b reads a, c reads b and a, d reads c; x and y read each other.
    edges = spark.createDataFrame(
        [("b", "a"), ("c", "b"), ("c", "a"), ("d", "c"), ("x", "y"), ("y", "x")], "table_name string, depends_on string"
    )
    got = {r.table_name: r.level for r in dependency_levels(targets, edges).collect()}
    assert got == {"a": 0, "b": 1, "c": 2, "d": 3, "x": None, "y": None}


def test_table_dependency_closure_runs_on_messages(spark):
    from tideload.reports.lineage import table_dependency_closure

    out = table_dependency_closure(spark, data_dir("sf0.01")).collect()
    assert out and all(r.level is None or r.level >= 0 for r in out)


def test_binned_auc_against_pairwise_count(spark):
    from tideload.reports.classifier import binned_auc

    pts = [(0.1, 0.0), (0.35, 1.0), (0.4, 0.0), (0.8, 1.0), (0.65, 1.0), (0.2, 0.0), (0.9, 0.0)]
    pos = [p for p, y in pts if y == 1.0]
    neg = [p for p, y in pts if y == 0.0]
    exact = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))
    got = binned_auc(spark.createDataFrame(pts, "p double, label double"))
    assert abs(got - exact) < 1e-9


def test_loader_outcomes_by_target_counts_every_labelled_message(spark):
    from tideload.reports.classifier import labelled_runs, loader_outcomes_by_target, message_features

    d = data_dir("sf0.01")
    out = loader_outcomes_by_target(spark, d).collect()
    feats = message_features(spark.read.parquet(f"{d}/job_messages.parquet"))
    n = labelled_runs(spark.read.parquet(f"{d}/process_log.parquet"), feats).count()
    assert sum(r.jobs for r in out) == n
    assert all(0.0 <= r.failure_rate <= 1.0 and r.failed <= r.jobs for r in out)


def test_runs_match_messages_as_of_start_time(spark):
    from tideload.reports.classifier import labelled_runs, message_features
    from tideload.reports.runs import runs

    d = data_dir("sf0.01")
    feats = message_features(spark.read.parquet(f"{d}/job_messages.parquet"))
    msgs = {}
    for r in feats.select("process_id", "msg_ts").collect():
        if r.process_id is not None:
            msgs.setdefault(r.process_id, []).append(r.msg_ts)
    want = {}
    for r in runs(spark.read.parquet(f"{d}/process_log.parquet")).collect():
        if r.outcome == "unfinished":
            continue
        earlier = [t for t in msgs.get(r.process_id, []) if t <= r.started_at]
        if earlier:
            key = (r.process_id, max(earlier))
            want[key] = max(want.get(key, 0.0), 1.0 if r.outcome == "failure" else 0.0)
    got = {(r.process_id, r.msg_ts): r.label for r in labelled_runs(spark.read.parquet(f"{d}/process_log.parquet"), feats).collect()}
    assert got == want


def test_numbers_keep_their_exact_digits(spark):
    text = r'''{"a": 1.10, "b":1e5,"c": -0.12345678901234567890, "d": "x\\\" 1.50, \\", "e\"2.0": [1.0, "3.0", {"f": 7.70}],
               "g": 1234567890123456789, "h": "éé 2.50", "i": null, "j": true, "k": {"id": 5.0, "t": "u\" 6.0"}, "l": 1E+2}'''
    bad = ['{"a": 1.10, "b": 01.5}', '{"a": 1.2.3}', '{"a": 1.5} 2', "[1.5]"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([text, *bad])], "i int, t string")
    job, *others = [r.m for r in rows.orderBy("i").select(job_map(F.col("t")).alias("m")).collect()]
    assert job == {
        "a": "1.10", "b": "1e5", "c": "-0.12345678901234567890", "d": 'x\\" 1.50, \\', 'e"2.0': '[1.0,"3.0",{"f":7.70}]',
        "g": "1234567890123456789", "h": "éé 2.50", "i": None, "j": "true", "k": '{"id":5.0,"t":"u\\" 6.0"}', "l": "1E+2"}
    assert others == [None] * 4
