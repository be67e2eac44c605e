"""Properties of the merge, slice and window operators on small generated tables."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tideload.operators.merge import latest_per_key, upsert
from tideload.operators.skew import running_max
from tideload.operators.slices import delete_slice, replace_slice

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.one_of(st.none(), st.integers(0, 6))
amounts = st.one_of(st.none(), st.just(float("nan")), st.floats(-100, 100, allow_nan=False))
codes = st.one_of(st.none(), st.sampled_from(["BR01", "br01", "BR01 ", "BR02"]))
stamps = st.one_of(st.none(), st.integers(0, 5).map(lambda h: dt.datetime(2026, 1, 1) + dt.timedelta(hours=h)))

TARGET = "sk bigint, id bigint, code string, amount double"
SOURCE = "id bigint, code string, amount double, ts timestamp"


def _rows(df):
    return sorted(
        (tuple("NaN" if isinstance(v, float) and math.isnan(v) else (v is None, v) for v in r) for r in df.collect()),
        key=repr,
    )


@SETTINGS
@given(
    target=st.lists(st.tuples(keys, codes, amounts), max_size=8),
    source=st.lists(st.tuples(keys, codes, amounts, stamps), max_size=8),
)
def test_upsert_is_idempotent(spark, target, source):
    t = spark.createDataFrame([(i + 1, *r) for i, r in enumerate(target)], TARGET)
    # Distinct versions per key so the winner is fixed.
    seen, src = set(), []
    for r in source:
        if (r[0], r[3]) not in seen:
            seen.add((r[0], r[3]))
            src.append(r)
    s = spark.createDataFrame(src, SOURCE)
    w = latest_per_key(s, ["id"], "ts")
    once = upsert(t, w, ["id"], key_col="sk")
    twice = upsert(once, w, ["id"], key_col="sk")
    assert _rows(once) == _rows(twice)
    assert once.count() == t.count() + w.join(t, "id", "left_anti").count()


@SETTINGS
@given(target=st.lists(st.tuples(keys, codes, amounts), max_size=10), n_new=st.integers(0, 5))
def test_in_slice_replace_is_idempotent_and_append_counts(spark, target, n_new):
    t = spark.createDataFrame([(i + 1, *r) for i, r in enumerate(target)], TARGET)
    pred = F.coalesce(F.col("code") == "BR01", F.lit(False))
    rows = spark.createDataFrame([(100 + i, i, "BR01", float(i)) for i in range(n_new)], TARGET)
    once = replace_slice(t, pred, rows)
    twice = replace_slice(once, pred, rows)
    assert _rows(once) == _rows(twice)
    kept = delete_slice(t, pred)
    assert kept.count() == sum(1 for r in target if r[1] != "BR01")
    assert t.unionByName(rows).count() == len(target) + n_new


@SETTINGS
@given(source=st.lists(st.tuples(keys, codes, amounts, stamps), max_size=12), parts=st.integers(1, 5))
def test_latest_per_key_does_not_depend_on_partitioning(spark, source, parts):
    seen, src = set(), []
    for r in source:
        if (r[0], r[3]) not in seen:
            seen.add((r[0], r[3]))
            src.append(r)
    s = spark.createDataFrame(src, SOURCE)
    a = latest_per_key(s.repartition(1), ["id"], "ts")
    b = latest_per_key(s.repartition(parts, "code"), ["id"], "ts")
    assert _rows(a) == _rows(b)


@SETTINGS
@given(events=st.lists(st.tuples(st.sampled_from(["42", "1", "7"]), st.integers(0, 40), st.booleans()), max_size=20))
def test_bucketed_running_max_equals_plain_window(spark, events):
    df = spark.createDataFrame(
        [(p, o, (o * 7) if flag else None) for p, o, flag in events], "pid string, o bigint, v bigint"
    )
    got = running_max(df, ["pid"], "o", F.col("v"), F.floor(F.col("o") / 8), "m", strict=True)
    w = Window.partitionBy("pid").orderBy("o").rangeBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("m", F.max("v").over(w))
    assert _rows(got.select("pid", "o", "v", "m")) == _rows(want.select("pid", "o", "v", "m"))
