"""Job rules on small inputs the tests build; all rows and messages here are made up for the tests."""

import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F

from tideload.functions.dates import spark_date_pattern
from tideload.operators.mapping import Field, map_columns
from tideload.operators.merge import latest_per_key, upsert
from tideload.operators.slices import SliceError, slice_predicate
from tideload.plans.profiles import Profile
from tideload.sinks.jdbc import JdbcTarget


def test_extra_column_passes_through_when_names_differ_only_in_case(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "ID bigint, name string, extra double")
    out = map_columns(df, [Field("id", "Id"), Field("NAME", "name")])
    assert out.columns == ["ID", "name", "extra"]


def test_generated_field_dropped_even_when_no_name_differs(spark):
    df = spark.createDataFrame([(1, 9)], "posting_id bigint, posting_sk bigint")
    out = map_columns(df, [Field("posting_id", "posting_id"), Field("posting_sk", "posting_sk", auto_incr=True)])
    assert out.columns == ["posting_id"]


def test_long_integer_parameter_matches_exactly(spark):
    df = spark.createDataFrame([(12345678901234567,), (12345678901234568,)], "k bigint")
    pred = slice_predicate([Field("k", "k", "INTEGER", True)], {"k": "12345678901234567"}, df.schema)
    assert [r.k for r in df.filter(pred).collect()] == [12345678901234567]


def test_unknown_type_and_unknown_pattern_token_are_errors():
    with pytest.raises(SliceError):
        slice_predicate([Field("k", "k", "VARCHAR", True)], {"k": "1"})
    with pytest.raises(ValueError):
        spark_date_pattern("DD-MM-YY")
    assert spark_date_pattern("YYYY-MON-DD") == "yyyy-MMM-dd"


def test_upsert_writes_null_and_keeps_unmapped_columns(spark):
    target = spark.createDataFrame([(1, 10, "a", "keep")], "sk bigint, id bigint, v string, other string")
    winners = spark.createDataFrame([(10, None)], "id bigint, v string")
    row = upsert(target, winners, ["id"], key_col="sk").collect()[0]
    assert (row.sk, row.v, row.other) == (1, None, "keep")


def _message(key, partition, offset, value):
    return (key, "jobs", partition, offset, dt.datetime(2026, 1, 1), value)


def test_latest_per_key_prefers_non_null_versions(spark):
    df = spark.createDataFrame(
        [(1, "old", None), (1, "new", dt.datetime(2026, 1, 1)), (2, "only", None), (None, "nokey", None)],
        "id bigint, v string, ts timestamp",
    )
    got = {r.id: r.v for r in latest_per_key(df, ["id"], "ts").collect()}
    assert got == {1: "new", 2: "only"}


def test_jdbc_append_creates_a_missing_table(spark):
    profile = Profile("db_new", "org.apache.derby.jdbc.EmbeddedDriver", f"jdbc:derby:memory:n{uuid.uuid4().hex[:6]};create=true")
    target = JdbcTarget(spark, profile)
    rows = spark.createDataFrame([(1, 2.5), (2, None)], "ID bigint, AMOUNT double")
    target.append("fresh_table", rows)
    target.append("fresh_table", rows)
    assert sorted((r.ID, r.AMOUNT) for r in target.read("fresh_table").collect()) == [(1, 2.5), (1, 2.5), (2, None), (2, None)]


def test_nan_with_null_is_not_an_all_null_row(spark):
    from tideload.operators.mapping import drop_all_null_rows

    df = spark.createDataFrame([(float("nan"), None), (None, None), (None, "")], "amount double, memo string")
    assert drop_all_null_rows(df).count() == 2


def test_odd_job_texts_have_defined_results(spark):
    from tideload.functions.jobspec import explode_steps, rejection_reason, with_job

    step = '"0-source":"a","0-target":"b"'
    texts = {
        "repeated": '{"process_id":"1",%s,"0-parameter-x":"1","0-parameter-x":"2"}' % step,
        "huge": '{"process_id":"1",%s,"99999999999-source":"a","0-pre-query-99999999999":"x"}' % step,
        "padded": '{"process_id":"1","00-source":"a","0-target":"b"}',
        "quotes": "{'process_id':'1'}",
        "trailing": '{"process_id":"1",%s} more' % step,
        "two": '{"process_id":"1",%s},{}' % step,
        "nested": '{"process_id":"1",%s,"0-parameter-x-parameter-y":"3"}' % step,
    }
    rows = with_job(spark.createDataFrame(list(texts.items()), "name string, value string"))
    reasons = {r[0]: r[1] for r in rows.select("name", rejection_reason(F.col("job"))).collect()}
    assert reasons == {"repeated": None, "huge": None, "nested": None, "padded": "no_steps",
                       "quotes": "bad_json", "trailing": "bad_json", "two": "bad_json"}
    steps = {r.name: r.parameters for r in explode_steps(rows.where("name in ('repeated', 'huge', 'nested')"), ["name"]).collect()}
    assert steps == {"repeated": {"x": "2"}, "huge": {}, "nested": {"x-parameter-y": "3"}}


def test_a_job_is_parsed_once_however_often_it_is_used(spark, tmp_path):
    from tideload.functions.jobspec import rejection_reason, with_job

    spark.createDataFrame([('{"process_id":"1"}',)], "value string").write.parquet(str(tmp_path / "jobs"))
    jobs = with_job(spark.read.parquet(str(tmp_path / "jobs")))

    def parsers(rows):
        # Only the parser of whole jobs has this option.
        return rows._jdf.queryExecution().optimizedPlan().toString().count("allowSingleQuotes")

    assert parsers(jobs.where(rejection_reason(F.col("job")).isNull())) == parsers(jobs) > 0


def test_upsert_sql_of_each_database_family():
    from tideload.sinks.jdbc import upsert_statements

    def sql(family):
        return upsert_statements(family, "mart", "stg", ["id", "memo"], ["id"], lambda n: f"s.{n}")

    assert sql("mysql") == [
        "INSERT INTO mart (id, memo) SELECT s.id, s.memo FROM stg s ON DUPLICATE KEY UPDATE memo = VALUES(memo)"]
    for family in ("postgresql", "oracle"):
        assert sql(family) == [
            "MERGE INTO mart t USING stg s ON (s.id = t.id) WHEN MATCHED THEN UPDATE SET memo = s.memo "
            "WHEN NOT MATCHED THEN INSERT (id, memo) VALUES (s.id, s.memo)"]
    assert [q.split()[0] for q in sql("other")] == ["UPDATE", "INSERT"]
