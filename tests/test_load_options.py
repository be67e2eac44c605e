"""Options of a load job: declared types, field lists run by the source database, a log in a database, restarts."""

import datetime as dt

import pytest
import uuid
from tideload.operators.mapping import Field, split_by_type
from tideload.plans.profiles import Profile
from tideload.sources.jdbc import mapped_query


def derby(name):
    return Profile(name, "org.apache.derby.jdbc.EmbeddedDriver", f"jdbc:derby:memory:{name}{uuid.uuid4().hex[:6]};create=true")


def test_text_fits_declared_types_by_its_spelling(spark):
    texts = {"42": 42, " \t-7\r\n": -7, "+2147483647": 2147483647, "2147483648": "no", "1.0": "no", "": "no", " ": "no",
             "1 2": "no", "ops-nightly": "no", "4 2": "no", "٣": "no", None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    typed, others = split_by_type(rows, [Field("t", "t", "INTEGER")])
    assert sorted(map(str, (r.t for r in typed.collect()))) == sorted(str(v) for v in texts.values() if v != "no")
    assert {r.t for r in others.collect()} == {t for t, v in texts.items() if v == "no"}
    assert all(r.misfit == ["t"] for r in others.collect())


def test_numbers_and_moments_fit_declared_types(spark):
    rows = spark.createDataFrame(
        [(2.0, 5, dt.datetime(2026, 3, 1, 23, 59)), (2.5, 6, None), (float("nan"), 7, None), (None, 1 << 40, None)],
        "a double, b bigint, c timestamp")
    fields = [Field("a", "a", "INTEGER"), Field("b", "b", "INTEGER"), Field("c", "c", "DATE")]
    typed, others = split_by_type(rows, fields)
    assert [tuple(r) for r in typed.collect()] == [(2, 5, dt.date(2026, 3, 1))]
    assert sorted(r.misfit for r in others.collect()) == [["a"], ["a"], ["b"]]
    assert others.columns == ["a", "b", "c", "misfit"] and others.schema["a"].dataType.typeName() == "double"


def test_quotes_of_mapped_names_follow_the_database():
    fields = [Field("a + 1", 'b"c`')]
    assert mapped_query("SELECT 1", fields) == 'SELECT a + 1 AS "b""c`" FROM (SELECT 1) src0'
    assert mapped_query("SELECT 1", fields, "mysql") == 'SELECT a + 1 AS `b"c``` FROM (SELECT 1) src0'
    assert mapped_query("SELECT 1", [Field("A", "a")]) == "SELECT 1"
