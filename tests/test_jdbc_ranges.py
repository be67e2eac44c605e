"""Parallel reads of a database table whose keys lie unevenly; the rows are made up for the tests."""

import random
import uuid

import duckdb
import pytest

from tideload.plans.profiles import Profile
from tideload.sinks.jdbc import JdbcTarget
from tideload.sources.jdbc import balanced_starts, read_query


def uneven(n):
    """Nine in ten keys in a hundredth of the range, some keys NULL."""
    rng = random.Random(7)
    keys = [rng.randrange(10**9, 10**9 + 10**7) if rng.random() < 0.9 else rng.randrange(10**9) for _ in range(n)]
    return keys + [None] * 5


class Rows(list):
    """Rows of a database, read like those of a data frame."""

    def collect(self):
        return self

    def first(self):
        return self[0]


@pytest.mark.parametrize("ranges", [2, 7, 40])
@pytest.mark.parametrize("keys", [uneven(20_000), list(range(-50, 3000)), [2**62, -(2**62)] + [5, 6, 7, 8] * 50, [3] * 10, [None], []],
                         ids=["uneven", "even", "far apart", "one value", "null", "empty"])
def test_no_range_holds_twice_its_share(keys, ranges):
    con = duckdb.connect()
    con.execute("CREATE TABLE t AS SELECT unnest(?::BIGINT[]) AS k", [keys])
    starts = balanced_starts(lambda q: Rows(con.execute(f"SELECT * FROM {q}").fetchall()), "SELECT k FROM t", "k", ranges)
    known = sorted(k for k in keys if k is not None)
    assert bool(starts) == bool(known) and starts == sorted(set(starts))
    for a, b in zip(starts, [*starts[1:], 2**63]):
        inside = [k for k in known if a <= k < b]
        most = max(2 * len(known) / ranges, max(map(known.count, set(inside)), default=0) + 2 * len(known) / ranges if len(set(known)) < 10 else 0)
        assert len(inside) <= most


def test_uneven_keys_are_read_once_in_even_ranges(spark):
    profile = Profile("ranges", "org.apache.derby.iapi.jdbc.AutoloadedDriver",
                      f"jdbc:derby:memory:ranges_{uuid.uuid4().hex[:8]};create=true", "app", "", "APP")
    target = JdbcTarget(spark, profile)
    target.execute("CREATE TABLE t (k BIGINT, v BIGINT)")
    keys = uneven(4000)
    target.append("t", spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k bigint, v bigint"))
    read = read_query(spark, profile.jdbc_options(), "SELECT * FROM t", "k", 8)
    sizes = read.rdd.glom().map(len).collect()
    assert 5 <= len(sizes) <= 8 and max(sizes) <= 2 * len(keys) / 8
    assert sorted(r[1] for r in read.collect()) == list(range(len(keys)))
