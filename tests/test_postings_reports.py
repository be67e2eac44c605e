import math

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tideload.loads import transforms as X
from tideload.reports import postings as P
from tideload.sources.lake import SchemaMismatch

CASES = [
    (P.slice_reconciliation, P.SLICE_RECONCILIATION_SQL),
    (P.target_duplicate_keys, P.TARGET_DUPLICATE_KEYS_SQL),
    (P.upsert_key_ties, P.UPSERT_KEY_TIES_SQL),
    (P.slice_value_variants, P.SLICE_VALUE_VARIANTS_SQL),
    (P.schema_validated_ingest, P.SCHEMA_VALIDATED_INGEST_SQL),
    (P.sql_query_source, P.SQL_QUERY_SOURCE_SQL),
    (P.hot_account_detection, P.HOT_ACCOUNT_DETECTION_SQL),
    (X.column_mapping, X.COLUMN_MAPPING_SQL),
    (X.expression_mapping, X.EXPRESSION_MAPPING_SQL),
    (X.declared_type_cast, X.DECLARED_TYPE_CAST_SQL),
    (X.drop_all_null_rows_query, X.DROP_ALL_NULL_ROWS_SQL),
    (X.slice_predicate_query, X.SLICE_PREDICATE_SQL),
    (X.date_parameter, X.DATE_PARAMETER_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, scale):
    d = data_dir(scale)
    assert_same_rows(query(spark, d), d, sql)


def _source(scale):
    return pq.read_table(f"{data_dir(scale)}/load_source.parquet").to_pylist()


def _key(v):
    return (v is None, v if not (isinstance(v, float) and math.isnan(v)) else "NaN")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_latest_version_per_key_against_brute_force(spark, scale):
    rows = _source(scale)
    best = {}
    for r in rows:
        k = r["posting_id"]
        if k is None:
            continue
        order = (r["updated_at"] is not None, r["updated_at"])
        best.setdefault(k, []).append((order, r))
    got = {r.posting_id: r.asDict() for r in P.latest_version_per_key(spark, data_dir(scale)).collect()}
    assert set(got) == set(best)
    for k, versions in best.items():
        top = max(v[0] for v in versions if v[0][0]) if any(v[0][0] for v in versions) else (False, None)
        allowed = [r for o, r in versions if o == top]
        g = got[k]
        assert any(all(_key(g[c]) == _key(a[c]) or str(g[c]) == str(a[c]).replace("+00:00", "") for c in ("batch_id", "amount", "memo", "status")) for a in allowed)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_change_capture_against_brute_force(spark, scale):
    src = _source(scale)
    tgt = pq.read_table(f"{data_dir(scale)}/load_target.parquet").to_pylist()
    got = {r.posting_id: r.change for r in P.change_capture_diff(spark, data_dir(scale)).collect()}
    keys = {r["posting_id"] for r in src + tgt if r["posting_id"] is not None}
    assert set(got) == keys
    src_keys = {r["posting_id"] for r in src}
    tgt_keys = {r["posting_id"] for r in tgt}
    for k, change in got.items():
        if k not in tgt_keys:
            assert change == "insert"
        elif k not in src_keys:
            assert change == "absent"
        else:
            assert change in ("update", "unchanged")


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_sketches_within_bounds(spark, scale):
    rows = _source(scale)
    groups = {}
    for r in rows:
        groups.setdefault(r["branch_code"], []).append(r)
    for r in P.approx_distinct_accounts_per_branch(spark, data_dir(scale)).collect():
        g = groups[r.branch_code]
        exact = len({x["account_no"] for x in g if x["account_no"] is not None})
        assert r.n_rows == len(g)
        assert abs(r.approx_accounts - exact) <= 0.05 * exact
    for r in P.amount_quantiles_per_branch(spark, data_dir(scale)).collect():
        vals = sorted(x["amount"] for x in groups[r.branch_code] if x["amount"] is not None and not math.isnan(x["amount"]))
        assert r.n == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if not vals:
                assert got is None
                continue
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(vals) + 1
    accounts = [r["account_no"] for r in rows if r["account_no"] is not None]
    share = {}
    for a in accounts:
        share[a] = share.get(a, 0) + 1 / len(accounts)
    hot = {r.account_no: r.est_share for r in P.hot_account_detection(spark, data_dir(scale)).collect()}
    assert {a for a, s in share.items() if s >= 0.05} <= set(hot)
    assert all(share[a] >= 0.04 and abs(hot[a] - share[a]) <= 0.05 * share[a] for a in hot)
    prof = {r.column_name: r for r in P.source_column_profile(spark, data_dir(scale)).collect()}
    assert len(prof) == 10
    for c, r in prof.items():
        vals = [x[c] for x in rows if x[c] is not None]
        exact = len({"NaN" if isinstance(v, float) and math.isnan(v) else v for v in vals})
        assert r.non_nulls == len(vals)
        assert abs(r.approx_distinct - exact) <= 0.05 * exact


def test_slice_filters_reach_the_parquet_scan(spark, sf001):
    plan = X.date_parameter(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(business_date), EqualTo(business_date," in plan
    plan = X.slice_predicate_query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(branch_code,BR05)" in plan and "EqualTo(status,POSTED)" in plan


def test_ingest_checks_the_columns_of_every_file(spark, sf0001, tmp_path):
    # Without Spark's own schema in the metadata, the columns are those of the file.
    rows = pq.read_table(f"{sf0001}/load_source.parquet").slice(0, 5).replace_schema_metadata(None)
    folder = tmp_path / "load_source.parquet"
    folder.mkdir()
    pq.write_table(rows, folder / "a 1.parquet")
    pq.write_table(rows, folder / "b.parquet")
    assert P.schema_validated_ingest(spark, str(tmp_path)).count() == 10
    pq.write_table(rows.drop_columns(["memo"]), folder / "c.parquet")
    with pytest.raises(SchemaMismatch, match="c.parquet"):
        P.ingest_validated(spark, str(folder), f"{tmp_path}/clean", f"{tmp_path}/quarantine")
    assert not (tmp_path / "clean").exists()
