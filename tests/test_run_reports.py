import pytest

from tests.compare import assert_same_rows
from tideload.reports import runs as R

CASES = [
    (R.run_outcome_summary, R.RUN_OUTCOME_SUMMARY_SQL),
    (R.run_duration_stats, R.RUN_DURATION_STATS_SQL),
    (R.stalled_runs, R.STALLED_RUNS_SQL),
    (R.daily_loaded_rows, R.DAILY_LOADED_ROWS_SQL),
    (R.failure_reason_ranking, R.FAILURE_REASON_RANKING_SQL),
    (R.logged_vs_ledger_counts, R.LOGGED_VS_LEDGER_COUNTS_SQL),
    (R.row_count_anomaly, R.ROW_COUNT_ANOMALY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, scale):
    from tests.conftest import data_dir

    d = data_dir(scale)
    assert_same_rows(query(spark, d), d, sql)


def test_run_assignment_is_skew_safe_and_exact(spark):
    rows = [
        ("42", "Spark process started, process-id:42", "2026-01-01 00:00:00"),
        ("42", "Building the query:0", "2026-01-01 00:00:00"),
        ("42", "Completed fetching records: 0, total records: 5", "2026-01-01 00:10:00"),
        ("42", "Spark process started, process-id:42", "2026-01-01 03:00:00"),
        ("42", "Exception while loading records to the target:boom", "2026-01-01 05:00:00"),
        ("42", "Successfully completed loading data from source to target", "2026-01-01 05:00:00"),
        ("7", "Building the query:0", "2026-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "process_id string, log string, as_on string").selectExpr(
        "process_id", "log", "CAST(as_on AS TIMESTAMP) AS as_on"
    )
    out = {(r.process_id, str(r.started_at)): r for r in R.runs(df).collect()}
    assert len(out) == 2
    first = out[("42", "2026-01-01 00:00:00")]
    assert first.outcome == "unfinished" and first.total_records == 5
    second = out[("42", "2026-01-01 03:00:00")]
    assert second.outcome == "failure" and str(second.ended_at) == "2026-01-01 05:00:00"
