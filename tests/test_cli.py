import json

from tests.conftest import data_dir
from tideload.__main__ import main


def test_run_job_from_the_command_line(spark, tmp_path, capsys):
    job = tmp_path / "job.json"
    job.write_text(json.dumps({
        "process_id": "cli-1", "0-source": "lake", "0-target": "lake",
        "0-query": "SELECT * FROM orders WHERE o_orderstatus = 'O'", "0-target-table": "open_orders", "0-mode": "append",
    }))
    d = data_dir("sf0.001")
    code = main(["run-job", str(job), "--database", "cli_db", "--profiles", f"{d}/conn_profiles.parquet",
                 "--view", f"orders={d}/orders.parquet"])
    assert code == 0
    out = capsys.readouterr().out
    assert "Successfully completed loading data from source to target" in out
    n = spark.read.parquet(f"{d}/orders.parquet").filter("o_orderstatus = 'O'").count()
    assert spark.table("cli_db.open_orders").count() == n


def test_failed_job_exits_non_zero(spark, tmp_path):
    job = tmp_path / "job.json"
    job.write_text(json.dumps({
        "process_id": "cli-2", "0-source": "lake", "0-target": "lake",
        "0-query": "SELECT * FROM no_such_table", "0-target-table": "t", "0-mode": "append",
    }))
    assert main(["run-job", str(job), "--database", "cli_db2"]) == 1
