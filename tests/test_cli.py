import pytest

from bankaudit.cli import main, discover_queries
from tests.support import assert_matches_sql

pytestmark = pytest.mark.usefixtures("spark")


def test_steps_run_standalone_and_as_daily_job(tmp_path, capsys):
    store_dir = str(tmp_path)
    assert main(["generate", store_dir, "--batches", "2", "--as-of", "2024-01-30"]) == 0
    assert (
        main(
            [
                "daily",
                store_dir,
                "--batches",
                "2",
                "--as-of",
                "2024-01-31",
                "--constraints",
            ]
        )
        == 0
    )
    assert "Monitoring and Audit Summary" in capsys.readouterr().out
    assert (
        main(["audit", "--store", store_dir, "--high-value-limit", "5000000", "--gate"])
        == 1
    )
    assert "transactions >5M VND without strong auth" in capsys.readouterr().err


def test_failed_checks_exit_nonzero_only_with_quality_gate(tiny_dir, tmp_path):
    check_args = ["check", "--parquet", tiny_dir, "--reports", str(tmp_path)]
    assert (main(check_args), main([*check_args, "--gate"])) == (0, 1)
    assert main(["run", "quality_gate", tiny_dir]) == 1


def test_run_command_writes_query_result(spark, tiny_dir, tmp_path):
    assert (
        main(
            [
                "run",
                "daily_limit_breaches",
                tiny_dir,
                "--as-of",
                "2024-01-31",
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    result_df = spark.read.parquet(f"{tmp_path}/results/daily_limit_breaches.parquet")
    assert_matches_sql(result_df, "daily_limit_breaches", tiny_dir)


def test_list_command_prints_one_line_per_query(capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
