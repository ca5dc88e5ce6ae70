from datetime import timedelta
from math import ceil, sqrt

import pytest

from bankaudit.operators.reports import run_checks
from bankaudit.plans import daily, intraday, queries
from bankaudit.quality import suites
from bankaudit.quality.quarantine import REASON_COLUMN, separate
from bankaudit.schema import BANK_TABLES
from bankaudit.sources.parquet import ParquetTables
from bankaudit.sources.store import BankStore
from tests.support import (
    AS_OF,
    REFERENCE_SQL,
    make_bank_tables,
    run_duckdb_query,
    row,
    stopping_at,
    values,
    write_bank,
)

VALID_ROWS_BY_TABLE = {
    "bank_customer": [row(1)],
    "bank_account": [row(1)],
    "merchant": [row(1)],
    "payment_transaction": [row(1, amount=25_000_000)],
}


def collect_audit_summary(result):
    return values(
        result.summary().filter("stage = 'audit'"),
        "check_order",
        "status",
        "violations",
    )


def test_audit_findings_do_not_fail_run_and_restart_is_idempotent(spark, tmp_path):
    store_dir = str(tmp_path)
    batch = make_bank_tables(spark, **VALID_ROWS_BY_TABLE)
    for owner, step in (
        (BankStore, "_mark_complete"),
        (daily, "require_quality"),
        (daily, "audit_risk"),
    ):
        with stopping_at(owner, step):
            daily.run_daily(spark, store_dir, AS_OF, batch)
    assert not (tmp_path / "runs").exists()

    result = daily.run_daily(spark, store_dir, AS_OF, batch)

    assert result.succeeded
    assert collect_audit_summary(result) == [
        (1, "FAIL", 1),
        (2, "PASS", 0),
        (3, "FAIL", 1),
    ]
    assert (tmp_path / "runs/2024-01-30.status").read_text() == "SUCCEEDED"
    assert values(BankStore(spark, store_dir).inventory(), "stored_rows") == [
        1,
        1,
        1,
        1,
    ]


def test_failed_check_skips_audit_but_persists_rows_and_report(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(daily, "audit_risk")
    batch = make_bank_tables(
        spark, **VALID_ROWS_BY_TABLE | {"merchant": [row(1, risk_score=101)]}
    )

    strict_config = daily.Inspection(
        suites.quality_checks() + suites.constraint_checks()
    )
    result = daily.run_daily(spark, str(tmp_path), AS_OF, batch, strict_config)

    assert not result.succeeded
    assert collect_audit_summary(result) == [
        (order, "SKIPPED", None) for order in (1, 2, 3)
    ]
    assert (tmp_path / "runs/2024-01-30.status").read_text() == "FAILED"
    assert list(tmp_path.glob("reports/data_quality_report.csv/*.csv"))
    assert values(
        BankStore(spark, str(tmp_path)).tables()["merchant"], "risk_score"
    ) == [101]


def assert_store_holds(spark, store_dir, input_dir):
    stored_tables = BankStore(spark, store_dir).tables()
    source_tables = ParquetTables(spark, input_dir)
    for table in BANK_TABLES:
        assert values(stored_tables[table.name], *table.columns) == values(
            source_tables[table.name]
        )


def test_incremental_run_matches_full_run_with_backfill_and_collation(spark, tmp_path):
    store_dir = str(tmp_path)
    checks = suites.quality_checks("UNICODE_CI_AI")
    incremental_config = daily.Inspection(checks, incremental=True)
    first_batch = make_bank_tables(
        spark,
        **VALID_ROWS_BY_TABLE
        | {"merchant": [], "bank_customer": [row(1, email="É@x")]},
    )
    assert not daily.run_daily(
        spark, store_dir, AS_OF, first_batch, incremental_config
    ).succeeded

    backfill_batch = make_bank_tables(
        spark, merchant=[row(1)], bank_customer=[row(2, email="e@X")]
    )
    result = daily.run_daily(
        spark, store_dir, AS_OF - timedelta(days=1), backfill_batch, incremental_config
    )

    assert values(
        result.summary().filter("status = 'FAIL'"), "column_name", "violations"
    ) == [("email", 1)]
    full_result = daily.run_daily(
        spark, store_dir, AS_OF, backfill_batch, daily.Inspection(checks)
    )
    assert values(result.summary()) == values(full_result.summary())


def test_consecutive_runs_on_growing_extract_store_each_row_once(spark, tmp_path):
    input_dir = write_bank(tmp_path / "in", **VALID_ROWS_BY_TABLE)
    store_dir = str(tmp_path / "store")
    queries.daily_run(
        spark, input_dir, as_of=AS_OF - timedelta(days=1), output_dir=store_dir
    )
    write_bank(
        input_dir,
        payment_transaction=[row(2, loaded_at=AS_OF - timedelta(hours=1))] * 2,
    )
    queries.daily_run(spark, input_dir, as_of=AS_OF, output_dir=store_dir)
    assert_store_holds(spark, store_dir, input_dir)


def test_intraday_batches_with_retry_and_backfill_load_all_input(
    spark, tiny_dir, tmp_path
):
    store_dir = str(tmp_path)
    with stopping_at(intraday, "report_on_store"):
        queries.intraday_batch_runs(spark, tiny_dir, output_dir=store_dir)
    runs_df = queries.intraday_batch_runs(spark, tiny_dir, output_dir=store_dir)

    assert_store_holds(spark, store_dir, tiny_dir)
    appended_by_run = dict(values(runs_df.groupBy("run_number").sum("appended_rows")))
    assert [row_count > 0 for row_count in appended_by_run.values()] == [
        True,
        True,
        True,
        False,
        True,
    ]
    assert sum(appended_by_run.values()) == sum(
        values(runs_df.filter("run_number = 5"), "stored_rows")
    )
    table_summary_sql = f"SELECT table_name, count_if(status = 'FAIL'), sum(violations) FROM ({REFERENCE_SQL['quality_report']})"
    last_run_rows = values(
        runs_df.filter("run_number = 5 AND NOT gate_open"),
        "table_name",
        "failed_checks",
        "violations",
    )
    assert last_run_rows == run_duckdb_query(
        tiny_dir, f"{table_summary_sql} GROUP BY 1 ORDER BY 1"
    )
    assert intraday.run_reports(spark, store_dir).read().count() == 5 * 68


def test_clean_snapshots_pass_both_days_and_append_only_new_ids(spark, tmp_path):
    old_load = {"loaded_at": AS_OF - timedelta(days=9)}
    rows_by_table = {name: [row(1, **old_load)] for name in VALID_ROWS_BY_TABLE} | {
        "payment_transaction": [row(5, **old_load)] + [row(2)] * 2
    }
    input_dir = write_bank(tmp_path / "in", **rows_by_table)
    store_dir = str(tmp_path / "store")
    with stopping_at(BankStore, "_mark_complete"):
        queries.daily_run_accumulating(spark, input_dir, output_dir=store_dir)
    runs_df = queries.daily_run_accumulating(spark, input_dir, output_dir=store_dir)

    assert values(runs_df.groupBy("status").count()) == [(None, 16), ("PASS", 142)]
    assert values(runs_df.groupBy("run_number").sum("new_rows")) == [(1, 4), (2, 1)]
    assert not any(
        BankStore(spark, store_dir)
        .append_missing(AS_OF.date(), ParquetTables(spark, input_dir))
        .values()
    )


def test_generated_data_passes_quality_gate_on_consecutive_days(
    spark, sample_dir, tmp_path
):
    num_batches = ceil(
        run_duckdb_query(sample_dir, "SELECT count(*) FROM bank_customer")[0][0] / 10
    )
    summary_df = queries.daily_run_generated(
        spark, sample_dir, output_dir=str(tmp_path)
    )

    assert values(summary_df.filter("stage = 'quality'"), "status") == ["PASS"] * 68
    violations_by_check = dict(
        values(summary_df.filter("stage = 'audit'"), "check_order", "violations")
    )
    violation_rates = [
        violations_by_check[order] / (50 * num_batches) for order in (1, 2)
    ]
    assert violation_rates == pytest.approx(
        [8 / 15, 1 / 3], abs=0.45 / sqrt(num_batches)
    )

    assert daily.run_on_generated_data(
        spark, str(tmp_path), AS_OF + timedelta(days=1), 2, seed=42
    ).succeeded
    inventory_df = (
        BankStore(spark, str(tmp_path))
        .inventory()
        .filter("table_name = 'bank_customer'")
    )
    assert values(inventory_df, "min_id", "max_id") == [
        (1, 10 * num_batches),
        (10 * num_batches + 1, 10 * num_batches + 20),
    ]


def test_quarantine_cascades_through_required_foreign_keys_and_nulls_optional_ones(
    spark, tmp_path
):
    tables = make_bank_tables(
        spark,
        bank_customer=[
            row(1),
            row(2, email="same", last_name=None),
            row(3, email="same"),
            row(4, cccd_passport="?"),
        ],
        bank_account=[row(1), row(2, customer_id=3)],
        bank_card=[row(1, account_id=2)],
        merchant=[row(1)],
        payment_transaction=[
            row(1, card_id=1),
            row(2, account_id=2, device_id=9),
            row(2, account_id=2, device_id=9),
        ],
    )
    result = separate(spark, tables, str(tmp_path))

    assert values(
        result.quarantined["bank_customer"], "customer_id", REASON_COLUMN
    ) == [
        (2, "Null Check: last_name"),
        (3, "Uniqueness Check: email"),
        (4, "Format Check: cccd_passport"),
    ]
    assert values(result.quarantined["bank_card"], REASON_COLUMN) == [
        "Foreign Key Integrity: account_id"
    ]
    quarantined_df = result.quarantined["payment_transaction"].drop(REASON_COLUMN)
    assert values(quarantined_df) == values(
        tables["payment_transaction"].filter("transaction_id = 2").distinct()
    )
    assert values(result.kept["payment_transaction"], "transaction_id", "card_id") == [
        (1, None)
    ]


def test_dirty_snapshots_are_deduplicated_and_match_full_source_validation(
    spark, tiny_dir
):
    runs_df = queries.daily_run_accumulating(spark, tiny_dir)
    distinct_tables = {
        table.name: ParquetTables(spark, tiny_dir)[table.name].distinct()
        for table in BANK_TABLES
    }
    full_report_df = run_checks(
        spark, distinct_tables, suites.quality_checks("UNICODE_CI_AI")
    )

    appended_counts_df = (
        runs_df.filter("stage = 'load'").groupBy("table_name").sum("new_rows")
    )
    assert dict(values(appended_counts_df)) == {
        name: df.count() for name, df in distinct_tables.items()
    }
    last_report_df = runs_df.filter("run_number = 2 AND stage = 'quality'")
    assert values(last_report_df, "check_order", "violations") == values(
        full_report_df, "check_order", "violations"
    )
    assert (
        values(runs_df.filter("stage = 'audit'"), "status", "violations")
        == [("SKIPPED", None)] * 6
    )
