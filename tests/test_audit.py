from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from bankaudit.audit import authentication, limits, queries, rules
from bankaudit.operators.reports import ChecksFailed
from bankaudit.policy import AuditPolicy
from bankaudit.session import settings
from bankaudit.sources.parquet import ParquetTables
from bankaudit.sources.store import BankStore
from tests.support import (
    AS_OF,
    NOON,
    make_bank_tables,
    run_duckdb_query,
    get_final_plan,
    count_records_read,
    row,
    values,
    write_bank,
)


@pytest.fixture(scope="module")
def tables(spark):
    customer_by_account = {10: 1, 11: 1, 20: 2, 30: 3, 40: 4, 50: 5, 60: 6, 90: 99}
    return make_bank_tables(
        spark,
        bank_customer=[row(key) for key in range(1, 7)],
        bank_account=[
            row(account, customer_id=customer)
            for account, customer in customer_by_account.items()
        ],
        device=[
            row(1, status="Trusted"),
            row(2, status="Suspicious"),
            row(3, status="Blocked"),
        ],
        authentication_log=[
            row(1, auth_type="OTP", status="Failed"),
            row(2, auth_type="Biometric"),
            row(3, auth_type="Password"),
        ],
        payment_transaction=[
            # Exactly at the high-value limit and the start of the lookback window; then just over the limit.
            row(
                1,
                account_id=10,
                amount=10_000_000,
                transaction_date=datetime(2024, 1, 30),
                device_id=1,
            ),
            row(2, account_id=11, amount="10000000.01", device_id=2, auth_log_id=3),
            # Exactly at the daily limit; the second payment falls one second before the lookback window.
            row(3, account_id=20, amount=20_000_000, device_id=3),
            row(
                4,
                account_id=20,
                amount=5,
                transaction_date=datetime(2024, 1, 29, 23, 59, 59),
            ),
            # Even a small payment with strong auth exempts the customer from the daily limit.
            row(5, account_id=30, amount=30_000_000),
            row(6, account_id=30, amount=10_000, device_id=1, auth_log_id=1),
            # A future-dated payment referencing a nonexistent device and auth log.
            row(
                7,
                account_id=40,
                amount=25_000_000,
                transaction_date=datetime(2024, 2, 5),
                device_id=99,
                auth_log_id=99,
            ),
            # A failed OTP still counts as strong auth.
            row(8, account_id=50, amount=40_000_000, auth_log_id=1),
            # Strong auth before the lookback window does not exempt the customer.
            row(
                9,
                account_id=60,
                amount=15_000_000,
                transaction_date=datetime(2024, 1, 10),
                device_id=2,
                auth_log_id=2,
            ),
            row(10, account_id=60, amount=21_000_000, auth_log_id=3),
            # An orphaned account: its customer doesn't exist.
            row(11, account_id=90, amount=50_000_000),
        ],
    )


def test_high_value_rule(tables):
    assert values(rules.find_high_value_weak_auth(tables), "transaction_id") == [
        2,
        3,
        5,
        7,
        10,
        11,
    ]


def test_device_rule(tables):
    assert values(rules.find_untrusted_device_payments(tables), "transaction_id") == [
        2,
        3,
        9,
    ]


def test_daily_limit_rule(tables):
    assert values(
        rules.daily_limit_breaches(tables, AS_OF), "customer_id", "total_amount"
    ) == [
        (1, Decimal("20000000.01")),
        (4, 25_000_000),
        (6, 21_000_000),
    ]


def test_findings_raise_only_in_strict_mode(spark, tables):
    assert values(
        rules.audit_risk(spark, tables, AS_OF), "check_order", "status", "details"
    ) == [
        (1, "FAIL", "6 transactions >10M VND without strong auth"),
        (2, "FAIL", "3 transactions from unverified devices"),
        (3, "FAIL", "3 customers with >20M VND/day without strong auth"),
    ]
    with pytest.raises(ChecksFailed, match="Risk audit failed"):
        rules.audit_risk(spark, tables, AS_OF, strict=True)


def test_custom_policy_changes_limits_value_lists_and_messages(spark, tables):
    policy = AuditPolicy(
        22_500_000,
        20_000_000,
        timedelta(days=2),
        ("password",),
        ("BLOCKED",),
        "UNICODE_CI_AI",
    )
    assert values(
        rules.audit_risk(spark, tables, AS_OF, policy), "check_order", "details"
    ) == [
        (1, "4 transactions >22.5M VND without strong auth"),
        (2, "1 transactions from unverified devices"),
        (3, "4 customers with >20M VND/day without strong auth"),
    ]


def test_daily_limit_pushes_date_filter_down_to_store_scan(spark, tables, tmp_path):
    store = BankStore(spark, str(tmp_path))
    store.append(date(2024, 1, 30), tables)
    breaches_df = rules.daily_limit_breaches(store.tables(), AS_OF)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThanOrEqual(payment_date,2024-01-30)" in get_final_plan(
            breaches_df
        )
    assert values(breaches_df, "customer_id") == [1, 4, 6]


def test_replay_reads_only_requested_day_from_store(spark, tmp_path):
    store = BankStore(spark, str(tmp_path / "store"))
    store.append(
        date(2024, 1, 30),
        make_bank_tables(spark, payment_transaction=[row(key) for key in range(1000)]),
    )
    history, stored_tables = limits.BreachHistory(spark, str(tmp_path)), store.tables()
    stored_tables |= {
        name: make_bank_tables(spark, **{name: [row(1)]})[name]
        for name in ("bank_account", "bank_customer")
    }
    assert [
        count_records_read(
            spark, lambda: history.replay(stored_tables, date(2024, 1, day))
        )
        for day in (29, 30)
    ] == [0, 1000]


def test_daily_limit_does_not_reshuffle_totals(spark, spread_out, tiny_dir):
    assert (
        get_final_plan(
            rules.daily_limit_breaches(ParquetTables(spark, tiny_dir), AS_OF)
        ).count("Exchange")
        <= 8
    )


def test_replay_overwrites_only_requested_day_even_with_empty_result(
    spark, tables, tmp_path
):
    history = limits.BreachHistory(spark, str(tmp_path))
    history.backfill(tables)
    backfilled_rows = values(history.read())
    history.replay(make_bank_tables(spark), date(2024, 1, 30))
    assert values(history.read()) == [(4, date(2024, 2, 5), 1, 25_000_000)]
    history.replay(tables, date(2024, 1, 30))
    assert values(history.read()) == backfilled_rows


def test_rolling_window_bounds_are_inclusive(spark):
    times = [
        NOON,
        NOON + timedelta(hours=24),
        NOON + timedelta(hours=48, microseconds=1),
    ]
    payments = [
        row(key, amount=15_000_000, transaction_date=time)
        for key, time in enumerate(times)
    ]
    tables = make_bank_tables(
        spark,
        bank_customer=[row(1)],
        bank_account=[row(1)],
        payment_transaction=payments,
    )
    assert values(limits.find_rolling_breaches(tables)) == [
        (1, 1, times[1], 2, 30_000_000)
    ]


def test_samples_have_exact_size_and_are_deterministic_per_seed(spark, awkward_dir):
    tables = ParquetTables(spark, awkward_dir)
    log_ids_by_day = dict(
        run_duckdb_query(
            awkward_dir,
            "SELECT loaded_at::DATE, list(DISTINCT auth_log_id) FROM authentication_log GROUP BY 1",
        )
    )
    sample = values(authentication.sample_logs(tables, 10, seed=42))

    assert (
        min(map(len, log_ids_by_day.values()))
        < 10
        < max(map(len, log_ids_by_day.values()))
    )
    for day, log_ids in log_ids_by_day.items():
        _, ranks, sampled_ids, batch_sizes = zip(
            *(entry for entry in sample if entry[0] == day)
        )
        assert ranks == tuple(range(1, min(10, len(log_ids)) + 1))
        assert len(set(sampled_ids) & set(log_ids)) == len(sampled_ids)
        assert set(batch_sizes) == {len(log_ids)}

    log_ids = tables["authentication_log"]
    redelivered_tables = {"authentication_log": log_ids.union(log_ids).repartition(7)}
    assert values(authentication.sample_logs(redelivered_tables, 10, seed=42)) == sample
    assert values(authentication.sample_logs(tables, 10, seed=43)) != sample


def test_late_auth_log_clears_finding_and_late_device_opens_one(spark, tmp_path):
    early = datetime(2024, 1, 28, 12)
    late = datetime(2024, 1, 29, 12)
    payment_times = {"transaction_date": early, "loaded_at": early}
    payments = [
        row(7, amount=25_000_000, auth_log_id=1, **payment_times),
        row(8, amount=5, device_id=1, **payment_times),
    ]
    input_dir = write_bank(
        tmp_path / "in",
        bank_customer=[row(1, loaded_at=early)],
        bank_account=[row(1, loaded_at=early)],
        payment_transaction=payments * 2,
        device=[row(1, status="Blocked", loaded_at=late)],
        authentication_log=[row(1)],
    )
    for _ in range(2):
        assert values(
            queries.audit_findings_ledger(
                spark, input_dir, output_dir=str(tmp_path / "out")
            )
        ) == [
            (1, 1, 7, "new", 25_000_000),
            (1, 3, 1, "new", 25_000_005),
            (2, 1, 7, "standing", 25_000_000),
            (2, 2, 8, "new", 5),
            (2, 3, 1, "cleared", None),
            (3, 1, 7, "cleared", None),
            (3, 2, 8, "standing", 5),
        ]
