"""Compare sketch estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta

import pytest

from bankaudit.schema import PAYMENT
from bankaudit.sketches import distinct, merging, payments, queries
from bankaudit.sources.parquet import read_as_stored
from tests.support import make_bank_tables, run_duckdb_query, row, values


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(autouse=True)
def merge_in_small_groups(monkeypatch):
    monkeypatch.setattr(merging, "TASKS_PER_MERGE", 2)


def approx_count(exact_count):
    return pytest.approx(exact_count, rel=0.05, abs=2 if exact_count else 0)


def test_distinct_count_estimates_are_within_tolerance(spark, folder):
    estimates = values(queries.approx_distinct_values(spark, folder))
    assert len(estimates) == 20
    for table, column, non_null_count, estimate in estimates:
        [(exact_non_null, exact_distinct)] = run_duckdb_query(
            folder, f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        )
        assert (non_null_count, estimate) == (
            exact_non_null,
            approx_count(exact_distinct),
        )


def test_quantile_rank_error_is_within_tolerance(spark, folder):
    distinct_payments_sql = (
        "(SELECT DISTINCT * FROM payment_transaction WHERE amount IS NOT NULL)"
    )
    amounts_by_type = dict(
        run_duckdb_query(
            folder,
            f"SELECT transaction_type, list(amount ORDER BY amount) FROM {distinct_payments_sql} GROUP BY 1",
        )
    )
    estimates = values(queries.approx_amount_quantiles(spark, folder))
    assert len(estimates) == 5 * len(amounts_by_type)
    for transaction_type, per_mille, count, estimate in estimates:
        ranks = range(
            bisect_left(amounts_by_type[transaction_type], estimate) + 1,
            bisect_right(amounts_by_type[transaction_type], estimate) + 1,
        )
        assert count == len(amounts_by_type[transaction_type])
        assert (
            min(abs(rank - count * per_mille / 1000) for rank in ranks)
            <= 0.0005 * count + 1
        )


def test_hot_keys_include_all_frequent_keys_and_exclude_rare_keys(spark, folder):
    columns = ["account_id", "card_id", "merchant_id", "device_id", "auth_log_id"]
    rows = run_duckdb_query(
        folder, f"SELECT {', '.join(columns)} FROM payment_transaction"
    )
    exact_counts = Counter(
        (column, key)
        for keys in rows
        for column, key in zip(columns, keys)
        if key is not None
    )
    hot_keys = values(queries.approx_hot_keys(spark, folder))
    assert {entry[:2] for entry in hot_keys} >= {
        key for key, count in exact_counts.items() if count >= 0.01 * len(rows)
    }
    for column, key, estimate, total in hot_keys:
        assert total == len(rows)
        assert (
            exact_counts[column, key]
            >= 0.005 * total
            >= abs(estimate - exact_counts[column, key])
        )


def test_merged_sketches_keep_error_bounds_beyond_capacity(spark, spread_out):
    payments_df = spark.range(0, 300_000, numPartitions=8).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS account_id",
        *(
            f"id div 3 AS {column}"
            for column in ("card_id", "merchant_id", "device_id", "auth_log_id")
        ),
    )
    tables = {PAYMENT.name: payments_df}
    assert values(payments.find_hot_keys(tables)) == [
        ("account_id", -1, pytest.approx(3000, abs=1500), 300_000)
    ]
    estimates_df = distinct.estimate_column_stats(tables, {PAYMENT: ["card_id"]})
    assert values(estimates_df, "filled_rows", "distinct_estimate") == [
        (300_000, approx_count(100_000))
    ]


def test_stored_daily_sketches_roll_up_to_weekly_and_custom_date_ranges(
    spark, folder, tmp_path
):
    payment_rows = run_duckdb_query(
        folder,
        """SELECT transaction_date::DATE, account_id, device.status IN ('Suspicious', 'Blocked')
        FROM payment_transaction LEFT JOIN device USING (device_id)
        WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL""",
    )

    def get_expected_counts(start_date, end_date):
        in_range = [
            (account, is_untrusted)
            for day, account, is_untrusted in payment_rows
            if start_date <= day <= end_date
        ]
        return approx_count(len(dict(in_range))), approx_count(
            len({account for account, is_untrusted in in_range if is_untrusted})
        )

    weekly_estimates = values(
        queries.approx_weekly_accounts(spark, folder, output_dir=str(tmp_path))
    )
    assert weekly_estimates == [
        (day, *get_expected_counts(day - timedelta(days=6), day))
        for day in sorted({entry[0] for entry in payment_rows})
    ]
    date_range = date(2024, 1, 3), date(2024, 1, 28)
    daily_sketches_df = read_as_stored(spark, str(tmp_path), "daily_account_sketches")
    assert values(
        distinct.estimate_accounts_between(daily_sketches_df, *date_range)
    ) == [get_expected_counts(*date_range)]


def test_bitmaps_support_full_64_bit_id_range(spark):
    missing_ids = [-(2**63), -65, -1, 0, 63, 64, 2**63 - 1]
    payment_rows = [
        row(key, card_id=card_id) for key, card_id in enumerate([*missing_ids, 62, -2])
    ]
    missing_parents_df = payments.missing_parents(
        make_bank_tables(
            spark, payment_transaction=payment_rows, bank_card=[row(62), row(-2)]
        )
    )
    assert (
        values(missing_parents_df.filter("column_name = 'card_id'"), "missing_id")
        == missing_ids
    )
