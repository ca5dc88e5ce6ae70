"""Test that streaming matches batch results regardless of row order, micro-batch boundaries or restarts."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from bankaudit.schema import PAYMENT
from bankaudit.sources.commits import AppendTable
from bankaudit.streaming import queries
from bankaudit.streaming.audits import HighValueMonitor
from bankaudit.streaming.base import read_stream
from bankaudit.streaming.loads import PaymentLoad
from tests.awkward import generate_edge_case_rows
from tests.support import (
    NOON,
    assert_matches_sql,
    count_records_read,
    row,
    stopping_at,
    values,
    write_bank,
)

# The table that each job writes last in a micro-batch.
LAST_TABLE_WRITTEN_BY_QUERY = {
    "stream_payment_load": "payment_transaction",
    "stream_intake_upsert": "quarantine",
    "stream_quality_counts": "verdicts/changes",
    "stream_delivery_delays": "hours/changes",
    "stream_duplicate_values": "findings/changes",
    "stream_high_value_auth": "findings",
    "stream_untrusted_devices": "totals/changes",
    "stream_daily_limit": "findings/changes",
    "stream_failed_auth_streaks": "findings/changes",
    "stream_auth_sessions": "sessions/changes",
}


def minutes_after_noon(minutes):
    return NOON + timedelta(minutes=minutes)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds files to the source directory, resumes a query and returns its result."""

    def write_and_run(query, **rows_by_table):
        return query(
            spark,
            write_bank(tmp_path / "in", **rows_by_table),
            output_dir=str(tmp_path / "out"),
        )

    return write_and_run


@pytest.mark.parametrize("name", LAST_TABLE_WRITTEN_BY_QUERY)
def test_stream_matches_batch_result_after_failure_and_replay(deliver, tmp_path, name):
    query = getattr(queries, name)
    rows = generate_edge_case_rows(seed=2)
    streamed_tables = {
        "stream_duplicate_values": ["bank_customer"],
        "stream_daily_limit": ["payment_transaction"],
    }.get(name, ["payment_transaction", "authentication_log", "payment_intake"])
    if name == "stream_high_value_auth":
        for table in streamed_tables[:2]:
            rows[table].sort(key=lambda entry: entry[1]["loaded_at"])
    first_batch, second_batch, third_batch = (
        {
            table: rows[table][
                index * len(rows[table]) // 3 : (index + 1) * len(rows[table]) // 3
            ]
            for table in streamed_tables
        }
        for index in range(3)
    )

    assert_matches_sql(deliver(query, **rows | first_batch), name, tmp_path / "in")
    with stopping_at(
        AppendTable,
        "append",
        lambda table, *_: table.path.endswith(LAST_TABLE_WRITTEN_BY_QUERY[name]),
    ):
        deliver(query, **second_batch)
    assert_matches_sql(deliver(query, **third_batch), name, tmp_path / "in")


def test_payment_load_preserves_rows_partitions_by_date_and_ignores_replay(
    spark, tmp_path
):
    for payments in (
        [row(1), row(2, transaction_date=None)],
        [row(2, transaction_date=None), row(3)],
    ):
        input_dir = write_bank(tmp_path / "in", payment_transaction=payments)
    source_df = spark.read.parquet(f"{input_dir}/{PAYMENT.name}.parquet")
    job = PaymentLoad(spark, str(tmp_path / "out"))

    job.catch_up(read_stream(spark, input_dir, PAYMENT, maxFilesPerTrigger=1))
    job.process(source_df, 1)

    assert job.payments.commits() == [0, 1]
    assert values(job.payments.read(), *PAYMENT.columns) == values(source_df.distinct())
    assert list(tmp_path.glob(f"out/{PAYMENT.name}/*/payment_date=2024-01-30"))


def test_late_strongly_authenticated_payment_retracts_finding(deliver):
    static_rows = {
        "bank_customer": [row(1)],
        "bank_account": [row(1)],
        "authentication_log": [row(1, auth_type="OTP")],
    }
    assert (
        deliver(
            queries.stream_daily_limit,
            **static_rows,
            payment_transaction=[row(1, amount=25_000_000)],
        ).count()
        == 4
    )
    findings_df = deliver(
        queries.stream_daily_limit,
        payment_transaction=[
            row(2, auth_log_id=1, transaction_date=minutes_after_noon(-1))
        ],
    )
    assert values(findings_df, "window_start") == [NOON]


def test_late_auth_attempt_merges_two_sessions(deliver):
    assert (
        deliver(
            queries.stream_auth_sessions,
            authentication_log=[row(1), row(2, auth_date=minutes_after_noon(30))],
        ).count()
        == 2
    )
    sessions_df = deliver(
        queries.stream_auth_sessions,
        authentication_log=[row(3, auth_date=minutes_after_noon(15), status="Failed")],
    )
    assert values(sessions_df) == [(1, NOON, minutes_after_noon(30), 3, 1, True)]


def test_late_success_splits_failure_streak_and_preserves_closed_streaks(deliver):
    statuses = ["Failed"] * 3 + ["Success"] + ["Failed"] * 5
    attempts = [
        row(key, auth_date=minutes_after_noon(key), status=status)
        for key, status in enumerate(statuses)
    ]
    columns = ("first_auth_log_id", "failures", "success_auth_log_id")
    before_df = deliver(queries.stream_failed_auth_streaks, authentication_log=attempts)
    assert values(before_df, *columns) == [(0, 3, 3), (4, 5, None)]
    after_df = deliver(
        queries.stream_failed_auth_streaks,
        authentication_log=[row(20, auth_date=minutes_after_noon(5))],
    )
    assert values(after_df, *columns) == [(0, 3, 3), (6, 3, None)]


def test_payment_stays_pending_until_auth_log_watermark_passes_deadline(
    spark, deliver, tmp_path
):
    minutes_per_day = 24 * 60
    job = HighValueMonitor(spark, str(tmp_path / "out"))
    payments = [
        row(key, amount=15_000_000, auth_log_id=log_id)
        for key, log_id in ((1, 1), (2, 2), (3, None))
    ]

    deliver(
        queries.stream_high_value_auth,
        payment_transaction=payments,
        authentication_log=[row(9, loaded_at=minutes_after_noon(minutes_per_day))],
    )
    assert (
        values(job.waiting(), "transaction_id"),
        values(job.findings.read(), "transaction_id"),
    ) == ([1, 2], [3])

    logs = [
        row(1, loaded_at=minutes_after_noon(minutes_per_day)),
        row(2, loaded_at=minutes_after_noon(minutes_per_day + 1)),
    ]
    deliver(
        queries.stream_high_value_auth,
        payment_transaction=payments,
        authentication_log=logs,
    )
    assert (
        values(job.waiting(), "transaction_id"),
        values(job.findings.read(), "transaction_id"),
    ) == ([], [2, 3])


def test_payment_is_flagged_immediately_if_auth_log_watermark_is_past_deadline(
    spark, deliver, tmp_path
):
    deliver(
        queries.stream_high_value_auth,
        authentication_log=[row(9, loaded_at=NOON + timedelta(days=5))],
    )
    deliver(
        queries.stream_high_value_auth,
        payment_transaction=[row(1, amount=15_000_000, auth_log_id=1)],
    )
    assert values(
        HighValueMonitor(spark, str(tmp_path / "out")).findings.read(), "transaction_id"
    ) == [1]


def test_multi_day_failure_streak_is_extended_split_and_closed(deliver, tmp_path):
    batches = [
        {1: "Failed", 5: "Failed", 9: "Failed"},
        {40: "Failed", 41: "Failed"},
        {7: "Success"},
    ]
    for attempts in [*batches, {3: "Failed", 90: "Success"}]:
        logs = [
            row(day, auth_date=NOON + timedelta(days=day), status=status)
            for day, status in attempts.items()
        ]
        streaks_df = deliver(
            queries.stream_failed_auth_streaks, authentication_log=logs
        )
        assert_matches_sql(streaks_df, "stream_failed_auth_streaks", tmp_path / "in")


def generate_activity(table, keys):
    """Generate 2,000 rows per day for 500 customers, each with one account and one device."""
    rows = []
    for key in keys:
        event_time = minutes_after_noon(key * 24 * 60 // 2000)
        customer_id = key % 500
        status = "Failed" if key % 7 == 0 else "Success"
        fields_by_table = {
            "authentication_log": {
                "customer_id": customer_id,
                "auth_date": event_time,
                "loaded_at": event_time,
                "status": status,
            },
            "payment_transaction": {
                "account_id": customer_id,
                "device_id": customer_id,
                "transaction_date": event_time,
                "loaded_at": event_time,
            },
            "payment_intake": {"transaction_id": key, "received_at": event_time},
            "bank_customer": {"loaded_at": event_time},
        }
        rows.append(row(key, **fields_by_table[table]))
    return {table: rows}


@pytest.mark.parametrize(
    "name, table",
    [
        ("stream_failed_auth_streaks", "authentication_log"),
        ("stream_auth_sessions", "authentication_log"),
        ("stream_daily_limit", "payment_transaction"),
        ("stream_untrusted_devices", "payment_transaction"),
        ("stream_intake_upsert", "payment_intake"),
        ("stream_duplicate_values", "bank_customer"),
    ],
)
def test_records_read_per_new_row_stay_bounded_as_history_grows(
    spark, tmp_path, name, table
):
    static_rows = {
        "bank_customer": [row(key) for key in range(500)],
        "bank_account": [row(key, customer_id=key) for key in range(500)],
        "device": [row(key, status="Blocked") for key in range(500)],
    }

    def count_incremental_reads(history_days):
        def write_and_run(rows_by_table):
            getattr(queries, name)(
                spark,
                write_bank(tmp_path / f"in{history_days}", **rows_by_table),
                output_dir=f"{tmp_path}/{history_days}",
            )

        write_and_run(
            static_rows | generate_activity(table, range(2000 * history_days))
        )
        return count_records_read(
            spark,
            lambda: write_and_run(generate_activity(table, [2000 * history_days])),
        )

    assert count_incremental_reads(30) < 1.5 * count_incremental_reads(3)


def test_sliding_windows_are_distributed_across_tasks_despite_small_input_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "bankaudit.operators.frames.ENTRIES_PER_TASK", 20, raising=False
    )
    keys = range(1, 101)
    input_dir = write_bank(
        tmp_path / "in",
        bank_customer=[row(key) for key in keys],
        bank_account=[row(key, customer_id=key) for key in keys],
        payment_transaction=[
            row(key, account_id=key, amount=30_000_000) for key in keys
        ],
    )
    findings_df = queries.stream_daily_limit(
        spark, input_dir, output_dir=str(tmp_path / "out")
    )

    assert_matches_sql(findings_df, "stream_daily_limit", input_dir)
    rows_per_task = values(findings_df.groupBy(F.input_file_name()).count(), "count")
    assert sum(rows_per_task) == 400 and max(rows_per_task) <= 60
