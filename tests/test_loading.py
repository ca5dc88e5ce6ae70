from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from bankaudit.loading import intake, queries
from bankaudit.loading.auth_links import linked_logs
from bankaudit.loading.devices import DeviceRegistry
from bankaudit.loading.encryption import SENSITIVE_COLUMNS, ColumnCipher
from bankaudit.loading.payments import PaymentLedger
from bankaudit.network.queries import merge_duplicate_customers
from bankaudit.schema import DEVICE, DEVICE_CHANGE, PAYMENT, PAYMENT_INTAKE
from bankaudit.sources.commits import KeyedTable
from bankaudit.sources.parquet import ParquetTables, read_as_stored
from tests.support import (
    NOON,
    make_bank_tables,
    make_table_df,
    row,
    stopping_at,
    values,
    write_bank,
)

# Dummy encryption keys for tests only; these are not real secrets.
KEY = b"0123456789abcdef"
OTHER_KEY = b"fedcba9876543210"


def test_load_messages_reports_first_validation_error_and_is_idempotent(
    spark, tmp_path
):
    messages = [
        row(1, amount="10000000.01"),
        row(2, account_id=None, merchant_id=None),
        row(3, merchant_id=None, amount="1e3"),
        row(4, amount=" 5", transaction_date="soon"),
        row(5, transaction_date="2024-02-30 00:00:00", transaction_type="QR"),
        row(6, transaction_type="pos", status=None),
        row(7, status=None),
    ]
    for _ in range(2):
        result_df = intake.load_messages(
            make_table_df(spark, PAYMENT_INTAKE, messages * 2), str(tmp_path)
        )
    assert values(
        result_df.selectExpr(
            "intake_id", "int(amount)", "transaction_date", "rejected_for", "risk_tag"
        )
    ) == [
        (1, 10_000_000, NOON, None, "High"),
        (2, 1000, NOON, "account_id", None),
        (3, None, NOON, "merchant_id", None),
        (4, None, None, "amount", None),
        (5, 1000, None, "transaction_date", None),
        (6, 1000, NOON, "transaction_type", None),
        (7, 1000, NOON, "status", None),
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert values(
        quarantine_df.filter("intake_id = 4"), "amount", "transaction_date"
    ) == [(" 5", "soon")]


def test_small_payment_risk_tags_are_balanced_and_deterministic(spark, sample_dir):
    first_df, second_df = (
        queries.load_payment_intake(spark, sample_dir) for _ in range(2)
    )
    tags = values(
        first_df.filter("rejected_for IS NULL AND amount <= 10000000"), "risk_tag"
    )
    assert set(tags) == {"Low", "Medium"}
    assert tags.count("Low") / len(tags) == pytest.approx(0.5, abs=0.05)
    assert values(first_df) == values(second_df)


def test_rejected_hourly_batch_commits_no_rows(spark, tmp_path):
    messages = [
        row(1),
        row(2, status="Lost"),
        row(3, received_at=NOON + timedelta(hours=1)),
    ]
    result_df = intake.load_valid_hourly_batches(
        make_table_df(spark, PAYMENT_INTAKE, messages), str(tmp_path)
    )
    assert values(result_df, "error_message") == [
        None,
        "Invalid payment_transaction.status: Lost. Must be one of ['Completed', 'Pending', 'Declined']",
    ]
    assert values(spark.read.parquet(f"{tmp_path}/committed"), "intake_id") == [3]


def test_payment_merge_recovers_from_failure_and_ignores_duplicate_and_stale_messages(
    spark, tmp_path
):
    ledger = PaymentLedger(spark, str(tmp_path))
    initial_df = make_table_df(
        spark, PAYMENT, [row(1), row(2, risk_tag="Medium"), row(3)]
    )
    ledger.start_from(initial_df)
    messages = [
        row(10, amount="20000000"),
        row(11, amount="bad"),
        row(12, transaction_id=2),
        row(13, transaction_id=4),
    ]
    with stopping_at(KeyedTable, "upsert"):
        ledger.merge(make_table_df(spark, PAYMENT_INTAKE, messages))
    assert values(ledger.payments()) == values(initial_df)

    ledger.start_from(initial_df)
    merged_df = ledger.merge(make_table_df(spark, PAYMENT_INTAKE, messages))
    assert values(merged_df, "transaction_id", "outcome") == [
        (1, "updated"),
        (2, "unchanged"),
        (3, "unchanged"),
        (4, "inserted"),
    ]
    assert values(ledger.payments(), "transaction_id", "risk_tag")[:2] == [
        (1, "High"),
        (2, "Medium"),
    ]

    rows_after_merge = values(ledger.payments())
    merged_df = ledger.merge(
        make_table_df(
            spark,
            PAYMENT_INTAKE,
            [*messages, row(9, amount="1"), row(8, transaction_id=2, amount="1")],
        )
    )
    assert set(values(merged_df, "outcome")) == {"unchanged"}
    assert values(ledger.payments()) == rows_after_merge
    assert values(spark.read.parquet(f"{tmp_path}/quarantine"), "intake_id") == [11]


def test_stale_changes_do_not_overwrite_updates_or_restore_deleted_devices(
    spark, tmp_path
):
    registry = DeviceRegistry(spark, str(tmp_path))
    registry.start_from(make_table_df(spark, DEVICE, [row(1), row(2), row(3), row(4)]))
    first_batch = [
        row(5, device_id=1, status="Blocked"),
        row(6, device_id=2, is_delete=True),
        row(7, device_id=3, is_delete=True),
    ]
    second_batch = [
        row(4, device_id=1, status="Suspicious"),
        row(8, device_id=2, changed_at=datetime(2024, 1, 1)),
        row(9, device_id=3, status="Back"),
    ]
    for changes in (first_batch, second_batch, first_batch):
        registry.merge(make_table_df(spark, DEVICE_CHANGE, changes))
    assert values(registry.devices(), "device_id", "status", "change_id") == [
        (1, "Blocked", 5),
        (3, "Back", 9),
        (4, "Trusted", None),
    ]


def test_linking_logs_changes_only_transaction_id_and_is_idempotent(spark, awkward_dir):
    tables = dict(ParquetTables(spark, awkward_dir))
    logs_df = tables["authentication_log"]
    linked_df = linked_logs(tables).select(*logs_df.columns)
    assert values(linked_df.drop("transaction_id")) == values(
        logs_df.drop("transaction_id").distinct()
    )
    assert values(
        linked_logs(tables | {"authentication_log": linked_df}), *logs_df.columns
    ) == values(linked_df)


def test_encryption_round_trips_only_with_correct_key(spark, awkward_dir, tmp_path):
    tables = ParquetTables(spark, awkward_dir)
    cells = queries.encrypt_sensitive_columns(
        spark, awkward_dir, key=KEY, output_dir=str(tmp_path)
    ).collect()
    encrypted_tables = {
        table.name: read_as_stored(spark, str(tmp_path), table.name)
        for table in SENSITIVE_COLUMNS
    }

    expected = {
        (table.name, column, record[table.key], record[column])
        for table, columns in SENSITIVE_COLUMNS.items()
        for record in tables[table.name].collect()
        for column in columns
        if record[column] is not None
    }
    actual = [
        (cell.table_name, cell.column_name, cell.row_id, cell.recovered)
        for cell in cells
    ]
    assert sorted(actual) == sorted(expected)
    assert len(
        {bytes(cell.cipher) for cell in cells}
        - {cell.recovered.encode() for cell in cells}
    ) == len(cells)
    for table_name, decrypted_df in (
        ColumnCipher(spark, KEY).decrypt(encrypted_tables).items()
    ):
        assert values(decrypted_df) == values(tables[table_name].distinct())
    assert set(
        values(ColumnCipher(spark, OTHER_KEY).recover(encrypted_tables), "recovered")
    ) == {None}
    assert not any(
        KEY in path.read_bytes() for path in Path(tmp_path).rglob("*") if path.is_file()
    )


def test_ciphertext_is_bound_to_row_id_and_key_is_absent_from_query_plans(
    spark, awkward_dir
):
    cipher = ColumnCipher(spark, KEY)
    encrypted = cipher.encrypt(ParquetTables(spark, awkward_dir))
    tampered = encrypted | {
        "bank_card": encrypted["bank_card"].withColumn("card_id", F.col("card_id") + 1)
    }
    cards_df = cipher.decrypt(tampered)["bank_card"]
    assert set(values(cards_df, "cvv")) == {None}
    plans = cards_df._jdf.queryExecution().toString().lower()
    assert KEY.hex() not in plans and KEY.decode() not in plans


def test_writing_encrypted_tables_requires_explicit_key(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="caller's key"):
        queries.encrypt_sensitive_columns(spark, awkward_dir, output_dir=str(tmp_path))


def test_customer_deduplication_preserves_history_and_is_idempotent(spark, tmp_path):
    customers = [
        row(1, email="a@x"),
        row(2, email=" A@x", phone="09"),
        row(3, phone="0-9"),
        row(4),
    ]
    logs = [
        row(log_id, customer_id=customer_id)
        for log_id, customer_id in enumerate([3, 4, 99, None])
    ]
    input_dir = write_bank(
        tmp_path / "in", bank_customer=customers, authentication_log=logs * 2
    )
    merge_duplicate_customers(spark, input_dir, output_dir=str(tmp_path / "out"))

    merged = ParquetTables(spark, str(tmp_path / "out"))
    assert values(merged["bank_customer"]) == values(
        make_bank_tables(spark, bank_customer=customers[::3])["bank_customer"]
    )
    assert values(merged["authentication_log"], "auth_log_id", "customer_id") == [
        (0, 1),
        (1, 4),
        (2, 99),
        (3, None),
    ]
    removed_df = spark.read.parquet(f"{tmp_path}/out/removed_customer.parquet")
    assert values(removed_df, "customer_id", "survivor_id") == [(2, 1), (3, 1)]
    assert merge_duplicate_customers(spark, str(tmp_path / "out")).isEmpty()
