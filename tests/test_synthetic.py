import pytest
from pyspark.sql import functions as F

from bankaudit.operators.tallies import count_violations
from bankaudit.quality import suites
from bankaudit.schema import BANK_TABLES
from bankaudit.sources.parquet import save_tables
from bankaudit.synthetic import queries
from bankaudit.synthetic.census import bad_rows
from bankaudit.synthetic.generator import generate
from tests.support import AS_OF, run_duckdb_query, get_final_plan, values

NUM_BATCHES = 400


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("generated"))


@pytest.fixture(scope="module", autouse=True)
def tables(spark, folder):
    return save_tables(spark, generate(spark, range(NUM_BATCHES), 42, AS_OF), folder)


def test_generated_rows_satisfy_all_declared_rules(spark, tables):
    checks = (
        suites.quality_checks(citizen_id=suites.STRICT_CITIZEN_ID_PATTERN)
        + suites.constraint_checks()
    )
    assert not any(
        count_violations(spark, tables, checks + suites.date_checks(AS_OF.date())[:2])
    )


@pytest.mark.parametrize(
    ("table", "expression", "outcomes"),
    [
        ("bank_customer", "status", 3),
        ("bank_customer", "cccd_passport[1]", 10),
        ("bank_account", "status", 2),
        ("merchant", "category", 4),
        ("device", "(status, risk_tag)", 9),
        (
            "authentication_log",
            "(otp_code IS NULL, biometric_data IS NULL, device_id IS NULL, transaction_id IS NULL)",
            16,
        ),
        (
            "payment_transaction",
            "(card_id IS NULL, device_id IS NULL, auth_log_id IS NULL)",
            8,
        ),
        ("payment_transaction", "(transaction_type, floor(amount / 10000000))", 25),
        ("(FROM payment_transaction WHERE amount <= 10000000)", "risk_tag", 2),
        ("fraud_alert", "(alert_type, transaction_id IS NULL)", 8),
        ("(SELECT count(*) AS n FROM bank_account GROUP BY customer_id)", "n", 3),
        ("(SELECT count(*) AS n FROM device GROUP BY customer_id)", "n", 3),
        (
            "(SELECT count(card_id) AS n FROM bank_account LEFT JOIN bank_card USING (account_id) GROUP BY account_id)",
            "n",
            3,
        ),
    ],
)
def test_random_choices_are_uniform_and_independent(
    folder, table, expression, outcomes
):
    counts = [
        count
        for (count,) in run_duckdb_query(
            folder, f"SELECT count(*) FROM {table} GROUP BY [{expression}]"
        )
    ]
    expected = sum(counts) / outcomes
    assert len(counts) == outcomes
    assert all(abs(count - expected) < 4 * expected**0.5 for count in counts)


@pytest.mark.parametrize(
    ("table", "condition"),
    [
        (
            "bank_account",
            r"account_number ~ '\d{16}' AND balance BETWEEN 100000 AND 50000000",
        ),
        ("bank_account", "open_date BETWEEN '2022-01-31' AND '2024-01-31'"),
        (
            "bank_card",
            r"card_number ~ '\d{16}' AND cvv ~ '\d{3}' AND expiry_date BETWEEN '2024-01-31' AND '2027-01-31'",
        ),
        (
            "device",
            r"uuid_extract_version(device_fingerprint::UUID) = 4 AND ip_address ~ '(\d{1,3}\.){3}\d{1,3}'",
        ),
        (
            "authentication_log",
            r"coalesce(otp_code ~ '\d{6}', true) AND coalesce(length(biometric_data) = 36, true)",
        ),
        ("bank_customer", "phone IS NOT NULL AND NOT contains(address, chr(10))"),
    ],
)
def test_generated_values_match_expected_formats_and_ranges(folder, table, condition):
    assert run_duckdb_query(
        folder, f"SELECT count(*) FROM {table} WHERE ({condition}) IS NOT TRUE"
    ) == [(0,)]


def test_batch_is_reproducible_in_isolation_and_varies_by_seed(spark, tables):
    single_batch = generate(spark, range(7, 8), 42, AS_OF)
    for table in BANK_TABLES:
        rows = values(single_batch[table.name])
        assert rows == values(
            tables[table.name].filter(F.col(table.key).between(rows[0][0], rows[-1][0]))
        )
    assert values(generate(spark, range(7, 8), 43, AS_OF)["merchant"]) != values(
        single_batch["merchant"]
    )
    assert "Exchange" not in get_final_plan(single_batch["payment_transaction"])


def test_bad_rows_detects_each_type_of_corruption(tables):
    def corrupt_table(table_name, **changes):
        key_column = tables[table_name].columns[0]
        return tables[table_name].withColumns(
            {
                column: F.expr(f"if({key_column} = {row_id}, {value}, {column})")
                for column, (row_id, value) in changes.items()
            }
        )

    corrupted_tables = tables | {
        "payment_transaction": corrupt_table(
            "payment_transaction",
            merchant_id=(1, 11),
            risk_tag=(2, "NULL"),
            amount=(3, 5),
        ),
        "bank_customer": corrupt_table(
            "bank_customer", email=("5 OR customer_id = 6", "'same'")
        ),
        "fraud_alert": tables["fraud_alert"].union(
            tables["fraud_alert"].filter("alert_id = 9")
        ),
        "merchant": corrupt_table("merchant", risk_score=(4, 101)),
    }
    assert values(bad_rows(corrupted_tables, AS_OF)) == [
        ("bank_customer", 5),
        ("bank_customer", 6),
        ("fraud_alert", 9),
        ("merchant", 4),
        *(("payment_transaction", key) for key in (1, 2, 3)),
    ]


def test_generate_batches_produces_expected_row_counts_and_is_idempotent(
    spark, tiny_dir, tmp_path
):
    queries.generate_batches(spark, tiny_dir, output_dir=str(tmp_path))
    batches = sorted(
        queries.generate_batches(spark, tiny_dir, output_dir=str(tmp_path)).collect()
    )
    [(expected_batch_count,)] = run_duckdb_query(
        tiny_dir, "SELECT ceil(count(*) / 10)::INTEGER FROM bank_customer"
    )
    assert [batch.batch_id for batch in batches] == list(range(expected_batch_count))
    for batch in batches:
        fixed_counts = (
            batch.customers,
            batch.merchants,
            batch.auth_logs,
            batch.linked_logs,
            batch.payments,
            batch.alerts,
        )
        assert (*fixed_counts, batch.bad_rows) == (10, 10, 20, 10, 50, 10, 0)
        assert (
            10 <= batch.accounts <= 30
            and 10 <= batch.devices <= 30
            and batch.cards <= 2 * batch.accounts
        )
        assert 10_000 <= batch.min_amount < batch.max_amount <= 50_000_000
