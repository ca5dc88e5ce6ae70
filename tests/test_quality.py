"""Emails and citizen IDs in this file are made up for the tests."""

import csv
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bankaudit.operators.checks import (
    ForeignKeyCheck,
    QueryCheck,
    RowCheck,
    UniqueCheck,
)
from bankaudit.operators.frames import create_local_df
from bankaudit.operators.reports import ChecksFailed, failed_checks, run_checks
from bankaudit.operators.tallies import count_violations
from bankaudit.policy import CASE_AND_ACCENT_INSENSITIVE
from bankaudit.quality import incremental, jobs, queries, repair, suites, violations
from bankaudit.quality.catalog import build_schema_catalog
from bankaudit.quality.incremental import IncrementalQualityChecker
from bankaudit.schema import BANK_TABLES, ID, TEXT, build_struct_type
from bankaudit.session import settings
from bankaudit.sources.commits import AppendTable
from bankaudit.sources.parquet import ParquetTables
from tests.support import (
    make_bank_tables,
    get_final_plan,
    count_records_read,
    row,
    stopping_at,
    values,
    write_bank,
)

EMAILS = [
    "a@x",
    "a@x",
    "a@x",
    "B@x",
    "b@x",
    "e@x",
    "é@x",
    "e\u0301@x",
    "c@x",
    "c@x ",
    "d.@x",
    "d@x",
    None,
    None,
]


def failures(spark, tables, checks):
    return values(
        failed_checks(run_checks(spark, tables, checks)),
        "column_name",
        "check_name",
        "details",
    )


def read_published_csv(output_dir, name):
    (part_file,) = (output_dir / name).glob("*.csv")
    return list(csv.reader(part_file.read_text().splitlines()))


def test_empty_string_is_not_null(spark):
    customers = [
        row(key, first_name=name) for key, name in enumerate(["a", "", None, None])
    ]
    assert failures(
        spark, make_bank_tables(spark, bank_customer=customers), suites.quality_checks()
    ) == [("first_name", "Null Check", "2 null values found")]


@pytest.mark.parametrize(
    ("collation", "duplicated"), [(None, 2), (CASE_AND_ACCENT_INSENSITIVE, 4)]
)
def test_uniqueness_check_counts_duplicate_values_and_treats_nulls_as_equal(
    spark, collation, duplicated
):
    tables = make_bank_tables(
        spark, bank_customer=[row(key, email=email) for key, email in enumerate(EMAILS)]
    )
    assert failures(spark, tables, suites.uniqueness_checks(collation)) == [
        ("email", "Uniqueness Check", f"{duplicated} duplicate values found")
    ]


def test_collated_duplicates_ignore_case_accents_and_width_but_not_whitespace(
    spark, spread_out
):
    customers = [row(key, email=email) for key, email in enumerate(EMAILS)]
    accounts = [
        row(1, account_number="12"),
        row(2, account_number="１２"),
        row(3, account_number="12\n"),
    ]
    duplicates_df = violations.find_duplicate_values_collated(
        make_bank_tables(spark, bank_customer=customers, bank_account=accounts)
    )
    assert values(duplicates_df.drop("table_name")) == [
        ("account_number", 1, 2, 2),
        ("email", 0, 3, 1),
        ("email", 3, 2, 2),
        ("email", 5, 3, 3),
        ("email", 12, 2, 0),
    ]


def test_validates_citizen_ids_with_default_and_strict_patterns(spark):
    valid_id = "012345678901"
    default_only_ids = [valid_id + "\n", "１" * 12, "𝟙" * 12]
    invalid_ids = [
        None,
        "",
        valid_id[1:],
        valid_id + "2",
        "B1234567",
        " " + valid_id,
        valid_id + "\r\n",
        valid_id + "\n\n",
    ]
    tables = make_bank_tables(
        spark,
        bank_customer=[
            row(key, cccd_passport=citizen_id)
            for key, citizen_id in enumerate(
                [valid_id, *default_only_ids, *invalid_ids]
            )
        ],
    )
    assert set(
        values(violations.find_invalid_citizen_ids(tables), "cccd_passport")
    ) == set(invalid_ids)
    strict_violations_df = violations.find_invalid_citizen_ids(
        tables, suites.STRICT_CITIZEN_ID_PATTERN
    )
    assert set(values(strict_violations_df, "cccd_passport")) == {
        *invalid_ids,
        *default_only_ids,
    }


@pytest.mark.parametrize("child_type", ["long", "int"])
@pytest.mark.parametrize(("parents", "orphans"), [([1, 1, None], 2), ([], 3)])
def test_foreign_key_check_counts_orphan_rows_and_ignores_null_keys(
    spark, child_type, parents, orphans
):
    tables = {
        "child": create_local_df(spark, zip([1, 9, 9, None]), f"owner {child_type}"),
        "parent": create_local_df(spark, zip(parents), "id long"),
    }
    check = ForeignKeyCheck(
        name="Owner", table="child", column="owner", parent="parent", parent_key="id"
    )
    assert (
        count_violations(spark, tables, [check])
        == [orphans]
        == [check.offenders(tables).count()]
    )


def test_constraint_checks_at_boundary_values(spark):
    customers = [
        row(key, status=status)
        for key, status in enumerate(["Active", "active", "Gone", None])
    ]
    merchants = [
        row(1, risk_score=-1, merchant_name="é" * 255),
        row(2, risk_score=0, merchant_name="x" * 256),
        row(2, risk_score=100, location="x" * 999),
        row(None, risk_score=101),
        row(3, risk_score=None),
    ]
    tables = make_bank_tables(spark, bank_customer=customers, merchant=merchants)
    assert failures(spark, tables, suites.constraint_checks()) == [
        ("merchant_id", "Primary Key", "2 repeated or null keys found"),
        ("merchant_name", "Width", "1 overlong values found"),
        ("risk_score", "Range", "2 values out of range found"),
        ("status", "Allowed Values", "2 disallowed values found"),
    ]
    assert (
        sum(
            count_violations(
                spark, tables, suites.allowed_value_checks(CASE_AND_ACCENT_INSENSITIVE)
            )
        )
        == 1
    )


def test_violation_count_matches_violating_rows_for_each_check_type(spark, awkward_dir):
    tables = ParquetTables(spark, awkward_dir)
    checks = list(
        {
            check.name: check
            for check in suites.quality_checks() + suites.constraint_checks()
        }.values()
    )
    assert count_violations(spark, tables, checks) == [
        check.offenders(tables).count() for check in checks
    ]


def test_suite_accepts_custom_checks_on_any_table(spark):
    tables = make_bank_tables(spark) | {
        "branch": create_local_df(
            spark, [(1, "a"), (1, "b")], "code int, `branch name` string"
        )
    }
    custom_checks = [
        UniqueCheck(name="Code", table="branch", column="code"),
        UniqueCheck(name="Name", table="branch", column="branch name"),
        RowCheck(
            name="No b",
            table="branch",
            broken="`branch name` = 'b'",
            details="{n} named b",
        ),
        QueryCheck(name="Any", find=lambda input_tables: input_tables["branch"]),
    ]
    report_df = run_checks(spark, tables, suites.quality_checks() + custom_checks)
    assert values(failed_checks(report_df), "check_order", "details") == [
        (69, "1 violations found"),
        (71, "1 named b"),
        (72, "2 violations found"),
    ]


def test_date_checks_at_boundary_values(spark):
    birth_dates = [
        date(1943, 1, 31),
        date(1943, 2, 1),
        date(2006, 1, 31),
        date(2006, 2, 1),
        None,
    ]
    tables = make_bank_tables(
        spark,
        bank_customer=[
            row(key, date_of_birth=birth_date)
            for key, birth_date in enumerate(birth_dates)
        ],
    )
    assert values(
        suites.date_checks(date(2024, 1, 31))[0].offenders(tables), "customer_id"
    ) == [0, 3]


def test_failed_quality_gate_raises_after_publishing_report(spark, tmp_path, capsys):
    jobs.require_quality(
        jobs.check_quality(spark, make_bank_tables(spark), str(tmp_path))
    )
    assert "Failed Checks" not in capsys.readouterr().out

    orphan_data_dir = write_bank(tmp_path / "in", bank_account=[row(1)])
    with pytest.raises(ChecksFailed) as exc_info:
        queries.quality_gate(
            spark, orphan_data_dir, fail=True, output_dir=str(tmp_path)
        )

    assert str(exc_info.value) == "Data quality checks failed"
    assert [check["check_order"] for check in exc_info.value.failed] == [54]
    assert "Failed Checks" in capsys.readouterr().out
    lines = read_published_csv(tmp_path, "data_quality_report.csv")
    assert len(lines) == 69
    assert [lines[index] for index in (0, 1, 48, 53, 54)] == [
        ["Table", "Column", "Check", "Status", "Details"],
        ["bank_customer", "customer_id", "Null Check", "PASS", "0 null values found"],
        ["bank_customer", "email", "Uniqueness Check", "PASS", "No duplicates"],
        ["bank_customer", "cccd_passport", "Format Check", "PASS", "All CCCDs valid"],
        [
            "bank_account",
            "customer_id",
            "Foreign Key Integrity",
            "FAIL",
            "1 invalid foreign keys found",
        ],
    ]


def test_null_checks_scan_each_table_once_with_predicate_pushdown(spark, tiny_dir):
    plan = get_final_plan(
        violations.find_null_violations(ParquetTables(spark, tiny_dir))
    )
    assert plan.count("FileScan") == plan.count("PushedFilters: [Or(") == 8


def test_catalog_flags_missing_columns_and_type_mismatches(spark):
    schemas = {table.name: table.schema() for table in BANK_TABLES}
    schemas["merchant"] = build_struct_type(
        merchant_id=ID, merchant_name=TEXT, category=TEXT, risk_score=ID
    )
    assert values(
        build_schema_catalog(spark, schemas).filter("NOT stored_as_declared"),
        "column_name",
    ) == [
        "location",
        "risk_score",
    ]


def test_repair_changes_only_fixable_values_and_is_idempotent(spark):
    statuses = ["trusted ", "Lost", None, "Blocked"]
    tables = make_bank_tables(
        spark, device=[row(key, status=status) for key, status in enumerate(statuses)]
    )
    expected = make_bank_tables(
        spark,
        device=[
            row(key, status=status)
            for key, status in enumerate(["Trusted", *statuses[1:]])
        ],
    )
    repaired = repair.repair_tables(tables)
    assert len(repaired) == 7
    assert values(repaired["device"]) == values(expected["device"])
    assert values(repair.repair_tables(repaired)["device"]) == values(
        expected["device"]
    )


def test_incremental_checks_handle_cross_batch_duplicates_late_parents_and_restart(
    spark, tmp_path
):
    first_batch = make_bank_tables(
        spark,
        bank_customer=[row(1, email=None)],
        bank_account=[row(1, customer_id=2), row(2, customer_id=2)],
    )
    second_batch = make_bank_tables(spark, bank_customer=[row(2, email=None)])
    checker = IncrementalQualityChecker(spark, str(tmp_path))
    checker.add_batch(1, first_batch)
    with stopping_at(
        AppendTable, "append", lambda table, *_: table.path.endswith("history")
    ):
        checker.add_batch(2, second_batch)
    for run_number, batch in ((2, second_batch), (2, second_batch), (1, first_batch)):
        IncrementalQualityChecker(spark, str(tmp_path)).add_batch(run_number, batch)

    failed_or_changed_df = checker.history().filter(
        "violations > 0 OR violation_change <> 0"
    )
    assert values(
        failed_or_changed_df,
        "run_number",
        "check_name",
        "violations",
        "violation_change",
    ) == [
        (1, "Foreign Key Integrity", 2, None),
        (1, "Null Check", 1, None),
        (2, "Foreign Key Integrity", 0, -2),
        (2, "Null Check", 2, 1),
        (2, "Uniqueness Check", 1, 1),
    ]
    with pytest.raises(ValueError, match="Run 0 can't follow run 2"):
        checker.add_batch(0, second_batch)


def test_small_batch_avoids_full_scan_of_compacted_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "RUNS_PER_MERGE", 2)
    base_tables = make_bank_tables(spark, bank_customer=[row(1)])
    customers_df = base_tables["bank_customer"].withColumn(
        "customer_id", F.explode(F.sequence(F.lit(1), F.lit(50_000)))
    )
    customers_df = customers_df.withColumns(
        {
            "customer_id": F.expr("bigint(customer_id)"),
            "email": F.expr("string(customer_id)"),
        }
    )
    checker = IncrementalQualityChecker(
        spark,
        str(tmp_path),
        [suites.uniqueness_checks()[0], suites.foreign_key_checks()[0]],
    )
    checker.add_batch(1, base_tables | {"bank_customer": customers_df})
    for run_number in (2, 3):
        checker.add_batch(
            run_number,
            make_bank_tables(
                spark, bank_account=[row(run_number, customer_id=60_000 + run_number)]
            ),
        )

    small_batch = make_bank_tables(
        spark,
        bank_customer=[row(60_002, email="777")],
        bank_account=[row(4, customer_id=123)],
    )
    assert count_records_read(spark, lambda: checker.add_batch(4, small_batch)) < 10_000
    assert values(checker.report(), "column_name", "violations") == [
        ("customer_id", 1),
        ("email", 1),
    ]
    assert len(list(tmp_path.glob("*/*-merged/commit=2"))) == 2


def test_large_batch_is_aggregated_across_tasks_and_preserves_spark_conf(
    spark, tmp_path, tiny_tasks
):
    base_tables = make_bank_tables(spark, bank_customer=[row(1)])
    customers_df = base_tables["bank_customer"].withColumn(
        "customer_id", F.expr("explode(sequence(1L, 4000L))")
    )
    checker = IncrementalQualityChecker(
        spark, str(tmp_path), suites.foreign_key_checks()[:1]
    )
    user_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.files.maxPartitionBytes": "1GB",
    }
    with settings(spark, user_conf):
        checker.add_batch(1, base_tables | {"bank_customer": customers_df})
        assert {key: spark.conf.get(key) for key in user_conf} == user_conf

    rows_per_task = [
        pq.read_metadata(part_file).num_rows
        for part_file in tmp_path.glob("*/keys-*/commit=1/*.parquet")
    ]
    assert sum(rows_per_task) == 4000 and max(rows_per_task) <= 1000
