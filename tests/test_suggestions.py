import pytest
from pyspark.sql import functions as F

from bankaudit.monitoring import queries
from bankaudit.monitoring.suggestions import suggest_checks
from bankaudit.schema import FOREIGN_KEYS, iter_declared_fields
from tests.support import make_bank_tables, row


def test_infers_declared_rules_from_dirty_data(spark, sample_dir):
    rules = {
        rule[:3]: rule
        for rule in queries.suggest_quality_rules(spark, sample_dir).collect()
    }

    def get_suggested_columns(check_name):
        return {(table, column) for table, column, name in rules if name == check_name}

    def get_declared_columns(constraint):
        return {
            (table.name, field.name)
            for table, field in iter_declared_fields()
            if getattr(field, constraint)
        }

    assert get_suggested_columns("Foreign Key Integrity") == {
        (fk.child.name, fk.column) for fk in FOREIGN_KEYS
    }
    assert get_suggested_columns("Uniqueness Check") == get_declared_columns(
        "unique"
    ) | {("merchant", "merchant_name")}
    assert get_suggested_columns("Null Check") >= get_declared_columns("required")
    assert get_suggested_columns("Allowed Values") - get_declared_columns(
        "allowed"
    ) == {
        ("merchant", "category"),
        ("fraud_alert", "alert_type"),
    }
    assert ("payment_transaction", "card_id") not in get_suggested_columns("Null Check")
    assert (
        rules["device", "status", "Allowed Values"].rule
        == "IN ('Blocked', 'Suspicious', 'Trusted')"
    )
    assert rules["device", "status", "Allowed Values"].already_checked
    assert rules["bank_card", "cvv", "Format Check"].rule == r"RLIKE '\\A[0-9]{3}\\z'"
    assert not rules["bank_card", "cvv", "Format Check"].already_checked


def test_suggested_checks_run_and_identify_invalid_rows(spark):
    merchants = [
        row(key, merchant_name=f"M.{key:03}", category=["it's", "b"][key % 2])
        for key in range(97)
    ]
    merchants += [
        row(97, merchant_name="Mx097"),
        row(98, merchant_name="M.098", category="B "),
        row(99, merchant_name=None),
    ]
    tables = make_bank_tables(spark, merchant=merchants)
    invalid_ids_by_check = {
        (suggestion.check.column, suggestion.check.name): [
            invalid_row.merchant_id
            for invalid_row in suggestion.check.offenders(tables).collect()
        ]
        for suggestion in suggest_checks(spark, tables)
        if suggestion.violations
    }
    assert invalid_ids_by_check == {
        ("merchant_name", "Null Check"): [99],
        ("merchant_name", "Format Check"): [97],
        ("category", "Null Check"): [97, 99],
        ("category", "Allowed Values"): [98],
    }


@pytest.mark.parametrize(
    "rows, kinds", [(12, 4), (10_000, 4), (100_000, 4), (20_000, 13)]
)
def test_allowed_values_depend_on_relative_frequency_not_row_count(spark, rows, kinds):
    tables = make_bank_tables(spark, merchant=[row(1)])
    merchants_df = tables["merchant"].withColumn(
        "merchant_id", F.expr(f"explode(sequence(1L, {rows}))")
    )
    category = F.expr(
        f"if(merchant_id % 200 = 0, 'junk ' || merchant_id, char(97 + merchant_id % {kinds}))"
    )
    suggestions = suggest_checks(
        spark, tables | {"merchant": merchants_df.withColumn("category", category)}
    )
    (suggestion,) = (
        candidate
        for candidate in suggestions
        if (candidate.check.column, candidate.check.name)
        == ("category", "Allowed Values")
    )
    assert (suggestion.rule, suggestion.violations) == (
        f"IN {tuple('abcdefghijklm'[:kinds])}",
        rows // 200,
    )


def test_empty_tables_produce_no_suggestions(spark, empty_dir):
    assert queries.suggest_quality_rules(spark, empty_dir).isEmpty()
