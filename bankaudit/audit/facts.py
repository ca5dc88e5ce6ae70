"""Shared lookups and aggregations that enrich payments with data from the other tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankaudit.functions.logic import is_true
from bankaudit.functions.money import money_total
from bankaudit.operators.bitmaps import flag_membership, look_up_labels
from bankaudit.operators.frames import Measures, aggregate, read_deduplicated
from bankaudit.operators.joins import join_parent
from bankaudit.policy import AuditPolicy
from bankaudit.schema import ACCOUNT, ALERT, AUTH_LOG, CUSTOMER, DEVICE, PAYMENT, Tables

# An alert's status once it has been investigated.
CONFIRMED, DISMISSED = "Resolved", "False"

SPENDING_MEASURES: Measures = {
    "payments": F.sum,
    "total_amount": money_total,
    "any_strong": F.bool_or,
}
"""Aggregations needed to check a group of payments against the daily limit."""


def get_strong_auth_logs(
    tables: Tables, policy: AuditPolicy, *columns: Column | str
) -> DataFrame:
    """Return logs with a strong authentication type, regardless of status or customer."""
    return (
        tables[AUTH_LOG.name]
        .filter(policy.is_strong())
        .select("auth_log_id", *columns)
        .distinct()
    )


def untrusted_devices(tables: Tables, policy: AuditPolicy) -> DataFrame:
    devices = tables[DEVICE.name].filter(policy.is_untrusted())
    return devices.select("device_id", F.col("status").alias("device_status"))


def confirmed_fraud(tables: Tables, id_column: str) -> DataFrame:
    """Return the distinct payment or customer IDs in `id_column` of confirmed alerts."""
    return (
        tables[ALERT.name]
        .filter(F.col("status") == CONFIRMED)
        .select(id_column)
        .dropna()
        .distinct()
    )


def with_strong_auth_flag(
    payments: DataFrame, tables: Tables, policy: AuditPolicy
) -> DataFrame:
    """Add a `strong` flag indicating whether the payment references a log with a strong authentication type."""
    return flag_membership(
        payments,
        tables[AUTH_LOG.name].filter(policy.is_strong()),
        "auth_log_id",
        "strong",
    )


def with_auth_type(payments: DataFrame, tables: Tables) -> DataFrame:
    """Add `auth_type` from the payment's auth log, or null if no log matches."""
    return look_up_labels(
        payments,
        tables[AUTH_LOG.name].select("auth_log_id", "auth_type"),
        "auth_log_id",
    )


def with_account_owner(df: DataFrame, tables: Tables) -> DataFrame:
    """Add the `customer_id` of the row's account, dropping rows that have none."""
    owners = read_deduplicated(tables, ACCOUNT, "customer_id").filter(
        "customer_id IS NOT NULL"
    )
    return join_parent(df, owners, "account_id", "inner")


def with_registered_customer(df: DataFrame, tables: Tables) -> DataFrame:
    """Add `customer_id` like `with_account_owner`, keeping only customers present in the customer table."""
    owners = read_deduplicated(tables, ACCOUNT, "customer_id")
    registered_owners = join_parent(
        owners, tables[CUSTOMER.name].select("customer_id"), "customer_id", "left_semi"
    )
    return join_parent(df, registered_owners, "account_id", "inner")


def with_spending_measures(
    payments: DataFrame, tables: Tables, policy: AuditPolicy
) -> DataFrame:
    """Add the per-payment input columns for `SPENDING_MEASURES`."""
    return with_strong_auth_flag(payments, tables, policy).withColumns(
        {
            "payments": F.lit(1),
            "total_amount": F.col("amount"),
            "any_strong": F.col("strong"),
        }
    )


def aggregate_by_account_owner(
    df: DataFrame, tables: Tables, measures: Measures, *group_columns: str
) -> DataFrame:
    """Aggregate by the account's `customer_id` and any additional `group_columns`, such as a date.

    Pre-aggregating by account leaves one row per account and group, so the join needs no skew handling and
    can reuse the aggregation's partitioning.
    """
    account_totals = aggregate(df, ["account_id", *group_columns], measures)
    totals_with_owner = account_totals.join(
        read_deduplicated(tables, ACCOUNT, "customer_id"), "account_id"
    )
    return aggregate(totals_with_owner, ["customer_id", *group_columns], measures)


def aggregate_by_registered_customer(
    df: DataFrame, tables: Tables, measures: Measures, *group_columns: str
) -> DataFrame:
    """Aggregate like `aggregate_by_account_owner`, keeping only customers present in the customer table."""
    return aggregate_by_account_owner(df, tables, measures, *group_columns).join(
        tables[CUSTOMER.name], "customer_id", "left_semi"
    )


def get_payments_with_findings(
    tables: Tables, policy: AuditPolicy, *columns: str
) -> DataFrame:
    """Return deduplicated payments with `columns` and the `strong`, `high_value_finding` and `device_finding` flags."""
    payments = with_strong_auth_flag(
        read_deduplicated(
            tables, PAYMENT, "amount", "device_id", "auth_log_id", *columns
        ),
        tables,
        policy,
    )
    payments = flag_membership(
        payments, untrusted_devices(tables, policy), "device_id", "device_finding"
    )
    return payments.withColumn(
        "high_value_finding", is_true(policy.is_high_value()) & ~F.col("strong")
    )
