"""The three risk rules of the daily audit. All apply regardless of payment status and type."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankaudit.audit.facts import (
    SPENDING_MEASURES,
    aggregate_by_registered_customer,
    aggregate_by_account_owner,
    untrusted_devices,
    with_auth_type,
    with_spending_measures,
)
from bankaudit.functions.logic import is_true
from bankaudit.functions.times import timestamp_ntz_literal
from bankaudit.operators.checks import Check, QueryCheck
from bankaudit.operators.frames import read_deduplicated
from bankaudit.operators.joins import join_parent
from bankaudit.operators.reports import raise_on_failure, run_checks, show_report
from bankaudit.policy import DEFAULT_POLICY, AuditPolicy
from bankaudit.schema import CUSTOMER, PAYMENT, Tables


def find_high_value_weak_auth(
    tables: Tables, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return high-value payments whose auth log is missing, unmatched or not of a strong type."""
    payments = read_deduplicated(tables, PAYMENT, "amount", "auth_log_id").filter(
        policy.is_high_value()
    )
    return with_auth_type(payments, tables).filter(~is_true(policy.is_strong()))


def find_untrusted_device_payments(
    tables: Tables, policy: AuditPolicy = DEFAULT_POLICY, *columns: str
) -> DataFrame:
    """Return payments from currently untrusted devices. Null or unmatched device IDs are not flagged."""
    payments = tables[PAYMENT.name].select("transaction_id", "device_id", *columns)
    return join_parent(
        payments, untrusted_devices(tables, policy), "device_id", "inner"
    ).distinct()


def aggregate_recent_spending(
    tables: Tables, as_of: datetime, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate spending per customer from the start of the look-back window, including payments after `as_of`."""
    return aggregate_by_registered_customer(
        _get_recent_payments(tables, as_of, policy), tables, SPENDING_MEASURES
    )


def daily_limit_breaches(
    tables: Tables, as_of: datetime, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return customers over the daily limit. One strongly authenticated payment of any amount exempts a customer."""
    breaches = aggregate_by_account_owner(
        _get_recent_payments(tables, as_of, policy), tables, SPENDING_MEASURES
    ).filter(policy.is_breach())
    customers = read_deduplicated(tables, CUSTOMER, "first_name", "last_name")
    return customers.join(breaches.select("customer_id", "total_amount"), "customer_id")


def build_audit_checks(
    as_of: datetime, policy: AuditPolicy = DEFAULT_POLICY
) -> list[Check]:
    return [
        QueryCheck(
            name="High-Value Transaction Auth",
            details=f"{{n}} transactions >{_format_millions(policy.high_value_limit)} VND without strong auth",
            find=lambda tables: find_high_value_weak_auth(tables, policy),
        ),
        QueryCheck(
            name="Unverified Device Usage",
            details="{n} transactions from unverified devices",
            find=lambda tables: find_untrusted_device_payments(tables, policy),
        ),
        QueryCheck(
            name="Daily Transaction Limit Auth",
            details=f"{{n}} customers with >{_format_millions(policy.daily_limit)} VND/day without strong auth",
            find=lambda tables: daily_limit_breaches(tables, as_of, policy),
        ),
    ]


def audit_risk(
    spark: SparkSession,
    tables: Tables,
    as_of: datetime,
    policy: AuditPolicy = DEFAULT_POLICY,
    strict: bool = False,
) -> DataFrame:
    """Run the rules and show the report. Findings raise `ChecksFailed` if `strict`, and are otherwise advisory."""
    report = run_checks(spark, tables, build_audit_checks(as_of, policy))
    show_report(
        report.drop("table_name", "column_name"), "Monitoring and Audit Summary"
    )
    if strict:
        raise_on_failure(report, "Risk audit failed")
    return report


def _get_recent_payments(
    tables: Tables, as_of: datetime, policy: AuditPolicy
) -> DataFrame:
    window_start = as_of - policy.look_back
    recent_payments = tables[PAYMENT.name].filter(
        F.col("transaction_date") >= timestamp_ntz_literal(window_start)
    )
    if "payment_date" in recent_payments.columns:
        # Logically redundant with the filter above, but needed to prune older files in store-backed tables.
        recent_payments = recent_payments.filter(
            F.col("payment_date") >= window_start.date()
        )
    payments = recent_payments.select(
        "transaction_id", "account_id", "amount", "auth_log_id"
    ).distinct()
    return with_spending_measures(payments, tables, policy)


def _format_millions(amount: int) -> str:
    return f"{amount / 1_000_000:g}M"
