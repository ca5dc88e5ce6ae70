"""Aggregate payments and audit findings by customer, merchant and risk reporting dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankaudit.audit.facts import (
    aggregate_by_registered_customer,
    get_payments_with_findings,
)
from bankaudit.functions.money import money_total
from bankaudit.functions.times import day_of
from bankaudit.operators.frames import Measures, aggregate, read_deduplicated, union_all
from bankaudit.operators.joins import look_up
from bankaudit.operators.ranking import top_per_group
from bankaudit.policy import DEFAULT_POLICY, AuditPolicy
from bankaudit.schema import ALERT, AUTH_LOG, CUSTOMER, MERCHANT, Tables

PAYMENT_MEASURES: Measures = {
    "payments": F.sum,
    "total_amount": money_total,
    "high_value_findings": F.sum,
    "device_findings": F.sum,
}


def summarize_customer_risk(
    tables: Tables, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row of risk measures per registered customer. Measures with no matching rows are 0."""
    payments = _build_payment_measures(tables, policy, "account_id").withColumnRenamed(
        "strong", "any_strong"
    )
    daily_totals = aggregate_by_registered_customer(
        payments, tables, {**PAYMENT_MEASURES, "any_strong": F.bool_or}, "payment_date"
    )
    is_breach = F.isnotnull("payment_date") & policy.is_breach()
    failed_auths = read_deduplicated(tables, AUTH_LOG, "customer_id", "status").filter(
        "status = 'Failed'"
    )
    open_alerts = read_deduplicated(tables, ALERT, "customer_id", "status").filter(
        "status = 'Open'"
    )
    combined = union_all(
        [
            daily_totals.withColumn("breach_days", is_breach.cast("int")),
            failed_auths.selectExpr("customer_id", "1 AS failed_auths"),
            open_alerts.selectExpr("customer_id", "1 AS open_alerts"),
            tables[CUSTOMER.name].selectExpr("customer_id", "true AS registered"),
        ]
    )
    measures = dict.fromkeys(
        [*PAYMENT_MEASURES, "breach_days", "failed_auths", "open_alerts"], _sum_or_zero
    )
    measures |= {"total_amount": money_total, "registered": F.bool_or}
    return (
        aggregate(combined, ["customer_id"], measures)
        .filter("registered")
        .drop("registered")
    )


def rank_exposed_merchants(
    tables: Tables, top_n: int = 10, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the `top_n` merchants in each category by total flagged payment amount."""
    flagged = get_payments_with_findings(tables, policy, "merchant_id").filter(
        "high_value_finding OR device_finding"
    )
    exposure = flagged.groupBy("merchant_id").agg(
        F.count("*").alias("flagged_payments"),
        money_total("amount").alias("flagged_amount"),
    )
    merchants = tables[MERCHANT.name].join(exposure, "merchant_id")
    ranked = top_per_group(
        merchants,
        ["category"],
        [F.desc("flagged_amount"), "merchant_id"],
        top_n,
        "exposure_rank",
    )
    return ranked.select(
        "category",
        "exposure_rank",
        "merchant_id",
        "merchant_name",
        "risk_score",
        "flagged_payments",
        "flagged_amount",
    )


def build_audit_cube(tables: Tables, policy: AuditPolicy = DEFAULT_POLICY) -> DataFrame:
    """Compute totals for every grouping set of day, payment type and merchant category.

    `rolled_up` is the grouping ID: a rolled-up dimension is null and adds 4, 2 or 1 respectively.
    """
    dimensions = ["payment_date", "transaction_type", "category"]
    payments = look_up(
        _build_payment_measures(tables, policy, "merchant_id", "transaction_type"),
        tables,
        MERCHANT,
        "category",
    )
    # Pre-aggregate to the finest grain, because a cube replicates its input once per grouping set.
    cube = aggregate(payments, dimensions, PAYMENT_MEASURES).cube(*dimensions)
    totals = [agg_func(name).alias(name) for name, agg_func in PAYMENT_MEASURES.items()]
    return cube.agg(F.grouping_id().cast("int").alias("rolled_up"), *totals).select(
        "rolled_up", *dimensions, *PAYMENT_MEASURES
    )


def _build_payment_measures(
    tables: Tables, policy: AuditPolicy, *columns: str
) -> DataFrame:
    return get_payments_with_findings(
        tables, policy, "transaction_date", *columns
    ).withColumns(
        {
            "payment_date": day_of("transaction_date"),
            "payments": F.lit(1),
            "total_amount": F.col("amount"),
            "high_value_findings": F.col("high_value_finding").cast("int"),
            "device_findings": F.col("device_finding").cast("int"),
        }
    )


def _sum_or_zero(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))
