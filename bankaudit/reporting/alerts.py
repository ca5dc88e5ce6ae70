"""Raise fraud alerts from audit findings and evaluate the rules against investigated alerts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankaudit.audit.facts import (
    CONFIRMED,
    DISMISSED,
    get_payments_with_findings,
    with_account_owner,
)
from bankaudit.functions.quoting import literal, build_stack_expr
from bankaudit.functions.times import timestamp_ntz_literal
from bankaudit.operators.frames import highest, compute_summaries
from bankaudit.operators.ordered import with_offsets
from bankaudit.policy import DEFAULT_POLICY, AuditPolicy
from bankaudit.schema import ALERT, Tables
from bankaudit.sources.commits import AppendTable
from bankaudit.sources.scratch import scratch_scope

# Maps each finding column to the (alert_type, risk_score, risk_tag) of the alert it triggers.
ALERTS_BY_FINDING = {
    "high_value_finding": ("Unusual Activity", 70, "High"),
    "device_finding": ("Suspicious Device", 60, "Medium"),
}

RULES = {
    "high_value": "high_value_finding",
    "untrusted_device": "device_finding",
    "either": "(high_value_finding OR device_finding)",
}


class AlertStore:
    """Append-only storage for fraud alerts."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._table = AppendTable(spark, f"{base_dir}/{ALERT.name}", ALERT.schema())

    def start_from(self, alerts: DataFrame) -> None:
        """Initialize the store with `alerts`. Does nothing if it is already initialized."""
        self._table.append(alerts, commit=0)

    def alerts(self) -> DataFrame:
        return self._table.read()

    @scratch_scope()
    def raise_alerts(
        self, tables: Tables, as_of: datetime, policy: AuditPolicy = DEFAULT_POLICY
    ) -> DataFrame:
        """Open an alert for each finding that has a customer and no alert of its type yet; return the new alerts."""
        stack_expr = build_stack_expr(
            ["found", "alert_type", "risk_score", "risk_tag"],
            [
                (finding, *map(literal, alert))
                for finding, alert in ALERTS_BY_FINDING.items()
            ],
        )
        payments = get_payments_with_findings(tables, policy, "account_id")
        findings = payments.selectExpr(
            "transaction_id", "account_id", "device_id", "auth_log_id", stack_expr
        ).filter("found")

        join_keys = ["transaction_id", "alert_type"]
        existing = self.alerts()
        new_findings = with_account_owner(findings, tables).join(
            existing.select(*join_keys).distinct(), join_keys, "left_anti"
        )
        alerts = with_offsets(
            new_findings, join_keys, {"position": F.lit(1)}
        ).withColumns(
            {
                "alert_id": highest(existing, ALERT.key) + 1 + F.col("position"),
                "alert_date": timestamp_ntz_literal(as_of),
                "status": F.lit("Open"),
                "loaded_at": timestamp_ntz_literal(as_of),
            }
        )
        return self._table.append(alerts)


def compute_rule_coverage(
    tables: Tables, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute precision and recall per payment rule. A payment is labeled as fraud if any of its alerts is confirmed."""
    investigated = tables[ALERT.name].filter(F.col("status").isin(CONFIRMED, DISMISSED))
    labels = investigated.groupBy("transaction_id").agg(
        F.bool_or(F.col("status") == CONFIRMED).alias("fraud")
    )
    summary_exprs = [
        {
            "rule_name": literal(rule),
            "flagged": f"count_if({predicate})",
            "confirmed": f"count_if({predicate} AND fraud)",
            "dismissed": f"count_if({predicate} AND NOT fraud)",
            "missed": f"count_if(NOT {predicate} AND fraud)",
        }
        for rule, predicate in RULES.items()
    ]
    payments = get_payments_with_findings(tables, policy).join(
        labels, "transaction_id", "left"
    )
    return compute_summaries(payments, summary_exprs).selectExpr(
        "*",
        "try_divide(confirmed, confirmed + dismissed) AS rule_precision",
        "try_divide(confirmed, confirmed + missed) AS rule_recall",
    )
