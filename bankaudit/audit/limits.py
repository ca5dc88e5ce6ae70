"""Amount limit audits over the full payment history: by calendar day, by rolling window and at other thresholds."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankaudit.audit.facts import (
    SPENDING_MEASURES,
    aggregate_by_registered_customer,
    get_strong_auth_logs,
    with_registered_customer,
    with_account_owner,
    with_spending_measures,
    with_strong_auth_flag,
)
from bankaudit.audit.rules import aggregate_recent_spending
from bankaudit.functions.logic import is_true
from bankaudit.functions.money import money_total
from bankaudit.functions.times import HOUR, MICROSECOND, day_of, interval
from bankaudit.operators.frames import read_deduplicated, compute_summaries, union_all
from bankaudit.operators.joins import join_parent
from bankaudit.operators.ordered import TIME_COLUMN, aggregate_as_of
from bankaudit.operators.sessions import sessionize
from bankaudit.policy import DEFAULT_POLICY, AuditPolicy
from bankaudit.schema import MONEY, MONEY_TOTAL, PAYMENT, Tables
from bankaudit.sources.files import create_output_writer
from bankaudit.sources.scratch import materialize

SWEEP_THRESHOLDS = (5_000_000, 10_000_000, 20_000_000, 50_000_000, 100_000_000)


def find_daily_breaches(
    tables: Tables, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return daily limit breaches per customer and calendar day."""
    spending = with_spending_measures(_get_payments_with_day(tables), tables, policy)
    return (
        aggregate_by_registered_customer(
            spending, tables, SPENDING_MEASURES, "payment_date"
        )
        .filter(policy.is_breach())
        .drop("any_strong")
    )


class BreachHistory:
    """Results of `find_daily_breaches`, stored as Parquet partitioned by `payment_date`."""

    SCHEMA = "customer_id bigint, payment_date date, payments bigint, total_amount decimal(25,2)"

    def __init__(
        self, spark: SparkSession, base_dir: str, policy: AuditPolicy = DEFAULT_POLICY
    ):
        self._spark = spark
        self._path = f"{base_dir}/daily_limit_breaches"
        self._policy = policy

    def backfill(self, tables: Tables) -> None:
        """Recompute and overwrite all partitions in one pass over the payments."""
        findings = find_daily_breaches(tables, self._policy).hint(
            "rebalance", "payment_date"
        )
        create_output_writer(findings, self._path).parquet(
            self._path, partitionBy="payment_date"
        )

    def replay(self, tables: Tables, day: date) -> None:
        """Recompute and overwrite only the partition for `day`, even if the result is empty."""
        if "payment_date" in tables[PAYMENT.name].columns:
            # Store-backed tables have a date column alongside the timestamp; only a date filter enables file pruning.
            tables = ChainMap(
                {
                    PAYMENT.name: tables[PAYMENT.name].filter(
                        F.col("payment_date") == day
                    )
                },
                tables,
            )
        findings = find_daily_breaches(tables, self._policy).filter(
            F.col("payment_date") == day
        )
        findings.drop("payment_date").write.parquet(
            f"{self._path}/payment_date={day}", mode="overwrite"
        )

    def read(self) -> DataFrame:
        findings = self._spark.read.schema(self.SCHEMA).parquet(self._path)
        return findings.select(
            "customer_id", "payment_date", "payments", "total_amount"
        )


def find_rolling_breaches(
    tables: Tables, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return payments made while the customer was over the limit for the look-back window (bounds inclusive).

    Each payment emits a positive delta at its timestamp and a negative one just after the look-back period,
    so one running sum gives every window's total. A sliding window frame would re-aggregate each window.
    """
    payments = with_registered_customer(
        with_strong_auth_flag(_get_dated_payments(tables), tables, policy), tables
    )
    payments = payments.select(
        "transaction_id",
        "customer_id",
        F.col("transaction_date").alias(TIME_COLUMN),
        "amount",
        "strong",
    )
    payments = materialize(payments, "payments")

    sign = F.col("sign")
    deltas = payments.withColumn("sign", F.explode(F.lit([1, -1]))).select(
        "transaction_id",
        "customer_id",
        F.when(sign > 0, F.col(TIME_COLUMN))
        .otherwise(F.col(TIME_COLUMN) + interval(policy.look_back + MICROSECOND))
        .alias(TIME_COLUMN),
        sign.alias("payments"),
        F.when(sign > 0, F.col("amount"))
        .otherwise(-F.col("amount"))
        .alias("total_amount"),
        (sign * F.col("strong").cast("int")).alias("strong_payments"),
    )
    weak_auth_payments = payments.filter("NOT strong").select(
        "transaction_id", "customer_id", TIME_COLUMN
    )
    measures = dict.fromkeys(["payments", "total_amount", "strong_payments"], F.sum)
    return (
        aggregate_as_of(weak_auth_payments, deltas, "customer_id", measures)
        .withColumn("any_strong", F.col("strong_payments") > 0)
        .filter(policy.is_breach())
        .select(
            "transaction_id",
            "customer_id",
            F.col(TIME_COLUMN).alias("transaction_date"),
            F.col("payments").alias("span_payments"),
            F.col("total_amount").cast(MONEY_TOTAL).alias("span_amount"),
        )
    )


def find_late_payment_misses(
    tables: Tables, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return customer-days where late-arriving data changes the daily limit result computed at midnight."""
    logs = get_strong_auth_logs(
        tables, policy, day_of("loaded_at").alias("log_arrived_on")
    )
    payments = join_parent(
        _get_payments_with_day(tables, "loaded_at"), logs, "auth_log_id"
    )
    arrived_on_time = day_of("loaded_at") <= F.col("payment_date")
    measure_inputs = payments.select(
        "account_id",
        "payment_date",
        F.col("amount").alias("full_amount"),
        F.isnotnull("log_arrived_on").alias("full_strong"),
        F.when(arrived_on_time, F.col("amount")).alias("seen_amount"),
        (
            arrived_on_time & is_true(F.col("log_arrived_on") <= F.col("payment_date"))
        ).alias("seen_strong"),
        (~arrived_on_time).cast("int").alias("late_payments"),
    )
    measures = {
        "full_amount": money_total,
        "full_strong": F.bool_or,
        "seen_amount": money_total,
        "seen_strong": F.bool_or,
        "late_payments": F.sum,
    }
    is_final_breach = policy.is_breach("full_amount", "full_strong")
    return (
        aggregate_by_registered_customer(
            measure_inputs, tables, measures, "payment_date"
        )
        .filter(is_final_breach != policy.is_breach("seen_amount", "seen_strong"))
        .withColumn(
            "outcome", F.when(is_final_breach, "missed").otherwise("false_alarm")
        )
        .select(
            "customer_id",
            "payment_date",
            "outcome",
            "seen_amount",
            "full_amount",
            "late_payments",
        )
    )


def sweep_thresholds(
    tables: Tables,
    as_of: datetime,
    limits: Sequence[int] = SWEEP_THRESHOLDS,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Summarize the findings the high-value and daily limit rules would raise at each limit, in one pass per rule."""
    candidates = read_deduplicated(tables, PAYMENT, "amount", "auth_log_id").filter(
        F.col("amount") > min(limits)
    )
    weak_auth_payments = with_strong_auth_flag(candidates, tables, policy).filter(
        "NOT strong"
    )
    weak_auth_customers = aggregate_recent_spending(tables, as_of, policy).filter(
        "NOT any_strong"
    )
    return union_all(
        [
            _summarize_findings_by_limit(
                "high_value", weak_auth_payments, "amount", limits
            ),
            _summarize_findings_by_limit(
                "daily_limit", weak_auth_customers, "total_amount", limits
            ),
        ]
    )


def find_split_payment_bursts(
    tables: Tables,
    margin: int = 2_000_000,
    max_gap: timedelta = HOUR,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Detect possible structuring: customer sessions with two or more payments lacking strong authentication.

    Each payment is at most `margin` below the high-value limit and within `max_gap` of the previous one.
    """
    is_near_limit = F.col("amount").between(
        policy.high_value_limit - margin, policy.high_value_limit
    )
    weak_auth_payments = with_strong_auth_flag(
        _get_dated_payments(tables).filter(is_near_limit), tables, policy
    ).filter("NOT strong")
    payments = with_account_owner(weak_auth_payments, tables).select(
        "customer_id",
        "transaction_date",
        F.struct("transaction_date", "transaction_id").alias("first"),
        F.lit(1).alias("payments"),
        F.col("amount").alias("total_amount"),
    )
    measures = {"first": F.min, "payments": F.sum, "total_amount": money_total}
    return (
        sessionize(payments, "customer_id", "transaction_date", max_gap, measures)
        .filter("payments > 1")
        .select(F.col("first.transaction_id").alias("first_transaction_id"), "*")
        .drop("first")
    )


def _get_dated_payments(tables: Tables, *columns: str) -> DataFrame:
    payments = read_deduplicated(
        tables,
        PAYMENT,
        "account_id",
        "amount",
        "auth_log_id",
        "transaction_date",
        *columns,
    )
    return payments.filter("transaction_date IS NOT NULL")


def _get_payments_with_day(tables: Tables, *columns: str) -> DataFrame:
    return _get_dated_payments(tables, *columns).withColumn(
        "payment_date", day_of("transaction_date")
    )


def _summarize_findings_by_limit(
    rule_name: str, candidates: DataFrame, amount_column: str, limits: Sequence[int]
) -> DataFrame:
    summary_exprs = [
        {
            "rule_name": f"'{rule_name}'",
            "limit_amount": f"CAST({limit} AS {MONEY.simpleString()})",
            "findings": f"count_if({amount_column} > {limit})",
            "flagged_amount": f"coalesce(sum({amount_column}) FILTER (WHERE {amount_column} > {limit}), 0)",
        }
        for limit in limits
    ]
    return compute_summaries(candidates, summary_exprs).withColumn(
        "flagged_amount", F.col("flagged_amount").cast(MONEY_TOTAL)
    )
