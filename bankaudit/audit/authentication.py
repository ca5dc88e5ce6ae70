"""Audits that validate payments against the authentication log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankaudit.audit.facts import get_strong_auth_logs, with_account_owner
from bankaudit.functions.logic import is_true
from bankaudit.functions.times import MICROSECOND, SECOND, day_of, elapsed, interval
from bankaudit.operators.bitmaps import flag_membership
from bankaudit.operators.frames import read_deduplicated, union_all
from bankaudit.operators.joins import join_parent
from bankaudit.operators.ordered import TIME_COLUMN, aggregate_as_of
from bankaudit.operators.ranking import sample_per_group
from bankaudit.policy import DEFAULT_POLICY, AuditPolicy
from bankaudit.schema import ACCOUNT, AUTH_LOG, PAYMENT, Tables

MAX_AUTH_AGE = timedelta(minutes=5)
"""How long an authentication remains valid for a payment."""


def find_high_value_invalid_auth(
    tables: Tables,
    max_auth_age: timedelta = MAX_AUTH_AGE,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return high-value payments whose strong authentication is invalid.

    It is invalid if it did not succeed, belongs to another customer, falls outside the `max_auth_age` window
    before the payment, or is reused across payments.
    """
    all_payments = read_deduplicated(
        tables, PAYMENT, "amount", "auth_log_id", "account_id", "transaction_date"
    )
    logs = get_strong_auth_logs(
        tables,
        policy,
        "status",
        "auth_date",
        F.col("customer_id").alias("authenticated_customer"),
    )
    payments = join_parent(
        all_payments.filter(policy.is_high_value()), logs, "auth_log_id", "inner"
    )
    payments = join_parent(
        payments, read_deduplicated(tables, ACCOUNT, "customer_id"), "account_id"
    )
    payments = flag_membership(
        payments, _find_reused_logs(tables), "auth_log_id", "reused"
    )

    paid_at = F.col("transaction_date")
    return payments.select(
        "transaction_id",
        "amount",
        "auth_log_id",
        (~F.col("status").eqNullSafe("Success")).alias("not_successful"),
        is_true(F.col("authenticated_customer") != F.col("customer_id")).alias(
            "other_customer"
        ),
        is_true(
            ~F.col("auth_date").between(paid_at - interval(max_auth_age), paid_at)
        ).alias("out_of_time"),
        "reused",
    ).filter("not_successful OR other_customer OR out_of_time OR reused")


def find_link_mismatches(tables: Tables) -> DataFrame:
    """Return payment and auth log pairs where both records exist but only one references the other."""
    payments = read_deduplicated(tables, PAYMENT, "auth_log_id")
    logs = read_deduplicated(tables, AUTH_LOG, "transaction_id")
    return union_all(
        [
            _find_one_way_links("payment", payments, logs),
            _find_one_way_links("log", logs, payments),
        ]
    )


def recover_missing_auth(
    tables: Tables, max_auth_age: timedelta = MAX_AUTH_AGE
) -> DataFrame:
    """Match payments with no auth log to the customer's latest successful unlinked attempt within `max_auth_age`."""
    payments = _select_payment_events(tables, where="auth_log_id IS NULL")
    attempts = _select_auth_attempts(
        tables, "auth_type", where="status = 'Success' AND transaction_id IS NULL"
    ).withColumns(
        {
            TIME_COLUMN: F.col("auth_date"),
            "latest": F.struct("auth_date", "auth_log_id", "auth_type"),
        }
    )
    authenticated_at = F.col("latest.auth_date")
    return (
        aggregate_as_of(payments, attempts, "customer_id", {"latest": F.max})
        .filter(authenticated_at >= F.col(TIME_COLUMN) - interval(max_auth_age))
        .select(
            "transaction_id",
            "latest.auth_log_id",
            "latest.auth_type",
            elapsed(authenticated_at, F.col(TIME_COLUMN), SECOND).alias("lead_seconds"),
        )
    )


def find_payments_after_failures(
    tables: Tables, look_back: timedelta = timedelta(minutes=30), min_failures: int = 3
) -> DataFrame:
    """Return payments whose customer had at least `min_failures` failed attempts in the look-back window.

    Attempts at the payment's exact timestamp are excluded.
    """
    failures = _select_auth_attempts(tables, where="status = 'Failed'")
    effective_from = F.col("auth_date") + interval(MICROSECOND)
    deltas = failures.withColumn("failed_attempts", F.explode(F.lit([1, -1]))).select(
        "auth_log_id",
        "customer_id",
        F.when(F.col("failed_attempts") > 0, effective_from)
        .otherwise(effective_from + interval(look_back))
        .alias(TIME_COLUMN),
        "failed_attempts",
        F.col("auth_date").alias("last_failure_at"),
    )
    measures = {"failed_attempts": F.sum, "last_failure_at": F.max}
    return (
        aggregate_as_of(
            _select_payment_events(tables, "amount"), deltas, "customer_id", measures
        )
        .filter(F.col("failed_attempts") >= min_failures)
        .select("transaction_id", "customer_id", "amount", *measures)
    )


def sample_logs(tables: Tables, per_batch: int, seed: int) -> DataFrame:
    """Return a reproducible uniform sample of auth logs per load date, for manual review."""
    logs = read_deduplicated(tables, AUTH_LOG, "loaded_at").select(
        day_of("loaded_at").alias("batch_date"), "auth_log_id"
    )
    batch_sizes = logs.groupBy("batch_date").agg(F.count("*").alias("batch_rows"))
    sampled_logs = sample_per_group(
        logs, ["batch_date"], "auth_log_id", per_batch, seed
    )
    return sampled_logs.join(batch_sizes, "batch_date").select(
        "batch_date", "draw_number", "auth_log_id", "batch_rows"
    )


def _find_reused_logs(tables: Tables) -> DataFrame:
    """Return auth logs referenced by multiple payments. Comparing min and max IDs is unaffected by duplicate rows."""
    payments_by_log = (
        tables[PAYMENT.name].filter("auth_log_id IS NOT NULL").groupBy("auth_log_id")
    )
    return payments_by_log.agg(
        (F.min("transaction_id") < F.max("transaction_id")).alias("several")
    ).filter("several")


def _find_one_way_links(
    source_name: str, source_df: DataFrame, target_df: DataFrame
) -> DataFrame:
    """Return source rows whose target does not reference them back.

    Each DataFrame must have two columns, in order: its primary key and its foreign key to the other.
    """
    primary_key, foreign_key = source_df.columns
    return (
        join_parent(
            source_df,
            target_df.withColumnRenamed(primary_key, "other_claim"),
            foreign_key,
            "inner",
        )
        .filter(~F.col("other_claim").eqNullSafe(F.col(primary_key)))
        .select(
            "transaction_id",
            "auth_log_id",
            F.lit(source_name).alias("claimed_by"),
            "other_claim",
        )
    )


def _select_payment_events(
    tables: Tables, *columns: str, where: str = "true"
) -> DataFrame:
    dated_payments = (
        tables[PAYMENT.name].filter(where).filter("transaction_date IS NOT NULL")
    )
    events = with_account_owner(dated_payments, tables).withColumnRenamed(
        "transaction_date", TIME_COLUMN
    )
    return events.select(
        "transaction_id", "customer_id", TIME_COLUMN, *columns
    ).distinct()


def _select_auth_attempts(tables: Tables, *columns: str, where: str) -> DataFrame:
    attempts = (
        tables[AUTH_LOG.name]
        .filter(where)
        .filter("customer_id IS NOT NULL AND auth_date IS NOT NULL")
    )
    return attempts.select(
        "auth_log_id", "customer_id", "auth_date", *columns
    ).distinct()
