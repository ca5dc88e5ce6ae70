"""Ownership and status audits for a payment's customer, account, card and device."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankaudit.functions.logic import any_of, is_true
from bankaudit.functions.quoting import build_stack_expr
from bankaudit.functions.times import day_of
from bankaudit.operators.frames import read_deduplicated, union_all
from bankaudit.operators.joins import join_parent, look_up
from bankaudit.operators.ordered import TIME_COLUMN, aggregate_as_of
from bankaudit.policy import DEFAULT_POLICY, AuditPolicy
from bankaudit.schema import (
    ACCOUNT,
    AUTH_LOG,
    CARD,
    CUSTOMER,
    DEVICE,
    DEVICE_CHANGE,
    PAYMENT,
    Tables,
)


def find_ownership_mismatches(tables: Tables) -> DataFrame:
    """Return payments that use another account's card, or another customer's device or auth log."""
    payments = tables[PAYMENT.name].select(
        "transaction_id", "account_id", "card_id", "device_id", "auth_log_id"
    )
    payments = look_up(payments, tables, ACCOUNT, payer="customer_id")
    payments = look_up(payments, tables, CARD, card_owner="account_id")
    payments = look_up(payments, tables, DEVICE, device_owner="customer_id")
    payments = look_up(payments, tables, AUTH_LOG, log_owner="customer_id")
    unpivot_expr = build_stack_expr(
        ["link_type", "linked_id", "expected_owner", "found_owner"],
        [
            ("'card'", "card_id", "account_id", "card_owner"),
            ("'device'", "device_id", "payer", "device_owner"),
            ("'auth_log'", "auth_log_id", "payer", "log_owner"),
        ],
    )
    return (
        payments.selectExpr("transaction_id", unpivot_expr)
        .filter("expected_owner <> found_owner")
        .distinct()
    )


def find_inactive_party_payments(tables: Tables) -> DataFrame:
    """Return completed payments with an inactive customer, account or card. Null or unknown values are not flagged."""
    payments = tables[PAYMENT.name].filter("status = 'Completed'")
    payments = look_up(
        payments, tables, ACCOUNT, "customer_id", account_status="status"
    )
    payments = look_up(payments, tables, CUSTOMER, customer_status="status")
    payments = look_up(payments, tables, CARD, "expiry_date", card_status="status")
    flags = {
        "account_inactive": F.col("account_status").isin("Frozen", "Closed"),
        "customer_inactive": F.col("customer_status").isin("Suspended", "Inactive"),
        "card_inactive": F.col("card_status").isin("Blocked", "Expired"),
        "card_past_expiry": day_of("transaction_date") > F.col("expiry_date"),
    }
    return (
        payments.filter(any_of(flags.values()))
        .select(
            "transaction_id",
            "amount",
            *(is_true(flag).alias(name) for name, flag in flags.items()),
        )
        .distinct()
    )


def find_untrusted_at_payment_time(
    tables: Tables, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return payments whose device was untrusted as of the payment time, based on its stored status and change log."""
    # The stored status has a null timestamp, so it sorts before every change event.
    status_history = union_all(
        [
            read_deduplicated(
                tables, DEVICE_CHANGE, "device_id", "changed_at", "is_delete", "status"
            ).selectExpr(
                "change_id",
                "device_id",
                f"changed_at AS {TIME_COLUMN}",
                "if(is_delete, NULL, status) AS status",
            ),
            read_deduplicated(tables, DEVICE, "status"),
        ]
    )
    ever_untrusted_devices = (
        status_history.filter(policy.is_untrusted()).select("device_id").distinct()
    )
    dated_payments = (
        tables[PAYMENT.name]
        .selectExpr("transaction_id", "device_id", f"transaction_date AS {TIME_COLUMN}")
        .dropna()
    )
    payments = join_parent(
        dated_payments, ever_untrusted_devices, "device_id", "left_semi"
    ).distinct()
    status_history = status_history.withColumn(
        "in_force", F.struct(TIME_COLUMN, "change_id", "status")
    )
    return (
        aggregate_as_of(payments, status_history, "device_id", {"in_force": F.max})
        .select(
            "transaction_id",
            "device_id",
            F.col("in_force.status").alias("status_then"),
            "in_force.change_id",
        )
        .filter(policy.is_untrusted("status_then"))
    )
