"""Mine frequent payment feature combinations in confirmed fraud as candidates for new audit rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankaudit.audit.facts import confirmed_fraud, with_auth_type
from bankaudit.operators.bitmaps import flag_membership
from bankaudit.operators.frames import read_deduplicated
from bankaudit.operators.joins import look_up
from bankaudit.policy import DEFAULT_POLICY, AuditPolicy
from bankaudit.schema import DEVICE, MERCHANT, PAYMENT, Tables
from bankaudit.sources.scratch import materialize

PATTERN_FEATURES = [
    "transaction_type",
    "payment_status",
    "high_value",
    "category",
    "device_status",
    "auth_type",
]


def mine_fraud_patterns(
    tables: Tables, min_support_percent: int = 2, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return patterns matching at least `min_support_percent` percent of fraud payments, and no fewer than two.

    Features that are not part of a pattern are null. With only six features, a cube over the distinct
    combinations gives exact fraud and total counts in one pass, so no candidate generation is needed.
    """
    payments_df = read_deduplicated(
        tables,
        PAYMENT,
        "transaction_type",
        "status",
        "amount",
        "merchant_id",
        "device_id",
        "auth_log_id",
    )
    payments_df = payments_df.withColumns(
        {"payment_status": F.col("status"), "high_value": policy.is_high_value()}
    )
    payments_df = look_up(payments_df, tables, MERCHANT, "category")
    payments_df = look_up(payments_df, tables, DEVICE, device_status="status")
    payments_df = with_auth_type(payments_df, tables)
    payments_df = flag_membership(
        payments_df,
        confirmed_fraud(tables, "transaction_id"),
        "transaction_id",
        "is_fraud",
    )
    combinations_df = payments_df.groupBy(*PATTERN_FEATURES).agg(
        F.count_if("is_fraud").alias("fraud"), F.count("*").alias("payments")
    )
    combinations_df = materialize(combinations_df, "combinations")
    total_fraud, total_payments = combinations_df.selectExpr(
        "coalesce(sum(fraud), 0)", "coalesce(sum(payments), 0)"
    ).first()

    # Nulls from the source data, unlike cube subtotal nulls, are missing values and can't be part of a pattern.
    no_missing_values_sql = " AND ".join(
        f"(grouping({feature}) = 1 OR {feature} IS NOT NULL)"
        for feature in PATTERN_FEATURES
    )
    return (
        combinations_df.cube(*PATTERN_FEATURES)
        .agg(
            F.sum("fraud").alias("fraud_payments"),
            F.sum("payments").alias("all_payments"),
            F.expr(
                f"{no_missing_values_sql} AND grouping_id() < {2 ** len(PATTERN_FEATURES) - 1}"
            ).alias("is_pattern"),
        )
        .filter(
            f"is_pattern AND fraud_payments >= 2 AND fraud_payments * 100 >= {min_support_percent * total_fraud}"
        )
        .drop("is_pattern")
        .withColumn(
            "lift",
            F.expr(
                f"fraud_payments / all_payments * try_divide({total_payments}, {total_fraud})"
            ),
        )
    )
