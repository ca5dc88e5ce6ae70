"""Payment risk tagging: High above the high-value limit, otherwise Low or Medium."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankaudit.functions.logic import is_true
from bankaudit.operators.frames import read_deduplicated
from bankaudit.policy import DEFAULT_POLICY, AuditPolicy
from bankaudit.schema import PAYMENT, Tables


def risk_tag(
    id_column: str, seed: int = 0, policy: AuditPolicy = DEFAULT_POLICY
) -> Column:
    """Derive the risk tag from `amount`, hashing `id_column` to choose deterministically between Low and Medium."""
    is_low = F.xxhash64(id_column, F.lit(seed)) < 0
    return (
        F.when(policy.is_high_value(), "High").when(is_low, "Low").otherwise("Medium")
    )


def is_mistagged(policy: AuditPolicy = DEFAULT_POLICY) -> Column:
    """Return whether `risk_tag` violates the tagging rule. Payments with a null amount are never flagged."""
    tag = F.col("risk_tag")
    is_valid_tag = F.when(policy.is_high_value(), tag == "High").otherwise(
        tag.isin("Low", "Medium")
    )
    return F.isnotnull("amount") & ~is_true(is_valid_tag)


def find_risk_tag_mismatches(
    tables: Tables, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    mistagged = read_deduplicated(tables, PAYMENT, "amount", "risk_tag").filter(
        is_mistagged(policy)
    )
    return mistagged.withColumn(
        "expected_tag",
        F.when(policy.is_high_value(), "High").otherwise("Low or Medium"),
    )
