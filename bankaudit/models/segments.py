"""Customer segmentation by payment behavior, as a basis for per-segment limits."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankaudit.audit.facts import aggregate_by_registered_customer
from bankaudit.functions.logic import is_true
from bankaudit.operators.frames import read_deduplicated
from bankaudit.policy import DEFAULT_POLICY, AuditPolicy
from bankaudit.schema import PAYMENT, Tables
from bankaudit.sources.scratch import materialize

PROFILED_TYPES = ("Online", "POS", "ATM", "Transfer")
SHARE_COLUMNS = [
    *(f"{payment_type.lower()}_share" for payment_type in PROFILED_TYPES),
    "high_value_share",
]
FEWEST_TASKS, PROFILES_PER_TASK = 8, 100_000


def segment_customers(
    tables: Tables,
    max_segments: int = 5,
    seed: int = 42,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each paying customer's `SHARE_COLUMNS` and `segment`, the nearest of up to `max_segments` centroids."""
    profiles_df = materialize(_build_profiles(tables, policy), "profiles")
    distances = F.array(
        *map(_squared_distance, _fit_centroids(profiles_df, max_segments, seed))
    )
    return profiles_df.withColumn(
        "segment", F.array_position(distances, F.array_min(distances)).cast("int") - 1
    )


def _squared_distance(centre: list[float]) -> Column:
    return F.expr(
        " + ".join(
            f"pow({column} - {value}D, 2)"
            for column, value in zip(SHARE_COLUMNS, centre)
        )
    )


def _build_profiles(tables: Tables, policy: AuditPolicy) -> DataFrame:
    conditions = [
        *(F.col("transaction_type") == payment_type for payment_type in PROFILED_TYPES),
        policy.is_high_value(),
    ]
    indicators = {
        column: is_true(condition).cast("int")
        for column, condition in zip(SHARE_COLUMNS, conditions)
    } | {"payments": F.lit(1)}
    payments_df = read_deduplicated(
        tables, PAYMENT, "account_id", "transaction_type", "amount"
    ).withColumns(indicators)
    customer_totals_df = aggregate_by_registered_customer(
        payments_df, tables, dict.fromkeys(indicators, F.sum)
    )
    return customer_totals_df.selectExpr(
        "customer_id", *(f"{column} / payments AS {column}" for column in SHARE_COLUMNS)
    )


def _fit_centroids(
    profiles_df: DataFrame, max_segments: int, seed: int
) -> list[list[float]]:
    """Fit k-means centroids to the distinct profiles, weighted by customer count.

    Initialization samples each partition, so the profiles are first partitioned and sorted by value for determinism.
    """
    distinct_df = profiles_df.groupBy(*SHARE_COLUMNS).count()
    num_profiles = distinct_df.count()
    if num_profiles <= max_segments:
        return sorted(map(list, distinct_df.select(*SHARE_COLUMNS).collect())) or [
            [0.0] * len(SHARE_COLUMNS)
        ]
    num_partitions = max(FEWEST_TASKS, num_profiles // PROFILES_PER_TASK)
    partitioned_df = distinct_df.repartition(
        num_partitions, *SHARE_COLUMNS
    ).sortWithinPartitions(*SHARE_COLUMNS)
    features_df = (
        VectorAssembler(inputCols=SHARE_COLUMNS, outputCol="features")
        .transform(partitioned_df)
        .persist()
    )
    try:
        model = KMeans(
            k=max_segments, seed=seed, weightCol="count", maxIter=50, tol=1e-5
        ).fit(features_df)
    finally:
        features_df.unpersist()
    return sorted(np.around(model.clusterCenters(), 9).tolist())
