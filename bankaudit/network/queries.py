"""Network queries over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankaudit.network import devices, identity, impact, merging, propagation
from bankaudit.sources.parquet import ParquetTables
from bankaudit.sources.scratch import scratch_folder


def violation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that fail a null or foreign key check and all their transitive dependents."""
    return impact.trace_violation_impact(ParquetTables(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers transitively linked by a shared email, citizen ID or phone number."""
    return identity.find_identity_clusters(ParquetTables(spark, data_dir))


def merge_duplicate_customers(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate customers and remap their accounts, devices, logs and alerts to the surviving record."""
    target_dir = output_dir or scratch_folder(spark, "merged")
    return merging.merge_duplicate_customers(
        spark, ParquetTables(spark, data_dir), target_dir
    )


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate customers with the same birth date and similar names."""
    return identity.find_similar_customers(ParquetTables(spark, data_dir))


def shared_device_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of customers connected by shared devices, with each group's untrusted devices."""
    return devices.find_device_rings(ParquetTables(spark, data_dir))


def fraud_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of shared-device hops from each customer to one with confirmed fraud."""
    return devices.compute_fraud_distance(ParquetTables(spark, data_dir))


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers and merchants by their exposure to confirmed fraud through payments."""
    return propagation.propagate_risk(ParquetTables(spark, data_dir))
