"""Graph analysis of customers connected by the devices they own or pay from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankaudit.audit.facts import confirmed_fraud, with_account_owner
from bankaudit.functions.logic import is_true
from bankaudit.operators.graphs import (
    AdjacencyTable,
    breadth_first_search,
    connected_components,
    build_star_edges,
)
from bankaudit.operators.joins import join_parent
from bankaudit.policy import DEFAULT_POLICY, AuditPolicy
from bankaudit.schema import CUSTOMER, DEVICE, PAYMENT, Tables
from bankaudit.sources.scratch import materialize


def find_device_rings(
    tables: Tables, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return customers in device-sharing rings (connected components of two or more), with ring-level statistics."""
    edges_df = _build_customer_device_edges(tables, policy)
    members_df = connected_components(
        build_star_edges(edges_df, "customer_id", ["device_id"])
    )
    members_df = members_df.toDF("customer_id", "ring_id", "ring_customers")
    # All users of a device belong to the same ring, so any one of them identifies the device's ring.
    devices_df = edges_df.groupBy("device_id", "untrusted").agg(
        F.min("customer_id").alias("customer_id")
    )
    ring_stats_df = (
        join_parent(devices_df, members_df, "customer_id", "inner")
        .groupBy("ring_id")
        .agg(
            F.count("*").alias("ring_devices"),
            F.count_if("untrusted").alias("untrusted_devices"),
        )
    )
    return join_parent(members_df, ring_stats_df, "ring_id", "inner")


def compute_fraud_distance(tables: Tables) -> DataFrame:
    """Return each customer's fewest shared-device hops to confirmed fraud, and the lowest source id at that depth."""
    edges_df = _build_customer_device_edges(tables, DEFAULT_POLICY).drop("untrusted")
    # Prune single-user devices, which are the majority and connect no customers.
    shared_devices_df = edges_df.groupBy("device_id").count().filter("count > 1")
    edges_df = materialize(
        join_parent(edges_df, shared_devices_df, "device_id", "left_semi"),
        "shared-uses",
    )
    adjacency_by_key = {
        key: AdjacencyTable(edges_df, [key]) for key in ("customer_id", "device_id")
    }

    def traverse_edges(frontier_df: DataFrame, src_key: str, dst_key: str) -> DataFrame:
        neighbours = adjacency_by_key[src_key].edges_of(frontier_df).groupBy(dst_key)
        return neighbours.agg(F.min("source_customer_id").alias("source_customer_id"))

    def expand_frontier(customers_df: DataFrame) -> DataFrame:
        return traverse_edges(
            traverse_edges(customers_df, "customer_id", "device_id"),
            "device_id",
            "customer_id",
        )

    sources_df = confirmed_fraud(tables, "customer_id").join(
        tables[CUSTOMER.name], "customer_id", "left_semi"
    )
    visited_df = breadth_first_search(
        sources_df.withColumn("source_customer_id", F.col("customer_id")),
        ["customer_id"],
        expand_frontier,
    )
    return visited_df.select(
        "customer_id", F.col("depth").alias("hops"), "source_customer_id"
    )


def _build_customer_device_edges(tables: Tables, policy: AuditPolicy) -> DataFrame:
    """Return distinct edges between registered customers and the registered devices they own or have paid from."""
    payment_devices_df = with_account_owner(
        tables[PAYMENT.name].select("account_id", "device_id").dropna().distinct(),
        tables,
    )
    devices_df = tables[DEVICE.name].withColumn(
        "untrusted", is_true(policy.is_untrusted())
    )
    payment_edges_df = join_parent(
        payment_devices_df.drop("account_id"),
        devices_df.select("device_id", "untrusted"),
        "device_id",
        "inner",
    )
    edges_df = payment_edges_df.unionByName(
        devices_df.select(*payment_edges_df.columns)
    )
    valid_edges_df = join_parent(
        edges_df,
        tables[CUSTOMER.name].select("customer_id"),
        "customer_id",
        "left_semi",
    )
    return materialize(valid_edges_df.distinct(), "device-uses")
