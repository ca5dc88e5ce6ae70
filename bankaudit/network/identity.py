"""Detect duplicate customer registrations that exact-match uniqueness checks miss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankaudit.functions.quoting import build_stack_expr
from bankaudit.operators.graphs import connected_components, build_star_edges
from bankaudit.operators.similarity import find_similar_pairs
from bankaudit.schema import CUSTOMER, Tables

NORMALIZED_IDENTIFIERS = (
    "lower(trim(email))",
    "regexp_replace(cccd_passport, '[^0-9]', '')",
    "regexp_replace(phone, '[^0-9]', '')",
)


def find_identity_clusters(tables: Tables) -> DataFrame:
    """Cluster customers transitively linked by shared identifiers, using the lowest customer ID as the cluster ID."""
    customers = tables[CUSTOMER.name]
    identifiers = customers.selectExpr(
        "customer_id",
        build_stack_expr(["kind", "value"], list(enumerate(NORMALIZED_IDENTIFIERS))),
    )
    clusters = connected_components(
        build_star_edges(
            identifiers.filter("value <> ''"), "customer_id", ["kind", "value"]
        )
    )
    return customers.join(
        clusters, F.col("customer_id") == F.col("node"), "left"
    ).selectExpr(
        "customer_id",
        "coalesce(component, customer_id) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )


def find_similar_customers(tables: Tables) -> DataFrame:
    """Return customer pairs with the same birth date and lowercase full names within an edit distance of 2."""
    customers = tables[CUSTOMER.name].selectExpr(
        "customer_id AS id",
        "date_of_birth AS block",
        "lower(concat(trim(first_name), ' ', trim(last_name))) AS text",
    )
    return find_similar_pairs(customers.dropna()).toDF(
        "customer_id", "other_customer_id", "edit_distance"
    )
