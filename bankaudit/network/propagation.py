"""Propagate confirmed-fraud risk over the customer-merchant payment graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankaudit.audit.facts import aggregate_by_registered_customer, confirmed_fraud
from bankaudit.concurrency import map_concurrently
from bankaudit.operators.bitmaps import flag_membership
from bankaudit.operators.frames import read_deduplicated, union_all
from bankaudit.operators.graphs import AdjacencyTable
from bankaudit.operators.joins import join_parent
from bankaudit.schema import MERCHANT, PAYMENT, Tables
from bankaudit.sources.scratch import materialize

OPPOSITE_NODE_TYPE = {"customer": "merchant", "merchant": "customer"}


def propagate_risk(
    tables: Tables, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute a risk score from 0 to 1 for each customer and merchant with at least one neighbour.

    Scores are initialised to the priors: 1 for a customer with confirmed fraud, otherwise 0. Each iteration
    sets every score to `1 - damping` times the prior plus `damping` times the mean of the neighbours' scores,
    weighted by payment count.

    The graph is bipartite, so one node type's scores depend only on the other's. Each pass therefore
    propagates two consecutive iterations in one direction, which halves the number of joins. Edges are
    bucketed once by each endpoint, so only the scores are shuffled.
    """
    if iterations < 1:
        raise ValueError("Risk needs at least one iteration to spread")
    edges = _build_payment_edges(tables)
    adjacency_tables = map_concurrently(
        edges.sparkSession,
        lambda node_type: AdjacencyTable(edges, [f"{node_type}_id"]),
        OPPOSITE_NODE_TYPE,
    )
    adjacency_by_type = dict(zip(OPPOSITE_NODE_TYPE, adjacency_tables))

    def propagate_to(target_type: str, scores: DataFrame) -> DataFrame:
        restart_sql = (
            f"{1 - damping}D * max(prior)" if target_type == "customer" else "0D"
        )
        score_exprs = [
            F.expr(
                f"{restart_sql} + {damping}D * sum(payments * {score_col}) / sum(payments) AS {score_col}"
            )
            for score_col in ("risk", "next_risk")
        ]
        neighbours = adjacency_by_type[OPPOSITE_NODE_TYPE[target_type]].edges_of(scores)
        return materialize(
            neighbours.groupBy(f"{target_type}_id").agg(*score_exprs), "scores"
        )

    # Merchants start at 0, so a customer's score after one iteration is just (1 - damping) * prior.
    current_type = "customer"
    scores = edges.selectExpr(
        "customer_id", "prior AS risk", f"{1 - damping}D * prior AS next_risk"
    ).distinct()
    for _ in range(iterations):
        current_type, previous_scores = OPPOSITE_NODE_TYPE[current_type], scores
        scores = propagate_to(current_type, previous_scores)
    return union_all(
        df.selectExpr(
            f"'{node_type}' AS node_type",
            f"{node_type}_id AS node_id",
            f"{score_col} AS risk",
        )
        for node_type, df, score_col in (
            (current_type, scores, "risk"),
            (OPPOSITE_NODE_TYPE[current_type], previous_scores, "next_risk"),
        )
    )


def _build_payment_edges(tables: Tables) -> DataFrame:
    """Build edges between registered customers and merchants, with the `payments` count and the customer's `prior`."""
    payments = read_deduplicated(
        tables, PAYMENT, "account_id", "merchant_id"
    ).withColumn("payments", F.lit(1))
    edges = aggregate_by_registered_customer(
        payments, tables, {"payments": F.sum}, "merchant_id"
    )
    edges = join_parent(
        edges, tables[MERCHANT.name].select("merchant_id"), "merchant_id", "left_semi"
    )
    edges = flag_membership(
        edges, confirmed_fraud(tables, "customer_id"), "customer_id", "prior"
    )
    return materialize(
        edges.withColumn("prior", F.col("prior").cast("double")), "edges"
    )
