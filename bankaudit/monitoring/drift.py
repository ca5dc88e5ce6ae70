"""Distribution drift in payment amounts, which can change audit hit rates without any change in fraud."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankaudit.functions.quoting import literal
from bankaudit.operators.frames import read_deduplicated
from bankaudit.schema import PAYMENT, Tables

AMOUNT_BIN_EDGES = (
    100_000,
    500_000,
    1_000_000,
    2_000_000,
    5_000_000,
    10_000_000,
    20_000_000,
)


def compute_amount_drift(
    tables: Tables, recent_start: datetime, bin_edges: Sequence[int] = AMOUNT_BIN_EDGES
) -> DataFrame:
    """Compute the population stability index (PSI) of recent amounts against all earlier ones, per payment type.

    Bins include their upper edge. Add-one smoothing keeps the index finite when a bin is empty.
    By convention, a PSI above 0.1 indicates moderate drift and one above 0.25 significant drift.
    """
    bins = range(len(bin_edges) + 1)
    payments_df = read_deduplicated(
        tables, PAYMENT, "transaction_type", "amount", "transaction_date"
    )
    bin_counts_df = (
        payments_df.dropna(subset=["amount", "transaction_date"])
        .groupBy(
            "transaction_type",
            F.expr(
                f"if(transaction_date < {literal(recent_start)}, 'baseline', 'recent') AS period"
            ),
            F.expr(" + ".join(f"int(amount > {edge})" for edge in bin_edges)).alias(
                "band"
            ),
        )
        .agg(F.count("*").alias("payments"))
    )

    def build_count_sql(period: str, condition: str = "true") -> str:
        return f"sum(if(period = '{period}' AND {condition}, payments, 0))"

    def build_share_sql(period: str, bin_index: int) -> str:
        return f"(({build_count_sql(period, f'band = {bin_index}')} + 1) / ({build_count_sql(period)} + {len(bins)}))"

    share_exprs = [
        (build_share_sql("recent", bin_index), build_share_sql("baseline", bin_index))
        for bin_index in bins
    ]
    psi_sql = " + ".join(
        f"({recent} - {baseline}) * ln({recent} / {baseline})"
        for recent, baseline in share_exprs
    )
    return (
        bin_counts_df.groupBy("transaction_type")
        .agg(
            F.expr(build_count_sql("baseline")).alias("baseline_payments"),
            F.expr(build_count_sql("recent")).alias("recent_payments"),
            F.expr(psi_sql).alias("stability_index"),
        )
        .filter("baseline_payments > 0 AND recent_payments > 0")
    )
