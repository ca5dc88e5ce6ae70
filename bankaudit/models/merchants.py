"""Estimate merchant risk scores to replace invalid scores and identify stale ones."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankaudit.audit.facts import CONFIRMED
from bankaudit.concurrency import map_concurrently
from bankaudit.functions.quoting import literal
from bankaudit.operators.frames import read_deduplicated
from bankaudit.schema import ALERT, MERCHANT, MERCHANT_CATEGORIES, PAYMENT, Tables
from bankaudit.sources.scratch import materialize

RISK_INDICATORS = ["declined", "confirmed_fraud", "merchant_alert"]
CATEGORY_FLAGS = {
    f"is_{category.lower()}": category for category in MERCHANT_CATEGORIES
}
FEATURES = [*RISK_INDICATORS, "evidence", *CATEGORY_FLAGS]
LOWEST_SCORE, HIGHEST_SCORE = MERCHANT.field("risk_score").bounds

PRIOR_PAYMENTS = 100
"""Smoothing pseudocount added to each merchant's payment count, since rates from small samples are unreliable."""


def estimate_merchant_risk(tables: Tables, num_folds: int = 5) -> DataFrame:
    """Return each merchant's `valid_score`, if any, and an `estimated_score` based on its category and payments.

    Estimates are out-of-fold predictions: each fold is scored by a ridge regression trained on the other
    folds, so a merchant's own score cannot leak into its estimate.
    """
    merchants_df = materialize(
        _build_features(tables).withColumn(
            "fold", F.pmod(F.hash("merchant_id"), num_folds)
        ),
        "merchants",
    )
    labelled_df = merchants_df.filter("valid_score IS NOT NULL")
    labelled_folds = {
        row.fold for row in labelled_df.select("fold").distinct().collect()
    }

    def fit_fold_formula(fold: int) -> str:
        return (
            _fit_regression_sql(labelled_df.filter(F.col("fold") != fold))
            if labelled_folds - {fold}
            else "0D"
        )

    formulas = map_concurrently(
        merchants_df.sparkSession, fit_fold_formula, range(num_folds)
    )
    estimate = F.array(*map(F.expr, formulas))[F.col("fold")]
    clamped_estimate = F.least(
        F.greatest(estimate, F.lit(LOWEST_SCORE)), F.lit(HIGHEST_SCORE)
    )
    return merchants_df.select(
        "merchant_id", "valid_score", clamped_estimate.alias("estimated_score")
    )


def _fit_regression_sql(training_df: DataFrame) -> str:
    """Fit a ridge regression and return it as SQL. Rounding to six decimals masks noise from summation order."""
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        training_df
    )
    model = LinearRegression(labelCol="valid_score", regParam=0.1, solver="normal").fit(
        assembled_df
    )
    terms = [
        f"{weight:.6f}D * {feature}"
        for feature, weight in zip(FEATURES, model.coefficients)
    ]
    return " + ".join([f"{model.intercept:.6f}D", *terms])


def _build_features(tables: Tables) -> DataFrame:
    alert_flags_df = (
        tables[ALERT.name]
        .groupBy("transaction_id")
        .agg(
            F.bool_or(F.col("status") == CONFIRMED).alias("confirmed_fraud"),
            F.bool_or(F.col("alert_type") == "High-Risk Merchant").alias(
                "merchant_alert"
            ),
        )
    )
    payment_stats_df = (
        read_deduplicated(tables, PAYMENT, "merchant_id", "status")
        .withColumn("declined", F.col("status") == "Declined")
        .join(alert_flags_df, "transaction_id", "left")
        .groupBy("merchant_id")
        .agg(
            *(
                F.expr(
                    f"count_if({indicator}) / (count(*) + {PRIOR_PAYMENTS}) AS {indicator}"
                )
                for indicator in RISK_INDICATORS
            ),
            F.expr(f"count(*) / (count(*) + {PRIOR_PAYMENTS}) AS evidence"),
        )
    )
    merchants_df = tables[MERCHANT.name].selectExpr(
        "merchant_id",
        f"if(risk_score BETWEEN {LOWEST_SCORE} AND {HIGHEST_SCORE}, risk_score, NULL) AS valid_score",
        *(
            f"double(category <=> {literal(category)}) AS {flag}"
            for flag, category in CATEGORY_FLAGS.items()
        ),
    )
    return merchants_df.join(payment_stats_df, "merchant_id", "left").fillna(
        0.0, FEATURES
    )
