"""Run models on a directory of Parquet tables. Without `output_dir`, saved models go to a scratch directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bankaudit.functions.times import DAY
from bankaudit.models import forecast, fraud, merchants, patterns, segments
from bankaudit.policy import DEFAULT_AS_OF
from bankaudit.sources.parquet import ParquetTables
from bankaudit.sources.scratch import scratch_folder

SCORED_PERIOD = 9 * DAY
"""Length of the scoring window before `as_of`. The fraud models train on all earlier data."""


def fraud_payment_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a fraud model using confirmed alerts as labels, save it, and score recent payments."""
    model_dir = output_dir or scratch_folder(spark, "model")
    return fraud.predict_fraud_scores(
        ParquetTables(spark, data_dir), as_of - SCORED_PERIOD, model_dir
    )


def explain_fraud_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    min_score: float = 0.1,
    reasons: int = 3,
    as_of: datetime = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the top reasons for each high fraud score, reusing the model in `output_dir` if one exists."""
    model_dir = output_dir or scratch_folder(spark, "model")
    return fraud.fraud_reasons(
        ParquetTables(spark, data_dir),
        as_of - SCORED_PERIOD,
        model_dir,
        min_score,
        reasons,
    )


def alert_triage_scores(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Predict the confirmation probability of each open or recent alert so investigators can prioritize them."""
    return fraud.predict_triage_scores(
        ParquetTables(spark, data_dir), as_of - SCORED_PERIOD
    )


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each payment and flag the top 1%."""
    return fraud.compute_anomaly_scores(ParquetTables(spark, data_dir))


def fraud_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment feature combinations that are frequent in confirmed fraud, with their lift."""
    return patterns.mine_fraud_patterns(ParquetTables(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by their mix of payment types and high-value payments."""
    return segments.segment_customers(ParquetTables(spark, data_dir))


def merchant_risk_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each merchant's risk score from its category and payment history."""
    return merchants.estimate_merchant_risk(ParquetTables(spark, data_dir))


def payment_volume_forecast(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the last week's payment counts by type and hour, alongside a forecast based on earlier weeks."""
    return forecast.forecast_payment_volume(
        spark, ParquetTables(spark, data_dir), as_of - 7 * DAY, as_of
    )
