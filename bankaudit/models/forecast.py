"""Forecast hourly payment volume as a baseline for detecting unusually small or large batches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankaudit.functions.times import (
    DAY,
    HOUR,
    day_of,
    explode_hours,
    floor_time,
    timestamp_ntz_literal,
)
from bankaudit.operators.frames import read_deduplicated
from bankaudit.schema import PAYMENT, Tables
from bankaudit.sources.scratch import materialize

TRANSACTION_TYPES = list(PAYMENT.field("transaction_type").allowed)
FORECAST_KEYS = ["transaction_type", "payment_hour"]


def forecast_payment_volume(
    spark: SparkSession, tables: Tables, start: datetime, end: datetime
) -> DataFrame:
    """Return actual and expected payment counts by transaction type and hour from `start` to `end`.

    The forecast distributes the volume of the week before `start` by weekday, hour of day and type, using
    their shares of all history before `start`. Pooling keeps estimates stable for rare types and low-volume hours.
    """
    payments_df = read_deduplicated(
        tables, PAYMENT, "transaction_type", "transaction_date"
    )
    payments_df = payments_df.filter(F.col("transaction_type").isin(TRANSACTION_TYPES))
    hourly_payments = payments_df.groupBy(
        "transaction_type", floor_time("transaction_date", HOUR).alias("payment_hour")
    )
    hourly_payments = materialize(
        hourly_payments.agg(F.count("*").alias("payments")), "hourly-payments"
    )

    history_df = _with_calendar_features(
        hourly_payments.filter(F.col("payment_hour") < timestamp_ntz_literal(start))
    )
    last_week_volume = (
        history_df.filter(
            F.col("payment_hour") >= timestamp_ntz_literal(start - 7 * DAY)
        )
        .agg(F.sum("payments"))
        .scalar()
    )
    daily_df = history_df.groupBy("weekday", day_of("payment_hour")).agg(
        F.sum("payments").alias("payments")
    )
    # Weight each day by its payment count so that nearly empty days from outlier dates don't skew the mean.
    # Express the means as integer thousandths so that their sum is independent of aggregation order.
    weighted_daily_mean = F.expr(
        "sum(CAST(payments AS decimal(18)) * payments) * 1000 div sum(payments)"
    )
    factors = {
        "weekday": daily_df.groupBy("weekday").agg(
            weighted_daily_mean.alias("payments")
        ),
        "hour": history_df.groupBy("hour").agg(F.sum("payments").alias("payments")),
        "transaction_type": history_df.groupBy("transaction_type").agg(
            F.sum("payments").alias("payments")
        ),
    }

    grid_df = spark.range(1).select(
        F.explode(F.lit(TRANSACTION_TYPES)).alias("transaction_type")
    )
    grid_df = _with_calendar_features(
        grid_df.select("*", explode_hours(start, end).alias("payment_hour"))
    )
    expected_volume = last_week_volume
    for dimension, weights_df in factors.items():
        share = F.col("payments") / weights_df.agg(F.sum("payments")).scalar()
        grid_df = grid_df.join(
            weights_df.select(dimension, share.alias(f"{dimension}_share")),
            dimension,
            "left",
        )
        expected_volume *= F.col(f"{dimension}_share")
    return grid_df.join(hourly_payments, FORECAST_KEYS, "left").select(
        *FORECAST_KEYS,
        F.coalesce("payments", F.lit(0)).alias("actual_payments"),
        F.coalesce(expected_volume, F.lit(0.0)).alias("expected_payments"),
    )


def _with_calendar_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"weekday": F.weekday(day_of("payment_hour")), "hour": F.hour("payment_hour")}
    )
