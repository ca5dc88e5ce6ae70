"""Supervised fraud and alert triage scoring, and unsupervised payment anomaly detection."""

from __future__ import annotations

from datetime import datetime
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankaudit.audit.facts import CONFIRMED, DISMISSED, confirmed_fraud
from bankaudit.functions.logic import is_true
from bankaudit.functions.times import timestamp_ntz_literal
from bankaudit.models.scorecard import Scorecard, count_rows_by_level, level_lookup_sql
from bankaudit.models.traits import (
    ALERT_FEATURES,
    PAYMENT_FEATURES,
    alert_traits,
    build_payment_features,
)
from bankaudit.operators.ordered import is_among_highest
from bankaudit.schema import Tables
from bankaudit.sources import files
from bankaudit.sources.parquet import save, table_path
from bankaudit.sources.scratch import materialize


def predict_fraud_scores(tables: Tables, cutoff: datetime, model_dir: str) -> DataFrame:
    """Train on payments before `cutoff` and predict the fraud probability of each later payment."""
    scorecard, scoring_df = _train_or_load_scorecard(tables, cutoff, model_dir)
    return scoring_df.select(
        "transaction_id", "is_fraud", scorecard.probability().alias("fraud_score")
    )


def fraud_reasons(
    tables: Tables, cutoff: datetime, model_dir: str, min_score: float, num_reasons: int
) -> DataFrame:
    """Return the `num_reasons` features that raise the fraud score most for each payment scoring at least `min_score`.

    `odds_factor` is the odds multiplier for the payment's feature level, relative to an average payment.
    Uses the model saved in `model_dir` (see `predict_fraud_scores`), training one only if none exists.
    """
    scorecard, scoring_df = _train_or_load_scorecard(
        tables, cutoff, model_dir, reuse=True
    )
    return (
        scoring_df.withColumn("fraud_score", scorecard.probability())
        .filter(F.col("fraud_score") >= min_score)
        .select(
            "transaction_id",
            "fraud_score",
            F.posexplode(scorecard.reasons(num_reasons)).alias("position", "reason"),
        )
        .selectExpr(
            "transaction_id",
            "fraud_score",
            "position + 1 AS reason_rank",
            "reason.trait",
            "reason.level",
            "exp(reason.points) AS odds_factor",
        )
    )


def predict_triage_scores(tables: Tables, cutoff: datetime) -> DataFrame:
    """Train on investigated alerts raised before `cutoff` and predict the confirmation probability of all others."""
    label = F.when(
        F.col("status").isin(CONFIRMED, DISMISSED), F.col("status") == CONFIRMED
    )
    alerts_df = alert_traits(tables, cutoff).withColumn("is_confirmed", label)
    is_training = F.isnotnull("is_confirmed") & is_true(
        F.col("alert_date") < timestamp_ntz_literal(cutoff)
    )
    scorecard = Scorecard.fit(
        alerts_df.filter(is_training), ALERT_FEATURES, "is_confirmed"
    )
    return alerts_df.filter(~is_training).select(
        "alert_id", "is_confirmed", scorecard.probability().alias("triage_score")
    )


def compute_anomaly_scores(tables: Tables, flag_one_in: int = 100) -> DataFrame:
    """Score each payment by the summed negative log frequency of its feature levels, and flag the top scores.

    This is the histogram-based outlier score (HBOS) of Goldstein and Dengel (2012). Alerts are not read.
    Ties are broken by lowest ID.
    """
    payments_df = build_payment_features(tables)
    histograms = count_rows_by_level(payments_df, PAYMENT_FEATURES)
    row_count = int(histograms[0].sum())
    score_terms = [
        level_lookup_sql(feature.name, np.log((row_count + 1) / (counts + 1)))
        for feature, counts in zip(PAYMENT_FEATURES, histograms)
    ]
    scored_df = payments_df.selectExpr(
        "transaction_id", f"{' + '.join(score_terms)} AS anomaly_score"
    )
    is_flagged = is_among_highest(
        scored_df,
        "anomaly_score",
        "transaction_id",
        ceil(row_count / flag_one_in),
        row_count,
    )
    return scored_df.withColumn("is_flagged", is_flagged)


def _train_or_load_scorecard(
    tables: Tables, cutoff: datetime, model_dir: str, reuse: bool = False
) -> tuple[Scorecard, DataFrame]:
    """Return the saved payment scorecard, training it first unless reused, and the labelled payments from `cutoff` on."""
    confirmed_df = materialize(confirmed_fraud(tables, "transaction_id"), "confirmed")
    payments_df = build_payment_features(tables, cutoff, is_fraud=confirmed_df)
    is_training = F.col("past")
    spark = payments_df.sparkSession
    path = table_path(model_dir, "fraud_scorecard")
    if not (reuse and files.exists(spark, f"{path}/_SUCCESS")):
        save(
            Scorecard.fit(
                payments_df.filter(is_training), PAYMENT_FEATURES, "is_fraud"
            ).to_frame(spark),
            path,
        )
    return Scorecard.load(spark, path), payments_df.filter(~is_training)
