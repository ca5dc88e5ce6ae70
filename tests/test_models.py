"""Evaluate models on held-out data and check for target leakage."""

from datetime import datetime
from itertools import product
from math import ceil, log
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from bankaudit.models import forecast, fraud, merchants, queries, segments
from bankaudit.models.scorecard import Scorecard, Feature
from bankaudit.operators.frames import create_local_df
from bankaudit.schema import BANK_TABLES
from bankaudit.session import settings
from bankaudit.sources.parquet import ParquetTables, table_path
from tests.support import AS_OF, run_duckdb_query, row, values, write_bank

CUTOFF = datetime(2024, 1, 22)
LAST_WEEK = datetime(2024, 1, 24)


@pytest.fixture
def rearranged(spark, sample_dir):
    """Return the sample tables with different partitioning and row order."""
    return {
        name: df.repartition(5) for name, df in ParquetTables(spark, sample_dir).items()
    }


@pytest.fixture(scope="module")
def single_row_dir(tmp_path_factory):
    return write_bank(
        tmp_path_factory.mktemp("single"),
        **{table.name: [row(1)] for table in BANK_TABLES},
    )


def compute_roc_auc(labels, scores):
    labels = np.array(labels, dtype=bool)
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_scorecard_recovers_known_odds(spark):
    feature = Feature.of_bands("size", "number", (10, 20))
    examples = (
        [(5, True)] * 100
        + [(5, False)] * 900
        + [(10, True)] * 500
        + [(10, False)] * 500
    )
    df = create_local_df(spark, examples, "number int, label boolean").selectExpr(
        feature.sql, "label"
    )
    model = Scorecard.fit(df, [feature], "label")
    assert list(model.points["size"]) == [
        "under 10",
        "10 to under 20",
        "20 or more",
        "other or unknown",
    ]
    assert model.points["size"]["10 to under 20"] - model.points["size"][
        "under 10"
    ] == pytest.approx(log(9), abs=0.05)
    assert values(
        df.select(model.probability().alias("p")).distinct(), "p"
    ) == pytest.approx([0.1, 0.5], abs=0.01)


@pytest.mark.parametrize("seed", [3, 9, 15])
def test_scorecard_is_numerically_stable_on_skewed_conflicting_patterns(spark, seed):
    rng, patterns = Random(seed), []
    for levels in product(range(4), repeat=3):
        if rng.random() < 0.5:
            example_count = int(10 ** rng.uniform(0, rng.choice([1, 3, 7])))
            patterns.append(
                (
                    *levels,
                    example_count,
                    int(example_count * rng.choice([0, 0, 0, 1, 0.01, 0.5])),
                )
            )
    counts_df = create_local_df(
        spark, patterns, "a int, b int, c int, examples long, positives long"
    ).coalesce(1)
    model = Scorecard.fit_patterns(
        counts_df, [Feature.of_bands(name, name, (1, 2, 3)) for name in "abc"]
    )
    predicted, actual = counts_df.select(
        F.sum(model.probability() * F.col("examples")), F.sum("positives")
    ).first()
    assert predicted == pytest.approx(actual, rel=0.01)


def test_fraud_scores_rank_holdout_fraud_without_target_leakage(
    spark, sample_dir, rearranged, tmp_path
):
    scored = values(queries.fraud_payment_scores(spark, sample_dir))
    transaction_ids, labels, scores = zip(*scored)
    assert list(zip(transaction_ids, labels)) == run_duckdb_query(
        sample_dir,
        f"""SELECT DISTINCT transaction_id,
            EXISTS (FROM fraud_alert WHERE transaction_id = p.transaction_id AND status = 'Resolved')
        FROM payment_transaction p WHERE transaction_date >= '{CUTOFF}' ORDER BY 1""",
    )
    assert compute_roc_auc(labels, scores) >= 0.88

    holdout_df = rearranged["payment_transaction"].where(
        f"transaction_date >= '{CUTOFF}'"
    )
    rearranged["fraud_alert"] = rearranged["fraud_alert"].join(
        holdout_df, "transaction_id", "left_anti"
    )
    assert values(fraud.predict_fraud_scores(rearranged, CUTOFF, str(tmp_path))) == [
        (transaction_id, False, score) for transaction_id, _, score in scored
    ]


def test_fraud_model_training_ignores_payments_after_cutoff(spark, tiny_dir, tmp_path):
    tables = dict(ParquetTables(spark, tiny_dir))
    pre_cutoff = tables | {
        "payment_transaction": tables["payment_transaction"].where(
            f"transaction_date < '{CUTOFF}'"
        )
    }
    models = []
    for input_tables in (tables, pre_cutoff):
        fraud.predict_fraud_scores(input_tables, CUTOFF, str(tmp_path))
        models.append(
            Scorecard.load(spark, table_path(str(tmp_path), "fraud_scorecard"))
        )
    assert models[0] == models[1]


def test_fraud_explanations_list_top_contributions_of_saved_model(
    spark, sample_dir, tmp_path
):
    reasons = values(
        queries.explain_fraud_scores(spark, sample_dir, output_dir=str(tmp_path))
    )
    model = Scorecard.load(spark, table_path(str(tmp_path), "fraud_scorecard"))
    flagged_df = queries.fraud_payment_scores(spark, sample_dir).where(
        "fraud_score >= 0.1"
    )
    assert (
        [r[:2] for r in reasons if r[2] == 1]
        == values(flagged_df, "transaction_id", "fraud_score")
        != []
    )
    for (_, _, rank, feature, level, odds_ratio), previous in zip(
        reasons, [None, *reasons]
    ):
        assert (
            log(odds_ratio) == pytest.approx(model.points[feature][level])
            and odds_ratio > 1
        )
        assert rank == 1 or (rank == previous[2] + 1 <= 3 and odds_ratio <= previous[5])


def test_triage_scores_rank_confirmed_alerts_without_target_leakage(
    spark, sample_dir, rearranged
):
    scored = values(queries.alert_triage_scores(spark, sample_dir))
    assert (
        compute_roc_auc(*zip(*(alert[1:] for alert in scored if alert[1] is not None)))
        >= 0.82
    )

    masked_status = F.expr(f"if(alert_date < '{CUTOFF}', status, 'Open')")
    rearranged["fraud_alert"] = rearranged["fraud_alert"].withColumn(
        "status", masked_status
    )
    assert values(fraud.predict_triage_scores(rearranged, CUTOFF)) == [
        (key, None, score) for key, _, score in scored
    ]


def test_anomaly_scores_detect_fraud_without_labels_and_flag_top_one_percent(
    spark, sample_dir, rearranged
):
    scored = values(queries.payment_anomaly_scores(spark, sample_dir))
    fraud_ids = {
        key
        for (key,) in run_duckdb_query(
            sample_dir,
            "SELECT transaction_id FROM fraud_alert WHERE status = 'Resolved'",
        )
    }
    assert (
        compute_roc_auc(
            [key in fraud_ids for key, _, _ in scored],
            [score for _, score, _ in scored],
        )
        >= 0.75
    )
    flags = [flag for _, _, flag in sorted(scored, key=lambda payment: -payment[1])]
    assert flags == [rank < ceil(len(scored) / 100) for rank in range(len(scored))]

    del rearranged["fraud_alert"]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert values(fraud.compute_anomaly_scores(rearranged)) == scored


def test_customer_segments_are_compact_and_deterministic(spark, sample_dir, rearranged):
    customers = values(queries.customer_segments(spark, sample_dir))
    features = np.array([record[1:6] for record in customers])
    labels = np.array([record[6] for record in customers])
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    assert ((features - centroids[labels]) ** 2).sum() <= 0.45 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).all()
    assert values(segments.segment_customers(rearranged)) == customers


def test_customer_profiles_are_normalized_by_total_payment_count(spark, awkward_dir):
    predicates = [
        *(f"transaction_type = '{txn_type}'" for txn_type in segments.PROFILED_TYPES),
        "amount > 10000000",
    ]
    assert values(
        queries.customer_segments(spark, awkward_dir).drop("segment")
    ) == run_duckdb_query(
        awkward_dir,
        f"""SELECT customer_id, {', '.join(f'count(*) FILTER ({predicate}) / count(*)' for predicate in predicates)}
        FROM (SELECT DISTINCT * FROM payment_transaction)
        JOIN bank_account USING (account_id) JOIN bank_customer USING (customer_id) GROUP BY 1 ORDER BY 1""",
    )


def test_merchant_risk_estimates_beat_mean_baseline_without_target_leakage(
    spark, sample_dir, rearranged
):
    predictions = values(queries.merchant_risk_estimates(spark, sample_dir))
    scores, estimates = np.array(
        [merchant[1:] for merchant in predictions if merchant[1] is not None]
    ).T
    assert abs(scores - estimates).mean() <= 0.8 * abs(scores - scores.mean()).mean()

    merchant_id, _, estimate = predictions[0]
    rearranged["merchant"] = rearranged["merchant"].withColumn(
        "risk_score", F.expr(f"if(merchant_id = {merchant_id}, 100, risk_score)")
    )
    assert values(merchants.estimate_merchant_risk(rearranged))[0] == (
        merchant_id,
        100,
        estimate,
    )


def test_volume_forecast_beats_mean_baseline_without_target_leakage(
    spark, sample_dir, rearranged
):
    predictions = queries.payment_volume_forecast(spark, sample_dir).collect()
    hourly_counts = run_duckdb_query(
        sample_dir,
        """SELECT transaction_type, date_trunc('hour', transaction_date), count(DISTINCT transaction_id)
        FROM payment_transaction WHERE transaction_date IS NOT NULL GROUP BY ALL""",
    )
    actual = {(txn_type, hour): count for txn_type, hour, count in hourly_counts}
    baseline = {
        txn_type: sum(
            n
            for row_type, hour, n in hourly_counts
            if row_type == txn_type and hour < LAST_WEEK
        )
        / (23 * 24)
        for txn_type in forecast.TRANSACTION_TYPES
    }
    assert len({pred[:2] for pred in predictions}) == 840
    assert all(pred.actual_payments == actual.get(pred[:2], 0) for pred in predictions)
    abs_error = sum(
        abs(pred.actual_payments - pred.expected_payments) for pred in predictions
    )
    assert abs_error <= 0.6 * sum(
        abs(pred.actual_payments - baseline[pred.transaction_type])
        for pred in predictions
    )

    rearranged["payment_transaction"] = rearranged["payment_transaction"].where(
        f"transaction_date < '{LAST_WEEK}'"
    )
    forecast_df = forecast.forecast_payment_volume(spark, rearranged, LAST_WEEK, AS_OF)
    assert values(forecast_df) == sorted(
        (*pred[:2], 0, pred.expected_payments) for pred in predictions
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir", "single_row_dir"])
@pytest.mark.parametrize(
    ("query", "score", "highest", "expected_rows"),
    [
        (
            queries.fraud_payment_scores,
            "fraud_score",
            1,
            f"count(DISTINCT transaction_id) FROM payment_transaction WHERE transaction_date >= '{CUTOFF}'",
        ),
        (
            queries.alert_triage_scores,
            "triage_score",
            1,
            "count(DISTINCT alert_id) FROM fraud_alert",
        ),
        (
            queries.payment_anomaly_scores,
            "anomaly_score",
            1000,
            "count(DISTINCT transaction_id) FROM payment_transaction",
        ),
        (
            queries.merchant_risk_estimates,
            "estimated_score",
            100,
            "count(*) FROM merchant",
        ),
        (queries.payment_volume_forecast, "expected_payments", 1000, "840"),
        (
            queries.customer_segments,
            "segment",
            4,
            """count(DISTINCT customer_id) FROM bank_customer
            JOIN bank_account USING (customer_id) JOIN payment_transaction USING (account_id)""",
        ),
    ],
)
def test_models_score_every_row_despite_missing_data(
    spark, request, folder, query, score, highest, expected_rows
):
    folder = request.getfixturevalue(folder)
    scores = values(query(spark, folder), score)
    assert [(len(scores),)] == run_duckdb_query(folder, f"SELECT {expected_rows}")
    assert all(0 <= value <= highest for value in scores)
