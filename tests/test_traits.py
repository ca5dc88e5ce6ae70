"""Tests for payment features and the shuffle and write volume of the queries that use them."""

from datetime import timedelta
from random import Random

import pytest

from bankaudit.models import queries
from bankaudit.models.traits import PAYMENT_FEATURES, build_payment_features
from bankaudit.sources.parquet import ParquetTables
from tests.support import (
    NOON,
    make_bank_tables,
    row,
    collect_stage_metrics,
    values,
    write_bank,
)

NUM_PAYMENTS = 20_000


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write a large payments table with small dimension tables, so that payments dominate the I/O metrics."""
    rng, entity_ids = Random(0), range(1, 201)
    foreign_keys = ("account_id", "merchant_id", "device_id", "auth_log_id")
    payments = [
        row(
            key,
            amount=rng.randrange(10**7),
            transaction_date=NOON - timedelta(days=29 * rng.random()),
            **{column: rng.choice(entity_ids) for column in foreign_keys},
        )
        for key in range(NUM_PAYMENTS)
    ]
    customer_linked_rows = [row(key, customer_id=key) for key in entity_ids]
    return write_bank(
        tmp_path_factory.mktemp("busy"),
        payment_transaction=payments,
        merchant=[row(key, risk_score=key % 100) for key in entity_ids],
        **dict.fromkeys(
            ["bank_account", "device", "authentication_log"], customer_linked_rows
        ),
    )


def measure_bytes_written_per_payment(spark, query, data_dir):
    stages = collect_stage_metrics(spark, lambda: query(spark, data_dir).collect())
    return (
        sum(stage.shuffleWriteBytes() + stage.outputBytes() for stage in stages)
        / NUM_PAYMENTS
    )


def count_full_payment_shuffles(spark, query, data_dir):
    stages = collect_stage_metrics(spark, lambda: query(spark, data_dir).collect())
    return sum(stage.shuffleWriteRecords() >= NUM_PAYMENTS for stage in stages)


def test_velocity_deduplicates_payments_and_counts_hour_spanning_cutoff(spark):
    def make_payment(key, minutes, **overrides):
        return row(key, transaction_date=NOON + timedelta(minutes=minutes), **overrides)

    undated = [row(key, transaction_date=None) for key in (5, 6, 7)]
    payments = [
        make_payment(1, -120),
        make_payment(2, 10),
        make_payment(2, 10),
        make_payment(3, 40),
        make_payment(4, 50),
        *undated,
        make_payment(8, 10, account_id=None),
    ]
    features_df = build_payment_features(
        make_bank_tables(spark, payment_transaction=payments),
        NOON + timedelta(minutes=30),
    )
    (levels,) = (
        feature.levels
        for feature in PAYMENT_FEATURES
        if feature.name == "times_usual_pace"
    )
    assert [
        (past, levels[level_idx])
        for _, past, level_idx in values(
            features_df, "transaction_id", "past", "times_usual_pace"
        )
    ] == [
        (True, "under 1.5"),
        (True, "3 or more"),
        *[(False, "3 or more")] * 2,
        *[(None, "under 1.5")] * 3,
        (True, "other or unknown"),
    ]


def test_account_skew_handling_preserves_features(
    spark, spread_out, awkward_dir, monkeypatch
):
    tables = ParquetTables(spark, awkward_dir)
    cutoff = NOON - timedelta(minutes=30)
    expected = values(build_payment_features(tables, cutoff))
    monkeypatch.setattr("bankaudit.models.traits.BUSY_ACCOUNT", 2)
    assert values(build_payment_features(tables, cutoff)) == expected != []


def test_anomaly_scores_stay_within_write_budget_without_broadcasts(
    spark, spread_out, busy_dir
):
    assert (
        measure_bytes_written_per_payment(
            spark, queries.payment_anomaly_scores, busy_dir
        )
        < 230
    )


def test_fraud_scores_stay_within_write_budget_without_broadcasts(
    spark, spread_out, busy_dir
):
    assert (
        measure_bytes_written_per_payment(spark, queries.fraud_payment_scores, busy_dir)
        < 260
    )


def test_fraud_explanations_stay_within_write_budget_without_broadcasts(
    spark, spread_out, busy_dir
):
    assert (
        measure_bytes_written_per_payment(spark, queries.explain_fraud_scores, busy_dir)
        < 260
    )


def test_fraud_explanations_shuffle_all_payments_only_by_account_and_merchant(
    spark, spread_out, busy_dir
):
    assert (
        count_full_payment_shuffles(spark, queries.explain_fraud_scores, busy_dir) == 2
    )


def test_fraud_scores_label_payments_before_unpacking_feature_levels(
    spark, spread_out, busy_dir
):
    scores_df = queries.fraud_payment_scores(spark, busy_dir)
    shuffle_bytes = sum(
        stage.shuffleWriteBytes()
        for stage in collect_stage_metrics(spark, scores_df.collect)
    )
    assert shuffle_bytes / scores_df.count() < 25
