"""Feature engineering for the payment and alert models. No feature depends on an alert's status.

Account baselines use only payments before `cutoff`, so the payments to be scored do not leak into a model
trained on earlier rows.

Joining a table that is too large to broadcast would reshuffle all payments. Instead, payments are written once,
bucketed by account, and account, device and auth log attributes are shuffled to those buckets. When payments must
be shuffled, their values are first reduced to feature levels and bit-packed into a single column, `levels`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankaudit.functions.times import (
    EPOCH,
    HOUR,
    day_of,
    elapsed,
    floor_time,
    timestamp_ntz_literal,
)
from bankaudit.models.scorecard import Feature
from bankaudit.operators.bitmaps import flag_membership, look_up_labels
from bankaudit.operators.frames import ENTRIES_PER_TASK, read_deduplicated
from bankaudit.operators.joins import join_parent, look_up
from bankaudit.schema import (
    ACCOUNT,
    ALERT,
    ALERT_TYPES,
    AUTH_LOG,
    DEVICE,
    MERCHANT,
    MERCHANT_CATEGORIES,
    PAYMENT,
    Tables,
)
from bankaudit.session import settings
from bankaudit.sources.buckets import BucketedTable
from bankaudit.sources.scratch import materialize, scratch_folder

BUSY_ACCOUNT = ENTRIES_PER_TASK // 10
"""Accounts with more payments than this are salted by hour to avoid skewed buckets."""

# Without this, Spark reshuffles a bucketed table when joining on its bucket key plus another column.
_BUCKETED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

_VALID_SCORE = "if(risk_score BETWEEN 0 AND 100, risk_score, NULL)"

_DEVICE_AND_LOG_FEATURES = (
    Feature.of_values("device_status", "device_status", DEVICE.field("status").allowed),
    Feature(
        "device_owner",
        {
            "customer": "device_owner = customer_id",
            "someone else": "device_owner <> customer_id",
        },
    ),
    Feature.of_values("auth_type", "auth_type", AUTH_LOG.field("auth_type").allowed),
    Feature.of_values("auth_status", "auth_status", AUTH_LOG.field("status").allowed),
)

PAYMENT_FEATURES = (
    Feature.of_bands(
        "amount",
        "amount",
        (500_000, 2_000_000, 5_000_000, 8_000_000, 10_000_000, 30_000_000),
    ),
    Feature.of_bands("times_usual_amount", "times_usual_amount", (0.5, 1.5, 4, 10)),
    Feature.of_bands("times_usual_pace", "times_usual_pace", (1.5, 2.2, 3)),
    Feature.of_bands("hour_of_day", "hour(transaction_date)", (1, 5, 6, 23)),
    Feature.of_values(
        "transaction_type",
        "transaction_type",
        PAYMENT.field("transaction_type").allowed,
    ),
    Feature.of_values("payment_status", "status", PAYMENT.field("status").allowed),
    Feature.of_values(
        "account_status", "account_status", ACCOUNT.field("status").allowed
    ),
    Feature.of_values("merchant_category", "category", MERCHANT_CATEGORIES),
    Feature.of_bands("merchant_risk", _VALID_SCORE, (20, 40, 60, 80)),
    *_DEVICE_AND_LOG_FEATURES,
)

_ALERT_ONLY_FEATURES = (
    Feature.of_bands("alert_score", _VALID_SCORE, (30, 45, 60, 75)),
    Feature.of_values("alert_kind", "alert_type", ALERT_TYPES),
    Feature.of_bands("alert_hour", "hour(alert_date)", (1, 6)),
    Feature.of_bands("customer_alerts_that_day", "alerts_that_day", (2, 3, 4, 8)),
    Feature.of_bands(
        "share_of_customer_alerts", "alerts_that_day / alerts", (0.15, 0.5, 1)
    ),
    *(
        replace(feature, name=f"alert_{feature.name}")
        for feature in _DEVICE_AND_LOG_FEATURES
    ),
)

ALERT_FEATURES = _ALERT_ONLY_FEATURES + PAYMENT_FEATURES

_LEVEL_BITS = max(len(feature.conditions) for feature in PAYMENT_FEATURES).bit_length()
_FEATURE_BIT_OFFSETS = {
    feature.name: (feature, index * _LEVEL_BITS)
    for index, feature in enumerate(PAYMENT_FEATURES)
}


def build_payment_features(
    tables: Tables, cutoff: datetime = datetime.max, **flags: DataFrame
) -> DataFrame:
    """Return deduplicated payments with their `PAYMENT_FEATURES`, read from a materialized table.

    `past` indicates whether the payment was made before `cutoff`, and is null if it has no date. Each entry in `flags`
    adds a column indicating whether that DataFrame contains the payment's `transaction_id`.
    """
    payments_df = _build_payment_velocity(tables, cutoff)
    encoded_df = _encode_payment_features(
        payments_df, _build_account_profiles(payments_df, tables), tables
    )
    for flag, members_df in flags.items():
        encoded_df = flag_membership(encoded_df, members_df, "transaction_id", flag)
    return _unpack_levels(encoded_df)


def alert_traits(tables: Tables, cutoff: datetime) -> DataFrame:
    """Return a materialized table of deduplicated alerts with their `alert_date`, `status` and `ALERT_FEATURES`."""
    alerts_df = read_deduplicated(tables, ALERT).withColumn("day", day_of("alert_date"))
    daily_counts_df = alerts_df.groupBy("customer_id", "day").agg(
        F.count("*").alias("alerts_that_day")
    )
    customer_totals_df = daily_counts_df.groupBy("customer_id").agg(
        F.sum("alerts_that_day").alias("alerts")
    )
    alerts_df = join_parent(
        join_parent(alerts_df, daily_counts_df, ["customer_id", "day"]),
        customer_totals_df,
        "customer_id",
    )
    alerts_df = _with_device(_with_auth_log(alerts_df, tables), tables).selectExpr(
        "alert_id",
        "alert_date",
        "status",
        "transaction_id",
        *(feature.sql for feature in _ALERT_ONLY_FEATURES),
    )
    alerted_ids_df = tables[ALERT.name].select("transaction_id").distinct()
    payments_df = _build_payment_velocity(tables, cutoff)
    alerted_payments_df = materialize(
        join_parent(payments_df, alerted_ids_df, "transaction_id", "left_semi"),
        "alerted-payments",
    )
    alerts_df = join_parent(
        alerts_df,
        _unpack_levels(
            _encode_payment_features(
                alerted_payments_df,
                _build_account_profiles(payments_df, tables),
                tables,
            )
        ),
        "transaction_id",
    )
    return materialize(
        alerts_df.fillna(
            {feature.name: len(feature.conditions) for feature in PAYMENT_FEATURES}
        ),
        "alert-traits",
    )


def _encode_payment_features(
    payments_df: DataFrame, accounts_df: DataFrame, tables: Tables
) -> DataFrame:
    """Pack the remaining features of the bucketed payments into `levels` and materialize the result.

    Only the distinct join keys per bucket key (`home`) are shuffled for each lookup. Merchants are joined directly,
    and last, when rows are narrowest, because an account may have nearly as many distinct merchants as payments.
    """

    def join_within_buckets(
        df: DataFrame, join_key: str, enrich: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        keys_df = payments_df.select("home", join_key).dropna().distinct()
        return df.join(enrich(keys_df), [join_key, "home"], "left")

    df = join_within_buckets(
        payments_df,
        "account_id",
        lambda keys_df: join_parent(keys_df, accounts_df, "account_id"),
    ).selectExpr(
        "*",
        "double(amount) / usual_amount AS times_usual_amount",
        "pace / usual_pace AS times_usual_pace",
    )
    df = _pack_levels(
        df, "amount", "times_usual_amount", "times_usual_pace", "account_status"
    )
    df = join_within_buckets(
        df, "device_id", lambda keys_df: _with_device(keys_df, tables)
    )
    df = _pack_levels(df, "device_status", "device_owner")
    df = join_within_buckets(
        df, "auth_log_id", lambda keys_df: _with_auth_log(keys_df, tables)
    )
    df = _pack_levels(df, "auth_type", "auth_status").select(
        "transaction_id", "merchant_id", "past", "levels"
    )
    df = _pack_levels(
        look_up(df, tables, MERCHANT, "category", "risk_score"),
        "merchant_category",
        "merchant_risk",
    )
    with settings(payments_df.sparkSession, _BUCKETED_JOIN_CONF):
        return materialize(
            df.select("transaction_id", "past", "levels"), "payment-levels"
        )


def _unpack_levels(df: DataFrame) -> DataFrame:
    """Replace the bit-packed `levels` column with one column per payment feature."""
    unpack_exprs = (
        f"int((levels >> {offset}) & {2**_LEVEL_BITS - 1}) AS {name}"
        for name, (_, offset) in _FEATURE_BIT_OFFSETS.items()
    )
    return df.selectExpr("*", *unpack_exprs).drop("levels")


def _pack_levels(df: DataFrame, *feature_names: str) -> DataFrame:
    """Bit-pack the given payment features into `levels` so later shuffles can omit their source columns."""
    pack_exprs = (
        f"shiftleft(bigint({feature.level_sql}), {offset})"
        for feature, offset in map(_FEATURE_BIT_OFFSETS.get, feature_names)
    )
    return df.withColumn("levels", F.expr(" | ".join(["levels", *pack_exprs])))


def _with_auth_log(df: DataFrame, tables: Tables) -> DataFrame:
    auth_logs_df = tables[AUTH_LOG.name].selectExpr(
        "auth_log_id", "auth_type", "status AS auth_status"
    )
    return look_up_labels(df, auth_logs_df, "auth_log_id")


def _with_device(df: DataFrame, tables: Tables) -> DataFrame:
    return look_up(
        df, tables, DEVICE, device_status="status", device_owner="customer_id"
    )


def _build_payment_velocity(tables: Tables, cutoff: datetime) -> DataFrame:
    """Deduplicate payments and add `pace` (payment count per account-hour) and `opens_hour` (first in that hour).

    The table is bucketed by `home`, normally the account id. Skewed accounts are salted by hour, or by transaction id
    for undated payments. Payments with no account are also salted by transaction id. Duplicates share a bucket key,
    as do payments in the same account-hour, so a single shuffle covers deduplication, counting and bucketing.
    """
    df = tables[PAYMENT.name]
    spark = df.sparkSession
    num_buckets = max(
        ceil(df.count() / ENTRIES_PER_TASK), spark.sparkContext.defaultParallelism
    )
    skewed_accounts_df = (
        df.groupBy("account_id")
        .agg((F.count("*") > BUSY_ACCOUNT).alias("busy"))
        .filter("busy")
    )
    # Small enough to broadcast: at most one account id per `BUSY_ACCOUNT` payments.
    df = df.join(
        F.broadcast(materialize(skewed_accounts_df, "busy-accounts")),
        "account_id",
        "left",
    )
    epoch_hour = elapsed(
        timestamp_ntz_literal(EPOCH), floor_time("transaction_date", HOUR), HOUR
    )
    salt = F.expr(
        "if(account_id IS NULL OR transaction_date IS NULL, xxhash64(transaction_id), NULL)"
    )
    salted_key = F.when(
        F.expr("busy OR account_id IS NULL"), F.xxhash64("account_id", epoch_hour, salt)
    )
    df = df.withColumns(
        {"home": F.coalesce(salted_key, "account_id"), "levels": F.lit(0)}
    )

    base_cols = [
        "transaction_id",
        "home",
        "account_id",
        "merchant_id",
        "device_id",
        "auth_log_id",
        "amount",
        "levels",
    ]
    df = _pack_levels(df, "hour_of_day", "transaction_type", "payment_status").select(
        *base_cols, "transaction_date"
    )
    df = (
        df.repartition(num_buckets, "home")
        .distinct()
        .withColumns({"hour": epoch_hour, "apart": salt})
    )
    hour_window = Window.partitionBy("home", "account_id", "hour", "apart").orderBy(
        "transaction_date"
    )
    hourly_count = F.count("*").over(
        hour_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    velocity_df = df.select(
        *base_cols,
        (F.col("transaction_date") < timestamp_ntz_literal(cutoff)).alias("past"),
        F.when(F.isnull("apart"), hourly_count).otherwise(1).alias("pace"),
        (F.row_number().over(hour_window) == 1).alias("opens_hour"),
    )
    path = f"{scratch_folder(spark, 'paced-payments')}/rows"
    bucketed_table = BucketedTable(
        spark, path, ", ".join(map(" ".join, velocity_df.dtypes)), ["home"], num_buckets
    )
    bucketed_table.write(velocity_df)
    return bucketed_table.read()


def _build_account_profiles(payments_df: DataFrame, tables: Tables) -> DataFrame:
    """Return each paying account's owner, status, geometric mean amount and payments per active hour."""
    # Sum the logarithms as integer thousandths so the result is independent of summation order.
    log_sum_sql = "sum(floor(1000 * ln(amount))) FILTER (WHERE past)"
    baselines_df = payments_df.groupBy("account_id").agg(
        F.expr(
            f"exp(try_divide({log_sum_sql}, count_if(past AND amount > 0)) / 1000) AS usual_amount"
        ),
        F.expr(
            "coalesce(try_divide(count_if(past), count_if(past AND opens_hour)), 1) AS usual_pace"
        ),
    )
    return look_up(
        baselines_df, tables, ACCOUNT, "customer_id", account_status="status"
    )
