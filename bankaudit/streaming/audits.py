"""Streaming jobs that apply the three risk rules to incoming payments."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from bankaudit.audit.facts import (
    SPENDING_MEASURES,
    aggregate_by_registered_customer,
    untrusted_devices,
    with_spending_measures,
)
from bankaudit.concurrency import run_concurrently
from bankaudit.functions.logic import is_true
from bankaudit.functions.money import money_total
from bankaudit.functions.times import DAY, HOUR, day_of, floor_time, interval
from bankaudit.operators.frames import aggregate, repartition_by_key, union_all
from bankaudit.operators.joins import join_parent
from bankaudit.operators.pruning import build_range_predicate
from bankaudit.policy import DEFAULT_POLICY, AuditPolicy
from bankaudit.schema import (
    AUTH_LOG,
    DATE,
    ID,
    MONEY,
    MONEY_TOTAL,
    PAYMENT,
    TEXT,
    TIME,
    Tables,
    build_struct_type,
)
from bankaudit.sources.commits import AppendTable, KeyedTable
from bankaudit.sources.scratch import materialize
from bankaudit.streaming.base import Journal, StreamJob, add_to_totals, get_date_bounds


class HighValueMonitor(StreamJob):
    """Flags high-value payments whose strong auth log doesn't arrive within `grace_period` before or after them.

    Each stream must be ordered by `loaded_at`, but either may lag the other. A payment stays pending until it is
    matched or the auth log watermark passes its deadline. Overdue payments are added to `findings` once and never retracted.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        grace_period: timedelta = DAY,
        policy: AuditPolicy = DEFAULT_POLICY,
    ):
        super().__init__(spark, state_dir)
        self._grace = grace_period
        self._policy = policy
        payment_fields = {
            "transaction_id": ID,
            "amount": MONEY,
            "auth_log_id": ID,
            "loaded_at": TIME,
        }
        self.findings = AppendTable(
            spark, f"{state_dir}/findings", build_struct_type(**payment_fields)
        )
        self._uncleared = AppendTable(
            spark,
            f"{state_dir}/uncleared",
            build_struct_type(**payment_fields, overdue=BooleanType()),
        )
        self._log_clock = AppendTable(
            spark, f"{state_dir}/log_clock", build_struct_type(loaded_at=TIME)
        )
        self._payments = Journal.of(self, PAYMENT, "amount", "auth_log_id", "loaded_at")
        self._strong_logs = Journal.of(self, AUTH_LOG, "loaded_at")

    @staticmethod
    def merge_streams(payments_df: DataFrame, logs_df: DataFrame) -> DataFrame:
        """Union payments and auth logs into the job's input stream. Log rows have a null `transaction_id`."""
        payments_df = payments_df.select(
            "transaction_id", "amount", "auth_log_id", "loaded_at"
        )
        return union_all(
            [payments_df, logs_df.select("auth_log_id", "auth_type", "loaded_at")]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        logs_df = batch_df.filter("transaction_id IS NULL")
        previous_watermark_df = self._log_clock.read_commits(
            self._log_clock.commits(before=batch_id)[-1:]
        )
        log_times_df = logs_df.select("loaded_at").union(
            previous_watermark_df.select("loaded_at")
        )
        new_payments_df, _, watermark_df = run_concurrently(
            self.spark,
            lambda: self._payments.take(
                batch_df.filter(self._policy.is_high_value()), batch_id
            ),
            lambda: self._strong_logs.take(
                logs_df.filter(self._policy.is_strong()), batch_id
            ),
            lambda: self._log_clock.append(
                log_times_df.agg(F.max("loaded_at").alias("loaded_at")), batch_id
            ),
        )
        payments_df = new_payments_df.drop("day").unionByName(
            self.waiting(before=batch_id)
        )
        within_grace_period = F.abs(
            F.col("log_loaded_at") - F.col("loaded_at")
        ) <= interval(self._grace)
        unmatched_df = join_parent(
            payments_df, self._logs_near(payments_df), "auth_log_id"
        ).filter(~is_true(within_grace_period))

        past_deadline = watermark_df.agg(F.max("loaded_at")).scalar() > F.col(
            "loaded_at"
        ) + interval(self._grace)
        unmatched_df = unmatched_df.withColumn(
            "overdue", F.isnull("auth_log_id") | is_true(past_deadline)
        )
        self.findings.append(
            self._uncleared.append(unmatched_df, batch_id).filter("overdue"), batch_id
        )

    def waiting(self, before: int | None = None) -> DataFrame:
        """Return pending payments whose auth log may still arrive."""
        latest_df = self._uncleared.read_commits(self.findings.commits(before)[-1:])
        return latest_df.filter("NOT overdue").select(*self.findings.schema.names)

    def result(self) -> DataFrame:
        return self.findings.read().unionByName(self.waiting())

    def _logs_near(self, payments_df: DataFrame) -> DataFrame:
        """Read the strong auth logs, pruning days that are too early to match any of the given payments."""
        logs_df = self._strong_logs.rows.read()
        if min_loaded_at := payments_df.agg(F.min("loaded_at")).first()[0]:
            logs_df = logs_df.filter(
                F.col("day") >= (min_loaded_at - self._grace).date()
            )
        return logs_df.select("auth_log_id", F.col("loaded_at").alias("log_loaded_at"))


class UntrustedDeviceTotals(StreamJob):
    """Maintains the payment count, total amount and first and last payment times for each untrusted device."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        tables: Tables,
        policy: AuditPolicy = DEFAULT_POLICY,
    ):
        super().__init__(spark, state_dir)
        self._devices = untrusted_devices(tables, policy)
        self._journal = Journal.of(
            self, PAYMENT, "device_id", "amount", "transaction_date"
        )
        schema = build_struct_type(
            device_id=ID,
            device_status=TEXT,
            payments=ID,
            total_amount=MONEY_TOTAL,
            first_payment_at=TIME,
            last_payment_at=TIME,
        )
        self._totals = KeyedTable(
            spark, f"{state_dir}/totals", schema, ["device_id", "device_status"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_payments_df = self._journal.take(
            join_parent(batch_df, self._devices, "device_id", "left_semi"), batch_id
        )
        payments_df = join_parent(
            new_payments_df, self._devices, "device_id", "inner"
        ).selectExpr(
            "device_id",
            "device_status",
            "1 AS payments",
            "amount AS total_amount",
            "transaction_date AS first_payment_at",
            "transaction_date AS last_payment_at",
        )
        measures = {
            "payments": F.sum,
            "total_amount": money_total,
            "first_payment_at": F.min,
            "last_payment_at": F.max,
        }
        add_to_totals(self._totals, payments_df, measures, batch_id)

    def result(self) -> DataFrame:
        return self._totals.read()


class SlidingLimitMonitor(StreamJob):
    """Checks the daily limit over sliding windows that span the lookback period and start every `slide`.

    Windows overlap, so spending is pre-aggregated per slide. A late strongly authenticated payment or refund retracts a finding.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        tables: Tables,
        slide: timedelta = 6 * HOUR,
        policy: AuditPolicy = DEFAULT_POLICY,
    ):
        if policy.look_back % slide:
            raise ValueError("The look-back must be a whole number of slides")
        super().__init__(spark, state_dir)
        self._tables = tables
        self._slide = slide
        self._policy = policy
        self._journal = Journal.of(
            self, PAYMENT, "account_id", "amount", "transaction_date", "auth_log_id"
        )
        spending_fields = {"payments": ID, "total_amount": MONEY_TOTAL}
        slides_schema = build_struct_type(
            day=DATE,
            customer_id=ID,
            slide=TIME,
            **spending_fields,
            any_strong=BooleanType(),
        )
        self._slides = KeyedTable(
            spark, f"{state_dir}/slides", slides_schema, ["day", "customer_id", "slide"]
        )
        findings_schema = build_struct_type(
            day=DATE,
            customer_id=ID,
            window_start=TIME,
            window_end=TIME,
            **spending_fields,
        )
        self._findings = KeyedTable(
            spark,
            f"{state_dir}/findings",
            findings_schema,
            ["day", "customer_id", "window_start"],
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        payments_df = self._journal.take(
            batch_df.filter("transaction_date IS NOT NULL"), batch_id
        )
        payments_df = payments_df.withColumn(
            "slide", floor_time("transaction_date", self._slide)
        )
        referenced_logs = {
            AUTH_LOG.name: self._tables[AUTH_LOG.name].filter(
                build_range_predicate(payments_df, "auth_log_id")
            )
        }
        spending_df = aggregate_by_registered_customer(
            with_spending_measures(payments_df, referenced_logs, self._policy),
            self._tables,
            SPENDING_MEASURES,
            "slide",
        )
        spending_df = repartition_by_key(
            spending_df, ["customer_id"], payments_df.count()
        )
        updated_slides_df = add_to_totals(
            self._slides,
            spending_df.withColumn("day", day_of("slide")),
            SPENDING_MEASURES,
            batch_id,
        )
        date_filter = F.col("day").between(
            *get_date_bounds(updated_slides_df, "slide", self._policy.look_back)
        )

        # Re-evaluate each customer's windows, from the first to the last that contains an updated slide.
        window_duration = interval(self._policy.look_back)
        affected_ranges_df = updated_slides_df.groupBy("customer_id").agg(
            (F.min("slide") - window_duration).alias("after"),
            F.max("slide").alias("until"),
        )
        in_affected_range = "window_start > after AND window_start <= until"
        slides_df = join_parent(
            self._slides.read(batch_id + 1, date_filter),
            affected_ranges_df,
            "customer_id",
            "inner",
        )
        slides_df = slides_df.filter(
            (F.col("slide") > F.col("after"))
            & (F.col("slide") < F.col("until") + window_duration)
        )
        findings_df = (
            self._windows(slides_df)
            .filter(in_affected_range)
            .filter(self._policy.is_breach())
        )
        previous_findings_df = join_parent(
            self._findings.read(batch_id, date_filter),
            affected_ranges_df,
            "customer_id",
            "inner",
        ).filter(in_affected_range)
        self._findings.upsert(
            findings_df.withColumn("day", day_of("window_start")),
            batch_id,
            replacing=previous_findings_df,
        )

    def result(self) -> DataFrame:
        return self._findings.read().drop("day")

    def _windows(self, slides_df: DataFrame) -> DataFrame:
        """Aggregate slides into windows. Each customer has few slides per day, so repartition before exploding them."""
        slides_df = materialize(slides_df, "slides")
        slides_per_window = self._policy.look_back // self._slide
        slide_offset = F.explode(F.sequence(F.lit(0), F.lit(slides_per_window - 1)))
        exploded_df = repartition_by_key(
            slides_df, ["customer_id"], slides_df.count() * slides_per_window
        ).withColumn("back", slide_offset)
        window_start = (F.col("slide") - interval(self._slide) * F.col("back")).alias(
            "window_start"
        )
        windows_df = aggregate(
            exploded_df,
            ["customer_id", "after", "until", window_start],
            SPENDING_MEASURES,
        )
        return windows_df.withColumn(
            "window_end", F.col("window_start") + interval(self._policy.look_back)
        )
