"""Failure streaks and sessions in customer authentication attempts. Late-arriving attempts update earlier results."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from bankaudit.concurrency import run_concurrently
from bankaudit.functions.logic import is_true
from bankaudit.functions.times import day_of, interval
from bankaudit.operators.frames import union_all
from bankaudit.operators.joins import join_parent
from bankaudit.operators.ordered import assign_range_slices, with_running_aggregates
from bankaudit.operators.sessions import merge_spans, to_spans
from bankaudit.policy import DEFAULT_POLICY, AuditPolicy
from bankaudit.schema import AUTH_LOG, DATE, ID, TEXT, TIME, build_struct_type
from bankaudit.sources.commits import KeyedTable
from bankaudit.sources.scratch import materialize
from bankaudit.streaming.base import Journal, StreamJob, get_date_bounds

HAS_CUSTOMER_AND_TIME = "customer_id IS NOT NULL AND auth_date IS NOT NULL"
ATTEMPT_ORDER = ["auth_date", "auth_log_id"]


class FailureStreaks(StreamJob):
    """Tracks streaks of consecutive failed attempts. Statuses other than Failed and Success are ignored.

    A customer's streaks are recomputed from the date of their earliest new attempt. The only state needed from
    earlier dates is the failures carried over in streaks still open then, which are keyed by the streak's close date.
    """

    ATTEMPT = ["customer_id", *ATTEMPT_ORDER, "status", "day"]

    def __init__(self, spark: SparkSession, output_dir: str, min_failures: int = 3):
        super().__init__(spark, output_dir)
        self._at_least = min_failures
        self._journal = Journal.of(
            self, AUTH_LOG, "customer_id", "auth_date", "status", time="auth_date"
        )
        carryover_schema = build_struct_type(
            closed_on=DATE,
            auth_log_id=ID,
            customer_id=ID,
            auth_date=TIME,
            status=TEXT,
            day=DATE,
        )
        self._overnight = KeyedTable(
            spark,
            f"{output_dir}/overnight",
            carryover_schema,
            ["closed_on", "auth_log_id"],
        )
        streak_fields = {
            "started_at": TIME,
            "ended_at": TIME,
            "failures": ID,
            "success_auth_log_id": ID,
        }
        findings_schema = build_struct_type(
            closed_on=DATE, first_auth_log_id=ID, customer_id=ID, **streak_fields
        )
        self._findings = KeyedTable(
            spark,
            f"{output_dir}/findings",
            findings_schema,
            ["closed_on", "first_auth_log_id"],
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self._journal.take(
            batch_df.filter(
                f"{HAS_CUSTOMER_AND_TIME} AND status IN ('Failed', 'Success')"
            ),
            batch_id,
        )
        first_day, _ = get_date_bounds(new_df, "auth_date")
        start_dates_df = new_df.groupBy("customer_id").agg(F.min("day").alias("since"))

        def filter_affected_rows(df: DataFrame, date_col: str) -> DataFrame:
            return join_parent(df, start_dates_df, "customer_id", "inner").filter(
                f"{date_col} >= since"
            )

        carryover_df, stale_findings_df = (
            filter_affected_rows(
                table.read(batch_id, F.col("closed_on") >= first_day), "closed_on"
            )
            for table in (self._overnight, self._findings)
        )
        history_df = filter_affected_rows(
            self._journal.rows.read(before=batch_id).filter(F.col("day") >= first_day),
            "day",
        )
        attempts_df = union_all(
            df.select(*self.ATTEMPT)
            for df in (new_df, history_df, carryover_df.filter("day < since"))
        )
        attempts_df = materialize(_with_streak_numbers(attempts_df), "attempts")
        streaks_df = _aggregate_streaks(attempts_df)
        close_dates_df = streaks_df.select("customer_id", "streak", "closed_on")
        failures_df = join_parent(
            attempts_df.filter("status = 'Failed'"),
            close_dates_df,
            ["customer_id", "streak"],
            "inner",
        )
        run_concurrently(
            self.spark,
            lambda: self._overnight.upsert(
                failures_df.filter("day < closed_on"), batch_id, replacing=carryover_df
            ),
            lambda: self._findings.upsert(
                streaks_df.filter(f"failures >= {self._at_least}"),
                batch_id,
                replacing=stale_findings_df,
            ),
        )

    def result(self) -> DataFrame:
        return self._findings.read().drop("closed_on")


def _with_streak_numbers(attempts_df: DataFrame) -> DataFrame:
    """Add `streak`, the customer's count of prior successes, which groups failures with the success that ends them."""
    success_flag = F.expr("int(status = 'Success')")
    sliced_df = assign_range_slices(
        attempts_df, ["customer_id", *ATTEMPT_ORDER]
    ).withColumn("streak", success_flag)
    running_counts_df = with_running_aggregates(
        sliced_df, "customer_id", ATTEMPT_ORDER, {"streak": F.sum}
    )
    return running_counts_df.withColumn("streak", F.col("streak") - success_flag)


def _aggregate_streaks(attempts_df: DataFrame) -> DataFrame:
    """Return one row per failure streak with the success that ended it. Open streaks get a far-future `closed_on`."""
    first_failure = F.min(F.when(F.col("failed"), F.struct(*ATTEMPT_ORDER)))
    return (
        attempts_df.withColumn("failed", F.col("status") == "Failed")
        .groupBy("customer_id", "streak")
        .agg(
            first_failure["auth_log_id"].alias("first_auth_log_id"),
            first_failure["auth_date"].alias("started_at"),
            F.expr("max(auth_date) FILTER (WHERE failed) AS ended_at"),
            F.count_if("failed").alias("failures"),
            F.expr("max(auth_log_id) FILTER (WHERE NOT failed) AS success_auth_log_id"),
            F.expr(
                "coalesce(max(day) FILTER (WHERE NOT failed), DATE'+99999-12-31') AS closed_on"
            ),
        )
        .filter("failures > 0")
    )


class SignInSessions(StreamJob):
    """Sessionizes each customer's attempts. A session ends after `gap` of inactivity.

    New attempts extend or merge the stored sessions within `gap` of them, so earlier attempts are not reprocessed.
    """

    MEASURES = {"attempts": F.sum, "failures": F.sum, "strong_success": F.bool_or}

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        gap: timedelta = timedelta(minutes=15),
        policy: AuditPolicy = DEFAULT_POLICY,
    ):
        super().__init__(spark, output_dir)
        self._gap = gap
        self._policy = policy
        self._journal = Journal.of(
            self, AUTH_LOG, "customer_id", "auth_date", "status", "auth_type"
        )
        measure_fields = {
            "attempts": ID,
            "failures": ID,
            "strong_success": BooleanType(),
        }
        schema = build_struct_type(
            first_day=DATE,
            last_day=DATE,
            customer_id=ID,
            started_at=TIME,
            ended_at=TIME,
            **measure_fields,
        )
        self._sessions = KeyedTable(
            spark,
            f"{output_dir}/sessions",
            schema,
            ["first_day", "customer_id", "started_at"],
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        attempts_df = self._journal.take(
            batch_df.filter(HAS_CUSTOMER_AND_TIME), batch_id
        ).withColumns(
            {
                "attempts": F.lit(1),
                "failures": is_true(F.col("status") == "Failed").cast("int"),
                "strong_success": is_true(
                    (F.col("status") == "Success") & self._policy.is_strong()
                ),
            }
        )
        bounds_df = attempts_df.groupBy("customer_id").agg(
            (F.min("auth_date") - interval(self._gap)).alias("reach_from"),
            (F.max("auth_date") + interval(self._gap)).alias("reach_to"),
        )
        first_day, last_day = get_date_bounds(attempts_df, "auth_date", self._gap)
        overlaps_batch = (F.col("last_day") >= first_day) & (
            F.col("first_day") <= last_day
        )
        reopened_df = (
            join_parent(
                self._sessions.read(batch_id, overlaps_batch),
                bounds_df,
                "customer_id",
                "inner",
            )
            .filter("ended_at >= reach_from AND started_at <= reach_to")
            .drop("reach_from", "reach_to")
        )
        spans_df = union_all(
            [
                to_spans(
                    attempts_df, "customer_id", "auth_date", self._gap, self.MEASURES
                ),
                reopened_df,
            ]
        )
        sessions_df = merge_spans(spans_df, "customer_id", self._gap, self.MEASURES)
        date_cols = {"first_day": day_of("started_at"), "last_day": day_of("ended_at")}
        self._sessions.upsert(
            sessions_df.withColumns(date_cols), batch_id, replacing=reopened_df
        )

    def result(self) -> DataFrame:
        return self._sessions.read().drop("first_day", "last_day")
