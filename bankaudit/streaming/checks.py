"""Streaming data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankaudit.functions.logic import any_of
from bankaudit.functions.quoting import literal, build_stack_expr
from bankaudit.functions.times import HOUR, day_of, floor_time
from bankaudit.operators.bitmaps import flag_membership
from bankaudit.operators.frames import union_all
from bankaudit.operators.ranking import top_per_group
from bankaudit.operators.reports import FAIL, PASS
from bankaudit.operators.tallies import any_violation_sql
from bankaudit.quality.suites import (
    allowed_value_checks,
    filter_checks_by_table,
    null_checks,
)
from bankaudit.schema import (
    ACCOUNT,
    CUSTOMER,
    DATE,
    ID,
    MERCHANT,
    PAYMENT,
    TEXT,
    TIME,
    Tables,
    build_struct_type,
)
from bankaudit.sources.commits import KeyedTable
from bankaudit.streaming.base import StreamJob, add_to_totals


class HourlyQualityMonitor(StreamJob):
    """Counts payments with nulls, disallowed values or orphaned foreign keys by arrival hour, including duplicates."""

    COUNTS = ("row_count", "null_rows", "bad_value_rows", "orphan_rows")

    def __init__(self, spark: SparkSession, output_dir: str, tables: Tables):
        super().__init__(spark, output_dir)
        self._tables = tables
        schema = build_struct_type(
            day=DATE, load_hour=TIME, **dict.fromkeys(self.COUNTS, ID), status=TEXT
        )
        self._verdicts = KeyedTable(
            spark, f"{output_dir}/verdicts", schema, ["day", "load_hour"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        orphan_conditions = []
        for parent in (ACCOUNT, MERCHANT):
            batch_df = flag_membership(
                batch_df, self._tables[parent.name], parent.key, f"has_{parent.name}"
            )
            orphan_conditions.append(
                F.isnotnull(parent.key) & ~F.col(f"has_{parent.name}")
            )
        violation_conditions = {
            "null_rows": F.expr(
                any_violation_sql(filter_checks_by_table(PAYMENT, null_checks()))
            ),
            "bad_value_rows": F.expr(
                any_violation_sql(
                    filter_checks_by_table(PAYMENT, allowed_value_checks())
                )
            ),
            "orphan_rows": any_of(orphan_conditions),
        }
        flags_df = batch_df.select(
            day_of("loaded_at").alias("day"),
            floor_time("loaded_at", HOUR).alias("load_hour"),
            F.lit(1).alias("row_count"),
            *(
                F.when(condition, 1).otherwise(0).alias(name)
                for name, condition in violation_conditions.items()
            ),
        )
        status = F.when(F.greatest(*violation_conditions) > 0, FAIL).otherwise(PASS)
        add_to_totals(
            self._verdicts,
            flags_df,
            dict.fromkeys(self.COUNTS, F.sum),
            batch_id,
            status=status,
        )

    def result(self) -> DataFrame:
        return self._verdicts.read().drop("day")


class DuplicateValueMonitor(StreamJob):
    """Detects emails and citizen IDs shared by multiple customers.

    State per value has a fixed size: the occurrence count and the two earliest customers.
    """

    COLUMNS = ("email", "cccd_passport")
    VALUE = ["value_hash", "column_name", "duplicate_value"]

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        value_fields = {
            "value_hash": ID,
            "column_name": TEXT,
            "duplicate_value": TEXT,
            "occurrences": ID,
        }
        occurrence_schema = build_struct_type(loaded_at=TIME, customer_id=ID)
        state_schema = build_struct_type(
            **value_fields, first=occurrence_schema, second=occurrence_schema
        )
        findings_schema = build_struct_type(
            **value_fields, first_customer_id=ID, duplicate_since=TIME
        )
        self._values = KeyedTable(
            spark, f"{output_dir}/values", state_schema, self.VALUE
        )
        self._findings = KeyedTable(
            spark, f"{output_dir}/findings", findings_schema, self.VALUE
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.selectExpr(
            build_stack_expr(
                self.VALUE[1:], [(literal(column), column) for column in self.COLUMNS]
            ),
            f"struct(loaded_at, {CUSTOMER.key}) AS holder",
            "1L AS occurrences",
        ).filter("duplicate_value IS NOT NULL")
        incoming_df = incoming_df.withColumn(
            "value_hash", F.xxhash64("duplicate_value")
        )
        state_df = self._values.rows_for(incoming_df, before=batch_id)
        existing_df = state_df.selectExpr(
            *self.VALUE,
            "stack(2, first, occurrences, second, 0L) AS (holder, occurrences)",
        )
        occurrences_df = incoming_df.unionByName(
            existing_df.filter("holder IS NOT NULL")
        )

        earliest_df = top_per_group(
            occurrences_df.drop("occurrences"), self.VALUE, ["holder"], 2, "place"
        )
        updates_df = (
            union_all([earliest_df, occurrences_df.drop("holder")])
            .groupBy(*self.VALUE)
            .agg(
                F.sum("occurrences").alias("occurrences"),
                F.min("holder").alias("first"),
                F.expr("min(holder) FILTER (WHERE place = 2) AS second"),
            )
        )
        duplicates_df = self._values.upsert(
            updates_df.repartitionByRange("value_hash"), batch_id
        ).filter("occurrences > 1")
        self._findings.upsert(
            duplicates_df.selectExpr(
                "*",
                "first.customer_id AS first_customer_id",
                "second.loaded_at AS duplicate_since",
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._findings.read().drop("value_hash")
