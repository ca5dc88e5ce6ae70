"""Device change data capture (CDC). Changes arrive out of order and are sequenced by `changed_at`, then `change_id`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from bankaudit.functions.quoting import build_stack_expr
from bankaudit.operators.frames import union_all
from bankaudit.operators.ordered import assign_range_slices, with_running_aggregates
from bankaudit.operators.ranking import latest_per_key
from bankaudit.schema import DEVICE, DEVICE_CHANGE, ID, TIME, Tables
from bankaudit.sources.commits import KeyedTable

CHANGE_ORDER = ["changed_at", "change_id"]


class DeviceRegistry:
    """The stored device table.

    Each row records its last applied change, and deleted devices are kept as tombstones. A late-arriving
    older change can therefore neither overwrite a newer state nor restore a deleted device.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = DEVICE.schema(change_id=ID, changed_at=TIME, is_delete=BooleanType())
        self._table = KeyedTable(spark, f"{folder}/{DEVICE.name}", schema, [DEVICE.key])

    def start_from(self, devices: DataFrame) -> None:
        """Load the initial snapshot. This is a no-op if the registry is already initialized."""
        snapshot = devices.selectExpr(
            "*", "NULL AS change_id", "NULL AS changed_at", "false AS is_delete"
        )
        self._table.upsert(snapshot, commit=0)

    def merge(self, changes: DataFrame) -> None:
        applied = self._table.read().filter("change_id IS NOT NULL")
        applied = applied.select(DEVICE.key, F.struct(*CHANGE_ORDER).alias("applied"))
        latest_changes = latest_per_key(changes, [DEVICE.key], CHANGE_ORDER).join(
            applied, DEVICE.key, "left"
        )
        newer_changes = latest_changes.filter(
            F.isnull("applied") | (F.struct(*CHANGE_ORDER) > F.col("applied"))
        )
        self._table.upsert(
            newer_changes.withColumnRenamed(DEVICE_CHANGE.arrival, DEVICE.arrival)
        )

    def devices(self) -> DataFrame:
        """Return the non-deleted devices, each with its last applied `change_id`, if any."""
        return (
            self._table.read()
            .filter("NOT is_delete")
            .select(*DEVICE.columns, "change_id")
        )


def build_status_history(tables: Tables) -> DataFrame:
    """Build an SCD Type 2 history with one row per continuous period in which a device exists with the same status.

    The initial status from the device table has a null `valid_from`. `valid_to` is exclusive, and null for open periods.
    """
    changes = tables[DEVICE_CHANGE.name].selectExpr(
        "device_id",
        *CHANGE_ORDER,
        "NOT is_delete AS present",
        "if(is_delete, NULL, status) AS status",
    )
    states = union_all(
        [
            latest_per_key(changes, ["device_id", "changed_at"], ["change_id"]).drop(
                "change_id"
            ),
            tables[DEVICE.name].selectExpr("device_id", "true AS present", "status"),
        ]
    )
    timeline = assign_range_slices(states, ["device_id", "changed_at"])
    timeline = timeline.withColumn(
        "before", F.struct("changed_at", "present", "status")
    )
    timeline = with_running_aggregates(
        timeline, "device_id", ["changed_at"], {"before": F.max}, include_own=False
    )

    transitions = timeline.filter(
        "NOT (present <=> before.present AND status <=> before.status)"
    )
    transitions = transitions.withColumn("opened", F.col("present").cast("int"))
    transitions = with_running_aggregates(
        transitions, "device_id", ["changed_at"], {"opened": F.sum}
    )

    # A transition opens a period if the device exists after it, and closes one if the device existed before it.
    boundaries_expr = build_stack_expr(
        ["applies", "version_number", "period_status", "valid_from", "valid_to"],
        [
            ("present", "int(opened)", "status", "changed_at", "NULL"),
            (
                "before.present",
                "int(opened) - int(present)",
                "before.status",
                "NULL",
                "changed_at",
            ),
        ],
    )
    return (
        transitions.selectExpr("device_id", boundaries_expr)
        .filter("applies")
        .groupBy("device_id", "version_number", F.col("period_status").alias("status"))
        .agg(
            F.max("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")
        )
    )
