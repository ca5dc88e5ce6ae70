"""Update the quality report incrementally from each new batch, without rescanning earlier batches.

Each run persists the aggregated counts of its batch. Only the values and keys in that batch can change a
check's result, so the run computes their violations with and without the new counts and applies the delta to
the previous report. This detects duplicates across batches and lets a late-arriving parent resolve its orphans.
The counts are stored sorted by key, so a run reads only the Parquet pages around the affected keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bankaudit.operators.checks import Check, ForeignKeyCheck
from bankaudit.operators.frames import create_local_df, union_all
from bankaudit.operators.pruning import build_range_predicate
from bankaudit.operators.reports import FAIL, PASS, build_check_report
from bankaudit.operators.tallies import CHECK_INDEX, CheckAggregator, run_aggregators
from bankaudit.quality.suites import quality_checks
from bankaudit.schema import Tables
from bankaudit.session import small_tasks
from bankaudit.sources import files
from bankaudit.sources.commits import COMMIT_COLUMN, AppendTable
from bankaudit.sources.store import BankStore

HISTORY_SCHEMA = (
    "run_number int, check_order int, table_name string, column_name string, check_name string, "
    "status string, violations bigint, violation_change bigint, batch string"
)
RUNS_PER_MERGE = 30


class IncrementalQualityChecker:
    """Maintains the persisted counts and report history for one suite of row, uniqueness and foreign key checks.

    Each suite has its own state under `folder`, so changing the checks starts a new history.
    """

    def __init__(
        self, spark: SparkSession, folder: str, checks: Sequence[Check] | None = None
    ):
        self._spark = spark
        self._checks = quality_checks() if checks is None else list(checks)
        self._folder = (
            f"{folder}/suite-{sha256(repr(self._checks).encode()).hexdigest()[:12]}"
        )
        self._history = AppendTable(
            spark, f"{self._folder}/history", StructType.fromDDL(HISTORY_SCHEMA)
        )

    def history(self) -> DataFrame:
        """Return the cumulative quality report as of each run."""
        return self._history.read().drop("batch")

    def report(self) -> DataFrame:
        """Return the quality report for all rows processed so far."""
        return build_check_report(self._spark, self._checks, self._violations_so_far())

    def add_batch(
        self, run_number: int, batch: Tables, label: str | None = None
    ) -> None:
        """Process a run's new rows. Run numbers must increase. Retrying a run, completed or not, is idempotent."""
        completed_runs = self._history.commits()
        if run_number in completed_runs:
            return
        if completed_runs and run_number < completed_runs[-1]:
            raise ValueError(f"Run {run_number} can't follow run {completed_runs[-1]}")

        def compute_delta(aggregator: CheckAggregator) -> DataFrame:
            return self._save_and_compare(aggregator, batch, run_number, completed_runs)

        with small_tasks(self._spark, _count_checked_rows(batch, self._checks)):
            deltas = run_aggregators(self._spark, batch, self._checks, compute_delta)
        rows = []
        for order, (check, previous, delta) in enumerate(
            zip(self._checks, self._violations_so_far(), deltas), start=1
        ):
            result = (
                FAIL if previous + delta else PASS,
                previous + delta,
                delta if completed_runs else None,
            )
            rows.append(
                (
                    run_number,
                    order,
                    check.table,
                    check.column,
                    check.name,
                    *result,
                    label,
                )
            )
        self._history.append(
            create_local_df(self._spark, rows, self._history.schema).coalesce(1),
            run_number,
        )

    def catch_up(self, store: BankStore) -> None:
        """Process every unprocessed batch in the store, regardless of its date. Counts can be merged in any order."""
        processed = {
            row.batch
            for row in self._history.read()
            .filter("check_order = 1")
            .select("batch")
            .collect()
        }
        for batch in store.batches():
            if str(batch) not in processed:
                self.add_batch(
                    self._unused_run_number(), store.tables([batch]), str(batch)
                )

    def _unused_run_number(self) -> int:
        """Return the next run number, skipping interrupted runs, which may have persisted another batch's counts."""
        commit_paths = files.glob_paths(
            self._spark, f"{self._folder}/*/{COMMIT_COLUMN}=*"
        )
        return 1 + max(
            (int(path.rsplit("=", 1)[1]) for path in commit_paths), default=0
        )

    def _violations_so_far(self) -> list[int]:
        latest_report = self._history.read_commits(self._history.commits()[-1:])
        counts = dict(latest_report.select("check_order", "violations").collect())
        return [counts.get(order, 0) for order in range(1, len(self._checks) + 1)]

    def _save_and_compare(
        self,
        aggregator: CheckAggregator,
        batch: Tables,
        run_number: int,
        completed_runs: Sequence[int],
    ) -> DataFrame:
        """Persist the batch's counts and return the resulting violation deltas."""
        counts = aggregator.placed(aggregator.count(batch))
        path = f"{self._folder}/{aggregator.name}-{min(aggregator.checks)}"
        state_table = AppendTable(self._spark, path, counts.schema, sort_by=CHECK_INDEX)
        new_counts = state_table.append(counts, run_number)
        if not completed_runs:
            return aggregator.violations(new_counts)
        previous_counts = (
            _load_previous_counts(aggregator, state_table, completed_runs)
            .filter(build_range_predicate(new_counts, CHECK_INDEX))
            .alias("earlier")
        )
        join_condition = " AND ".join(
            f"earlier.{name} <=> new.{name}" for name in aggregator.group
        )
        counts_before = aggregator.add_up(
            previous_counts.join(
                new_counts.alias("new"), F.expr(join_condition), "left_semi"
            ).drop(CHECK_INDEX)
        )
        counts_after = aggregator.add_up(
            counts_before.unionByName(new_counts.drop(CHECK_INDEX))
        )
        retractions = aggregator.violations(counts_before).selectExpr(
            "check_order", "-violations AS violations"
        )
        return aggregator.violations(counts_after).unionByName(retractions)


def report_on_store(
    store: BankStore, checks: Sequence[Check] | None = None
) -> DataFrame:
    """Return the quality report for the whole store, reading only the batches added since the last call."""
    checker = IncrementalQualityChecker(
        store.spark, f"{store.location}/quality_state", checks
    )
    checker.catch_up(store)
    return checker.report()


def _count_checked_rows(batch: Tables, checks: Sequence[Check]) -> int:
    """Count the batch's rows across the tables that the checks read."""
    parent_tables = {
        check.parent for check in checks if isinstance(check, ForeignKeyCheck)
    }
    table_names = sorted(parent_tables | {check.table for check in checks})
    return (
        union_all(batch[name].select() for name in table_names).count()
        if table_names
        else 0
    )


def _load_previous_counts(
    aggregator: CheckAggregator, state_table: AppendTable, completed_runs: Sequence[int]
) -> DataFrame:
    """Load the last compacted counts plus those of later completed runs, compacting every `RUNS_PER_MERGE` runs."""
    compacted_table = AppendTable(
        state_table.spark,
        f"{state_table.path}-merged",
        state_table.schema,
        sort_by=CHECK_INDEX,
    )
    last_compaction = compacted_table.commits()[-1:]
    uncompacted_runs = [
        run for run in completed_runs if not last_compaction or run > last_compaction[0]
    ]
    counts = (
        compacted_table.read_commits(last_compaction)
        .unionByName(state_table.read_commits(uncompacted_runs))
        .drop(COMMIT_COLUMN)
    )
    if len(uncompacted_runs) < RUNS_PER_MERGE:
        return counts
    return compacted_table.append(
        aggregator.placed(
            aggregator.add_up(counts.drop(CHECK_INDEX))
        ).repartitionByRange(CHECK_INDEX),
        uncompacted_runs[-1],
    )
