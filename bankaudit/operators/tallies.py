"""Count the violations of many checks in a few passes.

Checks of the same type share an aggregator: a single aggregation over all their tables, from which each
check's violations are derived. Rows are partially aggregated before the shuffle and there are no joins, so hot
keys add no cost. The counts are additive across batches, which allows reports to be updated incrementally.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import ChainMap, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankaudit.concurrency import map_concurrently
from bankaudit.functions.quoting import (
    format_literals,
    quote_identifier,
    build_stack_expr,
)
from bankaudit.operators.checks import Check, ForeignKeyCheck, RowCheck, UniqueCheck
from bankaudit.operators.frames import union_all
from bankaudit.schema import ID, TEXT, Tables

CHECK_INDEX = "place"


class CheckAggregator(ABC):
    """Computes additive counts, grouped by the `group` columns, for a set of checks keyed by `check_order`."""

    name: str
    group: list[str]

    def __init__(self, checks: Mapping[int, Check]):
        self.checks = checks

    @abstractmethod
    def count(self, tables: Tables) -> DataFrame:
        """Return the `group` columns and their counts."""

    @abstractmethod
    def violations(self, counts: DataFrame) -> DataFrame:
        """Return `check_order` and `violations` rows that sum to each check's violation count."""

    def add_up(self, counts: DataFrame) -> DataFrame:
        """Merge partial counts by summing them per group."""
        sum_exprs = [
            F.sum(name).alias(name) for name in counts.columns if name not in self.group
        ]
        return counts.groupBy(*self.group).agg(*sum_exprs)

    def placed(self, counts: DataFrame) -> DataFrame:
        """Add `CHECK_INDEX`, a numeric key derived from the group and used to sort and look up persisted counts.

        IDs keep their order, so recent ones are clustered. Collated strings have no consistent hash and share one key.
        """
        first_col = self.group[0]
        last_col = self.group[-1]
        value_expr = {ID: last_col, TEXT: f"xxhash64({last_col})"}.get(
            counts.schema[last_col].dataType, "0L"
        )
        return counts.selectExpr(
            "*",
            f"shiftleft(bigint({first_col}), 52) ^ coalesce({value_expr}, 0L) AS {CHECK_INDEX}",
        )

    def _by_table(self) -> dict[str, dict[int, Check]]:
        checks_by_table = defaultdict(dict)
        for order, check in self.checks.items():
            checks_by_table[check.table][order] = check
        return checks_by_table


class SingleCheckAggregator(CheckAggregator):
    """Counts the violations of a single check that can't share an aggregation."""

    name = "offenders"
    group = ["check_order"]

    def count(self, tables: Tables) -> DataFrame:
        ((order, check),) = self.checks.items()
        return check.offenders(tables).selectExpr(
            f"{order} AS check_order", "count(*) AS violations"
        )

    def placed(self, counts: DataFrame) -> DataFrame:
        (check,) = self.checks.values()
        raise ValueError(
            f"The check {check.name} needs whole tables and can't be added up batch by batch"
        )

    def violations(self, counts: DataFrame) -> DataFrame:
        return counts


class RowCheckAggregator(CheckAggregator):
    """Evaluates all row checks of a table in one scan. Predicate pushdown lets Parquet skip clean row groups."""

    name = "rows"
    group = ["check_order"]

    def count(self, tables: Tables) -> DataFrame:
        def evaluate_checks(table: str, checks: Mapping[int, RowCheck]) -> DataFrame:
            stack_rows = [(order, check.broken) for order, check in checks.items()]
            invalid_df = tables[table].filter(any_violation_sql(checks.values()))
            return invalid_df.selectExpr(
                build_stack_expr(["check_order", "broken"], stack_rows)
            )

        violations = union_all(
            evaluate_checks(table, checks) for table, checks in self._by_table().items()
        ).filter("broken")
        return violations.groupBy(*self.group).agg(F.count("*").alias("violations"))

    def violations(self, counts: DataFrame) -> DataFrame:
        return counts


class UniqueCheckAggregator(CheckAggregator):
    """Counts the occurrences of each value in the unique columns."""

    name = "values"
    group = ["check_order", "value"]

    def count(self, tables: Tables) -> DataFrame:
        values = union_all(
            tables[table].selectExpr(
                build_stack_expr(
                    self.group,
                    [(order, check.compared_value) for order, check in checks.items()],
                )
            )
            for table, checks in self._by_table().items()
        )
        return values.groupBy(*self.group).agg(F.count("*").alias("holders"))

    def violations(self, counts: DataFrame) -> DataFrame:
        predicate = "holders > 1"
        if not_null_orders := [
            order for order, check in self.checks.items() if check.forbid_null
        ]:
            predicate += f" OR value IS NULL AND check_order IN ({format_literals(not_null_orders)})"
        return counts.filter(predicate).selectExpr("check_order", "1L AS violations")


class ForeignKeyCheckAggregator(CheckAggregator):
    """Counts the parent rows and referencing child rows for each key of each parent table.

    Role 0 is the parent table, and roles from 1 are the checks that reference it. If a key has no rows in
    role 0, all rows that reference it are orphans.
    """

    name = "keys"
    group = ["parent", "key"]

    def __init__(self, checks: Mapping[int, ForeignKeyCheck]):
        super().__init__(checks)
        self._orders_by_parent = defaultdict(list)
        for order, check in checks.items():
            self._orders_by_parent[check.parent, check.parent_key].append(order)
        self._roles = range(1 + max(map(len, self._orders_by_parent.values())))

    def count(self, tables: Tables) -> DataFrame:
        keys_by_table = defaultdict(list)
        for parent_index, ((table, key), orders) in enumerate(
            self._orders_by_parent.items()
        ):
            keys_by_table[table].append((parent_index, quote_identifier(key), 0))
            for role, order in enumerate(orders, start=1):
                keys_by_table[self.checks[order].table].append(
                    (parent_index, quote_identifier(self.checks[order].column), role)
                )
        keys = union_all(
            tables[table].selectExpr(
                build_stack_expr(["parent", "key", "role"], stack_rows)
            )
            for table, stack_rows in keys_by_table.items()
        )
        count_exprs = [
            F.expr(f"count_if(role = {role}) AS role_{role}") for role in self._roles
        ]
        return keys.filter("key IS NOT NULL").groupBy(*self.group).agg(*count_exprs)

    def violations(self, counts: DataFrame) -> DataFrame:
        stack_rows = [
            (order, f"if(parent = {parent_index}, role_{role}, 0L)")
            for parent_index, orders in enumerate(self._orders_by_parent.values())
            for role, order in enumerate(orders, start=1)
        ]
        return counts.filter("role_0 = 0").selectExpr(
            build_stack_expr(["check_order", "violations"], stack_rows)
        )


def any_violation_sql(checks: Iterable[RowCheck]) -> str:
    return " OR ".join(f"({check.broken})" for check in checks)


def _build_aggregators(
    tables: Tables, checks: Sequence[Check]
) -> list[CheckAggregator]:
    """Group the checks, numbered from 1, into aggregators. Columns share one only if they compare as the same type."""
    check_groups = defaultdict(dict)
    for order, check in enumerate(checks, start=1):
        if isinstance(check, UniqueCheck):
            group_key = (
                UniqueCheckAggregator,
                tables[check.table].schema[check.column].dataType,
                check.collation,
            )
        elif isinstance(check, ForeignKeyCheck) and (
            key_type := _get_common_key_type(tables, check)
        ):
            group_key = (ForeignKeyCheckAggregator, key_type)
        elif isinstance(check, RowCheck):
            group_key = (RowCheckAggregator,)
        else:
            group_key = (SingleCheckAggregator, order)
        check_groups[group_key][order] = check
    return [
        aggregator_cls(group) for (aggregator_cls, *_), group in check_groups.items()
    ]


def _sum_by_check(violations: DataFrame) -> dict[int, int]:
    """Sum the output of `CheckAggregator.violations` by `check_order`."""
    return dict(violations.groupBy("check_order").agg(F.sum("violations")).collect())


def run_aggregators(
    spark: SparkSession,
    tables: Tables,
    checks: Sequence[Check],
    compute_violations: Callable[[CheckAggregator], DataFrame],
) -> list[int]:
    """Run the aggregators concurrently and return one total per check."""
    totals = map_concurrently(
        spark,
        lambda aggregator: _sum_by_check(compute_violations(aggregator)),
        _build_aggregators(tables, checks),
    )
    return [ChainMap(*totals).get(order, 0) for order in range(1, len(checks) + 1)]


def count_violations(
    spark: SparkSession, tables: Tables, checks: Sequence[Check]
) -> list[int]:
    """Return the number of violations for each check."""
    return run_aggregators(
        spark,
        tables,
        checks,
        lambda aggregator: aggregator.violations(aggregator.count(tables)),
    )


def _get_common_key_type(tables: Tables, check: ForeignKeyCheck) -> str | None:
    child_type = tables[check.table].schema[check.column].dataType
    return (
        child_type.simpleString()
        if child_type == tables[check.parent].schema[check.parent_key].dataType
        else None
    )
