"""Test helpers for building small bank datasets and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from itertools import takewhile
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from bankaudit.operators.frames import create_local_df
from bankaudit.plain_sql import load_plain_sql_queries
from bankaudit.schema import (
    DATE,
    ID,
    MONEY,
    PAYMENT_INTAKE,
    SCORE,
    TABLES_BY_NAME,
    TEXT,
    TIME,
)

AS_OF = datetime(2024, 1, 31)
NOON = datetime(2024, 1, 30, 12)
REFERENCE_SQL = load_plain_sql_queries()

# Plan small inputs as if they were large by disabling automatic broadcast joins and AQE partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_DEFAULT_VALUES = {
    ID: 1,
    TEXT: "x",
    SCORE: 50,
    DATE: date(1990, 1, 1),
    TIME: NOON,
    MONEY: 1000,
}
_DEFAULT_MESSAGE = {
    "transaction_id": 1,
    "account_id": 1,
    "merchant_id": 1,
    "amount": "1000",
    "transaction_date": str(NOON),
    "transaction_type": "Online",
    "status": "Completed",
}


def row(key, **overrides):
    """Return a row spec for `make_bank_tables` or `write_bank`.

    Omitted columns get valid defaults: required foreign keys are 1 and optional ones are null.
    """
    return key, overrides


def record(table, key, overrides):
    defaults = {table.arrival: NOON, "is_delete": False, "changed_at": NOON}
    if table is PAYMENT_INTAKE:
        defaults |= _DEFAULT_MESSAGE
    for field in table.fields:
        if field.required:
            default_value = (
                field.allowed[0] if field.allowed else _DEFAULT_VALUES[field.data_type]
            )
            defaults[field.name] = f"{key:012}" if field.unique else default_value
    assert set(overrides) <= set(
        table.columns
    ), f"{table.name} has no {set(overrides) - set(table.columns)}"
    merged = defaults | overrides | {table.key: key}
    money_columns = [
        field.name
        for field in table.fields
        if field.data_type == MONEY and merged[field.name] is not None
    ]
    return {
        name: Decimal(merged[name]) if name in money_columns else merged.get(name)
        for name in table.columns
    }


def make_table_df(spark, table, row_specs):
    return create_local_df(
        spark,
        [record(table, *row_spec).values() for row_spec in row_specs],
        table.schema(),
    )


def make_bank_tables(spark, **rows_by_table):
    """Return a DataFrame for every table and feed, keyed by name. Omitted tables are empty."""
    return {
        name: make_table_df(spark, table, rows_by_table.get(name, []))
        for name, table in TABLES_BY_NAME.items()
    }


def write_bank(data_dir, **rows_by_table):
    """Append one Parquet file to every table and feed in `data_dir`. Omitted tables get an empty file."""
    for name, table in TABLES_BY_NAME.items():
        records = [record(table, *row_spec) for row_spec in rows_by_table.get(name, [])]
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(table.schema())),
            table_dir / f"{uuid4().hex}.parquet",
        )
    return str(data_dir)


def values(df, *columns):
    """Collect rows as sorted tuples, nulls first, or as sorted scalars if a single column is requested."""
    rows = sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)
    return [value for (value,) in rows] if len(columns) == 1 else rows


def run_duckdb_query(data_dir, sql):
    with duckdb.connect() as connection:
        return _run_query(connection, data_dir, sql).fetchall()


def assert_matches_sql(result_df, query_name, data_dir):
    """Assert that `result_df` has the same columns and rows as the reference SQL run on the tables in `data_dir`."""
    with duckdb.connect() as connection:
        relation = _run_query(connection, data_dir, REFERENCE_SQL[query_name])
        assert result_df.columns == relation.columns
        expected = sorted(relation.fetchall(), key=_sort_key)
    actual = values(result_df)
    if "double" in dict(result_df.dtypes).values():
        assert actual == [tuple(map(_approx_if_float, cells)) for cells in expected]
    else:
        assert (
            Counter(actual) - Counter(expected),
            Counter(expected) - Counter(actual),
        ) == ({}, {})


def get_final_plan(df):
    """Execute `df` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_records_read(spark, action):
    """Run `action` and return the number of rows its tasks read from files."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def collect_stage_metrics(spark, action):
    """Run `action` and return the Spark metrics for each of its stages."""

    def iter_stages():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        store = context.statusStore()
        stages = store.stageList(
            None,
            *(
                getattr(store, f"stageList$default${position}")()
                for position in range(2, 6)
            ),
        )
        stages_newest_first = stages.iterator()
        while stages_newest_first.hasNext():
            stage = stages_newest_first.next()
            yield stage.stageId(), stage

    last_stage_id, _ = next(iter_stages(), (-1, 0))
    action()
    return [
        stage
        for _, stage in takewhile(lambda entry: entry[0] > last_stage_id, iter_stages())
    ]


class SimulatedJobFailure(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stopping_at(owner, function, when=lambda *args, **kwargs: True):
    """Inject a failure at the first call to `function` that satisfies `when`, and assert that the block raises it."""
    original = getattr(owner, function)

    def fail_or_delegate(*args, **kwargs):
        if when(*args, **kwargs):
            raise SimulatedJobFailure("stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(owner, function, fail_or_delegate)
        yield


def _run_query(connection, data_dir, sql):
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.sql(sql)


def _approx_if_float(cell):
    return pytest.approx(cell, rel=1e-9) if isinstance(cell, float) else cell


def _sort_key(cells):
    return [(cell is not None, cell) for cell in cells]
