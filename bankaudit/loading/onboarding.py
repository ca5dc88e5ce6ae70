"""Flatten nested customer and merchant onboarding records into table rows with new surrogate keys."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankaudit.concurrency import map_concurrently, run_concurrently
from bankaudit.functions.enums import enum_error_message
from bankaudit.functions.parsing import is_unparseable
from bankaudit.loading.payloads import ITEMS_TYPE, parse_field_value, parse_payloads
from bankaudit.operators.frames import highest, union_all
from bankaudit.operators.ordered import with_offsets
from bankaudit.schema import (
    ACCOUNT,
    CARD,
    CUSTOMER,
    DEVICE,
    ID,
    MERCHANT,
    ONBOARDING_RECORD,
    TEXT,
    Table,
    Tables,
    build_struct_type,
)
from bankaudit.sources.commits import AppendTable
from bankaudit.sources.scratch import scratch_scope

TABLES_BY_RECORD_TYPE = {
    "customer": (CUSTOMER, ACCOUNT, CARD, DEVICE),
    "merchant": (MERCHANT,),
}
PARENT_TABLES = {ACCOUNT: CUSTOMER, CARD: ACCOUNT, DEVICE: CUSTOMER}
ADDRESS_COLUMNS = {CUSTOMER: "address", MERCHANT: "location"}


class OnboardingLoader:
    """Load one record type into its target tables, tracking the source record and item of each new row.

    A load commits the validated records first, then an ID block per record, and finally the rows. Each write
    is determined by the previous ones, so an interrupted load resumes with the same IDs.
    """

    def __init__(self, spark: SparkSession, output_dir: str, record_type: str):
        self._spark = spark
        self._record_type = record_type
        target_tables = TABLES_BY_RECORD_TYPE[record_type]
        self._tables = {
            table: AppendTable(
                spark,
                f"{output_dir}/{table.name}",
                table.schema(record_id=ID, item_path=TEXT),
            )
            for table in target_tables
        }
        item_fields = {table.name: ITEMS_TYPE for table in target_tables}
        first_id_fields = {table.key: ID for table in target_tables}
        records_dir = f"{output_dir}/{record_type}_records"
        self._judged = AppendTable(
            spark,
            f"{records_dir}/judged",
            ONBOARDING_RECORD.schema(reason=TEXT, **item_fields),
        )
        self._id_blocks = AppendTable(
            spark,
            f"{records_dir}/id_blocks",
            build_struct_type(record_id=ID, **first_id_fields),
        )
        self._quarantine = AppendTable(
            spark, f"{records_dir}/quarantine", ONBOARDING_RECORD.schema(reason=TEXT)
        )

    def start_from(self, tables: Tables) -> None:
        """Seed the target tables with existing data, skipping any that are already initialized."""

        def seed_table(table: Table) -> None:
            existing_df = tables[table.name].selectExpr(
                "*", "NULL AS record_id", "NULL AS item_path"
            )
            self._tables[table].append(existing_df, commit=0)

        map_concurrently(self._spark, seed_table, self._tables)

    def load(self, records_df: DataFrame) -> None:
        """Load or quarantine each record of this loader's type as a whole, skipping already processed records."""
        previous_commits = self._judged.commits()
        if previous_commits:
            self._finish(previous_commits[-1])

        commit = max(previous_commits, default=0) + 1
        records_df = records_df.filter(F.col("record_type") == self._record_type)
        new_records_df = records_df.join(self._judged.read(), "record_id", "left_anti")
        validated_df = parse_payloads(new_records_df.distinct()).withColumn(
            "reason", _rejection_reason(self._tables)
        )
        self._judged.append(
            validated_df.withColumn(
                "payload", F.when(F.isnotnull("reason"), F.col("payload"))
            ),
            commit,
        )
        self._finish(commit)

    def tables(self) -> dict[str, DataFrame]:
        return {
            table.name: target.read().select(*table.columns)
            for table, target in self._tables.items()
        }

    def quarantine(self) -> DataFrame:
        return self._quarantine.read()

    def created(self, table: Table) -> DataFrame:
        """Return the rows that loads have inserted into a table, with their `record_id` and `item_path`."""
        return self._tables[table].read().filter("record_id IS NOT NULL")

    @scratch_scope()
    def _finish(self, commit: int) -> None:
        """Complete any pending writes for a commit."""
        validated_df = self._judged.read_commits([commit])
        accepted_df = validated_df.filter("reason IS NULL")
        id_blocks_df, _ = run_concurrently(
            self._spark,
            lambda: self._id_blocks.append(self._reserve_ids(accepted_df), commit),
            lambda: self._quarantine.append(
                validated_df.filter("reason IS NOT NULL"), commit
            ),
        )
        keyed_df = accepted_df.join(id_blocks_df, "record_id")
        map_concurrently(
            self._spark,
            lambda table: self._tables[table].append(
                _build_table_rows(keyed_df, table), commit
            ),
            self._tables,
        )

    def _reserve_ids(self, accepted_df: DataFrame) -> DataFrame:
        """Return each record's first ID per table. Blocks follow the stored IDs without gaps, in record order."""
        paths_df = accepted_df.selectExpr(
            "record_id",
            *(f"{table.name}.item_path AS {table.name}" for table in self._tables),
        )
        offsets_df = with_offsets(
            paths_df,
            ["record_id"],
            {table.key: F.size(table.name) for table in self._tables},
        )
        max_ids = {
            table.key: highest(target.read(), table.key)
            for table, target in self._tables.items()
        }
        return offsets_df.withColumns(
            {key: max_id + 1 + F.col(key) for key, max_id in max_ids.items()}
        )


def get_assigned_ids(customer_loader: OnboardingLoader) -> DataFrame:
    """Map each item of a customer record to its assigned ID and natural key."""

    def get_table_ids(table: Table) -> DataFrame:
        natural_key = next(field.name for field in table.fields if field.unique)
        return customer_loader.created(table).selectExpr(
            f"'{table.name}' AS table_name",
            "record_id",
            "item_path",
            f"{natural_key} AS natural_key",
            f"{ADDRESS_COLUMNS.get(table, 'NULL')} AS address",
            f"{table.key} AS new_id",
            f"{PARENT_TABLES[table].key if table in PARENT_TABLES else 'NULL'} AS parent_id",
        )

    return union_all(map(get_table_ids, TABLES_BY_RECORD_TYPE["customer"]))


def _rejection_reason(tables: Iterable[Table]) -> Column:
    """Return the first reason to reject a parsed record, or null if it is valid."""
    return F.coalesce(
        F.when(~F.col("readable"), "Unreadable payload"),
        *map(_first_validation_error, tables),
    )


def _first_validation_error(table: Table) -> Column:
    def validate_item(item: Column) -> Column:
        errors = []
        for field in table.fields:
            value = item["fields"][field.name]
            if field.allowed:
                errors.append(enum_error_message(value, table, field))
            elif field.data_type not in (ID, TEXT):
                errors.append(
                    F.when(
                        is_unparseable(value, field.data_type),
                        f"Unreadable {table.name}.{field.name}",
                    )
                )
        return F.coalesce(*errors)

    return F.get(F.array_compact(F.transform(table.name, validate_item)), 0)


def _build_table_rows(keyed_df: DataFrame, table: Table) -> DataFrame:
    columns = {
        field.name: parse_field_value(F.col("item.fields"), field)
        for field in table.fields
        if field.data_type != ID
    }
    columns[table.key] = F.col(table.key) + F.col("position")
    if parent := PARENT_TABLES.get(table):
        columns[parent.key] = F.col(parent.key) + F.col("item.parent")
    if address_column := ADDRESS_COLUMNS.get(table):
        columns[address_column] = F.replace(
            columns[address_column], F.lit("\n"), F.lit(", ")
        )
    return keyed_df.select(
        "*", F.posexplode(table.name).alias("position", "item")
    ).select(
        *(column.alias(name) for name, column in columns.items()),
        F.col(ONBOARDING_RECORD.arrival).alias(table.arrival),
        "record_id",
        "item.item_path",
    )
