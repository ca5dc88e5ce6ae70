"""Merge duplicate customers while preserving their history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankaudit.network.identity import find_identity_clusters
from bankaudit.operators.frames import read_deduplicated, union_all
from bankaudit.operators.joins import join_parent
from bankaudit.schema import CUSTOMER, FOREIGN_KEYS, Table, Tables
from bankaudit.sources.parquet import save, save_tables, table_path

REMOVED_CUSTOMERS = "removed_customer"


def merge_duplicate_customers(
    spark: SparkSession, tables: Tables, output_dir: str
) -> DataFrame:
    """Merge each identity cluster into its lowest customer ID, remapping accounts, devices, logs and alerts.

    Writes the five merged tables to `output_dir`, along with the removed customers and their `survivor_id`.
    Returns one row for each removed customer and each remapped row.
    """
    duplicates = find_identity_clusters(tables).filter("customer_id <> cluster_id")
    duplicates = duplicates.selectExpr("customer_id", "cluster_id AS survivor_id")
    removed_customers = tables[CUSTOMER.name].join(duplicates, "customer_id")
    id_mapping = save(
        removed_customers, table_path(output_dir, REMOVED_CUSTOMERS)
    ).select("customer_id", "survivor_id")

    def remap_customer_ids(table: Table) -> DataFrame:
        df = join_parent(read_deduplicated(tables, table), id_mapping, "customer_id")
        return df.withColumn(
            "customer_id", F.coalesce("survivor_id", "customer_id")
        ).drop("survivor_id")

    child_tables = [fk.child for fk in FOREIGN_KEYS if fk.parent is CUSTOMER]
    survivors = tables[CUSTOMER.name].join(id_mapping, "customer_id", "left_anti")
    save_tables(
        spark,
        {CUSTOMER.name: survivors}
        | {table.name: remap_customer_ids(table) for table in child_tables},
        output_dir,
    )

    references = union_all(
        tables[table.name].selectExpr(
            f"{table.key} AS row_id", f"'{table.name}' AS table_name", "customer_id"
        )
        for table in [CUSTOMER, *child_tables]
    )
    return (
        join_parent(references, id_mapping, "customer_id", "inner")
        .selectExpr(
            "table_name",
            "row_id",
            "customer_id AS old_customer_id",
            "survivor_id AS new_customer_id",
        )
        .distinct()
    )
