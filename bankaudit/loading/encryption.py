"""AES-GCM encryption of the columns that the schema marks as sensitive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankaudit.functions.quoting import literal, build_stack_expr
from bankaudit.operators.frames import read_deduplicated, create_local_df, union_all
from bankaudit.schema import BANK_TABLES, Table, Tables

SENSITIVE_COLUMNS = {
    table: names
    for table in BANK_TABLES
    if (names := [field.name for field in table.fields if field.sensitive])
}


class ColumnCipher:
    """Encrypts and decrypts columns with a caller-supplied key of 16, 24 or 32 bytes.

    Each value gets a random nonce, so equal values produce different ciphertexts. Associated data (AAD) binds
    each ciphertext to its table, column and row, so it can't be moved to another cell. The key is passed as a
    scalar subquery because a literal would be exposed in query plans and event logs.
    """

    def __init__(self, spark: SparkSession, key: bytes):
        if len(key) not in (16, 24, 32):
            raise ValueError("An AES key has 16, 24 or 32 bytes")
        self._key = create_local_df(spark, [(key,)], "key binary").scalar()

    def encrypt(self, tables: Tables) -> dict[str, DataFrame]:
        """Return the tables that have sensitive columns, deduplicated and with those columns encrypted. Nulls stay null."""
        return {
            table.name: _transform_sensitive_columns(
                read_deduplicated(tables, table), table, self._seal
            )
            for table in SENSITIVE_COLUMNS
        }

    def decrypt(self, encrypted: Tables) -> dict[str, DataFrame]:
        """Return the decrypted tables. A value that wasn't encrypted with this key for its cell becomes null."""
        return {
            table.name: _transform_sensitive_columns(
                encrypted[table.name], table, self._open
            )
            for table in SENSITIVE_COLUMNS
        }

    def recover(self, encrypted: Tables) -> DataFrame:
        """Return every stored ciphertext with its decrypted plaintext."""
        ciphertexts = union_all(
            encrypted[table.name].selectExpr(
                f"{literal(table.name)} AS table_name",
                build_stack_expr(
                    ["column_name", "row_id", "cipher"],
                    [(literal(name), table.key, name) for name in names],
                ),
            )
            for table, names in SENSITIVE_COLUMNS.items()
        )
        aad = _build_associated_data(
            F.col("table_name"), F.col("column_name"), "row_id"
        )
        return ciphertexts.filter("cipher IS NOT NULL").withColumn(
            "recovered", self._open("cipher", aad)
        )

    def _seal(self, column: str, aad: Column) -> Column:
        return F.aes_encrypt(column, self._key, F.lit("GCM"), aad=aad)

    def _open(self, column: str, aad: Column) -> Column:
        return F.try_aes_decrypt(column, self._key, F.lit("GCM"), aad=aad).cast(
            "string"
        )


def _transform_sensitive_columns(
    df: DataFrame, table: Table, transform: Callable[[str, Column], Column]
) -> DataFrame:
    aad_by_column = {
        name: _build_associated_data(F.lit(table.name), F.lit(name), table.key)
        for name in SENSITIVE_COLUMNS[table]
    }
    return df.withColumns(
        {name: transform(name, aad) for name, aad in aad_by_column.items()}
    )


def _build_associated_data(
    table_name: Column, column_name: Column, row_id: str
) -> Column:
    return F.concat_ws("/", table_name, column_name, row_id)
