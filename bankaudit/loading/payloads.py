"""Parse the JSON payloads of onboarding records.

Payloads are parsed as variants and cast to maps, because a struct can't distinguish an omitted field, which
takes the declared default, from an explicit null, which must stay visible to the null check.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, MapType

from bankaudit.functions.parsing import try_parse
from bankaudit.schema import (
    ACCOUNT,
    CARD,
    CUSTOMER,
    DEVICE,
    MERCHANT,
    MONEY,
    TEXT,
    Field,
    build_struct_type,
)

ITEMS_TYPE = ArrayType(
    build_struct_type(item_path=TEXT, parent=IntegerType(), fields=MapType(TEXT, TEXT))
)

_END_MARKER = token_hex(16)


def parse_payloads(records_df: DataFrame) -> DataFrame:
    """Add a `readable` flag and an item array for each of the merchant, customer, account, card and device tables.

    A payload is readable if it is a single JSON object whose arrays are omitted, null or contain only objects.
    Duplicate keys in any object are ambiguous and make the payload unreadable.
    Each `ITEMS_TYPE` column is named after its table. An item has an `item_path` of 1-based array positions,
    a `parent` index into the parent table's items, and its `fields` as a string map.
    """
    # Spark stops parsing after the first JSON value. Wrapping the payload in an array makes trailing content an
    # error, and requiring a random end marker prevents a sender from closing the array early.
    end_marker_json = f'{{"{_END_MARKER}": 1}}'
    wrapped_sql = f"try_cast(try_parse_json(concat('[', payload, ', {end_marker_json}]')) AS array<map<string, variant>>)"
    document_sql = f"if(size(wrapped) = 2 AND map_keys(get(wrapped, 1)) = array('{_END_MARKER}'), wrapped[0], NULL)"
    readable_sql = f"""
        document IS NOT NULL AND {_is_object_list_sql("document.accounts")} AND {_is_object_list_sql("document.devices")}
        AND forall(accounts, account -> {_is_object_list_sql("account.cards")})
    """
    cards_sql = f"transform({_object_list_sql('account.cards')}, (card, j) -> {_item_struct_sql('card', 'i', 'i + 1', 'j + 1')})"
    return (
        records_df.selectExpr("*", f"{wrapped_sql} AS wrapped")
        .selectExpr("*", f"{document_sql} AS document")
        .selectExpr("*", f"{_object_list_sql('document.accounts')} AS accounts")
        .selectExpr(
            *records_df.columns,
            f"coalesce({readable_sql}, false) AS readable",
            f"array({_item_struct_sql('document', '0')}) AS {MERCHANT.name}",
            f"array({_item_struct_sql('document', '0')}) AS {CUSTOMER.name}",
            f"transform(accounts, (account, i) -> {_item_struct_sql('account', '0', 'i + 1')}) AS {ACCOUNT.name}",
            f"flatten(transform(accounts, (account, i) -> {cards_sql})) AS {CARD.name}",
            f"transform({_object_list_sql('document.devices')}, (item, i) -> {_item_struct_sql('item', '0', 'i + 1')}) AS {DEVICE.name}",
        )
    )


def parse_field_value(fields: Column, field: Field) -> Column:
    """Parse a field to its declared type, using its default, if any, when omitted. Null or unparseable values yield null."""
    value = try_parse(fields[field.name], field.data_type)
    if field.default is None:
        return value
    return F.when(F.map_contains_key(fields, field.name), value).otherwise(
        F.lit(field.default).cast(field.data_type)
    )


def resolve_defaults(records_df: DataFrame) -> DataFrame:
    """Return the final value of each account balance and merchant risk score, and how it was resolved."""
    balances = F.transform(
        ACCOUNT.name,
        lambda item: _resolve_field_default(item["fields"], ACCOUNT.field("balance")),
    )
    risk_scores = F.transform(
        MERCHANT.name,
        lambda item: _resolve_field_default(
            item["fields"], MERCHANT.field("risk_score")
        ),
    )
    record_type = F.when(F.col("readable"), F.col("record_type"))
    values = F.when(record_type == "customer", balances).when(
        record_type == "merchant", risk_scores
    )
    items_df = parse_payloads(records_df.distinct()).select(
        "record_id", F.posexplode(values).alias("position", "value")
    )
    return items_df.selectExpr("record_id", "position + 1 AS item_number", "value.*")


def _resolve_field_default(fields: Column, field: Field) -> Column:
    value = parse_field_value(fields, field)
    outcome = (
        F.when(~F.map_contains_key(fields, field.name), "defaulted")
        .when(fields[field.name].isNull(), "explicit_null")
        .when(value.isNull(), "unreadable")
        .otherwise("given")
    )
    return F.struct(
        F.lit(field.name).alias("column_name"),
        outcome.alias("outcome"),
        value.cast(MONEY).alias("final_value"),
    )


def _as_maps_sql(variant_sql: str) -> str:
    """Build SQL that casts a variant to an array of maps. Non-arrays and non-object elements become null."""
    return f"try_cast({variant_sql} AS array<map<string, variant>>)"


def _object_list_sql(variant_sql: str) -> str:
    return f"coalesce({_as_maps_sql(variant_sql)}, array())"


def _is_object_list_sql(variant_sql: str) -> str:
    all_objects_sql = (
        f"forall({_as_maps_sql(variant_sql)}, element -> element IS NOT NULL)"
    )
    return f"({variant_sql} IS NULL OR is_variant_null({variant_sql}) OR {all_objects_sql})"


def _scalar_fields_sql(fields_sql: str) -> str:
    filtered_sql = f"map_filter({fields_sql}, (name, value) -> name NOT IN ('accounts', 'cards', 'devices'))"
    return f"cast({filtered_sql} AS map<string, string>)"


def _item_struct_sql(fields_sql: str, parent_index_sql: str, *positions: str) -> str:
    path_args = ", ".join(["'.'", *positions])
    return f"struct(concat_ws({path_args}) AS item_path, {parent_index_sql} AS parent, {_scalar_fields_sql(fields_sql)} AS fields)"
