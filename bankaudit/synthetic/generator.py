"""Generate batches of referentially consistent rows for all eight tables.

Each batch is assigned a fixed block of IDs in each table, and foreign keys only reference rows in the same batch.
A plan with one row per batch holds an ID array for each table. Each table explodes its own array and samples
foreign keys from the others, so generation needs no joins or shuffles and any batch can be generated independently.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from bankaudit.audit.tagging import risk_tag
from bankaudit.concurrency import map_tables_concurrently
from bankaudit.functions.enums import enforce_enum
from bankaudit.functions.quoting import literal
from bankaudit.operators.frames import conform_to_schema
from bankaudit.schema import (
    ACCOUNT,
    ALERT,
    ALERT_TYPES,
    AUTH_LOG,
    BANK_TABLES,
    CARD,
    CUSTOMER,
    DEVICE,
    MERCHANT,
    MERCHANT_CATEGORIES,
    PAYMENT,
    Table,
    get_foreign_keys,
)
from bankaudit.synthetic.draws import RowSampler


@dataclass(frozen=True)
class FanOut:
    """The minimum and maximum number of child rows per `parent` row."""

    parent: Table
    fewest: int
    most: int


# Row counts, cardinalities and value ranges for each batch.
ROWS_PER_BATCH = {CUSTOMER: 10, MERCHANT: 10, AUTH_LOG: 20, PAYMENT: 50, ALERT: 10}
FAN_OUTS = {
    ACCOUNT: FanOut(CUSTOMER, 1, 3),
    CARD: FanOut(ACCOUNT, 0, 2),
    DEVICE: FanOut(CUSTOMER, 1, 3),
}
LINKED_LOGS_PER_BATCH = 10
PAYMENT_AMOUNT_RANGE = (10_000, 50_000_000)
BALANCE_RANGE = (100_000, 50_000_000)
ACTIVITY_SPAN = timedelta(days=30)
EVENT_TIMES = {
    DEVICE: "last_used",
    AUTH_LOG: "auth_date",
    PAYMENT: "transaction_date",
    ALERT: "alert_date",
}

# Word lists for synthetic names and addresses.
GIVEN_NAMES = "An Bao Chi Dung Giang Hanh Hieu Khanh Lan Linh Mai Minh Nam Phuc Son Thao Trang Tuan Vy Yen".split()
FAMILY_NAMES = (
    "Bui Dang Do Duong Ho Hoang Le Ly Ngo Nguyen Pham Phan Tran Vo Vu".split()
)
STREETS = "Bamboo Banyan Canal Harbour Lantern Lotus Market Orchid Pagoda River Silk Tamarind".split()
CITIES = (
    "Can Tho",
    "Da Lat",
    "Da Nang",
    "Ha Noi",
    "Hai Phong",
    "Ho Chi Minh City",
    "Hue",
    "Nha Trang",
)
COMPANY_FORMS = ("and Partners", "Company", "Group", "Services", "Trading")

# Bound the number of batches per task to avoid both small and oversized output files.
FEWEST_BATCHES_PER_TASK = 1000
MOST_BATCHES_PER_TASK = 50_000


def get_id_block_size(table: Table) -> int:
    """Return the number of IDs reserved per batch. Tables with variable row counts leave some IDs unused."""
    if fan_out := FAN_OUTS.get(table):
        return get_id_block_size(fan_out.parent) * fan_out.most
    return ROWS_PER_BATCH[table]


def build_batch_id_sql(table: Table) -> str:
    """Return SQL that derives the batch ID from a primary or foreign key column named `table.key`."""
    return f"(({table.key} - 1) div {get_id_block_size(table)})"


def generate(
    spark: SparkSession, batch_ids: range, seed: int, as_of: datetime
) -> dict[str, DataFrame]:
    """Generate all eight tables for `batch_ids`. Writing a disallowed value raises an error naming the field."""
    plan_df = _build_batch_plan(spark, batch_ids, seed)
    return map_tables_concurrently(
        spark, lambda table: _generate_table(plan_df, table, seed, as_of), BANK_TABLES
    )


def _generate_table(
    plan_df: DataFrame, table: Table, seed: int, as_of: datetime
) -> DataFrame:
    exprs = _build_column_exprs(table, RowSampler(seed, table.name, table.key), as_of)
    df = plan_df.selectExpr("*", f"explode({table.name}) AS {table.key}")
    df = df.selectExpr(
        table.key, *(f"{expr} AS {name}" for name, expr in exprs.items())
    )
    if table is PAYMENT:
        df = df.withColumn("risk_tag", risk_tag(PAYMENT.key, seed))
    enum_checks = {
        field.name: enforce_enum(table, field)
        for field in table.fields
        if field.allowed
    }
    return conform_to_schema(df.withColumns(enum_checks), table.schema())


def _build_batch_plan(spark: SparkSession, batch_ids: range, seed: int) -> DataFrame:
    """Return one row per batch with an ID array column named after each table, plus `linked_logs`."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, len(batch_ids) // FEWEST_BATCHES_PER_TASK
    )
    num_partitions = max(1, parallelism, len(batch_ids) // MOST_BATCHES_PER_TASK)
    plan_df = spark.range(
        batch_ids.start, batch_ids.stop, batch_ids.step, num_partitions
    ).selectExpr(
        *(
            f"sequence(id * {num_rows} + 1, (id + 1) * {num_rows}) AS {table.name}"
            for table, num_rows in ROWS_PER_BATCH.items()
        )
    )
    for table, fan_out in FAN_OUTS.items():
        child_count = RowSampler(seed, table.name, "parent").between(
            "rows", fan_out.fewest, fan_out.most
        )
        child_ids = f"slice(sequence((parent - 1) * {fan_out.most} + 1, parent * {fan_out.most}), 1, int({child_count}))"
        plan_df = plan_df.selectExpr(
            "*",
            f"flatten(transform({fan_out.parent.name}, parent -> {child_ids})) AS {table.name}",
        )
    sort_key = RowSampler(seed, AUTH_LOG.name, "log").below("lot", 2**62)
    shuffled_logs = f"sort_array(transform({AUTH_LOG.name}, log -> named_struct('lot', {sort_key}, 'id', log))).id"
    return plan_df.selectExpr(
        "*", f"slice({shuffled_logs}, 1, {LINKED_LOGS_PER_BATCH}) AS linked_logs"
    )


def _build_column_exprs(
    table: Table, draw: RowSampler, as_of: datetime
) -> dict[str, str]:
    """Return SQL expressions by column name, merging schema-derived defaults with table-specific overrides."""
    exprs = {table.arrival: literal(as_of)}
    for field in table.fields:
        if field.allowed:
            exprs[field.name] = draw.choice(field.name, field.allowed)
        elif field.bounds:
            exprs[field.name] = draw.between(field.name, *field.bounds)
    for fk in get_foreign_keys(table):
        parent_id = draw.element(fk.parent.name)
        exprs[fk.column] = (
            parent_id if fk.required else draw.half_the_time(fk.column, parent_id)
        )
    if fan_out := FAN_OUTS.get(table):
        exprs[fan_out.parent.key] = f"({table.key} - 1) div {fan_out.most} + 1"
    if event_time := EVENT_TIMES.get(table):
        exprs[event_time] = draw.time_before(event_time, as_of, ACTIVITY_SPAN)
    return exprs | _EXPR_BUILDERS_BY_TABLE[table](draw, literal(as_of.date()))


def _build_customer_exprs(draw: RowSampler, today: str) -> dict[str, str]:
    first_name = draw.choice("first_name", GIVEN_NAMES)
    last_name = draw.choice("last_name", FAMILY_NAMES)
    return {
        "first_name": first_name,
        "last_name": last_name,
        "email": f"lower(concat({first_name}, '.', {last_name}, customer_id, '@example.com'))",
        "phone": f"concat('+999', {draw.digits('phone', 9)})",
        "address": _build_address_expr(draw),
        "cccd_passport": draw.unique_digits("cccd_passport", 12),
        "date_of_birth": draw.day(
            "birth",
            f"add_months({today}, -81 * 12) + 1",
            f"add_months({today}, -18 * 12)",
        ),
    }


def _build_account_exprs(draw: RowSampler, today: str) -> dict[str, str]:
    return {
        "account_number": draw.unique_digits("account_number", 16),
        "balance": draw.money("balance", *BALANCE_RANGE),
        "open_date": draw.day("open_date", f"add_months({today}, -24)", today),
        "status": draw.choice("status", ("Active", "Frozen")),
    }


def _build_card_exprs(draw: RowSampler, today: str) -> dict[str, str]:
    return {
        "card_number": draw.unique_digits("card_number", 16),
        "expiry_date": draw.day("expiry_date", today, f"add_months({today}, 36)"),
        "cvv": draw.digits("cvv", 3),
    }


def _build_merchant_exprs(draw: RowSampler, today: str) -> dict[str, str]:
    return {
        "merchant_name": f"concat({draw.choice('owner', FAMILY_NAMES)}, ' ', {draw.choice('form', COMPANY_FORMS)})",
        "category": draw.choice("category", MERCHANT_CATEGORIES),
        "location": _build_address_expr(draw),
    }


def _build_device_exprs(draw: RowSampler, today: str) -> dict[str, str]:
    octets = [
        draw.between("network", 1, 223),
        *(draw.below(f"octet {position}", 256) for position in (2, 3, 4)),
    ]
    return {
        "device_fingerprint": draw.uuid("fingerprint"),
        "ip_address": f"concat_ws('.', {', '.join(octets)})",
    }


def _build_auth_log_exprs(draw: RowSampler, today: str) -> dict[str, str]:
    return {
        "transaction_id": f"if(array_contains(linked_logs, auth_log_id), {draw.element(PAYMENT.name)}, NULL)",
        "otp_code": draw.half_the_time("otp_code", draw.digits("otp_code", 6)),
        "biometric_data": draw.half_the_time(
            "biometric_data", draw.uuid("biometric_data")
        ),
    }


def _build_payment_exprs(draw: RowSampler, today: str) -> dict[str, str]:
    return {"amount": draw.money("amount", *PAYMENT_AMOUNT_RANGE)}


def _build_alert_exprs(draw: RowSampler, today: str) -> dict[str, str]:
    return {"alert_type": draw.choice("alert_type", ALERT_TYPES)}


def _build_address_expr(draw: RowSampler) -> str:
    number = draw.between("house", 1, 999)
    street = draw.choice("street", STREETS)
    city = draw.choice("city", CITIES)
    return f"concat({number}, ' ', {street}, ' Street, ', {city})"


_EXPR_BUILDERS_BY_TABLE = {
    CUSTOMER: _build_customer_exprs,
    ACCOUNT: _build_account_exprs,
    CARD: _build_card_exprs,
    MERCHANT: _build_merchant_exprs,
    DEVICE: _build_device_exprs,
    AUTH_LOG: _build_auth_log_exprs,
    PAYMENT: _build_payment_exprs,
    ALERT: _build_alert_exprs,
}
