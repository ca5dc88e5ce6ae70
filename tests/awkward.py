"""Generate a small random banking dataset of edge cases. All data, including names and numbers, is synthetic.

Foreign keys are skewed (a third reference id 1) and many are orphaned. Any column may be null, logs contain
duplicates, and amounts and timestamps cluster at the rule thresholds, down to 0.01 and one microsecond.
"""

from datetime import date, datetime, timedelta
from random import Random

from bankaudit.schema import (
    DATE,
    DEVICE,
    DEVICE_CHANGE,
    ID,
    MONEY,
    PAYMENT,
    SCORE,
    TABLES_BY_NAME,
    TIME,
)

TABLE_SIZES = {
    "bank_customer": 60,
    "bank_account": 80,
    "bank_card": 20,
    "merchant": 40,
    "device": 200,
    "authentication_log": 700,
    "payment_transaction": 600,
    "fraud_alert": 60,
    "payment_intake": 400,
    "auth_link_update": 200,
    "device_change": 300,
}
ID_RANGES = {TABLES_BY_NAME[name].key: size for name, size in TABLE_SIZES.items()}

AMOUNTS = "-7000000 0 0.01 100000 7999999.99 8000000 9000000 10000000 10000000.01 20000000 20000000.01".split()
DATES = [
    date(1900, 1, 1),
    date(1943, 1, 31),
    date(1943, 2, 1),
    date(2006, 1, 31),
    date(2006, 2, 1),
    date(2024, 1, 30),
]
# The last timestamp doesn't exist in New York because it falls in the daylight saving time gap.
TIMESTAMPS = [datetime(2024, 1, day) for day in (23, 24, 28, 29, 30, 31)] + [
    datetime(2024, 3, 10, 2, 30)
]
STRINGS_BY_COLUMN = {
    "cccd_passport": [
        "012345678901\n",
        "012345678901\r\n",
        "０１２３４５６７８９０１",
        "B1234567",
        "0123-4567-8901",
        "",
    ],
    "category": ["Retail", "Retail", "Retail", "Food"],
    "alert_type": ["Unusual Activity", "Suspicious Device", "x" * 256],
    "amount": ["1e5", " 5", "5\n", "1,000", "1.234", "9" * 14, "５", "+5", "5.", ""],
    "transaction_date": [
        "2024-02-30 00:00:00",
        "0000-01-01 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01T00:00:00",
        "",
    ],
}
EDGE_CASE_STRINGS = [
    "",
    " ",
    "NULL",
    "a@x",
    "A@x ",
    "á@x",
    "+99 123",
    "99123",
    'say "hi",\r\n\\',
    "é" * 255,
    "😀" * 256,
]


def generate_edge_case_rows(seed):
    rng = Random(seed)
    rows_by_table = {}
    for name, size in TABLE_SIZES.items():
        table = TABLES_BY_NAME[name]
        rows = [
            (key, _values(rng, table, key))
            for key in range(-2, size)
            if rng.random() > 0.03
        ]
        if table.repeats:
            rows += rng.choices(rows, k=size // 10) + [rng.choice(rows)] * (size // 3)
        rng.shuffle(rows)
        rows_by_table[name] = rows
    return rows_by_table


def _values(rng, table, key):
    required_id_by_table = {
        "payment_intake": "transaction_id",
        "auth_link_update": "auth_log_id",
        "device_change": "device_id",
    }
    non_null_columns = (required_id_by_table.get(table.name), "is_delete", "changed_at")
    values = {table.arrival: _generate_timestamp(rng)}
    for field in table.fields[1:]:
        is_null = rng.random() < (
            0.3 if field.data_type == ID and not field.required else 0.02
        )
        values[field.name] = (
            None
            if is_null and field.name not in non_null_columns
            else _generate_value(rng, table, field, key)
        )
    return values


def _generate_value(rng, table, field, key):
    if field.name == "is_delete":
        return rng.random() < 0.2
    if field.data_type == ID:
        return (
            1 if rng.random() < 1 / 3 else rng.randrange(-2, ID_RANGES[field.name] + 1)
        )
    if field.data_type == TIME:
        return _generate_timestamp(rng)
    if choices := {MONEY: AMOUNTS, DATE: DATES, SCORE: [-1, 0, 50, 100, 101]}.get(
        field.data_type
    ):
        return rng.choice(choices)

    target_table = {"payment_intake": PAYMENT, DEVICE_CHANGE.name: DEVICE}.get(
        table.name, table
    )
    if allowed := target_table.field(field.name).allowed:
        # A single strong authentication exempts the whole day, so keep them rare or no limit would be breached.
        value = rng.choice(
            allowed + ("Password",) * 6 if field.name == "auth_type" else allowed
        )
        malformed_value = rng.choice(
            [value.upper(), f" {value} ", f"{value}\t", "Lost", ""]
        )
        return value if rng.random() < 0.9 else malformed_value
    well_formed_values = {
        "amount": rng.choice(AMOUNTS),
        "transaction_date": f"{_generate_timestamp(rng):%Y-%m-%d %H:%M:%S}",
    }
    if rng.random() < 0.8 and field.name not in ("category", "alert_type"):
        return well_formed_values.get(field.name, f"{key + 2:012}")
    return rng.choice(STRINGS_BY_COLUMN.get(field.name, EDGE_CASE_STRINGS))


def _generate_timestamp(rng):
    minutes = rng.choice([0, 0, 5, 15, 30, 60, 120, 360, 720])
    return rng.choice(TIMESTAMPS) + timedelta(
        minutes=minutes, microseconds=rng.choice([-1, 0, 0, 0, 1])
    )
