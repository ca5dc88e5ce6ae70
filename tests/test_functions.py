from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bankaudit.functions.enums import enforce_enum, normalize_enum_value
from bankaudit.functions.parsing import try_parse
from bankaudit.functions.quoting import literal
from bankaudit.functions.times import HOUR, floor_time
from bankaudit.operators.frames import create_local_df
from bankaudit.schema import CUSTOMER, DATE, DEVICE, MONEY, SCORE, TIME


def evaluate(spark, expression, inputs, input_type="string"):
    df = create_local_df(spark, [(value,) for value in inputs], f"value {input_type}")
    return dict(df.select("value", expression).collect())


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            MONEY,
            {
                "0": 0,
                "-0.5": Decimal("-0.5"),
                "007.10": Decimal("7.1"),
                "9999999999999.99": Decimal("9999999999999.99"),
            },
            [
                "1" * 14,
                "1.234",
                "1.",
                ".5",
                "+1",
                "1e3",
                "1,000",
                " 1",
                "1\n",
                "１",
                "NaN",
            ],
        ),
        (SCORE, {"-5": -5, "999999999": 999_999_999}, ["1234567890", "5.0", "5 "]),
        (
            DATE,
            {
                "2024-02-29": date(2024, 2, 29),
                "0001-01-01": date.min,
                "1582-10-10": date(1582, 10, 10),
            },
            ["2023-02-29", "0000-01-01", "2024-1-1", "2024", "2024-01-01 00:00:00"],
        ),
        (
            TIME,
            {
                "9999-12-31 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
                "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
            },
            [
                "2024-01-01 24:00:00",
                "2024-01-01 23:59:60",
                "2024-01-01T00:00:00",
                "2024-01-01 00:00:00.5",
                "2024-01-01",
            ],
        ),
    ],
)
def test_try_parse_accepts_only_supported_formats(
    spark, data_type, readable, unreadable
):
    expected = readable | dict.fromkeys([*unreadable, "", None])
    assert evaluate(spark, try_parse(F.col("value"), data_type), expected) == expected


def test_floor_time_handles_pre_epoch_times_and_dst_transitions(spark):
    times = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 1),
        datetime.max,
    ]
    expected = {time: time.replace(minute=0, second=0, microsecond=0) for time in times}
    assert (
        evaluate(spark, floor_time("value", HOUR), times, "timestamp_ntz") == expected
    )


def test_literals_round_trip_through_sql_parser(spark):
    originals = [
        "it's",
        "back\\slash\\n",
        "two\nlines",
        5,
        None,
        date(2024, 1, 2),
        datetime(2024, 1, 2, 3, 4, 5, 6),
    ]
    assert (
        list(spark.range(1).selectExpr(*map(literal, originals)).first()) == originals
    )
    with pytest.raises(ValueError, match="no zone"):
        literal(datetime(2024, 1, 1, tzinfo=timezone(timedelta(hours=7))))


@pytest.mark.parametrize("value", ["Gone", None])
def test_enforce_enum_error_includes_field_and_value(spark, value):
    df = create_local_df(spark, [("Active",), (value,)], "status string")
    message = rf"Invalid bank_customer.status: {value}. Must be one of \['Active', 'Suspended', 'Inactive'\]"
    with pytest.raises(Exception, match=message):
        df.select(enforce_enum(CUSTOMER, CUSTOMER.field("status"))).collect()


def test_enum_normalization_ignores_only_ascii_case_and_surrounding_spaces(spark):
    expected = {
        "  bLOCKED ": "Blocked",
        "Blocked\t": None,
        "Bloc\N{KELVIN SIGN}ed": None,
        "Block ed": None,
        None: None,
    }
    assert (
        evaluate(
            spark,
            normalize_enum_value(F.col("value"), DEVICE.field("status")),
            expected,
        )
        == expected
    )
