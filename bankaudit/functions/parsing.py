"""Strict parsing of string values from source feeds.

Spark's casts trim spaces, drop extra decimal places and accept exponents and partial dates. A bank
should reject such input, so a value is cast only if it exactly matches the expected format.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from bankaudit.schema import DATE, MONEY, SCORE, TEXT, TIME

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

PARSE_PATTERNS = {
    MONEY: r"-?[0-9]{1,13}(\.[0-9]{1,2})?",
    SCORE: r"-?[0-9]{1,9}",
    DATE: _DATE_PATTERN,
    TIME: _DATE_PATTERN + r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}


def try_parse(text: Column, data_type: DataType) -> Column:
    """Parse the text as `data_type`, returning null if it is null or malformed."""
    if data_type == TEXT:
        return text
    return F.when(
        text.rlike(rf"\A{PARSE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )


def is_unparseable(text: Column, data_type: DataType) -> Column:
    return text.isNotNull() & try_parse(text, data_type).isNull()
