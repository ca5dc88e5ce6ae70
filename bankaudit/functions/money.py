"""Exact aggregation of monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bankaudit.schema import MONEY_TOTAL


def money_total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none. Re-aggregating totals preserves the data type."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)
