"""SQL expression builders for seeded pseudorandom values.

Each value is derived from a hash of the seed, a salt and the row ID. Unlike `rand`, this is deterministic
regardless of partitioning and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from bankaudit.functions.quoting import literal, format_literals
from bankaudit.functions.times import SECOND


@dataclass(frozen=True)
class RowSampler:
    """Samples uniform values per row, where `row` is the row ID's SQL expression. Each salt samples independently."""

    seed: int
    table: str
    row: str

    def below(self, salt: str, upper_bound: int | str) -> str:
        return f"pmod({self._hash(salt, self.row)}, {upper_bound})"

    def between(self, salt: str, min_value: int, max_value: int) -> str:
        return f"({min_value} + {self.below(salt, max_value - min_value + 1)})"

    def choice(self, salt: str, values: Sequence[str]) -> str:
        return f"array({format_literals(values)})[{self.below(salt, len(values))}]"

    def element(self, array_col: str) -> str:
        """Return SQL that samples an element from an array column, or null if the array is empty."""
        return f"get({array_col}, int({self.below(array_col, f'nullif(size({array_col}), 0)')}))"

    def half_the_time(self, salt: str, expr: str) -> str:
        return f"if({self.below(f'has {salt}', 2)} = 0, {expr}, NULL)"

    def money(self, salt: str, min_value: int, max_value: int) -> str:
        return f"CAST({self.between(salt, min_value * 100, max_value * 100)} * 0.01 AS decimal(15,2))"

    def day(self, salt: str, start_date: str, end_date: str) -> str:
        return f"date_add({start_date}, int({self.below(salt, f'datediff({end_date}, {start_date}) + 1')}))"

    def time_before(self, salt: str, end: datetime, lookback: timedelta) -> str:
        return f"{literal(end)} - INTERVAL 1 SECOND * {self.between(salt, 0, lookback // SECOND)}"

    def digits(self, salt: str, width: int) -> str:
        return _zero_pad_sql(self.below(salt, 10**width), width)

    def unique_digits(self, salt: str, width: int) -> str:
        """Return SQL that permutes the row ID with a Feistel network. Results are unique for IDs below 10 ** width."""
        modulus = 10 ** (width // 2)
        left = f"({self.row} div {modulus})"
        right = f"pmod({self.row}, {modulus})"
        for round_index in range(4):
            round_hash = (
                f"pmod({self._hash(f'{salt} {round_index}', right)}, {modulus})"
            )
            left, right = right, f"pmod({left} + {round_hash}, {modulus})"
        return _zero_pad_sql(f"{left} * {modulus} + {right}", width)

    def uuid(self, salt: str) -> str:
        digest = f"md5(concat_ws('/', {self.seed}, {literal(self.table)}, {literal(salt)}, {self.row}))"
        return f"regexp_replace({digest}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})', '$1-$2-4$3-a$4-')"

    def _hash(self, salt: str, expr: str) -> str:
        return f"xxhash64({self.seed}L, {literal(f'{self.table}/{salt}')}, {expr})"


def _zero_pad_sql(expr: str, width: int) -> str:
    return f"lpad(string({expr}), {width}, '0')"
