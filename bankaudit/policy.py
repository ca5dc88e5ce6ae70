"""Thresholds and reference lists used to audit payments."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = datetime(2024, 1, 31)
"""The default business timestamp for the built-in queries."""

CASE_AND_ACCENT_INSENSITIVE = "UNICODE_CI_AI"
"""The collation that the operational database uses for string comparison."""


@dataclass(frozen=True)
class AuditPolicy:
    """Risk audit settings. Limits are in Vietnamese dong, and an amount equal to a limit passes.

    String comparison is exact unless `collation` names a Spark collation such as `CASE_AND_ACCENT_INSENSITIVE`.
    """

    high_value_limit: int = 10_000_000
    daily_limit: int = 20_000_000
    look_back: timedelta = timedelta(hours=24)
    strong_auth_types: tuple[str, ...] = ("OTP", "Biometric")
    untrusted_device_statuses: tuple[str, ...] = ("Suspicious", "Blocked")
    collation: str | None = None

    def is_high_value(self, amount_col: str = "amount") -> Column:
        return F.col(amount_col) > self.high_value_limit

    def is_strong(self, auth_type_col: str = "auth_type") -> Column:
        return self._text(auth_type_col).isin(*self.strong_auth_types)

    def is_untrusted(self, device_status_col: str = "status") -> Column:
        return self._text(device_status_col).isin(*self.untrusted_device_statuses)

    def is_breach(
        self, total_col: str = "total_amount", has_strong_auth_col: str = "any_strong"
    ) -> Column:
        """Return whether a group of payments exceeds the daily limit and none of them used strong authentication."""
        return (F.col(total_col) > self.daily_limit) & ~F.col(has_strong_auth_col)

    def _text(self, column: str) -> Column:
        return F.collate(column, self.collation) if self.collation else F.col(column)


DEFAULT_POLICY = AuditPolicy()
