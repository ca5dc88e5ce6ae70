"""Link auth logs to payments. A log is written before its payment exists, so the link arrives later as an update."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankaudit.operators.frames import read_deduplicated
from bankaudit.operators.joins import update_by_key
from bankaudit.schema import AUTH_LINK_UPDATE, AUTH_LOG, Tables


def linked_logs(tables: Tables) -> DataFrame:
    """Return deduplicated logs with their latest update applied, plus `previous_transaction_id` and `was_updated`."""
    updates_by_log = tables[AUTH_LINK_UPDATE.name].groupBy(AUTH_LOG.key)
    latest_updates = updates_by_log.agg(
        F.max_by("transaction_id", "update_id").alias("transaction_id")
    )
    return update_by_key(
        read_deduplicated(tables, AUTH_LOG),
        latest_updates,
        AUTH_LOG.key,
        "transaction_id",
    )
