"""Track audit findings across nightly runs as new, standing (still open) or cleared."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bankaudit.audit import rules
from bankaudit.operators.frames import union_all
from bankaudit.policy import DEFAULT_POLICY, AuditPolicy
from bankaudit.schema import Tables
from bankaudit.sources.commits import AppendTable

LEDGER_SCHEMA = "run_number int, check_order int, subject_id bigint, state string, amount decimal(25,2)"
FINDING_KEY = ["check_order", "subject_id"]


class FindingsLedger:
    """Append-only ledger with a row per run and check for each payment or customer flagged in that or the prior run."""

    def __init__(
        self, spark: SparkSession, base_dir: str, policy: AuditPolicy = DEFAULT_POLICY
    ):
        self._entries = AppendTable(
            spark, f"{base_dir}/findings_ledger", StructType.fromDDL(LEDGER_SCHEMA)
        )
        self._policy = policy

    def read(self) -> DataFrame:
        return self._entries.read()

    def record(self, run_number: int, tables: Tables, as_of: datetime) -> None:
        """Audit the tables and append each finding with its state relative to the previous run.

        Run numbers must increase. Recording is idempotent: repeating a run is a no-op.
        """
        committed_runs = self._entries.commits()
        if run_number in committed_runs:
            return
        if committed_runs and run_number < committed_runs[-1]:
            raise ValueError(f"Run {run_number} can't follow run {committed_runs[-1]}")
        previous_findings = self._entries.read_commits(committed_runs[-1:]).filter(
            "state <> 'cleared'"
        )
        joined = self._findings(tables, as_of).join(
            previous_findings.selectExpr(*FINDING_KEY, "true AS before"),
            FINDING_KEY,
            "full",
        )
        state = (
            F.when(F.isnull("now"), "cleared")
            .when(F.isnull("before"), "new")
            .otherwise("standing")
        )
        self._entries.append(
            joined.withColumns({"run_number": F.lit(run_number), "state": state}),
            run_number,
        )

    def _findings(self, tables: Tables, as_of: datetime) -> DataFrame:
        findings_by_rule = [
            rules.find_high_value_weak_auth(tables, self._policy).select(
                "transaction_id", "amount"
            ),
            rules.find_untrusted_device_payments(tables, self._policy, "amount").select(
                "transaction_id", "amount"
            ),
            rules.daily_limit_breaches(tables, as_of, self._policy).select(
                "customer_id", "total_amount"
            ),
        ]
        return union_all(
            findings.toDF("subject_id", "amount").selectExpr(
                "*", f"{check_order} AS check_order", "true AS now"
            )
            for check_order, findings in enumerate(findings_by_rule, start=1)
        )
