"""Command-line interface: `python -m bankaudit --help`."""

from __future__ import annotations

import argparse
import inspect
import os
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from bankaudit.audit.rules import audit_risk
from bankaudit.operators.checks import Check
from bankaudit.operators.reports import ChecksFailed
from bankaudit.plans import daily
from bankaudit.policy import CASE_AND_ACCENT_INSENSITIVE, DEFAULT_POLICY, AuditPolicy
from bankaudit.quality import suites
from bankaudit.quality.jobs import check_quality, require_quality
from bankaudit.schema import Tables
from bankaudit.session import build_session
from bankaudit.sources import csv, files
from bankaudit.sources.database import Database
from bankaudit.sources.parquet import ParquetTables, save, table_path
from bankaudit.sources.store import BankStore
from bankaudit.synthetic.jobs import DEFAULT_SEED, append_synthetic_batches

QUERY_PACKAGES = "plans quality audit synthetic loading reporting monitoring streaming network sketches models".split()

# For each query that ends in a quality gate, a SQL predicate matching the result rows that indicate failure.
GATE_FAILURE_CONDITIONS = {
    "quality_gate": "true",
    "daily_run_accumulating": "run_number = 2 AND stage = 'quality' AND status = 'FAIL'",
    **dict.fromkeys(
        ["daily_run", "daily_run_generated", "daily_run_quarantined"],
        "stage = 'quality' AND status = 'FAIL'",
    ),
}

# Read secrets from environment variables so they don't appear in other users' process listings.
CREDENTIAL_ENV_VARS = {"user": "BANKAUDIT_DB_USER", "password": "BANKAUDIT_DB_PASSWORD"}
AES_KEY_ENV_VAR = "BANKAUDIT_AES_KEY"


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions defined in each package's `queries` module, keyed by name."""
    modules = [
        import_module(f"bankaudit.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status, which is 1 if a gate failed."""
    options = _build_parser().parse_args(argv)
    if options.action is _list:
        return _list()
    try:
        return options.action(build_session(options.master), options)
    except ChecksFailed as error:
        print(error, *error.__notes__, sep="\n  ", file=sys.stderr)
        return 1


def _generate(spark: SparkSession, options: argparse.Namespace) -> int:
    """Append a day's synthetic batches to a store."""
    append_synthetic_batches(
        BankStore(spark, options.location), options.batches, options.seed, options.as_of
    )
    return 0


def _check(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the quality checks and publish their report."""
    report = check_quality(
        spark, _tables(spark, options), options.reports, _checks(options)
    )
    if options.gate:
        require_quality(report)
    return 0


def _audit(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the three risk rules."""
    audit_risk(
        spark,
        _tables(spark, options),
        options.as_of,
        _policy(options),
        strict=options.gate,
    )
    return 0


def _daily(spark: SparkSession, options: argparse.Namespace) -> int:
    """Add the day's batch to a store, check the store, and audit it if all checks pass."""
    run_args = (spark, options.location, options.as_of)
    validation_config = daily.Inspection(
        _checks(options), _policy(options), options.incremental
    )
    if options.batches is not None:
        result = daily.run_on_generated_data(
            *run_args, options.batches, options.seed, validation_config
        )
    elif options.snapshot or options.jdbc or options.store:
        result = daily.run_on_snapshot(
            *run_args, _tables(spark, options), validation_config
        )
    else:
        result = daily.run_daily(*run_args, _tables(spark, options), validation_config)
    return 0 if result.succeeded else 1


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a named query on a folder of Parquet tables."""
    query = discover_queries()[options.name]
    key = bytes.fromhex(os.getenv(AES_KEY_ENV_VAR, ""))
    kwargs = {
        "as_of": options.as_of,
        "output_dir": options.output,
        "collation": options.collation,
        "key": key,
    }
    query_params = inspect.signature(query).parameters
    result = query(
        spark,
        options.data_dir,
        **{name: value for name, value in kwargs.items() if name in query_params},
    )
    if options.output:
        save(result, table_path(f"{options.output}/results", options.name))
    else:
        result.show(options.rows, truncate=False)
    return (
        0
        if result.filter(GATE_FAILURE_CONDITIONS.get(options.name, "false")).isEmpty()
        else 1
    )


def _list() -> int:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    return 0


def _tables(spark: SparkSession, options: argparse.Namespace) -> Tables:
    if options.jdbc:
        credentials = {
            name: os.environ[key]
            for name, key in CREDENTIAL_ENV_VARS.items()
            if key in os.environ
        }
        return Database(
            options.jdbc, credentials, options.connections, options.operational
        ).tables(spark)
    if options.store:
        if not files.exists(spark, options.store):
            raise FileNotFoundError(f"There is no store at {options.store}")
        return BankStore(spark, options.store).tables()
    return (
        csv.read_extract(spark, options.csv)
        if options.csv
        else ParquetTables(spark, options.parquet)
    )


def _checks(options: argparse.Namespace) -> list[Check]:
    citizen_id_pattern = (
        suites.STRICT_CITIZEN_ID_PATTERN
        if options.strict_citizen_ids
        else suites.CITIZEN_ID_PATTERN
    )
    constraints = (
        suites.constraint_checks(options.collation) if options.constraints else []
    )
    return suites.quality_checks(options.collation, citizen_id_pattern) + constraints


def _policy(options: argparse.Namespace) -> AuditPolicy:
    return AuditPolicy(
        options.high_value_limit, options.daily_limit, collation=options.collation
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bankaudit", description="Check and audit a bank's tables on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit doesn't set one"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable[..., int], *option_sets: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for add_options in option_sets:
            add_options(subparser)
        return subparser

    generate_cmd = add_command("generate", _generate, _add_store, _add_as_of)
    generate_cmd.add_argument("--batches", type=int, default=1)

    check_cmd = add_command("check", _check, _add_source, _add_checks, _add_gate)
    check_cmd.add_argument(
        "--reports", metavar="FOLDER", default=".", help="where the CSV report goes"
    )

    add_command("audit", _audit, _add_source, _add_as_of, _add_limits, _add_gate)

    daily_cmd = add_command(
        "daily", _daily, _add_store, _add_as_of, _add_checks, _add_limits
    )
    _add_source(daily_cmd, may_generate=True)
    daily_cmd.add_argument(
        "--snapshot",
        action="store_true",
        help="the files hold all history, as --jdbc and --store do",
    )
    daily_cmd.add_argument(
        "--incremental",
        action="store_true",
        help="check only the new batch, against saved state",
    )

    run_cmd = add_command("run", _run, _add_as_of)
    run_cmd.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    run_cmd.add_argument("data_dir", help="folder of <table>.parquet")
    run_cmd.add_argument(
        "--output", metavar="FOLDER", help="keep the query's tables and its result here"
    )
    run_cmd.add_argument(
        "--collation", help="for quality_report: compare text under this collation"
    )
    run_cmd.add_argument(
        "--rows", type=int, default=100, help="rows to show when there is no --output"
    )

    add_command("list", _list)
    return parser


def _add_as_of(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="default: now",
    )


def _add_store(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("location", help="folder of the store")
    parser.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="for invented batches"
    )


def _add_source(parser: argparse.ArgumentParser, may_generate: bool = False) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--parquet", metavar="FOLDER", help="read <table>.parquet"
    )
    source_group.add_argument("--csv", metavar="FOLDER", help="read <table>.csv")
    source_group.add_argument("--store", metavar="FOLDER", help="read a store")
    source_group.add_argument(
        "--jdbc",
        metavar="URL",
        help=f"read a database as ${CREDENTIAL_ENV_VARS['user']}",
    )
    if may_generate:
        source_group.add_argument(
            "--batches", type=int, help="invent this many batches"
        )
    parser.add_argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="per table of a database",
    )
    parser.add_argument(
        "--operational",
        action="store_true",
        help="the database has names like BankAccount.AccountID",
    )
    parser.add_argument(
        "--collation",
        help=f"compare text under a collation such as {CASE_AND_ACCENT_INSENSITIVE}",
    )


def _add_checks(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--constraints",
        action="store_true",
        help="also test values, ranges, keys and widths",
    )
    parser.add_argument(
        "--strict-citizen-ids",
        action="store_true",
        help="accept twelve ASCII digits only",
    )


def _add_limits(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--high-value-limit", type=int, default=DEFAULT_POLICY.high_value_limit
    )
    parser.add_argument("--daily-limit", type=int, default=DEFAULT_POLICY.daily_limit)


def _add_gate(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--gate", action="store_true", help="exit with status 1 on any FAIL"
    )
