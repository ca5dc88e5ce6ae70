from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from bankaudit.concurrency import run_concurrently
from bankaudit.operators.frames import create_local_df
from bankaudit.schema import BANK_TABLES, ID, MERCHANT, TEXT, build_struct_type
from bankaudit.sources import commits, csv, files
from bankaudit.sources.commits import AppendTable, KeyedTable
from bankaudit.sources.parquet import ParquetTables, save
from bankaudit.sources.scratch import materialize, scratch_folder, scratch_scope
from bankaudit.sources.store import BankStore
from tests.support import NOON, make_bank_tables, row, values, write_bank

KEY_VALUE_SCHEMA = build_struct_type(key=ID, value=TEXT)
MONDAY = date(2024, 1, 29)
TUESDAY = date(2024, 1, 30)

# Synthetic strings that exercise quoting, escaping and encoding edge cases.
EDGE_CASE_STRINGS = [
    None,
    "",
    "NULL",
    " a ",
    "007",
    "a,b",
    '"',
    '""',
    '"a" "b',
    "\\",
    '\\"',
    "\\N",
    "#",
]
EDGE_CASE_STRINGS += [
    "a\rb",
    "a\nb",
    "a\r\n",
    "\n",
    "\t",
    "\0",
    "a\0b",
    "\ufeffx",
    "é😀 ",
    "x" * 40_000,
]


def make_edge_case_tables(spark):
    return make_bank_tables(
        spark,
        bank_customer=[
            row(key, first_name=text, address=text, date_of_birth=date.min)
            for key, text in enumerate(EDGE_CASE_STRINGS)
        ],
        bank_account=[
            row(-5, balance="-9999999999999.99", open_date=date.max),
            row(2**62, balance="0.10"),
        ],
        fraud_alert=[
            row(1, status="False", alert_date=datetime(2024, 3, 10, 2, 30, 0, 1))
        ]
        * 2,
    )


def assert_same_tables(actual, expected):
    for table in BANK_TABLES:
        assert actual[table.name].dtypes == expected[table.name].dtypes
        assert values(actual[table.name]) == values(expected[table.name])


def inject_write_failure(df):
    """Return the DataFrame with a filter that raises an error when it is written."""
    return df.repartition(1).filter(
        "assert_true(spark_partition_id() < 0, 'stopped on purpose') IS NULL"
    )


def test_commit_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    df = create_local_df(spark, [(1, "a")], KEY_VALUE_SCHEMA)
    with pytest.raises(Exception, match="stopped on purpose"):
        table.append(inject_write_failure(df))
    assert (table.commits(), values(table.read())) == ([], [])

    table.append(df, commit=0)
    table.append(df, commit=0)
    table.append_missing(
        create_local_df(spark, [(1, "again"), (2, "b")], KEY_VALUE_SCHEMA), "key"
    )
    assert values(table.read()) == [(1, "a"), (2, "b")]
    assert values(table.read(before=1)) == [(1, "a")]


def test_keyed_table_reads_are_consistent_across_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(commits, "COMMITS_PER_SNAPSHOT", 2)
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    changes = [
        ({1: "a", 2: "b"}, []),
        ({2: "c", 3: "d"}, [1, 2]),
        ({4: None}, [3]),
        ({1: "e"}, []),
        ({}, [4]),
        ({3: "f"}, []),
    ]
    expected_states = [{}]
    for upserts, replaced_keys in changes:
        table.upsert(
            create_local_df(spark, upserts.items(), KEY_VALUE_SCHEMA),
            replacing=create_local_df(spark, zip(replaced_keys), "key long"),
        )
        expected_states.append(
            {
                key: value
                for key, value in expected_states[-1].items()
                if key not in replaced_keys
            }
            | upserts
        )

    assert [values(table.read(before=commit)) for commit in range(7)] == [
        sorted(state.items()) for state in expected_states
    ]
    assert {
        Path(file_uri).parent.relative_to(f"file:{tmp_path}").as_posix()
        for file_uri in table.read().inputFiles()
    } == {
        "snapshots/commit=4",
        "changes/commit=5",
    }


@pytest.mark.parametrize(
    "append",
    [
        lambda store, batch_date, batch: store.append(
            batch_date, batch, f"{batch_date:%A}"
        ),
        lambda store, batch_date, batch: store.append_by_arrival([batch_date], batch),
    ],
    ids=["whole batch", "by arrival"],
)
def test_partially_written_batch_is_not_visible_until_retry_succeeds(
    spark, tmp_path, append
):
    def read_inventory():
        return values(
            BankStore(spark, str(tmp_path)).inventory(),
            "table_name",
            "batch_date",
            "stored_rows",
        )

    store = BankStore(spark, str(tmp_path))
    assert read_inventory() == []
    append(
        store,
        MONDAY,
        make_bank_tables(spark, merchant=[row(1, loaded_at=datetime(2024, 1, 29))]),
    )
    monday_files = set(tmp_path.glob(f"*/batch_date={MONDAY}/*/*"))

    batch = make_bank_tables(spark, merchant=[row(2), row(3)], device=[row(1)])
    with pytest.raises(Exception, match="stopped on purpose"):
        append(
            store, TUESDAY, batch | {"device": inject_write_failure(batch["device"])}
        )
    assert list(tmp_path.glob(f"merchant/batch_date={TUESDAY}/*/*.parquet"))
    assert read_inventory() == [("merchant", MONDAY, 1)]

    for _ in range(2):
        append(store, TUESDAY, batch)
        assert read_inventory() == [
            ("device", TUESDAY, 1),
            ("merchant", MONDAY, 1),
            ("merchant", TUESDAY, 2),
        ]
    assert set(tmp_path.glob(f"*/batch_date={MONDAY}/*/*")) == monday_files


def test_store_applies_defaults_and_registers_sql_views(spark, tmp_path):
    batch = make_bank_tables(spark, merchant=[row(1)])
    store = BankStore(spark, str(tmp_path))
    store.append(MONDAY, batch | {"merchant": batch["merchant"].drop("risk_score")})
    store.register_views()
    assert values(spark.sql("SELECT merchant_id, risk_score FROM merchant")) == [(1, 0)]


def test_late_arriving_rows_are_appended_to_existing_date_partition(spark, tmp_path):
    store = BankStore(spark, str(tmp_path))
    for merchants in ([row(1)], [row(1), row(2)]):
        store.append_by_arrival([TUESDAY], make_bank_tables(spark, merchant=merchants))
    assert values(store.tables()["merchant"], "merchant_id", "batch_date") == [
        (1, TUESDAY),
        (2, TUESDAY),
    ]


def test_missing_column_uses_default_and_explicit_null_is_preserved(spark, tmp_path):
    data_dir = write_bank(
        tmp_path, bank_account=[row(1, balance=None), row(2, balance=7)]
    )
    missing_column_df = make_bank_tables(spark, bank_account=[row(3)])[
        "bank_account"
    ].drop("balance")
    missing_column_df.write.parquet(f"{data_dir}/bank_account.parquet", mode="append")
    accounts_df = ParquetTables(spark, data_dir)["bank_account"]
    assert values(accounts_df, "account_id", "balance") == [(1, None), (2, 7), (3, 0)]
    assert values(accounts_df.filter("balance = 0"), "account_id") == [3]


def test_csv_extract_fails_on_malformed_value_in_unselected_column(spark, tmp_path):
    csv.write_extract(spark, make_bank_tables(spark), str(tmp_path))
    (tmp_path / "merchant.csv/more.csv").write_text(
        f"{','.join(MERCHANT.columns)}\n1,a,b,c,5,yesterday\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv.read_extract(spark, str(tmp_path))["merchant"].select(
            "merchant_id"
        ).collect()


def test_csv_round_trip_is_lossless(spark, tmp_path):
    tables = make_edge_case_tables(spark)
    csv.write_extract(spark, tables, str(tmp_path))
    assert_same_tables(csv.read_extract(spark, str(tmp_path)), tables)


@pytest.mark.parametrize(
    ("header", "record"),
    [
        (
            "merchant_id,category,merchant_name,location,risk_score,loaded_at",
            f"1,a,b,c,5,{NOON}",
        ),
        (",".join(MERCHANT.columns), f"1,a,b,c,high,{NOON}"),
        (",".join(MERCHANT.columns), "1,a,b"),
        (",".join(MERCHANT.columns), f"1,a,b,c,5,{NOON},extra"),
    ],
)
def test_csv_read_fails_on_schema_mismatch(spark, tmp_path, header, record):
    (tmp_path / "good.csv").write_text(
        f"{','.join(MERCHANT.columns)}\n1,a,b,c,5,{NOON}\n"
    )
    (tmp_path / "bad.csv").write_text(f"{header}\n{record}\n")
    assert values(csv.read_table(spark, str(tmp_path / "good.csv"), MERCHANT)) == [
        (1, "a", "b", "c", 5, NOON)
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv.read_table(spark, str(tmp_path / "bad.csv"), MERCHANT).collect()


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file_uri
        for file_uri in materialize(spark.range(3), "test").inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "test")


def test_scratch_scope_removes_only_its_own_folders(spark):
    existing_dir = scratch_folder(spark, "test")
    with scratch_scope():
        (scoped_dir,) = run_concurrently(spark, lambda: scratch_folder(spark, "test"))
        assert Path(scoped_dir).exists()
    assert (Path(existing_dir).exists(), Path(scoped_dir).exists()) == (True, False)


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.TemporaryFolder(spark, str(tmp_path))


def test_save_overwrites_previous_output_but_not_unmanaged_files_or_its_input(
    spark, tmp_path
):
    save(spark.range(5), f"{tmp_path}/our output")
    saved_df = save(spark.range(2), f"{tmp_path}/our output")
    spark.range(3).write.parquet(f"{tmp_path}/theirs")
    with pytest.raises(FileExistsError, match="not the output of an earlier run"):
        save(saved_df, f"{tmp_path}/theirs")
    with pytest.raises(FileExistsError, match="read from it"):
        save(saved_df.distinct(), f"{tmp_path}/our output")
    assert (saved_df.count(), spark.read.parquet(f"{tmp_path}/theirs").count()) == (
        2,
        3,
    )
