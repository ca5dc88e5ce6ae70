"""Compare onboarding results with a pure Python reference implementation. The malformed payloads are synthetic."""

import json
import re
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from bankaudit.loading import queries
from bankaudit.loading.onboarding import (
    PARENT_TABLES,
    OnboardingLoader,
    get_assigned_ids,
)
from bankaudit.schema import (
    ACCOUNT,
    CARD,
    CUSTOMER,
    DEVICE,
    MERCHANT,
    ONBOARDING_RECORD,
)
from bankaudit.sources.commits import AppendTable
from tests.support import (
    NOON,
    make_bank_tables,
    run_duckdb_query,
    make_table_df,
    row,
    stopping_at,
    values,
    write_bank,
)

CARD_FIELDS = {"card_type": "Debit", "status": "Active", "card_number": "01"}
ACCOUNT_FIELDS = {"account_type": "Savings", "status": "Active"}
DEVICE_FIELDS = {"device_type": "Mobile", "status": "Trusted", "risk_tag": "Low"}


def customer(**fields):
    return json.dumps({"status": "Active"} | fields)


EDGE_CASE_PAYLOADS = [
    *(
        None,
        "",
        " ",
        "null",
        "5",
        '"text"',
        "[]",
        "{}",
        "{'status': 'Active'}",
        f"[{customer()}]",
    ),
    *(
        customer()[:-1],
        customer() + " x",
        customer() + "]",
        customer() * 2,
        customer(risk_score="7") + ',{"end":1}] junk',
        f"{customer()}, {customer()}",
        f" {customer()}\n",
    ),
    *(
        customer(accounts=accounts)
        for accounts in (None, [], {}, "[]", 5, [None], [5], [[]], ["{}"], [{}])
    ),
    *(
        customer(accounts=[ACCOUNT_FIELDS | {"cards": cards}])
        for cards in (None, {}, [None], [CARD_FIELDS, {}])
    ),
    *(
        customer(accounts=[ACCOUNT_FIELDS | {"balance": text}])
        for text in (None, "", "null", "-1.5", "1e3", "1" * 14)
    ),
    *(
        customer(devices=[DEVICE_FIELDS | {"last_used": text}])
        for text in (None, str(NOON), "2024-01-01")
    ),
    *(customer(risk_score=text) for text in (None, "-7", "101", "5.0", "1234567890")),
    customer(status=None),
    customer(status="active"),
    customer(date_of_birth="2023-02-29"),
    customer(devices="none"),
    customer(
        accounts=[ACCOUNT_FIELDS | {"Balance": "5"}],
        Email="other case",
        extra={"accounts": 5},
    ),
    customer(
        email=" É@x ",
        address="1 Lotus\r\nHue\n",
        accounts=[
            ACCOUNT_FIELDS,
            ACCOUNT_FIELDS | {"cards": [CARD_FIELDS] * 11},
            ACCOUNT_FIELDS | {"cards": [CARD_FIELDS]},
        ],
    ),
]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    cases = [
        (kind, payload)
        for kind in ("customer", "merchant", "Customer", None)
        for payload in EDGE_CASE_PAYLOADS
    ]
    records = [
        row(key * 10**15, record_type=kind, payload=payload)
        for key, (kind, payload) in enumerate(cases, -20)
    ]
    return write_bank(
        tmp_path_factory.mktemp("odd"),
        onboarding_record=records * 2,
        bank_account=[row(70)],
    )


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_parseable_records(data_dir, record_type):
    def get_objects(parent, field_name):
        items = [] if parent.get(field_name) is None else parent[field_name]
        if not isinstance(items, list) or not all(
            isinstance(item, dict) for item in items
        ):
            raise ValueError(field_name)
        return items

    for record_id, payload in run_duckdb_query(
        data_dir,
        f"SELECT DISTINCT #1, #3 FROM onboarding_record WHERE #2 = '{record_type}' ORDER BY 1",
    ):
        try:
            (root,) = get_objects({"top": [json.loads(payload or "")]}, "top")
            items = [(CUSTOMER, "", root)]
            for i, account in enumerate(get_objects(root, "accounts"), start=1):
                items.append((ACCOUNT, str(i), account))
                items += [
                    (CARD, f"{i}.{j}", card)
                    for j, card in enumerate(get_objects(account, "cards"), start=1)
                ]
            items += [
                (DEVICE, str(i), device)
                for i, device in enumerate(get_objects(root, "devices"), start=1)
            ]
        except ValueError:
            continue
        yield record_id, items


def is_parseable(field_name, text):
    if pattern := {
        "balance": r"-?[0-9]{1,13}(\.[0-9]{1,2})?",
        "risk_score": r"-?[0-9]{1,9}",
    }.get(field_name):
        return bool(re.fullmatch(pattern, text))
    try:
        return (
            str((datetime if field_name == "last_used" else date).fromisoformat(text))
            == text
        )
    except ValueError:
        return False


def is_valid_record(table, fields):
    typed_cols = {
        "balance",
        "risk_score",
        "date_of_birth",
        "open_date",
        "expiry_date",
        "last_used",
    }.intersection(table.columns)
    enums_valid = all(
        fields.get(field.name) in field.allowed
        for field in table.fields
        if field.allowed
    )
    return enums_valid and all(
        is_parseable(name, fields[name])
        for name in typed_cols
        if fields.get(name) is not None
    )


def test_customer_onboarding_matches_reference(spark, spread_out, folder):
    natural_keys = {
        CUSTOMER: "email",
        ACCOUNT: "account_number",
        CARD: "card_number",
        DEVICE: "device_fingerprint",
    }
    last_ids = Counter(
        {
            table: run_duckdb_query(
                folder, f"SELECT coalesce(max(#1), 0) FROM {table.name}"
            )[0][0]
            for table in natural_keys
        }
    )
    expected = []
    for record_id, items in read_parseable_records(folder, "customer"):
        if all(is_valid_record(table, fields) for table, _, fields in items):
            for table, path, fields in items:
                last_ids[table] += 1
                address = fields.get("address") and fields["address"].replace(
                    "\n", ", "
                )
                ids = (last_ids[table], last_ids.get(PARENT_TABLES.get(table)))
                expected.append(
                    (
                        table.name,
                        record_id,
                        path,
                        fields.get(natural_keys[table]),
                        address,
                        *ids,
                    )
                )
    assert values(queries.load_onboarding(spark, folder)) == sorted(expected)


def test_payload_with_duplicate_json_keys_is_rejected(spark, tmp_path):
    payloads = [
        '{"risk_score": "7", "risk_score": "8"}',
        '{"risk_score": "7", "a": 1, "a": 2}',
        '{"risk_score": "7"}',
    ]
    records = [
        row(key, record_type="merchant", payload=payload)
        for key, payload in enumerate(payloads)
    ]
    assert values(
        queries.apply_defaults(spark, write_bank(tmp_path, onboarding_record=records)),
        "record_id",
    ) == [2]


def test_merchant_onboarding_matches_reference(spark, folder):
    [(last_id,)] = run_duckdb_query(
        folder, "SELECT coalesce(max(merchant_id), 0) FROM merchant"
    )
    records = [
        (record_id, items[0][2])
        for record_id, items in read_parseable_records(folder, "merchant")
    ]
    expected = []
    for record_id, fields in records:
        if is_valid_record(MERCHANT, fields):
            location = fields.get("location")
            score = fields.get("risk_score", "0")
            attrs = (
                fields.get("merchant_name"),
                fields.get("category"),
                location and location.replace("\n", ", "),
            )
            expected.append(
                (last_id + len(expected) + 1, *attrs, score and int(score), record_id)
            )
    assert values(queries.load_merchant_onboarding(spark, folder)) == expected


def test_apply_defaults_matches_reference(spark, folder):
    def resolve(key, position, name, fields):
        if name not in fields:
            return key, position, name, "defaulted", 0
        if fields[name] is None:
            return key, position, name, "explicit_null", None
        outcome = (
            ("given", Decimal(fields[name]))
            if is_parseable(name, fields[name])
            else ("unreadable", None)
        )
        return key, position, name, *outcome

    expected = [
        resolve(key, 1, "risk_score", items[0][2])
        for key, items in read_parseable_records(folder, "merchant")
    ]
    for key, items in read_parseable_records(folder, "customer"):
        expected += [
            resolve(key, int(path), "balance", fields)
            for table, path, fields in items
            if table is ACCOUNT
        ]
    assert values(queries.apply_defaults(spark, folder)) == sorted(expected)


def test_resumed_load_preserves_ids_and_assigns_higher_ids_to_new_records(
    spark, tmp_path
):
    def make_records_df(*keys):
        accounts = [
            ACCOUNT_FIELDS | {"open_date": "2024-01-02"},
            ACCOUNT_FIELDS | {"balance": None},
        ]
        valid_rows = [
            row(key, record_type="customer", payload=customer(accounts=accounts))
            for key in keys
        ]
        return make_table_df(
            spark,
            ONBOARDING_RECORD,
            [
                *valid_rows,
                row(99, record_type="customer", payload=customer(status="Gone")),
            ],
        )

    loader = OnboardingLoader(spark, str(tmp_path), "customer")
    loader.start_from(make_bank_tables(spark, bank_customer=[row(7)]))
    with stopping_at(
        AppendTable, "append", lambda table, *_: table.path.endswith(ACCOUNT.name)
    ):
        loader.load(make_records_df(5))
    loader.load(make_records_df(2, 5))

    assert values(loader.tables()[CUSTOMER.name], "customer_id") == [7, 8, 9]
    assert values(
        loader.tables()[ACCOUNT.name],
        "account_id",
        "customer_id",
        "balance",
        "open_date",
    ) == [
        (1, 8, 0, date(2024, 1, 2)),
        (2, 8, None, None),
        (3, 9, 0, date(2024, 1, 2)),
        (4, 9, None, None),
    ]
    assert values(
        get_assigned_ids(loader).filter("item_path = ''"), "record_id", "new_id"
    ) == [(2, 9), (5, 8)]
    assert values(loader.quarantine(), "reason") == [
        "Invalid bank_customer.status: Gone. Must be one of ['Active', 'Suspended', 'Inactive']"
    ]
