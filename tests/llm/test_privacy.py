"""All names, addresses and numbers here are made up for the tests."""

import random
import re
from math import log2

import pytest

from bankaudit.llm import privacy
from bankaudit.llm.identifiers import find_identifiers
from bankaudit.session import settings
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_documents,
    generate_text,
)


def digits(text):
    return [int(each) for each in text if each.isdigit()]


def is_luhn_valid(text):
    weighted = (
        digit * (1 + place % 2) for place, digit in enumerate(reversed(digits(text)))
    )
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda found: max(map(int, found.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda found: 14 <= len(digits(found)) <= 19 and is_luhn_valid(found),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda found: 10 <= len(digits(found)) <= 15,
    ),
}


def generate_text_with_phrase(number, phrase):
    return f"{generate_text(20, number)} and {phrase} and {generate_text(20, -number)}"


@pytest.fixture(scope="module")
def rows():
    """One name is seen only next to an address, and a village nearly so; "lives in" is common."""
    address = "Q.Marlowe@example.org"
    return [
        *(
            (number, generate_text_with_phrase(number, "someone lives in town"))
            for number in range(1, 700)
        ),
        *(
            (
                number,
                generate_text_with_phrase(
                    number, f"Quillon lives in Upperfen, {address}"
                ),
            )
            for number in range(700, 706)
        ),
        (710, "The road to UPPERFEN is closed."),
        *((number, "Copied onceword 10.0.0.7") for number in range(720, 730)),
        (730, "é😀 +1 4111-1111-1111-1111 +1.22.33.44.555 a@b.c_d@e.f 1.2.3.256"),
        *make_edge_case_documents(),
    ]


def test_identifiers_are_the_plain_patterns_matches():
    draw = random.Random(0)
    parts = [
        *"a._-+@@.. ()é",
        *"1|25|256|007|1.2.3|4111 1111|1111-1111|+1 (555)|010-2030|b.c".split("|"),
    ]
    seen = set()
    for text in ("".join(draw.choices(parts, k=30)) for _ in range(20_000)):
        expected = [
            (kind, *match.span())
            for kind, (pattern, passes) in REFERENCE_PII_RULES.items()
            for match in re.finditer(pattern, text)
            if passes(match[0])
        ]
        assert [found[:3] for found in find_identifiers(text)] == expected
        seen |= {kind for kind, *_ in expected}
    assert seen == set(REFERENCE_PII_RULES)


def test_long_runs_that_lead_nowhere_are_passed_once():
    assert not list(
        find_identifiers(
            "a" * 500_000 + "@ " + "9" * 500_000 + ".1.1.1 +1" + " " * 500_000
        )
    )


def test_spans_add_the_disclosing_terms_and_leave_clean_documents_alone(
    spark, spread_out, rows
):
    found = privacy.find_personal_data(documents(spark, rows)).collect()
    texts = dict(rows)
    spans = {
        own: [(span.kind, texts[own][span.start : span.end]) for span in spans]
        for own, spans in found
        if spans
    }
    named = [
        ("alias", "Quillon"),
        ("hint", "Upperfen"),
        ("email", "Q.Marlowe@example.org"),
    ]
    assert len(found) == len(rows)
    assert spans == {
        **dict.fromkeys(range(700, 706), named),
        710: [("hint", "UPPERFEN")],
        **dict.fromkeys(range(720, 730), [("ip", "10.0.0.7")]),
        730: [
            ("phone", "+1.22.33.44.555"),
            ("ip", "1.22.33.44"),
            ("email", "a@b.c"),
            ("email", "_d@e.f"),
        ],
    }


def test_disclosure_is_mutual_information_over_information_content(spark):
    texts = (
        [f"rare common x{n} a@b.org" for n in range(4)]
        + ["rare"]
        + ["common"] * 35
        + [None] * 24
    )
    found = privacy.compute_term_disclosures(documents(spark, list(enumerate(texts))))
    expected = [log2(4 / with_term / (4 / 64)) / -log2(4 / 64) for with_term in (39, 5)]
    assert sorted(row.disclosure for row in found.collect()) == pytest.approx(expected)


def test_sanitising_masks_generalises_and_removes(spark, rows):
    treated = [
        (800 + number, f"w{number} Fenpox needs zorvamide") for number in range(3)
    ]
    policy = privacy.PrivacyPolicy(
        protected_terms=("fenpox",), broader_terms={"upperfen": "a village"}
    )
    docs = documents(spark, rows + treated)
    clean = privacy.sanitise(docs, policy)
    changed = dict(
        list(
            collect_row_counts(clean, "doc_id", "text")
            - collect_row_counts(docs, "doc_id", "text")
        )
    )
    assert clean.dtypes == docs.dtypes
    assert changed == {
        **{
            number: generate_text_with_phrase(number, " lives in a village, [email]")
            for number in range(700, 706)
        },
        710: "The road to a village is closed.",
        **dict.fromkeys(range(720, 730), "Copied onceword [ip]"),
        730: "é😀 +1 4111-1111-1111-1111 [phone] [email][email] 1.2.3.256",
        **{800 + number: f"w{number} [topic]  " for number in range(3)},
    }


def test_no_rows(spark):
    assert privacy.find_personal_data(documents(spark, [])).collect() == []


@pytest.mark.parametrize(("terms_in_memory", "counts_handed_on"), [(100, 2), (2, 16)])
def test_a_task_hands_on_each_term_once_unless_it_holds_too_many(
    spark, monkeypatch, terms_in_memory, counts_handed_on
):
    outputs, map_batches = {}, privacy.map_batches

    def recorded(texts, function, schema):
        return outputs.setdefault(
            function.__name__, map_batches(texts, function, schema)
        )

    monkeypatch.setattr(privacy, "map_batches", recorded)
    monkeypatch.setattr(privacy, "TERMS_IN_MEMORY", terms_in_memory, raising=False)
    texts = (
        [f"rare common x{n} a@b.org" for n in range(4)]
        + ["rare common common"] * 28
        + [None] * 32
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        found = privacy.compute_term_disclosures(
            documents(spark, list(enumerate(texts)), partitions=1)
        )
        assert [row.disclosure for row in found.collect()] == pytest.approx(
            [0.25, 0.25]
        )
        assert outputs["count_documents"].count() == counts_handed_on
