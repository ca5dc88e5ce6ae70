import random
from collections import Counter

import pytest

from bankaudit.llm import lines
from bankaudit.operators.frames import create_local_df
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    lower_ascii,
    make_edge_case_documents,
    generate_text,
)
from tests.support import get_final_plan


def compute_expected_line_report(rows):
    def normalise(line):
        return lower_ascii(line).strip(" \t\n\v\f\r")

    ranked_docs = [
        (float("inf") if doc_id is None else doc_id, doc_id, (text or "").split("\n"))
        for doc_id, text in rows
    ]
    min_rank_by_line = {
        normalise(line): rank
        for rank, _, doc_lines in sorted(ranked_docs, key=lambda row: -row[0])
        for line in doc_lines
    }
    retained_per_doc = [
        [
            line
            for line in doc_lines
            if len(normalise(line)) < 10 or min_rank_by_line[normalise(line)] == rank
        ]
        for rank, _, doc_lines in ranked_docs
    ]
    return Counter(
        (
            doc_id,
            len(doc_lines),
            len(doc_lines) - len(retained_lines),
            "\n".join(retained_lines),
        )
        for (_, doc_id, doc_lines), retained_lines in zip(ranked_docs, retained_per_doc)
    )


def generate_boilerplate_rows():
    rng = random.Random(0)
    line_pool = [
        *(generate_text(4, n) for n in range(40)),
        "",
        "123456789",
        "123456789é",
        "École supérieure",
        "école supérieure",
    ]
    formatters = [
        str,
        lower_ascii,
        " \t{}\r".format,
        "\x0b{}\x0c".format,
        "{}\xa0".format,
    ]
    return [
        (
            n,
            "\n".join(
                rng.choice(formatters)(line) for line in rng.choices(line_pool, k=n % 9)
            ),
        )
        for n in range(80)
    ]


def collect_line_report(docs, duplicate_lines):
    return collect_row_counts(
        lines.build_line_report(docs, duplicate_lines),
        "doc_id",
        "n_lines",
        "n_dropped",
        "text",
    )


@pytest.mark.parametrize("batches", [1, 5])
def test_corpus_deduplication_matches_brute_force_for_any_batch_count(
    spark, spread_out, batches
):
    rows = generate_boilerplate_rows()[::-1] + make_edge_case_documents()
    docs = documents(spark, rows)
    assert collect_line_report(
        docs, lines.find_duplicate_lines_in_corpus(docs, batches)
    ) == compute_expected_line_report(rows)


def test_incremental_batches_handle_compaction_partial_write_and_retry(spark, tmp_path):
    def run_batch(batch_id):
        docs = documents(spark, rows[16 * batch_id : 16 * batch_id + 16])
        return collect_line_report(
            docs,
            lines.find_duplicate_lines_in_batch(
                docs, lines.LineHashStore(spark, str(tmp_path), 2, buckets=3), batch_id
            ),
        )

    rows = generate_boilerplate_rows()
    partial_run_dir = tmp_path / lines.Run(2, 2, 0, 3).name()
    partial_run_dir.mkdir()
    (partial_run_dir / "part-00000_00000.c000.parquet").write_text("cut off")
    reports = [run_batch(batch_id) for batch_id in range(5)]
    assert sum(reports, Counter()) == compute_expected_line_report(rows)
    assert run_batch(1) == reports[1]

    hash_store = lines.LineHashStore(spark, str(tmp_path))
    assert hash_store.runs() == [lines.Run(0, 3, 2, 3), lines.Run(4, 4, 0, 3)]
    assert len(hash_store.replaced_folders()) == 6
    with pytest.raises(ValueError, match="next batch is number 5"):
        run_batch(7)

    plan = get_final_plan(
        hash_store.unseen(
            create_local_df(spark, [(b"new", 1)], "hash binary, holder long")
        )
    )
    assert plan.count("SortMergeJoin") == plan.count("Bucketed: true") == 2


def test_line_removal_preserves_columns_and_recomputes_n_chars(spark):
    rows = [
        (1, "a shared line", 13),
        (2, "A SHARED LINE\nown", 17),
        (3, "a shared line", 13),
        (4, None, None),
    ]
    docs = create_local_df(
        spark,
        [(*row, "x") for row in rows],
        "doc_id long, text string, n_chars long, dropped string",
    )
    deduplicated_df = lines.remove_duplicate_lines(
        docs, lines.find_duplicate_lines_in_corpus(docs, 1)
    )
    assert sorted(deduplicated_df.collect()) == [
        (*rows[0], "x"),
        (2, "own", 3, "x"),
        (3, "", 0, "x"),
        (4, None, None, "x"),
    ]


def test_empty_input(spark):
    docs = documents(spark, [])
    assert not collect_line_report(docs, lines.find_duplicate_lines_in_corpus(docs))
