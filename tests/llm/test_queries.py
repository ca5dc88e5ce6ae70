"""End-to-end tests for the queries and the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from bankaudit.llm import plain_sql, queries
from bankaudit.operators.frames import create_local_df
from bankaudit.sources.scratch import materialize
from tests.llm.corpus import collect_row_counts, make_edge_case_documents, generate_text
from tests.support import run_duckdb_query

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_documents_df(spark, rows):
    return create_local_df(
        spark,
        [
            (doc_id, text, "xx" if doc_id else None, None, len(text or ""))
            for doc_id, text in rows
        ],
        SCHEMA,
    )


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.repeated_lines, plain_sql.REPEATED_LINES_SQL),
        (queries.repeated_substrings, plain_sql.REPEATED_SUBSTRINGS_SQL),
    ],
    ids=["lines", "substrings"],
)
def test_query_matches_reference_sql_despite_executor_loss(
    spark, losing_executors, sample_dir, query, sql
):
    assert collect_row_counts(query(spark, sample_dir), "*") == Counter(
        run_duckdb_query(sample_dir, sql)
    )


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    labels = dict(run_duckdb_query(sample_dir, "SELECT doc_id, lang FROM documents"))
    predictions = (
        queries.document_languages(spark, sample_dir).filter("held_out").collect()
    )
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in predictions)
        >= 0.98 * len(predictions)
        > 200
    )


def test_neural_model_outperforms_word_count_baseline_on_held_out_documents(
    spark, sample_dir
):
    scored_rows = (
        queries.language_model_scores(spark, sample_dir).filter("held_out").collect()
    )
    assert (
        sum(row.score > row.base_score for row in scored_rows)
        >= 0.9 * len(scored_rows)
        > 100
    )


def test_each_stage_transforms_previous_stage_output(spark):
    # The email address is synthetic.
    rows = [
        (1, f"{generate_text(3000, 1)}\n{generate_text(8, 'footer')}"),
        (2, f"{generate_text(80, 2)}\n{generate_text(8, 'footer')}"),
        (3, f"{generate_text(3000, 1)} {generate_text(8, 'footer')} ka"),
        (4, "404 / 500"),
        (5, f"{generate_text(80, 5)} kalo@example.org"),
    ]
    docs, stage_outputs = make_documents_df(spark, rows), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""), "stage")
        assert docs.dtypes == make_documents_df(spark, []).dtypes
        stage_outputs.append(
            {
                row.doc_id: row.text
                for row in docs.filter("n_chars = length(text)").collect()
            }
        )
    assert [sorted(text_by_id) for text_by_id in stage_outputs] == [
        [1, 2, 3, 5],
        [1, 2, 3, 5],
        [1, 2, 5],
        [1, 2, 5],
    ]
    assert stage_outputs[-1] == {
        1: rows[0][1],
        2: generate_text(80, 2),
        5: f"{generate_text(80, 5)} [email]",
    }


@pytest.mark.parametrize(
    "rows, kept",
    [
        (make_edge_case_documents(), {904, None, 905, 906, 907, 908, -909, 2**62}),
        ([], set()),
    ],
)
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, rows, kept):
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == kept


def test_main_writes_cleaned_documents_and_sequences(spark, tmp_path, monkeypatch):
    make_documents_df(spark, [(1, "ka lo"), (2, "ka lo"), (3, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", str(tmp_path), str(tmp_path / "out")]
    )
    corpus_pipeline.main()
    assert run_duckdb_query(tmp_path / "out", "SELECT doc_id, text FROM documents") == [
        (1, "ka lo")
    ]
    assert run_duckdb_query(
        tmp_path / "out", "SELECT octet_length(ids) // 4, offsets FROM sequences"
    ) == [(3, [0])]
