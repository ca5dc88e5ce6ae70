import random
from functools import cache

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from bankaudit.llm import lattice
from bankaudit.llm.piece_table import PieceTable
from bankaudit.llm.rows import resolve_tokenizer_path
from bankaudit.operators.frames import create_local_df
from tests.llm.corpus import documents, make_edge_case_documents
from tests.support import get_final_plan


@pytest.fixture(scope="module")
def pieces():
    return PieceTable.load(resolve_tokenizer_path(lattice.MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(lattice.MODEL_FILE))


def test_token_ids_match_sentencepiece(spark, spread_out, pieces, library):
    rng, vocab = random.Random(0), list(pieces.ids)
    texts = [
        *(" ".join(vocab[start : start + 50]) for start in range(0, len(vocab), 50)),
        *(
            "".join(rng.choices(vocab[: rng.choice([500, 5000, len(vocab)])], k=20))
            for _ in range(1500)
        ),
        *(
            "".join(rng.choices(alphabet, k=60))
            for alphabet in ["ab", "ls", "ein", "-=*", ". ", "оне"]
            for _ in range(60)
        ),
        *(f"a{char * count}b" for char in " -=.*_#/\n\tox" for count in range(1, 70)),
        "a▁b <s> </s> <unk> <0x41> 🦩 ᚠᚢ",
    ]
    encoded_rows = lattice.encode_documents(
        documents(spark, list(enumerate(texts))), pieces, broadcast_words=500
    ).collect()
    assert [
        texts[row.doc_id]
        for row in encoded_rows
        if row.ids != library.encode(texts[row.doc_id])
    ] == []
    assert [row.doc_id for row in encoded_rows if not row.round_trip] == [
        len(texts) - 1
    ]
    assert sorted(row.doc_id for row in encoded_rows) == list(range(len(texts)))


def test_edge_case_documents_round_trip(spark, pieces, library):
    rows = [*make_edge_case_documents(), (1, "да" * 5000), (2, " " * 3000)]
    encoded_df = lattice.encode_documents(documents(spark, rows), pieces)
    decoded_rows = encoded_df.withColumn(
        "decoded", lattice.decode(F.col("ids"), pieces)
    ).collect()
    assert sorted(row.decoded for row in decoded_rows) == sorted(
        text or "" for _, text in rows
    )
    assert all(
        row.round_trip and (library.decode(row.ids) or "") == row.decoded
        for row in decoded_rows
    )


def test_decode_skips_special_and_invalid_token_ids(spark, pieces, library):
    malformed_ids = [1, *library.encode("ok"), None, -5, 99_999, 3 + 0xFF, 2]
    ids_df = create_local_df(spark, zip([None, [], malformed_ids]), "ids array<int>")
    assert [
        text for (text,) in ids_df.select(lattice.decode(ids_df.ids, pieces)).collect()
    ] == [None, "", "ok�"]


def test_unigram_model_finds_most_likely_segmentation_without_python_udfs(spark):
    rng = random.Random(1)
    vocab = sorted(
        {*"abc", *("".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(60))}
    )
    scores = {piece: -rng.uniform(1, 9) for piece in vocab}
    piece_table = PieceTable(
        {piece: 300 + index for index, piece in enumerate(vocab)},
        scores,
        3,
        is_bpe=False,
    )

    @cache
    def list_segmentations(word):
        prefixes = [piece for piece in vocab if word.startswith(piece)]
        return (
            [
                (prefix, *rest)
                for prefix in prefixes
                for rest in list_segmentations(word[len(prefix) :])
            ]
            if word
            else [()]
        )

    words = {"".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(300)}
    best_scores = {
        word: max(
            sum(map(scores.get, segmentation))
            for segmentation in list_segmentations(word)
        )
        for word in words
    }
    encoded_df = lattice.encode_words(
        create_local_df(spark, zip([*words, "aé"]), "word string"), piece_table
    )
    ids_by_word = dict(encoded_df.collect())
    assert ids_by_word.pop("aé") == [300, 3 + 0xC3, 3 + 0xA9]
    assert all(
        "".join(vocab[token_id - 300] for token_id in ids) == word
        for word, ids in ids_by_word.items()
    )
    actual_scores = {
        word: sum(scores[vocab[token_id - 300]] for token_id in ids)
        for word, ids in ids_by_word.items()
    }
    assert actual_scores == pytest.approx(best_scores)
    assert "Python" not in get_final_plan(
        encoded_df
    ) and "BroadcastHashJoin" in get_final_plan(encoded_df)


def test_empty_input(spark, pieces):
    assert lattice.encode_documents(documents(spark, []), pieces).collect() == []
