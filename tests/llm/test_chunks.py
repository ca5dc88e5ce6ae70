import numpy as np
import pyarrow as pa
import pytest

from bankaudit.llm import chunks
from bankaudit.operators.frames import create_local_df
from tests.llm.corpus import documents, make_edge_case_documents, generate_text


def compute_reference_chunks(text, sizes=chunks.DEFAULT_SIZES):
    result = []
    current_chunk = bytearray()
    rolling_hash = 0
    for byte in (text or "").encode():
        current_chunk.append(byte)
        rolling_hash = (2 * rolling_hash + int(chunks.GEAR[byte])) % 2**32
        is_boundary = (
            len(current_chunk) >= sizes.least
            and rolling_hash < sizes.limits()[len(current_chunk) >= sizes.normal]
        )
        if is_boundary or len(current_chunk) == sizes.most:
            result.append(bytes(current_chunk))
            current_chunk, rolling_hash = bytearray(), 0
    return result + [bytes(current_chunk)] * bool(current_chunk)


@pytest.mark.parametrize(
    "sizes", [chunks.DEFAULT_SIZES, chunks.ChunkSizes(100, 512, 1000, 2)]
)
def test_chunks_match_rolling_hash_reference(sizes):
    texts = [text or "" for _, text in make_edge_case_documents()]
    expected = [compute_reference_chunks(text, sizes) for text in texts]
    assert list(chunks.split_into_chunks(pa.array(texts), sizes)) == expected


def test_normalisation_reduces_chunk_length_variance():
    def compute_length_stddev(normalisation_bits):
        (text_chunks,) = chunks.split_into_chunks(
            pa.array([generate_text(30_000, 0)]),
            chunks.ChunkSizes(32, 128, 4096, normalisation_bits),
        )
        return np.std([len(chunk) for chunk in text_chunks])

    assert (
        compute_length_stddev(2)
        < compute_length_stddev(1)
        < 0.7 * compute_length_stddev(0)
    )


def test_containment_is_length_weighted_and_shift_resistant(spark):
    text = generate_text(2000, 1)
    other_text = generate_text(2000, 2)
    pairs = [
        (text, text),
        (text, f"x{text}"),
        (text[5000:9000], text),
        (text, text[:7000] + other_text),
        (text, other_text),
    ]
    pairs_df = create_local_df(
        spark, [*pairs, ("", None), ("", text), (text, "")], "part string, whole string"
    )
    containment_col = chunks.containment(
        chunks.compute_chunk_fingerprint(pairs_df.part),
        chunks.compute_chunk_fingerprint(pairs_df.whole),
    )
    scores = [score for (score,) in pairs_df.select(containment_col).collect()]
    for score, pair in zip(scores, pairs):
        part_chunks, whole_chunks = (
            set(compute_reference_chunks(pair_text)) for pair_text in pair
        )
        assert score == pytest.approx(
            sum(map(len, part_chunks & whole_chunks)) / sum(map(len, part_chunks))
        )
    assert scores == pytest.approx([1, 1, 0.95, 7000 / len(text), 0, 1, 0, 0], abs=0.05)


def test_fingerprinting_handles_edge_cases_and_empty_input(spark):
    fingerprints_df = chunks.fingerprint_documents(
        documents(spark, make_edge_case_documents())
    )
    hex_rows = fingerprints_df.select(
        "doc_id", chunks.fingerprint_to_hex(fingerprints_df.fingerprint)
    ).collect()
    expected = [
        (doc_id, 16 * len(set(compute_reference_chunks(text))))
        for doc_id, text in make_edge_case_documents()
    ]
    assert [(doc_id, len(hex_string)) for doc_id, hex_string in hex_rows] == expected
    assert len({hex_string for _, hex_string in hex_rows}) == len(
        {text or "" for _, text in make_edge_case_documents()}
    )
    assert chunks.fingerprint_documents(documents(spark, [])).collect() == []
