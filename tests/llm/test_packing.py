import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from bankaudit.llm import packing
from bankaudit.llm.rows import resolve_tokenizer_path
from bankaudit.operators.frames import create_local_df
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_documents,
    generate_text,
)


def test_piece_token_ids_match_reference_tokenizer(spark):
    rows = [
        *make_edge_case_documents(),
        (1, "It's <|endoftext|> a TEST,isn't  it?\x1c12345"),
        (2, "a " * 4095),
        (3, "a " * 4096),
    ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(packing.TOKENIZER_FILE))
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, piece in enumerate(np.split(ids, range(4096, len(ids), 4096))):
            expected[
                doc_id, piece_index, 4096 * piece_index, len(piece), piece.tobytes()
            ] += 1
    assert (
        collect_row_counts(
            packing.tokenize_and_split(documents(spark, rows)),
            "doc_id",
            "piece",
            "start",
            "length",
            "ids",
        )
        == expected
    )


def test_per_word_tokenization_matches_full_text_tokenization():
    rng = random.Random(0)
    tokenizer_path = resolve_tokenizer_path(packing.TOKENIZER_FILE)
    fragments = [
        *"aaBJs'.,. \n\t1éÉß×µ!\u030c" * 20,
        *map(chr, range(1, 300)),
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(20_000)
    ]
    ids, offsets = packing.WordTokenizer(tokenizer_path).encode(pa.array(texts))
    expected = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]


def test_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        packing.WordTokenizer(resolve_tokenizer_path("byte_bpe_50k.json"))


def test_each_placement_minimises_sum_of_squares():
    def compute_sum_of_squares(target_id, length):
        gap_counts = Counter(
            gap - length * (sequence_id == target_id)
            for sequence_id, gap in remaining_capacity.items()
        )
        return sum(count**2 for gap, count in gap_counts.items() if gap)

    rng = random.Random(0)
    packer = packing.SumOfSquaresPacker(30)
    remaining_capacity = {}
    for length in rng.choices(range(1, 31), k=400):
        candidate_costs = [
            compute_sum_of_squares(sequence_id, length)
            for sequence_id, gap in remaining_capacity.items()
            if gap >= length
        ]
        sequence_id, offset = packer.place(length)
        assert (
            compute_sum_of_squares(sequence_id, length) == min(candidate_costs)
            if candidate_costs
            else sequence_id not in remaining_capacity
        )
        assert offset == 30 - remaining_capacity.get(sequence_id, 30) <= 30 - length
        remaining_capacity[sequence_id] = 30 - offset - length


def test_packing_is_contiguous_and_near_optimal(spark):
    rng = random.Random(1)
    rows = [
        (index // 2, min(512, 1 + int(rng.lognormvariate(4.2, 1))), "x", None)
        for index in range(6000)
    ]
    pieces = create_local_df(
        spark, rows, "doc_id long, length long, shard string, offset int"
    )
    packed_rows = packing.pack_pieces(pieces, 3, 512).collect()
    assert Counter(row[:3] for row in packed_rows) == Counter(row[:3] for row in rows)
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 512
    assert len(sequences) <= 1.005 * sum(row[1] for row in rows) / 512


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    docs = documents(
        spark, [(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(60)]
    )
    packed_df = packing.pack_pieces(
        packing.tokenize_and_split(docs, capacity=100),
        packing.compute_shard_count(docs),
        100,
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )
        assert piece.offset in sequences[piece.sequence_id].offsets


def test_empty_input(spark):
    docs = documents(spark, [])
    assert (
        packing.pack_pieces(
            packing.tokenize_and_split(docs), packing.compute_shard_count(docs)
        ).collect()
        == []
    )
