"""SentencePiece vocabulary table with the metadata needed for lattice-based tokenisation.

In a unigram model, scores are log-probabilities and the best path maximises their sum. In a BPE model, scores only
define the merge order, but the result can still be computed from a lattice. A piece is always merged from the same
left and right parts. It forms at a position if and only if the text before its right part ends in its left part and
no earlier merge consumes that part. The last token of a text is the longest piece that forms at its end. Pieces are
indexed so that the tokens which leave a given left part unmerged for long enough form a contiguous range.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from bankaudit.llm.arrays import utf8_bytes

SPACE_MARK = "▁"


class Merge(NamedTuple):
    """A BPE merge, ordered by `time`: the highest rank among the piece's merges, then the highest after it, etc."""

    left: str
    right: str
    time: tuple[float, ...]


@dataclass(frozen=True)
class PieceTable:
    """Token `ids` and `scores` by piece, with `SPACE_MARK` replaced by a space. Byte b has id `first_byte_id` + b."""

    ids: Mapping[str, int]
    scores: Mapping[str, float]
    first_byte_id: int
    is_bpe: bool

    @classmethod
    def load(cls, path: str) -> PieceTable:
        """Load a lossless model: it must use byte fallback and apply no normalisation other than a leading space.

        BPE models are detected by their scores, which are merge ranks and therefore integers.
        """
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            token_id
            for token_id in range(len(model))
            if not any(check(token_id) for check in special_checks)
        ]
        ids = {
            model.id_to_piece(token_id).replace(SPACE_MARK, " "): token_id
            for token_id in normal_ids
        }
        scores = {piece: model.get_score(token_id) for piece, token_id in ids.items()}
        first_byte_id = model.piece_to_id("<0x00>")
        probe = " Ａ  ﬁ\n"
        if not model.is_byte(first_byte_id) or model.normalize(
            probe
        ) != f" {probe}".replace(" ", SPACE_MARK):
            raise ValueError(f"{path} normalises its input or has no byte pieces")
        return cls(
            ids,
            scores,
            first_byte_id,
            all(score.is_integer() for score in scores.values()),
        )

    def longest(self) -> int:
        return max(map(len, self.ids))

    def joined_bytes(self) -> np.ndarray:
        """Return a mask of the `encode_byte_pairs` codes that can occur inside a token or a character."""
        can_join = np.zeros((256, 256), bool)
        can_join[:, 0x80:0xC0] = True
        data, bounds = utf8_bytes(pa.array(list(self.ids)))
        can_join.ravel()[np.delete(encode_byte_pairs(data), bounds[1:-1] - 1)] = True
        return can_join.ravel()

    def spellings(self) -> list[bytes]:
        """Return the bytes of each token, indexed by id. Control pieces map to empty bytes."""
        bytes_by_id = {token_id: piece.encode() for piece, token_id in self.ids.items()}
        bytes_by_id |= {self.first_byte_id + byte: bytes([byte]) for byte in range(256)}
        return [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]

    def merge_conditions(self) -> Iterator[tuple[str, int, int, int, int, int]]:
        """Yield each reachable piece with its id, index, right-part length and valid preceding-token index range."""
        merges = {
            piece: merge for piece in self.ids if (merge := self._last_merge(piece))
        }
        extensions = defaultdict(list)
        for piece, merge in sorted(merges.items(), key=lambda item: item[1].time):
            extensions[merge.right].append(piece)

        preorder, subtree_ends = {}, {}

        def index_subtree(piece: str) -> None:
            preorder[piece] = len(preorder)
            for child in reversed(extensions[piece]):
                index_subtree(child)
            subtree_ends[piece] = len(preorder) - 1

        for character in sorted(set("".join(self.ids))):
            index_subtree(character)
            yield character, self.ids.get(character), preorder[character], 0, 0, 0
        for piece, (left, right, merge_order) in merges.items():
            children = extensions[left]
            num_earlier = bisect_right(
                children, (*merge_order, inf), key=lambda child: merges[child].time
            )
            max_index = (
                subtree_ends[children[num_earlier]]
                if num_earlier < len(children)
                else preorder[left]
            )
            yield piece, self.ids[piece], preorder[piece], len(right), preorder[
                left
            ], max_index

    def _last_merge(self, piece: str) -> Merge | None:
        """Run BPE on the piece's characters and return the merge that completes it, or None. Ties merge leftmost."""
        parts, merge_order, merge = list(piece), (), None
        while len(parts) > 1:
            rank, position = min(
                (-self.scores.get(a + b, -inf), i)
                for i, (a, b) in enumerate(pairwise(parts))
            )
            if rank == inf:
                return None
            merge_order = (
                *(prior_rank for prior_rank in merge_order if prior_rank > rank),
                rank,
            )
            merge = Merge(*parts[position : position + 2], merge_order)
            parts[position : position + 2] = [merge.left + merge.right]
        return merge


def encode_byte_pairs(data: np.ndarray) -> np.ndarray:
    """Encode adjacent UTF-8 byte pairs as uint16, substituting the more informative next byte for a lead byte."""
    substituted = np.where(data >= 0xC0, np.roll(data, -1) | 0xC0, data)
    return data[:-1].astype(np.uint16) << 8 | substituted[1:]
