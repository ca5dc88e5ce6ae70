"""Spherical-cap filters whose directions form a random product code (Becker, Ducas, Gama and Laarhoven, 2016).

A unit vector passes a filter if its inner product with the filter's direction exceeds a threshold. Each direction
concatenates one random codeword per block of coordinates, so a few small codebooks define any number of filters, and
the filters that a vector passes can be enumerated without an exhaustive search.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from math import ceil, log

import numpy as np

from bankaudit.llm.arrays import concat_ranges

SKETCH_BITS = 128
MAX_CODEWORDS_PER_BLOCK = 2048
CALIBRATION_PAIRS = 1000


@dataclass(frozen=True)
class ProductCode:
    """Codebooks `words[block, codeword, coordinate]` and the `signs` of the random rotation applied before splitting.

    Inner products are measured in standard deviations of the inner product of two random directions. A vector passes
    filters above `level` or within `margin` of its best score, so vectors between caps still match enough filters.
    """

    signs: np.ndarray
    words: np.ndarray
    level: float = np.inf
    margin: float = 0.5

    @classmethod
    def design(
        cls, dimension: int, num_filters: int, cosine: float, recall: float, seed: int
    ) -> ProductCode:
        """Build a code with the highest threshold that achieves `recall` for pairs with exactly this cosine similarity.

        The random rotation makes recall depend only on the angle, so calibrating on synthetic pairs works for any data.
        """
        rng = np.random.default_rng(seed)
        num_blocks = max(2, ceil(log(num_filters, MAX_CODEWORDS_PER_BLOCK)))
        block_dim = ceil(max(dimension, SKETCH_BITS) / num_blocks)
        codewords = (
            normalize_rows(
                rng.normal(
                    size=(num_blocks, ceil(num_filters ** (1 / num_blocks)), block_dim)
                )
            )
            * block_dim**0.5
        )
        code = cls(
            rng.choice([-1.0, 1.0], (3, num_blocks * block_dim)),
            codewords.astype(np.float32),
        )

        left, noise = normalize_rows(
            rng.normal(size=(2, CALIBRATION_PAIRS, num_blocks * block_dim))
        )
        orthogonal = normalize_rows(
            noise - left * (left * noise).sum(axis=1, keepdims=True)
        )
        right = cosine * left + (1 - cosine**2) ** 0.5 * orthogonal
        code = replace(
            code, level=float(np.median(code._scores(left).max(axis=2).sum(axis=0)))
        )
        while code._share_meeting(left, right) < recall:
            code = replace(code, level=code.level - 0.05)
        return code

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Zero-pad the vectors and apply a random rotation using rounds of sign flips and Hartley transforms."""
        vectors = np.pad(vectors, [(0, 0), (0, self.signs.shape[1] - vectors.shape[1])])
        for signs in self.signs:
            spectrum = np.fft.fft(vectors * signs, norm="ortho")
            vectors = spectrum.real - spectrum.imag
        return vectors

    def nearest(self, rotated: np.ndarray) -> np.ndarray:
        """Return the id of the filter whose direction is closest to each vector."""
        return np.ravel_multi_index(
            self._scores(rotated).argmax(axis=2),
            [self.words.shape[1]] * len(self.words),
        )

    def decode(self, rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and filter ids for every filter that each vector passes.

        Directions are extended block by block. `slack` is how much more score a partial direction may lose relative to
        the best codewords, so every candidate that survives pruning yields at least one filter.
        """
        scores = self._scores(rotated)
        best_scores = scores.max(axis=2)
        slack = max_slack = np.maximum(
            best_scores.sum(axis=0) - self.level, self.margin
        )
        rows, filter_ids = np.arange(len(rotated)), np.zeros(len(rotated), np.int64)
        for score_gaps in best_scores[:, :, None] - scores:
            codeword_rows, codeword_ids = (score_gaps <= max_slack[:, None]).nonzero()
            codeword_bounds = np.searchsorted(
                codeword_rows, np.arange(len(rotated) + 1)
            )
            candidate_counts = np.diff(codeword_bounds)[rows]
            candidates = codeword_ids[
                concat_ranges(codeword_bounds[rows], candidate_counts)
            ]
            rows, filter_ids, slack = (
                np.repeat(values, candidate_counts)
                for values in (rows, filter_ids, slack)
            )
            slack = slack - score_gaps[rows, candidates]
            feasible = slack >= 0
            rows, filter_ids, slack = (
                rows[feasible],
                filter_ids[feasible] * self.words.shape[1] + candidates[feasible],
                slack[feasible],
            )
        return rows, filter_ids

    def _scores(self, rotated: np.ndarray) -> np.ndarray:
        """Return the inner products with every codeword as `scores[block, row, codeword]`."""
        num_blocks, _, block_dim = self.words.shape
        return rotated.astype(np.float32).reshape(-1, num_blocks, block_dim).swapaxes(
            0, 1
        ) @ self.words.swapaxes(1, 2)

    def _share_meeting(self, left: np.ndarray, right: np.ndarray) -> float:
        collisions = np.intersect1d(
            *(
                filter_ids * len(left) + rows
                for rows, filter_ids in map(self.decode, (left, right))
            )
        )
        return len(np.unique(collisions % len(left))) / len(left)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def compute_sign_sketches(rotated: np.ndarray) -> np.ndarray:
    """Pack each vector's sign bits into two uint64s. A bit differs between two vectors with probability angle / pi."""
    return np.packbits(rotated[:, :SKETCH_BITS] > 0, axis=1).view(np.uint64)


def sketch_tolerance(cosine: float) -> int:
    """Return the sketch Hamming distance exceeded by about 1 in 10,000 pairs with this cosine similarity."""
    flip_prob = np.arccos(cosine) / np.pi
    return ceil(
        SKETCH_BITS * flip_prob + 4 * (SKETCH_BITS * flip_prob * (1 - flip_prob)) ** 0.5
    )
