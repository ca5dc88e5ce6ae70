"""A size-limited approximate membership filter for hash sets that may be too large to broadcast."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankaudit.llm.tasks import batch_udf

MAX_FILTER_BITS = 1 << 27
BITS_PER_MEMBER = 256


class BitmapFilter:
    """A broadcast bitmap of at most 16 MB that tests hash membership with no false negatives and few false positives.

    Tasks use it to drop rows that can't match before a join. The join does the exact matching, so a saturated
    filter only affects performance, never the result.
    """

    def __init__(self, members: DataFrame, column: str):
        num_bits = min(
            MAX_FILTER_BITS,
            1 << max(BITS_PER_MEMBER * members.count(), 1 << 20).bit_length(),
        )
        slots = members.select(F.col(column).bitwiseAND(num_bits - 1).alias("slot"))
        words = (
            slots.groupBy(F.expr("slot div 64"))
            .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))"))
            .toArrow()
        )
        bitmap = np.zeros(num_bits // 64, np.int64)
        bitmap[words[0].to_numpy()] = words[1].to_numpy()
        self._bitmap = members.sparkSession.sparkContext.broadcast(bitmap)

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        bitmap = self._bitmap.value
        return (bitmap[(hashes >> 6) & (len(bitmap) - 1)] >> (hashes & 63) & 1).astype(
            bool
        )

    def admits_column(self, hash_column: str) -> Column:
        return batch_udf(lambda batch: self.admits(batch.to_numpy()), "boolean")(
            hash_column
        )
