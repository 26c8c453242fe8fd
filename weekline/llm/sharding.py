"""A reproducible shuffle into shards by a keyed permutation of row numbers.

Rows are numbered from 0 in the order of their ids. A Feistel network permutes the
numbers: it swaps and mixes the two halves of a number's bits, which is always
reversible; results beyond the last row are permuted again until they fall within (cycle
walking). The new number gives shard and slot, so the place of any row and the row at any place
can be computed from the seed and the number of rows alone, without a stored order.

Shards differ by one row at most. Rows with equal ids follow each other in the numbering
by size and checksum; null ids come first. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekline.llm.words import mix
from weekline.operators.topk import global_row_number


class FeistelShuffle:
    """A permutation of the numbers 0 to n_rows - 1, chosen by a seed."""

    ROUNDS = 6

    def __init__(self, n_rows: int, seed: int = 0):
        self.n_rows = n_rows
        self._half = np.uint64(max(1, -(-max(1, n_rows - 1).bit_length() // 2)))
        self._mask = np.uint64((1 << int(self._half)) - 1)
        self._keys = mix(np.arange(1, self.ROUNDS + 1, dtype=np.uint64) + np.uint64(seed) * np.uint64(self.ROUNDS))

    def forward(self, numbers: np.ndarray) -> np.ndarray:
        """New numbers of rows."""
        return self._walk(numbers, self._once)

    def inverse(self, numbers: np.ndarray) -> np.ndarray:
        """The rows that have these new numbers."""
        return self._walk(numbers, self._back)

    def _walk(self, numbers: np.ndarray, step) -> np.ndarray:
        out = step(np.asarray(numbers, np.uint64))
        while (outside := out >= self.n_rows).any():
            out[outside] = step(out[outside])
        return out.astype(np.int64)

    def _once(self, numbers: np.ndarray) -> np.ndarray:
        left, right = numbers >> self._half, numbers & self._mask
        for key in self._keys:
            left, right = right, left ^ (mix(right + key) & self._mask)
        return left << self._half | right

    def _back(self, numbers: np.ndarray) -> np.ndarray:
        left, right = numbers >> self._half, numbers & self._mask
        for key in self._keys[::-1]:
            left, right = right ^ (mix(left + key) & self._mask), left
        return left << self._half | right


def shuffle_into_shards(rows: DataFrame, order: list[str], n_shards: int = 16, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    ``rows`` should hold keys and small columns: they are written once to fix their numbers.
    """
    numbered = global_row_number(rows, [F.col(c).asc() for c in order], "row_number")
    shuffle = FeistelShuffle(numbered.count(), seed)

    @F.pandas_udf("long")
    def permuted(numbers: pd.Series) -> pd.Series:
        return pd.Series(shuffle.forward(numbers.to_numpy() - 1))

    place: Column = F.col("permuted")
    return numbered.withColumn("permuted", permuted("row_number")).select(
        *rows.columns, (place % n_shards).cast("int").alias("shard"), F.floor(place / n_shards).alias("slot")
    )
