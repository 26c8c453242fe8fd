"""Benchmark items inside documents.

A short item in a long document leaves their overall similarity near zero. Items are
therefore partitioned by size, and for each size class a document is read in
overlapping windows about as long as the class's items, so that every passage lies whole
in one window. An item is a candidate where its MinHash signature agrees with a window's
under any of ``ORDERS`` orders: a passage that holds four fifths of an item is missed once in
some hundred million cases. Candidates are then checked exactly: the share of the item's
distinct five-word shingles that the whole document has.

Items of fewer than five words are found where a document has the same words one after
another. They are reported with their number of words, since so short a match may be chance.

Null and empty texts match nothing. Repeated items are reported each. An empty benchmark finds
nothing, and a column of the documents named ``leaks`` is replaced.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekline.llm.storage import store
from weekline.llm.words import shingle_sequence, split_words

ORDERS, SHINGLE_WORDS = 96, 5
#: Items that are compared with all documents at a time.
ITEMS_AT_ONCE = 20_000

_random = np.random.default_rng(8)
_FACTORS = _random.integers(0, 1 << 62, ORDERS).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The first shingle of a set under each order, as its place in that order."""
    return (shingles[:, None] * _FACTORS).min(axis=0)


class ItemIndex:
    """Signatures of benchmark items by size class."""

    def __init__(self, items: list[tuple[int, str]]):
        self._short: dict[int, dict[int, list[int]]] = {}  # ids by number of words and shingle
        self._items = []
        for item_id, text in items:
            n_words = len(split_words(text))
            if n_words >= SHINGLE_WORDS:
                self._items.append((item_id, n_words, np.unique(shingle_sequence(text, SHINGLE_WORDS))))
            elif n_words:
                same = self._short.setdefault(n_words, {})
                same.setdefault(int(shingle_sequence(text, n_words)[0]), []).append(item_id)
        self._classes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        size_class = np.array([len(s).bit_length() for *_, s in self._items])
        for size in np.unique(size_class):
            members = np.flatnonzero(size_class == size)
            self._classes[int(size)] = (members, np.array([_signature(self._items[m][2]) for m in members]))
        # A window can only agree where it holds a shingle that is first in an item.
        inverse = np.array([pow(int(f), -1, 1 << 64) for f in _FACTORS], np.uint64)
        firsts = [np.unique(signatures * inverse) for _, signatures in self._classes.values()]
        self._firsts = np.unique(np.concatenate(firsts)) if firsts else np.empty(0, np.uint64)

    def leaks(self, text: str | None, threshold: float) -> list[dict]:
        """Items of which the text holds at least ``threshold``."""
        return self._short_leaks(text) + self._long_leaks(text, threshold)

    def _short_leaks(self, text: str | None) -> list[dict]:
        found = []
        for n_words, items in self._short.items():
            held = np.intersect1d(shingle_sequence(text, n_words), np.array([*items], np.uint64))
            ids = sorted((i for s in held.tolist() for i in items[s]), key=lambda i: (i is None, i))
            found += [{"item_id": i, "n_words": n_words, "n_shingles": 1, "shared": 1} for i in ids]
        return found

    def _long_leaks(self, text: str | None, threshold: float) -> list[dict]:
        sequence = shingle_sequence(text, SHINGLE_WORDS)
        if not len(sequence) or not len(self._firsts):
            return []
        near = np.minimum(np.searchsorted(self._firsts, sequence), len(self._firsts) - 1)
        hits = np.flatnonzero(self._firsts[near] == sequence)
        if not len(hits):
            return []
        candidates = set()
        for size, (members, signatures) in self._classes.items():
            step = 1 << size  # no item of the class has as many shingles
            for window in np.unique(np.concatenate([hits // step, np.maximum(hits // step - 1, 0)])):
                seen = _signature(sequence[window * step : (window + 2) * step])
                candidates.update(members[(signatures == seen).any(axis=1)])
        held, found = np.unique(sequence), []
        for member in sorted(candidates):
            item_id, n_words, shingles = self._items[member]
            shared = len(np.intersect1d(held, shingles, assume_unique=True))
            if shared >= threshold * len(shingles):
                found.append({"item_id": item_id, "n_words": n_words, "n_shingles": len(shingles), "shared": shared})
        return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with ``leaks``: the items of ``benchmark`` (item_id, text) found in the text.

    The benchmark is the query set. It is taken in blocks of bounded size, each of which is compared
    with all documents before the next one is read.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), "text")
    n_blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))

    def index_of(block: int) -> Broadcast:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        return spark.sparkContext.broadcast(ItemIndex([(r["item_id"], r["text"]) for r in rows]))

    if n_blocks == 1:
        return docs.withColumn("leaks", _leaks_in(index_of(0), threshold)("text"))
    numbered = store(docs.drop("leaks").withColumn("__row", F.monotonically_increasing_id()), "numbered-texts")
    found = []
    for block in range(n_blocks):
        index = index_of(block)
        leaks = numbered.select("__row", _leaks_in(index, threshold)("text").alias("leaks"))
        found.append(store(leaks.where(F.size("leaks") > 0), "leaks"))
        index.destroy()
    together = reduce(DataFrame.unionByName, found).groupBy("__row").agg(F.flatten(F.collect_list("leaks")).alias("leaks"))
    none = F.array().cast(together.schema["leaks"].dataType)
    return numbered.join(together, "__row", "left").withColumn("leaks", F.coalesce("leaks", none)).drop("__row")


def _leaks_in(index: Broadcast, threshold: float):
    @F.pandas_udf("array<struct<item_id: long, n_words: long, n_shingles: long, shared: long>>")
    def leaks(texts: pd.Series) -> pd.Series:
        return pd.Series([index.value.leaks(text, threshold) for text in texts], dtype=object)

    return leaks.asNondeterministic()  # else filters on the result would read each text again
