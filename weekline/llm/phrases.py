"""Phrases that occur more often than their words would together by chance.

Frequent phrases are found in two passes over the texts. The texts are dealt into shards.
If a phrase occurs ``min_count`` times in all, it reaches the support lowered in proportion
in at least one shard, so each shard is mined completely at that lower support, and the
phrases found in any shard are the candidates. The second pass counts the candidates in
all texts exactly.

Tasks know the candidates by a bitmap of their hashes, at most 64 MB at any number of
candidates. A phrase that is let through by chance is counted like the others and then falls
below ``min_count``. With more than ``min_count`` shards the lower support is one occurrence:
then every phrase of a shard is a candidate, and the counts over all shards alone decide.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekline.llm.storage import store
from weekline.llm.words import LOWER_ASCII, mix
from weekline.operators.topk import top_k_per_group

#: Bytes of text that a task mines at once, and the least number of tasks it takes if there is text for them.
SHARD_BYTES, TASKS = 64 << 20, 32
#: Bits of one row of the candidates' bitmap, as Spark's bitmap functions lay them out, and the most rows.
_ROW_BITS, _MAX_ROWS = 4096 * 8, 1 << 14

#: A byte that UTF-8 never uses stands between pieces.
_END = b"\xff"
_PIECES = bytes.maketrans(b".,;:!?\n\v\f\r", _END * 10)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class _Ids(dict):
    """Numbers for words in the order they are first seen."""

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        return n


class Shard:
    """Texts of one language as word numbers; 0 stands between pieces."""

    def __init__(self, lang: str):
        self.lang, self._ids, self._parts, self.n_words = lang, _Ids({_END: 0}), [np.zeros(1, np.int32)], 0

    def add(self, text: str) -> None:
        raw = text.encode("utf-8", "replace").translate(LOWER_ASCII).translate(_PIECES)
        words = raw.replace(_END, b" \xff ").split()
        self._parts.append(np.fromiter(map(self._ids.__getitem__, words), np.int32, len(words)))
        self._parts.append(self._parts[0])
        self.n_words += len(words) - words.count(_END)

    def frequent(self, max_words: int, keep: Callable) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Phrases level by level: their number of words, hashes, counts and one place of each.

        ``keep`` says by hashes and counts which phrases of a level stay. The next level
        only tries phrases whose first and last words stayed.
        """
        self.text = text = np.concatenate(self._parts)
        self.words = list(self._ids)
        hashed = hash_array(np.array(self.words, dtype=object), categorize=False)
        at, phrase = np.flatnonzero(text), text[text > 0].astype(np.int64)
        seed = hash_array(np.array([self.lang], dtype=object))[0]
        for size in range(1, max_words + 1):
            _, first, phrase, n = np.unique(phrase, return_index=True, return_inverse=True, return_counts=True)
            hashes = np.full(len(n), seed)
            for i in range(size):
                hashes = mix(hashes * _STEP + hashed[text[at[first] + i]])
            kept = keep(hashes, n)
            yield size, hashes[kept], n[kept], at[first[kept]]
            if size == max_words or not kept.any():
                return
            stays = kept[phrase]
            at, phrase = at[stays], phrase[stays]
            pairs = np.flatnonzero(at[1:] == at[:-1] + 1)
            phrase = phrase[pairs] * (len(n) + 1) + phrase[pairs + 1]
            at = at[pairs]

    def phrase(self, at: int, size: int) -> str:
        return b" ".join([self.words[w] for w in self.text[at : at + size].tolist()]).decode()


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Shard]]:
    """The texts of one task, a bounded number of bytes at a time, by language."""
    shards, held = {}, 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if (text := text.as_py()) is None:
                continue
            if lang not in shards:
                shards[lang] = Shard(lang)
            shards[lang].add(text)
            held += len(text)
            if held >= SHARD_BYTES:
                yield list(shards.values())
                shards, held = {}, 0
    yield list(shards.values())


def frequent_phrases(docs: DataFrame, min_count: int = 100, max_words: int = 5) -> DataFrame:
    """Phrases of ``docs`` (lang, text) with at least ``min_count`` occurrences in a language.

    Columns: lang, n_words, phrase, f. A row with 0 words counts all words of a language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    full = math.ceil((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / SHARD_BYTES)
    texts = texts.coalesce(max(TASKS, full))
    # Each task ends with a shard that is not full.
    shards = max(TASKS, full) + full
    support = (min_count - 1) // shards + 1

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _shards(batches):
            for shard in found:
                for _, hashes, n, _ in shard.frequent(max_words, lambda _, n: n >= support):
                    yield pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(n)], names=["hash", "n"])

    mined = texts.mapInArrow(mine, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"), F.count("*").alias("found"))
    # A shard that does not report a phrase holds it less often than its support.
    hashes = store(mined.where(F.col("n") + (shards - F.col("found")) * (support - 1) >= min_count).select("hash"), "phrase-candidates")
    rows = min(_MAX_ROWS, 1 << max(0, math.ceil(math.log2(max(1, hashes.count()) * 16 / _ROW_BITS))))
    slot = F.pmod("hash", F.lit(rows * _ROW_BITS)) + 1
    bitmap = np.zeros((rows, _ROW_BITS // 8), np.uint8)
    for row, bits in hashes.groupBy(F.bitmap_bucket_number(slot)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot))).collect():
        bitmap[row - 1] = np.frombuffer(bits, np.uint8)
    candidates = docs.sparkSession.sparkContext.broadcast(bitmap.reshape(-1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = candidates.value
        last = np.int64(len(known) * 8 - 1)

        def is_candidate(hashes: np.ndarray, _) -> np.ndarray:
            slots = hashes.view(np.int64) & last
            return known[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 == 1

        for found in _shards(batches):
            for shard in found:
                yield _rows(shard.lang, 0, [""], [shard.n_words])
                for size, _, n, places in shard.frequent(max_words, is_candidate):
                    yield _rows(shard.lang, size, [shard.phrase(at, size) for at in places], n)

    counted = texts.mapInArrow(count, "lang string, n_words int, phrase string, n long")
    totals = counted.groupBy("lang", "n_words", "phrase").agg(F.sum("n").alias("f"))
    return store(totals.where((F.col("f") >= min_count) | (F.col("n_words") == 0)), "frequent-phrases")


def _rows(lang: str, size: int, phrases: list[str], n) -> pa.RecordBatch:
    columns = [pa.array([lang] * len(phrases), pa.string()), pa.array([size] * len(phrases), pa.int32())]
    return pa.record_batch([*columns, pa.array(phrases, pa.string()), pa.array(n, pa.int64())], names=["lang", "n_words", "phrase", "n"])


def mine_collocations(docs: DataFrame, min_count: int = 100, max_words: int = 5, k: int = 2000, covered: int = 100) -> DataFrame:
    """The ``k`` best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase of a occurrences is cut in two parts of l and r occurrences; with n words in the
    language the score is 1000 * a * n / (l * r), rounded down, at the cut where it is lowest
    (ties: the first). Phrases inside a longer one with at least ``covered`` percent of their
    occurrences are left out.

    A-Z count as a-z. Phrases do not cross the marks . , ; : ! ? or line ends. Texts without a
    language count as ``und``; null and empty texts have no words; repeated rows count each
    time. Tables without frequent phrases give no rows. Other columns of ``docs`` are not read.
    """
    found = frequent_phrases(docs, min_count, max_words)
    phrases = found.where("n_words > 0").select("lang", "phrase", "n_words", "f")
    totals = found.where("n_words = 0").select("lang", F.col("f").alias("n"))
    words = F.split("phrase", " ")

    longer = phrases.where("n_words > 2").select(
        "lang", F.col("f").alias("outer_f"), F.explode(F.array(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1))).alias("inner")
    )
    # What a much longer phrase covers, the one between the two covers too.
    longer = longer.groupBy("lang", F.array_join("inner", " ").alias("phrase")).agg(F.max("outer_f").alias("outer_f"))
    kept = phrases.where("n_words > 1").join(longer, ["lang", "phrase"], "left").where(
        F.col("outer_f").isNull() | (100 * F.col("outer_f") < covered * F.col("f"))
    )

    cut = kept.select("lang", "phrase", F.col("f").alias("a"), words.alias("words"), F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("cut"))
    cut = cut.select(
        "lang", "phrase", "a", "cut",
        F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias("right"),
    )
    parts = phrases.select("lang", "phrase", "f")
    cut = cut.join(parts.withColumnsRenamed({"phrase": "left", "f": "l"}), ["lang", "left"])
    cut = cut.join(parts.withColumnsRenamed({"phrase": "right", "f": "r"}), ["lang", "right"]).join(totals, "lang")
    # Products pass 64 bits: 4 + 15 + 17 digits fit a decimal of 38.
    score = F.expr("(1000BD * CAST(a AS DECIMAL(15, 0)) * CAST(n AS DECIMAL(17, 0))) div (CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(18, 0)))")
    lowest = cut.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("at"))
    scored = lowest.select("lang", "phrase", "a", "at.l", "at.r", "n", "at.score")
    best = top_k_per_group(scored, ["lang"], [F.col("score").desc(), F.col("a").desc()], k, ["phrase"])
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
