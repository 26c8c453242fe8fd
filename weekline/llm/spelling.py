"""Spelling variants: words that differ by one inserted, deleted or replaced letter.

Every word walks down two tries, one over the words and one over the reversed words. A
node's number follows from the letters on its path, so tasks number nodes without talking
to each other. A word of L letters has L + 1 ways to be cut in two: each is a pair of
integers (node of the left part, node of the right part). Skipping one letter gives L more
pairs. Two words that skip a letter at the same pair differ by that letter alone; a word
that is cut at a pair where another one skips lacks exactly the skipped letter. So near
words are those that meet at a pair, and no distance is ever computed.

At most one word is cut at a pair and one word skips each letter of the alphabet there,
which bounds what a pair gathers, however frequent its words are.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekline.llm.storage import store
from weekline.operators.topk import global_row_number

#: Runs of letters: A-Z, a-z and the Latin-1 characters from À on.
LETTERS = "[A-Za-zÀ-ÿ]+"
_LOWER = {c: c + 32 for c in range(65, 91)}
#: Words that one task counts before it passes them on.
HELD_WORDS = 300_000
#: Node numbers are values of the path's letters as a polynomial, modulo a prime below 2^61.
_PRIME, _BASE = 2**61 - 1, 1_779_033_703_952_297_487


def lower_ascii(run: str) -> str:
    """A-Z as a-z; other letters stay."""
    return run.lower() if run.isascii() else run.translate(_LOWER)


def _step(node: int, letter: int) -> int:
    return (node * _BASE + letter) % _PRIME


def node_pairs(word: str) -> tuple[list[int], list[int]]:
    """Left and right nodes of a word's pairs: first those that skip a letter, then the cuts."""
    letters = [*map(ord, word)]
    left = [*accumulate(letters, _step, initial=0)]
    right = [*accumulate(reversed(letters), _step, initial=0)][::-1]
    return left[:-1] + left, right[1:] + right


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Words of all texts with the number of times each occurs: word, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, find = Counter(), re.compile(LETTERS).findall
        for batch in batches:
            for text in batch.column(0):
                runs.update(find(text.as_py() or ""))
                if len(runs) >= HELD_WORDS:
                    yield _counts(runs, min_length)
                    runs.clear()
        yield _counts(runs, min_length)

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _counts(runs: Counter, min_length: int) -> pa.RecordBatch:
    words = Counter()
    for run, n in runs.items():
        if len(run) >= min_length:
            words[lower_ascii(run)] += n
    return pa.record_batch([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], names=["word", "n"])


def group_spellings(docs: DataFrame, min_length: int = 7, min_count: int = 2, factor: int = 10) -> DataFrame:
    """Words of ``docs`` (text) with the more usual spelling each may stand for.

    Columns: word; form, its most frequent near word (ties: the first in code-point order)
    if that occurs at least ``factor`` times as often, else null; root, the word that the
    forms lead to in the end; n, n_near, the number of near words, and form_n.

    Words are runs of Latin letters with A-Z in lower case. Null and empty texts have none,
    repeated rows count each time, and an empty table gives no rows. Other columns of
    ``docs`` are not read.
    """
    counted = store(count_words(docs, min_length, min_count), "words")
    # The more usual of two words has the smaller rank, so the best near word is a minimum.
    ranked = store(global_row_number(counted, [F.col("n").desc(), F.col("word").asc()], "rank"), "ranked-words")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lefts, rights, sizes, news = [], [], [], []
            for word in batch.column(1).to_pylist():
                left, right = node_pairs(word)
                lefts += left
                rights += right
                sizes.append(len(word))
                # In a run of one letter every skip leaves the same word; the first one counts.
                news += [True, *map(str.__ne__, word, word[1:])]
            sizes = np.array(sizes, np.int64)
            skips = np.arange(len(lefts)) - np.repeat(np.cumsum(2 * sizes + 1) - 2 * sizes - 1, 2 * sizes + 1)
            skips = skips < np.repeat(sizes, 2 * sizes + 1)
            first = np.zeros(len(lefts), bool)
            first[skips] = news
            ranks = np.repeat(np.asarray(batch.column(0)), 2 * sizes + 1)
            columns = [pa.array(np.array(x, np.int64)) for x in (lefts, rights)]
            yield pa.record_batch([*columns, pa.array(ranks), pa.array(skips), pa.array(first)], names=["left", "right", "rank", "skips", "first"])

    met = ranked.select("rank", "word").mapInArrow(pairs, "left long, right long, rank long, skips boolean, first boolean")
    pair = Window.partitionBy("left", "right")
    by_rank = pair.orderBy("rank")
    others = met.select(
        "rank",
        F.coalesce(F.lag("rank").over(by_rank), F.lead("rank").over(by_rank)).alias("other"),
        F.when(
            F.col("skips"),
            F.count_if("skips").over(pair) - 1 + F.when(F.col("first"), F.count_if(~F.col("skips")).over(pair)).otherwise(0),
        )
        .otherwise(F.count_if("first").over(pair))
        .alias("n_near"),
        F.min("rank").over(pair).alias("least"),
    ).where("other IS NOT NULL")
    best = F.min(F.when(F.col("least") < F.col("rank"), F.col("least")).otherwise(F.col("other")))
    near = others.groupBy("rank").agg(F.sum("n_near").alias("n_near"), best.alias("best"))

    forms = ranked.select(F.col("rank").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    judged = ranked.join(near, "rank", "left").join(forms, "best", "left")
    usual = F.col("form_n") >= factor * F.col("n")
    words = store(
        judged.select(
            "rank", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            *[F.when(usual, F.col(c)).alias(c) for c in ("form", "form_n")],
            F.when(usual, F.col("best")).otherwise(F.col("rank")).alias("root"),
        ),
        "word-forms",
    )
    # Each form is ``factor`` times as frequent as its word, which bounds the chains' length.
    most = words.agg(F.max("n")).first()[0] or 1
    links = words.select("rank", "root")
    for _ in range(math.ceil(math.log2(1 + math.log(most, factor)))):
        further = links.select(F.col("rank").alias("root"), F.col("root").alias("further"))
        links = store(links.join(further, "root").select("rank", F.col("further").alias("root")), "word-roots")
    roots = links.join(ranked.select(F.col("rank").alias("root"), F.col("word").alias("root_word")), "root")
    return words.drop("root").join(roots.select("rank", F.col("root_word").alias("root")), "rank").select(
        "word", "form", "root", "n", "n_near", "form_n"
    )
