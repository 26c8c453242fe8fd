"""Toxicity scores from confirmed examples and unlabelled text.

Confirmed toxic documents are few, and the rest of a corpus is not known to be clean. A
linear classifier is therefore trained by non-negative positive-unlabelled learning:
unlabelled text stands for a mixture of both classes, the toxic share (the class prior)
is subtracted from its risk, and a batch whose corrected risk falls below zero, a sign of
overfitting, is unlearned. Features are a text's distinct words and the shares of words with equal first
letters, so that other forms of a known word count too; training keeps those that stand
out most among the toxic texts. The threshold lies in the widest gap between the scores of
all texts near the class prior's share of them, and always above the score of a text
without any known word.

Training takes a bounded sample (``max_positive``, ``max_unlabelled``) to the Spark driver;
the threshold and the scores come from every whole text. A null or empty text gets the score
of a text without any known word. Labels are joined by id for training alone and never enter
a score. A word is known once three confirmed examples have it; without such a word every
score is 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekline.llm.storage import store
from weekline.llm.words import split_words

#: Numbers of words, then as many of word beginnings.
N_FEATURES = 1 << 18
_WORDS = N_FEATURES // 2
PREFIXES = (4, 5, 6, 7, 8)
_EDGES = b".,;:!?\"'()[]|*#$%&<>"

#: Steps per unit in which scores are counted to set the threshold.
STEPS = 100
_NONE = np.empty(0, np.int32)


class _WordFeatures(dict):
    """Feature numbers of a word: its own and those of its first bytes; of these the ``kept`` ones.

    Words without any are remembered apart: they are most, and a set passes over them fast.
    """

    def __init__(self, kept: set[int] | None = None):
        self.kept, self.without = kept, set()

    def __missing__(self, word: bytes) -> np.ndarray:
        bare = word.strip(_EDGES)
        starts = [_WORDS + crc32(bare[:n]) % _WORDS for n in PREFIXES if len(bare) >= n]
        numbers = [crc32(bare) % _WORDS, *starts] if bare else []
        if self.kept is not None:
            numbers = [n for n in numbers if n in self.kept]
        if len(self) + len(self.without) >= 300_000:
            self.clear()
            self.without.clear()
        if not numbers:
            self.without.add(word)
            return _NONE
        self[word] = np.array(numbers, np.int32)
        return self[word]


_FEATURES = _WordFeatures()


def text_features(text: str | None, features: _WordFeatures = _FEATURES) -> tuple[np.ndarray, np.ndarray]:
    """The features of a text, sorted, and their values: 1 for words, and for word
    beginnings the logarithm of their share."""
    words = set(split_words(text))
    of_words = [found for w in words - features.without if len(found := features[w])]
    if not of_words:
        return np.empty(0, np.int32), np.empty(0, np.float32)
    found, count = np.unique(np.concatenate(of_words), return_counts=True)
    share = np.log1p(100 * count / max(20, len(words)))
    return found, np.where(found < _WORDS, 1, share).astype(np.float32)


def telling_features(in_toxic: np.ndarray, in_all: np.ndarray, n_toxic: int, n_all: int, size: int = 200) -> np.ndarray:
    """Which features to keep, from the numbers of toxic and of unlabelled texts that have
    each: the ``size`` whose share among the toxic texts lies the most standard errors
    above that among the unlabelled ones, and at least two."""
    usual = (in_all + 1) / (n_all + 2)
    excess = (in_toxic / max(1, n_toxic) - usual) / np.sqrt(usual * (1 - usual) / max(1, n_toxic))
    excess[in_toxic < 3] = 0
    return excess >= max(2.0, np.sort(excess)[-size])


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        self._features = _WordFeatures(set(np.flatnonzero(self.weights).tolist()))

    def margin(self, text: str | None) -> float:
        """What the known words of a text add up to; 0 without any."""
        found, value = text_features(text, self._features)
        return float(self.weights[found] @ value)

    def score(self, text: str | None) -> float:
        return _sigmoid(self.margin(text) + self.bias)


def _sigmoid(margin):
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def train(positive: list, unlabelled: list, prior: float, epochs: int = 20, batch: int = 256, seed: int = 0) -> np.ndarray:
    """Fit feature weights to the features of confirmed toxic and of unlabelled texts.

    The risk is ``prior * loss(positive as toxic) + max(0, loss(unlabelled as clean) -
    prior * loss(positive as clean))`` with the logistic loss, minimised by Adam.
    """
    if not positive or not unlabelled:
        return np.zeros(N_FEATURES, np.float32)
    random = np.random.default_rng(seed)
    weights, bias = np.zeros(N_FEATURES + 1, np.float32), np.float32(np.log(prior / (1 - prior)))
    weights[-1] = bias
    mean, square, step = np.zeros_like(weights), np.zeros_like(weights), 0

    def rows_of(texts: list, chosen: np.ndarray):
        parts = [texts[i] for i in chosen]
        row = np.repeat(np.arange(len(parts)), [len(f) for f, _ in parts])
        found, value = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
        margin = np.bincount(row, weights[found] * value, minlength=len(parts)) + weights[-1]
        return row, found, value, margin

    def gradient(rows, by_margin: np.ndarray) -> np.ndarray:
        row, found, value, _ = rows
        out = np.bincount(found, by_margin[row] * value, minlength=N_FEATURES + 1)
        out[-1] = by_margin.sum()
        return out

    for epoch in range(epochs):
        for part in np.array_split(random.permutation(len(unlabelled)), max(1, len(unlabelled) // batch)):
            step += 1
            u = rows_of(unlabelled, part)
            p = rows_of(positive, random.integers(0, len(positive), min(batch, 4 * len(positive))))
            chance_u, chance_p = _sigmoid(u[3]), _sigmoid(p[3])
            clean_risk = np.mean(np.logaddexp(0, u[3])) - prior * np.mean(np.logaddexp(0, p[3]))
            as_clean = gradient(u, chance_u / len(chance_u)) - gradient(p, prior * chance_p / len(chance_p))
            if clean_risk < 0:
                change = -as_clean
            else:
                change = as_clean + gradient(p, prior * (chance_p - 1) / len(chance_p))
            mean, square = 0.9 * mean + 0.1 * change, 0.99 * square + 0.01 * change**2
            rate = 0.05 * (1 - epoch / epochs)
            weights -= (rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return weights[:-1]


def threshold(scores: list[tuple[float, float, int]], expected: float) -> float:
    """Where to part toxic texts from others, given the positive scores of all texts as
    ranges (lowest, highest, number of texts) and how many toxic ones to expect.

    It lies amid the widest gap that has about the expected number of texts above it. Where
    equal scores leave no such gap, it takes the one whose number comes nearest, which can
    be the one above all texts.
    """
    falling = sorted(scores, reverse=True)
    if not falling:
        return 30.0
    low, high, n = (np.array(column, float) for column in zip(*falling))
    upper, lower = np.append(high[0] + 2, low), np.append(high, 0.0)
    above = np.append(0, np.cumsum(n))
    near = (above > 0) & (above >= 0.75 * expected) & (above <= 1.1 * expected + 1)
    chosen = np.argmax(np.where(near, upper - lower, -1)) if near.any() else np.argmin(np.abs(above - expected))
    return float(upper[chosen] + lower[chosen]) / 2


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    may_train: Column | None = None,
    max_positive: int = 3000,
    max_unlabelled: int = 6000,
    seed: int = 0,
) -> ToxicityModel:
    """Train on documents (doc_id, text) whose ``labels`` (doc_id, toxic) say 1, and on
    unlabelled ones, about ``max_positive`` and ``max_unlabelled`` of them. ``may_train`` is a condition on doc_id that both must meet.

    The class prior is the share of 1 among the labels that may be used. The threshold comes
    from the scores of all documents that meet ``may_train``.
    """
    allowed = F.lit(True) if may_train is None else may_train
    known = labels.where(allowed & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    n_known, n_toxic = known.agg(F.count("*"), F.sum((F.col("toxic") == 1).cast("int"))).first()
    texts = docs.where(allowed).select("doc_id", "text")

    def sample(rows: DataFrame, n_rows: int, size: int, toxic_: bool) -> DataFrame:
        share = int(min(1.0, size / max(1, n_rows)) * (1 << 30))
        chosen = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) < share
        return rows.where(chosen).select("text", F.lit(toxic_).alias("toxic"))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _WordFeatures()  # goes with the task, which leaves the memory to later ones
        for rows in batches:
            found = [text_features(t, known) for t in rows["text"]]
            yield pd.DataFrame({"toxic": rows["toxic"], "found": [f for f, _ in found], "value": [v for _, v in found]})
        pa.default_memory_pool().release_unused()

    toxic = texts.join(known.where("toxic = 1").select("doc_id"), "doc_id", "left_semi")
    n_docs = texts.count()
    both = sample(toxic, n_toxic or 0, max_positive, True).unionByName(sample(texts, n_docs, max_unlabelled, False))
    schema = "toxic boolean, found array<int>, value array<float>"
    examples = store(both.mapInPandas(features, schema), "toxicity-examples")

    n_texts = dict(examples.groupBy("toxic").count().collect())
    held = examples.select("toxic", F.explode("found").alias("feature")).groupBy("toxic", "feature").count().toPandas()
    counts = np.zeros((2, N_FEATURES))
    counts[held["toxic"].astype(int), held["feature"]] = held["count"]
    kept = telling_features(counts[1], counts[0], n_texts.get(True, 0), n_texts.get(False, 0))

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            parts = [(f[kept[f]], v[kept[f]]) for f, v in zip(rows["found"], rows["value"])]
            yield pd.DataFrame({"toxic": rows["toxic"], "found": [f for f, _ in parts], "value": [v for _, v in parts]})

    texts_of: dict[bool, list] = {True: [], False: []}
    for row in examples.mapInPandas(reduce, schema).toPandas().itertuples():
        texts_of[row.toxic].append((np.asarray(row.found, np.int32), np.asarray(row.value, np.float32)))
    share = (n_toxic or 0) / max(1, n_known)
    weights = train(texts_of[True], texts_of[False], min(0.9, max(0.001, share)), seed=seed)
    if not weights.any():
        return ToxicityModel(weights, -30.0)
    margin = _per_text(texts, ToxicityModel.margin, ToxicityModel(weights, 0.0))
    steps = texts.select(margin.alias("margin")).groupBy(F.floor(F.col("margin") * STEPS).alias("step"))
    # Scores below the first step count as those of texts without known words.
    scores = steps.agg(F.min("margin"), F.max("margin"), F.count("*")).where("step > 0").drop("step").collect()
    return ToxicityModel(weights, -threshold([tuple(row) for row in scores], share * n_docs))


def _per_text(docs: DataFrame, figure: Callable[[ToxicityModel, str | None], float], model: ToxicityModel) -> Column:
    """A figure that the model gives for column ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 1 MB whatever the corpus

    @F.arrow_udf("double")
    def figures(texts: pa.Array) -> pa.Array:  # one text at a time, without a copy of the batch
        return pa.array([figure(shared.value, text.as_py()) for text in texts], pa.float64())

    # Otherwise a filter on the figure, moved below an aggregate, would have it worked out twice.
    return figures.asNondeterministic()("text")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1; 0.5 or more means toxic."""
    return docs.withColumn("toxicity", _per_text(docs, ToxicityModel.score, model))
