"""Collocations against counts of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from weekline.llm import phrases


def by_counting(rows, min_count, k):
    count, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if c < "\x80" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            count[lang].update(tuple(words[i : i + m]) for m in range(1, 6) for i in range(len(words) - m + 1))
    out = []
    for lang, f in count.items():
        frequent = {p for p in f if len(p) > 1 and f[p] >= min_count}
        inner = {p[i:j] for p in frequent for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and f[p] >= f[p[i:j]]}
        scored = []
        for p in frequent - inner:
            score, _, left, right = min((1000 * f[p] * total[lang] // (f[p[:c]] * f[p[c:]]), c, f[p[:c]], f[p[c:]]) for c in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:k], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def made_up_texts():
    chosen = random.Random(1)
    words = ["a", "B", "çà", "d|e", "f\x00", "G7", "ß", "the"]
    ends = [" ", " ", " ", "  ", "\t", ", ", ".\n", "! ", " \x85 "]
    texts = ["".join(w + chosen.choice(ends) for w in chosen.choices(words, [9, 7, 5, 3, 3, 2, 1, 9], k=200)) for _ in range(40)]
    rows = [(chosen.choice(["en", "fr", None]), t) for t in texts]
    return [*rows, ("en", None), ("en", ""), (None, "..."), ("de", "only once"), rows[0], ("en", "once upon a time " * 60)]


def test_collocations_equal_counts_of_all_phrases(spark, monkeypatch):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(5)
    for min_count, size in ((12, 64 << 20), (12, 1000), (90, 20_000)):
        monkeypatch.setattr(phrases, "SHARD_BYTES", size)
        got = phrases.mine_collocations(docs, min_count, k=50).collect()
        expected = by_counting(rows, min_count, 50)
        assert expected and sorted(map(tuple, got)) == expected


def test_collocations_of_empty_tables(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert phrases.mine_collocations(docs).count() == 0
    assert phrases.mine_collocations(spark.createDataFrame([("en", None)], docs.schema)).count() == 0
