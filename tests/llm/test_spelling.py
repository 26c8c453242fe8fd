"""Spelling variants against a direct comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

from weekline.llm.spelling import group_spellings


def is_near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def by_comparison(texts, min_length=7, min_count=2, factor=10):
    runs = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            runs["".join(c.lower() if c < "\x80" else c for c in run)] += 1
    n = {w: k for w, k in runs.items() if len(w) >= min_length and k >= min_count}
    near = {w: [v for v in n if is_near(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= factor * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def found(spark, texts, **options):
    rows = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(3)
    got = group_spellings(rows, **options).collect()
    out = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in got}
    assert len(out) == len(got)
    return out


def test_near_words_equal_direct_comparison(spark):
    chosen = random.Random(3)
    words = ["".join(chosen.choice("abé") for _ in range(chosen.randrange(3, 7))) for _ in range(150)]
    texts = [" ".join(chosen.choices(words, weights=[1.15**-i for i in range(150)], k=300)) for _ in range(12)]
    texts += [None, "", "...", "AAbé aabé, AABé", texts[0]]
    expected = by_comparison(texts, 3, 2, 2)
    assert any(w[0] for w in expected.values())
    assert found(spark, texts, min_length=3, factor=2) == expected


def test_misspellings_lead_to_the_usual_spelling(spark):
    # Made-up misspellings, each ten times rarer than the one that it comes from.
    texts = ["receiving " * 400, "recieving " * 3, "receivingg " * 40, "receivinggg " * 4, "seperate once", "É" * 5000, "É" * 5000]
    got = found(spark, texts)
    assert got == by_comparison(texts)
    assert got["receivinggg"][:2] == ("receivingg", "receiving")
    assert "seperate" not in got


def test_tables_without_words(spark):
    assert found(spark, [None, "", "one two"]) == {}
    assert group_spellings(spark.createDataFrame([], "text string")).count() == 0
