"""Repeated passages against a look-up of every window of every text."""

from __future__ import annotations

import random

import numpy as np
import pytest

from weekline.llm import repeats
from weekline.llm.run_index import shared_windows


def by_lookup(rows, size):
    """Bytes kept and runs taken out of each text, in the order of ``rows``."""
    first = {}
    texts = [(10**9 if i is None else i, (t or "").encode()) for i, t in rows]
    for doc, text in texts:
        for at in range(len(text) - size + 1):
            window = text[at : at + size]
            first[window] = min(doc, first.get(window, doc))
    out = []
    for doc, text in texts:
        gone = [False] * len(text)
        for at in range(len(text) - size + 1):
            if first[text[at : at + size]] < doc:
                gone[at : at + size] = [True] * size
        runs = [i for i in range(len(text)) if gone[i] and (i == 0 or not gone[i - 1])]
        out.append((len(text), bytes(b for b, g in zip(text, gone) if not g), runs))
    return out


def made_up_rows():
    chosen = random.Random(7)
    words = ["the", "ébène", "of", "ship", "\x00", "lantern", "a", "moor", "Ünder", "日本"]
    prose = lambda n: " ".join(chosen.choices(words, k=n))
    passages = [prose(k) for k in (12, 14, 30, 60)]
    texts = [prose(20) + chosen.choice(passages) + prose(chosen.randrange(20)) + chosen.choice(passages) for _ in range(40)]
    base = prose(200)
    texts += [base, base, base[:300] + "x" + base[300:], base[5:], "a" * 900, "a" * 700, "ab" * 300, "b" + "ab" * 90]
    rows = [(i * 3 % len(texts), t) for i, t in enumerate(texts)]
    return [*rows, (None, base), (None, base), (5, base), (5, base), (99, None), (100, ""), (101, "short"), (102, "y" * 49)]


@pytest.mark.parametrize("one_task, block", [(50_000, 16 << 20), (1, 3000), (4, 20_000)])
def test_repeats_equal_a_lookup_of_all_windows(spark, one_task, block):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string").repartition(3)
    found = repeats.remove_repeats(docs, block_bytes=block, one_task=one_task)
    got = [(r["doc_id"], r["n_bytes"], bytes(r["kept"]), [s["start"] for s in r["spans"]]) for r in found.collect()]
    expected = [(doc, *found) for (doc, _), found in zip(rows, by_lookup(rows, 50))]
    key = lambda r: (r[0] is None, r[0] or 0, r[1], r[2])
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_repeats_of_an_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_index_finds_the_windows_of_earlier_texts():
    chosen = np.random.default_rng(5)
    for trial in range(60):
        texts = [bytes(chosen.integers(0, 2 + trial % 3, chosen.integers(0, 40)).astype(np.uint8)) for _ in range(12)]
        owners = chosen.integers(0, 9, len(texts))
        size = 4
        windows = {(i, at): t[at : at + size] for i, t in enumerate(texts) for at in range(len(t) - size + 1)}
        expected = {p for p, w in windows.items() if any(w == v and owners[q[0]] < owners[p[0]] for q, v in windows.items())}
        text, start = shared_windows(np.frombuffer(b"".join(texts), np.uint8), np.array([*map(len, texts)]), owners, size)
        assert {*zip(text.tolist(), start.tolist())} == expected


def test_only_repeated_text_is_indexed(monkeypatch):
    chosen = np.random.default_rng(3)
    letters = lambda n: bytes(chosen.integers(97, 123, n).astype(np.uint8))
    anchor, passage = letters(16), letters(70)
    pieces = [letters(30) + anchor + letters(30) for _ in range(200)]
    pieces += [letters(9) + passage, passage[:60] + letters(9), passage[5:] + letters(9), passage, passage, b"ab" * 50]
    text, sizes = np.frombuffer(b"".join(pieces), np.uint8), np.array([*map(len, pieces)])
    owners = chosen.permutation(len(pieces)) // 2
    expected = {*zip(*(x.tolist() for x in shared_windows(text, sizes, owners, 50)))}
    indexed = []
    monkeypatch.setattr(repeats, "shared_windows", lambda *a: indexed.append(len(a[0])) or shared_windows(*a))
    found = repeats._later_windows(text, sizes, owners, 50)
    assert {*zip(*(x.tolist() for x in found))} == expected and expected
    assert sum(indexed) < 600 < len(text)
    none = repeats._later_windows(text[: 76 * 200], sizes[:200], owners[:200], 50)
    assert [len(x) for x in none] == [0, 0]
