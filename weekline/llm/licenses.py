"""Licence notices in whole texts, found through a positional index of rare words.

Each notice has a key phrase that its text must contain. Of the key phrase's words, the
two with the highest inverse document frequency over the corpus are indexed with their
positions in the notice. A text is looked up by these words alone; places where both stand at the
right distance are candidates, and a candidate counts if the whole key phrase
is there. ``coverage`` is the share of the notice's other words, weighted by rarity, that
also stand in place.

Words are runs of ASCII letters and digits and of all non-ASCII characters, with A-Z
lower-cased. A null or empty text has no words and no places. Repeated rows are
scanned each.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEPT = set(b"0123456789abcdefghijklmnopqrstuvwxyz") | set(range(128, 256))
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c in _KEPT else 32 for c in range(256))


@dataclass(frozen=True)
class Notice:
    label: str
    key: str
    text: str = ""  # the key phrase alone if empty


#: Phrases that name a licence by themselves.
PHRASES = (
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
)

#: Opening words of common licences and notices.
NOTICES = (
    Notice("mit", "free of charge to any person obtaining a copy", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Notice("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Notice("gpl", "gnu general public license", "under the terms of the gnu general public license as published by the free software foundation"),
    Notice("lgpl", "gnu lesser general public license", "under the terms of the gnu lesser general public license as published by the free software foundation"),
    Notice("mpl-2", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("all-rights-reserved", "all rights reserved"),
)


def split_license_words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_WORD_BYTES).split() if text else []


class _Index:
    """Postings of the notices' rarest key words."""

    def __init__(self, notices: tuple[Notice, ...], rarity: dict[bytes, float]):
        self.notices, self.words, self.keys = notices, [], []
        self.rarity, self.postings, self.anchors = rarity, defaultdict(list), []
        for number, notice in enumerate(notices):
            words, key = split_license_words(notice.text or notice.key), split_license_words(notice.key)
            at = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
            self.words.append(words)
            self.keys.append((at, key))
            rarest = sorted(range(len(key)), key=lambda i: (-rarity[key[i]], i))[:2]
            self.anchors.append(len(rarest))
            for i in rarest:
                self.postings[key[i]].append((number, i))

    def places(self, words: list[bytes]) -> list[tuple[str, int, int, float, bool]]:
        """Label, first word, number of words, coverage, and whether it is one of PHRASES."""
        if self.postings.keys().isdisjoint(words):
            return []
        votes: Counter = Counter()
        for at, word in enumerate(words):
            for number, offset in self.postings.get(word, ()):
                votes[number, at - offset] += 1
        found = []
        for (number, start), n in sorted(votes.items(), key=lambda v: v[0][::-1]):
            before, key = self.keys[number]
            if n == self.anchors[number] and start >= 0 and words[start : start + len(key)] == key:
                notice = self.notices[number]
                found.append((notice.label, start, len(key), self._coverage(number, words, start - before), notice in PHRASES))
        return found

    def _coverage(self, number: int, words: list[bytes], start: int) -> float:
        total = held = 0.0
        for i, word in enumerate(self.words[number], start):
            total += self.rarity[word]
            held += self.rarity[word] * (0 <= i < len(words) and words[i] == word)
        return held / total


def word_rarity(docs: DataFrame, notices: tuple[Notice, ...]) -> dict[bytes, float]:
    """Inverse document frequency of the notices' words over all documents."""
    wanted = {w for n in notices for w in split_license_words(n.text + " " + n.key)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for rows in batches:
            for text in rows["text"]:
                found.update(wanted.intersection(split_license_words(text)))
            found[b""] += len(rows)
        yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    counts = docs.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    held = {bytes(r["word"]): r["n"] for r in counts.collect()}  # one row per word of the notices
    return {w: math.log((held.get(b"", 0) + 2) / (held.get(w, 0) + 1)) for w in wanted}


def scan_licenses(docs: DataFrame, notices: tuple[Notice, ...] = PHRASES + NOTICES) -> DataFrame:
    """``docs`` with ``license_scan``: n_words and the places of notices in text order."""
    index = _Index(notices, word_rarity(docs, notices))
    place = "label string, start long, length long, coverage double, phrase boolean"

    @F.pandas_udf(f"n_words long, places array<struct<{place}>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        names = ("label", "start", "length", "coverage", "phrase")
        n_words, places = [], []
        for text in texts:
            words = split_license_words(text)
            n_words.append(len(words))
            places.append([dict(zip(names, p)) for p in index.places(words)])
        return pd.DataFrame({"n_words": n_words, "places": places})

    return docs.withColumn("license_scan", scan("text"))
