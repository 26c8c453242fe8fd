"""Operators on whole texts, against plain Python versions on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from weekline.llm import decontamination, jaccard_join, licenses, quality, toxicity
from weekline.llm.words import shingle_set

ODD = [None, "", " \n\t ", "one", "one two three", "Ünï ﬁ \x85 x", "a\x00b", "w " * 30_000]


def prose(seed: int, n: int, vocabulary: int = 5000) -> str:
    chosen = random.Random(seed)
    return " ".join(f"w{chosen.randrange(vocabulary)}" for _ in range(n))


def table(spark, texts, extra: str = "node"):
    rows = [(i, t, f"x{i}") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, {extra} string").repartition(3)


def same_groups(texts) -> list[int]:
    """Smallest reachable position by direct comparison of all sets."""
    sets = [set(shingle_set(t).tolist()) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_similar_documents_match_direct_comparison(spark):
    base = prose(1, 150).split()
    chain = [" ".join(base[k * 4 :] + [f"new{i}" for i in range(k * 4)]) for k in range(12)]  # only neighbours are alike
    copies = [" ".join(w if (i * 7 + k) % 61 else f"edit{k}" for i, w in enumerate(base)) for k in range(9)]
    texts = [*ODD, *chain, prose(2, 200), prose(2, 200).upper(), *copies, prose(3, 80), *ODD]
    rows = jaccard_join.similar_documents(table(spark, texts)).collect()
    expected = same_groups(texts)
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(expected))
    assert {r["doc_id"]: r["n_shingles"] for r in rows} == {i: len(shingle_set(t)) for i, t in enumerate(texts)}


def test_similar_documents_with_repeated_ids_and_empty_tables(spark):
    one, other = prose(4, 60), prose(5, 60)
    rows = [(1, one), (1, one), (1, other), (2, other), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r["component_id"] for r in jaccard_join.similar_documents(docs).collect()) == [1] * 5
    assert jaccard_join.similar_documents(docs.limit(0)).count() == 0


def test_a_text_without_an_id_links_its_near_copies(spark):
    base = prose(1, 150).split()
    first, bridge, last = (" ".join(base[k * 12 :] + [f"new{i}" for i in range(k * 12)]) for k in range(3))
    assert same_groups([first, last]) == [0, 1] and same_groups([first, bridge, last]) == [0, 0, 0]
    docs = spark.createDataFrame([(1, first), (None, bridge), (2, last), (None, prose(2, 90))], "doc_id long, text string")
    groups = jaccard_join.similar_documents(docs).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in groups) == [(0, 0), (0, 1), (1, 1), (2, 1)]


def figures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_figures_match_plain_counts(spark):
    texts = [*ODD, "a b c a b c a b", "x\nx\n\n \nx y", "#a |b| & c", prose(1, 300, 12), prose(2, 90)]
    rows = quality.judge(table(spark, texts, "kept")).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in rows} == {i: figures(t) for i, t in enumerate(texts)}
    kept = {r["doc_id"] for r in rows if r["kept"]}
    assert kept == {r["doc_id"] for r in quality.keep_good(table(spark, texts)).collect()} == {len(texts) - 1}


@pytest.mark.parametrize(
    "junk", [prose(1, 80).replace(" ", "&&& "), prose(1, 80).upper().replace("W", "WORD"), prose(1, 80).replace(" ", " | ")]
)
def test_quality_rules_reject_junk_in_any_order(spark, junk):
    docs = table(spark, [junk, prose(7, 80)]).withColumn("__words", quality.words(F.col("text")))
    rules = quality.rules(F.col("text"), F.col("__words"))
    for order in (rules, rules[::-1]):
        rows = docs.select("doc_id", quality.first_broken(order).alias("broken")).collect()
        assert {r["doc_id"] for r in rows if r["broken"]} == {0}


def test_quality_rules_keep_long_prose_and_scripts_without_spaces(spark):
    chosen = random.Random(1)
    han = " ".join("".join(chr(0x4E00 + chosen.randrange(5000)) for _ in range(30)) for _ in range(60))
    docs = table(spark, [prose(1, 60_000), han, "x" * 40 + (" " + "y" * 40) * 60, " ".join(prose(2, 50, 900).split() * 900)])
    assert {r["doc_id"] for r in quality.keep_good(docs).collect()} == {0, 1}
    words = docs.withColumn("__words", quality.words(F.col("text")))
    broken = words.select("doc_id", quality.first_broken(quality.rules(F.col("text"), F.col("__words"))).alias("rule"))
    assert dict(broken.collect()) == {0: None, 1: None, 2: "word_length", 3: "few_distinct_words"}


def test_quality_order_prefers_rules_that_reject(spark):
    docs = spark.range(4000).select(F.lit("a b").alias("text"))
    rules = [quality.Rule("never", F.col("text") == "x"), quality.Rule("always", F.col("text") == "a b")]
    assert [r.name for r in quality.order_rules(docs, rules)] == ["always", "never"]
    assert quality.order_rules(docs.limit(0), rules) == rules


def test_license_phrases_are_found_at_every_place(spark):
    texts = [
        *ODD,
        "Released under the MIT License. UNDER THE-MIT license",
        "Apache License, Version 2.0 and CC BY-NC 4.0",
        "under the under the mit license",
        "the mit license version 2 by nc",
        "All rights reserved.",
        "éunder the mit license",
    ]
    rows = {r["doc_id"]: r for r in licenses.scan_licenses(table(spark, texts, "license_scan")).collect()}
    for i, text in enumerate(texts):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        expected = [
            (p.label, at)
            for at in range(len(words))
            for p in licenses.PHRASES
            if words[at : at + len(p.key.split())] == p.key.split()
        ]
        scan = rows[i]["license_scan"]
        assert scan["n_words"] == len(words)
        assert sorted((p["label"], p["start"]) for p in scan["places"] if p["phrase"]) == sorted(expected)
    assert [p["label"] for p in rows[len(ODD) + 4]["license_scan"]["places"]] == ["all-rights-reserved"]


def test_benchmark_items_are_found_in_long_documents(spark):
    items = [prose(i, n) for i, n in enumerate([5, 12, 40, 41, 90, 300])] + [None, "", "two words"]
    edited = items[4].split()
    edited[40] = "changed"
    texts = [
        *ODD,
        prose(50, 9000) + " " + items[2] + "\n" + prose(51, 9000),
        items[0] + " " + prose(52, 40),
        " ".join(edited).upper(),
        prose(53, 500) + " " + " ".join(items[5].split()[:200]),  # two thirds of an item
        "Two words",
        items[1] + " " + items[3],
    ]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(table(spark, texts, "leaks"), benchmark).collect()
    got = {(r["doc_id"], leak["item_id"]) for r in found for leak in r["leaks"]}
    sets = [set(shingle_set(t).tolist()) for t in items]
    expected = {
        (d, i)
        for d, text in enumerate(texts)
        for i, item in enumerate(sets)
        if item and len(item & set(shingle_set(text).tolist())) >= 0.8 * len(item)
    }
    assert got == expected and len(expected) >= 5
    assert decontamination.find_leaks(table(spark, texts), benchmark.limit(0)).where(F.size("leaks") > 0).count() == 0


def test_short_items_are_found_inside_long_texts_block_by_block(spark, monkeypatch):
    items = ["Forty two hidden ships", "ships", "hidden ships of", prose(60, 30), None, "forty  two\nhidden ships", "w1 w2 w3 w4 w5"]
    texts = [None, "There lay FORTY two hidden ships, or more", "forty two hidden ships of old " + prose(60, 30), "two hidden", "ships"]
    expected = {(1, 0): 4, (1, 5): 4, (2, 0): 4, (2, 1): 1, (2, 2): 3, (2, 3): 30, (2, 5): 4, (4, 1): 1}
    del expected[1, 0], expected[1, 5]  # "ships," is another word
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for at_once in (20_000, 2):
        monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", at_once)
        found = decontamination.find_leaks(table(spark, texts, "leaks"), benchmark).collect()
        assert len(found) == len(texts)
        assert {(r["doc_id"], leak["item_id"]): leak["n_words"] for r in found for leak in r["leaks"]} == expected


def test_toxicity_is_learned_from_positive_and_unlabelled_texts(spark):
    # The insults are made-up words; one unlabelled text in five has some too.
    insults = ["blarg", "snorf", "gruzzle"]
    texts = [prose(i, 60, 300) + (" " + insults[i % 3]) * (i % 5 == 0) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    docs = table(spark, [*texts, None, ""], "toxic")
    model = toxicity.fit_toxicity(docs, labels)
    scored = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(docs, model).collect()}
    right = [(scored[i] >= 0.5) == (i % 5 == 0) for i in range(400, 600)]
    assert sum(right) >= 190
    assert scored[600] == scored[601] < 0.5
    assert model.score("The GRUZZLE.") > model.score("The end.")


def test_toxicity_without_examples_is_zero(spark):
    docs = table(spark, ["a", None])
    none = spark.createDataFrame([], "doc_id long, toxic int")
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, none)).collect()
    assert all(r["toxicity"] < 1e-9 for r in scores)


@pytest.mark.parametrize("n_toxic", [1, 2])
def test_few_toxic_examples_leave_clean_texts_clean(spark, n_toxic):
    # The insult is a made-up word.
    docs = table(spark, [prose(i, 60, 300) + " blarg" * (i < n_toxic) for i in range(200)])
    labels = spark.createDataFrame([(i, int(i < n_toxic)) for i in range(200)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    assert scored.where(f"toxicity >= 0.5 AND doc_id >= {n_toxic}").count() == 0


def test_rare_toxic_texts_are_found_outside_the_sample(spark):
    # The insults are made-up words; only 6 texts of 3,000 have them.
    toxic = set(range(0, 3000, 500))
    docs = table(spark, [prose(i, 40, 300) + " blarg snorf gruzzle" * (i in toxic) for i in range(3000)])
    labels = spark.createDataFrame([(i, int(i in toxic)) for i in range(3000)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels, max_unlabelled=300))
    assert {r["doc_id"] for r in scored.where("toxicity >= 0.5").collect()} == toxic


def test_each_text_is_scored_once_though_a_filter_reads_the_score(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(40)], "doc_id long, text string")
    scored = spark.sparkContext.accumulator(0)

    def figure(model, text):
        scored.add(1)
        return float(text.split()[1])

    steps = docs.select(toxicity._per_text(docs, figure, None).alias("margin")).groupBy(F.floor("margin").alias("step"))
    assert len(steps.agg(F.max("margin")).where("step > 0").collect()) == 39
    assert scored.value == 40


def test_toxicity_threshold_keeps_equal_scores_together():
    assert 1.0 < toxicity.threshold([(5.0, 5.1, 3), (0.9, 1.0, 4000)], 4) < 5.0
    assert toxicity.threshold([(0.9, 1.0, 4000)], 4) > 1.0
    assert 0 < toxicity.threshold([(0.9, 1.0, 2)], 40) < 0.9
