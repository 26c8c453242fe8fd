"""Quality rules that stop at the first one a document breaks.

All figures come from built-in expressions over the whole text. The rules run as one
cascade: a sample tells how long each takes and what share it rejects, the rule with
most rejections per second goes first, and a document that one rule rejects is not
measured by those after it. The order decides the speed and the rule that is named, never
which documents stay.

A null text counts as empty: it has no words and breaks the rule on length.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space, which parts words.
_SPACE = r"[ \t\n\x0B\f\r]+"

#: Fewest words, and the largest percentage of them in repeated windows.
SHORTEST, MOST_REPEATED = 50, 50

#: Words among which distinct ones are counted: their share falls with length in any prose.
STRETCH = 20_000

#: Letters of scripts that do not part words by spaces.
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]"


@dataclass(frozen=True)
class Rule:
    name: str
    broken: Column


def words(text: Column) -> Column:
    """Words of a text in order; null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), _SPACE), lambda w: w != "")


def word_chars(words_: Column) -> Column:
    """Characters of all words together."""
    return F.length(F.array_join(words_, "")).cast("long")


def n_symbols(text: Column) -> Column:
    """Characters that markup and junk are full of."""
    return F.coalesce(F.regexp_count(text, F.lit("[#*$%&|<>]")), F.lit(0)).cast("long")


def n_duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def n_repeated_words(words_: Column) -> Column:
    """Words that lie in a window of three words found twice or more in the text.

    Windows are sorted with their positions, so equal ones are neighbours; texts whose
    windows all differ, the most, end after counting the distinct ones.
    """
    n_windows = F.size(words_) - 2
    windows = F.transform(
        F.sequence(F.lit(0), n_windows - 1), lambda i: F.xxhash64(words_[i], words_[i + 1], words_[i + 2])
    )
    placed = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("at"))))

    def covered(ordered: Column) -> Column:
        twice = F.filter(
            ordered,
            lambda w, k: ((k > 0) & (F.get(ordered, k - 1)["window"] == w["window"]))
            | F.coalesce(F.get(ordered, k + 1)["window"] == w["window"], F.lit(False)),
        )
        starts = F.array_sort(F.transform(twice, lambda w: w["at"]))
        # A window adds its words up to where the next one starts.
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
            lambda sum_, at: F.struct((sum_["n"] + F.least(F.lit(3), at - sum_["last"])).alias("n"), at.alias("last")),
            lambda sum_: sum_["n"],
        )

    repeats = F.size(F.array_distinct(windows)) < n_windows
    return F.when(n_windows < 2, 0).when(repeats, _let(placed, covered)).otherwise(0).cast("long")


def n_distinct_words(words_: Column) -> Column:
    """Distinct words of each stretch of ``STRETCH`` words, added up."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words_), F.lit(1)), F.lit(STRETCH))
    by_stretch = F.transform(starts, lambda at: F.size(F.array_distinct(F.slice(words_, at, STRETCH))))
    in_all = F.aggregate(by_stretch, F.lit(0), lambda sum_, n: sum_ + n)
    return F.when(F.size(words_) <= STRETCH, F.size(F.array_distinct(words_))).otherwise(in_all).cast("long")


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is evaluated once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def rules(text: Column, words_: Column) -> list[Rule]:
    """Rules that junk breaks and prose keeps, whatever its language."""
    n_words = F.size(words_)
    capitals, small = (F.regexp_count(text, F.lit(kind)) for kind in (r"\p{Lu}", r"\p{Ll}"))
    bullets = F.size(F.filter(words_, lambda w: w.isin("|", "-", "*", "•", "·")))
    odd_length = (word_chars(words_) > 15 * n_words) | (word_chars(words_) < 2 * n_words)
    spaced = 2 * F.regexp_count(text, F.lit(_UNSPACED)) <= word_chars(words_)
    return [
        Rule("symbols", 10 * n_symbols(text) > n_words * 3),
        Rule("capitals", capitals > small),
        Rule("separators", 10 * bullets > n_words * 3),
        Rule("word_length", odd_length & spaced),
        Rule("few_distinct_words", 10 * n_distinct_words(words_) < n_words),
        Rule("duplicate_lines", 2 * n_duplicate_lines(text) > F.size(F.split(text, "\n"))),
    ]


def order_rules(docs: DataFrame, rules_: list[Rule], sample_rows: int = 400, seed: int = 0) -> list[Rule]:
    """The rules by rejections per second on a sample, best first.

    The sample only decides the order, so its size does not change any verdict.
    """
    sample = docs.sample(fraction=0.05, seed=seed).limit(sample_rows).cache()
    try:
        n_rows = sample.count()
        value = {}
        for rule in rules_ if n_rows else []:
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(rule.broken)).first()[0]
            value[rule.name] = rejected / (time.perf_counter() - began)
    finally:
        sample.unpersist()
    return sorted(rules_, key=lambda rule: -value.get(rule.name, 0.0))


def first_broken(rules_: list[Rule]) -> Column:
    """Name of the first rule that a document breaks, else null; later rules are not evaluated."""
    verdict = F.when(F.lit(False), F.lit(""))
    for rule in rules_:
        verdict = verdict.when(rule.broken, F.lit(rule.name))
    return verdict


def keep_good(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """The rows of ``docs`` that have ``shortest`` words or more and break no rule, repetition included."""
    text = F.coalesce("text", F.lit(""))

    def all_rules(words_: Column) -> list[Rule]:
        too_short = Rule("too_short", F.size(words_) < shortest)
        repetition = Rule("repetition", 100 * n_repeated_words(words_) > MOST_REPEATED * F.size(words_))
        return [too_short, repetition, *rules(text, words_)]

    sample = docs.select("text").withColumn("__words", words(text))
    order = [rule.name for rule in order_rules(sample, all_rules(F.col("__words")))]

    def verdict(words_: Column) -> Column:
        return first_broken(sorted(all_rules(words_), key=lambda rule: order.index(rule.name)))

    return docs.where(_let(words(text), verdict).isNull())


def judge(docs: DataFrame) -> DataFrame:
    """``docs`` with the figures, ``base_failed`` (fewer than 50 words, or over half of
    them in repeated windows), ``kept`` and ``broken_rule``.

    Columns of ``docs`` that have one of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    held = F.col("__words")
    order = order_rules(docs.select("text").withColumn("__words", words(text)), rules(text, held))
    figures = docs.withColumn("__words", words(text)).withColumns(
        {
            "n_words": F.size(held).cast("long"),
            "word_chars": word_chars(held),
            "n_symbols": n_symbols(text),
            "n_dup_lines": n_duplicate_lines(text),
            "n_repeat_words": n_repeated_words(held),
        }
    )
    failed = (F.col("n_words") < SHORTEST) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (
        figures.withColumn("base_failed", failed)
        .withColumn("broken_rule", F.when(~F.col("base_failed"), first_broken(order)))
        .withColumn("kept", ~F.col("base_failed") & F.col("broken_rule").isNull())
        .drop("__words")
    )
