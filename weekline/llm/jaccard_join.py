"""Documents whose sets of word shingles have a Jaccard similarity of at least a threshold.

The join filters by several global token orders. Under a random order of all shingles, two
sets with similarity s have the same first shingle with probability s. A key joins the
first shingles under ``ORDERS`` orders, so only sets that agree under all of them meet;
``KEYS`` keys with orders of their own make up for pairs that one key misses. At a
similarity of exactly 0.8 a link is missed by all keys once in four thousand million times.

Documents with equal sets are one class from the start. Sets that meet are compared
exactly, first each with the earliest one under the same key. Where a key still joins
sets of different components, the sets of such families are compared in blocks. Thus a
group of m copies costs about m comparisons, and no link between different texts is
lost for being reached through others only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekline.llm.components import connected_components
from weekline.llm.storage import store
from weekline.llm.words import mix, shingle_set

ORDERS, KEYS = 5, 56
#: Sets that one comparison task holds on either side.
BLOCK = 200

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 31, ORDERS * KEYS).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, ORDERS * KEYS).astype(np.uint32)


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name for a set; equal sets have equal names."""
    with np.errstate(over="ignore"):
        return int(mix(np.array([mix(shingles + np.uint64(1)).sum() + np.uint64(len(shingles))])).astype(np.int64)[0])


def prefix_keys(shingles: np.ndarray) -> np.ndarray:
    """For each key, the first shingles of a set under the key's orders, as one number."""
    tokens = (shingles >> np.uint64(32)).astype(np.uint32)
    first = np.full(ORDERS * KEYS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(tokens), 512):
        np.minimum(first, (tokens[at : at + 512, None] * _FACTORS + _SHIFTS).min(axis=0), out=first)
    keys = np.arange(KEYS, dtype=np.uint64)
    for order in first.reshape(ORDERS, KEYS):
        keys = mix(keys + order)
    return keys.astype(np.int64)


def similar_documents(docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with its set size and group: doc_id, n_shingles,
    component_id, the smallest doc_id that links lead to.

    Documents without words have an empty set and are linked with nothing, as are null
    texts. Repeated rows fall in one group. Null ids are kept; they never name a group
    that has another id.
    """
    percent = round(100 * threshold)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, keys = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), shingle_words)
                sizes.append(len(shingles))
                nodes.append(set_id(shingles) if len(shingles) else None)
                keys.append(prefix_keys(shingles) if len(shingles) else None)
            columns = [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())]
            names = ["doc_id", "text_key", "n_shingles", "node", "keys"]
            yield pa.record_batch([*columns, pa.array(keys, pa.list_(pa.int64()))], names=names)

    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    schema = "doc_id long, text_key long, n_shingles long, node long, keys array<long>"
    sketches = store(texts.mapInArrow(sketch, schema), "sketches")
    classes = sketches.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("first_doc"))
    named = sketches.where("node IS NOT NULL").join(
        classes, (sketches["node"] == classes["node"]) & sketches["doc_id"].eqNullSafe(classes["first_doc"]), "left_semi"
    )
    meeting = named.dropDuplicates(["node"]).select(F.explode("keys").alias("key"), F.struct("doc_id", "node", "text_key").alias("set"))
    first = meeting.groupBy("key").agg(F.min("set").alias("first"), F.count("*").alias("n")).where("n > 1")
    pairs = meeting.join(first.drop("n"), "key").where("set.node <> first.node")
    # Key by key, every set beside the earliest one.
    beside = store(pairs.select("key", "set", "first"), "meeting-sets")
    wanted = beside.select("set").union(beside.select("first")).distinct().select("set.*")
    # Null ids have texts to compare too; the text's hash tells rows of one id apart.
    same_row = texts["doc_id"].eqNullSafe(wanted["doc_id"]) & (texts["text_key"] == wanted["text_key"])
    held = store(texts.join(wanted, same_row).select("node", "text"), "meeting-texts")

    members = beside.groupBy(F.col("first.node").alias("family"), F.col("set.node").alias("node")).agg(F.lit(1))
    links = _compare(_beside_first(members), held, percent, shingle_words)
    components = connected_components(links)

    mixed = _unresolved(beside, components)
    families = connected_components(mixed.select(F.col("node").alias("a"), F.col("other").alias("b")))
    families = families.select(F.col("component").alias("family"), "node")
    more = _compare(_in_blocks(families), held, percent, shingle_words)
    if not more.isEmpty():
        components = connected_components(links.unionByName(more))

    grouped = classes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = grouped.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    group_of = grouped.join(smallest, "component").select("node", "component_id")
    return sketches.join(group_of, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _unresolved(beside: DataFrame, components: DataFrame) -> DataFrame:
    """Under each key that still joins several components: its sets, but for the first,
    which all have been compared with, each beside one of them (node, other)."""
    rest = beside.select("key", F.col("set.node").alias("node")).join(components, "node", "left")
    rest = rest.withColumn("component", F.coalesce("component", "node"))
    several = rest.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.min("node").alias("other")
    )
    return store(rest.join(several.where("low < high"), "key").select("node", "other").distinct(), "unresolved")


def _beside_first(members: DataFrame) -> DataFrame:
    """Comparisons of each family's first set with all others, a block at a time: task, node."""
    blocks = members.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).alias("n"))
    block = F.pmod(F.xxhash64("node"), F.col("n"))
    others = members.join(blocks, "family").select(F.struct("family", block.alias("low"), F.lit(0).cast("long").alias("high")).alias("task"), "node")
    firsts = blocks.select("family", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("low"))
    return others.unionByName(
        firsts.select(F.struct("family", "low", F.lit(0).cast("long").alias("high")).alias("task"), F.col("family").alias("node"))
    )


def _in_blocks(members: DataFrame) -> DataFrame:
    """Comparisons of all sets of a family, a pair of blocks at a time: task, node."""
    blocks = members.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).alias("n"))
    own = F.pmod(F.xxhash64("node"), F.col("n"))
    dealt = members.join(blocks, "family").select(
        "family", "node", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("other")
    )
    return dealt.select(
        F.struct("family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).alias("task"), "node"
    )


def _compare(tasks: DataFrame, held: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Links (a, b) that connect the sets of each task as their exact similarities do.

    A set is tied to the first one that it reaches, so a task gives fewer links than it has sets.
    """

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        found = {}
        for node, text in zip(rows["node"], rows["text"]):
            if node not in found:
                shingles = shingle_set(text, shingle_words)
                if set_id(shingles) == node:  # texts with equal hashes can differ
                    found[node] = shingles
        nodes, sets = np.array(list(found), np.int64), list(found.values())
        first = first_linked(len(sets), *linked_pairs(sets, percent))
        tied = np.flatnonzero(first != np.arange(len(sets)))
        return pd.DataFrame({"a": nodes[tied], "b": nodes[first[tied]]})

    rows = tasks.join(held, "node").select("task", "node", "text")
    return store(rows.groupBy("task").applyInPandas(links, "a long, b long").distinct(), "links")


def first_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n positions the smallest one that the links (a, b) lead to."""
    first = np.arange(n)
    while True:
        before = first.copy()
        np.minimum.at(first, b, first[a])
        np.minimum.at(first, a, first[b])
        first = first[first]
        if (first == before).all():
            return first


def linked_pairs(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of sets whose similarity is at least ``percent`` / 100."""
    if len(sets) < 2:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    sizes = np.array([len(s) for s in sets])
    tokens, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(tokens, kind="stable")
    tokens, owners = tokens[order], owners[order]
    a, b = [], []
    for i, own in enumerate(sets[:-1]):
        low, high = np.searchsorted(tokens, own, "left"), np.searchsorted(tokens, own, "right")
        n = high - low
        at = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
        shared = np.bincount(owners[at], minlength=len(sets))
        linked = np.flatnonzero(100 * shared >= percent * (sizes + sizes[i] - shared))
        linked = linked[linked > i]
        a.append(np.full(len(linked), i))
        b.append(linked)
    return np.concatenate(a).astype(np.int64), np.concatenate(b).astype(np.int64)
