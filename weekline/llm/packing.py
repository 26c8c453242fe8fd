"""Packing documents into training sequences of bounded length.

Documents longer than a sequence are cut into full pieces and a rest; nothing else is
cut. Pieces are dealt at random over groups of bounded size, and each group packs its
pieces by best fit decreasing: longest first, each into the fullest sequence that still
holds it. A lower bound from dual feasible functions then certifies a group whose
number of sequences cannot be improved. Groups above their bound keep the sequences
without a free place and hand the others' pieces to a common pool, which is dealt over
fewer groups and packed again. This ends when all groups are certified, when a
single group is left, or when a round saves nothing.

Null and empty texts make a piece of the end id alone. Repeated rows are packed as often
as they occur. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekline.llm.storage import store
from weekline.llm.tokens import load_encoder

#: Pieces that one task packs at a time.
GROUP_SIZE = 100_000
_PIECES = "doc_id long, piece int, start long, length int, ids binary"
_PLACED = "piece_key long, length int, bin int, offset int, free boolean"


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Token ids of every document (doc_id, text), closed by ``end_id``, in pieces of
    at most ``capacity``; ``start`` counts the document's ids before the piece."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = load_encoder(tokenizer_path), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text")):
                    ids = encoder.encode(text.as_py()) + end
                    for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                        held = ids[4 * start : 4 * (start + capacity)]
                        rows.append((doc_id, piece, start, len(held) // 4, held))
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary()]
                names = ["doc_id", "piece", "start", "length", "ids"]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
        pa.default_memory_pool().release_unused()  # an idle worker would keep it from later steps

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Bin and offset of each length, and the number of bins.

    Bit g of an integer says whether a bin with g free places exists, so the tightest
    bin for a length is the lowest set bit from there on.
    """
    bins, offsets = np.empty(len(lengths), np.int32), np.empty(len(lengths), np.int32)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = n_bins = 0
    for item in np.argsort(-lengths, kind="stable"):
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, n_bins = capacity, n_bins, n_bins + 1
        bins[item], offsets[item] = chosen, capacity - room
        left = room - length
        if left:
            with_room[left].append(chosen)
            rooms |= 1 << left
    return bins, offsets, n_bins


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can go below.

    A dual feasible function maps lengths so that whatever fits a bin still sums to one
    bin at most; the mapped total is then a lower bound. Two families are tried: one
    rounds long pieces up to a whole bin and drops the short ones, the other rounds
    lengths to multiples of 1/k bin.
    """
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1)
    below, weight = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    small = np.arange(1, capacity // 2 + 1)
    long_items = len(lengths) - below[capacity - small]
    middle = weight[capacity - small] - weight[small - 1]
    bounds = [int(np.max(long_items + -(-middle // capacity))), int(-(-weight[-1] // capacity))]
    sizes = np.arange(capacity + 1)
    for k in range(1, 21):
        scaled = (k + 1) * sizes
        # In units of 1 / (k * capacity): exact multiples keep their size, others are rounded down.
        mapped = np.where(scaled % capacity == 0, sizes * k, scaled // capacity * capacity)
        bounds.append(int(-(-int((mapped * count).sum()) // (k * capacity))))
    return max(bounds)


def place_pieces(pieces: DataFrame, capacity: int = 4096, group_size: int = GROUP_SIZE, max_rounds: int = 6) -> DataFrame:
    """Sequence and offset of each piece (piece_key, length): piece_key, sequence_id, offset."""

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        bins, offsets, n_bins = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(bins, weights=lengths, minlength=n_bins)
        gap = n_bins > fewest_bins(lengths, capacity)
        free = (filled[bins] < capacity) & gap
        return pd.DataFrame({"piece_key": group["piece_key"], "length": lengths, "bin": bins, "offset": offsets, "free": free})

    def deal(pool: DataFrame, n_groups: int, number: int) -> DataFrame:
        group = F.pmod(F.xxhash64("piece_key", F.lit(number)), F.lit(n_groups)).cast("int")
        dealt = pool.select("piece_key", "length", group.alias("group"))
        placed = dealt.groupBy("group").applyInPandas(
            lambda key, rows: pack(rows).assign(group=np.int32(key[0])), _PLACED + ", group int"
        )
        sequence = F.struct(F.lit(number).alias("round"), "group", "bin")
        return store(placed.select("piece_key", "length", "offset", "free", sequence.alias("sequence")), "packing")

    done, pool, last_groups = None, pieces, None
    for number in range(max_rounds):
        n_groups = max(1, -(-pool.count() // group_size))
        if last_groups is not None:
            n_groups = min(n_groups, max(1, last_groups // 2))
        placed = deal(pool, n_groups, number)
        if number:
            before, after = (t.select("sequence").distinct().count() for t in (freed, placed))
            if after >= before:
                done = done.unionByName(freed)
                break
        freed = placed.where("free")
        settled = placed.where(~F.col("free"))
        done = settled if done is None else done.unionByName(settled)
        if n_groups == 1 or number == max_rounds - 1 or freed.isEmpty():
            done = done.unionByName(freed)
            break
        pool, last_groups = freed.select("piece_key", "length"), n_groups
    in_round = F.col("sequence.round").cast("long") * (1 << 58) + F.col("sequence.group").cast("long") * (1 << 30)
    return done.select("piece_key", (in_round + F.col("sequence.bin")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Every piece with its token ids and its place: doc_id, piece, start, length, ids,
    sequence_id, offset."""
    pieces = store(
        cut_documents(docs, tokenizer_path, capacity, end_id).withColumn("piece_key", F.monotonically_increasing_id()),
        "pieces",
    )
    places = place_pieces(pieces.select("piece_key", "length"), capacity)
    return pieces.join(places, "piece_key").drop("piece_key")
