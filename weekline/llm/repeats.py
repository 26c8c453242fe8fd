"""Long passages that repeat an earlier document, byte by byte.

A byte goes if a window of ``size`` bytes around it also starts in a document with a smaller
id. Every window has an anchor: the least hash of its short substrings. Equal windows have
equal anchors, so it is enough to compare stretches of text with the same anchor:

1. Texts are written to blocks in the shared work folder, and each block sends the anchors
   and hashes of its stretches, once each, to the tasks that judge them.
2. A stretch that an earlier document has too goes as a whole. Stretches that have an anchor
   but not their whole text in common, at the edges of passages, are compared closely: what
   they repeat is put into a run-compressed Burrows-Wheeler index, which tells the windows they
   share (:mod:`weekline.llm.run_index`).
3. Each block gathers what goes and returns its documents.

An anchor whose stretches differ in very many ways, like the edge of a line that countless
documents have, is split up by its windows, each sent once from a block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekline.llm.run_index import shared_windows
from weekline.llm.storage import attempt_path, create_file, open_file, shuffle_partitions, store
from weekline.llm.words import mix
from weekline.sinks.workspace import new_run_dir

#: Bytes of text in a round of hashing, in a judging task, and in a comparing task.
ROUND, JUDGED, COMPARED = 1 << 17, 32 << 20, 8 << 20
#: Indexes that a comparing task builds one after another; small ones stay in the processor's cache.
INDEXES = 16
#: Bytes of the substrings that anchors are taken from.
ANCHOR = 16

_STEP, _POWER = np.uint64(0x9E3779B97F4A7C15), 0x5851F42D4C957F2D
_POWERS = np.array([[_POWER], [pow(_POWER, -1, 1 << 64)]], np.uint64)
_GONE, _COMPARE, _SPLIT = 1, 2, 3
_NO_ID = np.iinfo(np.int64).max

_MESSAGE = "bucket int, path string, anchors binary, stretches binary, owners binary"
_PART = "bucket int, path string, starts binary, stops binary, owners binary, indexes binary, text binary"


class Block:
    """Texts of one file, with all stretches of windows that have the same anchor.

    ``starts`` and ``stops`` bound the first bytes of a stretch's windows; ``entry`` gives its
    place among the different stretches, whose owners are the smallest ids.
    """

    def __init__(self, path: str, size: int):
        table = pa.ipc.open_file(open_file(path)).read_all().combine_chunks()
        self.doc_ids, self.size = table["doc_id"], size
        self.ids = table["doc_id"].fill_null(_NO_ID).to_numpy()
        texts = table["text"].to_pylist()
        self.text = b"".join(texts)
        self.ends = np.cumsum([len(t) for t in texts], dtype=np.int64)

    def find_stretches(self) -> None:
        found, at, lengths = [], 0, np.diff(self.ends, prepend=0)
        rounds = np.flatnonzero(np.diff(self.ends // ROUND, prepend=-1, append=-1))
        for low, high in zip(rounds[:-1], rounds[1:]):
            here = lengths[low:high]
            found.append([at, *_stretches(self.text[at : at + here.sum()], here, self.size)])
            at += here.sum()
        self.starts = np.concatenate([at + starts for at, starts, *_ in found])
        self.stops = np.concatenate([at + stops for at, _, stops, *_ in found])
        anchors, hashes = (np.concatenate([f[i] for f in found]) for i in (3, 4))
        self.docs = np.searchsorted(self.ends, self.starts, "right")
        # Texts stand in the order of their ids, so the first of equal stretches has the smallest.
        _, first, self.entry = np.unique(mix(anchors * _STEP + hashes), return_index=True, return_inverse=True)
        self.anchors, self.hashes, self.owners = anchors[first], hashes[first], self.ids[self.docs[first]]

    def dealt(self, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Entries in the order of the tasks that judge them, and where each task's begin."""
        bucket = (self.anchors % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def _stretches(text: bytes, lengths: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """First and last starts of the windows of each stretch, its anchor and the hash of its text."""
    n, ends = len(text), np.cumsum(lengths)
    if n < size:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2
    words = mix(np.ndarray(n, "<u8", text + bytes(8), strides=(1,)).astype(np.uint64))
    least = words * _STEP
    least[: n - 8] += words[8:]
    least = mix(least)
    covered, wanted = 1, size - ANCHOR + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        np.minimum(least[: n - step], least[step:], out=least[: n - step])
        covered += step
    # The last starts of each text have no whole window.
    edge = np.zeros(n + 1, np.int32)
    np.add.at(edge, np.maximum(ends - size + 1, ends - lengths), 1)
    np.add.at(edge, ends, -1)
    whole = np.cumsum(edge[:n]) == 0
    starts = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (whole[1:] != whole[:-1])])[:n])
    stops = np.append(starts[1:], n)[: len(starts)]
    starts, stops = starts[whole[starts]], stops[whole[starts]]
    powers = np.repeat(_POWERS, n + 1, axis=1)
    powers[:, 0] = 1
    np.cumprod(powers, axis=1, out=powers)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[0, :n])])
    last = stops + size - 8  # after the last eight bytes of the stretch
    hashes = mix((sums[last] - sums[starts]) * powers[1, starts] + (last - starts).astype(np.uint64))
    return starts, stops, mix(least[starts]), hashes


def _write_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Write texts to files of bounded size: path, n_bytes."""
    folder = new_run_dir(docs.sparkSession, "text-blocks")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def flush() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).sort_by("doc_id")
            path = attempt_path(folder, f"-{len(paths)}.arrow")
            paths.append(path)
            options = pa.ipc.IpcWriteOptions(compression="zstd")
            with create_file(path) as file, pa.ipc.new_file(file, table.schema, options=options) as writer:
                writer.write_table(table)
            return pa.record_batch([pa.array([path]), pa.array([n], pa.int64())], names=["path", "n_bytes"])

        paths = []
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary()).fill_null(b"")
            batch = pa.record_batch([batch.column(0), texts], names=["doc_id", "text"])
            sizes = np.cumsum(np.diff(np.asarray(texts.buffers()[1]).view(np.int64)[texts.offset : texts.offset + len(texts) + 1]))
            low = 0
            while low < len(batch):
                high = max(low + 1, int(np.searchsorted(sizes, (sizes[low - 1] if low else 0) + block_bytes - n, "right")))
                held.append(batch.slice(low, high - low))
                n += int(sizes[high - 1] - (sizes[low - 1] if low else 0))
                low = high
                if n >= block_bytes or low < len(batch):
                    yield flush()
                    held, n = [], 0
        if held:
            yield flush()

    return store(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(write, "path string, n_bytes long"), "text-blocks")


def _binary(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).tobytes()


def _joined(column: pa.ChunkedArray, kind: str = "<i8") -> np.ndarray:
    return np.frombuffer(b"".join(x or b"" for x in column.to_pylist()), kind)


def _short(hashes: np.ndarray) -> bytes:
    """The lower 48 bits of each hash."""
    return _binary(np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8)[:, :6])


def _long(column: pa.ChunkedArray) -> np.ndarray:
    short = _joined(column, np.uint8).reshape(-1, 6)
    return np.concatenate([short, np.zeros((len(short), 2), np.uint8)], axis=1).view("<u8").reshape(-1)


def _judge(table: pa.Table, one_task: int) -> pa.Table:
    """What happens to each stretch that blocks have sent, in their order."""
    anchors, hashes, owners = _long(table["anchors"]), _long(table["stretches"]), _joined(table["owners"])
    order = np.lexsort((owners, hashes, anchors))
    new_anchor = np.diff(anchors[order], prepend=~anchors[order[:1]]) != 0
    new = new_anchor | (np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0)
    kinds = np.add.reduceat(new, np.flatnonzero(new_anchor))[np.cumsum(new_anchor) - 1]
    smallest = owners[order[new]][np.cumsum(new) - 1]
    verdicts = np.zeros(len(order), np.uint8)
    verdicts[order] = np.where(
        owners[order] > smallest, _GONE, np.where(kinds > one_task, _SPLIT, np.where(kinds > 1, _COMPARE, 0))
    )
    sizes = np.cumsum([len(x) // 8 for x in table["owners"].to_pylist()])[:-1]
    return pa.table([table["bucket"], table["path"], pa.array(map(_binary, np.split(verdicts, sizes)), pa.binary())], names=["bucket", "path", "verdicts"])


def _pieces(text: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    sizes = stops - starts
    return text[np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)]


def _repeated_runs(text: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and stop of each run of windows that the pieces, which end at ``ends``, hold more than once.

    Windows are told apart by hashes, so a run may also hold a window that stands there once.
    """
    hashes, covered, half = np.ndarray(len(text), "<u8", text.tobytes() + bytes(8), strides=(1,)).astype(np.uint64), 8, np.uint64(32)
    while 2 * covered < size:
        hashes = (hashes[:-covered] ^ (hashes[:-covered] >> half)) * _STEP + hashes[covered:]
        covered *= 2
    whole = np.ones(len(text), bool)
    for left in range(1, size):
        whole[ends - left] = False
    at = np.flatnonzero(whole)
    hashes = mix(hashes[at]) * _STEP + hashes[at + size - covered]
    order = np.argsort(hashes)
    same = np.diff(hashes[order]) == 0
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    at = at[twice]
    new = np.diff(at, prepend=-2) != 1
    return at[new], at[np.append(new[1:], True)[: len(at)]] + size


def _later_windows(text: np.ndarray, sizes: np.ndarray, owners: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Piece and place of each window that a piece with a smaller owner holds too.

    Most pieces have no more than their anchor in common, so only runs of repeated windows
    go into the index, and of equal runs only those with the smallest owner.
    """
    ends = np.cumsum(sizes)
    starts, stops = _repeated_runs(text, ends, size)
    piece = np.searchsorted(ends, starts, "right")
    known: dict[bytes, int] = {}
    which = np.array([known.setdefault(text[a:b].tobytes(), len(known)) for a, b in zip(starts, stops)], np.int64)
    least = np.full(len(known), _NO_ID)
    np.minimum.at(least, which, owners[piece])
    later = owners[piece] > least[which]
    n = (stops - starts - size + 1)[later]
    copied = np.arange(n.sum()) + np.repeat(starts[later] - np.cumsum(n) + n, n)
    own = np.flatnonzero(~later)
    run, at = shared_windows(_pieces(text, starts[own], stops[own]), (stops - starts)[own], owners[piece[own]], size)
    at = np.concatenate([copied, starts[own[run]] + at])
    piece = np.searchsorted(ends, at, "right")
    return piece, at - (ends - sizes)[piece]


def _compare(table: pa.Table, size: int) -> pa.Table:
    """Passages of the sent pieces that a piece of an earlier document holds too."""
    starts, stops, owners = (_joined(table[c]) for c in ("starts", "stops", "owners"))
    blocks = np.repeat(np.arange(len(table)), [len(x) // 8 for x in table["starts"].to_pylist()])
    text, index, ends = _joined(table["text"], np.uint8), _joined(table["indexes"], np.uint8), np.cumsum(stops - starts)
    found = []
    for i in range(INDEXES):
        own = np.flatnonzero(index == i)
        sizes = (stops - starts)[own]
        piece, at = _later_windows(_pieces(text, ends[own] - sizes, ends[own]), sizes, owners[own], size)
        found.append((own[piece], at))
    piece, at = map(np.concatenate, zip(*found))
    order = np.lexsort((starts[piece] + at, blocks[piece]))
    blocks, at = blocks[piece][order], (starts[piece] + at)[order]
    new = (np.diff(at, prepend=-2) != 1) | (np.diff(blocks, prepend=-1) != 0)
    first, last = np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True)[: len(new)])
    cuts = np.searchsorted(blocks[first], np.arange(1, len(table)))
    found = [pa.array(map(_binary, np.split(x, cuts)), pa.binary()) for x in (at[first], at[last] + size)]
    return pa.table([table["path"], *found], names=["path", "starts", "stops"])


def remove_repeats(docs: DataFrame, size: int = 50, block_bytes: int = 8 << 20, one_task: int = 50_000) -> DataFrame:
    """Texts of ``docs`` (doc_id, text) without the bytes that lie in ``size`` bytes or more
    which also stand in a document with a smaller id.

    Columns: doc_id, n_bytes, spans (start and stop of each run of bytes taken out) and kept,
    the other bytes of the UTF-8 text; a cut may fall inside a character. Texts are judged
    as they came, and matches do not cross documents.

    A null text is empty. Rows without an id count as later than all others; rows with the
    same id, or without one, take nothing from each other. An empty table gives no rows.
    ``size`` is at least 24. Other columns of ``docs`` are not read.

    ``block_bytes`` of text are kept in one file. An anchor with more than ``one_task`` different
    stretches is split up.
    """
    blocks = _write_blocks(docs, block_bytes)
    n_blocks, n_bytes = blocks.agg(F.count("*"), F.sum("n_bytes")).first()
    parts = shuffle_partitions(docs.sparkSession)
    judges, comparers = (max(parts, math.ceil((n_bytes or 0) / most)) for most in (JUDGED, COMPARED))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            block = Block(path, size)
            block.find_stretches()
            order, bounds = block.dealt(judges)
            sent = np.flatnonzero(np.diff(bounds))
            slices = [order[bounds[b] : bounds[b + 1]] for b in sent]
            columns = [[_short(block.anchors[s]) for s in slices], [_short(block.hashes[s]) for s in slices], [_binary(block.owners[s]) for s in slices]]
            yield pa.record_batch(
                [pa.array(sent, pa.int32()), pa.array([path] * len(sent), pa.string()), *[pa.array(c, pa.binary()) for c in columns]],
                names=["bucket", "path", "anchors", "stretches", "owners"],
            )

    dealt = blocks.select("path").repartition(max(1, n_blocks))
    verdicts = dealt.mapInArrow(send, _MESSAGE).groupBy("bucket").applyInArrow(lambda t: _judge(t, one_task), "bucket int, path string, verdicts binary")
    # Every block takes part, also one whose texts are all short.
    verdicts = verdicts.unionByName(blocks.select(F.lit(-1).alias("bucket"), "path", F.lit(b"").alias("verdicts")))

    def mark(table: pa.Table) -> pa.Table:
        path, table = table["path"][0].as_py(), table.sort_by("bucket")
        block = Block(path, size)
        block.find_stretches()
        order, _ = block.dealt(judges)
        verdict = np.zeros(len(order), np.uint8)
        verdict[order] = _joined(table["verdicts"], np.uint8)
        verdict, ids = verdict[block.entry], block.ids[block.docs]
        gone = (verdict == _GONE) | (ids > block.owners[block.entry])
        text = np.frombuffer(block.text, np.uint8)
        rows = [(-1, path, _binary(block.starts[gone]), _binary(block.stops[gone] + size - 1), b"", b"", b"")]

        def pass_on(starts, stops, ids, keys):
            bucket = (keys % np.uint64(comparers)).astype(np.int64)
            index = (keys // np.uint64(comparers) % np.uint64(INDEXES)).astype(np.uint8)
            order = np.argsort(bucket, kind="stable")
            for s in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                if len(s):
                    rows.append((int(bucket[s[0]]), path, *map(_binary, (starts[s], stops[s], ids[s], index[s], _pieces(text, starts[s], stops[s])))))

        close = np.flatnonzero(~gone & (verdict == _COMPARE))
        pass_on(block.starts[close], block.stops[close] + size - 1, ids[close], mix(block.anchors[block.entry[close]]))

        split = np.flatnonzero(~gone & (verdict == _SPLIT))
        n = block.stops[split] - block.starts[split]
        at = np.arange(n.sum()) + np.repeat(block.starts[split] - np.cumsum(n) + n, n)
        windows = _pieces(text, at, at + size).reshape(-1, size)
        different, first, which = np.unique(windows.view(f"V{size}").reshape(-1), return_index=True, return_inverse=True)
        ids = np.repeat(ids[split], n)
        least = np.full(len(different), _NO_ID)
        np.minimum.at(least, which, ids)
        later = ids > least[which]
        rows.append((-1, path, _binary(at[later]), _binary(at[later] + size), b"", b"", b""))
        own = np.flatnonzero(~later)
        keys = windows[own, : size // 8 * 8].copy().view("<u8")
        hashes = np.zeros(len(own), np.uint64)
        for column in keys.T:
            hashes = mix(hashes * _STEP + column)
        pass_on(at[own], at[own] + size, ids[own], hashes)
        names = ["bucket", "path", "starts", "stops", "owners", "indexes", "text"]
        types = [pa.int32(), pa.string(), *[pa.binary()] * 5]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    marked = store(verdicts.groupBy("path").applyInArrow(mark, _PART), "marked-stretches")
    closely = marked.where("bucket >= 0").groupBy("bucket").applyInArrow(lambda t: _compare(t, size), "path string, starts binary, stops binary")
    passages = marked.where("bucket < 0").select("path", "starts", "stops").unionByName(closely)

    def take_out(table: pa.Table) -> pa.Table:
        block = Block(table["path"][0].as_py(), size)
        edge = np.zeros(len(block.text) + 1, np.int32)
        np.add.at(edge, _joined(table["starts"]), 1)
        np.add.at(edge, _joined(table["stops"]), -1)
        gone = np.cumsum(edge, out=edge)[:-1] > 0
        del edge
        text, begins = np.frombuffer(block.text, np.uint8), np.concatenate([[0], block.ends[:-1]])
        opens = gone & ~np.concatenate([[False], gone[:-1]])
        filled = begins < block.ends
        opens[begins[filled]] = gone[begins[filled]]
        closes = gone & ~np.concatenate([gone[1:], [False]])[: len(gone)]
        closes[block.ends[filled] - 1] = gone[block.ends[filled] - 1]
        first, last = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        own = np.searchsorted(block.ends, first, "right")
        spans = pa.StructArray.from_arrays([pa.array(first - begins[own]), pa.array(last - begins[own])], ["start", "stop"])
        spans = pa.ListArray.from_arrays(np.searchsorted(own, np.arange(len(begins) + 1)).astype(np.int32), spans)
        kept = [text[a:b][~gone[a:b]].tobytes() for a, b in zip(begins, block.ends)]
        columns = [block.doc_ids, pa.array(block.ends - begins), spans, pa.array(kept, pa.binary())]
        return pa.table(columns, names=["doc_id", "n_bytes", "spans", "kept"])

    out = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"
    return passages.groupBy("path").applyInArrow(take_out, out)
