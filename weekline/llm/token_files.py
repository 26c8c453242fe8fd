"""Token ids as Arrow files of equal-length sequences.

``write_token_files`` encodes documents in ascending id order and joins their ids to
one stream. Each file holds a stretch of the stream in the Arrow file format: rows of
``sequence_length`` ids and as many mask bits, both fixed-size lists, so any sequence
is found by its number and read without copying or parsing. The mask is false on the
padding after a file's last id. A second Arrow file beside it says where each document
lies. Ids take two bytes where the vocabulary allows it, otherwise four.

Null texts count as empty: they consist of the end id alone. Repeated rows are written
as often as they occur. An empty table gives no files and an empty manifest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekline.llm.storage import attempt_path, create_file, open_file, shuffle_partitions, store
from weekline.llm.tokens import load_encoder

_MANIFEST = "part int, path string, n_tokens long, n_documents long"
_DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64())])
_ROWS_PER_BATCH = 512


class _SequenceWriter:
    """Cuts a stream of ids into fixed-size-list batches of one Arrow file."""

    def __init__(self, path: str, length: int, dtype: str):
        self._length, self._dtype = length, dtype
        self._file = create_file(path)
        value = pa.from_numpy_dtype(np.dtype(dtype))
        self._schema = pa.schema([("ids", pa.list_(value, length)), ("mask", pa.list_(pa.bool_(), length))])
        self._writer = pa.ipc.new_file(self._file, self._schema)
        self._held: list[np.ndarray] = []
        self._n_held = 0

    def add(self, ids: np.ndarray) -> None:
        self._held.append(ids.astype(self._dtype))
        self._n_held += len(ids)
        full = self._length * _ROWS_PER_BATCH
        if self._n_held >= full:
            held = np.concatenate(self._held)
            whole = len(held) // full * full
            for at in range(0, whole, full):
                self._write(held[at : at + full], full)
            self._held, self._n_held = [held[whole:]], len(held) - whole

    def close(self) -> None:
        if self._n_held:
            rest = np.concatenate(self._held)
            padded = np.zeros(-(-len(rest) // self._length) * self._length, self._dtype)
            padded[: len(rest)] = rest
            self._write(padded, len(rest))
        self._writer.close()
        self._file.close()

    def _write(self, ids: np.ndarray, n_real: int) -> None:
        columns = [pa.array(ids), pa.array(np.arange(len(ids)) < n_real)]
        lists = [pa.FixedSizeListArray.from_arrays(c, self._length) for c in columns]
        self._writer.write_batch(pa.record_batch(lists, schema=self._schema))


class TokenFile:
    """Random access to the sequences and the id stream of one file."""

    def __init__(self, path: str):
        self._reader = pa.ipc.open_file(open_file(path))
        self._length = self._reader.schema.field("ids").type.list_size
        self._at, self._batch = -1, None

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one sequence, numbered from 0 in the file."""
        batch, row = self._load(number // _ROWS_PER_BATCH), number % _ROWS_PER_BATCH
        ids, mask = batch.column("ids")[row].values, batch.column("mask")[row].values
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def tokens(self, start: int, length: int) -> np.ndarray:
        """A stretch of the file's id stream."""
        full, parts = self._length * _ROWS_PER_BATCH, []
        while length:
            values = self._load(start // full).column("ids").flatten().to_numpy()
            part = values[start % full : start % full + length]
            parts.append(part)
            start, length = start + len(part), length - len(part)
        return np.concatenate(parts) if parts else np.empty(0, np.uint32)

    def _load(self, number: int) -> pa.RecordBatch:
        if number != self._at:
            self._at, self._batch = number, self._reader.get_batch(number)
        return self._batch


def write_token_files(
    docs: DataFrame, tokenizer_path: str, folder: str, sequence_length: int = 2048, end_id: int = 1
) -> DataFrame:
    """Write the files of ``docs`` (doc_id, text) and return their manifest.

    The manifest has a row per file, ``part`` giving their order, with ``start``, the
    number of ids in all files before.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = load_encoder(tokenizer_path), np.array([end_id], np.uint32)
        sequences = documents = None
        total = count = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if sequences is None:
                path = attempt_path(folder, ".ids.arrow")
                dtype = "u2" if max(encoder.vocab_size, end_id + 1) <= 1 << 16 else "u4"
                sequences = _SequenceWriter(path, sequence_length, dtype)
                documents_file = create_file(_documents_path(path))
                documents = pa.ipc.new_file(documents_file, _DOCUMENTS)
            lengths = []
            for text in batch.column("text"):
                ids = np.frombuffer(encoder.encode(text.as_py()), "<u4")
                sequences.add(np.concatenate([ids, end]))
                lengths.append(len(ids) + 1)
            starts = total + np.cumsum([0, *lengths[:-1]])
            columns = [batch.column("doc_id"), pa.array(starts), pa.array(lengths, pa.int64())]
            documents.write_batch(pa.record_batch(columns, schema=_DOCUMENTS))
            total, count = total + sum(lengths), count + len(lengths)
        if sequences is not None:
            sequences.close()
            documents.close()
            documents_file.close()
            row = {"part": [TaskContext.get().partitionId()], "path": [path], "n_tokens": [total], "n_documents": [count]}
            yield pa.record_batch([pa.array(row["part"], pa.int32()), *map(pa.array, list(row.values())[1:])], names=list(row))

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    manifest = store(ordered.mapInArrow(write, _MANIFEST), "token-manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the files: doc_id, start in the whole stream, n_tokens, and
    ids as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = TokenFile(row["path"])
                documents = pa.ipc.open_file(open_file(_documents_path(row["path"])))
                for number in range(documents.num_record_batches):
                    table = documents.get_batch(number)
                    for at in range(0, table.num_rows, 1000):
                        part = table.slice(at, 1000)
                        spans = zip(part.column("start").to_pylist(), part.column("length").to_pylist())
                        ids = [tokens.tokens(start, length).astype("<u4").tobytes() for start, length in spans]
                        starts = pa.array(part.column("start").to_numpy() + row["start"])
                        yield pa.record_batch(
                            [part.column("doc_id"), starts, part.column("length"), pa.array(ids, pa.binary())],
                            names=["doc_id", "start", "n_tokens", "ids"],
                        )

    spread = manifest.repartition(shuffle_partitions(manifest.sparkSession), "part")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def _documents_path(path: str) -> str:
    return path.removesuffix(".ids.arrow") + ".documents.arrow"
