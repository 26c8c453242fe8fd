"""Web pages as WARC archives, written and read in parallel.

Archives hold one record per page, each a gzip member of its own unless ``compressed`` is
false. A payload that occurs several times is kept once, as the response with the smallest page id;
the other pages get revisit records that name it.

One archive is read by many tasks, a block each. Record marks can also occur inside
payloads, say in an archive of archives, so a mark alone proves nothing. Tasks list
every mark in their block with the offset where a record from there would end, followed to
the first one beyond the block. From the start of the file, pointer jumping along
these offsets then keeps the one true entry of each block, in as many rounds as the number of
blocks has binary digits. Records are read from there.

A null html counts as an empty payload. Repeated rows get a record each, of which one
is the response. An empty table gives no archives.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekline.llm.storage import attempt_path, create_file, open_file, shuffle_partitions, store

_GZIP_MARK, _PLAIN_MARK = b"\x1f\x8b\x08", b"WARC/1.1\r\n"
_SPLIT = b"\r\n\r\n"
#: Bytes fetched from a file at once, and looked at at once.
_CHUNK, _PIECE = 1 << 18, 1 << 13
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(row, date: str) -> bytes:
    """One record; a revisit keeps the HTTP header, which tells the payload's length."""
    payload = row.payload if row.refers_to is None else b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.payload_bytes}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "response" if row.refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{row.page_id}:{row.copy}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", row.url or ""),
        "WARC-Payload-Digest": "sha1:" + b32encode(bytes.fromhex(row.sha1)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(http) + len(payload)),
    }
    if row.refers_to is not None:
        headers |= {"WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{row.refers_to}>"}
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode("utf-8", "replace")
    return _PLAIN_MARK + head + b"\r\n" + http + payload + _SPLIT


def write_warc(pages: DataFrame, folder: str, compressed: bool = True) -> DataFrame:
    """Write ``pages`` (page_id, url, html) and return the archives: path, n_bytes.

    ``pages`` must be a stored table or checkpoint, whose rows come in the same order each
    time they are read.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    records = pages.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha1(payload).alias("sha1"),
        F.monotonically_increasing_id().alias("copy"),
    )
    this = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "copy")
    first = records.groupBy("sha1").agg(F.min(this).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers_to = F.coalesce(F.col("first") != this, F.lit(False))
    ready = records.join(first, "sha1", "left").select(
        F.col("page_id").cast("string"), "copy", "url", "sha1", F.length("payload").alias("payload_bytes"),
        F.when(refers_to, F.coalesce(F.col("first.page_id").cast("string"), F.lit("None"))).alias("refers_to"),
        F.when(~refers_to, F.col("payload")).alias("payload"),
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file = path = None
        for rows in batches:
            if file is None and len(rows):
                path = attempt_path(folder, ".warc.gz" if compressed else ".warc")
                file = create_file(path)
            for row in rows.astype(object).where(rows.notna(), None).itertuples():
                record = _record(row, date)
                file.write(gzip.compress(record, 5, mtime=0) if compressed else record)
        if file is not None:
            n_bytes = file.tell()
            file.close()
            yield pd.DataFrame({"path": [path], "n_bytes": [n_bytes]})

    return store(ready.mapInPandas(write, "path string, n_bytes long"), "archives")


class _Archive:
    """One archive file, read at any offset. Bytes read already are used again."""

    def __init__(self, path: str):
        self._file = open_file(path)
        self.size = self._file.size()
        self._mark = _GZIP_MARK if path.endswith(".gz") else _PLAIN_MARK
        self._held = [(0, b""), (0, b"")]  # the block that marks were sought in, and what was read last outside it

    def _fetch(self, start: int, size: int) -> tuple[int, bytes]:
        self._file.seek(start)
        return start, self._file.read(size)

    def _read(self, offset: int, size: int) -> bytes:
        """Up to ``size`` bytes at an offset, none only at the end of the file."""
        for start, data in self._held:
            if start <= offset < start + len(data):
                return data[offset - start : offset - start + size]
        self._held[1] = self._fetch(offset, max(size, _CHUNK))
        return self._held[1][1][:size]

    def marks(self, start: int, end: int) -> list[int]:
        """Offsets in [start, end) at which a record could begin."""
        self._held[0] = self._fetch(start, end - start + len(self._mark) - 1)
        return [start + m.start() for m in re.finditer(re.escape(self._mark), self._held[0][1])]

    def record(self, offset: int, whole: bool = True) -> tuple[int, bytes] | None:
        """Where the record at an offset ends, and its content; null if there is none."""
        return self._member(offset) if self._mark == _GZIP_MARK else self._plain(offset, whole)

    def _member(self, offset: int) -> tuple[int, bytes] | None:
        inflate, parts, read = zlib.decompressobj(31), [], 0
        try:
            while not inflate.eof:
                chunk = self._read(offset + read, _PIECE)
                if not chunk:
                    return None
                read += len(chunk)
                parts.append(inflate.decompress(chunk))
                begins = b"".join(parts[:2])[: len(_PLAIN_MARK)]
                if not _PLAIN_MARK.startswith(begins):
                    return None
        except zlib.error:
            return None
        return offset + read - len(inflate.unused_data), b"".join(parts)

    def _plain(self, offset: int, whole: bool) -> tuple[int, bytes] | None:
        data = b""
        while (head := data.find(_SPLIT)) < 0:
            chunk = self._read(offset + len(data), _PIECE)
            if not chunk or len(data) > 1 << 20:
                return None
            data += chunk
        length = re.search(rb"\r\nContent-Length: *(\d+)", data[: head + 2], re.I)
        if not length:
            return None
        n = head + 2 * len(_SPLIT) + int(length[1])
        if offset + n > self.size:
            return None
        while whole and len(data) < n:
            data += self._read(offset + len(data), n - len(data))
        return offset + n, data[:n]


def _page(record: bytes) -> tuple:
    """The fields of a page's record; a response must hold the payload that its headers tell of."""
    head, _, block = record.partition(_SPLIT)
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    http, _, payload = block.removesuffix(_SPLIT).partition(_SPLIT)
    n_bytes, digest = int(re.search(rb"Content-Length: (\d+)", http)[1]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response":
        found = len(payload), b32encode(hashlib.sha1(payload).digest()).decode()
        if found != (n_bytes, digest):
            raise ValueError(f"payload of {fields['WARC-Record-ID']} is damaged: {found} is not {(n_bytes, digest)}")
    page_id = fields["WARC-Record-ID"].split(":")[2]
    refers_to = fields.get("WARC-Refers-To", "<urn:page:None>")[10:-1]
    return (
        None if page_id == "None" else int(page_id), fields["WARC-Target-URI"], n_bytes, digest, fields["WARC-Type"],
        None if refers_to == "None" else int(refers_to), payload if fields["WARC-Type"] == "response" else None,
    )


def read_warc(archives: DataFrame, block_bytes: int = 32 << 20) -> DataFrame:
    """The pages of ``archives`` (path, n_bytes): page_id, url, payload_bytes,
    payload_digest, record_type, refers_to, payload (null for revisits)."""
    n_tasks = shuffle_partitions(archives.sparkSession)
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_bytes") - 1, F.lit(block_bytes).cast("long")))
    blocks = archives.select("path", starts.alias("start")).repartition(n_tasks, "path", "start")

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for path, start in zip(rows["path"], rows["start"]):
                archive, beyond = _Archive(path), {}
                for offset in reversed(archive.marks(start, start + block_bytes)):
                    if record := archive.record(offset, whole=False):
                        beyond[offset] = beyond.get(record[0], record[0])
                yield pd.DataFrame({"path": path, "start": list(beyond), "next": list(beyond.values())})

    jumps = store(blocks.mapInPandas(follow, "path string, start long, next long"), "record-jumps")
    entries = archives.select("path", F.lit(0).cast("long").alias("start"))
    most = archives.agg(F.max("n_bytes")).first()[0] or 0
    for _ in range((max(0, most - 1) // block_bytes).bit_length()):
        entries = store(entries.unionByName(entries.join(jumps, ["path", "start"]).select("path", F.col("next").alias("start"))).distinct(), "entries")
        onward = jumps.select("path", F.col("start").alias("next"), F.col("next").alias("after"))
        jumps = store(jumps.join(onward, ["path", "next"]).select("path", "start", F.col("after").alias("next")), "record-jumps")

    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]

    def frame(held: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(held, columns=names, dtype=object).astype({n: "Int64" for n in ("page_id", "payload_bytes", "refers_to")})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for path, offset in zip(rows["path"], rows["start"]):
                archive, end, held, size = _Archive(path), (offset // block_bytes + 1) * block_bytes, [], 0
                while offset < min(end, archive.size):
                    offset, record = archive.record(offset)
                    held.append(_page(record))
                    size += len(record)
                    if size > 1 << 24:
                        yield frame(held)
                        held, size = [], 0
                yield frame(held)

    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return entries.repartition(n_tasks, "path", "start").mapInPandas(read, schema)
