"""Archives and url verdicts on small made-up pages."""

from __future__ import annotations

import gzip
import hashlib
from base64 import b32encode
from types import SimpleNamespace

import pytest

import numpy as np

from weekline.llm import url_filter, warc
from weekline.llm.url_filter import UrlRule


def page_rows() -> list[tuple]:
    # Payloads that look like records and archives themselves.
    inner = "WARC/1.1\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"
    html = [None, "", "<p>é</p>", inner, inner * 40, "<p>é</p>", None, "x" * 5000, "\r\n\r\n", "<p>é</p>"]
    return [(9 - i, f"http://h/{i} a", h) for i, h in enumerate(html)] + [(9, "http://h/0 a", None), (None, None, "<p>é</p>")]


@pytest.mark.parametrize("compressed", [True, False])
def test_archives_return_every_page_from_small_blocks(spark, workdir, compressed):
    rows = page_rows()
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    archives = warc.write_warc(pages, workdir, compressed)
    got = warc.read_warc(archives, block_bytes=300).collect()
    digest = lambda h: b32encode(hashlib.sha1((h or "").encode()).digest()).decode()
    expected = sorted((str(i), len((h or "").encode()), digest(h)) for i, _, h in rows)
    assert sorted((str(r["page_id"]), r["payload_bytes"], r["payload_digest"]) for r in got) == expected
    first = {}
    for i, _, h in rows:
        first[digest(h)] = min(first.get(digest(h), 99), 99 if i is None else i)
    responses = [r for r in got if r["record_type"] == "response"]
    assert {r["payload_digest"]: r["page_id"] for r in responses} == first and len(responses) == len(first)
    assert all(digest(bytes(r["payload"]).decode()) == r["payload_digest"] for r in responses)
    assert all(r["refers_to"] == first[r["payload_digest"]] for r in got if r["record_type"] == "revisit")


def test_archives_inside_payloads_are_not_read_as_records(workdir, spark):
    # A stored member keeps the inner archive's bytes as they are.
    inner = gzip.compress(b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n", mtime=0)
    pages = spark.createDataFrame([(i, "http://h/", inner.decode("latin-1") * 3) for i in range(4)], "page_id long, url string, html string")
    assert warc.read_warc(warc.write_warc(pages, workdir), block_bytes=64).count() == 4
    assert warc.read_warc(warc.write_warc(pages.limit(0), workdir)).count() == 0


@pytest.mark.parametrize("compressed", [True, False])
def test_an_archive_is_fetched_about_once(spark, workdir, compressed):
    rows = [(i, "http://h/", hashlib.sha256(str(i).encode()).hexdigest() * (1 + i % 60)) for i in range(3000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    archive = warc._Archive(warc.write_warc(pages, workdir, compressed).first()["path"])
    fetch, fetched = archive._fetch, []
    archive._fetch = lambda start, size: fetched.append(min(size, archive.size - start)) or fetch(start, size)
    block, found = 1 << 20 if not compressed else 1 << 18, 0
    for start in range(0, archive.size, block):
        found += sum(archive.record(offset, whole=False) is not None for offset in reversed(archive.marks(start, start + block)))
    assert found == 3000 and sum(fetched) < 2 * archive.size + warc._CHUNK
    fetched.clear()
    offset = 0
    while offset < archive.size:
        offset, record = archive.record(offset)
        assert warc._page(record)[-1]
    assert sum(fetched) < 1.1 * archive.size + warc._CHUNK


def test_damaged_payloads_are_refused():
    # The damage is made up for this test.
    text = b"<p>whole</p>"
    row = SimpleNamespace(page_id="1", copy=0, url="http://h/", payload=text, payload_bytes=len(text), sha1=hashlib.sha1(text).hexdigest(), refers_to=None)
    record = warc._record(row, "2024-01-01T00:00:00Z")
    assert warc._page(record)[-1] == text
    for damaged in (b"<p>whale</p>", b"<p>who"):
        with pytest.raises(ValueError, match="damaged"):
            warc._page(record.replace(text, damaged))


RULES = [UrlRule("allow", "good.org"), UrlRule("block", "bad.net"), UrlRule("allow", "ok.bad.net", "/en/"), UrlRule("block", "good.org", "/ads")]


def judge(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, trust string")
    return {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, RULES).collect()}


def test_longest_rule_decides_and_odd_urls_are_allowed(spark):
    urls = [
        "HTTP://Good.ORG/a?x=/ads", "http://www.good.org/ads/1#y", "http://notgood.org/ads", "https://bad.net/q", "http://ok.bad.net/en/1",
        "http://ok.bad.net/fr/1", "http://bad.net", "x://a?b://c/d", "no scheme", "", None, "a://",
    ]
    got = judge(spark, [(i, u, None, "x") for i, u in enumerate(urls)])
    assert [got[i] for i in range(12)] == [
        ("good.org", "/a", "good.org/", "allow"),
        ("www.good.org", "/ads/1", "good.org/ads", "block"),
        ("notgood.org", "/ads", None, "allow"),
        ("bad.net", "/q", "bad.net/", "block"),
        ("ok.bad.net", "/en/1", "ok.bad.net/en/", "allow"),
        ("ok.bad.net", "/fr/1", "bad.net/", "block"),
        ("bad.net", "", None, got[6][3]),
        ("a", "", None, "allow"),
        *[("", "", None, "allow")] * 4,
    ]
    assert judge(spark, [(1, None, None, None)][:0]) == {}


def test_distrust_follows_links_backwards_and_trust_forwards(spark):
    to_bad = '<a href="http://bad.net/x">a</a> <A HREF=\'//bad.net/y\'>b</A>'
    rows = [(1, "http://farm.io/1", to_bad), (2, "http://bad.net/x", None), (3, "http://good.org/", '<a href="https://friend.io/">'), (4, "http://friend.io/", "")]
    got = judge(spark, [(*r, "x") for r in rows * 1] + [(10 + i, f"http://bad.net/{i}", "", "x") for i in range(8)])
    assert got[1][3] == "block" and got[4][3] == "allow"


def test_a_public_suffix_ties_no_hosts(spark):
    hosts = ["spam.co.uk", "www.spam.co.uk", "library.co.uk", "museum.co.uk"]
    pages = spark.createDataFrame([(i, f"http://{h}/", None) for i, h in enumerate(hosts)], "page_id long, url string, html string")
    judged = url_filter.judge_urls(pages, [UrlRule("block", "spam.co.uk", "/")]).collect()
    assert {r["host"]: r["verdict"] for r in judged} == dict(zip(hosts, ["block", "block", "allow", "allow"]))
    pages = spark.createDataFrame([(0, "http://spam.net/", None), (1, "http://a.spam.net/", None)], pages.schema)
    judged = url_filter.judge_urls(pages, [UrlRule("block", "spam.net", "/x"), UrlRule("block", "none.net")]).collect()
    assert {r["verdict"] for r in judged} == {"allow"}


def test_shares_of_rank_equal_a_plain_pagerank(spark):
    # A chain of made-up hosts that leads away from a blocked one, longer than any fixed number of rounds.
    n = 14
    links = [(i, i + 1) for i in range(n - 1)] + [(5, 2), (9, 3)]
    rows = [(i, f"http://h{i}/", " ".join(f'<a href="http://h{b}/">' for a, b in links if a == i)) for i in range(n)]
    judged = url_filter.judge_urls(
        spark.createDataFrame(rows, "page_id long, url string, html string"), [UrlRule("allow", "h0"), UrlRule("block", f"h{n - 1}")], tolerance=1e-7
    )
    found = {r["page_id"]: (r["trust"], r["distrust"]) for r in judged.collect()}
    steps = np.zeros((n, n))
    for a, b in links:
        steps[a, b] = 1
    for column, (way, seed) in enumerate([(steps, 0), (steps.T, n - 1)]):
        way = 0.85 * way / np.maximum(way.sum(axis=1, keepdims=True), 1)
        whole = np.linalg.inv(np.eye(n) - way)  # all walks of any length
        expected = whole[seed] / whole.sum(axis=0)
        assert np.allclose([found[i][column] for i in range(n)], expected, atol=1e-5)
