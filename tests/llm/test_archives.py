"""Web archives: exact round trips, revisits and the normaliser."""

from __future__ import annotations

import gzip
import hashlib
import io

from threatlens.llm import warc


def test_pages_survive_the_round_trip(spark):
    long = "<p>é</p>" * 50
    pages = [(1, "http://a/", long), (2, None, long), (3, "http://b/\r\nX: y", "short"), (4, "u", "short"), (5, "u", None), (6, "u", "\r\n\r\n" * 99)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r.page_id: r for r in warc.archive_pages(frame).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in rows.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("response", None), 5: ("response", None), 6: ("response", None)}
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert (rows[page_id].payload_bytes, rows[page_id].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
    assert warc.archive_pages(frame.limit(0)).count() == 0


def test_pages_with_repeated_or_missing_ids_keep_their_payloads(spark):
    one, other = "<p>one</p>" * 50, "<p>other</p>" * 50
    pages = [(1, one), (2, other), (3, one), (3, other), (3, "<p>own</p>" * 50), (None, one), (None, "short"), ((1 << 60) + 1, one)]
    rows = warc.archive_pages(spark.createDataFrame(pages, "page_id long, html string").selectExpr("page_id", "'u' as url", "html")).collect()
    assert sorted((r.page_id or 0, r.payload_digest) for r in rows) == sorted((k or 0, hashlib.sha256(x.encode()).hexdigest()) for k, x in pages)
    assert sorted((r.page_id, r.refers_to) for r in rows if r.record_type == "revisit") == [(3, 1), (3, 2), ((1 << 60) + 1, 1)]


def test_every_record_becomes_its_own_member():
    records = [warc.record(k, "http://a/", b"x" * k * 1000, "0", None) for k in range(5)]
    target = io.BytesIO()
    index = warc.normalise(io.BytesIO(gzip.compress(b"".join(records))), target)
    data = target.getvalue()
    assert [gzip.decompress(data[r["offset"] :][: r["length"]]) for r in index] == records
    assert gzip.decompress(data) == b"".join(records)
