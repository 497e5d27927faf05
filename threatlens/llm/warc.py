"""Web archives: write pages as WARC records, give every record its own gzip member, and index them.

Many crawls ship archives compressed as one stream, which cannot be read from the middle. The normaliser
inflates such a stream once, writes each record as a gzip member of its own, and writes an index of the
members' places beside it, so that later jobs read single records.
"""

from __future__ import annotations

import hashlib
import io
import json
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from uuid import uuid4

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.llm.documents import partitions_of, stored
from threatlens.llm.workers import importable
from threatlens.session import new_output_dir

READ_BYTES = 1 << 20
LEAST_SHARED = 100  # shorter payloads are always written whole
PAGE = "urn:page:"


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit that keeps the page's HTTP head and points to an equal page.

    A page without an id gets a record id of its own.
    """
    name = f"urn:uuid:{uuid4()}" if page_id is None else f"{PAGE}{page_id}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = " ".join((url or "").split()) or name
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{name}>",
        f"WARC-Target-URI: {target}", "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head[4:4] = [f"WARC-Refers-To: <{PAGE}{refers_to}>",
                     "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def inflated(source: BinaryIO) -> Iterator[bytes]:
    """The content of a gzip file of one member or several, a block at a time."""
    member = zlib.decompressobj(wbits=31)
    while data := source.read(READ_BYTES):
        while data:
            if block := member.decompress(data, READ_BYTES):
                yield block
            data = member.unconsumed_tail
            if member.eof:
                data, member = member.unused_data, zlib.decompressobj(wbits=31)
    if tail := member.flush():
        yield tail


def records(blocks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, by lower-case name, and bytes of each record of an uncompressed WARC stream."""
    held = bytearray()

    def until(n: int) -> bool:
        while len(held) < n:
            if (block := next(blocks, None)) is None:
                return False
            held.extend(block)
        return True

    while True:
        while (end := held.find(b"\r\n\r\n")) < 0:
            if not until(len(held) + 1):
                if held.strip():
                    raise ValueError("The archive ends within a record's headers")
                return
        lines = bytes(held[:end]).decode("utf-8", "replace").split("\r\n")
        headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        size = end + 4 + int(headers["content-length"]) + 4
        if not until(size):
            raise ValueError("The archive ends within a record")
        yield headers, bytes(held[:size])
        del held[:size]


def normalise(source: BinaryIO, target: BinaryIO) -> list[dict]:
    """Rewrite the records of ``source`` as gzip members of ``target``; where each one starts and ends."""
    index, offset = [], 0
    for headers, data in records(inflated(source)):
        packer = zlib.compressobj(level=6, wbits=31)
        member = packer.compress(data) + packer.flush()
        target.write(member)
        index.append({"record": headers["warc-record-id"], "type": headers["warc-type"], "offset": offset, "length": len(member)})
        offset += len(member)
    return index


def with_referred_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, html, digest, refers_to``: equal payloads of some length refer to their least page."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    long = rows.filter(F.octet_length("html") >= LEAST_SHARED).select("page_id", "digest")
    firsts = long.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    again = long.join(firsts, "digest").filter("page_id > first").select("page_id", "digest", F.col("first").alias("refers_to"))
    return rows.join(stored(again.distinct(), "revisits"), ["page_id", "digest"], "left")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (see ``with_referred_pages``) to ``folder``, each task one gzip stream; ``path, records``.

    Names are new in each attempt, and only those of finished tasks are returned, so a task that runs
    again leaves no record twice.
    """
    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, n, packer = f"{folder}/{uuid4().hex}.warc.gz", 0, zlib.compressobj(level=1, wbits=31)
        store, name = _opened(path)
        store.create_dir(name.rpartition("/")[0])
        with store.open_output_stream(name, compression=None) as out:
            for batch in batches:
                for page_id, url, html, digest, refers_to in batch.itertuples(index=False):
                    page, refers = (None if pd.isna(x) else int(x) for x in (page_id, refers_to))
                    out.write(packer.compress(record(page, url, html.encode("utf-8"), digest, refers)))
                    n += 1
            out.write(packer.flush())
        yield pd.DataFrame({"path": [path], "records": [n]})

    # As text, since pandas holds whole numbers beside nulls as floats, which round long ids.
    rows = pages.select(F.col("page_id").cast("string"), "url", "html", "digest", F.col("refers_to").cast("string"))
    return stored(importable(rows).mapInPandas(written, "path string, records long").filter("records > 0"), "archives")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Normalise every archive of ``archives`` (``path``), with its index beside it as JSON lines.

    Returns the index: ``path, record, type, offset, length``, one row for each record. An archive is one
    stream, so one task reads it, a block at a time.
    """
    def rewritten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                new = f"{folder}/{uuid4().hex}.warc.gz"
                (source, at), (target, name) = _opened(path), _opened(new)
                target.create_dir(name.rpartition("/")[0])
                with source.open_input_stream(at, compression=None) as read, target.open_output_stream(name, compression=None) as out:
                    index = normalise(read, out)
                with target.open_output_stream(f"{name}.index.jsonl", compression=None) as out:
                    out.write("".join(json.dumps(row) + "\n" for row in index).encode())
                yield pd.DataFrame(index, columns=["record", "type", "offset", "length"]).assign(path=new)

    spread = importable(archives).select("path").repartition(partitions_of(archives), "path")
    return stored(spread.mapInPandas(rewritten, "record string, type string, offset long, length long, path string"), "archive-index")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` names: ``page_id, payload_bytes, payload_digest, record_type, refers_to``.

    The digest of a response is that of the payload read; a revisit has none and states its page's.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path, own in batch.groupby("path"):
                store, name = _opened(path)
                with store.open_input_file(name) as source:
                    for offset, length in sorted(zip(own["offset"], own["length"])):
                        source.seek(offset)
                        ((headers, data),) = records(inflated(io.BytesIO(source.read(length))))
                        block = data[data.index(b"\r\n\r\n") + 4 : -4]
                        http, _, payload = block.partition(b"\r\n\r\n")
                        size = int(http.rpartition(b"Content-Length: ")[2])
                        digest, refers = headers["warc-payload-digest"].removeprefix("sha256:"), None
                        if headers["warc-type"] == "response":
                            digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
                        else:
                            refers = int(headers["warc-refers-to"].strip("<>").removeprefix(PAGE))
                        name = headers["warc-record-id"].strip("<>")
                        page = int(name.removeprefix(PAGE)) if name.startswith(PAGE) else None
                        rows.append((page, size, digest, headers["warc-type"], refers))
            out = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"], dtype=object)
            yield out.astype({"page_id": "Int64", "payload_bytes": "int64", "refers_to": "Int64"})

    return importable(index).select("path", "offset", "length").mapInPandas(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive every page, normalise the archives and read them back; see ``read_records`` for the columns.

    A null page is empty. Of equal payloads of 100 bytes or more, the page with the least id is the response
    and the others revisit it; rows that repeat an id are all responses if theirs is the least. Pages without an id
    are responses too, and keep a null id.
    """
    folder = new_output_dir(pages.sparkSession, "warc")
    archives = write_archives(with_referred_pages(pages), f"{folder}/streams")
    return read_records(normalise_archives(archives, f"{folder}/records"))
