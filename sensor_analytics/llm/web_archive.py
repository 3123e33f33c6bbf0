"""WARC archives of web pages with a two-level capture index.

Pages are written as WARC records, one compressed member each, so that a
single record can be read by its byte range. The index sorts captures by their
URL with the host reversed (``com,example)/path``), which keeps a site
together, and stores them in compressed blocks. Each index file ends in a
sparse directory with the first key of every block. A lookup finds the file,
then the block by binary search in the directory, and reads only that block's
range and the records it names.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import quote, urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensor_analytics.session import scratch_path, stored
from sensor_analytics.sources.tables import table_path

BLOCK_ENTRIES = 512
# Rows that a lookup gathers before it passes them on.
FRAME_ROWS = 10_000
# Payloads of at least this many bytes are stored once and then referred to.
REVISIT_BYTES = 0
CAPTURE_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ENTRY_SCHEMA = "url_key string, page_id long, file string, offset long, length long"
GIVEN_URL = "Given-URL"
RECORD_SCHEMA = ("page_id long, url string, payload_bytes long, payload_digest string, "
                 "record_type string, refers_to long")


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a folder, for local and remote URIs."""
    uri = re.sub(r"^file:/+", "file:///", path)
    return fs.FileSystem.from_uri(uri if "://" in uri else f"file://{uri}")


def url_key(url: str | None) -> str:
    """The URL without scheme, its host reversed; empty for a null URL."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = (parts.hostname or ""), parts.port
    except ValueError:  # not a valid address: sorted by its text
        return url or ""
    if not host:
        return url or ""
    query = f"?{parts.query}" if parts.query else ""
    return ",".join(reversed(host.split("."))) + (f":{port}" if port else "") + f"){parts.path or '/'}{query}"


def warc_record(page_id, url, payload: bytes, refers_to) -> bytes:
    """One compressed record: the full response, or a revisit with its headers
    only. Both carry size and digest of the full payload. A URL that is no
    valid URI stands percent-encoded, and as it was in a header of its own."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = quote(url or "", safe="%/:=&?~#+!$,;@()*[]")
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
               f"WARC-Target-URI: {target}", f"WARC-Date: {CAPTURE_DATE}",
               f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
               f"Content-Length: {len(block)}"]
    if target != url:
        headers.append(f"{GIVEN_URL}: {json.dumps(url)}")
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return gzip.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def parse_record(member: bytes) -> tuple:
    """Page id, URL, payload size and digest, record type and reference. A
    response's digest is computed anew from its payload."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (
            size != len(payload) or digest != base64.b32encode(hashlib.sha1(payload).digest()).decode()):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def number(name: str):
        return int(text) if (text := fields.get(name, "")[len("<urn:page:"):-1]) else None

    url = json.loads(fields[GIVEN_URL]) if GIVEN_URL in fields else fields["WARC-Target-URI"]
    return (number("WARC-Record-ID"), url, size, digest, fields["WARC-Type"],
            number("WARC-Refers-To"))


def _whole(value):
    return None if pd.isna(value) else int(value)


def write_archive(pages: DataFrame, folder: str, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write a WARC file per task and return the capture entries.

    ``pages`` has ``page_id``, ``url`` and ``html``. Of equal payloads, the
    page with the largest id is stored and the others refer to it. A null html
    is an empty payload; a page without id is stored whole only where no page
    with an id has its payload. The entries are stored, so a repeated task
    leaves an unused file but never a wrong entry.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("html"), F.sha1(payload).alias("digest"))
    kept = pages.where(F.octet_length("html") >= revisit_bytes).groupBy("digest").agg(
        F.max("page_id").alias("kept_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    pages = pages.join(kept, "digest", "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("kept_id")), F.col("kept_id"))
        .alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = open_folder(folder)
        system.create_dir(root)
        name, offset, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            out = out or system.open_output_stream(f"{root}/{name}", compression=None)
            entries = []
            for page_id, url, html, refers_to in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to"))):
                member = warc_record(_whole(page_id), url, html.encode(), _whole(refers_to))
                out.write(member)
                entries.append((url_key(url), _whole(page_id), name, offset, len(member)))
                offset += len(member)
            yield pd.DataFrame(entries, columns=["url_key", "page_id", "file", "offset", "length"]).astype(
                {"page_id": "Int64"})
        if out:
            out.close()

    return stored(pages.mapInPandas(write, ENTRY_SCHEMA), "captures")


def write_index(entries: DataFrame, folder: str) -> list[tuple[str, str, int, int]]:
    """Write the sorted index and return its files in key order: first key,
    name, and place of the block directory. There is one file per range
    partition, so the list stays short however many captures there are."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = open_folder(folder)
        system.create_dir(root)
        name, offset, blocks, rows = f"{uuid.uuid4().hex}.idx.gz", 0, [], []
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            def close_block() -> int:
                member = gzip.compress(json.dumps(rows).encode(), 6, mtime=0)
                out.write(member)
                blocks.append((rows[0][0], offset, len(member)))
                return offset + len(member)

            for batch in batches:
                for key, file, start, length in zip(*(batch[c] for c in ("url_key", "file", "offset", "length"))):
                    rows.append((key, file, int(start), int(length)))
                    if len(rows) == BLOCK_ENTRIES:
                        offset, rows = close_block(), []
            if rows:
                offset = close_block()
            directory = gzip.compress(json.dumps(blocks).encode(), 6, mtime=0)
            out.write(directory)
        if blocks:
            yield pd.DataFrame({"first": [blocks[0][0]], "name": [name], "offset": [offset],
                                "length": [len(directory)]})

    ordered = entries.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    files = ordered.mapInPandas(write, "first string, name string, offset long, length long").collect()
    return sorted(map(tuple, files))


def _range(system: fs.FileSystem, path: str, offset: int, length: int) -> bytes:
    with system.open_input_file(path) as data:
        return data.read_at(length, offset)


def find_captures(urls: DataFrame, folder: str, files: list[tuple[str, str, int, int]]) -> DataFrame:
    """The places of all records of the given URLs (column ``url``).

    The directories name the blocks of each URL, and the blocks are dealt over
    the tasks, so many captures of one URL are neither read nor held by one.
    """
    starts = [first for first, *_ in files]

    def find_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = open_folder(folder)

        @lru_cache(maxsize=4)
        def directory(name: str, offset: int, length: int) -> list:
            return json.loads(gzip.decompress(_range(system, f"{root}/{name}", offset, length)))

        def places(keys: pd.Series) -> Iterator[list[tuple]]:
            for key in keys:
                # captures of one key may begin in the file or block before
                for _, name, at, size in files[max(0, bisect_left(starts, key) - 1):bisect_right(starts, key)]:
                    blocks = directory(name, at, size)
                    firsts = _Firsts(blocks)
                    yield [(key, name, offset, length) for _, offset, length in
                           blocks[max(0, bisect_left(firsts, key) - 1):bisect_right(firsts, key)]]

        for batch in batches:
            yield from _frames(places(batch["url_key"]), ["url_key", "name", "offset", "length"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = open_folder(folder)

        @lru_cache(maxsize=1)
        def block(name: str, offset: int, length: int) -> list:
            return json.loads(gzip.decompress(_range(system, f"{root}/{name}", offset, length)))

        def captures(batch: pd.DataFrame) -> Iterator[list]:
            for key, name, offset, length in zip(*(batch[c] for c in ("url_key", "name", "offset", "length"))):
                rows = block(name, offset, length)
                keys = _Firsts(rows)
                yield rows[bisect_left(keys, key):bisect_right(keys, key)]

        for batch in batches:
            yield from _frames(captures(batch), ["url_key", "file", "offset", "length"])

    key = F.pandas_udf(lambda urls: urls.map(url_key), "string")
    keys = urls.select(key(F.coalesce("url", F.lit(""))).alias("url_key")).distinct()
    blocks = keys.repartitionByRange("url_key").sortWithinPartitions("url_key").mapInPandas(
        find_blocks, "url_key string, name string, offset long, length long")
    return blocks.repartition("name", "offset").sortWithinPartitions("name", "offset").mapInPandas(
        search, "url_key string, file string, offset long, length long")


def _frames(parts: Iterator[list], columns: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of all parts in frames of a bounded size."""
    rows = []
    for part in parts:
        rows += part
        if len(rows) >= FRAME_ROWS:
            yield pd.DataFrame(rows, columns=columns)
            rows = []
    if rows:
        yield pd.DataFrame(rows, columns=columns)


class _Firsts:
    """The first fields of rows, for binary search without a copy."""

    def __init__(self, rows: list):
        self.rows = rows

    def __len__(self) -> int:
        return len(self.rows)

    def __getitem__(self, i: int):
        return self.rows[i][0]


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read records by their byte ranges, file by file in order."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = open_folder(folder)
        name, data = None, None
        for batch in batches:
            rows = []
            for file, offset, length in zip(batch["file"], batch["offset"], batch["length"]):
                if file != name:
                    name, data = file, system.open_input_file(f"{root}/{file}")
                rows.append(parse_record(data.read_at(int(length), int(offset))))
            yield pd.DataFrame(rows, columns=["page_id", "url", "payload_bytes", "payload_digest", "record_type",
                                              "refers_to"]).astype({"page_id": "Int64", "refers_to": "Int64"})

    ordered = captures.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInPandas(read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all stored pages, then look every URL up in the index and read
    its records back."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    folder = scratch_path(spark, "web_archive")
    files = write_index(write_archive(pages, folder), folder)
    return read_records(find_captures(pages, folder, files), folder).drop("url")
