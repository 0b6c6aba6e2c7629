"""Web pages as WARC archives, each record compressed on its own with a shared dictionary.

The dictionary is trained on a bounded sample of pages and stands in a skippable frame
at the start of every file, so a file can be read without anything else, and any
record from its offset. A payload that several pages share is stored once; the other
pages become revisit records that name it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.storage import create, open_input, stored
from farebox.plans.workspace import new_folder

# Payloads below this size are always stored; a revisit record would save little.
LEAST_SHARED_BYTES = 1000
# Pages that the dictionary is trained on at most, with this many bytes of each payload, and its size.
SAMPLE_PAGES, SAMPLE_BYTES, DICTIONARY_BYTES = 1000, 16_384, 65_536
FILE_BYTES = 1 << 30

_SKIPPABLE = 0x184D2A5D
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def train_dictionary(samples: list[bytes]) -> bytes:
    """A Zstandard dictionary, or nothing where the samples are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _record_id(page_id: int | None, row: int) -> str:
    """A URN that holds the page's id in its lower half, and its row in the upper one."""
    return f"<urn:uuid:{uuid.UUID(int=((2 * row + (page_id is None)) << 64) | ((page_id or 0) & (1 << 64) - 1))}>"


def _page_id(record_id: str) -> int | None:
    value = uuid.UUID(record_id.strip("<>")).int
    low = value & (1 << 64) - 1
    return None if value >> 64 & 1 else low - (1 << 64) * (low >> 63)


def format_record(page_id: int | None, row: int, url: str | None, digest: str, size: int, payload: bytes | None, refers_to: tuple[int | None, int] | None, date: str) -> bytes:
    """One response record, or a revisit record where ``refers_to`` names the record that has the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: {_record_id(page_id, row)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to:
        head += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: {_record_id(*refers_to)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Archives of all ``pages`` in ``folder``; returns path and records of each file.

    Among payloads that are equal and not small, the one with the largest id is
    stored (one of them, if that id is repeated). A null payload is empty.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary").alias("payload"))
    # Stored, since rows that are numbered again, after a shuffle or on other executors, may get other numbers.
    rows = stored(rows.withColumns({"row": F.monotonically_increasing_id(), "digest": F.sha1("payload"), "size": F.length("payload").cast("long")}), "numbered_pages")
    groups = rows.where(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest").agg(F.max(F.struct("id", "row")).alias("holder"), F.count("*").alias("n"))
    groups = stored(groups.where("n > 1").select("digest", "holder"), "shared_payloads")
    revisit = F.col("holder").isNotNull() & (F.col("holder.row") != F.col("row"))
    roles = rows.join(groups, "digest", "left").select("id", "row", "url", "digest", "size", F.when(~revisit | F.col("holder").isNull(), F.col("payload")).alias("payload"), F.when(revisit, F.col("holder")).alias("holder"))
    filled = rows.where("size > 0")
    lowest = [r["digest"] for r in filled.select("digest").orderBy("digest").limit(SAMPLE_PAGES).collect()]
    page = F.struct("id", "row", "url", "digest", "size", F.substring("payload", 1, SAMPLE_BYTES).alias("part"))
    sample = filled.where(F.col("digest") <= (lowest or [""])[-1]).groupBy("digest").agg(F.first(page).alias("page"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    # Whole records, since their headers repeat most; at most SAMPLE_PAGES rows.
    dictionary = train_dictionary([format_record(*r["page"], None, date) for r in sample.orderBy("digest").collect()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        compressor = zstandard.ZstdCompressor(level=3, write_checksum=True, **shared)
        path, file, records = "", None, 0

        def closed() -> pa.RecordBatch:
            file.close()
            return pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

        for batch in batches:
            columns = [batch.column(c) for c in ("id", "row", "url", "digest", "size", "payload", "holder")]
            for cells in zip(*columns):
                if file is None:
                    path, file = create(folder, ".warc.zst")
                    records = 0
                    file.write(struct.pack("<II", _SKIPPABLE, len(dictionary)) + dictionary)
                *page, holder = (c.as_py() for c in cells)
                file.write(compressor.compress(format_record(*page, (holder["id"], holder["row"]) if holder else None, date)))
                records += 1
                if file.tell() >= FILE_BYTES:
                    yield closed()
                    file = None
        if file is not None:
            yield closed()

    return stored(roles.mapInArrow(run, "path string, records long"), "archives")


def read_records(file: io.IOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the block of each record of an archive."""
    magic, size = struct.unpack("<II", file.read(8))
    if magic != _SKIPPABLE:
        raise ValueError("the archive does not begin with a dictionary frame")
    dictionary = file.read(size)
    shared = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
    stream = io.BufferedReader(zstandard.ZstdDecompressor(**shared).stream_reader(file, read_across_frames=True), 1 << 18)
    while version := stream.readline():
        if version.strip() != b"WARC/1.1":
            raise ValueError(f"no record begins with {version[:20]!r}")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        block = stream.read(int(headers["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers['WARC-Record-ID']} has a wrong length")
        yield headers, block


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """page_id, url, payload_bytes, payload_digest, record_type, refers_to and payload of all records.

    Stored payloads are checked against their digests. A revisit record has no
    payload of its own; ``payloads=False`` leaves out the others' too.
    """
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(list(zip(names, [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()])))
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, held = [], 0
                with open_input(path) as file:
                    for headers, block in read_records(file):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        size = int(http.rpartition(b"Content-Length:")[2])
                        digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                        kind, target = headers["WARC-Type"], headers.get("WARC-Refers-To")
                        if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
                            raise ValueError(f"the payload of {headers['WARC-Record-ID']} in {path} is damaged")
                        rows.append((_page_id(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], size, digest, kind, _page_id(target) if target else None, payload if payloads and kind == "response" else None))
                        held += len(payload) * payloads + 200
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    spread = archives.select("path").repartition(max(1, archives.count()))  # a task for each file
    return spread.mapInArrow(run, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written to archives and read back: page_id, payload_bytes, payload_digest, record_type, refers_to."""
    archives = write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), new_folder(spark, "warc"))
    return read_archives(archives, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
