"""Archives pages as WARC records in Zstandard files, each with a dictionary built from its own records.

A file starts with a skippable frame that holds the dictionary; then each record is a frame of its own, so that a reader can
start at any record. A payload is stored once: later pages with the same one are revisit records that refer to the first.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.common import parts
from canopy.sources.storage import new_run_dir, saved

#: First bytes of the skippable frame that holds a dictionary.
DICTIONARY_MAGIC = (0x184D2A5D).to_bytes(4, "little")
#: Skippable frames may start with any of sixteen numbers; only the lowest four bits differ.
SKIPPABLE = 0x184D2A50
#: An empty skippable frame. All its bytes are ASCII, so Spark's text writer can end each archive with it instead of a line break.
EMPTY_FRAME = (SKIPPABLE.to_bytes(4, "little") + bytes(4)).decode("ascii")
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the response with its payload, or only its HTTP header where ``refers_to`` names the page that has the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        # A line break or other control character would end the field.
        "WARC-Target-URI": None if url is None else "".join(c if c >= " " and c != "\x7f" else f"%{ord(c):02X}" for c in url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": None if refers_to is None else REVISIT,
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def dictionary(records: list[bytes], size: int = 112_640, most_bytes: int = 8 << 20) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from the records, evenly spaced ones if they hold over ``most_bytes``; None where they are too few for one."""
    step = -(-sum(map(len, records)) // most_bytes) or 1
    chosen = records[::step]
    # Half of the samples' size bounds what a dictionary can be worth.
    size = min(size, sum(map(len, chosen)) // 2)
    if len(chosen) < 8 or size < 1024:
        return None
    try:
        return zstandard.train_dictionary(size, chosen, k=1000, d=8)
    except zstandard.ZstdError:  # the records have too little in common
        return None


def archive(records: list[bytes], level: int = 3) -> bytes:
    """A file of the given records."""
    trained = dictionary(records)
    coder = zstandard.ZstdCompressor(level=level, dict_data=trained, write_content_size=True)
    head = b""
    if trained:
        content = zstandard.ZstdCompressor(level=level).compress(trained.as_bytes())
        head = DICTIONARY_MAGIC + len(content).to_bytes(4, "little") + content
    return head + b"".join(map(coder.compress, records))


def records_of(data: bytes, chunk: int = 1 << 16) -> Iterator[bytes]:
    """The records of an archive, one by one."""
    view, at, decoder = memoryview(data), 0, zstandard.ZstdDecompressor()
    while at < len(data):
        if int.from_bytes(view[at : at + 4], "little") & ~15 == SKIPPABLE:
            end = at + 8 + int.from_bytes(view[at + 4 : at + 8], "little")
            if view[at : at + 4] == DICTIONARY_MAGIC:
                content = zstandard.ZstdDecompressor().decompress(view[at + 8 : end])
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            at = end
            continue
        frame, found = decoder.decompressobj(), []
        while not frame.eof:
            piece = view[at : at + chunk]
            if not piece:
                raise ValueError("the archive ends within a record")
            found.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(found)


def parse(data: bytes) -> dict[str, object]:
    """What a record says: page_id, url, record_type, payload (None for a revisit), payload_bytes, payload_digest and refers_to."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length:"))
    page = lambda name: int(fields[name][len("<urn:page:") : -1]) if name in fields and fields[name] != "<urn:page:>" else None
    whole = fields["WARC-Type"] == "response"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if whole and (len(payload) != length or sha256(payload).hexdigest() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return {
        "page_id": page("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "payload": payload if whole else None,
        "payload_bytes": length,
        "payload_digest": digest,
        "refers_to": page("WARC-Refers-To"),
    }


def write(pages: DataFrame, path: str, date: str, least_bytes: int = 100, archive_bytes: int = 32 << 20) -> None:
    """Archive ``pages`` (page_id, url, html, any other columns) as files under ``path``, which must be new.

    Pages with equal payloads of ``least_bytes`` or more are stored once, by the smallest page_id; the others refer to it. Repeated
    rows with that id are responses, all of them. Null html is an empty payload; null ids are allowed and never referred to. ``date``
    is the capture time in the records. A file holds records of about ``archive_bytes``, more only for a longer page. Spark's
    writer commits the files, so a lost task leaves none behind; their names are Spark's.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    known = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    repeated = known.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null")
    repeated = saved(repeated.select("digest", "first"), "warc")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    rows = known.join(repeated, "digest", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for part in parts(batch):
                for row in zip(*(column.to_pylist() for column in part.columns)):
                    waiting.append(record(*row, date))
                    size += len(waiting[-1])
                    if size >= archive_bytes:
                        yield pa.RecordBatch.from_pydict({"archive": [archive(waiting)]})
                        waiting, size = [], 0
        if waiting:
            yield pa.RecordBatch.from_pydict({"archive": [archive(waiting)]})

    archives = rows.mapInArrow(pack, "archive binary").select(F.col("archive").cast("string"))
    archives.write.option("maxRecordsPerFile", 1).option("lineSep", EMPTY_FRAME).text(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``, with the columns of :func:`parse`. Payloads are checked against their digests."""
    names = ("page_id", "url", "record_type", "payload", "payload_bytes", "payload_digest", "refers_to")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                found, size = [], 0
                for one in records_of(data.as_py()):
                    found.append(parse(one))
                    size += len(one)
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(found, schema)
                        found, size = [], 0
                yield pa.RecordBatch.from_pylist(found, schema)

    types = (pa.int64(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.int64())
    schema = pa.schema(list(zip(names, types)))
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(unpack, "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long")


def new_archive(pages: DataFrame, date: str) -> str:
    """Write ``pages`` to a new folder of the session's shared storage and return its path."""
    path = new_run_dir(pages.sparkSession, "warc")
    write(pages, path, date)
    return path
