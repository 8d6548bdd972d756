"""Web archives (WARC) compressed with a Zstandard dictionary of their own.

An archive begins with a skippable frame that holds a dictionary built from the
archive's records. Each record follows as a frame of its own, compressed with that
dictionary, so a reader can start at any record. A page whose content is already
in the archives gets a short revisit record that refers to the first page with it.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.frames import saved, sized
from panelcast.session import new_workspace, ship_package

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: Uncompressed bytes after which a task starts another archive; it holds as many at once.
ARCHIVE_BYTES = 32 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FRAME = struct.Struct("<II")


def record(page_id: int, url: str | None, payload: bytes | None, size: int, digest: str,
           refers_to: int | None) -> bytes:
    """One record, with the headers of an HTTP response and, unless it is a revisit, the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = http + (payload or b"") if refers_to is None else http
    address = "".join(c for c in url or "" if c.isprintable()).strip() or "about:blank"
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Target-URI: {address}", f"WARC-Payload-Digest: sha256:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def compress(records: list[bytes]) -> Iterator[bytes]:
    """An archive's frames: the dictionary, then each record."""
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8)
    except zstandard.ZstdError:  # too few or too short records to learn from
        dictionary = zstandard.ZstdCompressionDict(records[0][:DICTIONARY_BYTES],
                                                   dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data = dictionary.as_bytes()
    yield _FRAME.pack(DICTIONARY_FRAME, len(data)) + data
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
    for r in records:
        yield compressor.compress(r)


def records_of(stream: pa.NativeFile) -> Iterator[bytes]:
    """The records of an archive, one at a time."""
    magic, size = _FRAME.unpack(stream.read(_FRAME.size))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't begin with a dictionary")
    context = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(stream.read(size)))
    data, frame, out = b"", context.decompressobj(), []
    while data or (data := stream.read(1 << 20)):
        out.append(frame.decompress(data))
        data = b""
        if frame.eof:
            yield b"".join(out)
            data, frame, out = frame.unused_data, context.decompressobj(), []


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = lambda lines: dict(x.split(": ", 1) for x in lines.decode().split("\r\n")[1:])
    warc = fields(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def write_archives(pages: DataFrame, html: str = "html", url: str = "url", id_column: str = "page_id",
                   min_bytes: int = 100, folder: str | None = None) -> DataFrame:
    """Archive every page and return the table of archives: ``path`` and ``n_records``.

    Of pages with equal content of at least ``min_bytes`` bytes, that with the
    smallest id is stored and the others refer to it. A null page is stored as an
    empty one. Pages with no id are left out of the comparison and get id -1. Rows
    that repeat the smallest id are each stored. Archives that aren't in the returned
    table were left by tasks that were lost. An empty table writes nothing.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder = folder or new_workspace(spark, "web-archives")
    content = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url).alias("url"), content.alias("payload"))
    keyed = rows.withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.length("payload"))
    firsts = (keyed.where(F.col("size") >= min_bytes).groupBy(F.col("digest").alias("first_digest"))
              .agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    # Whole contents move only if many of them recur; a short list of digests is sent to them instead.
    joined = keyed.join(sized(saved(firsts, "repeated-pages")), F.col("digest") == F.col("first_digest"), "left")
    refers = F.when(F.col("id") != F.col("first_id"), F.col("first_id"))
    ready = joined.select(F.coalesce("id", F.lit(-1)).alias("id"), "url",
                          F.when(refers.isNull(), F.col("payload")).alias("payload"),
                          F.col("size").cast("long"), "digest", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, below = pyarrow.fs.FileSystem.from_uri(folder)
        waiting, size = [], 0

        def finish() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.warc.zst"
            files.create_dir(below, recursive=True)
            with files.open_output_stream(f"{below}/{name}") as out:
                for frame in compress(waiting):
                    out.write(frame)
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "n_records": [len(waiting)]})

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                waiting.append(record(*row))
                size += len(waiting[-1])
                if size >= ARCHIVE_BYTES:
                    yield finish()
                    waiting, size = [], 0
        if waiting:
            yield finish()

    return saved(ready.mapInArrow(write, "path string, n_records long"), "web-archive-list")


def read_archives(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """Every record: ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.

    Size and digest of a stored page are taken from what was read; a revisit has those
    of the page that it refers to in its headers.
    """
    ship_package(archives.sparkSession)
    fields = [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
              ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
              *[("payload", pa.binary())] * with_payload]
    page = lambda urn: int(urn.strip("<>").rpartition(":")[2])

    def rows(path: str) -> Iterator[tuple]:
        files, name = pyarrow.fs.FileSystem.from_uri(path)
        with files.open_input_stream(name) as stream:
            for data in records_of(stream):
                warc, http, payload = parse(data)
                stored = warc["WARC-Type"] == "response"
                yield (page(warc["WARC-Record-ID"]), warc["WARC-Target-URI"],
                       len(payload) if stored else int(http["Content-Length"]),
                       sha256(payload).hexdigest() if stored else warc["WARC-Payload-Digest"].partition(":")[2],
                       warc["WARC-Type"], None if stored else page(warc["WARC-Refers-To"]),
                       *[payload] * with_payload)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, waiting = pa.schema(fields), []
        batch = lambda: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)
        for paths in batches:
            for path in paths.column(0).to_pylist():
                for row in rows(path):
                    waiting.append(row)
                    if len(waiting) == 500:
                        yield batch()
                        waiting = []
        if waiting:
            yield batch()

    kinds = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    return (archives.select("path").repartition(max(1, archives.count()))
            .mapInArrow(read, ", ".join(f"{n} {kinds[t]}" for n, t in fields)))
