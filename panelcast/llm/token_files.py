"""Token ids of a corpus in files of patched frame-of-reference blocks.

A file holds the ids of its documents one after another in blocks of 4096. In a
block, the smallest id is subtracted and the rest is packed at the bit width that
holds 95 percent of the values; the high bits of the others follow in a list of
exceptions. Layout, all little-endian:

    blocks        each: minimum u32, ids u16, exceptions u16, bits u8,
                  positions u16 and high bits u32 of the exceptions, packed low bits
    documents     id i64, whether the id is null u8, number of ids u64
    block starts  u64 each
    end           number of documents u64, of blocks u64, "PFORIDS1"

The table of files returned by the writer says which files count: those that a
task left behind when it was lost aren't listed there.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.frames import saved
from panelcast.llm.text import in_pieces
from panelcast.llm.tokens import PIECE_BYTES, encoder, read_definition
from panelcast.session import new_workspace, ship_package

BLOCK = 4096
WIDTH_PERCENTILE = 0.95
MAGIC = b"PFORIDS1"
_HEAD = struct.Struct("<IHHB")
_END = struct.Struct("<QQ8s")
_DOCUMENT = np.dtype([("id", "<i8"), ("null", "u1"), ("n", "<u8")])
#: Ids that the reader decodes at once.
_SPAN = 1 << 20


def pack_block(ids: np.ndarray) -> bytes:
    """Encode up to 4096 ids."""
    least = ids.min()
    rest = ids - least
    width = int(np.partition(rest, k := int(WIDTH_PERCENTILE * (len(rest) - 1)))[k]).bit_length()
    high = rest >> np.uint32(width) if width < 32 else np.zeros_like(rest)
    where = np.flatnonzero(high)
    bits = np.unpackbits(rest.astype(">u4").view(np.uint8)).reshape(-1, 32)[:, 32 - width:]
    return b"".join((_HEAD.pack(least, len(ids), len(where), width), where.astype("<u2").tobytes(),
                     high[where].astype("<u4").tobytes(), np.packbits(bits).tobytes()))


def unpack_block(data: bytes, at: int = 0) -> np.ndarray:
    """Decode the block that starts at byte ``at``."""
    least, n, exceptions, width = _HEAD.unpack_from(data, at)
    at += _HEAD.size
    where = np.frombuffer(data, "<u2", exceptions, at)
    high = np.frombuffer(data, "<u4", exceptions, at + 2 * exceptions)
    packed = np.frombuffer(data, np.uint8, (n * width + 7) // 8, at + 6 * exceptions)
    bits = np.zeros((n, 32), dtype=np.uint8)
    bits[:, 32 - width:] = np.unpackbits(packed, count=n * width).reshape(n, width)
    ids = np.packbits(bits).view(">u4").astype(np.uint32)
    if exceptions:
        ids[where] |= high << np.uint32(width)
    return ids + np.uint32(least)


class TokenWriter:
    """Writes one file, document by document."""

    def __init__(self, stream: pa.NativeFile):
        self.stream, self.at, self.starts = stream, 0, []
        self.documents: list[tuple[int, int, int]] = []
        self.waiting, self.size = [], 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.documents.append((doc_id or 0, doc_id is None, len(ids) // 4))
        self.waiting.append(ids)
        self.size += len(ids)
        if self.size >= 4 * BLOCK * 16:
            self._flush(BLOCK)

    def _flush(self, least: int) -> None:
        ids = np.frombuffer(b"".join(self.waiting), "<u4").astype(np.uint32)
        done = 0
        while len(ids) - done >= least and done < len(ids):
            block = pack_block(ids[done:done + BLOCK])
            self.starts.append(self.at)
            self.stream.write(block)
            self.at += len(block)
            done += BLOCK
        self.waiting = [ids[done:].astype("<u4").tobytes()]
        self.size = len(self.waiting[0])

    def close(self) -> None:
        self._flush(1)
        self.stream.write(np.array(self.documents, dtype=_DOCUMENT).tobytes())
        self.stream.write(np.array(self.starts, dtype="<u8").tobytes())
        self.stream.write(_END.pack(len(self.documents), len(self.starts), MAGIC))
        self.stream.close()


class TokenReader:
    """Random access to the ids and documents of one file."""

    def __init__(self, file: pa.NativeFile):
        self.file, size = file, file.size()
        documents, blocks, magic = _END.unpack(file.read_at(_END.size, size - _END.size))
        if magic != MAGIC:
            raise ValueError("not a token file")
        index = documents * _DOCUMENT.itemsize + 8 * blocks
        tail = file.read_at(index, size - _END.size - index)
        self.documents = np.frombuffer(tail, _DOCUMENT, documents)
        self.starts = np.append(np.frombuffer(tail, "<u8", blocks, documents * _DOCUMENT.itemsize),
                                size - _END.size - index).astype(np.int64)

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from position ``start`` to ``end`` of the file."""
        if end <= start:
            return np.zeros(0, dtype=np.uint32)
        a, b = start // BLOCK, (end - 1) // BLOCK + 1
        data = self.file.read_at(int(self.starts[b] - self.starts[a]), int(self.starts[a]))
        blocks = [unpack_block(data, int(s - self.starts[a])) for s in self.starts[a:b]]
        return np.concatenate(blocks)[start - a * BLOCK:end - a * BLOCK]


def write_tokens(documents: DataFrame, tokenizer: str, text: str = "text", id_column: str = "doc_id",
                 end_id: int = 0, folder: str | None = None) -> DataFrame:
    """Encode every text and write its ids, ``end_id`` last, in ascending order of the ids of documents.

    Returns the table of files: ``part`` (their order), ``path``, ``n_documents`` and
    ``n_tokens``. Null counts as an empty text; rows without an id come first; rows
    with equal ids are ordered by text. An empty table writes no file. ``folder``
    defaults to a new one below the shared checkpoint folder.
    """
    spark = documents.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(read_definition(tokenizer))
    folder = folder or new_workspace(spark, "token-files")
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, writer, total = TaskContext.get().partitionId(), None, 0
        files, below = pyarrow.fs.FileSystem.from_uri(folder)
        name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}.ids"
        for batch in batches:
            at = 0
            for texts in in_pieces(batch.column(1), PIECE_BYTES):
                if writer is None:
                    files.create_dir(below, recursive=True)
                    writer = TokenWriter(files.open_output_stream(f"{below}/{name}"))
                ids = batch.column(0).slice(at, len(texts)).to_pylist()
                at += len(texts)
                for doc_id, encoded in zip(ids, encoder(definition.value).encode(texts)):
                    writer.add(doc_id, encoded + end)
                    total += len(encoded) // 4 + 1
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "path": [f"{folder}/{name}"],
                "n_documents": [len(writer.documents)], "n_tokens": [total]})

    rows = documents.select(F.col(id_column).cast("long").alias("id"),
                            F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    return saved(ordered.mapInArrow(write, "part int, path string, n_documents long, n_tokens long"),
                 "token-file-list")


def read_tokens(files: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents of the listed files: id, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it, over all files; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    ship_package(files.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(*(batch.column(i).to_pylist() for i in (0, 1))):
                source, name = pyarrow.fs.FileSystem.from_uri(path)
                with source.open_input_file(name) as file:
                    yield from _documents(TokenReader(file), before)

    # One row per file, so that a single task can add up the sizes.
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return (files.select("path", F.coalesce(before, F.lit(0)).alias("before"))
            .repartition(max(1, files.count()))
            .mapInArrow(read, f"`{id_column}` long, start long, n_tokens long, ids binary"))


def _documents(reader: TokenReader, before: int) -> Iterator[pa.RecordBatch]:
    counts = reader.documents["n"].astype(np.int64)
    ends = np.cumsum(counts)
    starts, at = ends - counts, 0
    while at < len(counts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + _SPAN, side="right")))
        ids = reader.ids(int(starts[at]), int(ends[to - 1])).astype("<u4")
        cuts = zip((starts[at:to] - starts[at]).tolist(), (ends[at:to] - starts[at]).tolist())
        yield pa.RecordBatch.from_arrays(
            [pa.array(reader.documents["id"][at:to], mask=reader.documents["null"][at:to] == 1),
             pa.array(starts[at:to] + before), pa.array(counts[at:to]),
             pa.array([ids[a:b].tobytes() for a, b in cuts], pa.binary())],
            ["id", "start", "n_tokens", "ids"])
        at = to
