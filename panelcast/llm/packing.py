"""Packing of tokenised documents into sequences of fixed length, with least slack.

Only the number of pieces of each length matters for what fits together, and
there are no more lengths than a sequence has tokens. The plan is therefore made
from that small table, whatever the corpus's size: take the longest piece left,
find by subset sums over the lengths left (a bitset) the pieces that fill the rest
of the sequence best, and repeat that combination while its pieces last. Spark
then gives each piece its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.frames import saved, sized
from panelcast.llm.text import in_pieces
from panelcast.llm.tokens import PIECE_BYTES, encoder, read_definition
from panelcast.session import ship_package


#: Tokens of a stretch of training that is packed by itself.
STRETCH_TOKENS = 8_000_000
#: Neighbouring documents that stay in one stretch.
STRETCH_ROWS = 1000


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` as far as possible."""
    limit, sums, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, group = min(counts[length], room // length), 1
        while left > 0 and not sums >> room & 1:
            take = min(group, left)
            steps.append((length, take, sums))
            sums |= sums << (length * take) & limit
            left, group = left - take, 2 * group
    total, used = sums.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            used[length] = used.get(length, 0) + take
    return used


@dataclass
class Plan:
    """Where the pieces go, numbered by length and then by rank.

    From piece ``first`` on, ``each`` pieces at a time share a sequence, from
    ``sequence`` on, behind the ``offset`` tokens of longer ones.
    """

    before: np.ndarray  #: number of shorter pieces, by length
    first: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece."""
        number = self.before[length] + rank
        k = np.searchsorted(self.first, number, side="right") - 1
        behind = number - self.first[k]
        return (self.sequence[k] + behind // self.each[k],
                self.offset[k] + behind % self.each[k] * length)


def plan(counts: dict[int, int], capacity: int) -> Plan:
    """Pack pieces, given the number of each length, into sequences of ``capacity``."""
    before = np.zeros(capacity + 2, dtype=np.int64)
    for length, n in counts.items():
        before[length + 1] = n
    before = np.cumsum(before)
    left, used, rows, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        longest = max(left)
        rest = {**left, longest: left[longest] - 1}
        parts = fullest(rest, capacity - longest)
        parts[longest] = parts.get(longest, 0) + 1
        times, offset = min(left[x] // n for x, n in parts.items()), 0
        for length in sorted(parts, reverse=True):
            n = parts[length]
            rows.append((before[length] + used[length], n, sequence, offset))
            offset += n * length
            used[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
    return Plan(before, *table.T)


def cut(documents: DataFrame, tokenizer: str, text: str, id_column: str, end_id: int,
        capacity: int, with_ids: bool, with_rows: bool = False) -> DataFrame:
    """Encode the documents and cut those longer than a sequence.

    ``task`` and ``rank`` number the pieces of one length within each task. With
    ``with_rows``, ``file`` and ``row`` say where a document read from files stands.
    """
    spark = documents.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(read_definition(tokenizer))
    end = np.array([end_id], "<u4").tobytes()
    fields = (f"`{id_column}` long, piece int, start long, length int, ids_crc32 long, task int, rank long"
              + ", file string, row long" * with_rows + ", ids binary" * with_ids)
    names = [id_column, "piece", "start", "length", "ids_crc32", "task", "rank", *["file", "row"] * with_rows,
             *["ids"] * with_ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            at = 0
            for texts in in_pieces(batch.column(1), PIECE_BYTES):
                doc_ids = batch.column(0).slice(at, len(texts)).to_pylist()
                stands = list(zip(*(c.slice(at, len(texts)).to_pylist() for c in batch.columns[2:]))) or [()] * len(texts)
                at += len(texts)
                rows = []
                for doc_id, stand, ids in zip(doc_ids, stands, encoder(definition.value).encode(texts)):
                    ids += end
                    n = len(ids) // 4
                    cuts = [0, *range(n % capacity or min(n, capacity), n + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        part = ids[4 * a:4 * b]
                        rows.append((doc_id, piece, a, b - a, zlib.crc32(part), task, seen[b - a],
                                     *stand, *[part] * with_ids))
                        seen[b - a] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names).cast(schema)

    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(),
             *[pa.string(), pa.int64()] * with_rows, pa.binary()]
    schema = pa.schema(list(zip(names, kinds)))
    rows = documents.select(F.col(id_column).cast("long"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                            *["_metadata.file_name", "_metadata.row_index"] * with_rows)
    return rows.mapInArrow(run, fields)


def pack(documents: DataFrame, tokenizer: str, text: str = "text", id_column: str = "doc_id",
         end_id: int = 2, capacity: int = 1024, with_ids: bool = False) -> DataFrame:
    """Place every document, ended by ``end_id``, in sequences of at most ``capacity`` tokens.

    Returns one row per piece: id, ``piece``, ``start`` (its document's tokens before
    it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``, and with
    ``with_ids`` the ids as little-endian unsigned 32-bit integers. Documents longer
    than a sequence are cut into full pieces behind a first one that may be shorter.
    A null or empty text holds the end id alone. Rows that repeat an id, or have none,
    are packed like others. An empty table gives an empty result.
    """
    pieces = saved(cut(documents, tokenizer, text, id_column, end_id, capacity, with_ids), "pieces")
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = saved(by_task.select("task", "length", "n",
                                   F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier")), "piece-counts")
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = plan(counts, capacity)

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        found = places.place(length.to_numpy(), rank.to_numpy())
        return pa.StructArray.from_arrays([pa.array(x) for x in found], ["sequence_id", "offset"])

    kept = [c for c in pieces.columns if c not in ("task", "rank", "ids")]
    return (pieces.join(sized(by_task.drop("n")), ["task", "length"])
            .withColumn("place", place(F.col("length"), F.col("rank") + F.col("earlier")))
            .select(*[F.col("length").cast("long") if c == "length" else c for c in kept],
                    "place.*", *["ids"] * with_ids))


def pack_in_order(documents: DataFrame, tokenizer: str, text: str = "text", id_column: str = "doc_id",
                  end_id: int = 2, capacity: int = 1024, with_ids: bool = False) -> DataFrame:
    """Like ``pack``, with sequences that follow the order of the documents in their files.

    The documents must come straight from Parquet files, whose names give the files' order.
    Each stretch of about ``STRETCH_TOKENS`` tokens is packed by itself, and its
    sequences are numbered after those of the stretches before it.
    """
    pieces = saved(cut(documents, tokenizer, text, id_column, end_id, capacity, with_ids, with_rows=True), "pieces")
    kept = [c for c in pieces.columns if c not in ("task", "rank", "file", "row", "ids")]
    pieces = pieces.withColumn("part", F.floor(F.col("row") / STRETCH_ROWS))
    earlier = Window.orderBy("file", "part").rowsBetween(Window.unboundedPreceding, -1)
    parts = saved(pieces.groupBy("file", "part").agg(F.sum("length").alias("n")).select(
        "file", "part", F.floor(F.coalesce(F.sum("n").over(earlier), F.lit(0)) / STRETCH_TOKENS).alias("stretch")),
        "stretches")
    pieces = pieces.join(sized(parts), ["file", "part"])

    def planned(counts: pa.Table) -> pa.Table:
        places = plan(dict(zip(counts["length"].to_pylist(), counts["n"].to_pylist())), capacity)
        last = places.place(counts["length"].to_numpy(), counts["n"].to_numpy() - 1)[0].max()
        return pa.table({"stretch": counts["stretch"][:1], "sequences": [int(last) + 1], "plan": [pickle.dumps(places)]})

    plans = saved(pieces.groupBy("stretch", "length").agg(F.count("*").alias("n")).groupBy("stretch")
                  .applyInArrow(planned, "stretch long, sequences long, plan binary"), "stretch-plans")
    before = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    firsts = saved(plans.select("stretch", F.coalesce(F.sum("sequences").over(before), F.lit(0)).alias("first")),
                   "stretch-firsts")
    plans = plans.join(firsts, "stretch")
    columns = [*kept, "sequence_id", "offset", *["ids"] * with_ids]

    def place(group: pa.Table, its_plan: pa.Table) -> pa.Table:
        order = pc.sort_indices(group, [(c, "ascending") for c in ("length", "file", "row", "piece")]).to_numpy()
        length = group["length"].to_numpy()
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order)) - np.searchsorted(length[order], length[order])
        sequence, offset = pickle.loads(its_plan["plan"][0].as_py()).place(length, rank)
        group = group.append_column("sequence_id", pa.array(sequence + its_plan["first"][0].as_py()))
        group = group.append_column("offset", pa.array(offset))
        return group.set_column(group.column_names.index("length"), "length", pa.array(length.astype(np.int64))).select(columns)

    kinds = {"piece": "int", "ids": "binary"}
    return (pieces.select(*kept, "file", "row", "stretch", *["ids"] * with_ids).groupBy("stretch")
            .cogroup(plans.groupBy("stretch"))
            .applyInArrow(place, ", ".join(f"`{c}` {kinds.get(c, 'long')}" for c in columns)))
