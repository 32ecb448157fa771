"""Training token ids on disk: plane-shuffled, compressed, in document order.

A store is a folder of Parquet rows. Each row holds the ids of some whole
documents, cut into blocks of a fixed number of ids. A block is transposed into
planes (all lowest bytes, then all second bytes, and so on), because equal byte
positions resemble each other, and every plane is compressed on its own with
zstandard. ``blocks`` is the row's index: where each block begins and its planes.

Columns of a row: ``part`` (range of document ids it belongs to), ``first``
(ids of the part before this row), ``doc_ids`` and ``doc_tokens`` (documents in
order and their id counts) and ``blocks``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.frames import map_arrow, small_batches
from fleetlens.session import ship_package

BLOCK_IDS = 65_536
#: A row ends with the document that reaches this many ids.
ROW_IDS = 1_048_576

_BLOCKS = "array<struct<first: long, n_ids: int, planes: array<binary>>>"
_ROW = (f"part int, first long, n_ids long, doc_ids array<long>, doc_tokens array<long>, "
        f"blocks {_BLOCKS}")
_BLOCK_TYPE = pa.list_(pa.struct([("first", pa.int64()), ("n_ids", pa.int32()),
                                  ("planes", pa.list_(pa.binary()))]))


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """The compressed byte planes (or bit planes) of one block of ids."""
    table = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    planes = np.packbits(np.unpackbits(table, axis=1).T, axis=1) if bits else table.T
    pack = zstandard.ZstdCompressor(level=3).compress
    return [pack(np.ascontiguousarray(p).tobytes()) for p in planes]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids of a block; 32 planes are bits, 4 are bytes."""
    unpack = zstandard.ZstdDecompressor().decompress
    rows = np.stack([np.frombuffer(unpack(p), np.uint8) for p in planes])
    if len(planes) == 32:
        rows = np.packbits(np.unpackbits(rows, axis=1)[:, :n_ids].T, axis=1).T
    return np.ascontiguousarray(rows.T).view("<u4").reshape(-1)


def write_tokens(encoded: DataFrame, path: str, bits: bool = False,
                 encode: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None) -> None:
    """Write ``encoded`` (``doc_id``, packed ``token_ids``), which must be sorted
    by ``doc_id`` across and within its partitions, as a token store. With ``encode``, rows
    hold something else, such as texts, of which it makes these two columns in the task."""
    ship_package(encoded.sparkSession)

    def rows(batches):
        part, first, ids, docs = TaskContext.get().partitionId(), 0, [], []

        def row():
            flat = np.frombuffer(b"".join(ids), "<u4")
            blocks = [{"first": at, "n_ids": len(flat[at:at + BLOCK_IDS]),
                       "planes": to_planes(flat[at:at + BLOCK_IDS], bits)}
                      for at in range(0, len(flat), BLOCK_IDS)]
            values = (part, first, len(flat), docs, [len(i) // 4 for i in ids], blocks)
            types = (pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()),
                     pa.list_(pa.int64()), _BLOCK_TYPE)
            return pa.record_batch([pa.array([v], t) for v, t in zip(values, types)],
                                   names=["part", "first", "n_ids", "doc_ids", "doc_tokens",
                                          "blocks"])

        held = 0
        for batch in map(encode, small_batches(batches)) if encode else small_batches(batches):
            for doc_id, packed in zip(batch["doc_id"].to_pylist(), batch["token_ids"].to_pylist()):
                docs.append(doc_id)
                ids.append(packed or b"")
                held += len(ids[-1]) // 4
                if held >= ROW_IDS:
                    yield row()
                    first, held, ids, docs = first + held, 0, [], []
        if docs:
            yield row()

    (encoded.mapInArrow(rows, _ROW)
     .write.option("compression", "uncompressed").parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and its packed ``token_ids``.

    The parts' first positions are broadcast: one row per written partition.
    """
    store = spark.read.schema(_ROW).parquet(path)
    parts = store.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))
    placed = (store.join(F.broadcast(begins), "part")
              .select((F.col("begin") + F.col("first")).alias("start"), "doc_ids", "doc_tokens",
                      "blocks"))

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        out: list[tuple] = []
        for r in batch.to_pylist():
            flat = b"".join(from_planes(b["planes"], b["n_ids"]).tobytes() for b in r["blocks"])
            at = 0
            for doc_id, n in zip(r["doc_ids"], r["doc_tokens"]):
                out.append((doc_id, r["start"] + at, n, flat[4 * at:4 * (at + n)]))
                at += n
        columns = zip(*out) if out else ((), (), (), ())
        types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                               names=["doc_id", "start", "n_tokens", "token_ids"])

    return map_arrow(placed, rows, "doc_id long, start long, n_tokens long, token_ids binary",
                     rows_at_once=1)
