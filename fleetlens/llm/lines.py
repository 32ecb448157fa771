"""Remove lines that many documents repeat, such as menus and licence notes.

Two Bloom filters sum up the corpus: one holds the hashes of lines seen in any
document, the other those seen in a second one. Only lines that the second
filter knows can be repeats; they alone are shuffled and counted exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.frames import (brief_shuffles, map_arrow, materialize, pick, small_batches, text_bytes,
                                   typed)
from fleetlens.session import ship_package

#: Bits of each filter. With many more lines than an eighth of them, more lines
#: are counted exactly than need be; the result stays the same.
FILTER_BITS = 1 << 26
_HASHES = 3
_SEGMENT = 1 << 16  # bytes of a filter that are merged together
_SPACE = b" \t\n\v\f\r"


def line_keys(text: bytes) -> list[bytes]:
    """What lines are compared by: stripped of ASCII white space, A-Z in lower case."""
    return [line.strip(_SPACE).lower() for line in text.split(b"\n")]


def filter_places(keys: list[bytes], bits: int) -> np.ndarray:
    """The filter bits of every key, one row per key."""
    codes = np.frombuffer(b"".join(map(xxhash.xxh128_digest, keys)), ">u8").reshape(-1, 2)
    codes = codes.astype(np.uint64)
    steps = np.arange(_HASHES, dtype=np.uint64)
    return (codes[:, :1] + steps * (codes[:, 1:] | np.uint64(1))) % np.uint64(bits)


def test_filter(held: np.ndarray, places: np.ndarray) -> np.ndarray:
    bits = held[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1
    return bits.astype(bool).all(axis=1)


def _set(held: np.ndarray, places: np.ndarray) -> None:
    flat = places.ravel()
    np.bitwise_or.at(held, flat >> np.uint64(3), np.uint8(1) << (flat & np.uint64(7)).astype(np.uint8))


def repeated_filter(docs: DataFrame, bits: int = FILTER_BITS,
                    keys_of: Callable[[list[bytes]], Iterable[Iterable[bytes]]] = partial(map, line_keys)
                    ) -> bytes:
    """A Bloom filter of all keys, by default of lines, that two or more documents hold.
    ``keys_of`` gives the keys of each of some texts.

    Tasks fill both filters from their own documents. Merging two pairs marks as
    repeated what either knows as such and what both have seen.
    """
    ship_package(docs.sparkSession)
    schema = "segment int, task int, once binary, twice binary"

    def fill(batches):
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in small_batches(batches):
            keys = [k for found in keys_of(text_bytes(batch["text"])) for k in set(found) if k]
            if keys:
                seen: set[bytes] = set()
                inside = [k for k in keys if k in seen or seen.add(k)]
                places = filter_places(keys, bits)
                _set(twice, places[test_filter(once, places)])
                if inside:
                    _set(twice, filter_places(inside, bits))
                _set(once, places)
        pack = zstandard.ZstdCompressor(level=1).compress
        task = TaskContext.get().partitionId()
        for i in range(0, len(once), _SEGMENT):
            if once[i:i + _SEGMENT].any():
                yield pa.record_batch(
                    [pa.array([i // _SEGMENT], pa.int32()), pa.array([task], pa.int32()),
                     pa.array([pack(once[i:i + _SEGMENT].tobytes())], pa.binary()),
                     pa.array([pack(twice[i:i + _SEGMENT].tobytes())], pa.binary())],
                    names=["segment", "task", "once", "twice"])

    def merge(table: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        once, twice = np.zeros(_SEGMENT, np.uint8), np.zeros(_SEGMENT, np.uint8)
        for row in table.to_pylist():
            a, b = (np.frombuffer(unpack(row[c]), np.uint8) for c in ("once", "twice"))
            twice[:len(a)] |= b | once[:len(a)] & a
            once[:len(a)] |= a
        pack = zstandard.ZstdCompressor(level=1).compress
        first = table.slice(0, 1)
        return pa.table({"segment": first["segment"], "task": first["task"],
                         "once": pa.array([pack(once.tobytes())], pa.binary()),
                         "twice": pa.array([pack(twice.tobytes())], pa.binary())})

    parts = pick(docs, "text").mapInArrow(fill, schema)
    for width in (256, None):  # few hundred tasks' filters meet at a time
        bundle = F.floor(F.col("task") / width) if width else F.lit(0)
        parts = parts.withColumn("bundle", bundle).groupBy("segment", "bundle").applyInArrow(
            lambda table: merge(table.select(["segment", "task", "once", "twice"])), schema)
    out = np.zeros(max(bits // 8, _SEGMENT), np.uint8)
    unpack = zstandard.ZstdDecompressor().decompress
    with brief_shuffles(docs.sparkSession):
        merged = parts.select("segment", "twice").collect()
    for row in merged:
        out[row.segment * _SEGMENT:(row.segment + 1) * _SEGMENT] = np.frombuffer(
            unpack(bytes(row.twice)), np.uint8)
    return out[:bits // 8].tobytes()


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, keep_first: bool = False,
                        bits: int = FILTER_BITS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Documents without the lines whose key at least ``min_docs`` (2 or more)
    documents hold: ``doc_id``, ``text``, ``n_lines`` before and ``n_dropped``,
    after the columns named in ``keep``.

    With ``keep_first`` each such line stays once: its first place in the
    document with the smallest ``doc_id``. Blank lines always stay. NULL and empty
    texts are one blank line. Every row counts as a document; equal rows get
    equal results, also where that keeps a first line twice.
    """
    docs = pick(docs, "doc_id", "text", *keep)
    sent = docs.sparkSession.sparkContext.broadcast(repeated_filter(docs, bits))
    row_id = [F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"), F.xxhash64("text").alias("hash")]

    def suspects(batch: pa.RecordBatch) -> pa.RecordBatch:
        held = np.frombuffer(sent.value, np.uint8)
        out: list[tuple] = []
        for row, code, text in zip(batch["id"].to_pylist(), batch["hash"].to_pylist(),
                                   text_bytes(batch["text"])):
            at: dict[bytes, list[int]] = {}
            for i, key in enumerate(line_keys(text)):
                if key:
                    at.setdefault(key, []).append(i)
            if at:
                known = test_filter(held, filter_places([*at], bits)).tolist()
                out += [(row, code, *item) for item, k in zip(at.items(), known) if k]
        columns = zip(*out) if out else ((), (), (), ())
        types = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int32()))
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                               names=["id", "hash", "key", "places"])

    seen = materialize(map_arrow(docs.select(*row_id, "text"), suspects,
                                 "id long, hash long, key binary, places array<int>"), "lines")
    # stored first, so that Spark knows its size and can spread a very common line over tasks
    repeated = materialize(
        seen.groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct("id", "hash")).alias("first"))
        .filter(F.col("n") >= min_docs).drop("n"), "repeated-lines")
    dropped = seen.join(repeated, "key")
    if keep_first:
        first = F.struct("id", "hash") == F.col("first")
        dropped = dropped.withColumn("places", F.when(first, F.expr("slice(places, 2, size(places))"))
                                     .otherwise(F.col("places")))
    dropped = dropped.groupBy("id", "hash").agg(F.flatten(F.collect_list("places")).alias("places"))

    def rewrite(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, counts, gone = batch["text"].to_pylist(), [], []
        for i, places in enumerate(batch["places"].to_pylist()):
            lines, drop = (texts[i] or "").split("\n"), set(places or ())
            counts.append(len(lines))
            gone.append(len(drop))
            if drop:
                texts[i] = "\n".join(line for j, line in enumerate(lines) if j not in drop)
        return pa.record_batch([*(batch[c] for c in keep), batch["doc_id"], pa.array(texts, pa.string()),
                                pa.array(counts, pa.int64()), pa.array(gone, pa.int64())],
                               names=[*keep, "doc_id", "text", "n_lines", "n_dropped"])

    joined = docs.select("*", *row_id).join(dropped, ["id", "hash"], "left")
    return map_arrow(joined.select(*docs.columns, "places"), rewrite, typed(docs, keep)
                     + "doc_id long, text string, n_lines long, n_dropped long")
