"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints within ``b`` bits agree on at least two of ``b + 2`` bit blocks, so
each is dealt out once per pair of blocks and only meets those that share both.
Inside such a group the fingerprints are sorted by Gray rank, in which
neighbours differ in few bits, and indexed by a tree: a node holds the bits that
all fingerprints below it share. Two nodes whose shared bits already differ too
often are skipped with everything below them.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.frames import map_arrow, materialize, pick, text_bytes
from fleetlens.llm.graph import components
from fleetlens.session import ship_package

SEED = 42
#: Children of an index node.
FAN = 16
#: A group of more fingerprints than this is divided by further bit blocks.
GROUP_ROWS = 16_384
_ALL = (1 << 64) - 1


def fingerprint(text: bytes, words_per_shingle: int = 3) -> int:
    """The SimHash of all word shingles, repeats included: a bit is set if it is
    set in over half of their hashes. Words are runs without ASCII white space,
    ASCII letters count as lower case; no words give 0."""
    words = text.lower().split()
    if not words:
        return 0
    n = min(words_per_shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED)))
    hashes = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[at:at + 65_536], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Each code's place in the order in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_groups(codes: np.ndarray, max_bits: int) -> np.ndarray:
    """For codes in Gray order, the place of each code's group leader: codes are
    in one group if steps of at most ``max_bits`` differing bits connect them."""
    levels = [(codes, codes)]  # bits that all codes below a node have, bits that any has
    while len(levels[-1][0]) > FAN:
        starts = np.arange(0, len(levels[-1][0]), FAN)
        levels.append((np.bitwise_and.reduceat(levels[-1][0], starts),
                       np.bitwise_or.reduceat(levels[-1][1], starts)))
    leader = np.arange(len(codes))
    top = np.arange(len(levels[-1][0]))
    todo = [(len(levels) - 1, *(x.ravel() for x in np.meshgrid(top, top, indexing="ij")))]
    while todo:
        level, a, b = todo.pop()
        every, some = levels[level]
        keep = a < b if level == 0 else a <= b
        a, b = a[keep], b[keep]
        shared = ~(every[a] ^ some[a]) & ~(every[b] ^ some[b])
        keep = np.bitwise_count((every[a] ^ every[b]) & shared) <= max_bits
        a, b = a[keep], b[keep]
        if level == 0:
            _unite(leader, a, b)
            continue
        size = len(levels[level - 1][0])
        for at in range(0, len(a), 4096):
            below = np.arange(FAN)
            x = (a[at:at + 4096, None, None] * FAN + below[:, None] + 0 * below).ravel()
            y = (b[at:at + 4096, None, None] * FAN + 0 * below[:, None] + below).ravel()
            inside = (x < size) & (y < size)
            todo.append((level - 1, x[inside], y[inside]))
    return leader


def _unite(leader: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of linked places; every leader stays the least of its group."""
    while True:
        x, y = leader[a], leader[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(leader, np.maximum(x, y), np.minimum(x, y))
        while (leader != leader[leader]).any():
            leader[:] = leader[leader]


def _blocks(mask: int, parts: int) -> list[int]:
    """The set bits of ``mask`` in ``parts`` masks of about equal size."""
    bits = [i for i in range(64) if mask >> i & 1]
    return [sum(1 << i for i in chunk.tolist()) for chunk in np.array_split(np.array(bits, int), parts)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _deal(codes: DataFrame, masks: list[int]) -> DataFrame:
    """One copy of each code per mask, with the bits under it as group key."""
    fixed = F.explode(F.array(*(F.lit(_signed(m)).cast("long") for m in masks)))
    dealt = codes.select("node", "code", fixed.alias("fixed"))
    return dealt.withColumn("key", F.col("code").bitwiseAND(F.col("fixed")))


def _grouped(codes: DataFrame, max_bits: int) -> DataFrame:
    """Codes dealt into groups of at most ``GROUP_ROWS`` such that any two within
    ``max_bits`` share a group. Larger groups are dealt again by their free bits
    until so few are free that no larger group is possible."""
    masks = [x | y for x, y in combinations(_blocks(_ALL, max_bits + 2), 2)]
    dealt, done = _deal(codes, masks), None
    while True:
        large = dealt.groupBy("fixed", "key").count().filter(F.col("count") > GROUP_ROWS)
        large = materialize(large.select("fixed", "key"), "large-groups")
        found = [r.fixed & _ALL for r in large.select("fixed").distinct().collect()]
        if not found:
            return dealt if done is None else done.unionByName(dealt)
        small = dealt.join(large, ["fixed", "key"], "left_anti").select(*dealt.columns)
        done = small if done is None else done.unionByName(small)
        again = dealt.join(large, ["fixed", "key"], "left_semi")
        dealt = None
        for mask in found:
            finer = [mask | m for m in _blocks(_ALL & ~mask, max_bits + 1)]
            part = _deal(again.filter(F.col("fixed") == _signed(mask)), finer)
            dealt = part if dealt is None else dealt.unionByName(part)


def near_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` between nodes of ``codes`` (``node``, ``code``; each code
    once) that connect all codes within ``max_bits`` of each other."""
    ship_package(codes.sparkSession)

    def links(batches):
        held: list[np.ndarray] = []
        for batch in batches:
            rows = np.stack([batch[c].to_numpy(zero_copy_only=False)
                             for c in ("fixed", "key", "code", "node")])
            held.append(rows)
            same = (rows[:2] == rows[:2, -1:]).all(axis=0)
            if same.all():  # the group may go on in the next batch
                continue
            cut = rows.shape[1] - np.argmin(same[::-1])
            held[-1], rest = rows[:, :cut], rows[:, cut:]
            yield _links_of(np.concatenate(held, axis=1), max_bits)
            held = [rest]
        if held:
            yield _links_of(np.concatenate(held, axis=1), max_bits)

    dealt = _grouped(codes, max_bits).repartition("fixed", "key").sortWithinPartitions("fixed", "key")
    return dealt.select("fixed", "key", "code", "node").mapInArrow(links, "a long, b long")


def _links_of(rows: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links inside the groups of rows that share ``fixed`` and ``key``."""
    fixed, key, code, node = rows
    new = np.flatnonzero(np.append(True, (fixed[1:] != fixed[:-1]) | (key[1:] != key[:-1])))
    ends = np.append(new[1:], len(key))
    out = [np.empty((2, 0), np.int64)]
    for start, end in zip(new[ends - new > 1].tolist(), ends[ends - new > 1].tolist()):
        codes = code[start:end].view(np.uint64)
        order = np.argsort(gray_rank(codes))
        nodes = node[start:end][order]
        leader = close_groups(codes[order], max_bits)
        led = np.flatnonzero(leader != np.arange(len(leader)))
        out.append(np.stack([nodes[led], nodes[leader[led]]]))
    a, b = np.concatenate(out, axis=1)
    return pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (64 bits as a signed integer) and
    ``component_id`` of every document: the smallest ``doc_id`` reachable over
    fingerprints that differ in at most ``max_bits`` bits.

    NULL, empty and blank texts have fingerprint 0 and are linked like others.
    Repeated rows stay and share their component. A row without ``doc_id`` joins
    the component of its fingerprint but never names one.
    """
    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        codes = [fingerprint(t, words_per_shingle) for t in text_bytes(batch["text"])]
        return pa.record_batch([batch["doc_id"], pa.array(np.array(codes, np.uint64).view(np.int64))],
                               names=["doc_id", "fingerprint"])

    marked = materialize(map_arrow(pick(docs, "doc_id", "text"), rows,
                                   "doc_id long, fingerprint long"), "fingerprints")
    codes = materialize(marked.groupBy(F.col("fingerprint").alias("code"))
                        .agg(F.min("doc_id").alias("node")), "codes")
    roots = components(near_links(codes.filter("node is not null"), max_bits))
    named = codes.join(roots, "node", "left").select(
        F.col("code").alias("fingerprint"), F.coalesce("root", "node").alias("component_id"))
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
