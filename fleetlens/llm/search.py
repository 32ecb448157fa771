"""Ranked text search: the best documents of a corpus for every text of a query set.

Documents are scored by term frequency, length and rarity, in whole numbers, so that
equal scores are equal everywhere. Each task holds a block of documents as lists of
occurrences by term and works through a query's terms from the rarest on. A document
gets an accumulator only as long as the terms still to come could lift a new one among
the best ``k``; after that, only documents that have one are scored to the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.frames import map_arrow, materialize, pick, text_bytes

#: Bytes of query text sent to the tasks at a time; more text takes more passes.
QUERY_BYTES = 4 << 20
#: Occurrences and documents a task holds at a time.
BLOCK_OCCURRENCES = 4_000_000
BLOCK_DOCUMENTS = 65_536
#: Share of a document's length that counts, in per cent, and how soon repeats of a
#: term stop adding to the score (in tenths).
LENGTH_SHARE = 90
SATURATION = 8

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
               for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return text.translate(_LOWER).split()


def impact(tf: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A term's score in a document before its weight, up to a million."""
    return (10 ** 9 * tf) // (1000 * tf + SATURATION * length)


def weight(documents: int, holding: int) -> int:
    """How much a term counts that ``holding`` of all documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Block:
    """Documents of one task as occurrences sorted by term."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray,
                 found: np.ndarray, tf: np.ndarray, n_terms: int):
        order = np.argsort(found, kind="stable")
        rows = np.repeat(np.arange(len(ids)), sizes)
        self.ids = ids
        self.rows = rows[order]
        self.impacts = impact(tf, lengths[rows])[order]
        self.starts = np.searchsorted(found[order], np.arange(n_terms + 1))
        self.top = np.zeros(n_terms, np.int64)
        held = np.flatnonzero(np.diff(self.starts))
        if len(held):
            self.top[held] = np.maximum.reduceat(self.impacts, self.starts[held])

    def search(self, query: np.ndarray, weights: np.ndarray, k: int,
               least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents that reach ``least``, for a
        query's terms from the rarest on."""
        query = query[(self.top[query] > 0) & (weights[query] > 0)]
        rest = np.cumsum((weights[query] * self.top[query])[::-1])[::-1]
        score = np.zeros(len(self.ids), np.int64)
        creating = True
        for term, bound in zip(query.tolist(), rest.tolist()):
            here = slice(self.starts[term], self.starts[term + 1])
            rows, gain = self.rows[here], weights[term] * self.impacts[here]
            if creating and len(score) > k:
                least = max(least, int(np.partition(score, -k)[-k]))
            creating = creating and bound >= least
            if not creating:
                known = score[rows] > 0
                rows, gain = rows[known], gain[known]
            score[rows] += gain
        return best(self.ids[score >= least], score[score >= least], k)


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        good = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[good], scores[good]
    top = np.lexsort((ids, -scores))[:k]
    return ids[top], scores[top]


def _index(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Per document its number of terms and its occurrences of the vocabulary."""
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        known, sizes, found, counts = vocabulary.value, [], [], []
        for text in text_bytes(batch["text"]):
            words = terms(text)
            held = Counter(words)
            common = [w for w in held if w in known]
            sizes.append(len(words))
            found.append(np.array([known[w] for w in common], np.int32).tobytes())
            counts.append(np.array([held[w] for w in common], np.int32).tobytes())
        return pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()),
                                pa.array(found, pa.binary()), pa.array(counts, pa.binary())],
                               names=["doc_id", "n_terms", "terms", "counts"])

    return map_arrow(docs, count, "doc_id long, n_terms long, terms binary, counts binary")


def _holders(index: DataFrame, n_terms: int) -> np.ndarray:
    """For every term, how many documents hold it."""
    def count(batches):
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(_joined(batch["terms"]), minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], names=["term", "held"])

    out = np.zeros(n_terms, np.int64)
    for row in (index.select("terms").mapInArrow(count, "term long, held long")
                .groupBy("term").agg(F.sum("held").alias("held")).collect()):
        out[row.term] = row.held
    return out


def _joined(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32)


def _blocks(batches, n: int, total: int, n_terms: int) -> Iterator[Block]:
    """Blocks of documents with at least one known term, as large as a task may hold."""
    parts, documents, occurrences = [], 0, 0

    def block() -> Block:
        ids, lengths, sizes, found, tf = (np.concatenate(p) for p in zip(*parts))
        # plain integers: the product can pass 64 bits in a very large corpus
        scaled = [100 - LENGTH_SHARE + LENGTH_SHARE * m * n // total for m in lengths.tolist()]
        return Block(ids, np.array(scaled, np.int64), sizes, found, tf.astype(np.int64), n_terms)

    for batch in batches:
        sizes = np.array([len(t) // 4 for t in batch["terms"].to_pylist()], np.int64)
        parts.append((batch["doc_id"].to_numpy(zero_copy_only=False),
                      batch["n_terms"].to_numpy(zero_copy_only=False), sizes,
                      _joined(batch["terms"]), _joined(batch["counts"])))
        documents, occurrences = documents + len(sizes), occurrences + int(sizes.sum())
        if documents >= BLOCK_DOCUMENTS or occurrences >= BLOCK_OCCURRENCES:
            yield block()
            parts, documents, occurrences = [], 0, 0
    if documents:
        yield block()


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` documents that
    match each query text best.

    Equal scores are ranked by ascending ``doc_id``; documents that score 0 are left out, so
    a query can have fewer rows or none. Of ``queries``, rows with the same ``item_id``
    are one query with the terms of all their texts. NULL and empty texts have no
    terms. Repeated documents are ranked each by itself; documents without an id take no part.
    Queries are sent to the tasks in parts of bounded size, each searched in all documents.
    """
    spark = docs.sparkSession
    docs = pick(docs, "doc_id", "text").filter("doc_id is not null")
    queries = pick(queries, "item_id", "text").filter("text is not null").distinct()
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    turns = size // QUERY_BYTES + 1
    out = None
    for turn in range(turns):
        part = queries.filter(F.pmod(F.xxhash64("item_id"), F.lit(turns)) == turn)
        found = materialize(_search_part(docs, part, k), "search")
        out = found if out is None else out.unionByName(found)
    ranked = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (out.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def _search_part(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The best documents of every task for each of these queries."""
    spark = docs.sparkSession
    items: dict = {}
    for row in queries.collect():
        items.setdefault(row.item_id, set()).update(terms(row.text.encode()))
    vocabulary = {w: i for i, w in enumerate(sorted(set().union(*items.values())))}
    index = materialize(_index(docs, spark.sparkContext.broadcast(vocabulary)), "index")
    n, total = index.filter("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
    held = _holders(index, len(vocabulary))
    weights = np.array([weight(n, int(h)) for h in held], np.int64)
    sought = []
    for words in items.values():
        known = np.array(sorted(vocabulary[w] for w in words), np.int64)
        sought.append(known[np.argsort(held[known], kind="stable")])
    sent = spark.sparkContext.broadcast((sought, weights))

    def run(batches):
        sought, weights = sent.value
        tops = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(sought)
        for block in _blocks(batches, n, total, len(weights)):
            for i, query in enumerate(sought):
                ids, scores = tops[i]
                least = int(scores[-1]) if len(scores) == k else 1
                more, new = block.search(query, weights, k, least)
                tops[i] = best(np.concatenate([ids, more]), np.concatenate([scores, new]), k)
        sizes = [len(ids) for ids, _ in tops]
        if sum(sizes):
            ids, scores = (np.concatenate(part) for part in zip(*tops))
            yield pa.record_batch([pa.array(np.repeat(np.arange(len(tops)), sizes)), pa.array(ids),
                                   pa.array(scores)], names=["item", "doc_id", "score"])

    names = spark.createDataFrame([*enumerate(items)], f"item long, item_id {queries.schema['item_id'].dataType.simpleString()}")
    found = index.filter("octet_length(terms) > 0").mapInArrow(run, "item long, doc_id long, score long")
    return found.join(F.broadcast(names), "item").select("item_id", "doc_id", "score")
