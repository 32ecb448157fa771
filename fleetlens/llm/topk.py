"""Exact search for the vectors with the largest inner products.

Every task keeps its vectors in one sorted list per dimension and reads all lists
from both ends at once. Vectors met so far are scored in full. No vector still
unseen can score more than the query's product with the values the lists have
reached; once that bound is below the k-th best score, the query is done.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.frames import materialize, pick
from fleetlens.session import ship_package

#: Vectors searched together in a task, and queries sent to the tasks at a time.
BLOCK = 65_536
QUERIES = 65_536
_STEP = 2048


def whole_vectors(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``code``, the components times ``scale`` rounded down. Vectors
    that are NULL or hold NULL or non-finite components are left out."""
    parts = F.col("embedding").cast("array<double>")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return (pick(vectors, "vec_id", "embedding").filter("vec_id is not null")
            .filter(~F.exists(parts, bad))
            .select("vec_id", F.transform(parts, lambda x: F.floor(x * scale)).alias("code")))


def _matrix(codes: list[list[int]], width: int) -> np.ndarray:
    out = np.zeros((len(codes), width), np.int64)
    for i, c in enumerate(codes):
        out[i, :len(c)] = c
    return out


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query places, vector ids and scores of each query's ``k`` best vectors, ties
    to the smaller id, without vectors that have the query's own id."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    n = len(ids)
    by_value = np.argsort(vectors, axis=0, kind="stable")
    values = np.take_along_axis(vectors, by_value, axis=0)
    rank = np.empty_like(by_value)
    np.put_along_axis(rank, by_value, np.arange(n)[:, None], axis=0)
    depth = np.minimum(rank, n - 1 - rank).min(axis=1)  # when a vector is first met
    met = np.argsort(depth, kind="stable")
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0))
    exact = np.float32 if largest * vectors.shape[1] < 2 ** 24 else \
        np.float64 if largest * vectors.shape[1] < 2 ** 53 else np.int64
    held = vectors.astype(exact)
    best = np.full((len(queries), k), -1, np.int64)
    score = np.full((len(queries), k), np.iinfo(np.int64).min, np.int64)
    going = np.arange(len(queries))
    for at in range(0, n, _STEP):
        new = np.sort(met[at:at + _STEP])
        for part in np.array_split(going, max(1, len(going) // 1024)):
            found = (queries[part].astype(exact) @ held[new].T).astype(np.int64)
            found[ids[new] == query_ids[part, None]] = np.iinfo(np.int64).min
            hopeful = np.flatnonzero(found.max(axis=1, initial=np.iinfo(np.int64).min)
                                     >= score[part, -1])
            for i in hopeful.tolist():
                q = part[i]
                good = np.flatnonzero((found[i] >= score[q, -1]) & (found[i] > np.iinfo(np.int64).min))
                all_scores = np.concatenate([score[q], found[i, good]])
                places = np.concatenate([best[q], new[good]])
                top = np.lexsort((places, -all_scores))[:k]
                # an unused place has the least score there is, whose negative is itself
                top = top if (best[q] >= 0).all() else _used_first(all_scores, places, k)
                score[q], best[q] = all_scores[top], places[top]
        if at + _STEP >= n:
            break
        reached = depth[met[at + _STEP]]
        high, low = values[n - 1 - reached], values[reached]
        bound = np.maximum(queries[going] * high, queries[going] * low).sum(axis=1)
        going = going[bound >= score[going, -1]]
        if not len(going):
            break
    q, place = np.nonzero(best >= 0)
    return q, ids[best[q, place]], score[q, place]


def _used_first(scores: np.ndarray, places: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((places, -np.maximum(scores, np.iinfo(np.int64).min + 1), places < 0))[:k]


def top_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every vector of
    ``vectors`` (``vec_id``, ``code``) that ``is_query`` picks: ``query_id``,
    ``rank``, ``vec_id``, ``score``.

    Ties go to the smaller ``vec_id``. Rows with the query's own id take no part;
    other repeated rows do. Shorter and empty vectors are filled up with zeros. Of repeated
    query ids the smallest vector is searched. Queries are sent to the tasks in
    parts of bounded size, each searched against all vectors.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors = materialize(vectors, "vectors")
    queries = materialize(vectors.filter(is_query).groupBy("vec_id").agg(F.min("code").alias("code")),
                          "queries")
    width, n = vectors.agg(F.max(F.size("code")), F.lit(0)).first()[0] or 0, queries.count()
    width = max(width, 1)
    turns = n // QUERIES + 1
    out = None
    for turn in range(turns):
        part = queries if turns == 1 else queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(turns)) == turn)
        rows = part.collect()
        sent = spark.sparkContext.broadcast((np.array([r.vec_id for r in rows], np.int64),
                                             _matrix([r.code for r in rows], width)))
        found = vectors.mapInArrow(_searcher(sent, width, k), "query_id long, vec_id long, score long")
        out = found if out is None else out.unionByName(found)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (out.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _searcher(sent, width: int, k: int):
    def search(batches):
        ids, codes = [], []

        def block():
            query_ids, queries = sent.value
            q, found, score = search_block(np.array(ids, np.int64), _matrix(codes, width),
                                           query_ids, queries, k)
            return pa.record_batch([pa.array(query_ids[q]), pa.array(found), pa.array(score)],
                                   names=["query_id", "vec_id", "score"])

        for batch in batches:
            ids += batch["vec_id"].to_pylist()
            codes += batch["code"].to_pylist()
            if len(ids) >= BLOCK:
                yield block()
                ids.clear()
                codes.clear()
        if ids and len(sent.value[0]):
            yield block()

    return search
