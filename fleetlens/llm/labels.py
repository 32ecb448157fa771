"""Bounded samples of labelled documents for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.frames import pick


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` fixed parts of all documents."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, held_out: Column,
                    most: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of at most ``most`` labelled
    documents outside ``held_out``, picked by a hash of their id. Of repeated
    labels the largest counts; rows without label, id or text are left out.
    The picked ids, ``most`` at the most, are sent to every task."""
    known = (pick(labels, "doc_id", label).filter(~held_out).groupBy("doc_id")
             .agg(F.max(label).cast("int").alias("label")).filter("label is not null and doc_id is not null")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    texts = pick(docs, "doc_id", "text").filter("text is not null")
    return texts.join(F.broadcast(known), "doc_id")
