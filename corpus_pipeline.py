"""From raw documents to token ids: a corpus cleaned in five stages.

Each stage is a function ``(spark, docs, tables_dir) -> DataFrame`` over the
documents that the stage before it kept. :func:`run` writes every stage's result
to the cluster's shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import bpe, decontaminate, lines, simhash, toxicity
from fleetlens.llm.frames import materialize, pick, read_table
from fleetlens.llm.jobs import vocabulary
from fleetlens.llm.labels import in_fold

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
OTHERS = ("lang", "source", "n_chars")


def _documents(cleaned: DataFrame) -> DataFrame:
    """The columns of documents, with the length of the text they now have."""
    n_chars = F.coalesce(F.char_length("text").cast("long"), "n_chars")
    return cleaned.withColumn("n_chars", n_chars).select(COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is 0.7 or more."""
    docs = pick(docs, *COLUMNS)
    scores = toxicity.score_toxicity(docs, read_table(spark, tables_dir, "labels"),
                                     in_fold("doc_id", 3, 1), keep=("text", *OTHERS))
    return scores.filter("score < 0.7").select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep lines that ten or more documents hold only where they first occur."""
    return _documents(lines.drop_repeated_lines(docs, keep_first=True, keep=OTHERS))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: one with the smallest ``doc_id``,
    or without any if the whole group has none."""
    rows = materialize(pick(docs, *COLUMNS).withColumn("row", F.monotonically_increasing_id()), "rows")
    groups = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"))
    best = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = (groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc_id"), "row")
            .groupBy("component_id").agg(best.alias("best")).select("best.row"))
    return rows.join(kept, "row", "left_semi").select(COLUMNS)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove benchmark passages, and documents that mostly consist of them."""
    found = decontaminate.find_passages(docs, read_table(spark, tables_dir, "benchmark"), keep=OTHERS)
    return _documents(decontaminate.remove_passages(found))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its very text."""
    return bpe.encode_and_decode(docs, vocabulary("byte_bpe_50k.tiktoken")).select(
        "doc_id", "n_tokens", "token_ids", F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("byte-level BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of the cleaned corpus in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir), "stage")
    return STAGES[-1][1](spark, docs, tables_dir)
