"""Corpus jobs ``(spark, tables_dir) -> DataFrame``: each reads whole tables, runs
one operator with production settings and returns one row per result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import (bpe, decontaminate, language, lines, paragraphs, quality, search, simhash,
                           suffixes, token_store, topk, toxicity, whiten)
from fleetlens.llm.frames import pick, read_table, shared_folder
from fleetlens.llm.labels import in_fold

END_OF_DOCUMENT = 2


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_bytes(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Byte-level token ids of every document and the text they decode to, as
    digests that show whether a vocabulary or library change altered either."""
    ranks_path = ranks_path or vocabulary("byte_bpe_50k.tiktoken")
    decoded = bpe.encode_and_decode(read_table(spark, tables_dir, "documents"), ranks_path)
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def store_tokens(spark: SparkSession, tables_dir: str, path: str | None = None,
                 tokenizer_path: str | None = None) -> DataFrame:
    """Write every document's token ids in ascending ``doc_id`` order as a token
    store, read it back, and report where each document lies and its checksum."""
    path = path or shared_folder(spark, "tokens")
    docs = pick(read_table(spark, tables_dir, "documents"), "doc_id", "text")
    # rows that share an id are in the order of their texts, so that positions never change
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    token_store.write_tokens(ordered, path, encode=bpe.word_rows(
        tokenizer_path or vocabulary("word_bpe_49k.json"), END_OF_DOCUMENT))
    stored = token_store.read_tokens(spark, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document also stands in a benchmark, and in which items."""
    found = decontaminate.find_passages(read_table(spark, tables_dir, "documents"),
                                        read_table(spark, tables_dir, "benchmark"))
    names = F.array_sort(F.col("items").cast("array<string>"))
    return found.select(
        "doc_id", "n_words", decontaminate.hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without lines that ten or more documents hold."""
    kept = lines.drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned without one fifth of the labelled ones,
    on which the scores can be judged."""
    held_out = in_fold("doc_id", 5, 0)
    scores = quality.score_quality(read_table(spark, tables_dir, "documents"),
                                   read_table(spark, tables_dir, "labels"), held_out)
    return _decided(scores, held_out, 0.3)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned without one third of the labelled ones,
    on which the scores can be judged."""
    held_out = in_fold("doc_id", 3, 1)
    scores = toxicity.score_toxicity(read_table(spark, tables_dir, "documents"),
                                     read_table(spark, tables_dir, "labels"), held_out)
    return _decided(scores, held_out, 0.7)


def _decided(scores: DataFrame, held_out: Column, least: float) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth embedding with all others."""
    vectors = topk.whole_vectors(read_table(spark, tables_dir, "embeddings"))
    return topk.top_products(vectors, F.col("vec_id") % 20 == 0, 20)


def repeated_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the paragraphs that repeat earlier ones, exactly or nearly."""
    found = paragraphs.near_paragraphs(read_table(spark, tables_dir, "documents"))
    return paragraphs.repeats_by_document(found)


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings that earlier documents hold."""
    kept = suffixes.remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to see what a model may
    have read about it."""
    found = search.search(read_table(spark, tables_dir, "documents"),
                          read_table(spark, tables_dir, "benchmark"))
    return found.select("item_id", "rank", "doc_id", "score")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned without one quarter of them, on which the
    predictions can be judged."""
    held_out = in_fold("doc_id", 4, 2)
    found = language.detect_languages(read_table(spark, tables_dir, "documents"), held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along its 32 leading principal components at unit variance.
    ``deviation`` is NULL where it exceeds a 64-bit integer."""
    vectors = topk.whole_vectors(read_table(spark, tables_dir, "embeddings"))
    moved = vectors.withColumn("code", F.transform("code", lambda x: x + 1_000_000))
    return whiten.whiten(moved).withColumn("deviation", F.col("deviation").try_cast("bigint"))
