"""Batch completion of prompt tables on Spark.

``mapInPandas`` streams each task's prompts as Arrow batches. The backend is
created once per task by the caller's factory (loading a model once, not per
row) and receives lists of ``batch_size`` prompts. Every prompt gets a row:
completion text and token counts, or an error that names what went wrong.

``run_batch_inference`` makes a run restartable: it skips prompt ids already
present in the output folder and appends only new results, so a stopped run
resumes where it left off and never writes an id twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import ship_package

RESULT_SCHEMA = ("id bigint, model string, completion string, prompt_tokens bigint, "
                 "completion_tokens bigint, error string")


class Backend(Protocol):
    def complete(self, model: str, prompts: list[str]) -> list[tuple[str, int, int]]:
        """(completion, prompt tokens, completion tokens) for each prompt."""


def _complete_batches(factory: Callable[[], Backend], batch_size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        backend = None
        for pdf in batches:
            if backend is None:
                backend = factory()
            for start in range(0, len(pdf), batch_size):
                chunk = pdf.iloc[start:start + batch_size]
                rows = {}
                try:
                    results = _by_model(backend, chunk)
                    errors = [None] * len(chunk)
                except Exception:
                    # a failed batch is retried prompt by prompt to find the bad rows
                    results, errors = _one_by_one(backend, chunk)
                rows["completion"] = [r[0] if r else None for r in results]
                rows["prompt_tokens"] = [r[1] if r else None for r in results]
                rows["completion_tokens"] = [r[2] if r else None for r in results]
                rows["error"] = errors if any(errors) else [None] * len(chunk)
                yield pd.DataFrame({
                    "id": chunk["id"].to_numpy(), "model": chunk["model"].to_numpy(),
                    "completion": rows["completion"],
                    "prompt_tokens": pd.array(rows["prompt_tokens"], dtype="Int64"),
                    "completion_tokens": pd.array(rows["completion_tokens"], dtype="Int64"),
                    "error": rows["error"]})
    return run


def _by_model(backend: Backend, chunk: pd.DataFrame) -> list:
    out: list = [None] * len(chunk)
    positions = {m: [i for i, x in enumerate(chunk["model"]) if x == m] for m in set(chunk["model"])}
    for model, idx in positions.items():
        answers = backend.complete(model, [chunk["prompt"].iloc[i] for i in idx])
        if len(answers) != len(idx):
            raise ValueError(f"backend returned {len(answers)} results for {len(idx)} prompts")
        for i, a in zip(idx, answers):
            out[i] = a
    return out


def _one_by_one(backend: Backend, chunk: pd.DataFrame) -> tuple[list, list]:
    results, errors = [], []
    for model, prompt in zip(chunk["model"], chunk["prompt"]):
        try:
            results.append(backend.complete(model, [prompt])[0])
            errors.append(None)
        except Exception as exc:
            results.append(None)
            errors.append(f"{type(exc).__name__}: {exc}")
    return results, errors


def batch_complete(prompts: DataFrame, factory: Callable[[], Backend], batch_size: int = 32,
                   partitions: int | None = None) -> DataFrame:
    """Completions of ``prompts`` (id, model, prompt) with a per-row error.

    ``partitions`` spreads the prompts evenly over that many tasks, so the
    number of model copies loaded at once is under the caller's control.
    """
    ship_package(prompts.sparkSession)
    p = prompts.select("id", "model", "prompt")
    if partitions:
        p = p.repartition(partitions, "id")
    return p.mapInPandas(_complete_batches(factory, batch_size), RESULT_SCHEMA)


def user_prompts(conversations: DataFrame, model: str = "small") -> DataFrame:
    """The user turns of conversations as prompts, one id per distinct
    (conversation, turn, text): a hash of all three."""
    u = conversations.filter(F.col("role") == "user").filter(F.col("text").isNotNull())
    whole = F.to_json(F.struct("conv_id", "turn", "text"), {"ignoreNullFields": "false"})
    return u.select("conv_id", "turn", "text").distinct().select(
        F.xxhash64(whole).alias("id"), F.lit(model).alias("model"), F.col("text").alias("prompt"))


def run_batch_inference(spark: SparkSession, prompts: DataFrame, factory: Callable[[], Backend],
                        output: str, batch_size: int = 32,
                        partitions: int | None = None) -> DataFrame:
    """Complete the prompts not yet in ``output`` and append their results.

    Results are committed per write, so after a stop the next run only does
    the prompts whose results were not committed.
    """
    try:
        done = spark.read.schema(RESULT_SCHEMA).parquet(output).select("id")
        todo = prompts.join(done, "id", "left_anti")
    except AnalysisException:
        todo = prompts
    batch_complete(todo, factory, batch_size, partitions).write.mode("append").parquet(output)
    return spark.read.schema(RESULT_SCHEMA).parquet(output)
