"""Helpers shared by the corpus operators: exact column selection, Arrow batches
of bounded size, and tables kept in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import ensure_checkpoint_dir, ship_package

#: Rows a Python task handles at a time, so that memory follows the texts and
#: not the number of rows Spark sends at once.
ROWS_AT_ONCE = 500
PORTION_BYTES = 1 << 16

_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One corpus table of ``tables_dir``, stored as ``<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def pick(df: DataFrame, *names: str) -> DataFrame:
    """The named columns alone, also where other columns differ only in case."""
    places = [df.columns.index(n) for n in names]
    plain = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    return plain.select(*(F.col(f"c{i}").alias(n) for i, n in zip(places, names)))


def small_batches(batches: Iterable[pa.RecordBatch],
                  rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def text_bytes(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes; NULL reads as empty."""
    return [b or b"" for b in column.cast(pa.binary()).to_pylist()]


def portions(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """The texts in lists of about ``PORTION_BYTES``, or of one longer text, each with the
    number of its first text. Texts are mostly short, so arrays are made for many at once."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > PORTION_BYTES:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(text)
    if texts:
        yield first, texts[first:]


def map_arrow(df: DataFrame, rows: Callable[[pa.RecordBatch], pa.RecordBatch],
              schema: str, rows_at_once: int = ROWS_AT_ONCE) -> DataFrame:
    """``rows`` applied to every small batch of ``df`` inside the tasks."""
    ship_package(df.sparkSession)

    def run(batches):
        for batch in small_batches(batches, rows_at_once):
            yield rows(batch)

    return df.mapInArrow(run, schema)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path in the folder that the driver and all executors share."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that are made and run inside remove their shuffle files when they end.
    Otherwise these stay until the driver happens to collect its garbage, and those of
    several steps fill the disks together. For queries that run once."""
    before = spark.conf.get(_REMOVE_SHUFFLES, "false")
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_REMOVE_SHUFFLES, before)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later
    steps neither repeat its work nor depend on the executor that did it."""
    path = shared_folder(df.sparkSession, name)
    with brief_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def typed(df: DataFrame, names: Iterable[str]) -> str:
    """The named columns with their types, each followed by a comma, for a schema."""
    return "".join(f"`{n}` {df.schema[n].dataType.simpleString()}, " for n in names)
