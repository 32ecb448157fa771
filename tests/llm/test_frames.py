import time

from pyspark.sql import functions as F

from fleetlens.llm.frames import materialize
from fleetlens.llm.lines import repeated_filter
from tests.llm.helpers import documents


def shuffle_files(spark):
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (blocks.apply(i).getName() for i in range(blocks.length()))
    return {n for n in names if n.startswith("shuffle_")}


def left_by(spark, step):
    """Shuffle files that a step leaves; Spark removes them in the background."""
    before = shuffle_files(spark)
    step()
    for _ in range(50):
        if not (left := shuffle_files(spark) - before):
            break
        time.sleep(0.1)
    return left


def test_stored_steps_leave_no_shuffle_files(spark):
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    assert not left_by(spark, lambda: materialize(counts, "counts"))
    docs = documents(spark, [(1, "one\ntwo"), (2, "two\nthree")])
    assert not left_by(spark, lambda: repeated_filter(docs, 1 << 16))
    before = shuffle_files(spark)
    counts.collect()
    assert shuffle_files(spark) - before
