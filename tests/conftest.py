import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from fleetlens.session import build_session
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark = build_session(master="local[8]", app_name="fleetlens-tests", shuffle_partitions=8,
                          extra_conf={"spark.driver.memory": "8g",
                                      "spark.checkpoint.dir": folder})
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    spark.sparkContext.setLogLevel("ERROR")
    yield spark
    spark.stop()


@pytest.fixture()
def scratch():
    """A fresh folder for one test's files."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


KEYED = {"pod_usage": "sample_id", "llm_calls": "call_id", "probe_results": "probe_id",
         "queue_samples": "sample_id"}


@pytest.fixture(scope="session")
def odd_dir():
    """The odd tables, less redelivered copies that tie on ingestion time but
    differ in content: for those no copy is the earliest, so exact
    comparison would depend on an arbitrary choice."""
    import duckdb
    from tests.helpers import TABLES, data_dir
    src = data_dir("odd")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(src, f"{t}.parquet")
        if not os.path.exists(path):
            continue
        query = f"SELECT * FROM read_parquet('{path}')"
        if t in KEYED:
            k = KEYED[t]
            query = (f"SELECT * FROM read_parquet('{path}') t WHERE ({k}, ingested_at) NOT IN ("
                     f"SELECT ({k}, ingested_at) FROM read_parquet('{path}') u GROUP BY ALL "
                     f"HAVING count(DISTINCT u::VARCHAR) > 1)")
        con.execute(f"COPY ({query}) TO '{out}/{t}.parquet' (FORMAT parquet)")
    return out
