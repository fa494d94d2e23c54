import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from tallyloom.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyloom-ckpt-"))
    return session


_DUCK = {}


def duck_for(name: str):
    """A DuckDB connection with every table of one data folder as a view."""
    if name not in _DUCK:
        con = duckdb.connect()
        folder = tables_dir(name)
        for f in sorted(os.listdir(folder)):
            if f.endswith(".parquet"):
                con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
        _DUCK[name] = con
    return _DUCK[name]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tallyloom-test-")
