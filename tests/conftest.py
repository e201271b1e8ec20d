import os
import tempfile

import duckdb
import pytest

from clinarc.session import build_session

TABLES = [
    "raw_patients", "raw_organizations", "raw_providers", "raw_encounters", "raw_conditions",
    "raw_medications", "batch_ledger", "landed_files", "delivery_archives",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="clinarc-tests-")
    session = build_session(
        "clinarc-tests",
        master="local[4]",
        extra={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": os.path.join(scratch, "shared"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    return duck(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd):
    return duck(odd)
