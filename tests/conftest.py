import os

import duckdb
import pytest

from tillcraft.config import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


def duck(data_dir: str, sql: str) -> list[tuple]:
    """Run a statement in DuckDB over the input tables registered as views."""
    con = duckdb.connect()
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{os.path.join(data_dir, name)}'")
    return con.sql(sql).fetchall()


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def same_rows(left, right) -> bool:
    """Equal as multisets of rows."""
    return sorted(map(tuple, left), key=_sort_key) == sorted(map(tuple, right), key=_sort_key)
