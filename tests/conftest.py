"""Shared fixtures: a local Spark session, the stored tables and a SQL engine over them.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["labelled_sales", "unlabelled_sales", "sales_csv_lines", "sales_corrections",
          "outlet_registry", "forest_nodes", "search_space"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[8]").appName("shelfcast-tests")
               .config("spark.driver.memory", "8g")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    if not session.sparkContext.getCheckpointDir() and not session.conf.get(
            "spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def sql_engine(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    return v


def _close(a, b, rel=1e-6, abs_=1e-6):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, sql: str, base_dir: str, key: list[str] | None = None,
                     rel: float = 1e-6):
    """Compare a Spark result with the SQL statement's rows, ignoring row order."""
    got = [tuple(r) for r in spark_df.collect()]
    con = sql_engine(base_dir)
    cur = con.execute(sql)
    want = [tuple(r) for r in cur.fetchall()]
    cols = spark_df.columns
    sql_cols = [d[0] for d in cur.description]
    assert cols == sql_cols, (cols, sql_cols)
    assert len(got) == len(want), (len(got), len(want))
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))

    def sort_key(r):
        return tuple((x is None, str(_norm(x))) for x in (r[i] for i in idx))

    got.sort(key=sort_key)
    want.sort(key=sort_key)
    for g, w in zip(got, want):
        assert all(_close(a, b, rel) for a, b in zip(g, w)), (g, w)
