"""Shared fixtures: one local Spark session and the landed test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd
import pytest

from barsignals.session import local_session

LANDED_TABLES = ["bar_feed", "fetch_batches", "vendor_payloads", "instruments",
                 "signal_log", "prediction_log", "model_registry"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="barsignals-tests-")
    session = local_session(
        "barsignals-tests", cores=4, shuffle_partitions=4,
        extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
               "spark.barsignals.store": os.path.join(scratch, "store"),
               "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return data_dir("sf0.01")


def duck(directory: str, sql: str) -> pd.DataFrame:
    """Run a DuckDB statement with the landed tables registered as views."""
    con = duckdb.connect()
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{directory}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _plain(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def frame(df) -> pd.DataFrame:
    """A Spark DataFrame as pandas with decimals as floats."""
    pdf = df.toPandas()
    for c in pdf.columns:
        if pdf[c].dtype == object:
            pdf[c] = pdf[c].map(_plain)
    return pdf


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str],
                rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Equal row sets on ``keys``, values equal (numbers within tolerance)."""
    expected = expected[list(actual.columns)]
    for c in expected.columns:
        if expected[c].dtype == object:
            expected[c] = expected[c].map(_plain)
    a = actual.sort_values(keys).reset_index(drop=True)
    b = expected.sort_values(keys).reset_index(drop=True)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    for c in a.columns:
        x, y = a[c], b[c]
        numeric = pd.api.types.is_numeric_dtype(x) or pd.api.types.is_numeric_dtype(y)
        if numeric and not pd.api.types.is_bool_dtype(x):
            xx = pd.to_numeric(x, errors="coerce").astype(float)
            yy = pd.to_numeric(y, errors="coerce").astype(float)
            bad = ~np.isclose(xx, yy, rtol=rtol, atol=atol, equal_nan=True)
        else:
            xs = x.map(lambda v: v.date() if isinstance(v, dt.datetime) and c in ("date",) else v)
            ys = y.map(lambda v: v.date() if isinstance(v, dt.datetime) and c in ("date",) else v)
            bad = ~((xs == ys) | (xs.isna() & ys.isna()))
        assert not bad.any(), f"column {c}: {pd.concat([a[keys], x, y], axis=1)[bad].head()}"


def daily_frame(spark, rows):
    """Daily bars from (ticker, date, open, high, low, close, volume) tuples."""
    schema = ("ticker string, date date, open decimal(10,2), high decimal(10,2), "
              "low decimal(10,2), close decimal(10,2), volume bigint")
    data = [(t, dt.date.fromisoformat(d), *[Decimal(str(p)) for p in ps], v)
            for t, d, *ps, v in rows]
    return spark.createDataFrame(data, schema)
