"""Comparison helpers shared by the tests."""

from __future__ import annotations

import glob
import json
import math
import os

import duckdb
import pandas as pd


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_frame(sf_dir: str, sql: str) -> pd.DataFrame:
    return duck(sf_dir).sql(sql).to_arrow_table().to_pandas(date_as_object=True)


def norm(v, digits: int = 6):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, digits)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return norm(v.item(), digits)
        except (ValueError, AttributeError):
            return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, str) and v.startswith("["):
        try:
            return frozen(json.loads(v), digits)
        except ValueError:
            return v
    return v


def frozen(v, digits: int = 6):
    """Parsed JSON as nested tuples, numbers rounded, for tolerant comparison."""
    if isinstance(v, list):
        return tuple(frozen(x, digits) for x in v)
    return norm(v, digits)


def rows(df: pd.DataFrame, cols: list[str] | None = None) -> list[tuple]:
    cols = cols or list(df.columns)
    out = [tuple(norm(v) for v in rec) for rec in df[cols].itertuples(index=False, name=None)]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert sorted(actual.columns) == sorted(expected.columns)
    cols = list(actual.columns)
    a, b = rows(actual, cols), rows(expected, cols)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, f"{len(diff)} rows differ, e.g. {diff[:3]}"
