"""Comparing result frames as multisets of rows, and locating the test tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import pandas as pd

TABLES = ("shop_orders", "order_customers", "order_items", "order_payments", "order_reviews",
          "products", "sellers", "geolocation", "category_names")


def data_dir(name: str) -> str:
    """A folder of the test tables: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd'."""
    base = Path(os.environ["TEST_DATA_DIR"])
    if name == "odd" and not (base / "odd").exists():
        return str(base.parent / "odd")
    return str(base / name)


def duck_views(folder: str):
    """A DuckDB connection with the raw tables of ``folder`` registered as views."""
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duck_rows(con, sql: str) -> pd.DataFrame:
    """Run SQL in DuckDB; dates come back as date objects, like Spark's."""
    return con.execute(sql).to_arrow_table().to_pandas(date_as_object=True)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (dt.datetime, dt.date)):
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _sort_key(row):
    return tuple((v is None, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.itertuples(index=False)), key=_sort_key)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9,
                     abs_: float = 1e-6, columns: list[str] | None = None) -> None:
    """Equal as multisets of rows; numbers compared with a tolerance."""
    if columns is None:
        assert list(actual.columns) == list(expected.columns)
    cols = columns or list(expected.columns)
    a, e = rows_of(actual[cols]), rows_of(expected[cols])
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        for c, va, ve in zip(cols, ra, re_):
            if isinstance(va, (int, float)) and isinstance(ve, (int, float)) \
                    and not isinstance(va, bool) and not isinstance(ve, bool):
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=abs_), (c, ra, re_)
            elif isinstance(va, dt.datetime) or isinstance(ve, dt.datetime):
                assert va == ve, (c, ra, re_)
            else:
                assert va == ve, (c, ra, re_)
