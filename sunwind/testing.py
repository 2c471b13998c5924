"""Helpers to compare a Spark result with SQL run in DuckDB over the same tables.

Used by the test suite.  DuckDB is imported lazily, so the library itself
does not depend on it.
"""

from __future__ import annotations

import datetime as _dt
import math
import os
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame


def duckdb_tables(lake_dir: str, names: Iterable[str]):
    """A DuckDB connection with each table of ``lake_dir`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        path = os.path.join(lake_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(lake_dir: str, sql: str, names: Iterable[str]) -> pd.DataFrame:
    con = duckdb_tables(lake_dir, names)
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _utc_pandas(df: DataFrame) -> pd.DataFrame:
    """Rows as pandas, zoned timestamps shown as UTC wall-clock time."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampType

    zone = df.sparkSession.conf.get("spark.sql.session.timeZone")
    cols = [
        F.to_utc_timestamp(F.col(f.name), zone).alias(f.name)
        if isinstance(f.dataType, TimestampType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols).toPandas()


def _normalise(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (bytes, bytearray)):
        try:
            return _normalise(value.item())
        except (ValueError, AttributeError):
            return value
    if isinstance(value, (bytearray, memoryview)):
        return bytes(value)
    return value


def _rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        row = []
        for v in rec:
            if v is pd.NaT:
                v = None
            elif not isinstance(v, (list, dict, bytes, bytearray)) and pd.isna(v) is True:
                v = None
            row.append(_normalise(v))
        out.append(tuple(row))
    return out


def _key(row: tuple):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, _dt.date) and isinstance(b, _dt.date) and type(a) is not type(b):
        return _as_date(a) == _as_date(b)
    return a == b


def _as_date(v):
    if isinstance(v, _dt.datetime):
        return v.date() if v.time() == _dt.time(0) else v
    return v


def assert_same_rows(
    actual: DataFrame | pd.DataFrame,
    expected: pd.DataFrame,
    rel: float = 1e-9,
    abs_: float = 1e-9,
    columns: list[str] | None = None,
) -> None:
    """Assert both results hold the same multiset of rows (floats compared with tolerance)."""
    actual_pdf = _utc_pandas(actual) if isinstance(actual, DataFrame) else actual
    cols = columns or list(actual_pdf.columns)
    assert list(expected.columns) == list(actual_pdf.columns) or columns, (
        f"columns differ: {list(actual_pdf.columns)} vs {list(expected.columns)}"
    )
    got = sorted(_rows(actual_pdf, cols), key=_key)
    want = sorted(_rows(expected, cols), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            assert _close(a, b, rel, abs_), f"column {c}: {a!r} != {b!r} in {g} vs {w}"
