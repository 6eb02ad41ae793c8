"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_frame(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(base):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{base}/{name}')")
    return con.sql(sql).to_arrow_table().to_pandas(date_as_object=True)


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}") + 0.0
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if v is pd.NaT:
        return None
    return v


def rows(frame: pd.DataFrame, digits: int = 9) -> list[tuple]:
    out = []
    for rec in frame.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, (list, tuple)) and not hasattr(v, "tolist")
                                         and pd.isna(v)) else v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, x if isinstance(x, float) else 0.0, str(x)) for x in r))


def assert_same(spark_df, base: str, sql: str, digits: int = 9, tolerance: float = 1e-6,
                rounded: frozenset[str] = frozenset()) -> None:
    """Compare row multisets; columns must match by name and order.

    Sums taken in another order can put a mean on the other side of a midpoint. So values of the
    ``rounded`` columns, which have two decimals, may differ by 0.01 in one row of a thousand.
    """
    expected = duckdb_frame(base, sql)
    actual = spark_df.toPandas()
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = rows(actual, digits), rows(expected, digits)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    exact, slack = [0.0] * len(expected.columns), [0.01 * (c in rounded) for c in expected.columns]
    other = [(x, y) for x, y in zip(a, e) if not _close(x, y, tolerance, exact)]
    bad = [(x, y) for x, y in other if not _close(x, y, tolerance, slack)]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
    assert len(other) <= max(1, len(e) // 1000), f"{len(other)} rows rounded otherwise, first: {other[:3]}"


def _close(x: tuple, y: tuple, tolerance: float, slack: list[float]) -> bool:
    for u, v, more in zip(x, y, slack):
        if isinstance(u, float) and isinstance(v, float):
            if abs(u - v) > max(tolerance * max(1.0, abs(u), abs(v)), more + 1e-9):
                return False
        elif u != v:
            return False
    return True
