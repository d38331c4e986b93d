"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import numpy as np
import pandas as pd


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places) if places is not None else v
    if isinstance(v, (np.floating,)):
        return _norm(float(v), places)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x, places)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, places)) for k, x in v.asDict().items())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(spark_df, con, sql: str, places: int | None = 9) -> None:
    """Same column names in order, same multiset of rows (floats rounded to ``places``)."""
    cols, drows = duck_rows(con, sql)
    assert spark_df.columns == cols, f"columns differ:\n spark {spark_df.columns}\n duck  {cols}"
    s = Counter(tuple(_norm(v, places) for v in r) for r in spark_rows(spark_df))
    d = Counter(tuple(_norm(v, places) for v in r) for r in drows)
    if s != d:
        only_s = list((s - d).elements())[:5]
        only_d = list((d - s).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(s.values())} duck {sum(d.values())}\n"
            f" only in spark: {only_s}\n only in duck: {only_d}"
        )
