"""Compare a Spark DataFrame with a DuckDB result as unordered multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) if v == v else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, int):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 for x in row)


def rows_of(records, digits):
    return sorted((tuple(_norm(v, digits) for v in r) for r in records), key=_key)


def assert_same_rows(spark_df, duck_rel, digits: int = 6, float_tol: float = 1e-6):
    """Equal column names and equal row multisets (floats compared with a tolerance)."""
    duck_cols = [d[0] for d in duck_rel.description]
    assert list(spark_df.columns) == duck_cols, f"columns differ: {spark_df.columns} vs {duck_cols}"
    got = rows_of([tuple(r) for r in spark_df.collect()], 12)
    want = rows_of(duck_rel.fetchall(), 12)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for col, a, b in zip(duck_cols, g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or a == b, f"{col}: {a!r} vs {b!r}\n{g}\n{w}"
                if a is not None:
                    assert math.isclose(a, b, rel_tol=float_tol, abs_tol=float_tol), f"{col}: {a!r} vs {b!r}\n{g}\n{w}"
            elif isinstance(a, tuple) and isinstance(b, tuple):
                assert a == b, f"{col}: {a!r} vs {b!r}"
            else:
                assert a == b, f"{col}: {a!r} vs {b!r}\n{g}\n{w}"
