"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

import duckdb
import pandas as pd

TABLES = [
    "households", "persons", "unit_month", "person_month", "property_sales", "postcodes",
    "constituencies", "household_census", "uk_hexes", "uk_boundaries", "district_shapes", "hex_shapes",
]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _same(a, b, rel: float, abs_: float) -> bool:
    na = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NA or a is pd.NaT
    nb = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NA or b is pd.NaT
    if na or nb:
        return na and nb
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_frames_match(
    got: pd.DataFrame,
    want: pd.DataFrame,
    key: Sequence[str] | None,
    rel: float = 1e-9,
    abs_: float = 1e-6,
) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(got.columns)
    if key:
        got = got.sort_values(list(key), na_position="last").reset_index(drop=True)
        want = want.sort_values(list(key), na_position="last").reset_index(drop=True)
    bad = []
    for i in range(len(got)):
        for c in cols:
            a, b = got.at[i, c], want.at[i, c]
            a = a.item() if hasattr(a, "item") else a
            b = b.item() if hasattr(b, "item") else b
            if not _same(a, b, rel, abs_):
                bad.append((i, c, a, b))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"


def spark_pdf(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)
