"""How tests read tables with DuckDB and compare results without regard to order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

SOURCE_NAMES = ("lms_loan_daily", "features_financials", "features_attributes", "feature_clickstream")


def duck_views(folder: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder / (name + '.parquet')}')")
    return con


def normalise(value):
    """Floats to ten significant digits, so sums in another order still compare."""
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.10g}")
    return value


def as_bag(rows) -> list[tuple]:
    """Rows as a sorted list of normalised tuples: order-free, repeats kept."""
    return sorted((tuple(normalise(v) for v in row) for row in rows), key=repr)
