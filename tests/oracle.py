"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os
import duckdb

TABLES = ["gas_quotes", "vix_daily", "gold_prices", "listings", "feed_fetches", "csv_files"]


SPARK_TO_DUCKDB = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "boolean": "BOOLEAN",
    "array<string>": "VARCHAR[]",
}


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), [str(t) for t in rel.types], rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6) if abs(v) < 1e6 else float(f"{v:.10g}"))
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return ("t", str(v))
    return ("v", v)


def _key(row):
    return tuple((x is None, _norm(x) if x is not None else ("",)) for x in row)


def assert_same(spark_df, data_dir: str, sql: str, rel_tol: float = 1e-9) -> int:
    """Spark rows equal DuckDB rows as multisets (floats within tolerance); return count."""
    cols, types, expected = duck_rows(data_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (
        spark_df.columns,
        cols,
    )
    got_types = [
        SPARK_TO_DUCKDB.get(f.dataType.simpleString(), f.dataType.simpleString())
        for f in spark_df.schema.fields
    ]
    assert got_types == types, (got_types, types)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, (float, int)) and b is not None:
                if math.isnan(a):
                    assert isinstance(b, float) and math.isnan(b), (g, e)
                else:
                    assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-9), (g, e)
            elif hasattr(a, "isoformat") and hasattr(b, "isoformat"):
                assert str(a)[:19] == str(b)[:19], (g, e)
            else:
                assert a == b, (g, e)
    return len(got)
