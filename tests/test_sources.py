"""Raw CSV text parsing and URL ingestion."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tidemark.sources import csv_text


def py_lines(content: str) -> list[str]:
    """Reference reading of the line rules, in plain Python."""
    if content.startswith("﻿"):
        content = content[1:]
    out = []
    for ln in content.split("\n"):
        if ln.endswith("\r"):
            ln = ln[:-1]
        if ln.strip(" ") != "":
            out.append(ln)
    return out


def py_fields(line: str) -> list[str]:
    """Reference field split: commas outside double quotes, surrounding quotes removed."""
    res, cur, quoted = [], "", False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur += ch
        elif ch == "," and not quoted:
            res.append(cur)
            cur = ""
        else:
            cur += ch
    res.append(cur)
    return [f[1:-1] if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in res]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_ragged_lines_match_reference_reading(spark, size):
    from landing_data import data_root

    path = os.path.join(data_root(), size, "csv_files.parquet")
    files = spark.read.parquet(path)
    got = sorted(tuple(r) for r in csv_text.ragged_lines(files).collect())
    expected = []
    for fid, content in duckdb.sql(f"SELECT file_id, content FROM '{path}'").fetchall():
        lines = py_lines(content)
        if not lines:
            continue
        width = len(py_fields(lines[0]))
        for i, ln in enumerate(lines[1:]):
            if len(py_fields(ln)) != width:
                expected.append((fid, i + 2, len(py_fields(ln)), width))
    assert got == sorted(expected)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_price_rows_match_reference_reading(spark, size):
    from landing_data import data_root

    path = os.path.join(data_root(), size, "csv_files.parquet")
    files = spark.read.parquet(path)
    got = {(r["file_id"], r["line_no"]): r["feed"] for r in csv_text.price_rows(files).collect()}
    expected = {}
    for fid, p, content in duckdb.sql(f"SELECT file_id, path, content FROM '{path}'").fetchall():
        if not (p.startswith("landing/gas/") or p.startswith("landing/gold/")):
            continue
        lines = py_lines(content)
        if not lines:
            continue
        head = [h.strip(" ") for h in py_fields(lines[0])]
        if "Date" in head and "Price" in head:
            for i in range(1, len(lines)):
                expected[(fid, i + 1)] = p.split("/")[1]
    assert got == expected


# Made-up file contents for the test: a byte-order mark, CRLF line ends, a quoted field
# with a comma, blank lines, a short line, a header-only file and an empty file.
FILES = [
    (1, 10, "landing/gas/2020/01/01/a.csv",
     "﻿Date,Price,Flag,Note\r\n2020-01-02,1.5,true,\"a, b\"\r\n\r\n2020-01-03,NaN,FALSE,x\r\n2020-01,2,true\r\n"),
    (2, 11, "landing/gold/2020/01/01/b.csv", "Date,Price\n2020-01,7\n2020-02-01 10:00:00,8\n\n"),
    (3, 12, "landing/gold/2020/01/02/c.csv", "Date,Price\n"),
    (4, 13, "landing/vix/2020/01/01/d.csv", ""),
    (5, 14, "landing/listings/2020/01/01/e.csv", "Symbol,IPO Year\nAAA,99999999999\nBBB,1\n"),
]


def made_up_files(spark):
    return spark.createDataFrame(FILES, "file_id long, fetch_id long, path string, content string")


def test_column_types(spark):
    got = {(r["file_id"], r["column_name"]): r["inferred_type"]
           for r in csv_text.infer_column_types(made_up_files(spark)).collect()}
    assert got == {
        (1, "Date"): "timestamp",
        (1, "Price"): "double",
        (1, "Flag"): "boolean",
        (1, "Note"): "string",
        (2, "Date"): "timestamp",
        (2, "Price"): "int",
        (3, "Date"): "string",
        (3, "Price"): "string",
        (5, "Symbol"): "string",
        (5, "IPO Year"): "bigint",
    }


def test_lines_and_prices_of_made_up_files(spark):
    files = made_up_files(spark)
    ragged = [tuple(r) for r in csv_text.ragged_lines(files).collect()]
    assert ragged == [(1, 4, 3, 4)]
    rows = sorted((r["file_id"], r["line_no"], r["feed"], str(r["date"]), r["price"])
                  for r in csv_text.price_rows(files).collect())
    assert rows[0] == (1, 2, "gas", "2020-01-02", 1.5)
    assert rows[2] == (1, 4, "gas", "2020-01-01", 2.0)
    assert rows[3:] == [(2, 2, "gold", "2020-01-01", 7.0), (2, 3, "gold", "2020-02-01", 8.0)]


def test_quotes_hide_commas_from_where_they_open(spark):
    from tidemark.sources.csv_text import split_fields

    many = ",".join(f'"a,{i}"' for i in range(5000))
    rows = [('a,b,12" pipe,c',), ('"x,y",,z',), (many,)]
    lines = spark.createDataFrame(rows, "line string")
    got = [r[0] for r in lines.select(split_fields(F.col("line"))).collect()]
    assert got[:2] == [["a", "b", '12" pipe,c'], ["x,y", "", "z"]]
    assert got[2] == [f"a,{i}" for i in range(5000)]
