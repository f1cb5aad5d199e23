"""Number and date parsing against plain-Python readings of the same rules, on many
random strings (built here with a fixed seed)."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

from tidemark.functions.parse import parse_date, parse_double

DECIMAL = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
WS = " \t\n\r\f\v"


def py_double(text):
    if text is None:
        return None
    t = text.strip(WS)
    if DECIMAL.fullmatch(t):
        return float(t)
    if re.fullmatch(r"[+-]?nan", t, re.I):
        return math.nan
    if re.fullmatch(r"\+?infinity", t, re.I):
        return math.inf
    if re.fullmatch(r"-infinity", t, re.I):
        return -math.inf
    return None


def py_date(text):
    if text is None:
        return None
    m = re.match(r"([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?(?:[ T]|$)", text.strip(WS))
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2) or 1), int(m.group(3) or 1))
    except ValueError:
        return None


def random_texts(alphabet: str, n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        out.append("".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9))))
    return out


def test_parse_double_matches_reference(spark):
    texts = random_texts("0123456789+-.eE naNIfity$,", 3000, 1) + ["NaN", "-Infinity", " 1e3 "]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r["x"] for r in df.select(parse_double("v").alias("x")).collect()]
    for t, g in zip(texts, got):
        e = py_double(t)
        if e is None:
            assert g is None, t
        elif math.isnan(e):
            assert g is not None and math.isnan(g), t
        else:
            assert g == e, t


def test_parse_date_matches_reference(spark):
    texts = random_texts("0123456789-- T:x", 3000, 2) + [
        "2020-02-29", "2021-02-29", "1999-12-31T23:59:59", " 2020-1-1 ",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r["x"] for r in df.select(parse_date("v").alias("x")).collect()]
    for t, g in zip(texts, got):
        e = py_date(t)
        # Years before 1583 follow Spark's proleptic Gregorian calendar, like Python's.
        assert g == e, t
