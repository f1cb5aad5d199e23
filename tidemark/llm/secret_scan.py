"""Find secrets in texts: fixed forms, and random strings told apart by Markov models.

Fixed forms are assignments to names like ``password``, access key ids and long hex runs.
Any other long string is judged by two character models, one of random strings and one of
ordinary identifiers. Each is a first-order Markov chain over character classes and letters;
a string is reported when its log-likelihood ratio per character is above a threshold.
Both chains are trained on labelled strings from the corpus: values found by the fixed
forms, and ordinary long words. At most ``TRAINING_STRINGS`` of either are used.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.base import map_texts, saved

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Long strings that mix digits with letters or change case inside; all digits are numbers.
MIXED = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
ORDINARY = re.compile(r"[A-Za-z][A-Za-z_]{9,}")
TRAINING_STRINGS = 20_000
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-."
CODE = {c: i for i, c in enumerate(ALPHABET)}
#: A string is random when it is likelier so by this much per character (natural log).
MARGIN = 0.25

Span = tuple[str, int, int]


def fixed_spans(text: str) -> list[Span]:
    """Spans ``(kind, start, end)`` of the fixed forms, by start and then kind."""
    spans: list[Span] = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        spans += [
            ("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8
        ]
    if "AKIA" in text:
        spans += [("access", m.start(), m.end()) for m in ACCESS.finditer(text)]
    spans += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    return in_order(spans)


def in_order(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _mixed(value: str) -> bool:
    has_digit = any(c.isdigit() for c in value)
    has_letter = any(c.isalpha() for c in value)
    return has_letter and (has_digit or value[1:] not in (value[1:].lower(), value[1:].upper()))


def _scan(texts: Iterable[str]) -> Iterator[tuple]:
    for text in texts:
        fixed = fixed_spans(text)
        taken = [(start, end) for _, start, end in fixed]
        strings = [
            (m[0], m.start(), m.end())
            for m in MIXED.finditer(text)
            if _mixed(m[0]) and not any(s < m.end() and m.start() < e for s, e in taken)
        ]
        found = [ASSIGN.match(text, s)[1] if k == "assign" else text[s:e] for k, s, e in fixed]
        ordinary = ORDINARY.search(text)
        yield (
            [{"kind": k, "start": s, "end": e} for k, s, e in fixed],
            [{"value": v, "start": s, "end": e} for v, s, e in strings],
            found,
            [ordinary[0]] if ordinary else [],
        )


def transition_logs(strings: Iterable[str]) -> np.ndarray:
    """Log-probabilities of each next character, smoothed by one count."""
    counts = np.ones((len(ALPHABET), len(ALPHABET)))
    for value in strings:
        codes = [CODE[c] for c in value if c in CODE]
        np.add.at(counts, (codes[:-1], codes[1:]), 1)
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def random_ratio(value: str, ratios: np.ndarray) -> float:
    """Mean log-likelihood ratio, random against ordinary, of a string's transitions."""
    codes = [CODE[c] for c in value if c in CODE]
    return float(ratios[codes[:-1], codes[1:]].mean()) if len(codes) > 1 else 0.0


def _training_strings(scanned: DataFrame, column: str) -> list[str]:
    strings = scanned.select(F.explode(column).alias("value")).distinct()
    by_hash = strings.orderBy(F.xxhash64("value"), "value").limit(TRAINING_STRINGS)
    return [r["value"] for r in by_hash.select(F.left("value", F.lit(200)).alias("value")).collect()]


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``fixed`` and ``spans``, lists of (kind, start, end).

    Offsets count code points; ends are exclusive. ``spans`` holds the fixed forms and the
    random strings that overlap none of them. Null and empty texts have none. Rows with
    the same id are scanned one by one.
    """
    span = "array<struct<kind:string,start:bigint,end:bigint>>"
    scanned = saved(
        map_texts(
            docs,
            ["doc_id"],
            f"fixed {span}, strings array<struct<value:string,start:bigint,end:bigint>>, "
            "found array<string>, ordinary array<string>",
            _scan,
        ),
        "secret-scan",
    )
    ratios = transition_logs(_training_strings(scanned, "found")) - transition_logs(
        _training_strings(scanned, "ordinary")
    )

    def is_random(rows: pa.Array) -> pa.Array:
        verdicts = [[random_ratio(v, ratios) > MARGIN for v in row] for row in rows.to_pylist()]
        return pa.array(verdicts, pa.list_(pa.bool_()))

    judged = scanned.withColumn(
        "verdicts", F.arrow_udf(is_random, "array<boolean>")(F.col("strings.value"))
    )
    hits = F.transform(
        F.filter(F.arrays_zip("strings", "verdicts"), lambda x: x["verdicts"]),
        lambda x: F.struct(
            F.lit("random").alias("kind"),
            x["strings"]["start"].alias("start"),
            x["strings"]["end"].alias("end"),
        ),
    )
    return judged.select("doc_id", "fixed", F.concat("fixed", hits).alias("spans"))


def span_text(spans: str) -> Column:
    """``kind:start:end`` of each span, comma-joined, by start and then kind."""
    rank = F.array(*[F.lit(k) for k in KINDS])
    ordered = F.array_sort(
        F.transform(
            spans,
            lambda s: F.struct(s["start"], F.array_position(rank, s["kind"]), s["end"], s["kind"]),
        )
    )
    return F.concat_ws(
        ",",
        F.transform(
            ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        ),
    )
