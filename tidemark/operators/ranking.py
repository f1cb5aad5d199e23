"""Ordering helpers for "latest version wins" choices.

Spark orders NaN above every number. Nulls need an explicit rule, so a ranked value is a
pair ``(is not null, value)``: any present value beats a missing one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_low(c: str | Column) -> list[Column]:
    """Fields that rank ``c`` with null lowest (NaN stays highest)."""
    x = F.col(c) if isinstance(c, str) else c
    return [x.isNotNull(), x]


def rank_struct(*parts: str | Column | list[Column]) -> Column:
    """A struct whose natural order is the lexicographic order of ``parts``."""
    fields: list[Column] = []
    for p in parts:
        if isinstance(p, list):
            fields.extend(p)
        else:
            fields.append(F.col(p) if isinstance(p, str) else p)
    return F.struct(*[f.alias(f"k{i}") for i, f in enumerate(fields)])
