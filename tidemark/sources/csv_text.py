"""Parse raw CSV downloads stored as text (``csv_files.content``) with Spark SQL only.

A file's text is cut into lines at line feeds, a trailing carriage return is dropped, a
leading byte-order mark is removed and blank lines are skipped; the first kept line is
the header. Fields split at commas outside double quotes, and surrounding quotes are
removed. All of this is array functions on one row per file (no UDF, no window), then a
``posexplode`` to one row per line, so files parse independently on any executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parse import (
    DECIMAL_PATTERN,
    INFINITY_PATTERN,
    NAN_PATTERN,
    NEG_INFINITY_PATTERN,
    parse_date,
    parse_double,
)
from tidemark.operators.ordered import with_last_known

# Stands for a comma outside double quotes while a line is split.
FIELD_END = "\u0000"
BOM = "\ufeff"


def kept_lines(content: Column) -> Column:
    """Array of the file's non-blank lines, without the carriage returns and the BOM."""
    text = F.regexp_replace(content, f"^{BOM}", "")
    lines = F.transform(F.split(text, "\n"), lambda ln: F.regexp_replace(ln, "\r$", ""))
    return F.filter(lines, lambda ln: F.trim(ln) != "")


def split_fields(line: Column) -> Column:
    """Fields of one line, split at commas outside double quotes; surrounding quotes removed.

    Every second piece between quotes lies outside them, so only its commas end a field.
    """
    outside = F.transform(
        F.split(line, '"'),
        lambda piece, i: F.when(
            i % 2 == 0, F.replace(piece, F.lit(","), F.lit(FIELD_END))
        ).otherwise(piece),
    )
    return F.transform(
        F.split(F.array_join(outside, '"'), FIELD_END), lambda f: F.regexp_replace(f, r'^"(.*)"$', "$1")
    )


def file_lines(files: DataFrame) -> DataFrame:
    """One row per kept data line: ``file_id``, ``path``, ``line_no`` (header = 1),
    ``header`` (trimmed header fields) and ``fields``."""
    with_lines = files.select("file_id", "path", kept_lines(F.col("content")).alias("_lines"))
    with_header = with_lines.where(F.size("_lines") > 0).select(
        "file_id",
        "path",
        F.transform(split_fields(F.get("_lines", 0)), lambda f: F.trim(f)).alias("header"),
        F.slice("_lines", 2, F.size("_lines")).alias("_data"),
    )
    exploded = with_header.select(
        "file_id", "path", "header", F.posexplode("_data").alias("_pos", "_line")
    )
    return exploded.select(
        "file_id",
        "path",
        (F.col("_pos") + 2).cast("int").alias("line_no"),
        "header",
        split_fields(F.col("_line")).alias("fields"),
    )


def header_fields(files: DataFrame) -> DataFrame:
    """One row per file and header field: ``file_id``, ``position`` (from 1), ``column_name``."""
    with_lines = files.select("file_id", kept_lines(F.col("content")).alias("_lines"))
    heads = with_lines.where(F.size("_lines") > 0).select(
        "file_id", F.posexplode(split_fields(F.get("_lines", 0))).alias("_pos", "_name")
    )
    return heads.select(
        "file_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.trim("_name").alias("column_name"),
    )


def header_changes(files: DataFrame) -> DataFrame:
    """Files whose column names differ from those of the feed's previous file, by path.

    ``added`` and ``removed`` list the names that only one of the two has; ``is_reordered``
    tells whether the names that both have stand in another order. Files without any line
    are passed over.
    """
    first = F.get(kept_lines(F.col("content")), 0)
    heads = files.select(
        "file_id",
        F.split("path", "/")[1].alias("feed"),
        "path",
        F.transform(split_fields(first), lambda name: F.trim(name)).alias("header"),
    ).where(F.col("header").isNotNull())
    own = F.struct("file_id", "header")
    pairs = with_last_known(heads, ["feed"], ["path", "file_id"], own, "previous")
    old, new = F.col("previous.header"), F.col("header")
    shared = lambda names, others: F.array_distinct(F.filter(names, lambda n: F.array_contains(others, n)))
    return pairs.where(F.col("previous").isNotNull() & (old != new)).select(
        "file_id",
        "feed",
        F.col("previous.file_id").alias("previous_file_id"),
        F.array_sort(F.array_except(new, old)).alias("added"),
        F.array_sort(F.array_except(old, new)).alias("removed"),
        (shared(new, old) != shared(old, new)).alias("is_reordered"),
    )


def ragged_lines(files: DataFrame) -> DataFrame:
    """Data lines whose field count differs from the header's."""
    lines = file_lines(files)
    return lines.select(
        "file_id",
        "line_no",
        F.size("fields").cast("int").alias("n_fields"),
        F.size("header").cast("int").alias("n_header_fields"),
    ).where(F.col("n_fields") != F.col("n_header_fields"))


def _value(fields: Column, position0: Column) -> Column:
    v = F.trim(F.get(fields, position0))
    return F.when(v != "", v)


def infer_column_types(files: DataFrame) -> DataFrame:
    """Per file and header column, the type a header-and-infer CSV read would give:
    int, bigint, double, date, timestamp, boolean or string (see ``inferred_type``)."""
    lines = file_lines(files)
    cells = lines.select(
        "file_id",
        F.posexplode(F.transform("header", lambda h: F.lit(1))).alias("_pos", "_one"),
        "fields",
    ).select(
        "file_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        _value(F.col("fields"), F.col("_pos")).alias("v"),
    ).where(F.col("v").isNotNull())
    v = F.col("v")
    is_integer = v.rlike(r"^[+-]?[0-9]+$")
    is_decimal = (
        v.rlike(DECIMAL_PATTERN)
        | v.rlike(NAN_PATTERN)
        | v.rlike(INFINITY_PATTERN)
        | v.rlike(NEG_INFINITY_PATTERN)
    )
    plain_date = v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & v.try_cast("date").isNotNull()
    month_only = v.rlike(r"^[0-9]{4}-[0-9]{2}$") & F.concat(v, F.lit("-01")).try_cast(
        "date"
    ).isNotNull()
    date_time = v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$") & v.try_cast(
        "timestamp_ntz"
    ).isNotNull()
    stats = cells.groupBy("file_id", "position").agg(
        F.bool_and(is_integer & v.try_cast("int").isNotNull()).alias("i"),
        F.bool_and(is_integer & v.try_cast("bigint").isNotNull()).alias("l"),
        F.bool_and(is_decimal).alias("d"),
        F.bool_and(plain_date).alias("dt"),
        F.bool_and(plain_date | month_only | date_time).alias("ts"),
        F.bool_or(~plain_date).alias("not_plain"),
        F.bool_and(F.lower(v).isin("true", "false")).alias("b"),
    )
    kind = (
        F.when(F.col("i"), "int")
        .when(F.col("l"), "bigint")
        .when(F.col("d"), "double")
        .when(F.col("dt"), "date")
        .when(F.col("ts") & F.col("not_plain"), "timestamp")
        .when(F.col("b"), "boolean")
        .otherwise("string")
    )
    typed = stats.select("file_id", "position", kind.alias("inferred_type"))
    return (
        header_fields(files)
        .join(typed, ["file_id", "position"], "left")
        .select(
            "file_id",
            "position",
            "column_name",
            F.coalesce("inferred_type", F.lit("string")).alias("inferred_type"),
        )
    )


def named_fields(
    files: DataFrame, required: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """The fields of each data line under the feed's own column names, wherever they stand.

    Files whose header lacks a ``required`` name give nothing; a field that is missing from
    its line, or an ``optional`` one from the header, is null.
    """
    lines = file_lines(files)
    for name in required:
        lines = lines.where(F.array_contains("header", name))
    fields = [
        F.get("fields", F.array_position("header", name) - 1).alias(name)
        for name in (*required, *optional)
    ]
    return lines.select(*fields)


def price_rows(files: DataFrame, feeds: tuple[str, ...] = ("gas", "gold")) -> DataFrame:
    """Typed ``(file_id, line_no, feed, date, price)`` rows of price-feed downloads.

    Only files under ``landing/<feed>/`` for the given feeds whose header has ``Date`` and
    ``Price`` fields count. A missing field is null.
    """
    prefixes = F.lit(False)
    for feed in feeds:
        prefixes = prefixes | F.col("path").startswith(f"landing/{feed}/")
    lines = file_lines(files.where(prefixes))
    date_at = F.array_position("header", "Date")
    price_at = F.array_position("header", "Price")
    lines = lines.where((date_at > 0) & (price_at > 0))
    return lines.select(
        "file_id",
        "line_no",
        F.split("path", "/").getItem(1).alias("feed"),
        parse_date(F.get("fields", date_at - 1)).alias("date"),
        parse_double(F.get("fields", price_at - 1)).alias("price"),
    )
