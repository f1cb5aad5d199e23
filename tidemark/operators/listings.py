"""Company listings: enrichment, current view, tier history and snapshot reports.

Snapshots are month-end dates, so every per-snapshot report groups by a low-cardinality
date plus a symbol; the one-line-per-(symbol, snapshot) choice is a ``max_by`` style
aggregate over a struct, a single shuffle with a map-side partial step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.parse import cap_tier, is_blank, is_finite, recent_ipo
from tidemark.operators.cleaning import normalized_symbol
from tidemark.operators.ranking import null_low, rank_struct

BILLION = 1e9


def enrich_listings(df: DataFrame, as_of_year: int | Column | None = None) -> DataFrame:
    """Add ``market_cap_billions``, ``market_cap_category`` and ``is_recent_ipo``.

    ``as_of_year`` defaults to the year of ``current_date()``, evaluated in the plan.
    A missing ``market_cap`` or ``ipo_year`` column is a ``ValueError`` naming it.
    """
    for needed in ("market_cap", "ipo_year"):
        if needed not in df.columns:
            raise ValueError(f"listings enrichment needs column '{needed}'")
    year = F.year(F.current_date()) if as_of_year is None else as_of_year
    billions = F.col("market_cap") / BILLION
    return df.withColumns(
        {
            "market_cap_billions": billions,
            "market_cap_category": cap_tier(billions),
            "is_recent_ipo": recent_ipo("ipo_year", year),
        }
    )


# Final tie-breakers between lines of one symbol and snapshot, larger first, null lowest.
LINE_TIES = ("market_capitalization", "ipo_year_text", "Sector", "Country", "raw_symbol")


def line_order(*lead: str) -> Column:
    """Rank of a listing line: ``lead`` columns, then market value, fetch, company name
    and the remaining text fields."""
    return rank_struct(
        *lead,
        null_low("market_cap"),
        "fetch_id",
        null_low("company_name"),
        *[null_low(c) for c in LINE_TIES],
    )


def chosen_lines(cast: DataFrame) -> DataFrame:
    """One line per normalized symbol and snapshot: largest ``market_cap`` (null lowest,
    NaN highest), then larger ``fetch_id``, then larger ``company_name`` (null lowest).
    Lines equal in all of these are ordered by the remaining text fields (``LINE_TIES``).

    Input needs ``Symbol``, ``snapshot_date``, ``market_cap``, ``ipo_year``, ``fetch_id``,
    ``company_name`` and may carry more columns (kept from the chosen line).
    """
    # Column names are case-insensitive, so the normalized ``symbol`` replaces ``Symbol``;
    # the original text is kept as ``raw_symbol`` for the last tie-break.
    ranked = cast.withColumn("raw_symbol", F.col("Symbol")).withColumn(
        "symbol", normalized_symbol("Symbol")
    )
    order = line_order()
    keep = [c for c in ranked.columns if c not in ("symbol", "snapshot_date")]
    picked = ranked.groupBy("symbol", "snapshot_date").agg(
        F.max_by(F.struct(*keep), order).alias("line")
    )
    return picked.select("symbol", "snapshot_date", "line.*")


def with_tier(df: DataFrame) -> DataFrame:
    """Size tier of a chosen line from its ``market_cap``."""
    return df.withColumn("market_cap_category", cap_tier(F.col("market_cap") / BILLION))


def tier_history(chosen: DataFrame) -> DataFrame:
    """Validity runs of each symbol's tier over consecutive month-end snapshots.

    A run breaks when the tier changes or the previous snapshot is not the month before;
    a running count of breaks numbers the runs.
    Windows are partitioned by symbol, whose size is bounded by the snapshot count.
    """
    t = with_tier(chosen).select("symbol", "snapshot_date", "market_cap_category")
    month_idx = F.year("snapshot_date") * 12 + F.month("snapshot_date")
    by_symbol = Window.partitionBy("symbol").orderBy("snapshot_date")
    t = t.withColumn("m", month_idx)
    t = t.withColumn(
        "brk",
        (F.lag("market_cap_category").over(by_symbol) != F.col("market_cap_category"))
        | (F.lag("m").over(by_symbol) != F.col("m") - 1),
    )
    t = t.withColumn(
        "run", F.sum(F.coalesce(F.col("brk").cast("int"), F.lit(0))).over(by_symbol)
    )
    runs = t.groupBy("symbol", "run").agg(
        F.min("snapshot_date").alias("valid_from"),
        F.max("snapshot_date").alias("valid_to"),
        F.first("market_cap_category").alias("market_cap_category"),
        F.count("*").cast("int").alias("n_snapshots"),
    )
    last = Window.partitionBy("symbol")
    return runs.select(
        "symbol",
        "valid_from",
        "valid_to",
        "market_cap_category",
        "n_snapshots",
        (F.col("valid_to") == F.max("valid_to").over(last)).alias("is_current"),
    )


def tier_counts(chosen: DataFrame) -> DataFrame:
    """Symbols and total market value per snapshot and tier."""
    finite_cap = F.when(~F.isnan("market_cap"), F.col("market_cap"))
    return (
        with_tier(chosen)
        .groupBy("snapshot_date", "market_cap_category")
        .agg(
            F.count("*").alias("n_symbols"),
            F.coalesce(F.sum(finite_cap), F.lit(0.0)).alias("total_cap"),
        )
    )


def tier_migrations(chosen: DataFrame) -> DataFrame:
    """From/to tier counts between each snapshot date and the next distinct one.

    The list of snapshot dates is tiny (one per month) and is computed as a DataFrame,
    then joined; Spark broadcasts it by size.
    """
    t = with_tier(chosen).select("symbol", "snapshot_date", "market_cap_category")
    a = t.join(consecutive_snapshots(chosen), "snapshot_date").withColumnRenamed("snapshot_date", "from_snapshot")
    b = t.select(
        "symbol",
        F.col("snapshot_date").alias("to_snapshot"),
        F.col("market_cap_category").alias("to_category"),
    )
    return (
        a.withColumnRenamed("market_cap_category", "from_category")
        .join(b, ["symbol", "to_snapshot"])
        .groupBy("from_snapshot", "to_snapshot", "from_category", "to_category")
        .agg(F.count("*").alias("n_symbols"))
    )


def consecutive_snapshots(chosen: DataFrame) -> DataFrame:
    """``(snapshot_date, to_snapshot)``: each distinct snapshot date and the next one.

    The dates are one per month, so the unpartitioned window over them is tiny.
    """
    dates = chosen.select("snapshot_date").distinct()
    return dates.withColumn(
        "to_snapshot", F.lead("snapshot_date").over(Window.orderBy("snapshot_date"))
    ).where(F.col("to_snapshot").isNotNull())


def delistings(chosen: DataFrame) -> DataFrame:
    """Symbols listed in a snapshot and absent from the next one, with their last tier.

    An anti join on (symbol, next snapshot); both sides hold one line per symbol and
    snapshot, so no key can grow beyond the number of snapshots.
    """
    t = with_tier(chosen).select("symbol", "snapshot_date", "market_cap_category")
    listed = t.join(consecutive_snapshots(chosen), "snapshot_date")
    later = t.select("symbol", F.col("snapshot_date").alias("to_snapshot"))
    return listed.join(later, ["symbol", "to_snapshot"], "left_anti").select(
        F.col("snapshot_date").alias("last_snapshot"),
        F.col("to_snapshot").alias("missing_from"),
        "symbol",
        F.col("market_cap_category").alias("last_category"),
    )


def recent_ipo_by_sector(chosen: DataFrame, as_of_year: int) -> DataFrame:
    """Listed symbols, recent IPOs and unknown IPO years per snapshot and sector."""
    return chosen.groupBy("snapshot_date", "Sector").agg(
        F.count("*").alias("n_symbols"),
        F.count_if(recent_ipo("ipo_year", as_of_year)).alias("n_recent_ipo"),
        F.count_if(F.col("ipo_year").isNull()).alias("n_no_ipo_year"),
    )


def symbol_conflicts(df: DataFrame) -> DataFrame:
    """Symbol and snapshot pairs whose lines disagree on the descriptive fields.

    Two aggregates: distinct tuples per key first (map-side deduplication), then counts.
    """
    fields = ["company_name", "market_capitalization", "ipo_year_text", "Sector", "Country"]
    keyed = df.select(
        normalized_symbol("Symbol").alias("symbol"), "snapshot_date", *fields
    )
    per_tuple = keyed.groupBy("symbol", "snapshot_date", *fields).agg(F.count("*").alias("c"))
    return (
        per_tuple.groupBy("symbol", "snapshot_date")
        .agg(F.sum("c").alias("n_lines"), F.count("*").alias("n_distinct"))
        .where(F.col("n_distinct") >= 2)
    )


def cast_failures(cast: DataFrame, future_after: int) -> DataFrame:
    """Per snapshot: lines whose market value or IPO year is blank, unparsable or odd."""
    cap_blank = is_blank("market_capitalization")
    ipo_blank = is_blank("ipo_year_text")
    return cast.groupBy("snapshot_date").agg(
        F.count("*").alias("n_rows"),
        F.count_if(cap_blank).alias("n_cap_blank"),
        F.count_if(~cap_blank & F.col("market_cap").isNull()).alias("n_cap_unparsed"),
        F.count_if(F.isnan("market_cap")).alias("n_cap_nan"),
        F.count_if(ipo_blank).alias("n_ipo_blank"),
        F.count_if(~ipo_blank & F.col("ipo_year").isNull()).alias("n_ipo_unparsed"),
        F.count_if(F.col("ipo_year") > future_after).alias("n_ipo_future"),
    )


def filled_values(cast: DataFrame) -> DataFrame:
    """Each symbol's market value per snapshot, taken from its latest earlier one where missing.

    A value that is null, NaN, infinite or not above 0 is missing. ``value_date`` is the
    snapshot that the value comes from. A symbol has one row per snapshot in its window.
    """
    known = F.when(is_finite("market_cap") & (F.col("market_cap") > 0), F.col("market_cap"))
    largest = cast.groupBy(normalized_symbol("Symbol").alias("symbol"), "snapshot_date").agg(
        F.max(known).alias("value")
    )
    dated = F.when(F.col("value").isNotNull(), F.struct("value", "snapshot_date"))
    so_far = Window.partitionBy("symbol").orderBy("snapshot_date")
    filled = largest.withColumn("last", F.last(dated, ignorenulls=True).over(so_far))
    return with_tier(
        filled.select(
            "symbol",
            "snapshot_date",
            F.col("last.value").alias("market_cap"),
            F.col("last.snapshot_date").alias("value_date"),
        )
    )
