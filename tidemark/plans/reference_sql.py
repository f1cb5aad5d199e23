"""DuckDB statements of what the deterministic jobs return, used to test them.

Each constant is a complete statement over the landing tables registered as views under
their own names (``gas_quotes``, ``vix_daily``, ``gold_prices``, ``listings``,
``feed_fetches``). The text-cleaning rules are written once as fragments below and
spliced into the statements, so every statement parses text exactly as the jobs do.
"""

from __future__ import annotations

# Text cleaning ---------------------------------------------------------------------------------

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def trimmed(col: str) -> str:
    """White space stripped from both ends."""
    return f"trim({col}, {_WS})"


def date_of(col: str) -> str:
    """``yyyy[-m[m][-d[d]]]`` head of trimmed text, then a space, 'T' or the end."""
    head = f"regexp_extract({trimmed(col)}, '^([0-9]{{4}}(-[0-9]{{1,2}}(-[0-9]{{1,2}})?)?)([ T]|$)', 1)"
    return (
        f"(CASE WHEN {head} <> '' THEN try_cast(split_part({head}, '-', 1) || '-' || "
        f"coalesce(nullif(split_part({head}, '-', 2), ''), '1') || '-' || "
        f"coalesce(nullif(split_part({head}, '-', 3), ''), '1') AS DATE) END)"
    )


def double_of(col: str) -> str:
    """Signed decimal with optional exponent, or NaN / Infinity in any case."""
    t = trimmed(col)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN try_cast({t} AS DOUBLE) "
        f"WHEN regexp_full_match({t}, '(?i)[+-]?nan') THEN CAST('NaN' AS DOUBLE) "
        f"WHEN regexp_full_match({t}, '(?i)[+]?infinity') THEN CAST('Infinity' AS DOUBLE) "
        f"WHEN regexp_full_match({t}, '(?i)-infinity') THEN CAST('-Infinity' AS DOUBLE) END)"
    )


def int_of(col: str) -> str:
    """The double truncated toward zero; null when not finite or outside int range."""
    d = double_of(col)
    return (
        f"(CASE WHEN isfinite({d}) AND trunc({d}) BETWEEN -2147483648 AND 2147483647 "
        f"THEN CAST(trunc({d}) AS INTEGER) END)"
    )


def timestamp_of(col: str) -> str:
    """Trimmed ``yyyy-mm-dd[( |T)hh:mm:ss]`` as a timestamp; anything else null."""
    t = trimmed(col)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
        f"AND (length({t}) = 10 OR substr({t}, 12, 2) < '24') "
        f"THEN try_cast(replace({t}, 'T', ' ') AS TIMESTAMP) END)"
    )


def finite(expr: str) -> str:
    return f"({expr} IS NOT NULL AND isfinite({expr}))"


def tier(billions: str) -> str:
    return (
        f"(CASE WHEN {billions} >= 10 THEN 'Large Cap' WHEN {billions} >= 2 THEN 'Mid Cap' "
        f"ELSE 'Small Cap' END)"
    )


def symbol_of(col: str) -> str:
    return f"upper({trimmed(col)})"


# Feed jobs ---------------------------------------------------------------------------------


def _monthly(table: str, group: str, date_col: str, price_col: str) -> str:
    return f"""
SELECT {group}, CAST(year(d) AS INTEGER) AS "Year", CAST(month(d) AS INTEGER) AS "Month",
       avg(p) AS avg_price, max(p) AS max_price, min(p) AS min_price
FROM (SELECT {group}, {date_of(date_col)} AS d, {double_of(price_col)} AS p FROM {table})
GROUP BY {group}, year(d), month(d)
"""


GAS_MONTHLY_STATS_SQL = _monthly("gas_quotes", "hub", '"Date"', '"Price"')
GOLD_MONTHLY_STATS_SQL = _monthly("gold_prices", "series", '"Date"', '"Price"')

VIX_MONTHLY_TOTAL_SQL = f"""
SELECT index_code, CAST(date_trunc('month', d) AS DATE) AS "Month", sum(c) AS total_vix_close
FROM (SELECT index_code, {date_of('"Date"')} AS d, {double_of('close_level')} AS c FROM vix_daily)
GROUP BY index_code, CAST(date_trunc('month', d) AS DATE)
"""

LISTINGS_ENRICHED_SQL = f"""
SELECT *, market_cap / 1e9 AS market_cap_billions,
       {tier('market_cap / 1e9')} AS market_cap_category,
       coalesce(ipo_year BETWEEN 2021 AND 2026, false) AS is_recent_ipo
FROM (SELECT *, {double_of('market_capitalization')} AS market_cap,
             {int_of('ipo_year_text')} AS ipo_year FROM listings)
"""

# Upserts and rollups after deduplication ------------------------------------------------------

GAS_QUOTES_LATEST_SQL = """
SELECT quote_id, hub, "Date", "Price", fetch_id, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY quote_id
      ORDER BY ingested_at DESC, fetch_id DESC, "Price" DESC NULLS LAST, "Date" DESC NULLS LAST,
               hub DESC NULLS LAST) AS rn
  FROM gas_quotes) WHERE rn = 1
"""

_GAS_LATEST = GAS_QUOTES_LATEST_SQL

GAS_MONTHLY_STATS_DEDUP_SQL = f"""
SELECT hub, CAST(year(d) AS INTEGER) AS "Year", CAST(month(d) AS INTEGER) AS "Month",
       avg(p) AS avg_price, max(p) AS max_price, min(p) AS min_price
FROM (SELECT hub, {date_of('"Date"')} AS d, {double_of('"Price"')} AS p FROM ({_GAS_LATEST}))
GROUP BY hub, year(d), month(d)
"""

GAS_DAILY_OHLC_SQL = f"""
WITH q AS (
  SELECT hub, quote_id, {timestamp_of('"Date"')} AS qt, {double_of('"Price"')} AS price
  FROM ({_GAS_LATEST})
), u AS (SELECT * FROM q WHERE qt IS NOT NULL AND {finite('price')})
SELECT hub, CAST(qt AS DATE) AS day,
       arg_min(price, (qt, quote_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (qt, quote_id)) AS close, count(*) AS n_quotes
FROM u GROUP BY hub, CAST(qt AS DATE)
"""

_FETCH_RANK = """(fetched_at IS NULL), fetched_at DESC, fetch_id DESC"""

VIX_DAILY_DEDUP_SQL = f"""
WITH t AS (
  SELECT v.index_code, {date_of('v."Date"')} AS date, v.open_level AS vix_open,
         v.high_level AS vix_high, v.low_level AS vix_low,
         {double_of('v.close_level')} AS vix_close, v.fetch_id, f.fetched_at
  FROM vix_daily v LEFT JOIN feed_fetches f ON v.fetch_id = f.fetch_id
)
SELECT index_code, date, vix_open, vix_high, vix_low, vix_close, fetch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY index_code, date
      ORDER BY {_FETCH_RANK}, vix_close DESC NULLS LAST, vix_open DESC NULLS LAST,
               vix_high DESC NULLS LAST, vix_low DESC NULLS LAST) AS rn
  FROM t WHERE date IS NOT NULL) WHERE rn = 1
"""

VIX_MONTHLY_TOTAL_DEDUP_SQL = f"""
SELECT index_code, CAST(date_trunc('month', date) AS DATE) AS "Month",
       sum(vix_close) AS total_vix_close, count(*) AS n_days
FROM ({VIX_DAILY_DEDUP_SQL})
GROUP BY index_code, CAST(date_trunc('month', date) AS DATE)
"""

GOLD_PRICES_DEDUP_SQL = f"""
WITH t AS (
  SELECT g.series, {date_of('g."Date"')} AS month, {double_of('g."Price"')} AS price,
         g.fetch_id, f.fetched_at
  FROM gold_prices g LEFT JOIN feed_fetches f ON g.fetch_id = f.fetch_id
)
SELECT series, month, price, fetch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY series, month
      ORDER BY {_FETCH_RANK}, price DESC NULLS LAST) AS rn
  FROM t WHERE month IS NOT NULL) WHERE rn = 1
"""

GOLD_MONTHLY_STATS_DEDUP_SQL = f"""
SELECT series, CAST(year(month) AS INTEGER) AS "Year", CAST(month(month) AS INTEGER) AS "Month",
       avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price
FROM ({GOLD_PRICES_DEDUP_SQL})
GROUP BY series, year(month), month(month)
"""

# Listings ------------------------------------------------------------------------------------

_CHOSEN = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, snapshot_date
      ORDER BY market_cap DESC NULLS LAST, fetch_id DESC, company_name DESC NULLS LAST,
               market_capitalization DESC NULLS LAST, ipo_year_text DESC NULLS LAST,
               "Sector" DESC NULLS LAST, "Country" DESC NULLS LAST, raw_symbol DESC NULLS LAST) AS rn
  FROM (SELECT * EXCLUDE ("Symbol"), "Symbol" AS raw_symbol, {symbol_of('"Symbol"')} AS symbol,
               {double_of('market_capitalization')} AS market_cap,
               {int_of('ipo_year_text')} AS ipo_year FROM listings)
) WHERE rn = 1
"""

LISTINGS_CURRENT_SQL = f"""
SELECT symbol, snapshot_date, company_name, market_cap, ipo_year,
       {tier('market_cap / 1e9')} AS market_cap_category,
       coalesce(ipo_year BETWEEN 2021 AND 2026, false) AS is_recent_ipo
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY snapshot_date DESC) AS r2
      FROM ({_CHOSEN})) WHERE r2 = 1
"""

LISTINGS_TIER_COUNTS_SQL = f"""
SELECT snapshot_date, {tier('market_cap / 1e9')} AS market_cap_category,
       count(*) AS n_symbols,
       coalesce(sum(CASE WHEN isfinite(market_cap) THEN market_cap END), 0.0) AS total_cap
FROM ({_CHOSEN}) GROUP BY ALL
"""

LISTINGS_RECENT_IPO_BY_SECTOR_SQL = f"""
SELECT snapshot_date, "Sector", count(*) AS n_symbols,
       count(*) FILTER (WHERE ipo_year BETWEEN 2021 AND 2026) AS n_recent_ipo,
       count(*) FILTER (WHERE ipo_year IS NULL) AS n_no_ipo_year
FROM ({_CHOSEN}) GROUP BY ALL
"""

LISTINGS_TIER_MIGRATIONS_SQL = f"""
WITH t AS (SELECT symbol, snapshot_date, {tier('market_cap / 1e9')} AS cat FROM ({_CHOSEN})),
d AS (SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS nxt
      FROM (SELECT DISTINCT snapshot_date FROM t))
SELECT d.snapshot_date AS from_snapshot, d.nxt AS to_snapshot, a.cat AS from_category,
       b.cat AS to_category, count(*) AS n_symbols
FROM t a JOIN d ON a.snapshot_date = d.snapshot_date
JOIN t b ON b.symbol = a.symbol AND b.snapshot_date = d.nxt
GROUP BY ALL
"""

LISTINGS_DELISTINGS_SQL = f"""
WITH t AS (SELECT symbol, snapshot_date, {tier('market_cap / 1e9')} AS cat FROM ({_CHOSEN})),
d AS (SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS nxt
      FROM (SELECT DISTINCT snapshot_date FROM t))
SELECT a.snapshot_date AS last_snapshot, d.nxt AS missing_from, a.symbol, a.cat AS last_category
FROM t a JOIN d ON a.snapshot_date = d.snapshot_date
WHERE d.nxt IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM t b WHERE b.symbol = a.symbol AND b.snapshot_date = d.nxt)
"""

LISTINGS_HISTORY_SCD2_SQL = f"""
WITH t AS (SELECT symbol, snapshot_date, {tier('market_cap / 1e9')} AS cat,
                  year(snapshot_date) * 12 + month(snapshot_date) AS m FROM ({_CHOSEN})),
b AS (SELECT *, CASE WHEN lag(cat) OVER w = cat AND lag(m) OVER w = m - 1 THEN 0 ELSE 1 END AS brk
      FROM t WINDOW w AS (PARTITION BY symbol ORDER BY snapshot_date)),
r AS (SELECT *, sum(brk) OVER (PARTITION BY symbol ORDER BY snapshot_date) AS run FROM b),
g AS (SELECT symbol, run, min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to,
             any_value(cat) AS market_cap_category, CAST(count(*) AS INTEGER) AS n_snapshots
      FROM r GROUP BY symbol, run)
SELECT symbol, valid_from, valid_to, market_cap_category, n_snapshots,
       valid_to = max(valid_to) OVER (PARTITION BY symbol) AS is_current
FROM g
"""

LISTINGS_SYMBOL_CONFLICTS_SQL = f"""
SELECT symbol, snapshot_date, count(*) AS n_lines,
       count(DISTINCT (company_name, market_capitalization, ipo_year_text, "Sector", "Country"))
         AS n_distinct
FROM (SELECT * EXCLUDE ("Symbol"), {symbol_of('"Symbol"')} AS symbol FROM listings)
GROUP BY symbol, snapshot_date
HAVING count(DISTINCT (company_name, market_capitalization, ipo_year_text, "Sector", "Country")) >= 2
"""

LISTINGS_CAST_FAILURES_SQL = f"""
SELECT snapshot_date, count(*) AS n_rows,
  count(*) FILTER (WHERE cap_blank) AS n_cap_blank,
  count(*) FILTER (WHERE NOT cap_blank AND market_cap IS NULL) AS n_cap_unparsed,
  count(*) FILTER (WHERE isnan(market_cap)) AS n_cap_nan,
  count(*) FILTER (WHERE ipo_blank) AS n_ipo_blank,
  count(*) FILTER (WHERE NOT ipo_blank AND ipo_year IS NULL) AS n_ipo_unparsed,
  count(*) FILTER (WHERE ipo_year > 2026) AS n_ipo_future
FROM (SELECT snapshot_date,
        market_capitalization IS NULL OR {trimmed('market_capitalization')} = '' AS cap_blank,
        ipo_year_text IS NULL OR {trimmed('ipo_year_text')} = '' AS ipo_blank,
        {double_of('market_capitalization')} AS market_cap, {int_of('ipo_year_text')} AS ipo_year
      FROM listings)
GROUP BY snapshot_date
"""

# Data quality --------------------------------------------------------------------------------

GAS_QUOTE_QUARANTINE_SQL = f"""
SELECT quote_id, hub, "Date", "Price", fetch_id, ingested_at,
       CASE WHEN d IS NULL THEN 'bad_date' ELSE 'bad_price' END AS reason
FROM (SELECT *, {date_of('"Date"')} AS d, {double_of('"Price"')} AS p FROM gas_quotes)
WHERE d IS NULL OR NOT {finite('p')}
"""

GAS_PARSE_FAILURES_BY_HUB_SQL = f"""
SELECT hub, count(*) AS n_rows,
  count(*) FILTER (WHERE d IS NULL) AS n_bad_date,
  count(*) FILTER (WHERE NOT {finite('p')}) AS n_bad_price,
  count(*) FILTER (WHERE "Price" IS NULL OR {trimmed('"Price"')} = '') AS n_null_text,
  count(*) FILTER (WHERE d IS NULL OR NOT {finite('p')}) / count(*) AS bad_share
FROM (SELECT *, {date_of('"Date"')} AS d, {double_of('"Price"')} AS p FROM gas_quotes)
GROUP BY hub
"""

VIX_RANGE_CHECK_SQL = f"""
SELECT index_code, "Date", open_level, high_level, low_level, close_level, fetch_id, reason FROM (
  SELECT *, CASE
    WHEN coalesce(NOT isnan(low_level) AND NOT isnan(high_level) AND low_level > high_level, false)
      THEN 'low_above_high'
    WHEN coalesce((NOT isnan(open_level) AND NOT isnan(low_level) AND open_level < low_level)
                  OR (NOT isnan(high_level) AND NOT isnan(open_level) AND high_level < open_level), false)
      THEN 'open_outside_range'
    WHEN coalesce((NOT isnan(c) AND NOT isnan(low_level) AND c < low_level)
                  OR (NOT isnan(high_level) AND NOT isnan(c) AND high_level < c), false)
      THEN 'close_outside_range' END AS reason
  FROM (SELECT *, {double_of('close_level')} AS c FROM vix_daily))
WHERE reason IS NOT NULL
"""

GAS_EXACT_DUPLICATES_SQL = """
WITH d AS (SELECT quote_id, hub, "Date", "Price", fetch_id, ingested_at, count(*) AS c
           FROM gas_quotes GROUP BY ALL),
i AS (SELECT hub, quote_id, sum(c) AS n, count(*) AS k FROM d GROUP BY hub, quote_id)
SELECT hub, CAST(sum(n) AS BIGINT) AS n_rows, CAST(sum(k) AS BIGINT) AS n_distinct_rows,
       CAST(sum(n) - sum(k) AS BIGINT) AS n_repeats, count(*) FILTER (WHERE k > 1) AS n_reused_ids
FROM i GROUP BY hub
"""

GAS_HUB_MONTHLY_COVERAGE_SQL = f"""
SELECT hub, CAST(date_trunc('month', d) AS DATE) AS month,
       CAST(count(DISTINCT d) AS INTEGER) AS n_days_priced,
       CAST(day(last_day(any_value(d))) AS INTEGER) AS days_in_month,
       count(*) AS n_usable
FROM (SELECT hub, {date_of('"Date"')} AS d, {double_of('"Price"')} AS p FROM gas_quotes)
WHERE d IS NOT NULL AND {finite('p')}
GROUP BY hub, CAST(date_trunc('month', d) AS DATE)
"""

GAS_LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT hub, CAST(date_trunc('month', qt) AS DATE) AS month, count(*) AS n_rows,
       count(*) FILTER (WHERE lag > 48) AS n_late, max(lag) AS max_lag_hours,
       count(*) FILTER (WHERE lag < 0) AS n_negative
FROM (SELECT hub, qt, epoch_us(ingested_at - qt) / 3.6e9 AS lag
      FROM (SELECT hub, ingested_at, {timestamp_of('"Date"')} AS qt FROM gas_quotes)
      WHERE qt IS NOT NULL)
GROUP BY hub, CAST(date_trunc('month', qt) AS DATE)
"""

LATE_QUOTES_SQL = f"""
SELECT quote_id, hub, qt AS quote_time, ingested_at, epoch_us(ingested_at - qt) / 3.6e9 AS lag_hours
FROM (SELECT *, {timestamp_of('"Date"')} AS qt FROM gas_quotes)
WHERE qt IS NOT NULL AND epoch_us(ingested_at - qt) / 3.6e9 > 48
"""

CLEAN_GAS_QUOTES_SQL = f"""
SELECT quote_id, hub, {date_of('"Date"')} AS quote_date, {timestamp_of('"Date"')} AS quote_time,
       {double_of('"Price"')} AS price, fetch_id, ingested_at
FROM gas_quotes
"""

# Download log --------------------------------------------------------------------------------

_OK = "coalesce(http_status = 200 AND content_bytes > 0, false)"

FETCH_LOG_VALIDATION_SQL = f"""
SELECT fetch_id, feed, fetched_at, {_OK} AS ok,
  CASE WHEN http_status IS NULL THEN 'no_response'
       WHEN http_status <> 200 THEN 'http_' || CAST(http_status AS VARCHAR)
       WHEN coalesce(content_bytes, 0) <= 0 THEN 'empty_body' ELSE 'ok' END AS reason
FROM feed_fetches
"""

LATEST_SUCCESSFUL_FETCH_SQL = f"""
WITH best AS (
  SELECT feed, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id, max(fetched_at) AS fetched_at
  FROM feed_fetches WHERE {_OK} GROUP BY feed)
SELECT b.feed, b.fetch_id, b.fetched_at,
       (SELECT count(*) FROM feed_fetches f
        WHERE f.feed = b.feed AND f.fetched_at > b.fetched_at AND NOT {_OK}) AS n_failed_after
FROM best b
"""

_FAILED = "coalesce(http_status <> 200, true)"

FETCH_FAILURES_DAILY_SQL = f"""
SELECT feed, CAST(fetched_at AS DATE) AS day, count(*) AS n_attempts,
       count(*) FILTER (WHERE {_FAILED}) AS n_failed,
       count(*) FILTER (WHERE attempt > 1) AS n_retries
FROM feed_fetches GROUP BY feed, CAST(fetched_at AS DATE)
"""

FETCH_FAILURES_HOURLY_SQL = f"""
SELECT feed, date_trunc('hour', fetched_at) AS window_start, count(*) AS n_attempts,
       count(*) FILTER (WHERE {_FAILED}) AS n_failed
FROM feed_fetches GROUP BY ALL HAVING count(*) FILTER (WHERE {_FAILED}) > 0
"""


def _lineage(table: str, feed: str) -> str:
    return f"""
SELECT '{table}' AS table_name, count(*) AS n_rows,
       count(*) FILTER (WHERE f.fetch_id IS NULL) AS n_orphan,
       count(*) FILTER (WHERE f.fetch_id IS NOT NULL AND coalesce(f.http_status <> 200, true))
         AS n_failed_fetch,
       count(*) FILTER (WHERE f.fetch_id IS NOT NULL AND f.feed <> {feed}) AS n_wrong_feed
FROM {table} t LEFT JOIN feed_fetches f ON t.fetch_id = f.fetch_id
"""


ORPHAN_FETCH_ROWS_SQL = " UNION ALL ".join(
    [
        _lineage("gas_quotes", "'gas'"),
        _lineage("vix_daily", "'vix'"),
        _lineage("gold_prices", "'gold'"),
        _lineage("listings", "'listings'"),
        _lineage("csv_files", "split_part(t.path, '/', 2)"),
    ]
)

# Contamination cut on stand-in scores (cleaned gas prices) --------------------------------------

_PRICE_SCORES = f"SELECT *, {double_of('\"Price\"')} AS s FROM gas_quotes"

CONTAMINATION_THRESHOLD_SQL = f"""
WITH s AS (SELECT s FROM ({_PRICE_SCORES}) WHERE {finite('s')}),
t AS (SELECT quantile_cont(s, 0.95) AS thr, count(*) AS n FROM s)
SELECT t.n AS n_scored, t.thr AS threshold, (SELECT count(*) FROM s WHERE s > t.thr) AS n_flagged
FROM t
"""

ANOMALY_ROWS_SQL = f"""
WITH a AS ({_PRICE_SCORES}),
t AS (SELECT quantile_cont(s, 0.95) AS thr FROM a WHERE {finite('s')})
SELECT quote_id, hub, "Date", "Price", fetch_id, ingested_at, s AS anomaly_score, 1 AS anomaly
FROM a, t WHERE {finite('s')} AND s > t.thr
"""

# Detector inputs and exact LOF by brute force ---------------------------------------------------

_GAS_FEATURES = f"""
SELECT hub, "Year", "Month", avg_price, max_price, min_price,
       CAST("Year" AS DOUBLE) AS f1, CAST("Month" AS DOUBLE) AS f2, avg_price AS f3,
       max_price AS f4, min_price AS f5
FROM ({GAS_MONTHLY_STATS_SQL})
"""

RBF_GAMMA_SQL = f"""
WITH p AS ({_GAS_FEATURES}),
fit AS (SELECT * FROM p WHERE {finite('f1')} AND {finite('f2')} AND {finite('f3')}
        AND {finite('f4')} AND {finite('f5')}),
cells AS (SELECT unnest([f1, f2, f3, f4, f5]) AS v FROM fit)
SELECT (SELECT count(*) FROM fit) AS n_rows, 5 AS n_features, var_pop(v) AS pooled_variance,
       CASE WHEN var_pop(v) > 0 THEN 1.0 / (5 * var_pop(v)) ELSE 1.0 END AS gamma
FROM cells
"""


def _lof(features_sql: str, keys: list[str], cols: list[str], dims: int, novelty: bool) -> str:
    """Brute-force LOF over ``features_sql`` (columns f1..f<dims>), tie order ``keys``."""
    key_order = ", ".join(f'{k} NULLS FIRST' for k in keys)
    fin = " AND ".join(finite(f"f{j}") for j in range(1, dims + 1))
    dist = " + ".join(f"(a.f{j} - b.f{j}) * (a.f{j} - b.f{j})" for j in range(1, dims + 1))
    score = (
        "((l.lrd + coalesce(h.lrd_head, 0)) / l.k) / (1.0 / ((l.kdist + coalesce(h.reach_head, 0)) / l.k + 1e-10))"
        if novelty
        else "h.mean_nb_lrd / l.lrd"
    )
    out_cols = ", ".join(f"p.{c}" for c in cols)
    return f"""
WITH p AS (SELECT *, row_number() OVER (ORDER BY {key_order}) AS rid FROM ({features_sql})),
fit AS (SELECT * FROM p WHERE {fin}),
n AS (SELECT count(*) AS n, least(20, count(*) - 1) AS k FROM fit),
pairs AS (SELECT a.rid, b.rid AS nb, sqrt({dist}) AS d FROM fit a JOIN fit b ON a.rid <> b.rid),
e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY d, nb) AS rk FROM pairs)
      WHERE rk <= (SELECT k FROM n)),
kd AS (SELECT rid, d AS kdist FROM e WHERE rk = (SELECT k FROM n)),
rch AS (SELECT e.rid, e.nb, e.rk, greatest(e.d, kd.kdist) AS reach FROM e JOIN kd ON e.nb = kd.rid),
l AS (SELECT r.rid, 1.0 / (avg(r.reach) + 1e-10) AS lrd, any_value(kd.kdist) AS kdist,
             (SELECT k FROM n) AS k
      FROM rch r JOIN kd ON r.rid = kd.rid GROUP BY r.rid),
h AS (SELECT e.rid, avg(l2.lrd) AS mean_nb_lrd,
             sum(CASE WHEN e.rk < (SELECT k FROM n) THEN l2.lrd ELSE 0 END) AS lrd_head,
             any_value(rh.reach_head) AS reach_head
      FROM e JOIN l l2 ON e.nb = l2.rid
      JOIN (SELECT rid, sum(CASE WHEN rk < (SELECT k FROM n) THEN reach ELSE 0 END) AS reach_head
            FROM rch GROUP BY rid) rh ON rh.rid = e.rid
      GROUP BY e.rid),
s AS (SELECT l.rid, h.mean_nb_lrd / l.lrd AS lof, {score} AS score FROM l JOIN h ON l.rid = h.rid),
t AS (SELECT quantile_cont(lof, 0.95) AS thr FROM s)
SELECT {out_cols}, s.score AS anomaly_score,
       CASE WHEN s.score IS NULL THEN NULL WHEN s.score > t.thr THEN 1 ELSE 0 END AS anomaly
FROM p LEFT JOIN s ON p.rid = s.rid, t
"""


_GAS_COLS = ["hub", '"Year"', '"Month"', "avg_price", "max_price", "min_price"]
LOF_GAS_SQL = _lof(_GAS_FEATURES, ["hub", '"Year"', '"Month"'], _GAS_COLS, 5, novelty=True)
LOF_TEXTBOOK_GAS_SQL = _lof(
    _GAS_FEATURES, ["hub", '"Year"', '"Month"'], _GAS_COLS, 5, novelty=False
)

_GOLD_FEATURES = f"""
SELECT series, "Year", "Month", avg_price, max_price, min_price,
       CAST("Year" AS DOUBLE) AS f1, CAST("Month" AS DOUBLE) AS f2, avg_price AS f3,
       max_price AS f4, min_price AS f5
FROM ({GOLD_MONTHLY_STATS_SQL})
"""
LOF_GOLD_MONTHLY_SQL = _lof(
    _GOLD_FEATURES,
    ["series", '"Year"', '"Month"'],
    ["series", '"Year"', '"Month"', "avg_price", "max_price", "min_price"],
    5,
    novelty=True,
)

_VIX_FEATURES = f"""SELECT index_code, "Month", total_vix_close, total_vix_close AS f1
FROM ({VIX_MONTHLY_TOTAL_SQL})"""
LOF_VIX_MONTHLY_SQL = _lof(
    _VIX_FEATURES, ["index_code", '"Month"'], ["index_code", '"Month"', "total_vix_close"], 1, True
)

KNN_DISTANCES_SQL = f"""
WITH p AS (SELECT *, row_number() OVER (ORDER BY hub NULLS FIRST, "Year" NULLS FIRST,
                                       "Month" NULLS FIRST) AS rid FROM ({_GAS_FEATURES})),
fit AS (SELECT * FROM p WHERE {finite('f1')} AND {finite('f2')} AND {finite('f3')}
        AND {finite('f4')} AND {finite('f5')}),
n AS (SELECT least(20, count(*) - 1) AS k FROM fit),
pairs AS (SELECT a.hub, a."Year", a."Month", b.hub AS nb_hub, b."Year" AS nb_year,
                 b."Month" AS nb_month, b.rid AS nb,
                 sqrt((a.f1 - b.f1) * (a.f1 - b.f1) + (a.f2 - b.f2) * (a.f2 - b.f2)
                      + (a.f3 - b.f3) * (a.f3 - b.f3) + (a.f4 - b.f4) * (a.f4 - b.f4)
                      + (a.f5 - b.f5) * (a.f5 - b.f5)) AS distance, a.rid
          FROM fit a JOIN fit b ON a.rid <> b.rid)
SELECT hub, "Year", "Month", CAST(rank AS INTEGER) AS rank, nb_hub, nb_year, nb_month, distance
FROM (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY distance, nb) AS rank FROM pairs)
WHERE rank <= (SELECT k FROM n)
"""

ANOMALY_SUMMARY_LOF_SQL = f"""
SELECT 'lof' AS method, count(*) AS n_rows, count(anomaly_score) AS n_scored,
       count(*) FILTER (WHERE anomaly = 1) AS n_anomalies,
       CASE WHEN count(anomaly_score) > 0
            THEN count(*) FILTER (WHERE anomaly = 1) / count(anomaly_score) END AS anomaly_share
FROM ({LOF_GAS_SQL})
"""

DETECT_TABLE_LOF_SQL = f"SELECT * FROM ({LOF_GAS_SQL}) WHERE anomaly = 1"

ANOMALY_SINK_LOF_SQL = f"SELECT *, 'lof' AS method FROM ({LOF_GAS_SQL}) WHERE anomaly = 1"

ANOMALY_SCATTER_BINS_SQL = f"""
WITH r AS (SELECT avg_price AS x, max_price AS y, anomaly FROM ({LOF_GAS_SQL})
           WHERE anomaly IS NOT NULL),
m AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM r)
SELECT CAST(CASE WHEN x1 = x0 THEN 1 ELSE least(20, 1 + floor(20 * (x - x0) / (x1 - x0))) END AS INTEGER) AS x_bin,
       CAST(CASE WHEN y1 = y0 THEN 1 ELSE least(20, 1 + floor(20 * (y - y0) / (y1 - y0))) END AS INTEGER) AS y_bin,
       CASE WHEN anomaly = 1 THEN 'Anomaly' ELSE 'Normal' END AS label, count(*) AS n
FROM r, m GROUP BY ALL
"""

NUMERIC_FEATURES_LISTINGS_SQL = """
SELECT * FROM (VALUES (1, 'fetch_id', 'bigint'), (2, 'market_cap', 'double'),
                      (3, 'ipo_year', 'int'), (4, 'market_cap_billions', 'double'))
  AS t(position, column_name, data_type)
WHERE (SELECT count(*) FROM listings) > 0
"""

_LISTING_FEATURES = f"""
SELECT *, CAST(fetch_id AS DOUBLE) AS f1, market_cap AS f2, CAST(ipo_year AS DOUBLE) AS f3,
       market_cap_billions AS f4
FROM ({LISTINGS_ENRICHED_SQL})
"""
LOF_LISTINGS_SQL = _lof(
    _LISTING_FEATURES,
    ['"Symbol"', "snapshot_date", "fetch_id", "market_capitalization"],
    [
        '"Symbol"', "company_name", "market_capitalization", "ipo_year_text", '"Sector"',
        '"Country"', "snapshot_date", "fetch_id", "market_cap", "ipo_year",
        "market_cap_billions", "market_cap_category", "is_recent_ipo",
    ],
    4,
    novelty=True,
)


def _grouped_lof(features_sql: str, group: str, order: str, cols: list[str], dims: int) -> str:
    """Brute-force LOF fitted separately within each ``group`` (k = min(20, n_group - 1))."""
    fin = " AND ".join(finite(f"f{j}") for j in range(1, dims + 1))
    dist = " + ".join(f"(a.f{j} - b.f{j}) * (a.f{j} - b.f{j})" for j in range(1, dims + 1))
    out_cols = ", ".join(f"p.{c}" for c in cols)
    return f"""
WITH p AS (SELECT *, row_number() OVER (ORDER BY {group} NULLS FIRST, {order} NULLS FIRST) AS rid
           FROM ({features_sql})),
fit AS (SELECT * FROM p WHERE {fin}),
n AS (SELECT {group} AS g, least(20, count(*) - 1) AS k FROM fit GROUP BY {group}),
pairs AS (SELECT a.rid, b.rid AS nb, a.{group} AS g, sqrt({dist}) AS d
          FROM fit a JOIN fit b ON a.{group} IS NOT DISTINCT FROM b.{group} AND a.rid <> b.rid),
e AS (SELECT * FROM (SELECT pairs.*, n.k,
                            row_number() OVER (PARTITION BY rid ORDER BY d, nb) AS rk
                     FROM pairs JOIN n ON pairs.g IS NOT DISTINCT FROM n.g)
      WHERE rk <= k),
kd AS (SELECT rid, d AS kdist FROM e WHERE rk = k),
rch AS (SELECT e.rid, e.nb, e.rk, e.k, greatest(e.d, kd.kdist) AS reach
        FROM e JOIN kd ON e.nb = kd.rid),
l AS (SELECT r.rid, 1.0 / (avg(r.reach) + 1e-10) AS lrd, any_value(kd.kdist) AS kdist,
             any_value(r.k) AS k,
             sum(CASE WHEN r.rk < r.k THEN r.reach ELSE 0 END) AS reach_head
      FROM rch r JOIN kd ON r.rid = kd.rid GROUP BY r.rid),
h AS (SELECT e.rid, any_value(e.g) AS g, avg(l2.lrd) AS mean_nb_lrd,
             sum(CASE WHEN e.rk < e.k THEN l2.lrd ELSE 0 END) AS lrd_head
      FROM e JOIN l l2 ON e.nb = l2.rid GROUP BY e.rid),
s AS (SELECT l.rid, h.g, h.mean_nb_lrd / l.lrd AS lof,
             ((l.lrd + h.lrd_head) / l.k) / (1.0 / ((l.kdist + l.reach_head) / l.k + 1e-10)) AS score
      FROM l JOIN h ON l.rid = h.rid),
t AS (SELECT g, quantile_cont(lof, 0.95) AS thr FROM s GROUP BY g)
SELECT {out_cols}, s.score AS anomaly_score,
       CASE WHEN s.score IS NULL THEN NULL WHEN s.score > t.thr THEN 1 ELSE 0 END AS anomaly
FROM p LEFT JOIN s ON p.rid = s.rid LEFT JOIN t ON s.g IS NOT DISTINCT FROM t.g
"""


_BAR_FEATURES = f"""
SELECT hub, day, open, high, low, close, open AS f1, high AS f2, low AS f3, close AS f4
FROM ({GAS_DAILY_OHLC_SQL})
"""
LOF_PER_HUB_DAILY_SQL = _grouped_lof(
    _BAR_FEATURES, "hub", "day", ["hub", "day", "open", "high", "low", "close"], 4
)

# New days of each hub against its history before 2026, by brute force.
GAS_NEW_DAY_SCORES_SQL = f"""
WITH b AS MATERIALIZED (SELECT * FROM ({GAS_DAILY_OHLC_SQL})),
h AS (SELECT * FROM b WHERE day < DATE '2026-01-01'),
n AS (SELECT hub, least(20, count(*) - 1) AS k FROM h GROUP BY hub),
e AS MATERIALIZED (
  SELECT * FROM (
    SELECT a.hub, a.day, o.day AS nb, n.k, d, row_number() OVER (PARTITION BY a.hub, a.day ORDER BY d, o.day) AS rk
    FROM b a JOIN h o ON a.hub = o.hub AND a.day <> o.day JOIN n ON n.hub = a.hub,
         LATERAL (SELECT sqrt((a.open - o.open) * (a.open - o.open) + (a.high - o.high) * (a.high - o.high)
                              + (a.low - o.low) * (a.low - o.low) + (a.close - o.close) * (a.close - o.close)) AS d))
  WHERE rk <= k),
kd AS (SELECT hub, day, d AS kdist FROM e WHERE rk = k AND day < DATE '2026-01-01'),
l AS (SELECT e.hub, e.day, 1.0 / (avg(greatest(e.d, kd.kdist)) + 1e-10) AS lrd
      FROM e JOIN kd ON e.hub = kd.hub AND e.nb = kd.day GROUP BY e.hub, e.day),
s AS (SELECT e.hub, e.day, avg(o.lrd) / any_value(p.lrd) AS score
      FROM e JOIN l o ON e.hub = o.hub AND e.nb = o.day JOIN l p ON e.hub = p.hub AND e.day = p.day
      GROUP BY e.hub, e.day),
t AS (SELECT hub, quantile_cont(score, 0.95) AS thr FROM s WHERE day < DATE '2026-01-01' GROUP BY hub)
SELECT b.hub, b.day, open, high, low, close, score AS anomaly_score, CAST(score > thr AS INTEGER) AS anomaly
FROM b LEFT JOIN s ON b.hub = s.hub AND b.day = s.day LEFT JOIN t ON b.hub = t.hub
WHERE b.day >= DATE '2026-01-01'
"""

ANOMALY_SHARE_BY_HUB_SQL = f"""
SELECT hub, count(*) AS n_days, count(anomaly_score) AS n_scored,
       count(*) FILTER (WHERE anomaly = 1) AS n_flagged,
       min(CASE WHEN anomaly = 1 THEN day END) AS first_flagged,
       max(CASE WHEN anomaly = 1 THEN day END) AS last_flagged,
       max(anomaly_score) AS max_score
FROM ({LOF_PER_HUB_DAILY_SQL})
GROUP BY hub
"""


# Raw CSV text: lines cut at line feeds, trailing carriage return and leading byte-order
# mark removed, blank lines skipped; fields counted as commas outside double quotes + 1.
_CSV_LINES = """
WITH f AS (SELECT file_id, path, regexp_replace(content, '^' || chr(65279), '') AS c FROM csv_files),
l AS (SELECT file_id, path, unnest(string_split(c, chr(10))) AS raw,
             unnest(generate_series(1, len(string_split(c, chr(10))))) AS pos FROM f),
k AS (SELECT file_id, path, pos, regexp_replace(raw, chr(13) || '$', '') AS line FROM l
      WHERE trim(regexp_replace(raw, chr(13) || '$', '')) <> ''),
n AS (SELECT *, CAST(row_number() OVER (PARTITION BY file_id ORDER BY pos) AS INTEGER) AS line_no,
             CAST(1 + length(regexp_replace(line, '"[^"]*"', '', 'g'))
                    - length(replace(regexp_replace(line, '"[^"]*"', '', 'g'), ',', '')) AS INTEGER)
               AS n_fields
      FROM k)
"""

CSV_RAGGED_LINES_SQL = f"""{_CSV_LINES}
SELECT d.file_id, d.line_no, d.n_fields, h.n_fields AS n_header_fields
FROM n d JOIN n h ON h.file_id = d.file_id AND h.line_no = 1
WHERE d.line_no > 1 AND d.n_fields <> h.n_fields
"""


def _csv_fields(line: str) -> str:
    """Fields of a CSV line: commas inside double quotes are masked before splitting,
    then restored, and surrounding quotes are removed."""
    masked = (
        f"array_to_string(list_transform(string_split({line}, '\"'), "
        f"lambda seg, i: CASE WHEN i % 2 = 0 THEN replace(seg, ',', chr(1)) ELSE seg END), '\"')"
    )
    return (
        f"list_transform(string_split({masked}, ','), "
        f"lambda fld: regexp_replace(replace(fld, chr(1), ','), '^\"(.*)\"$', '\\1'))"
    )


CSV_PRICE_EXTRACT_SQL = f"""{_CSV_LINES},
x AS (SELECT *, {_csv_fields('line')} AS fields FROM n
      WHERE path LIKE 'landing/gas/%' OR path LIKE 'landing/gold/%'),
h AS (SELECT file_id, list_transform(fields, lambda fld: trim(fld)) AS header FROM x WHERE line_no = 1)
SELECT x.file_id, x.line_no, split_part(x.path, '/', 2) AS feed,
       {date_of('x.fields[list_position(h.header, \'Date\')]')} AS date,
       {double_of('x.fields[list_position(h.header, \'Price\')]')} AS price
FROM x JOIN h ON x.file_id = h.file_id
WHERE x.line_no > 1 AND list_position(h.header, 'Date') > 0 AND list_position(h.header, 'Price') > 0
"""


CSV_SCAN_INFER_SQL = rf"""{_CSV_LINES},
x AS (SELECT *, {_csv_fields('line')} AS fields FROM n),
h AS (SELECT file_id, fields AS header FROM x WHERE line_no = 1),
hp AS (SELECT file_id, CAST(unnest(generate_series(1, len(header))) AS INTEGER) AS position,
              trim(unnest(header)) AS column_name FROM h),
cells AS (SELECT x.file_id, hp.position, nullif(trim(x.fields[hp.position]), '') AS v
          FROM x JOIN hp ON x.file_id = hp.file_id WHERE x.line_no > 1),
c AS (SELECT *, regexp_full_match(v, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                AND try_cast(v AS DATE) IS NOT NULL AS plain_date
      FROM cells WHERE v IS NOT NULL),
stats AS (
  SELECT file_id, position,
    bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND try_cast(v AS INTEGER) IS NOT NULL) AS i,
    bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND try_cast(v AS BIGINT) IS NOT NULL) AS l,
    bool_and(regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             OR regexp_full_match(v, '(?i)[+-]?nan') OR regexp_full_match(v, '(?i)[+]?infinity')
             OR regexp_full_match(v, '(?i)-infinity')) AS d,
    bool_and(plain_date) AS dt,
    bool_and(plain_date
             OR (regexp_full_match(v, '[0-9]{{4}}-[0-9]{{2}}') AND try_cast(v || '-01' AS DATE) IS NOT NULL)
             OR (regexp_full_match(v, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                 AND substr(v, 12, 2) < '24' AND try_cast(v AS TIMESTAMP) IS NOT NULL)) AS ts,
    bool_or(NOT plain_date) AS not_plain,
    bool_and(lower(v) IN ('true', 'false')) AS b
  FROM c GROUP BY file_id, position)
SELECT hp.file_id, hp.position, hp.column_name,
       coalesce(CASE WHEN s.i THEN 'int' WHEN s.l THEN 'bigint' WHEN s.d THEN 'double'
                     WHEN s.dt THEN 'date' WHEN s.ts AND s.not_plain THEN 'timestamp'
                     WHEN s.b THEN 'boolean' ELSE 'string' END, 'string') AS inferred_type
FROM hp LEFT JOIN stats s ON s.file_id = hp.file_id AND s.position = hp.position
"""

# Flagged days per hub by LOF, as the sweep over all hubs must count them.
GAS_HUB_LOF_COUNTS_SQL = f"SELECT hub, n_days, n_scored, n_flagged FROM ({ANOMALY_SHARE_BY_HUB_SQL})"

# Revisions, gaps and neighbours -----------------------------------------------------------------

GAS_MONTHLY_RESTATEMENTS_SQL = f"""
WITH q AS (SELECT *, CAST(date_trunc('month', {date_of('"Date"')}) AS DATE) AS month, {double_of('"Price"')} AS px
           FROM gas_quotes),
m AS (SELECT DISTINCT quote_id, month FROM q WHERE month IS NOT NULL),
ranked AS (
  SELECT q.*, m.month AS m, q.ingested_at < m.month + INTERVAL 1 MONTH AS early,
         row_number() OVER (PARTITION BY q.quote_id, m.month, q.ingested_at < m.month + INTERVAL 1 MONTH
             ORDER BY ingested_at DESC, fetch_id DESC, "Price" DESC NULLS LAST, "Date" DESC NULLS LAST, hub DESC NULLS LAST) AS rk,
         row_number() OVER (PARTITION BY q.quote_id, m.month
             ORDER BY ingested_at DESC, fetch_id DESC, "Price" DESC NULLS LAST, "Date" DESC NULLS LAST, hub DESC NULLS LAST) AS ra
  FROM q JOIN m ON q.quote_id = m.quote_id),
p AS (SELECT hub, m AS month, quote_id, px FROM ranked WHERE early AND rk = 1 AND month = m AND px IS NOT NULL),
c AS (SELECT hub, m AS month, quote_id, px FROM ranked WHERE ra = 1 AND month = m AND px IS NOT NULL)
SELECT hub, month, count(p.px) AS n_published, count(c.px) AS n_current,
       avg(p.px) AS published_avg_price, avg(c.px) AS current_avg_price,
       bool_or(p.px IS DISTINCT FROM c.px) AS restated
FROM p FULL JOIN c USING (hub, month, quote_id) GROUP BY hub, month
"""

GAS_BASIS_BREAKS_SQL = f"""
WITH b AS MATERIALIZED (SELECT hub, day, close FROM ({GAS_DAILY_OHLC_SQL})),
d AS (SELECT a.hub, a.day, a.close - c.close AS basis FROM b a JOIN b c ON a.day = c.day AND c.hub = 'HUB_CENTRAL'
      WHERE a.hub <> 'HUB_CENTRAL'),
u AS (SELECT *, count(*) OVER w AS n, avg(basis) OVER w AS m, stddev_pop(basis) OVER w AS s
      FROM d WINDOW w AS (PARTITION BY hub ORDER BY day ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT hub, day, basis, CASE WHEN n = 20 THEN m END AS usual_basis, CASE WHEN n = 20 THEN s END AS usual_spread,
       n = 20 AND abs(basis - m) > 3 * s AND abs(basis - m) > 0.001 AS is_break
FROM u
"""

LISTINGS_VALUE_FILL_SQL = f"""
WITH v AS (SELECT {symbol_of('"Symbol"')} AS symbol, snapshot_date, {double_of('market_capitalization')} AS x FROM listings),
k AS (SELECT symbol, snapshot_date, max(x) FILTER (WHERE isfinite(x) AND x > 0) AS x FROM v GROUP BY ALL),
f AS (SELECT k.symbol, k.snapshot_date, arg_max(o.x, o.snapshot_date) AS market_cap, max(o.snapshot_date) AS value_date
      FROM k LEFT JOIN k o ON k.symbol = o.symbol AND o.snapshot_date <= k.snapshot_date AND o.x IS NOT NULL
      GROUP BY k.symbol, k.snapshot_date)
SELECT *, {tier('market_cap / 1e9')} AS market_cap_category FROM f
"""

FETCH_RETRY_LATENCY_SQL = f"""
WITH f AS (SELECT *, {_OK} AS ok FROM feed_fetches),
w AS (SELECT a.fetch_id, a.feed, epoch_us(min(b.fetched_at) - any_value(a.fetched_at)) / 1e6 AS wait
      FROM f a LEFT JOIN f b ON a.feed = b.feed AND b.ok AND b.fetched_at > a.fetched_at
      WHERE NOT a.ok GROUP BY a.fetch_id, a.feed)
SELECT feed, count(*) AS n_failed, count(wait) AS n_recovered, quantile_cont(wait, 0.5) AS median_seconds,
       quantile_cont(wait, 0.95) AS p95_seconds, max(wait) AS max_seconds
FROM w GROUP BY feed
"""

CSV_HEADER_DRIFT_SQL = f"""{_CSV_LINES},
h AS (SELECT file_id, path, split_part(path, '/', 2) AS feed, list_transform({_csv_fields('line')}, lambda fld: trim(fld)) AS header
      FROM n WHERE line_no = 1),
p AS (SELECT *, lag(file_id) OVER w AS previous_file_id, lag(header) OVER w AS old
      FROM h WINDOW w AS (PARTITION BY feed ORDER BY path, file_id)),
o AS (SELECT *, list_filter(header, lambda c, i: list_contains(old, c) AND list_position(header, c) = i) AS a,
             list_filter(old, lambda c, i: list_contains(header, c) AND list_position(old, c) = i) AS b
      FROM p WHERE old IS NOT NULL AND old <> header)
SELECT file_id, feed, previous_file_id,
       list_sort(list_distinct(list_filter(header, lambda c: NOT list_contains(old, c)))) AS added,
       list_sort(list_distinct(list_filter(old, lambda c: NOT list_contains(header, c)))) AS removed, a <> b AS is_reordered
FROM o
"""

_REASONS = [("avg_price", 1), ("max_price", 2), ("min_price", 3), ('"Year"', 4), ('"Month"', 5)]

ANOMALY_REASONS_SQL = f"""
WITH s AS MATERIALIZED ({LOF_GAS_SQL}),
c AS ({" UNION ALL ".join(
    f"SELECT hub, \"Year\" AS y, \"Month\" AS m, anomaly_score, anomaly, {i} AS i, '{c.strip(chr(34))}' AS reason, CAST({c} AS DOUBLE) AS value FROM s WHERE anomaly_score IS NOT NULL"
    for c, i in _REASONS)}),
q AS (SELECT hub, i, quantile_cont(value, 0.5) AS typical, quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS spread
      FROM c GROUP BY hub, i),
d AS (SELECT c.*, typical, abs(value - typical) / spread AS deviation
      FROM c JOIN q ON c.hub = q.hub AND c.i = q.i WHERE anomaly = 1 AND spread > 0),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY hub, y, m ORDER BY deviation DESC, i) AS r FROM d) WHERE r = 1)
SELECT s.hub, s."Year", s."Month", s.anomaly_score, reason, value, typical, deviation
FROM s LEFT JOIN b ON s.hub = b.hub AND s."Year" = b.y AND s."Month" = b.m WHERE s.anomaly = 1
"""

_PLANTED = f"""
SELECT *, CAST("Year" AS DOUBLE) AS f1, CAST("Month" AS DOUBLE) AS f2, avg_price AS f3, max_price AS f4, min_price AS f5
FROM (SELECT hub, "Year", "Month", avg_price * x AS avg_price, max_price * x AS max_price, min_price * x AS min_price, x
      FROM (SELECT *, CASE WHEN row_number() OVER (ORDER BY hub, "Year", "Month") % 50 = 0 THEN 10 ELSE 1 END AS x
            FROM ({_GAS_FEATURES})
            WHERE {' AND '.join(finite(f'f{j}') for j in range(1, 6))}))
"""

# The LOF row of the comparison; the other two detectors draw at random.
PLANTED_RECALL_LOF_SQL = f"""
SELECT 'lof' AS method, count(*) AS n_rows, count(*) FILTER (WHERE x = 10) AS n_planted,
       count(*) FILTER (WHERE anomaly = 1) AS n_flagged, count(*) FILTER (WHERE anomaly = 1 AND x = 10) AS n_found
FROM ({_lof(_PLANTED, ["hub", '"Year"', '"Month"'], [*_GAS_COLS, "x"], 5, novelty=True)})
"""
