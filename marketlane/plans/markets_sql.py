"""DuckDB statements of what the market jobs return, over the landed tables
registered as views under their own names.

They restate each job's result from the raw messages in plain SQL, as an
independent check of the Spark plans. DuckDB's JSON reader rejects bare NaN,
so NaN and Infinity tokens are first turned into marker strings (`"~~NaN"`); every typing rule of the
decoder is then spelled out per field.
"""

from __future__ import annotations

from marketlane.schemas import MARKET_WIRE_FIELDS

# Largest double that still rounds to a finite 32-bit float.
FLOAT32_OVERFLOW = "3.4028235677973366e38"


def _double(path: str) -> str:
    return (
        f"CASE json_type(j, '{path}') WHEN 'DOUBLE' THEN CAST(json_extract(j, '{path}') AS DOUBLE) "
        f"WHEN 'BIGINT' THEN CAST(json_extract(j, '{path}') AS DOUBLE) "
        f"WHEN 'UBIGINT' THEN CAST(json_extract(j, '{path}') AS DOUBLE) "
        f"WHEN 'VARCHAR' THEN CASE json_extract_string(j, '{path}') WHEN '~~NaN' THEN 'NaN'::DOUBLE "
        f"WHEN '~~Infinity' THEN 'Infinity'::DOUBLE WHEN '~~-Infinity' THEN '-Infinity'::DOUBLE END END"
    )


def _int(path: str) -> str:
    return (
        f"CASE WHEN json_type(j, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"AND TRY_CAST(json_extract(j, '{path}') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 "
        f"THEN CAST(json_extract(j, '{path}') AS INTEGER) END"
    )


def _string(path: str) -> str:
    return (
        f"CASE json_type(j, '{path}') WHEN 'VARCHAR' THEN json_extract_string(j, '{path}') "
        f"WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '{path}') AS VARCHAR) END"
    )


def _timestamp(col: str) -> str:
    date = r"\d{4}-\d{2}-\d{2}"
    time = r"\d{2}:\d{2}:\d{2}(\.\d{1,9})?"
    return (
        f"CASE WHEN regexp_full_match({col}, '{date}[T ]{time}(Z|[+-]\\d{{2}}:?\\d{{2}})') "
        f"THEN TRY_CAST({col} AS TIMESTAMPTZ) "
        f"WHEN regexp_full_match({col}, '{date}[T ]{time}') THEN TRY_CAST({col} || 'Z' AS TIMESTAMPTZ) "
        f"WHEN regexp_full_match({col}, '{date}') THEN TRY_CAST({col} || 'T00:00:00Z' AS TIMESTAMPTZ) END"
    )


def _narrow(col: str) -> str:
    return (
        f"CASE WHEN {col} >= {FLOAT32_OVERFLOW} THEN 'Infinity'::FLOAT "
        f"WHEN {col} <= -{FLOAT32_OVERFLOW} THEN '-Infinity'::FLOAT ELSE CAST({col} AS FLOAT) END"
    )


def _day(col: str) -> str:
    return f"floor(epoch_us({col}) / 86400000000.0)"


def _wire_columns() -> str:
    cols = []
    for name, kind in MARKET_WIRE_FIELDS:
        path = f"$.{name}"
        expr = {"DoubleType()": _double, "IntegerType()": _int, "StringType()": _string}[repr(kind)](path)
        cols.append(f"{expr} AS {name}")
    return ",\n    ".join(cols)


# Decoded market messages: the 25 document columns with partition, offset and
# timestamp of their message, one row per message.
DECODED_MARKETS_CTE = f"""
WITH texts AS (
  SELECT "partition", "offset", "timestamp",
         regexp_replace(try(decode(value)), '([:,\\[]\\s*)(-?Infinity|NaN)(\\s*[,}}\\]])', '\\1"~~\\2"\\3', 'g') AS t
  FROM market_messages
), parsed AS (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN coalesce(try(json_type(t)) = 'OBJECT', false) THEN CAST(t AS JSON) END AS j
  FROM texts
), wire AS (
  SELECT "partition", "offset", "timestamp", j,
    {_wire_columns()}
  FROM parsed
), typed AS (
  SELECT * REPLACE (
      {_timestamp('ath_date')} AS ath_date,
      {_timestamp('atl_date')} AS atl_date,
      {_timestamp('last_updated')} AS last_updated,
      {_narrow('total_volume')} AS total_volume,
      {_narrow('circulating_supply')} AS circulating_supply)
  FROM wire
), decoded AS (
  SELECT *,
    CAST({_day('last_updated')} - {_day('ath_date')} AS INTEGER) AS days_from_ath,
    CAST({_day('last_updated')} - {_day('atl_date')} AS INTEGER) AS days_from_atl,
    CASE WHEN total_volume IS NULL OR current_price IS NULL OR circulating_supply IS NULL
              OR current_price = 0 OR circulating_supply = 0 THEN NULL
         ELSE ((CAST(total_volume AS DOUBLE) / current_price) / CAST(circulating_supply AS DOUBLE)) * 100 END
      AS circulating_movement
  FROM typed
)"""

DOCUMENT_COLUMNS = ", ".join(n for n, _ in MARKET_WIRE_FIELDS) + ", days_from_ath, days_from_atl, circulating_movement"

MARKET_ETL_SQL = DECODED_MARKETS_CTE + f"\nSELECT {DOCUMENT_COLUMNS} FROM decoded"

# Distinct snapshots: per (gecko_id, last_updated) the message with the
# smallest (timestamp, partition, offset).
SNAPSHOTS_CTE = DECODED_MARKETS_CTE + """, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY gecko_id, last_updated
                               ORDER BY "timestamp", "partition", "offset") AS rn,
         count(*) OVER (PARTITION BY gecko_id, last_updated) AS n_messages,
         min("timestamp") OVER (PARTITION BY gecko_id, last_updated) AS first_seen,
         max("timestamp") OVER (PARTITION BY gecko_id, last_updated) AS last_seen
  FROM decoded WHERE gecko_id IS NOT NULL AND last_updated IS NOT NULL
), snapshots AS (
  SELECT * EXCLUDE (rn), CAST(timezone('UTC', last_updated) AS DATE) AS day FROM ranked WHERE rn = 1
)"""

MARKET_SNAPSHOTS_SQL = SNAPSHOTS_CTE + """
SELECT gecko_id, last_updated, current_price, market_cap, total_volume, circulating_supply,
       circulating_movement, n_messages, first_seen, last_seen
FROM snapshots"""

LATEST_CTE = DECODED_MARKETS_CTE + """, latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY gecko_id
                                 ORDER BY last_updated DESC, "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
    FROM decoded WHERE gecko_id IS NOT NULL AND last_updated IS NOT NULL) WHERE rn = 1
)"""

LATEST_MARKET_PER_COIN_SQL = LATEST_CTE + """
SELECT gecko_id, last_updated, current_price, market_cap, market_cap_rank, total_volume,
       circulating_movement, days_from_ath
FROM latest"""

VALID_PRICE = "(current_price IS NOT NULL AND NOT isnan(current_price) AND current_price > 0)"

OHLC_CTE = SNAPSHOTS_CTE + f""", ohlc AS (
  SELECT gecko_id, day,
         arg_min(current_price, last_updated) AS open, max(current_price) AS high,
         min(current_price) AS low, arg_max(current_price, last_updated) AS close,
         count(*) AS n_snapshots
  FROM snapshots WHERE {VALID_PRICE}
  GROUP BY gecko_id, day
)"""

DAILY_OHLC_SQL = OHLC_CTE + "\nSELECT gecko_id, day, open, high, low, close, n_snapshots FROM ohlc"

RETURNS_CTE = OHLC_CTE + """, returns AS (
  SELECT gecko_id, day, lag(day) OVER w AS prev_day, close / lag(close) OVER w - 1 AS ret
  FROM ohlc WINDOW w AS (PARTITION BY gecko_id ORDER BY day)
)"""

DAILY_RETURNS_SQL = RETURNS_CTE + "\nSELECT gecko_id, day, prev_day, ret FROM returns WHERE prev_day IS NOT NULL"

COIN_VOLATILITY_SQL = RETURNS_CTE + """
SELECT gecko_id, count(*) AS n_returns, avg(ret) AS mean_ret, stddev_samp(ret) AS std_ret
FROM returns WHERE prev_day IS NOT NULL
GROUP BY gecko_id HAVING count(*) >= 2"""

ROLLING_PRICE_7D_SQL = OHLC_CTE + """
SELECT a.gecko_id, a.day, a.close, avg(b.close) AS avg_close_7d, CAST(count(*) AS INTEGER) AS n_days
FROM ohlc a JOIN ohlc b ON a.gecko_id = b.gecko_id AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.gecko_id, a.day, a.close"""

DAY_CAPS_CTE = SNAPSHOTS_CTE + """, caps AS (
  SELECT day, gecko_id, arg_max(market_cap, last_updated) AS market_cap
  FROM snapshots WHERE market_cap IS NOT NULL AND NOT isnan(market_cap) AND market_cap > 0
  GROUP BY day, gecko_id
)"""

DAILY_TOP_MARKET_CAP_SQL = DAY_CAPS_CTE + """
SELECT day, rank, gecko_id, market_cap FROM (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY market_cap DESC, gecko_id) AS INTEGER) AS rank,
         gecko_id, market_cap FROM caps) WHERE rank <= 10"""

MARKET_DOMINANCE_SQL = DAY_CAPS_CTE + """
SELECT day, gecko_id, market_cap, market_cap / sum(market_cap) OVER (PARTITION BY day) AS share FROM caps"""

TOP_MOVERS_DAILY_SQL = SNAPSHOTS_CTE + """, changes AS (
  SELECT day, gecko_id, arg_max(price_change_percentage_24h, last_updated) AS change_pct
  FROM snapshots WHERE price_change_percentage_24h IS NOT NULL AND NOT isnan(price_change_percentage_24h)
  GROUP BY day, gecko_id
), movers AS (
  SELECT day, 'gainer' AS direction,
         CAST(row_number() OVER (PARTITION BY day ORDER BY change_pct DESC, gecko_id) AS INTEGER) AS rank,
         gecko_id, change_pct FROM changes
  UNION ALL
  SELECT day, 'loser', CAST(row_number() OVER (PARTITION BY day ORDER BY change_pct ASC, gecko_id) AS INTEGER),
         gecko_id, change_pct FROM changes
)
SELECT day, direction, rank, gecko_id, change_pct FROM movers WHERE rank <= 5"""

OBSERVED_EXTREMES_SQL = SNAPSHOTS_CTE + f""", per_coin AS (
  SELECT gecko_id,
    max(current_price) FILTER (WHERE {VALID_PRICE}) AS max_price,
    min(current_price) FILTER (WHERE {VALID_PRICE}) AS min_price,
    max(ath) FILTER (WHERE ath IS NOT NULL AND NOT isnan(ath)) AS reported_ath,
    count(*) FILTER (WHERE {VALID_PRICE}) AS n_valid
  FROM snapshots GROUP BY gecko_id
)
SELECT p.gecko_id, p.max_price,
  (SELECT min(s.last_updated) FROM snapshots s WHERE s.gecko_id = p.gecko_id AND s.current_price = p.max_price)
    AS max_at,
  p.min_price,
  (SELECT min(s.last_updated) FROM snapshots s WHERE s.gecko_id = p.gecko_id AND s.current_price = p.min_price)
    AS min_at,
  p.reported_ath, p.max_price > p.reported_ath AS ath_exceeded
FROM per_coin p WHERE n_valid > 0"""

ATH_RECENCY_BUCKETS_SQL = LATEST_CTE + """
SELECT CASE WHEN days_from_ath IS NULL THEN 'unknown' WHEN days_from_ath < 0 THEN 'negative'
            WHEN days_from_ath <= 30 THEN '0-30' WHEN days_from_ath <= 365 THEN '31-365'
            WHEN days_from_ath <= 1095 THEN '366-1095' ELSE '>1095' END AS bucket,
       count(*) AS n_coins
FROM latest GROUP BY 1"""

COIN_TURNOVER_SQL = SNAPSHOTS_CTE + """
SELECT gecko_id, count(*) AS n_snapshots, avg(circulating_movement) AS mean_movement,
       max(circulating_movement) AS max_movement
FROM snapshots WHERE circulating_movement IS NOT NULL AND isfinite(circulating_movement)
GROUP BY gecko_id"""

DISTINCT_MESSAGES_CTE = DECODED_MARKETS_CTE + """, messages AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY "partition", "offset") AS rn FROM decoded) WHERE rn = 1
)"""

LATE_ARRIVALS_SQL = DISTINCT_MESSAGES_CTE + """
SELECT "partition", "offset", gecko_id, last_updated, "timestamp",
       CAST(floor((epoch_us("timestamp") - epoch_us(last_updated)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM messages
WHERE last_updated IS NOT NULL AND epoch_us("timestamp") - epoch_us(last_updated) > 3600000000"""

OFFSET_GAPS_SQL = """
SELECT "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS n_offsets,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM market_messages GROUP BY "partition\""""

SUPPLY_ANOMALIES_SQL = DISTINCT_MESSAGES_CTE + """
SELECT "partition", "offset", rule, gecko_id, circulating_supply, total_supply, max_supply FROM (
  SELECT *, 'circ_over_total' AS rule FROM messages
  WHERE circulating_supply IS NOT NULL AND isfinite(circulating_supply) AND total_supply IS NOT NULL
    AND isfinite(total_supply) AND CAST(circulating_supply AS DOUBLE) > total_supply
  UNION ALL
  SELECT *, 'total_over_max' FROM messages
  WHERE total_supply IS NOT NULL AND max_supply IS NOT NULL AND NOT isnan(total_supply) AND NOT isnan(max_supply)
    AND total_supply > max_supply
  UNION ALL
  SELECT *, 'circ_infinite' FROM messages WHERE isinf(circulating_supply))"""

PRICE_BAND_VIOLATIONS_SQL = DISTINCT_MESSAGES_CTE + """, checked AS (
  SELECT * FROM messages WHERE current_price IS NOT NULL AND high_24h IS NOT NULL AND low_24h IS NOT NULL
    AND NOT isnan(current_price) AND NOT isnan(high_24h) AND NOT isnan(low_24h)
)
SELECT "partition", "offset", rule, gecko_id, current_price, high_24h, low_24h FROM (
  SELECT *, 'high_below_low' AS rule FROM checked WHERE high_24h < low_24h
  UNION ALL SELECT *, 'above_high' FROM checked WHERE current_price > high_24h
  UNION ALL SELECT *, 'below_low' FROM checked WHERE current_price < low_24h)"""

MARKET_CAP_MISMATCH_SQL = SNAPSHOTS_CTE + f"""
SELECT gecko_id, last_updated, market_cap, implied_cap, abs(market_cap - implied_cap) / market_cap AS rel_diff
FROM (SELECT *, current_price * CAST(circulating_supply AS DOUBLE) AS implied_cap FROM snapshots
      WHERE {VALID_PRICE} AND market_cap IS NOT NULL AND NOT isnan(market_cap) AND market_cap > 0
        AND circulating_supply IS NOT NULL AND isfinite(circulating_supply) AND circulating_supply > 0)
WHERE abs(market_cap - implied_cap) / market_cap > 0.05"""

INGEST_LAG_DAILY_SQL = DISTINCT_MESSAGES_CTE + """, lags AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day,
         CAST(floor((epoch_us("timestamp") - epoch_us(last_updated)) / 1000000.0) AS BIGINT) AS lag
  FROM messages WHERE last_updated IS NOT NULL
)
SELECT day, count(*) AS n_messages, count(*) FILTER (WHERE lag > 3600) AS n_late, max(lag) AS max_lag,
       CAST(quantile_disc(lag, 0.5) AS BIGINT) AS p50_lag, CAST(quantile_disc(lag, 0.95) AS BIGINT) AS p95_lag
FROM lags GROUP BY day"""

DECODE_FAILURE_RATE_SQL = """
WITH m AS (
  SELECT "partition", "offset", any_value("timestamp") AS ts,
         any_value(regexp_replace(try(decode(value)), '([:,\\[]\\s*)(-?Infinity|NaN)(\\s*[,}\\]])', '\\1"x"\\3', 'g'))
           AS t
  FROM market_messages GROUP BY "partition", "offset"
), flagged AS (
  SELECT "partition", CAST(timezone('UTC', ts) AS DATE) AS day,
         NOT coalesce(try(json_type(t)) = 'OBJECT', false) AS bad
  FROM m
)
SELECT "partition", day, count(*) AS n_messages, count(*) FILTER (WHERE bad) AS n_bad,
       count(*) FILTER (WHERE bad) / count(*) AS bad_share
FROM flagged GROUP BY "partition", day"""

STALE_SNAPSHOTS_SQL = DISTINCT_MESSAGES_CTE + """
SELECT gecko_id, last_updated, count(*) AS n_messages,
       CAST(floor((epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1000000.0) AS BIGINT) AS span_seconds
FROM messages WHERE gecko_id IS NOT NULL AND last_updated IS NOT NULL
GROUP BY gecko_id, last_updated HAVING count(*) >= 3"""

SNAPSHOT_GAPS_SQL = DECODED_MARKETS_CTE + """, times AS (
  SELECT DISTINCT gecko_id, last_updated FROM decoded WHERE gecko_id IS NOT NULL AND last_updated IS NOT NULL
), pairs AS (
  SELECT gecko_id, lag(last_updated) OVER (PARTITION BY gecko_id ORDER BY last_updated) AS gap_start,
         last_updated AS gap_end FROM times
)
SELECT gecko_id, gap_start, gap_end,
       CAST(floor((epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0) AS BIGINT) AS gap_seconds
FROM pairs WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 21600000000"""

MARKET_PREVIEW_SQL = DISTINCT_MESSAGES_CTE + """
SELECT "partition", "offset", gecko_id, current_price, last_updated, circulating_movement
FROM messages ORDER BY "partition", "offset" LIMIT 5"""

MARKET_LOOKUP_LISTED_SQL = DECODED_MARKETS_CTE + """, catalog_ids AS (
  SELECT DISTINCT json_extract_string(try(decode(value)), '$.gecko_id') AS gecko_id
  FROM catalog_messages
  WHERE coalesce(try(json_type(try(decode(value)), '$.gecko_id')) = 'VARCHAR', false)
)
SELECT "partition", "offset", gecko_id, last_updated, current_price
FROM decoded WHERE gecko_id IN (SELECT gecko_id FROM catalog_ids)"""

MARKETS_WITHOUT_CATALOG_SQL = DECODED_MARKETS_CTE + """, catalog_ids AS (
  SELECT DISTINCT json_extract_string(try(decode(value)), '$.gecko_id') AS gecko_id
  FROM catalog_messages
  WHERE coalesce(try(json_type(try(decode(value)), '$.gecko_id')) = 'VARCHAR', false)
)
SELECT gecko_id, count(*) AS n_messages, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM decoded WHERE gecko_id IS NOT NULL AND gecko_id NOT IN (SELECT gecko_id FROM catalog_ids)
GROUP BY gecko_id"""

HEAVY_HITTER_COINS_SQL = DECODED_MARKETS_CTE + """, counts AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, gecko_id, count(*) AS n
  FROM decoded WHERE gecko_id IS NOT NULL GROUP BY 1, 2
)
SELECT day, gecko_id, CAST(n AS DOUBLE) AS approx_count
FROM (SELECT *, sum(n) OVER (PARTITION BY day) AS total FROM counts)
WHERE n >= 0.01 * total"""

# One row per distinct message with its 25 decoded columns: the final state
# of the rerun-safe load and of the de-duplicating stream.
DISTINCT_MESSAGE_DOCUMENTS_SQL = DISTINCT_MESSAGES_CTE + f"""
SELECT "partition", "offset", {DOCUMENT_COLUMNS} FROM messages"""

MARKET_HISTORY_EXPORT_SQL = SNAPSHOTS_CTE + """
SELECT day AS snapshot_date, gecko_id, last_updated, current_price, market_cap, total_volume,
       circulating_supply, circulating_movement
FROM snapshots"""

PRICE_CHANGE_AUDIT_SQL = SNAPSHOTS_CTE + f""", probes AS (
  SELECT gecko_id, last_updated, current_price, price_change_24h,
         last_updated - INTERVAL 24 HOUR AS target
  FROM snapshots WHERE {VALID_PRICE} AND price_change_24h IS NOT NULL
), bases AS (
  SELECT gecko_id, last_updated AS base_updated, current_price AS base_price FROM snapshots
), matched AS (
  SELECT p.*, b.base_updated, b.base_price
  FROM probes p ASOF JOIN bases b ON p.gecko_id = b.gecko_id AND b.base_updated <= p.target
)
SELECT gecko_id, last_updated, base_updated, price_change_24h AS reported,
       current_price - base_price AS computed, abs(price_change_24h - (current_price - base_price)) AS abs_diff
FROM matched
WHERE base_updated >= last_updated - INTERVAL 25 HOUR
  AND base_price IS NOT NULL AND NOT isnan(base_price) AND base_price > 0"""

MARKET_UPSERT_DOCUMENTS_SQL = DECODED_MARKETS_CTE + f""", from_messages AS (
  SELECT {DOCUMENT_COLUMNS}, 'message' AS source FROM decoded
  WHERE gecko_id IS NOT NULL AND last_updated IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY gecko_id, last_updated
                             ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
), from_documents AS (
  SELECT {DOCUMENT_COLUMNS}, 'document' AS source FROM market_documents
  WHERE gecko_id IS NOT NULL AND last_updated IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY gecko_id, last_updated ORDER BY _id) = 1
)
SELECT * FROM from_messages
UNION ALL
SELECT * FROM from_documents d
WHERE NOT EXISTS (SELECT 1 FROM from_messages m WHERE m.gecko_id = d.gecko_id AND m.last_updated = d.last_updated)"""


_KNOWN_KEYS = "[" + ", ".join(f"'{n}'" for n, _ in MARKET_WIRE_FIELDS) + "]"
_MISMATCH = " OR ".join(
    f"(coalesce(json_type(j, '$.{n}'), 'NULL') <> 'NULL' AND {n} IS NULL)" for n, _ in MARKET_WIRE_FIELDS
)

# Failing messages with their sorted rule names; one row per distinct message.
MARKET_VALIDATE_SQL = DISTINCT_MESSAGES_CTE + f""", checks AS (
  SELECT "partition", "offset", gecko_id,
    CASE WHEN j IS NULL THEN ['bad_json'] ELSE list_concat(
      CASE WHEN last_updated IS NULL THEN ['bad_last_updated'] ELSE [] END,
      CASE WHEN NOT coalesce({VALID_PRICE}, false) THEN ['bad_price'] ELSE [] END,
      CASE WHEN circulating_supply IS NULL OR circulating_supply <= 0 OR isinf(circulating_supply)
           THEN ['bad_supply'] ELSE [] END,
      CASE WHEN gecko_id IS NULL THEN ['no_id'] ELSE [] END,
      CASE WHEN {_MISMATCH} THEN ['type_mismatch'] ELSE [] END,
      CASE WHEN NOT list_has_all({_KNOWN_KEYS}, json_keys(j)) THEN ['unknown_key'] ELSE [] END) END AS reasons
  FROM messages
)
SELECT "partition", "offset", gecko_id, reasons FROM checks WHERE len(reasons) > 0"""
