"""DuckDB statements of what the current-catalog jobs return, over the landed
tables registered as views under their own names."""

from __future__ import annotations

# Each coin's latest catalog entry: the message with the greatest
# (timestamp, offset) among those with a non-NULL id; `platforms` is the JSON
# object as sent, or NULL when it is not an object.
LATEST_CATALOG_CTE = """
WITH texts AS (
  SELECT "timestamp", "offset", try(decode(value)) AS t FROM catalog_messages
), parsed AS (
  SELECT "timestamp", "offset",
         CASE WHEN coalesce(try(json_type(t)) = 'OBJECT', false) THEN CAST(t AS JSON) END AS j
  FROM texts
), entries AS (
  SELECT "timestamp", "offset",
    CASE json_type(j, '$.gecko_id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.gecko_id')
         WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.gecko_id') AS VARCHAR) END AS gecko_id,
    CASE json_type(j, '$.symbol') WHEN 'VARCHAR' THEN json_extract_string(j, '$.symbol')
         WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.symbol') AS VARCHAR) END AS symbol,
    CASE json_type(j, '$.name') WHEN 'VARCHAR' THEN json_extract_string(j, '$.name')
         WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.name') AS VARCHAR) END AS name,
    CASE WHEN json_type(j, '$.platforms') = 'OBJECT' THEN json_extract(j, '$.platforms') END AS platforms
  FROM parsed
), latest AS (
  SELECT * FROM entries WHERE gecko_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY gecko_id ORDER BY "timestamp" DESC, "offset" DESC) = 1
), platform_rows AS (
  SELECT l.gecko_id, e.key AS chain,
         CASE e.type WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(e.value, '$')
              ELSE CAST(e.value AS VARCHAR) END AS address
  FROM latest l, json_each(l.platforms) e
  WHERE l.platforms IS NOT NULL
), counted AS (
  SELECT gecko_id, chain, address,
         CASE WHEN address LIKE '0x%' OR address LIKE '0X%' THEN lower(address) ELSE address END AS norm
  FROM platform_rows WHERE chain <> '' AND address IS NOT NULL AND address <> ''
)"""

CATALOG_PLATFORMS_SQL = LATEST_CATALOG_CTE + "\nSELECT gecko_id, chain, address FROM platform_rows"

CHAIN_COIN_COUNTS_SQL = LATEST_CATALOG_CTE + """
SELECT chain, count(DISTINCT gecko_id) AS n_coins FROM counted GROUP BY chain"""

SHARED_CONTRACT_ADDRESSES_SQL = LATEST_CATALOG_CTE + """
SELECT chain, norm AS address, count(DISTINCT gecko_id) AS n_coins, list_sort(list(DISTINCT gecko_id)) AS gecko_ids
FROM counted GROUP BY chain, norm HAVING count(DISTINCT gecko_id) >= 2"""

SYMBOL_COLLISIONS_SQL = LATEST_CATALOG_CTE + """
SELECT symbol_norm, count(DISTINCT gecko_id) AS n_coins, list_sort(list(DISTINCT gecko_id)) AS gecko_ids
FROM (SELECT lower(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol_norm, gecko_id
      FROM latest WHERE symbol IS NOT NULL)
GROUP BY symbol_norm HAVING count(DISTINCT gecko_id) >= 2"""


def platforms_map(col: str) -> str:
    """A JSON object of chain to address as a MAP, values as the decoder types
    strings; NULL stays NULL and an empty object gives an empty map."""
    return f"""CASE WHEN {col} IS NOT NULL THEN coalesce(
    (SELECT map_from_entries(list({{'key': e.key, 'value': CASE e.type WHEN 'NULL' THEN NULL
                                   WHEN 'VARCHAR' THEN json_extract_string(e.value, '$')
                                   ELSE CAST(e.value AS VARCHAR) END}}))
     FROM json_each({col}) e),
    CAST(MAP {{}} AS MAP(VARCHAR, VARCHAR))) END"""


CATALOG_LATEST_SQL = LATEST_CATALOG_CTE + f""", spans AS (
  SELECT gecko_id, min(CAST(timezone('UTC', "timestamp") AS DATE)) AS first_seen,
         max(CAST(timezone('UTC', "timestamp") AS DATE)) AS last_seen
  FROM entries WHERE gecko_id IS NOT NULL GROUP BY gecko_id
), last_day AS (
  SELECT max(CAST(timezone('UTC', "timestamp") AS DATE)) AS d FROM catalog_messages
)
SELECT l.gecko_id, l.symbol, l.name, {platforms_map("l.platforms")} AS platforms,
  s.first_seen, s.last_seen, s.last_seen = (SELECT d FROM last_day) AS listed
FROM latest l JOIN spans s USING (gecko_id)"""

# Every catalog message decoded, one row per message, repeats included.
CATALOG_ETL_SQL = LATEST_CATALOG_CTE + f"""
SELECT gecko_id, symbol, name, {platforms_map("platforms")} AS platforms FROM entries"""

# Entries per coin and crawl day (the day's message with the greatest
# (timestamp, offset)), with the day's position among all crawl days and a
# canonical form of the entry for equality (maps as sorted entry lists).
DAY_ENTRIES_CTE = LATEST_CATALOG_CTE + f""", days AS (
  SELECT d, CAST(row_number() OVER (ORDER BY d) - 1 AS INTEGER) AS i
  FROM (SELECT DISTINCT CAST(timezone('UTC', "timestamp") AS DATE) AS d FROM catalog_messages)
), day_entries AS (
  SELECT e.gecko_id, e.symbol, e.name, {platforms_map("e.platforms")} AS platforms, days.d, days.i
  FROM entries e JOIN days ON days.d = CAST(timezone('UTC', e."timestamp") AS DATE)
  WHERE e.gecko_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY e.gecko_id, days.d ORDER BY e."timestamp" DESC, e."offset" DESC) = 1
), keyed AS (
  SELECT *, [symbol, name] AS texts,
         CASE WHEN platforms IS NULL THEN NULL ELSE list_sort(map_entries(platforms)) END AS plist
  FROM day_entries
)"""

CATALOG_HISTORY_SQL = DAY_ENTRIES_CTE + """, marked AS (
  SELECT *, CASE WHEN lag(i) OVER w IS NULL OR lag(i) OVER w <> i - 1
                   OR lag(texts) OVER w IS DISTINCT FROM texts OR lag(plist) OVER w IS DISTINCT FROM plist
                 THEN 1 ELSE 0 END AS new_run
  FROM keyed WINDOW w AS (PARTITION BY gecko_id ORDER BY i)
), runs AS (
  SELECT *, sum(new_run) OVER (PARTITION BY gecko_id ORDER BY i ROWS UNBOUNDED PRECEDING) AS run FROM marked
), versions AS (
  SELECT gecko_id, run, min(d) AS valid_from, max(i) AS last_i,
         arg_min(symbol, i) AS symbol, arg_min(name, i) AS name, arg_min(platforms, i) AS platforms
  FROM runs GROUP BY gecko_id, run
)
SELECT v.gecko_id, v.valid_from, nd.d AS valid_to, v.symbol, v.name, v.platforms
FROM versions v LEFT JOIN days nd ON nd.i = v.last_i + 1"""

CATALOG_CHANGES_SQL = DAY_ENTRIES_CTE + """, pairs AS (
  SELECT coalesce(c.gecko_id, p.gecko_id) AS gecko_id, days.d AS crawl_day, c.gecko_id IS NOT NULL AS cur,
         p.gecko_id IS NOT NULL AS prev, p.symbol AS p_symbol, c.symbol AS c_symbol, p.name AS p_name,
         c.name AS c_name, p.plist AS p_plist, c.plist AS c_plist
  FROM days
  JOIN (SELECT * FROM keyed) c ON c.i = days.i
  FULL OUTER JOIN (SELECT * FROM keyed) p ON p.gecko_id = c.gecko_id AND p.i = c.i - 1
  WHERE days.i > 0
), all_pairs AS (
  SELECT * FROM pairs
  UNION ALL
  SELECT p.gecko_id, days.d, false, true, p.symbol, NULL, p.name, NULL, p.plist, NULL
  FROM keyed p JOIN days ON days.i = p.i + 1
  WHERE NOT EXISTS (SELECT 1 FROM keyed c WHERE c.gecko_id = p.gecko_id AND c.i = p.i + 1)
)
SELECT crawl_day, gecko_id, change, old_value, new_value FROM (
  SELECT crawl_day, gecko_id, 'added' AS change, NULL AS old_value, NULL AS new_value FROM all_pairs
  WHERE cur AND NOT prev
  UNION ALL SELECT crawl_day, gecko_id, 'removed', NULL, NULL FROM all_pairs WHERE prev AND NOT cur
  UNION ALL SELECT crawl_day, gecko_id, 'symbol', p_symbol, c_symbol FROM all_pairs
  WHERE cur AND prev AND p_symbol IS DISTINCT FROM c_symbol
  UNION ALL SELECT crawl_day, gecko_id, 'name', p_name, c_name FROM all_pairs
  WHERE cur AND prev AND p_name IS DISTINCT FROM c_name
  UNION ALL SELECT crawl_day, gecko_id, 'platforms', NULL, NULL FROM all_pairs
  WHERE cur AND prev AND p_plist IS DISTINCT FROM c_plist)"""
