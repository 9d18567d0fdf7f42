"""DuckDB statements of what the download-planning and collection jobs return,
over the landed tables registered as views under their own names."""

from __future__ import annotations

from marketlane.schemas import MARKET_DOCUMENT_FIELDS

DOWNLOAD_PLAN_SQL = """
WITH pairs AS (
  SELECT file_id, dest_path, bool_or(overwrite) AS overwrite, bool_or(unzip) AS unzip
  FROM download_manifest GROUP BY file_id, dest_path
), per_dest AS (
  SELECT dest_path, count(DISTINCT file_id) AS n_ids FROM download_manifest GROUP BY dest_path
), present AS (
  SELECT DISTINCT path FROM archive_files
)
SELECT p.file_id, p.dest_path, p.overwrite, p.unzip, e.path IS NOT NULL AS "exists",
       CASE WHEN e.path IS NULL THEN 'download' WHEN p.overwrite THEN 'replace' ELSE 'skip' END AS action,
       d.n_ids > 1 AS conflict
FROM pairs p JOIN per_dest d USING (dest_path) LEFT JOIN present e ON e.path = 'file:' || p.dest_path"""

MANIFEST_CONFLICTS_SQL = """
SELECT dest_path, count(DISTINCT file_id) AS n_file_ids, list_sort(list(DISTINCT file_id)) AS file_ids
FROM download_manifest GROUP BY dest_path HAVING count(DISTINCT file_id) > 1"""

ATL_REPAIR_SQL = """
SELECT _id, gecko_id, last_updated, atl AS atl_stored,
       CASE WHEN current_price IS NOT NULL AND atl_change_percentage IS NOT NULL
                 AND NOT isnan(current_price) AND NOT isnan(atl_change_percentage)
                 AND current_price > 0 AND 1 + atl_change_percentage / 100 > 0
            THEN current_price / (1 + atl_change_percentage / 100) END AS atl_repaired
FROM market_documents"""

_COLUMNS = ", ".join(MARKET_DOCUMENT_FIELDS)

MARKET_DOCUMENTS_COMPACT_SQL = f"""
SELECT min(_id) AS _id, {_COLUMNS}, count(*) AS copies
FROM market_documents GROUP BY ALL"""
