"""DuckDB statements stating what the landing repairs return."""

from civicflow import preset as P

REPLACE_REFETCHED_PERIODS_SQL = """
WITH pages AS (
  SELECT path, modified_at, regexp_extract(path, '^(.*w[0-9]{8}_[0-9]{8})_o[0-9]+\\.csv$', 1, 's') AS fetch_name FROM page_files
), fetches AS (
  SELECT fetch_name, max(modified_at) AS landed_at, left(right(fetch_name, 17), 8) AS s, right(fetch_name, 8) AS e,
         fetch_name NOT IN (SELECT regexp_extract(path, '^(.*w[0-9]{8}_[0-9]{8})_o[0-9]+\\.csv$', 1, 's') FROM fetch_log
                       WHERE path NOT IN (SELECT path FROM page_files)) AS complete
  FROM pages WHERE fetch_name <> '' GROUP BY fetch_name
), replaced AS (
  SELECT f.fetch_name FROM fetches f
  WHERE EXISTS (SELECT 1 FROM fetches g WHERE g.complete AND g.landed_at > f.landed_at AND g.s <= f.s AND g.e >= f.e)
)
SELECT * FROM request_rows
WHERE regexp_extract(source_file, '^(.*w[0-9]{8}_[0-9]{8})_o[0-9]+\\.csv$', 1, 's') NOT IN (SELECT fetch_name FROM replaced)
"""

_NAMES = "[" + ", ".join(f"'{c}'" for c in P.LANDING_COLUMNS) + "]"
_VALUES = "[" + ", ".join(P.LANDING_COLUMNS) + "]"
_MOVED = ", ".join(f"CASE WHEN moved THEN vals[list_position(names, '{c}')] ELSE {c} END AS {c}" for c in P.LANDING_COLUMNS)
REPAIR_DRIFTED_PAGES_SQL = f"""
WITH headed AS (
  SELECT r.*, {_VALUES} AS vals, string_split(p.header_line, ',') AS names
  FROM request_rows r LEFT JOIN page_files p ON p.path = r.source_file
), judged AS (
  SELECT *, coalesce(names <> {_NAMES} AND list_sort(names) = list_sort({_NAMES}), false) AS moved FROM headed
)
SELECT {_MOVED}, source_file, moved FROM judged
"""
