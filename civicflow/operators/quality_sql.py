"""DuckDB statements that state what the quality checks compute, over the
landed records registered as the view ``request_rows``."""

from __future__ import annotations

from civicflow import preset as P
from civicflow.operators.layers_sql import LAYERS_WITH, _in, long_sql, ts_sql

_ALL = ", ".join(P.LANDING_COLUMNS + ["source_file"])

COLUMN_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS total_rows, count(*) - count({c}) AS null_count, "
    f"count(CASE WHEN regexp_full_match({c}, '[\\s\\v\\x{{85}}\\p{{Z}}]*') THEN 1 END) AS blank_count, "
    f"count(CASE WHEN {c} IN ({_in(P.PROFILE_SENTINELS)}) THEN 1 END) AS sentinel_count, "
    f"count(DISTINCT {c}) AS distinct_count FROM request_rows"
    for c in P.LANDING_COLUMNS
)

EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT unique_key, created_date, status, source_file, count(*) AS copies
FROM request_rows GROUP BY ALL HAVING count(*) > 1""".replace("GROUP BY ALL", f"GROUP BY {_ALL}")

QUARANTINE_BAD_ROWS_SQL = f"""
SELECT unique_key, created_date, source_file,
       CASE WHEN NOT coalesce(regexp_full_match(unique_key, '[0-9]{{1,18}}'), false) THEN 'bad_key'
            ELSE 'bad_created' END AS reason
FROM request_rows
WHERE NOT coalesce(regexp_full_match(unique_key, '[0-9]{{1,18}}'), false) OR {ts_sql('created_date')} IS NULL"""

UNKNOWN_STATUSES_SQL = f"""
SELECT status, count(*) AS rows FROM request_rows
WHERE status IS NULL OR status NOT IN ({_in(P.KNOWN_STATUSES)}) GROUP BY status"""

_diff = ", ".join(
    f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 THEN '{c}' END"
    for c in P.LANDING_COLUMNS
)
KEY_CONFLICTS_SQL = f"""
WITH k AS (SELECT {long_sql('unique_key')} AS chave_unica, * FROM request_rows)
SELECT chave_unica, count(*) AS rows,
       count(DISTINCT ({', '.join(P.LANDING_COLUMNS)})) AS versions,
       count(DISTINCT source_file) AS pages,
       list_filter([{_diff}], lambda x: x IS NOT NULL) AS differing_columns
FROM k WHERE chave_unica IS NOT NULL GROUP BY chave_unica
HAVING count(DISTINCT ({', '.join(P.LANDING_COLUMNS)})) > 1"""

AGENCY_NAME_VARIANTS_SQL = LAYERS_WITH + """
SELECT agencia, list_sort(list_distinct(list(nome_agencia))) AS names, count(*) AS rows
FROM staging GROUP BY agencia HAVING count(DISTINCT nome_agencia) >= 2"""

CREATED_RANGE_SQL = f"""
SELECT * FROM request_rows
WHERE {ts_sql('created_date')} >= TIMESTAMP '2024-01-01 00:00:00'
  AND {ts_sql('created_date')} < TIMESTAMP '2024-04-01 00:00:00'"""

PAGE_SLICE_SQL = f"""
SELECT * EXCLUDE (k) FROM (
  SELECT {long_sql('unique_key')} AS k, * FROM request_rows
  WHERE {ts_sql('created_date')} >= TIMESTAMP '2024-03-01 00:00:00'
    AND {ts_sql('created_date')} < TIMESTAMP '2024-04-01 00:00:00'
)
ORDER BY k ASC NULLS LAST, source_file ASC NULLS FIRST, """ + ", ".join(
    f"{c} ASC NULLS FIRST" for c in P.LANDING_COLUMNS) + "\nLIMIT 100 OFFSET 200"

COMPACT_LANDING_SQL = f"""
SELECT *,
  CAST(NULLIF(regexp_extract(source_file, '{P.LANDING_PREFIX}/([0-9]{{4}})/([0-9]{{2}})/', 1), '') AS INTEGER) AS year,
  CAST(NULLIF(regexp_extract(source_file, '{P.LANDING_PREFIX}/([0-9]{{4}})/([0-9]{{2}})/', 2), '') AS INTEGER) AS month
FROM request_rows"""
