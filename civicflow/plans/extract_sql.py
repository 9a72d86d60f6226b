"""DuckDB statements that state what the extract planning and accounting
compute, over the views ``ingest_runs``, ``request_rows``, ``page_files``
and ``fetch_log``.  Zoned times are taken in UTC."""

from __future__ import annotations

from civicflow import preset as P
from civicflow.operators.layers_sql import ts_sql

_DMY = ("CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        "THEN try_strptime({x}, '%d/%m/%Y') END")

WINDOWS_WITH = f"""WITH periods AS (
  SELECT run_id, page_size, mode, timezone('UTC', started_at) AS started_at,
         {_DMY.format(x='period_start')} AS s, {_DMY.format(x='period_end')} AS e
  FROM ingest_runs
),
windows AS (
  SELECT run_id, greatest(m, s) AS window_start, least(m + INTERVAL 1 MONTH, e) AS window_end,
         page_size, mode, started_at
  FROM (SELECT *, unnest(generate_series(date_trunc('month', s), date_trunc('month', e - INTERVAL 1 DAY),
                                          INTERVAL 1 MONTH)) AS m
        FROM periods WHERE s IS NOT NULL AND e IS NOT NULL AND e > s)
),
created AS (SELECT {ts_sql('created_date')} AS c FROM request_rows),
counted AS (
  SELECT w.*, (SELECT count(*) FROM created WHERE c >= w.window_start AND c < w.window_end) AS n FROM windows w
),
plan AS (
  SELECT run_id, window_start, window_end, o AS page_offset,
         '{P.LANDING_PREFIX}/' || strftime(window_start, '%Y/%m') || '/'
         || CASE WHEN mode = 'refresh' THEN 'refresh_' || strftime(started_at, '%Y%m%d') || '/' ELSE '' END
         || 'w' || strftime(window_start, '%Y%m%d') || '_' || strftime(window_end, '%Y%m%d')
         || '_o' || lpad(CAST(o AS VARCHAR), 9, '0') || '.csv' AS page_path
  FROM (SELECT *, unnest(generate_series(0, n - 1, page_size)) AS o FROM counted WHERE n > 0)
)"""

MONTH_WINDOWS_SQL = WINDOWS_WITH + "\nSELECT run_id, window_start, window_end, page_size FROM windows"
PAGE_PLAN_SQL = WINDOWS_WITH + "\nSELECT * FROM plan"
PENDING_PAGES_SQL = WINDOWS_WITH + """
SELECT * FROM plan WHERE page_path NOT IN (SELECT path FROM page_files WHERE NOT ends_with(path, '.tmp'))"""

PAGES_WITH = """WITH log AS (
  SELECT *, timezone('UTC', requested_at) AS req, timezone('UTC', window_start) AS ws,
         timezone('UTC', window_end) AS we FROM fetch_log
),
last_attempt AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY requested_at DESC, attempt_id DESC) AS rn
                 FROM log) WHERE rn = 1
),
last_ok AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY requested_at DESC, attempt_id DESC) AS rn
                 FROM log WHERE http_status = 200) WHERE rn = 1
),
attempts AS (SELECT path, count(*) AS attempts, bool_or(coalesce(http_status = 200, false)) AS any_ok FROM log GROUP BY path),
records AS (SELECT source_file AS path, count(*) AS records FROM request_rows GROUP BY source_file)"""

INGEST_MANIFEST_SQL = PAGES_WITH + """
SELECT a.path, l.ws AS window_start, l.we AS window_end, l.page_offset, a.attempts, l.http_status AS last_status,
       CASE WHEN pf.path IS NOT NULL THEN 'landed' ELSE 'failed' END AS state,
       o.record_lines, coalesce(r.records, 0) AS records, timezone('UTC', pf.modified_at) AS landed_at
FROM attempts a JOIN last_attempt l USING (path) LEFT JOIN last_ok o USING (path)
LEFT JOIN page_files pf ON pf.path = a.path LEFT JOIN records r ON r.path = a.path"""

RETRY_FAILED_PAGES_SQL = PAGES_WITH + """
SELECT a.path, l.ws AS window_start, l.we AS window_end, l.page_offset, a.attempts, l.req AS last_requested_at,
       l.http_status AS last_status, l.error AS last_error
FROM attempts a JOIN last_attempt l USING (path)
WHERE NOT a.any_ok AND a.path NOT IN (SELECT path FROM page_files)"""

FETCH_ERROR_SUMMARY_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', window_start)) AS DATE) AS month, http_status,
       count(*) AS attempts, count(DISTINCT path) AS pages, CAST(sum(elapsed_ms) AS BIGINT) AS elapsed_ms
FROM fetch_log GROUP BY 1, 2"""

PAGE_RECONCILIATION_SQL = PAGES_WITH + """,
path_month AS (SELECT DISTINCT path, CAST(date_trunc('month', ws) AS DATE) AS month FROM log),
j AS (
  SELECT pm.month, pm.path, pf.path IS NOT NULL AS landed, o.record_lines, r.records
  FROM path_month pm LEFT JOIN last_ok o USING (path) LEFT JOIN (SELECT DISTINCT path FROM page_files) pf USING (path)
  LEFT JOIN records r USING (path)
)
SELECT month, count(*) AS pages_requested, CAST(sum(CASE WHEN landed THEN 1 ELSE 0 END) AS BIGINT) AS pages_landed,
       CAST(sum(CASE WHEN landed THEN 0 ELSE 1 END) AS BIGINT) AS pages_failed,
       CAST(sum(CASE WHEN landed THEN record_lines END) AS BIGINT) AS lines_reported,
       CAST(coalesce(sum(CASE WHEN landed THEN records END), 0) AS BIGINT) AS rows_landed
FROM j GROUP BY month"""

LANDING_FRESHNESS_SQL = """
WITH w AS (SELECT DISTINCT path, CAST(date_trunc('month', timezone('UTC', window_start)) AS DATE) AS month, window_end
           FROM fetch_log),
f AS (SELECT path, modified_at FROM page_files WHERE NOT ends_with(path, '.tmp'))
SELECT month, count(DISTINCT path) AS pages_landed, max(window_end) AS window_end,
       min(modified_at) AS first_landed_at, max(modified_at) AS last_landed_at,
       (epoch_us(max(modified_at)) - epoch_us(max(window_end))) / 3600000000 AS lag_hours
FROM w JOIN f USING (path) GROUP BY month"""

HEADER_DRIFT_SQL = f"""
WITH f AS (
  SELECT path, header_line, string_split(header_line, ',') AS h,
         string_split('{P.EXPECTED_HEADER}', ',') AS e
  FROM page_files
  WHERE NOT ends_with(path, '.tmp') AND (header_line IS NULL OR header_line <> '{P.EXPECTED_HEADER}')
)
SELECT path, header_line,
       CASE WHEN header_line IS NOT NULL THEN
         CAST(list_min(list_filter(generate_series(1, greatest(len(h), len(e))),
                                   lambda i: h[i] IS DISTINCT FROM e[i])) AS INTEGER) END AS first_bad_field
FROM f"""
