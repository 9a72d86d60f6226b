"""DuckDB statements that state what the version operators compute, over
the views ``request_rows`` and ``page_files``."""

from __future__ import annotations

from civicflow import preset as P
from civicflow.operators.layers_sql import (
    AS_OF_SQL, EARLIEST_SQL, RAW_SELECT, STAGING_SELECT, status_group_sql,
)

# Ties between different rows of one key, landing time and page are broken
# by the rows' values, greatest first, as the Spark operators do.
_RAW_TIES = ", ".join(f"{c} DESC NULLS LAST" for c in P.RAW_COLUMNS if c != "chave_unica")

_RAW_ARRIVAL = RAW_SELECT.replace(
    "\nFROM request_rows",
    ", source_file, arrived_at\nFROM (SELECT r.*, timezone('UTC', pf.modified_at) AS arrived_at "
    "FROM request_rows r LEFT JOIN page_files pf ON pf.path = r.source_file)")

_STAGING_ARRIVAL = STAGING_SELECT.replace(
    "\nFROM raw", ", source_file, arrived_at\nFROM latest")

VERSIONS_WITH = f"""WITH raw AS (SELECT * FROM ({_RAW_ARRIVAL}) WHERE chave_unica IS NOT NULL),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY chave_unica ORDER BY data_atualizacao_resolucao DESC NULLS LAST,
                                 arrived_at DESC NULLS LAST, source_file DESC, {_RAW_TIES}) AS rn
    FROM raw) WHERE rn = 1
),
cur AS ({_STAGING_ARRIVAL}),
page_rows AS (SELECT DISTINCT chave_unica, status, arrived_at, source_file FROM raw)"""

LATEST_VERSION_PER_KEY_SQL = f"""WITH raw AS (SELECT * FROM ({_RAW_ARRIVAL}) WHERE chave_unica IS NOT NULL)
SELECT chave_unica, status, data_criacao, data_fechamento, data_atualizacao_resolucao, source_file FROM (
  SELECT *, row_number() OVER (PARTITION BY chave_unica ORDER BY data_atualizacao_resolucao DESC NULLS LAST,
                               arrived_at DESC NULLS LAST, source_file DESC, {_RAW_TIES}) AS rn FROM raw) WHERE rn = 1"""

_VALID = (f"(data_fechamento >= data_criacao AND data_fechamento <= {AS_OF_SQL} "
          f"AND data_fechamento >= {EARLIEST_SQL})")
_DAYS = "((epoch_us(data_fechamento) - epoch_us(data_criacao)) // 86400000000)"

CLOSURE_COHORTS_SQL = VERSIONS_WITH + f"""
SELECT CAST(date_trunc('month', data_criacao) AS DATE) AS month, count(*) AS requests,
       count(CASE WHEN {_VALID} AND {_DAYS} <= 7 THEN 1 END) AS closed_7d,
       count(CASE WHEN {_VALID} AND {_DAYS} <= 30 THEN 1 END) AS closed_30d
FROM cur WHERE data_criacao IS NOT NULL GROUP BY 1"""

DUE_DATE_COMPLIANCE_SQL = VERSIONS_WITH + """
SELECT agencia, count(*) AS with_due, count(CASE WHEN data_fechamento <= data_vencimento THEN 1 END) AS on_time,
       count(CASE WHEN data_fechamento <= data_vencimento THEN 1 END) / count(*) AS share
FROM cur WHERE status_analise = 'Resolvido' AND data_fechamento IS NOT NULL AND data_vencimento IS NOT NULL
GROUP BY agencia"""

AGENCY_SLA_BREACHES_SQL = VERSIONS_WITH + """
SELECT agencia, tipo_reclamacao, CAST(date_trunc('month', data_fechamento) AS DATE) AS close_month,
       count(*) AS with_due,
       count(CASE WHEN data_fechamento > data_vencimento THEN 1 END) AS breaches,
       max(CASE WHEN data_fechamento > data_vencimento
                THEN (epoch_us(data_fechamento) - epoch_us(data_vencimento)) // 86400000000 END) AS max_days_late
FROM cur WHERE status_analise = 'Resolvido' AND data_fechamento IS NOT NULL AND data_vencimento IS NOT NULL
GROUP BY agencia, tipo_reclamacao, CAST(date_trunc('month', data_fechamento) AS DATE)"""

OVERDUE_OPEN_REQUESTS_SQL = VERSIONS_WITH + """
SELECT chave_unica, agencia, tipo_reclamacao, data_vencimento,
       (epoch_us(TIMESTAMP '2025-02-01 00:00:00') - epoch_us(data_vencimento)) // 86400000000 AS days_overdue
FROM cur WHERE status_analise = 'Em andamento' AND data_vencimento IS NOT NULL
  AND data_vencimento < TIMESTAMP '2025-02-01 00:00:00'"""

OPEN_BACKLOG_BY_DAY_SQL = VERSIONS_WITH + f""",
days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2021-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)),
agencies AS (SELECT DISTINCT agencia FROM cur WHERE data_criacao IS NOT NULL)
SELECT a.agencia, d.day,
       (SELECT count(*) FROM cur c WHERE c.agencia = a.agencia AND c.data_criacao IS NOT NULL
          AND c.data_criacao < d.day + INTERVAL 1 DAY
          AND NOT (coalesce({_VALID.replace('data_', 'c.data_')}, false)
                   AND c.data_fechamento < d.day + INTERVAL 1 DAY)) AS open_requests
FROM agencies a, days d"""

STATUS_HISTORY_SQL = VERSIONS_WITH + """,
ordered AS (
  SELECT *, lag(status) OVER w AS prev, row_number() OVER w AS rn
  FROM page_rows WINDOW w AS (PARTITION BY chave_unica ORDER BY arrived_at NULLS FIRST, source_file, status NULLS FIRST)
),
spells AS (SELECT * FROM ordered WHERE rn = 1 OR status IS DISTINCT FROM prev)
SELECT chave_unica, status, arrived_at AS valid_from,
       lead(arrived_at) OVER (PARTITION BY chave_unica ORDER BY arrived_at NULLS FIRST, source_file, status NULLS FIRST) AS valid_to
FROM spells"""

REOPENED_REQUESTS_SQL = VERSIONS_WITH + f""",
pr AS (SELECT *, {status_group_sql('status')} = 'Resolvido' AS resolved,
              (coalesce(arrived_at, TIMESTAMP '0001-01-01'), source_file) AS arr FROM page_rows),
r AS (
  SELECT chave_unica, min((p.arr, p.arrived_at)) AS r FROM pr p
  WHERE p.resolved AND EXISTS (SELECT 1 FROM pr q WHERE q.chave_unica = p.chave_unica AND NOT q.resolved AND q.arr > p.arr)
  GROUP BY chave_unica
)
SELECT r.chave_unica, r.r[2] AS resolved_seen_at, min((q.arr, q.arrived_at, q.status))[2] AS reopened_seen_at,
       min((q.arr, q.arrived_at, q.status))[3] AS later_status
FROM r JOIN pr q ON q.chave_unica = r.chave_unica AND NOT q.resolved AND q.arr > r.r[1]
GROUP BY r.chave_unica, r.r"""

RESOLUTION_DAYS_QUANTILES_N_SQL = VERSIONS_WITH + f"""
SELECT agencia, count(*) AS n FROM cur WHERE {_VALID} GROUP BY agencia"""

REPEAT_LOCATION_COMPLAINTS_SQL = VERSIONS_WITH + """
SELECT chave_unica, previous_key, hours_since_previous FROM (
  SELECT chave_unica, lag(chave_unica) OVER w AS previous_key,
         (epoch_us(data_criacao) - epoch_us(lag(data_criacao) OVER w)) / 3600000000.0 AS hours_since_previous
  FROM cur WHERE data_criacao IS NOT NULL AND tipo_reclamacao IS NOT NULL AND endereco_incidente <> 'Não Informado'
  WINDOW w AS (PARTITION BY tipo_reclamacao, endereco_incidente, bairro ORDER BY data_criacao, chave_unica)
) WHERE previous_key IS NOT NULL AND hours_since_previous <= 24"""

ADDRESS_SESSIONS_SQL = VERSIONS_WITH + """,
g AS (
  SELECT endereco_incidente, bairro, chave_unica, data_criacao,
         CASE WHEN lag(data_criacao) OVER w IS NULL
                OR (epoch_us(data_criacao) - epoch_us(lag(data_criacao) OVER w)) > 2 * 3600000000 THEN 1 ELSE 0 END AS new
  FROM cur WHERE data_criacao IS NOT NULL AND endereco_incidente <> 'Não Informado'
  WINDOW w AS (PARTITION BY endereco_incidente, bairro ORDER BY data_criacao, chave_unica)
),
s AS (SELECT *, sum(new) OVER (PARTITION BY endereco_incidente, bairro ORDER BY data_criacao, chave_unica
                               ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT endereco_incidente, bairro, min(data_criacao) AS session_start, max(data_criacao) AS session_end,
       count(*) AS requests
FROM s GROUP BY endereco_incidente, bairro, sid HAVING count(*) >= 2"""
