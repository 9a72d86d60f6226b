"""DuckDB statements that state what the outcome reports return, over the
views ``request_rows`` and ``page_files``."""

from __future__ import annotations

from civicflow import preset as P
from civicflow.operators.layers_sql import AS_OF_SQL, EARLIEST_SQL
from civicflow.operators.versions_sql import VERSIONS_WITH

_DAY = 86_400_000_000
_DAYS = f"((epoch_us(data_fechamento) - epoch_us(data_criacao)) // {_DAY})"
_CLOSED = (f"(status_analise = '{P.RESOLVED}' AND data_fechamento IS NOT NULL AND coalesce(data_fechamento >= data_criacao, true) "
           f"AND data_fechamento <= {AS_OF_SQL} AND data_fechamento >= {EARLIEST_SQL})")

AGENCY_BREACH_TREND_SQL = VERSIONS_WITH + f""",
months AS (
  SELECT agencia, CAST(date_trunc('month', data_fechamento) AS DATE) AS month, count(*) AS with_due, count(CASE WHEN data_fechamento > data_vencimento THEN 1 END) AS late
  FROM cur WHERE {_CLOSED} AND data_vencimento IS NOT NULL GROUP BY 1, 2
), changes AS (
  SELECT m.*, m.late / m.with_due AS late_share, m.late / m.with_due - b.late / b.with_due AS change
  FROM months m LEFT JOIN months b ON b.agencia = m.agencia AND b.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
)
SELECT c.*, coalesce(c.change > 0 AND b.change > 0 AND a.change > 0, false) AS rising
FROM changes c LEFT JOIN changes b ON b.agencia = c.agencia AND b.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
LEFT JOIN changes a ON a.agencia = c.agencia AND a.month = CAST(c.month - INTERVAL 2 MONTH AS DATE)"""

BOROUGH_SERVICE_GAP_SQL = VERSIONS_WITH + f""",
used AS (SELECT bairro, tipo_reclamacao, {_DAYS} AS days FROM cur WHERE {_CLOSED} AND data_criacao IS NOT NULL AND tipo_reclamacao IS NOT NULL),
types AS (SELECT tipo_reclamacao, avg(days) AS usual FROM used GROUP BY 1)
SELECT bairro, count(*) AS requests, avg(days) AS mean_days, avg(usual) AS expected_days, avg(days) / nullif(avg(usual), 0) AS ratio
FROM used JOIN types USING (tipo_reclamacao) GROUP BY 1"""

TIME_TO_CLOSE_CURVE_SQL = VERSIONS_WITH + f""",
used AS (
  SELECT tipo_reclamacao, {_CLOSED} AS closed,
         (epoch_us(CASE WHEN {_CLOSED} THEN data_fechamento ELSE arrived_at END) - epoch_us(data_criacao)) // {_DAY} AS days
  FROM cur WHERE data_criacao IS NOT NULL AND tipo_reclamacao IS NOT NULL
    AND ({_CLOSED} OR (status_analise = '{P.IN_PROGRESS}' AND arrived_at >= data_criacao))
), points AS (
  SELECT tipo_reclamacao, days, count(*) AS closed FROM used WHERE closed GROUP BY 1, 2
), risk AS (
  SELECT p.tipo_reclamacao, p.days, (SELECT count(*) FROM used u WHERE u.tipo_reclamacao = p.tipo_reclamacao AND u.days >= p.days) AS at_risk, p.closed FROM points p
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY tipo_reclamacao ORDER BY days) AS still_open FROM risk"""

RECURRENCE_AFTER_CLOSURE_SQL = VERSIONS_WITH + f""",
closures AS (
  SELECT * FROM cur WHERE {_CLOSED} AND data_criacao IS NOT NULL AND tipo_reclamacao IS NOT NULL AND endereco_incidente <> '{P.NOT_PROVIDED_TITLE}'
    AND data_fechamento <= (SELECT max(data_criacao) FROM cur) - INTERVAL 2160 HOUR
), judged AS (
  SELECT agencia, tipo_reclamacao, EXISTS (
    SELECT 1 FROM cur o WHERE o.tipo_reclamacao = c.tipo_reclamacao AND o.endereco_incidente = c.endereco_incidente AND o.bairro = c.bairro
      AND o.data_criacao > c.data_fechamento AND o.data_criacao <= c.data_fechamento + INTERVAL 2160 HOUR) AS back
  FROM closures c
)
SELECT agencia, tipo_reclamacao, count(*) AS closures, count(CASE WHEN back THEN 1 END) AS recurred, count(CASE WHEN back THEN 1 END) / count(*) AS share
FROM judged GROUP BY 1, 2"""


def _usual_sql(key: str) -> str:
    return f"""SELECT {key}, bairro, n / total AS share FROM (
    SELECT {key}, bairro, count(*) AS n, sum(count(*)) OVER (PARTITION BY {key}) AS total, row_number() OVER (PARTITION BY {key} ORDER BY count(*) DESC, bairro) AS rn
    FROM cur WHERE bairro <> '{P.NOT_PROVIDED}' AND {key} IS NOT NULL GROUP BY {key}, bairro) WHERE rn = 1"""


RECOVER_BOROUGHS_SQL = VERSIONS_WITH + f""",
lots AS ({_usual_sql("bbl")}), codes AS ({_usual_sql("cep_incidente_padrao")})
SELECT chave_unica, coalesce(lots.bairro, codes.bairro) AS recovered_bairro,
       CASE WHEN lots.bairro IS NOT NULL THEN 'bbl' WHEN codes.bairro IS NOT NULL THEN 'cep' END AS evidence, coalesce(lots.share, codes.share) AS share
FROM cur LEFT JOIN lots ON lots.bbl = cur.bbl LEFT JOIN codes ON codes.cep_incidente_padrao = cur.cep_incidente_padrao
WHERE cur.bairro = '{P.NOT_PROVIDED}'"""
