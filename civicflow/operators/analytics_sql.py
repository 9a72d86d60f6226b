"""DuckDB statements that state what the dashboard analytics compute,
over the landed records registered as the view ``request_rows``."""

from __future__ import annotations

from civicflow.operators.layers_sql import LAYERS_WITH
from civicflow.operators.marts_sql import AGENCY_VOLUME_VS_TIME_SQL

TOP_ADDRESSES_SQL = LAYERS_WITH + """
SELECT * FROM (
  SELECT endereco_incidente, count(*) AS requests, CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM staging WHERE endereco_incidente <> 'Não Informado' GROUP BY endereco_incidente
) WHERE rank <= 20"""

TOP_TYPES_PER_BOROUGH_SQL = LAYERS_WITH + """
SELECT * FROM (
  SELECT bairro, tipo_reclamacao, count(*) AS requests,
         CAST(rank() OVER (PARTITION BY bairro ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM general WHERE tipo_reclamacao IS NOT NULL GROUP BY bairro, tipo_reclamacao
) WHERE rank <= 5"""

TYPE_SHARE_IN_BOROUGH_SQL = LAYERS_WITH + """
SELECT g.bairro, g.tipo_reclamacao, count(*) AS requests, count(*) / any_value(t.n) AS share
FROM general g JOIN (SELECT bairro, count(*) AS n FROM general GROUP BY bairro) t USING (bairro)
WHERE g.tipo_reclamacao IS NOT NULL GROUP BY g.bairro, g.tipo_reclamacao"""

BOROUGH_STATUS_PIVOT_SQL = LAYERS_WITH + """
SELECT bairro,
  count(CASE WHEN status_analise = 'Resolvido' THEN 1 END) AS resolvido,
  count(CASE WHEN status_analise = 'Em andamento' THEN 1 END) AS em_andamento,
  count(CASE WHEN status_analise = 'Cancelado' THEN 1 END) AS cancelado,
  count(CASE WHEN status_analise = 'Não especificado' THEN 1 END) AS nao_especificado,
  count(*) AS total
FROM staging GROUP BY bairro"""

AGENCY_BOROUGH_ROLLUP_SQL = LAYERS_WITH + """
SELECT agencia, bairro, count(*) AS total_reclamacoes FROM staging GROUP BY ROLLUP (agencia, bairro)"""

DAILY_VOLUME_ROLLING_SQL = LAYERS_WITH + """,
d AS (SELECT bairro, CAST(data_criacao AS DATE) AS day FROM general WHERE data_criacao IS NOT NULL),
span AS (SELECT min(day) AS a, max(day) AS b FROM d),
cal AS (SELECT bairro, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day
        FROM (SELECT DISTINCT bairro FROM d), span),
c AS (SELECT bairro, day, count(*) AS n FROM d GROUP BY ALL)
SELECT cal.bairro, cal.day, coalesce(c.n, 0) AS requests,
       sum(coalesce(c.n, 0)) OVER (PARTITION BY cal.bairro ORDER BY cal.day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0
         AS avg_7d
FROM cal LEFT JOIN c USING (bairro, day)"""

MONTHLY_TYPE_CHANGE_SQL = LAYERS_WITH + """,
c AS (SELECT tipo_reclamacao, CAST(date_trunc('month', data_criacao) AS DATE) AS month, count(*) AS n
      FROM general WHERE data_criacao IS NOT NULL AND tipo_reclamacao IS NOT NULL GROUP BY ALL),
cal AS (SELECT tipo_reclamacao, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
        FROM c GROUP BY tipo_reclamacao),
f AS (SELECT cal.tipo_reclamacao, cal.month, coalesce(c.n, 0) AS requests FROM cal LEFT JOIN c USING (tipo_reclamacao, month))
SELECT *, lag(requests) OVER w AS prev_requests, requests - lag(requests) OVER w AS change
FROM f WINDOW w AS (PARTITION BY tipo_reclamacao ORDER BY month)"""

VOLUME_SPIKES_SQL = LAYERS_WITH + """,
c AS (SELECT tipo_reclamacao, CAST(data_criacao AS DATE) AS day, count(*) AS n
      FROM staging WHERE data_criacao IS NOT NULL AND tipo_reclamacao IS NOT NULL GROUP BY ALL),
last AS (SELECT max(day) AS l FROM c),
cal AS (SELECT tipo_reclamacao, min(day) AS f, CAST(unnest(generate_series(min(day), any_value(l), INTERVAL 1 DAY)) AS DATE) AS day
        FROM c, last GROUP BY tipo_reclamacao),
x AS (SELECT cal.tipo_reclamacao, cal.f, cal.day, coalesce(c.n, 0) AS n FROM cal LEFT JOIN c USING (tipo_reclamacao, day)),
s AS (SELECT *, sum(n) OVER w / 28.0 AS m, sum(n * n) OVER w / 28.0 AS m2
      FROM x WINDOW w AS (PARTITION BY tipo_reclamacao ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT tipo_reclamacao, day, n AS requests, m AS baseline_mean, sqrt(greatest(m2 - m * m, 0)) AS baseline_std
FROM s WHERE day >= f + 28 AND n >= 10 AND n > m + 3 * sqrt(greatest(m2 - m * m, 0))"""

INTAKE_HOUR_PROFILE_SQL = LAYERS_WITH + """
SELECT tipo_canal_abertura, CAST(isodow(data_criacao) AS INTEGER) AS weekday, CAST(hour(data_criacao) AS INTEGER) AS hour,
       count(*) AS requests
FROM staging WHERE data_criacao IS NOT NULL GROUP BY ALL"""

AGENCY_MONTHLY_SCORECARD_SQL = LAYERS_WITH + """
SELECT agencia, CAST(date_trunc('month', data_criacao) AS DATE) AS month, count(*) AS requests,
       count(CASE WHEN status_reclamacao = 'Resolvido' THEN 1 END) AS resolved,
       count(CASE WHEN status_reclamacao = 'Resolvido' THEN 1 END) / count(*) AS resolved_share,
       avg(dias_para_resolver) AS mean_days,
       count(CASE WHEN categoria_tempo_resolucao = 'Lenta' THEN 1 END) AS slow
FROM general WHERE data_criacao IS NOT NULL GROUP BY 1, 2"""

AGENCY_SPEED_RANK_SQL = f"""
SELECT agencia, nome_agencia, tempo_medio_resolucao_dias,
       CAST(dense_rank() OVER (ORDER BY tempo_medio_resolucao_dias) AS INTEGER) AS speed_rank
FROM ({AGENCY_VOLUME_VS_TIME_SQL}) WHERE tempo_medio_resolucao_dias IS NOT NULL"""

GRID_HOTSPOTS_SQL = LAYERS_WITH + """,
c AS (SELECT CAST(floor(latitude * 100) AS BIGINT) AS lat_cell, CAST(floor(longitude * 100) AS BIGINT) AS lon_cell,
             tipo_reclamacao, count(*) AS n
      FROM staging WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL)
SELECT lat_cell, lon_cell, CAST(sum(n) AS BIGINT) AS requests,
       min((-n, tipo_reclamacao)) FILTER (WHERE tipo_reclamacao IS NOT NULL)[2] AS top_type
FROM c GROUP BY lat_cell, lon_cell"""

ZIP_BOROUGH_CONFLICTS_SQL = LAYERS_WITH + """,
c AS (SELECT cep_incidente_padrao, bairro, count(*) AS requests FROM staging
      WHERE cep_incidente_padrao IS NOT NULL AND bairro <> 'Não informado' GROUP BY ALL)
SELECT cep_incidente_padrao, bairro, requests, share FROM (
  SELECT *, count(*) OVER (PARTITION BY cep_incidente_padrao) AS k,
         requests / sum(requests) OVER (PARTITION BY cep_incidente_padrao) AS share FROM c
) WHERE k >= 2"""

DISTINCT_ADDRESSES_PER_ZIP_EXACT_SQL = LAYERS_WITH + """
SELECT cep_incidente_padrao,
       count(DISTINCT CASE WHEN endereco_incidente <> 'Não Informado' THEN endereco_incidente END) AS approx_addresses,
       count(*) AS rows
FROM staging WHERE cep_incidente_padrao IS NOT NULL GROUP BY cep_incidente_padrao"""
