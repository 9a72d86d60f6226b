"""DuckDB statements that state what the summary marts compute, over the
landed records registered as the view ``request_rows``."""

from __future__ import annotations

from civicflow.operators.layers_sql import LAYERS_WITH, ts_sql

LANDING_AUDIT_SQL = f"""SELECT min({ts_sql('created_date')}) AS min_created_date,
       max({ts_sql('created_date')}) AS max_created_date,
       count(*) AS total_registros
FROM request_rows"""

BY_COMPLAINT_TYPE_SQL = LAYERS_WITH + """
SELECT tipo_reclamacao, count(*) AS total_reclamacoes FROM staging
WHERE tipo_reclamacao IS NOT NULL GROUP BY tipo_reclamacao ORDER BY total_reclamacoes DESC, tipo_reclamacao"""

BY_BOROUGH_SQL = LAYERS_WITH + """
SELECT bairro, count(*) AS total_reclamacoes FROM staging GROUP BY bairro ORDER BY total_reclamacoes DESC, bairro"""

BY_STATUS_SQL = LAYERS_WITH + """
SELECT status_analise AS status_reclamacao, count(*) AS total FROM staging
GROUP BY status_analise ORDER BY total DESC, status_reclamacao"""

BY_AGENCY_SQL = LAYERS_WITH + """
SELECT agencia, nome_agencia, count(*) AS total_reclamacoes FROM staging WHERE agencia IS NOT NULL
GROUP BY agencia, nome_agencia ORDER BY total_reclamacoes DESC, agencia, nome_agencia"""

FACTS_JOIN_SQL = LAYERS_WITH + """
SELECT f.chave_unica, s.agencia, s.nome_agencia, f.dias_para_resolver, f.categoria_tempo_resolucao
FROM facts f JOIN staging s ON f.chave_unica = s.chave_unica"""

AGENCY_VOLUME_VS_TIME_SQL = LAYERS_WITH + """,
j AS (SELECT s.agencia, s.nome_agencia, f.dias_para_resolver AS d
      FROM facts f JOIN staging s ON f.chave_unica = s.chave_unica)
SELECT agencia, nome_agencia, CAST(count(*) AS BIGINT) AS total_reclamacoes,
       CASE WHEN count(d) > 0 THEN CAST((200 * CAST(sum(d) AS HUGEINT) + count(d)) // (2 * count(d)) AS DOUBLE) / 100 END
         AS tempo_medio_resolucao_dias
FROM j WHERE agencia IS NOT NULL GROUP BY agencia, nome_agencia
ORDER BY total_reclamacoes DESC, agencia, nome_agencia"""

AGENCY_SLOW_CASES_SQL = LAYERS_WITH + """
SELECT s.agencia, s.nome_agencia, count(*) AS casos_lentos
FROM facts f JOIN staging s ON f.chave_unica = s.chave_unica
WHERE f.categoria_tempo_resolucao = 'Lenta'
GROUP BY s.agencia, s.nome_agencia ORDER BY casos_lentos DESC, agencia, nome_agencia"""

BY_CHANNEL_SQL = LAYERS_WITH + """
SELECT tipo_canal_abertura, count(*) AS total_reclamacoes FROM general
GROUP BY tipo_canal_abertura ORDER BY total_reclamacoes DESC, tipo_canal_abertura NULLS FIRST"""

VOLUME_OVER_TIME_SQL = LAYERS_WITH + """
SELECT CAST(date_trunc('month', data_criacao) AS DATE) AS month, bairro, count(*) AS total_reclamacoes
FROM general GROUP BY 1, 2"""

MISSING_TYPE_AUDIT_SQL = LAYERS_WITH + """
SELECT tipo_reclamacao, count(*) AS quantidade FROM general
WHERE tipo_reclamacao IS NULL OR tipo_reclamacao = '' GROUP BY tipo_reclamacao"""

DISTINCT_TYPES_SQL = LAYERS_WITH + """
SELECT DISTINCT tipo_reclamacao FROM general ORDER BY tipo_reclamacao NULLS FIRST"""
