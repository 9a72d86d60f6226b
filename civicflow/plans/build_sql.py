"""DuckDB statements that state what a full build publishes and what its
checks find, over the landed records registered as ``request_rows``."""

from __future__ import annotations

from civicflow.operators.layers_sql import GENERAL_TABLE_SQL, LAYERS_WITH

PUBLISH_TRUSTED_SQL = GENERAL_TABLE_SQL

_JOINED = """joined AS (SELECT s.agencia, s.nome_agencia, f.categoria_tempo_resolucao AS c
            FROM facts f JOIN staging s ON f.chave_unica = s.chave_unica)"""

REFRESH_ALL_LAYERS_SQL = LAYERS_WITH + f""",
{_JOINED}
SELECT 'raw_tratada' AS "table", (SELECT count(*) FROM raw) AS rows
UNION ALL SELECT 'staging', (SELECT count(*) FROM staging)
UNION ALL SELECT 'trusted__top_tipos_reclamacao', (SELECT count(DISTINCT tipo_reclamacao) FROM staging)
UNION ALL SELECT 'trusted__reclamacoes_por_bairro', (SELECT count(DISTINCT bairro) FROM staging)
UNION ALL SELECT 'trusted__status_reclamacoes', (SELECT count(DISTINCT status_analise) FROM staging)
UNION ALL SELECT 'trusted_tempo_medio_resolucao', (SELECT count(*) FROM facts)
UNION ALL SELECT 'trusted_reclamacoes_por_agencia', (SELECT count(*) FROM (SELECT DISTINCT agencia, nome_agencia FROM staging))
UNION ALL SELECT 'trusted_agencia_volume_x_tempo', (SELECT count(*) FROM (SELECT DISTINCT agencia, nome_agencia FROM joined))
UNION ALL SELECT 'trusted_agencias_casos_lentos',
  (SELECT count(*) FROM (SELECT DISTINCT agencia, nome_agencia FROM joined WHERE c = 'Lenta'))
UNION ALL SELECT 'trusted_geral', (SELECT count(*) FROM general)"""

LAYER_INVARIANTS_SQL = LAYERS_WITH + f""",
n AS (SELECT count(*) AS landed FROM request_rows),
s AS (SELECT count(*) AS staged FROM staging),
sq AS (SELECT CAST(coalesce(sum(k * k), 0) AS BIGINT) AS squares
       FROM (SELECT count(*) AS k FROM staging WHERE chave_unica IS NOT NULL GROUP BY chave_unica)),
checks AS (
  SELECT 'raw_rows' AS "check", landed AS expected, (SELECT count(*) FROM raw) AS actual FROM n
  UNION ALL SELECT 'staging_rows', landed, (SELECT count(*) FROM staging) FROM n
  UNION ALL SELECT 'facts_rows', landed, (SELECT count(*) FROM facts) FROM n
  UNION ALL SELECT 'general_rows', landed, (SELECT count(*) FROM general) FROM n
  UNION ALL SELECT 'borough_sum', staged, staged FROM s
  UNION ALL SELECT 'status_sum', staged, staged FROM s
  UNION ALL SELECT 'agency_sum', staged, (SELECT count(*) FROM staging WHERE agencia IS NOT NULL) FROM s
  UNION ALL SELECT 'type_sum', staged,
    (SELECT count(*) FROM staging WHERE tipo_reclamacao IS NOT NULL)
    + (SELECT count(*) FROM general WHERE tipo_reclamacao IS NULL OR tipo_reclamacao = '') FROM s
  UNION ALL SELECT 'join_rows', squares,
    (SELECT count(*) FROM facts f JOIN staging t ON f.chave_unica = t.chave_unica WHERE t.agencia IS NOT NULL) FROM sq
)
SELECT "check", CAST(expected AS BIGINT) AS expected, CAST(actual AS BIGINT) AS actual, expected = actual AS passed
FROM checks"""
