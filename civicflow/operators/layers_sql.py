"""DuckDB statements that state what the layer operators compute.

They read the landed records as a view named ``request_rows`` and serve as
an independent check of the Spark operators in :mod:`civicflow.operators.layers`.
"""

from __future__ import annotations

from civicflow import preset as P

# Whitespace (Unicode White_Space) and punctuation that start a word in
# title case, as RE2 character-class bodies.
_WS = r"\s\v\x{85}\p{Z}"
_PUNCT = r'\[\](){}/|\\<>!?@"^#$&~_,.:;*%+\-'


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _in(values: list[str]) -> str:
    return ", ".join(_q(v) for v in values)


def title_sql(x: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all(lower({x}), "
            f"'[^{_PUNCT}{_WS}]+|[{_PUNCT}{_WS}]'), lambda t: upper(t[1]) || t[2:]), '')")


def strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^[{_WS}]+|[{_WS}]+$', '', 'g')"


def ts_sql(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?)?') "
            f"THEN TRY_CAST(replace({x}, 'T', ' ') AS TIMESTAMP) END")


def long_sql(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"


def double_sql(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '-?[0-9]+(\\.[0-9]+)?([eE][-+]?[0-9]+)?') "
            f"THEN TRY_CAST({x} AS DOUBLE) END")


_CAST = {"long": long_sql, "timestamp": ts_sql, "double": double_sql}

RAW_SELECT = "SELECT " + ",\n  ".join(
    f"{_CAST[typ](src) if typ in _CAST else src} AS {dst}" for src, dst, typ in P.LANDING_SPEC
) + "\nFROM request_rows"

RENAME_COLUMNS_SQL = "SELECT " + ", ".join(f"{src} AS {dst}" for src, dst, _ in P.LANDING_SPEC) + " FROM request_rows"

RAW_TYPED_SQL = RAW_SELECT


def agency_sql(x: str) -> str:
    return f"upper(CASE WHEN {x} IS NULL OR {x} IN ({_in(P.AGENCY_SENTINELS)}) THEN {_q(P.NOT_PROVIDED)} ELSE {x} END)"


def complaint_type_sql(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN regexp_matches({x}, {_q(P.SUSPICIOUS_TYPE_PATTERN)}) THEN NULL "
            f"WHEN length({strip_sql(x)}) < {P.MIN_TYPE_LENGTH} THEN NULL ELSE {title_sql(x)} END")


def zip_sql(x: str) -> str:
    return f"CASE WHEN regexp_full_match({strip_sql(x)}, '[0-9]{{1,5}}') THEN {strip_sql(x)} END"


def borough_sql(x: str) -> str:
    return f"CASE WHEN {x} IS NULL OR {x} IN ({_in(P.BOROUGH_SENTINELS)}) THEN {_q(P.NOT_PROVIDED)} ELSE {title_sql(x)} END"


def channel_sql(x: str) -> str:
    return f"CASE WHEN {x} IN ({_in(P.CHANNEL_SENTINELS)}) THEN {_q(P.NOT_PROVIDED)} ELSE {title_sql(x)} END"


def status_group_sql(x: str) -> str:
    whens = " ".join(f"WHEN {x} IN ({_in(vals)}) THEN {_q(label)}" for vals, label in P.STATUS_GROUPS)
    return f"CASE {whens} ELSE {_q(P.IN_PROGRESS)} END"


def status_class_sql(s: str, c: str, f: str) -> str:
    closed = f"{s} IN ({_in(P.CLOSED_STATUSES)})"
    d = f"date_diff('day', CAST({c} AS DATE), CAST({f} AS DATE))"
    return (f"CASE WHEN {closed} AND {d} <= {P.FAST_MAX_DAYS} THEN {_q(P.FAST)} "
            f"WHEN {closed} AND {d} <= {P.MEDIUM_MAX_DAYS} THEN {_q(P.MEDIUM)} "
            f"WHEN {closed} THEN {_q(P.SLOW)} "
            f"WHEN {s} IN ({_in(P.OPEN_STATUSES)}) THEN {_q(P.IN_PROGRESS)} "
            f"WHEN {s} IN ({_in(P.CANCELLED_STATUSES)}) THEN {_q(P.CANCELLED)} "
            f"ELSE {_q(P.UNSPECIFIED)} END")


def fill_sql(x: str) -> str:
    return title_sql(f"coalesce({x}, {_q(P.NOT_PROVIDED)})")


AS_OF_SQL = f"TIMESTAMP '{P.AS_OF:%Y-%m-%d %H:%M:%S}'"
EARLIEST_SQL = f"TIMESTAMP '{P.EARLIEST_VALID_CLOSE:%Y-%m-%d %H:%M:%S}'"


def days_sql(c: str, f: str) -> str:
    return (f"CASE WHEN {f} IS NULL THEN 0 WHEN {c} IS NOT NULL AND {f} < {c} THEN 0 "
            f"WHEN {f} > {AS_OF_SQL} THEN 0 WHEN {f} < {EARLIEST_SQL} THEN 0 "
            f"WHEN {c} IS NULL THEN NULL ELSE (epoch_us({f}) - epoch_us({c})) // 86400000000 END")


def resolution_class_sql(d: str) -> str:
    return (f"CASE WHEN {d} <= {P.FAST_MAX_DAYS} THEN {_q(P.FAST)} "
            f"WHEN {d} BETWEEN {P.FAST_MAX_DAYS + 1} AND {P.MEDIUM_MAX_DAYS} THEN {_q(P.MEDIUM)} ELSE {_q(P.SLOW)} END")


STAGING_SELECT = "SELECT " + ",\n  ".join(
    P.STAGING_PASSTHROUGH
    + [
        f"{agency_sql('agencia')} AS agencia",
        f"{complaint_type_sql('tipo_reclamacao')} AS tipo_reclamacao",
        "cep_incidente",
        f"{zip_sql('cep_incidente')} AS cep_incidente_padrao",
        f"{borough_sql('bairro')} AS bairro",
        f"{channel_sql('tipo_canal_abertura')} AS tipo_canal_abertura",
        f"{status_group_sql('status')} AS status_analise",
        f"{status_class_sql('status', 'data_criacao', 'data_fechamento')} AS categoria_tempo_resolucao",
    ]
    + [f"{fill_sql(c)} AS {c}" for c in P.FILLED_TEXT]
) + "\nFROM raw"

# A WITH clause defining raw, staging, facts and general over request_rows.
LAYERS_WITH = f"""WITH raw AS ({RAW_SELECT}),
staging AS ({STAGING_SELECT}),
facts AS (
  SELECT chave_unica, data_criacao, data_fechamento, d AS dias_para_resolver,
         {resolution_class_sql('d')} AS categoria_tempo_resolucao
  FROM (SELECT *, {days_sql('data_criacao', 'data_fechamento')} AS d FROM staging)
),
channel_per_key AS (
  SELECT chave_unica, min(tipo_canal_abertura) AS tipo_canal_abertura
  FROM staging WHERE chave_unica IS NOT NULL GROUP BY chave_unica
),
general_base AS (
  SELECT chave_unica, agencia, nome_agencia, bairro, tipo_reclamacao, status_analise AS status_reclamacao,
         data_criacao, data_fechamento, CAST(year(data_criacao) AS BIGINT) AS ano, d AS dias_para_resolver,
         {resolution_class_sql('d')} AS categoria_tempo_resolucao
  FROM (SELECT *, {days_sql('data_criacao', 'data_fechamento')} AS d FROM staging)
),
general AS (
  SELECT g.*, k.tipo_canal_abertura FROM general_base g LEFT JOIN channel_per_key k USING (chave_unica)
)"""

STAGING_SQL = LAYERS_WITH + "\nSELECT * FROM staging"
RESOLUTION_FACTS_SQL = LAYERS_WITH + "\nSELECT * FROM facts"
GENERAL_TABLE_SQL = LAYERS_WITH + "\nSELECT * FROM general"
BACKFILL_COLUMN_SQL = GENERAL_TABLE_SQL
ADD_COLUMN_SQL = LAYERS_WITH + "\nSELECT *, CAST(NULL AS VARCHAR) AS tipo_canal_abertura FROM general_base"
VALUE_PER_KEY_SQL = LAYERS_WITH + "\nSELECT * FROM channel_per_key"

CLEAN_AGENCY_SQL = f"SELECT agency, {agency_sql('agency')} AS agencia FROM request_rows"
CLEAN_COMPLAINT_TYPE_SQL = f"SELECT complaint_type, {complaint_type_sql('complaint_type')} AS tipo_reclamacao FROM request_rows"
STANDARDIZE_ZIP_SQL = f"SELECT incident_zip, {zip_sql('incident_zip')} AS cep_incidente_padrao FROM request_rows"
CLEAN_BOROUGH_SQL = f"SELECT borough, {borough_sql('borough')} AS bairro FROM request_rows"
CLEAN_CHANNEL_SQL = (f"SELECT open_data_channel_type, {channel_sql('open_data_channel_type')} AS tipo_canal_abertura "
                     "FROM request_rows")
STATUS_GROUP_SQL = f"SELECT status, {status_group_sql('status')} AS status_analise FROM request_rows"
STATUS_RESOLUTION_CLASS_SQL = (
    f"SELECT status, created_date, closed_date, "
    f"{status_class_sql('status', ts_sql('created_date'), ts_sql('closed_date'))} AS categoria_tempo_resolucao "
    "FROM request_rows")
FILL_TEXT_SQL = f"WITH r AS ({RENAME_COLUMNS_SQL}) SELECT " + ", ".join(
    f"{fill_sql(c)} AS {c}" for c in P.FILLED_TEXT) + " FROM r"
DAYS_TO_RESOLVE_SQL = (f"WITH raw AS ({RAW_SELECT}) SELECT chave_unica, data_criacao, data_fechamento, "
                       f"{days_sql('data_criacao', 'data_fechamento')} AS dias_para_resolver FROM raw")
RESOLUTION_CLASS_SQL = (f"WITH d AS ({DAYS_TO_RESOLVE_SQL}) SELECT chave_unica, dias_para_resolver, "
                        f"{resolution_class_sql('dias_para_resolver')} AS categoria_tempo_resolucao FROM d")
