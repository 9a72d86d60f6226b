"""Service-request preset: the column layout, labels and rules of the layers.

Operators in :mod:`civicflow.functions` and :mod:`civicflow.operators` take
columns, labels and thresholds as arguments; this module holds the values
that configure them for the service-request data set.
"""

from __future__ import annotations

import datetime as _dt

# The 41 landing fields in source order, each with its raw-layer name and
# raw type.  Landing binds fields by position, so every landed page file must
# hold its fields in this order.
LANDING_SPEC: list[tuple[str, str, str]] = [
    ("unique_key", "chave_unica", "long"),
    ("created_date", "data_criacao", "timestamp"),
    ("closed_date", "data_fechamento", "timestamp"),
    ("agency", "agencia", "string"),
    ("agency_name", "nome_agencia", "string"),
    ("complaint_type", "tipo_reclamacao", "string"),
    ("descriptor", "descricao", "string"),
    ("location_type", "tipo_local", "string"),
    ("incident_zip", "cep_incidente", "string"),
    ("incident_address", "endereco_incidente", "string"),
    ("street_name", "nome_rua", "string"),
    ("cross_street_1", "rua_cruzamento_1", "string"),
    ("cross_street_2", "rua_cruzamento_2", "string"),
    ("intersection_street_1", "intersecao_rua_1", "string"),
    ("intersection_street_2", "intersecao_rua_2", "string"),
    ("address_type", "tipo_endereco", "string"),
    ("city", "cidade", "string"),
    ("landmark", "ponto_referencia", "string"),
    ("facility_type", "tipo_instalacao", "string"),
    ("status", "status", "string"),
    ("due_date", "data_vencimento", "timestamp"),
    ("resolution_description", "descricao_resolucao", "string"),
    ("resolution_action_updated_date", "data_atualizacao_resolucao", "timestamp"),
    ("community_board", "conselho_comunitario", "string"),
    ("bbl", "bbl", "long"),
    ("borough", "bairro", "string"),
    ("x_coordinate_state_plane", "coordenada_x_estado", "long"),
    ("y_coordinate_state_plane", "coordenada_y_estado", "long"),
    ("open_data_channel_type", "tipo_canal_abertura", "string"),
    ("park_facility_name", "nome_instalacao_parque", "string"),
    ("park_borough", "bairro_parque", "string"),
    ("vehicle_type", "tipo_veiculo", "string"),
    ("taxi_company_borough", "bairro_empresa_taxi", "string"),
    ("taxi_pick_up_location", "local_retirada_taxi", "string"),
    ("bridge_highway_name", "nome_ponte_rodovia", "string"),
    ("bridge_highway_direction", "direcao_ponte_rodovia", "string"),
    ("road_ramp", "rampa_rodovia", "string"),
    ("bridge_highway_segment", "segmento_ponte_rodovia", "string"),
    ("latitude", "latitude", "double"),
    ("longitude", "longitude", "double"),
    ("location", "localizacao", "string"),
]

LANDING_COLUMNS: list[str] = [src for src, _, _ in LANDING_SPEC]
RAW_COLUMNS: list[str] = [dst for _, dst, _ in LANDING_SPEC]
RAW_TYPES: dict[str, str] = {dst: typ for _, dst, typ in LANDING_SPEC}
RENAMES: dict[str, str] = {src: dst for src, dst, _ in LANDING_SPEC}
SOURCE_FILE = "source_file"
EXPECTED_HEADER = ",".join(LANDING_COLUMNS)

# Raw columns that staging passes through unchanged, in staging order.
STAGING_PASSTHROUGH = [
    "chave_unica", "data_criacao", "data_fechamento", "data_vencimento",
    "data_atualizacao_resolucao", "bbl", "coordenada_x_estado",
    "coordenada_y_estado", "latitude", "longitude",
]

# Text columns that staging fills with the placeholder and title-cases:
# the status followed by the 25 descriptive fields, in raw order.
FILLED_TEXT = ["status"] + [
    c for c in RAW_COLUMNS
    if RAW_TYPES[c] == "string"
    and c not in ("status", "agencia", "tipo_reclamacao", "cep_incidente", "bairro", "tipo_canal_abertura")
]

STAGING_COLUMNS = STAGING_PASSTHROUGH + [
    "agencia", "tipo_reclamacao", "cep_incidente", "cep_incidente_padrao", "bairro",
    "tipo_canal_abertura", "status_analise", "categoria_tempo_resolucao",
] + FILLED_TEXT

# Placeholders for missing values.  Three spellings are in use: the agency
# placeholder is upper-cased, the category placeholder is left as written and
# the filled text columns are title-cased.
NOT_PROVIDED = "Não informado"
NOT_PROVIDED_UPPER = "NÃO INFORMADO"
NOT_PROVIDED_TITLE = "Não Informado"

# Sentinel values, matched exactly (case-sensitive, untrimmed).
AGENCY_SENTINELS = ["N/A", "Unspecified", "UNKNOWN"]
BOROUGH_SENTINELS = ["N/A", "Unspecified", "UNKNOWN", ""]
CHANNEL_SENTINELS = ["UNKNOWN", "Unspecified", "OTHER", "N/A", ""]
PROFILE_SENTINELS = ["N/A", "Unspecified", "UNKNOWN", "OTHER"]

# Complaint types holding one of these tokens (any letter case) are nulled.
SUSPICIOUS_TYPE_PATTERN = r"(?i)eval\(|compile\(|<|>|&quot;|-->|\.php|/"
MIN_TYPE_LENGTH = 3

# Source statuses by analysis group; matching is exact and case-sensitive.
RESOLVED = "Resolvido"
CANCELLED = "Cancelado"
IN_PROGRESS = "Em andamento"
UNSPECIFIED = "Não especificado"
STATUS_GROUPS: list[tuple[list[str], str]] = [
    (["Closed", "Closed - Testing"], RESOLVED),
    (["Cancel", "Cancelled"], CANCELLED),
    (["Open", "In Progress", "Started", "Assigned", "Pending", "Email Sent", "Unassigned", "Draft"], IN_PROGRESS),
    (["Unspecified"], UNSPECIFIED),
]
CLOSED_STATUSES = STATUS_GROUPS[0][0]
CANCELLED_STATUSES = STATUS_GROUPS[1][0]
OPEN_STATUSES = STATUS_GROUPS[2][0]
KNOWN_STATUSES = [s for group, _ in STATUS_GROUPS for s in group]

# Resolution speed classes and their upper bounds in days.
FAST, MEDIUM, SLOW = "Rápida", "Média", "Lenta"
FAST_MAX_DAYS = 7
MEDIUM_MAX_DAYS = 30

# Close times before this date are treated as missing.
EARLIEST_VALID_CLOSE = _dt.datetime(1901, 1, 1)

# The reporting clock of the published tables: close times after it count as
# not yet happened.  Pass one value to a whole build so reruns agree.
AS_OF = _dt.datetime(2026, 1, 1)

# Extraction settings: records per page request, request timeout, and the
# folder layout of landed pages.
PAGE_SIZE = 50_000
REQUEST_TIMEOUT_S = 120
LANDING_PREFIX = "landing/service_requests"
