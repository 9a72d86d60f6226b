"""DuckDB statement stating the current table after every landed page has
been merged, over the views ``request_rows`` and ``page_files``."""

from __future__ import annotations

from civicflow import preset as P
from civicflow.operators.layers_sql import RAW_SELECT

_RAW_ARRIVAL = RAW_SELECT.replace(
    "\nFROM request_rows",
    ", source_file, landed_at\nFROM (SELECT r.*, timezone('UTC', pf.modified_at) AS landed_at "
    "FROM request_rows r LEFT JOIN page_files pf ON pf.path = r.source_file)")
# Rows of one key within the latest page are ordered by their values,
# greatest first, as the Spark merge does.
_TIES = ", ".join(f"{c} DESC NULLS LAST" for c in P.RAW_COLUMNS if c != "chave_unica")

MERGE_NEW_PAGES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY chave_unica ORDER BY landed_at DESC NULLS LAST, source_file DESC,
                               {_TIES}) AS rn
  FROM ({_RAW_ARRIVAL}) WHERE chave_unica IS NOT NULL
) WHERE rn = 1"""
