"""Building small landing tables for tests."""

from __future__ import annotations

from civicflow import preset as P

LANDING_DDL = ", ".join(f"{c} string" for c in P.LANDING_COLUMNS + ["source_file"])


def landing_rows(spark, rows: list[dict]):
    """A landing DataFrame: each dict gives some fields, the rest are NULL."""
    full = [tuple(r.get(c) for c in P.LANDING_COLUMNS + ["source_file"]) for r in rows]
    return spark.createDataFrame(full, LANDING_DDL)
