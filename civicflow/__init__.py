"""civicflow: service-request analytics on Spark.

Landed CSV pages of municipal service requests go through four layers --
landing (text), raw (typed), staging (cleaned) and trusted (dashboard
tables) -- built from composable DataFrame operators.  Extraction from the
remote paged service, data-quality checks, versioned request history,
streaming loads and a few learned models sit beside the layers.
"""

__all__ = ["preset"]
