"""threadmill: forum posts and comments to an attributed-claim knowledge graph, on Spark.

Every step is a function from DataFrames (plus parameters) to DataFrames, so Spark's
optimizer sees one logical plan per job. Ingestion reads JSON-lines dumps and a
message topic into a 17-column bronze table; cleaning builds silver; extraction,
canonicalization and aggregation build the gold and graph tables.
"""

__version__ = "0.1.0"
