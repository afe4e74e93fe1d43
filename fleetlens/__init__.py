"""fleetlens: Spark jobs for server-inventory and connectivity-check data.

The package turns spreadsheet exports of a server inventory into typed
tables, records and reports connectivity checks, keeps a weekly check log,
and validates and changes member and bulletin-board tables.  Every operator
is a DataFrame (or Structured Streaming) transformation; the jobs in
``fleetlens.plans`` wire them to tables stored as Parquet.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
