"""gustline: Spark jobs for hourly weather-station archives and wind forecasting.

The library turns a raw hourly weather archive (a station listing, CSV report
rows and file listings) into a station master, bronze and silver observation
layers, gold station/region aggregates, time-series features and versioned
MLlib forecast models.  Every step is a DataFrame transformation, so Catalyst
plans the work and the same code runs on a laptop or a large cluster.

Package layout:

- ``functions``: column expressions (text cleanup, packed-field decoders,
  time columns, wind physics).
- ``sources``: readers and writers (tables, the station listing, the archive
  inventory, CSV archives, layer writers).
- ``operators``: DataFrame -> DataFrame steps (stations, profiling,
  observations, gold, features, forecasting, reports).
- ``plans``: jobs that read the raw tables under a root and compose operators.
- ``streaming``: Structured Streaming ingestion and hourly aggregation.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
