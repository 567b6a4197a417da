"""DataFrame -> DataFrame steps: stations, profiling, observations, gold, features, forecasting, reports."""
