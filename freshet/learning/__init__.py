"""Models trained on historical data and past forecasts.

Per-station models are fitted within a single task, on at most one row per day of station history.
Pooled models are fitted by Spark on the rows of all stations.
"""
