"""Core analytics: DataFrame transformations that do not publish their results.

`facts` always means hourly data with one row per `grid_id` and hour-aligned `ts`. A cell therefore has at most 24 facts
per day regardless of traffic, so windows partitioned by cell are safe from skew. The number of cells per hour or date
is unbounded, as is the number of raw rows, lines or requests per key; use `celltide.plans` for those cases.
"""
