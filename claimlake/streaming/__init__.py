"""Structured Streaming jobs for incremental loads, data quality checks and KPIs.

Each ``start_`` function takes streaming DataFrames and a warehouse, and returns the running query.
By default the query processes all available data and stops; pass a trigger interval as ``every``
to keep it running.
"""
