"""Runnable jobs: each function takes a session and the folder holding the market tables
(``ticks``, ``bars``, ``watchlist`` as ``<name>.parquet``) and returns a DataFrame."""
