"""tickstream: sliding-window price metrics, market summaries, chart datasets, ingest and
data-quality jobs for landed market ticks, as Spark DataFrame and Structured Streaming
plans.

Subpackages: ``functions`` (column expressions), ``sources`` (scans, stores, upserts),
``operators`` (DataFrame operators), ``streaming`` (streams and sinks) and ``plans``
(runnable jobs over a folder of ``ticks``, ``bars`` and ``watchlist`` tables).
"""
