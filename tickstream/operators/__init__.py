"""DataFrame-to-DataFrame operators: window metrics, summaries, chart views, ingest and
quality profiles. None of them collects data rows to the Spark driver except the bounded,
size-checked pivot headers in ``views``."""
