"""Structured Streaming: tick files to finalized window metrics, sinks and live summaries."""
