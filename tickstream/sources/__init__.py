"""Sources and sinks: table scans, the tick landing store and the metrics store."""

from tickstream.sources.tables import read_bars, read_table, read_ticks, read_watchlist, table_path

__all__ = ["read_bars", "read_table", "read_ticks", "read_watchlist", "table_path"]
