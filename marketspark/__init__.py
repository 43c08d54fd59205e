"""Spark-native market-data analytics.

Landed exchange payloads (holiday pages, security-list pages, daily history
JSON, live-quote JSON) are turned into a trading calendar, a security master,
a quotes table and a change-only quote stream; a vendor bar table feeds the
technical analysis: ranges, averages, moving averages, candlestick classes,
KD crossings, relative-volume classes and stock screens.

Every operator takes and returns DataFrames and works on all stocks at once.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
