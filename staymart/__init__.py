"""staymart: short-stay rental analytics on Spark.

Turns raw listings, hosts and guest reviews into checked, query-ready tables:
cleansed dimensions, an incrementally loaded review fact, type-2 listing history,
a full-moon review mart, dashboard reports, statistical tests, data-quality
checks and streaming ingestion. Everything is expressed with the DataFrame API
so Catalyst plans it and the work runs on the executors.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
