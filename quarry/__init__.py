"""quarry: batch and streaming data jobs for a small company data platform, on Spark.

The package turns raw HR exports, text streams and collected log events into typed
tables and reports.  Every job is a plain function over DataFrames, so batch and
streaming code share the same transforms and Catalyst plans the physical work.

Subpackages:
    functions  column expressions (splitting, trimming, decoding, parsing)
    sources    readers and writers for line files, JSON Lines, CSV and Parquet
    operators  reusable relational operators (joins, grouping, ordering, sampling,
               custom aggregates, hierarchy walks, sketches)
    streaming  Structured Streaming jobs and replay-safe sinks
    plans      the named jobs, each a function of (spark, data_dir)
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
