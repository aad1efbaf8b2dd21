"""starlathe: raw files to checked dimensional tables and the analyses over them, on Spark.

Subpackages:

- ``sources``: readers for Parquet tables, JSON, CSV, text, XML and code-label files.
- ``functions``: column expressions (epoch and SAS dates, calendar parts, keys, text).
- ``operators``: reusable DataFrame operators (deduplication, upserts, dense keys,
  lookups, sinks, scheduled loads, data-quality checks, keyed query tables).
- ``plans``: the named jobs and analyses, one module per subject area.
- ``streaming``: incremental file ingestion with Structured Streaming.
"""

__version__ = "0.1.0"
