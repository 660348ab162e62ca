"""linegate: load line-oriented files into analytics tables with PySpark.

Validated CSV ingest into a typed table and a raw-line invalid table, text
copies and exports, incremental ingest with Structured Streaming, object
notice processing, and reports over the loaded data. See the README.
"""
