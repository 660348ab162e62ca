"""Jobs built from sources, operators and sinks: ingest, copy, export and reports."""
