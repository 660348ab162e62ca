"""Sinks: schema-checked table appends, partition overwrite, keyed upserts, text files."""
