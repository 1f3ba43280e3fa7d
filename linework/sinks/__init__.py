"""Sinks: delimited text, routed text and Parquet tables with a quarantine side."""
