"""Readers and writers: declared-schema table loads, manifest and chart-value
parsing, and partitioned sinks."""
