"""Sinks: overwrite-safe writers for revenue, rejects, reports and partitioned tables."""
