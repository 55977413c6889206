"""Schemas, readers, loaders and table sinks for the trace tables."""
