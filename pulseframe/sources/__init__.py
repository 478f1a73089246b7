"""Readers and writers: input tables, the metric registry, export files and published tables."""
