"""Readers and writers for input tables, CSV views, raw files and incremental tables."""
