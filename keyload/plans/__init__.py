"""Metadata for tables, loads and the target store, validated before any data is read."""
