"""Sinks other than keyed tables: text files, external stores and append-only directories."""
