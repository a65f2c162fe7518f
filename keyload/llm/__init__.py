"""Operators that prepare a text corpus for language model training. Nothing else in the package depends on them.

Each per-document operator adds a single column, named by its ``output`` argument, and preserves all rows and all
other columns. An existing column with that name is replaced. Null text is treated as an empty string. Text offsets
are zero-based code point indices, and end offsets are exclusive.
"""
