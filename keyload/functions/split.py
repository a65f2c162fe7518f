"""Split text into lines and lines into fields.

The format has no header, quoting, escaping or null marker. The delimiter is a single literal character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    endswith,
    lit,
    regexp_replace,
    rtrim,
    split,
    when,
)

POSITIONAL = "positional"
COLLAPSE = "collapse"
READERS = (POSITIONAL, COLLAPSE)
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def split_fields(
    line: Column, sep: str | Column = ",", reader: str | Column = POSITIONAL
) -> Column:
    """Split a line into untrimmed fields. An empty line produces an empty array.

    The positional reader preserves empty fields, except trailing ones. The collapse reader
    drops all empty fields, which suits padded files. ``sep`` and ``reader`` may vary per row.
    """
    sep = lit(sep)
    # Java splits on a single escaped character without compiling a regex, which is twice as fast as \Q...\E.
    pattern = regexp_replace(sep, r"\p{Punct}", r"\\$0")
    trimmed_line = when(endswith(line, sep), rtrim(line, sep)).otherwise(line)
    fields = split(trimmed_line, pattern)
    return when(
        (lit(reader) == COLLAPSE) | (trimmed_line == ""), array_remove(fields, "")
    ).otherwise(fields)


def split_lines(text: Column) -> Column:
    """Split file contents into lines on LF, CRLF or CR, after stripping one leading byte order mark."""
    return split(regexp_replace(text, rf"\A{BYTE_ORDER_MARK}", ""), r"\r\n|\r|\n")
