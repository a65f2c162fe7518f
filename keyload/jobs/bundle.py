"""Combine many plain text files into a bundle."""

from __future__ import annotations

import time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyload.errors import LoadRefused
from keyload.filesystem import FileSystem
from keyload.sinks.text import write_bundle
from keyload.sources.numbering import number_lines
from keyload.sources.text import (
    BUNDLE_IDS_FILE,
    Files,
    is_numbered,
    scan_text,
    extract_file_id,
)
from keyload.workspace import run_concurrently, save


def bundle_files(
    spark: SparkSession, files: Files, folder: str, first_file_id: int | None = None
) -> DataFrame:
    """Write the lines of text files to ``<folder>/lines.bundle``, and each file's id and path to ``<folder>/index``.

    Reading a few large files is much faster than reading many small ones. Returns the bundle as a DataFrame of lines.

    Args:
        first_file_id: Starting id for files without an explicit id. Defaults to the current time in nanoseconds, so
            later bundles sort after earlier ones. Reading bundles with overlapping ids together raises an error.
    """
    lines_df = scan_text(spark, files)
    bundle_path = f"{folder}/lines.bundle"
    if is_numbered(lines_df):
        raise LoadRefused("the files are bundled already")
    with number_lines(
        lines_df, time.time_ns() if first_file_id is None else first_file_id
    ) as numbered:
        write_tasks = [
            partial(
                write_bundle, numbered.lines.drop("path").hint("rebalance"), bundle_path
            ),
            partial(
                save,
                numbered.lines.select("file_id", "path").distinct(),
                f"{folder}/index",
            ),
        ]
        _, index_df = run_concurrently(spark, write_tasks)
    min_file_id, max_file_id = (
        index_df.filter(extract_file_id().isNull())
        .agg(F.min("file_id"), F.max("file_id"))
        .first()
    )
    if min_file_id is not None:
        FileSystem(spark, bundle_path).write_text(
            f"{bundle_path}/{BUNDLE_IDS_FILE}", f"{min_file_id} {max_file_id}"
        )
    return scan_text(spark, bundle_path)
