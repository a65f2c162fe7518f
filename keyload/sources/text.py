"""Read delimited text files in parallel while preserving their order.

Plain files are applied in natural sort order of their paths, so ``part-9`` comes before ``part-10``. A file whose
path contains ``file_id=<n>`` is ordered by that explicit ID instead, regardless of when it arrives.

Millions of small files are better stored as a *bundle*: a text file or directory named ``*.bundle``, in which each
line is prefixed with its position, as ``<file_id>:<line_no>:``. A bundle's lines may be stored in any order.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterable, Sequence
from itertools import pairwise
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    struct,
    url_decode,
)

from keyload.errors import LoadRefused
from keyload.filesystem import FileSystem

Files = str | Sequence[str]
# File paths, or a DataFrame of their lines, either already numbered or as returned by a scan.
Source = Files | DataFrame

FILE_ID_PATTERN = r"(?s).*file_id=(-?[0-9]+)"
BUNDLE_PATH_PATTERN = r"(?s)\A.*\.bundle(?=/|$)"
# Metadata file that records the first and last file IDs allocated to a bundle.
BUNDLE_IDS_FILE = "_file_ids"
# File names that Spark treats as hidden and skips.
HIDDEN_NAME_PATTERN = re.compile(r"_[^=]*|\..*|.*\._COPYING_")


def scan_text(spark: SparkSession, files: Files) -> DataFrame:
    """Read the lines of files, directories or glob patterns, splitting large files and decompressing compressed ones.

    Bundles yield numbered lines. Lines from plain files have ``path`` and ``split_start`` instead, which
    :mod:`keyload.sources.numbering` uses to number them. Within a directory or pattern, files whose names start with
    ``_`` or ``.`` are skipped as marker files. Spark cannot read them at all, so passing one explicitly is an error.
    """
    paths = to_path_list(files)
    text_df = _read_files(spark, paths, "text")
    return _parse_line_positions(text_df, bool(validate_bundles(spark, paths)))


def to_path_list(files: Files) -> list[str]:
    return [files] if isinstance(files, str) else list(files)


def _read_files(
    spark: SparkSession, paths: Sequence[str], file_format: str
) -> DataFrame:
    if not paths:
        raise LoadRefused("name at least one file")
    for path in paths:
        if HIDDEN_NAME_PATTERN.fullmatch(
            posixpath.basename(path.rstrip("/"))
        ) and not FileSystem(spark, path).is_folder(path):
            raise LoadRefused(
                f"{path} is missing or has a name that hides it from Spark; rename it"
            )
    try:
        return spark.read.load(list(paths), file_format, recursiveFileLookup=True)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise LoadRefused(
            f"file not found: {error.getMessageParameters()['path']}"
        ) from None


def validate_bundles(spark: SparkSession, paths: Sequence[str]) -> set[str]:
    """Return the bundles referenced by ``paths``. Raise if they are mixed with plain files or their file IDs overlap."""
    bundles = {
        match and match[0]
        for match in (re.match(BUNDLE_PATH_PATTERN, path) for path in paths)
    }
    if None in bundles or any(re.search(r"[*?[{\\]", bundle) for bundle in bundles):
        bundle_rows = list_files(spark, paths).select("bundle").distinct().collect()
        bundles = {row.bundle and unquote(row.bundle) for row in bundle_rows}
    if None in bundles and len(bundles) > 1:
        raise LoadRefused("plain files and bundles cannot be read together")
    if len(bundles) > 1:
        for (_, prev_last_id, prev_bundle), (next_first_id, _, next_bundle) in pairwise(
            sorted(set(_read_file_id_ranges(spark, bundles)))
        ):
            if next_first_id <= prev_last_id:
                raise LoadRefused(
                    f"{prev_bundle} and {next_bundle} use the same file ids, so their lines have no order"
                )
    return bundles - {None}


def _read_file_id_ranges(
    spark: SparkSession, bundles: Iterable[str]
) -> Iterable[tuple[int, int, str]]:
    for bundle in bundles:
        fs = FileSystem(spark, bundle)
        path = f"{bundle}/{BUNDLE_IDS_FILE}"
        if fs.is_folder(bundle) and fs.exists(path):
            yield *map(int, fs.read_text(path).split()), fs.qualified(bundle)


def stream_text(
    spark: SparkSession, inbox: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files that arrive in ``inbox``, with the same output columns as :func:`scan_text`.

    Files must appear atomically, e.g. through a rename. They are read as bundles if ``inbox`` is itself a bundle path.
    """
    reader = spark.readStream
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return _parse_line_positions(
        reader.text(inbox, recursiveFileLookup=True),
        bool(re.match(BUNDLE_PATH_PATTERN, inbox)),
    )


def read_source_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return a source's lines with only the text and position columns."""
    lines_df = source if isinstance(source, DataFrame) else scan_text(spark, source)
    return (
        lines_df.select("file_id", "line_no", "line")
        if is_numbered(lines_df)
        else lines_df
    )


def is_numbered(lines_df: DataFrame) -> bool:
    return "split_start" not in lines_df.columns


def list_files(spark: SparkSession, files: Files) -> DataFrame:
    """List the ``path`` of each non-empty file matched by ``files``, and the ``bundle`` it belongs to, if any."""
    paths_df = _read_files(spark, to_path_list(files), "binaryFile").select(
        col("_metadata.file_path").alias("path")
    )
    return paths_df.withColumn(
        "bundle", regexp_substr("path", lit(BUNDLE_PATH_PATTERN))
    )


def escape_glob_path(uri: str) -> str:
    """Decode ``uri`` and escape its glob metacharacters so that :func:`scan_text` reads exactly that file."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))


def extract_file_id() -> Column:
    """Extract the explicit file ID from the ``path`` column, or null if there is none."""
    return regexp_extract("path", FILE_ID_PATTERN, 1).try_cast("bigint")


def input_order_key() -> Column:
    """Build a sort key from ``path`` that gives the order files are applied in. Numbers are zero-padded to equal width."""
    decoded_path = url_decode(replace("path", lit("+"), lit("%2B")))
    natural_sort_key = regexp_replace(
        regexp_replace(decoded_path, "[0-9]+", "0" * 20 + "$0"),
        "0*([0-9]{20,})",
        "\x01$1",
    )
    return struct(
        coalesce(extract_file_id(), lit(0)).alias("stated"),
        natural_sort_key.alias("natural"),
        "path",
    )


def _parse_line_positions(text_df: DataFrame, is_bundle: bool) -> DataFrame:
    if not is_bundle:
        return text_df.selectExpr(
            "_metadata.file_path path",
            "_metadata.file_block_start split_start",
            "value line",
        )
    malformed_line_error = "raise_error(concat('a line of a bundle does not start with its place: ', value))"
    return text_df.selectExpr("value", "split(value, ':', 3) AS parts").selectExpr(
        f"coalesce(try_cast(get(parts, 0) AS bigint), {malformed_line_error}) AS file_id",
        f"coalesce(try_cast(get(parts, 1) AS bigint), {malformed_line_error}) AS line_no",
        f"coalesce(get(parts, 2), {malformed_line_error}) AS line",
    )
