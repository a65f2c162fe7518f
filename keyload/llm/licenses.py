"""Licence detection by hashing normalised text, using only built-in Spark functions.

Texts that differ only in case, layout, punctuation, list numbering, copyright lines or regional spelling normalise
to the same string. Any other change, even a single word, produces a different digest, so a modified licence is not
mistaken for the original.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    inline,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    spark_partition_id,
    split,
    struct,
    transform,
    xxhash64,
)

from keyload.llm.frames import text_of
from keyload.llm.license_texts import (
    LICENSE_DIGESTS,
    LICENSE_NAMES,
    NOTICE_PREFIXES,
    ALL_RIGHTS_RESERVED_TEXT,
    ALL_RIGHTS_RESERVED_ID,
    SPDX_TAG,
    LICENSE_TEXTS,
)
from keyload.operators.skew import lookup_join, salted_join
from keyload.workspace import add_column_without_pushdown, materialize

MARKED_COPYRIGHT_PATTERN = r"(?:©|copyright[\s:]*(?:©|\(c\)|[0-9]{4}|[<\[{])|c\)\s*[0-9]{4}|spdx-filecopyrighttext:).*"
# With no year or symbol, only the trailing holder type distinguishes a copyright statement from a line-wrapped clause.
PLAIN_COPYRIGHT_PATTERN = (
    r"copyright\s++(?!holder|owner|notice).{0,120}"
    r"\b(?:affiliates|authors|contributors|corporation|developers|foundation|gmbh|inc|llc|ltd|project|team)"
    r"\W*+(?:all rights reserved\W*+)?\z"
)
LIST_NUMBER_PATTERN = r"(?:[0-9]{1,2}|[a-h])[.)](?=\s+\S)"
# Matches a full copyright statement or a list item number at the start of a line, after any comment markers.
COPYRIGHT_OR_NUMBER_PATTERN = (
    r"(?d)\A[^\p{L}\p{N}©]*+"
    + f"(?:{MARKED_COPYRIGHT_PATTERN}|{PLAIN_COPYRIGHT_PATTERN}|{LIST_NUMBER_PATTERN})"
)
NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}]+"
# (variant, canonical) substring replacements that normalise spelling, applied in order.
SPELLING_VARIANTS = (
    ("licenc", "licens"),
    ("copyrightowner", "copyrightholder"),
    ("dgement", "dgment"),
    ("https", "http"),
    ("programme", "program"),
    ("whilst", "while"),
    ("centre", "center"),
    ("our", "or"),
    ("ll", "l"),
    ("z", "s"),
)


def build_default_catalogue(spark: SparkSession) -> DataFrame:
    """Build the default catalogue of full licence texts (short ones with and without a title) and single-line notices."""
    names_df = _create_literal_df(
        spark,
        "name",
        (
            (spdx_id, name)
            for spdx_id, aliases in LICENSE_NAMES.items()
            for name in (spdx_id, *aliases)
        ),
    )
    notices_df = _expand_phrases(
        names_df, [*NOTICE_PREFIXES, [col("name")], ["", "license"]]
    )
    titles_df = _expand_phrases(
        names_df, [["", "the"], [col("name")], ["", "license"]]
    ).union(_expand_phrases(names_df, [[""]]))
    titled_texts_df = _create_literal_df(spark, "wording", LICENSE_TEXTS.items()).join(
        titles_df.toDF("license", "title"), "license"
    )
    text_variants_df = _expand_phrases(
        titled_texts_df,
        [[col("title")], ["", ALL_RIGHTS_RESERVED_TEXT], [col("wording")]],
    )
    extra_notices_df = _create_literal_df(
        spark,
        "text",
        [
            (ALL_RIGHTS_RESERVED_ID, ALL_RIGHTS_RESERVED_TEXT),
            *((spdx_id, f"{SPDX_TAG} {spdx_id}") for spdx_id in LICENSE_NAMES),
        ],
    )
    return build_catalogue(
        notices_df.union(text_variants_df).union(extra_notices_df)
    ).union(_create_literal_df(spark, "digest", LICENSE_DIGESTS.items()))


def build_catalogue(texts_df: DataFrame) -> DataFrame:
    """Build a (``license``, ``digest``) catalogue from (``license``, ``text``) rows, dropping texts that normalise to empty."""
    full_text = array_join("lines", "")
    return (
        _with_normalised_lines(texts_df)
        .filter(full_text != "")
        .select("license", _compute_digest(full_text).alias("digest"))
    )


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Load a catalogue from a directory of text files, each named after its licence, such as the SPDX licence list."""
    license_name = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return build_catalogue(
        spark.read.text(directory, wholetext=True)
        .select(license_name, "value")
        .toDF("license", "text")
    )


def _create_literal_df(
    spark: SparkSession, column: str, rows: Iterable[tuple[str, str]]
) -> DataFrame:
    structs = (
        struct(lit(spdx_id).alias("license"), lit(value).alias(column))
        for spdx_id, value in rows
    )
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))


def _expand_phrases(
    df: DataFrame, slots: Sequence[Sequence[str | Column]]
) -> DataFrame:
    """Explode each row into one ``text`` per combination in the Cartesian product of ``slots``."""
    df = df.withColumn("text", lit(""))
    for choices in slots:
        df = df.withColumn(
            "text",
            explode(
                array(*(concat_ws(" ", "text", lit(choice)) for choice in choices))
            ),
        )
    return df.select("license", "text")


def _with_normalised_lines(df: DataFrame) -> DataFrame:
    """Add a ``lines`` column: the lines of ``text``, lower-cased and alphanumeric only, with copyright lines blanked."""

    def normalise_line(line: Column) -> Column:
        return regexp_replace(
            regexp_replace(line, COPYRIGHT_OR_NUMBER_PATTERN, ""),
            NON_ALPHANUMERIC_PATTERN,
            "",
        )

    lines = split(replace(lower(text_of("text")), lit("&"), lit("and")), r"[\r\n]+")
    return add_column_without_pushdown(df, "lines", transform(lines, normalise_line))


def _compute_digest(normalised_text: Column) -> Column:
    for variant, canonical in SPELLING_VARIANTS:
        normalised_text = replace(normalised_text, lit(variant), lit(canonical))
    return sha2(normalised_text, 256)


def scan_licenses(
    docs: DataFrame,
    catalogue: DataFrame | None = None,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, the ``digest`` of its normalised full text, its ``license`` and its ``notices``.

    ``license`` is null unless the full text matches an entry in ``catalogue``, which defaults to
    :func:`build_default_catalogue`. Each line is also looked up individually, and ``notices`` is the sorted list of
    licences matched that way. If catalogue entries share a digest, the name that sorts first is used. Texts are never
    shuffled; only matching digests and one full-text digest per row are.

    Texts are never truncated, and null or empty texts match nothing. Rows with null or duplicate keys are reported
    like any other. Empty input produces empty output, and other columns are ignored regardless of their names.
    """
    catalogue = (
        build_default_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )
    lookup_df = materialize(
        catalogue.groupBy("digest").agg(F.min("license").alias("license"))
    )

    full_text = array_join("lines", "")
    texts_df = _with_normalised_lines(
        docs.select(col(key).alias("doc_id"), col(text).alias("text"))
    )
    row_fingerprint = struct(
        xxhash64("doc_id").alias("key"), xxhash64("lines").alias("lines")
    )
    texts_df = texts_df.withColumns(
        {"origin": row_fingerprint, "units": array_prepend("lines", full_text)}
    )
    segments_df = texts_df.select(
        "doc_id", "origin", posexplode_outer("units").alias("place", "unit")
    )
    digests_df = segments_df.select(
        "doc_id",
        "origin",
        expr("place = 0 AS is_entire"),
        _compute_digest(col("unit")).alias("digest"),
    )
    joined_df = lookup_join(digests_df, lookup_df, ["digest"], ["doc_id"], "left")
    filtered_df = materialize(
        joined_df.filter("is_entire OR license IS NOT NULL").withColumn(
            "task", spark_partition_id()
        )
    )

    notices_df = (
        filtered_df.filter("NOT is_entire")
        .groupBy("origin")
        .agg(collect_set("license").alias("notices"))
    )
    result_df = salted_join(
        filtered_df.filter("is_entire"), notices_df, ["origin"], ["task"], "left"
    )
    return result_df.selectExpr(
        "doc_id",
        "digest",
        "license",
        "sort_array(coalesce(notices, array())) AS notices",
    )
