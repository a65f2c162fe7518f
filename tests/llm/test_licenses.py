from __future__ import annotations

import re
import textwrap
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from keyload.llm import queries
from keyload.llm.license_texts import (
    LICENSE_DIGESTS,
    ALL_RIGHTS_RESERVED_ID,
    LICENSE_TEXTS,
)
from keyload.llm.licenses import read_licenses, scan_licenses
from keyload.workspace import materialize
from tests.llm.texts import (
    LONG_TEXT,
    ODD_TEXTS,
    add_conflicting_columns,
    create_documents_df,
    create_documents_df_from_texts,
)
from tests.support import plan_of, collect_sorted_rows, session_settings, write_files

SYSTEM_LICENSES = Path("/usr/share/common-licenses")
# The copyright holders are fictitious.
REWRAPPED_MIT = (
    "The MIT Licence (MIT)\r\n\r\nCopyright (c) 2031 A. Person\r\n"
    + textwrap.fill(LICENSE_TEXTS["MIT"], 31)
)
COMMENTED_BSD = textwrap.indent(
    "© 1999 Some Body\nAll rights reserved.\n"
    + re.sub(r"(?m)^[0-9]\.", "-", LICENSE_TEXTS["BSD-3-Clause"]),
    " * ",
).replace("COPYRIGHT HOLDER OR", "COPYRIGHT OWNER OR")
CASES = [
    *(
        (license_text, license_id, [])
        for license_id, license_text in LICENSE_TEXTS.items()
    ),
    (
        REWRAPPED_MIT.replace("sublicense", "sub-licence").replace(
            '"AS IS"', "“as is”"
        ),
        "MIT",
        [],
    ),
    (
        COMMENTED_BSD.replace(" and use", " & use"),
        "BSD-3-Clause",
        [ALL_RIGHTS_RESERVED_ID],
    ),
    (LICENSE_TEXTS["Apache-2.0"].replace("http:", "https:").upper(), "Apache-2.0", []),
    (
        f"Copyright Some Body, Inc. and other contributors. All rights reserved.\n{LICENSE_TEXTS['MIT']}",
        "MIT",
        [],
    ),
    (
        f"SPDX-FileCopyrightText: A. Person\nCopyright: 2031 Some Body\n{LICENSE_TEXTS['ISC']}",
        "ISC",
        [],
    ),
    (
        re.sub(
            r"COPYRIGHT\s+HOLDERS\s+AND\s+CONTRIBUTORS",
            r"\n\g<0>\n",
            LICENSE_TEXTS["BSD-2-Clause"],
        ),
        "BSD-2-Clause",
        [],
    ),
    (f"{LICENSE_TEXTS['MIT']}\nCopyright in all changes passes to us.", None, []),
    (LICENSE_TEXTS["MIT"].replace("free of charge", "for a fee"), None, []),
    (LICENSE_TEXTS["MIT"] + "Not for military use.", None, []),
    (
        "// SPDX-License-Identifier: MPL-2.0\ncode\n# released under the MIT licence",
        None,
        ["MIT", "MPL-2.0"],
    ),
    ("It was never released under the MIT License.", None, []),
    (f"{LONG_TEXT}\nLicensed under CC BY-SA 4.0.", None, ["CC-BY-SA-4.0"]),
    *((text, None, []) for text in ODD_TEXTS),
]


def test_matches_license_variants_but_not_modified_terms(spark):
    scanned_df = scan_licenses(
        add_conflicting_columns(
            create_documents_df_from_texts(spark, [text for text, *_ in CASES]),
            "license",
        )
    )
    assert collect_sorted_rows(scanned_df.drop("digest")) == [
        (i, license_id, notices) for i, (_, license_id, notices) in enumerate(CASES)
    ]


def test_plan_uses_builtin_functions_and_broadcast_join_on_digest(spark, monkeypatch):
    stage_dfs = []
    monkeypatch.setattr(
        "keyload.llm.licenses.materialize",
        lambda df: stage_dfs.append(df) or materialize(df),
    )
    stage_dfs.append(scan_licenses(create_documents_df_from_texts(spark, ODD_TEXTS)))
    plans = "".join(map(plan_of, stage_dfs))
    assert "BroadcastHashJoin [digest" in plans and not re.search(
        "Python|Pandas|Arrow|RDD", plans
    )


def test_heavily_duplicated_row_is_spread_across_partitions(spark):
    docs_df = spark.range(4000, numPartitions=16).selectExpr(
        "bigint(NULL) AS doc_id", "'All rights reserved.' AS text"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        partition_counts = (
            scan_licenses(docs_df)
            .groupBy(spark_partition_id(), "notices")
            .count()
            .collect()
        )
    assert all(
        notices == [ALL_RIGHTS_RESERVED_ID] and n_rows <= 2000
        for _, notices, n_rows in partition_counts
    )
    assert sum(n_rows for *_, n_rows in partition_counts) == 4000


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="the system has no folder of common licences"
)
def test_long_licenses_are_matched_by_digest(spark):
    paths = [
        SYSTEM_LICENSES
        / (license_id.removesuffix(".0") if "GPL" in license_id else license_id)
        for license_id in LICENSE_DIGESTS
    ]
    texts = [
        f"Copyright 2031 A. Person\n{textwrap.indent(path.read_text(), '# ')}"
        for path in paths
    ]
    assert collect_sorted_rows(
        scan_licenses(create_documents_df_from_texts(spark, texts))["doc_id", "license"]
    ) == list(enumerate(LICENSE_DIGESTS))


def test_custom_catalog_with_null_and_duplicate_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("keyload.operators.skew.MAX_BROADCAST_BYTES", 0)
    files = {
        "Own-2.txt": "Do as\nyou please.",
        "Own-1.txt": "do as you please",
        "Blank.txt": "...",
    }
    catalog_df = read_licenses(spark, write_files(tmp_path, files))
    rows = [
        (None, "Do as you please!"),
        (None, "other"),
        (1, "do as\nyou please"),
        (1, "do as\nyou please"),
        (2, ""),
    ]
    expected = [
        (None, None, []),
        (None, "Own-1", ["Own-1"]),
        (1, "Own-1", []),
        (1, "Own-1", []),
        (2, None, []),
    ]
    assert (
        collect_sorted_rows(
            scan_licenses(create_documents_df(spark, rows), catalog_df).drop("digest")
        )
        == expected
    )
    assert scan_licenses(create_documents_df(spark, rows), catalog_df.limit(0)).where(
        "license IS NULL"
    ).count() == len(rows)
    assert scan_licenses(
        create_documents_df_from_texts(spark, []), catalog_df
    ).isEmpty()


def test_license_report_finds_all_notices_in_sample(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    expected_df = docs_df.selectExpr(
        "doc_id", "text RLIKE '(?i)licensed? |license[.,]|rights reserved'"
    )
    assert collect_sorted_rows(
        queries.license_report(spark, sample_dir).selectExpr("doc_id", "notices != ''")
    ) == collect_sorted_rows(expected_df)
