from __future__ import annotations

import pyarrow as pa
import pytest

from keyload.llm import queries
from keyload.llm.frames import sliced_udf
from tests.support import plan_of


@pytest.mark.parametrize(
    ("job", "n_kernels"),
    [
        (queries.secret_report, 1),
        (queries.language_predictions, 1),
        (queries.contamination_report, 1),
        (queries.piece_round_trip, 2),
        (queries.quality_scores, 1),
        (queries.token_count_report, 1),
    ],
)
def test_plan_scans_once_and_runs_each_udf_once_without_shuffle(
    spark, sample_dir, job, n_kernels
):
    plan = plan_of(job(spark, sample_dir))
    assert plan.count("in_slices(") == n_kernels and "Exchange" not in plan
    assert (
        plan.count("FileScan") == 1
        and "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    )


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    batch_bytes_udf = sliced_udf(
        lambda texts: pa.repeat(texts.nbytes, len(texts)), "bigint", slice_bytes=1 << 30
    )
    texts_df = spark.range(200, numPartitions=1).selectExpr(
        "rpad(id, 100000, 'x') AS text"
    )
    assert (
        max(
            n_bytes for (n_bytes,) in texts_df.select(batch_bytes_udf("text")).collect()
        )
        < 5 << 20
    )
