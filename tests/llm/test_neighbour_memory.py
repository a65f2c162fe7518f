from __future__ import annotations

import tracemalloc
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from keyload.llm import neighbour_graph
from keyload.llm.arrays import lists
from keyload.llm.graph_search import find_nearest_neighbours
from keyload.llm.neighbour_graph import build_graph
from tests.support import collect_sorted_rows

KERNEL_BYTES = 80 << 20


def create_embeddings_df(
    spark: SparkSession, output_dir: Path, vectors: np.ndarray
) -> DataFrame:
    embedding = lists(np.arange(len(vectors) + 1) * vectors.shape[1], vectors.ravel())
    pq.write_table(
        pa.table({"vec_id": np.arange(len(vectors)), "embedding": embedding}),
        output_dir / "vectors.parquet",
    )
    return spark.read.parquet(str(output_dir / "vectors.parquet"))


@pytest.fixture
def kernel_peak(spark, tmp_path, monkeypatch) -> Callable[[], int]:
    """Return a callable that reports the peak Python and NumPy memory, in bytes, of any Arrow function Spark ran."""
    log_path = str(tmp_path / "peaks")
    probe_df = spark.range(1)
    grouped = probe_df.groupBy("id")
    df_type = type(probe_df)
    group_type = type(grouped)
    cogroup_type = type(grouped.cogroup(grouped))
    map_in_arrow = df_type.mapInArrow
    group_apply = group_type.applyInArrow
    cogroup_apply = cogroup_type.applyInArrow

    def trace_memory() -> Iterator[None]:
        tracemalloc.start()
        yield
        with open(log_path, "a") as log_file:
            log_file.write(f"{tracemalloc.get_traced_memory()[1]}\n")
        tracemalloc.stop()

    def call_traced(kernel, *tables):
        with contextmanager(trace_memory)():
            return kernel(*tables)

    def stream_traced(kernel, batches):
        with contextmanager(trace_memory)():
            yield from kernel(batches)

    monkeypatch.setattr(
        df_type,
        "mapInArrow",
        lambda self, func, schema: map_in_arrow(
            self, lambda batches: stream_traced(func, batches), schema
        ),
    )
    monkeypatch.setattr(
        group_type,
        "applyInArrow",
        lambda self, func, schema: group_apply(
            self, lambda table: call_traced(func, table), schema
        ),
    )
    monkeypatch.setattr(
        cogroup_type,
        "applyInArrow",
        lambda self, func, schema: cogroup_apply(
            self, lambda left, right: call_traced(func, left, right), schema
        ),
    )
    return lambda: max(map(int, Path(log_path).read_text().split()))


def test_graph_build_uses_bounded_memory_per_block(spark, tmp_path, kernel_peak):
    vectors = np.random.default_rng(3).normal(size=(6000, 2048)).astype(np.float32)
    graph = build_graph(
        create_embeddings_df(spark, tmp_path, vectors), degree=16, max_passes=1
    )
    assert graph.links.filter("size(members) > 16").count() == len(vectors)
    assert kernel_peak() < KERNEL_BYTES


def test_wide_beam_search_uses_bounded_memory(spark, tmp_path, kernel_peak):
    vectors = np.random.default_rng(4).normal(size=(6000, 8))
    embeddings_df = create_embeddings_df(spark, tmp_path, vectors)
    neighbours_df = find_nearest_neighbours(
        build_graph(embeddings_df, max_passes=0),
        embeddings_df.filter("vec_id < 250"),
        beam=1024,
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert [row[2] for row in collect_sorted_rows(neighbours_df)] == np.argsort(
        -unit_vectors[:250] @ unit_vectors.T
    )[:, 1:6].ravel().tolist()
    assert kernel_peak() < KERNEL_BYTES


def test_batched_fetch_builds_same_graph_as_single_fetch(spark, tmp_path, monkeypatch):
    embeddings_df = create_embeddings_df(
        spark, tmp_path, np.random.default_rng(6).normal(size=(1000, 32))
    )
    monkeypatch.setattr(neighbour_graph, "FETCH_BYTES", 1 << 18)
    single_fetch_links = collect_sorted_rows(
        build_graph(embeddings_df, degree=8, max_passes=1).links
    )
    monkeypatch.setattr(neighbour_graph, "WAVE_BLOCKS", 0)
    monkeypatch.setattr(neighbour_graph, "MAX_WAVES", 4)
    assert (
        len(single_fetch_links) == 1000
        and collect_sorted_rows(
            build_graph(embeddings_df, degree=8, max_passes=1).links
        )
        == single_fetch_links
    )
