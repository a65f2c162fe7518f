from __future__ import annotations

from pathlib import Path
from unittest.mock import MagicMock

import pytest

from keyload.workspace import (
    cached,
    materialize,
    run_concurrently,
    get_shared_folder,
    staging_folder,
)


def session_without_shared_folder(master: str) -> MagicMock:
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session_without_shared_folder(master))


def test_staging_folder_is_deleted_on_error_without_affecting_siblings(spark):
    with staging_folder(spark) as sibling_dir:
        with pytest.raises(KeyError), staging_folder(spark) as staging_dir:
            Path(staging_dir, "file").touch()
            raise KeyError
        assert Path(sibling_dir).is_dir() and not Path(staging_dir).exists()


def test_cached_df_is_unpersisted_on_error(spark):
    with pytest.raises(KeyError), cached(spark.range(3)) as df:
        raise KeyError
    assert not df.is_cached


def test_run_concurrently_waits_for_remaining_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
