from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import hypothesis
import pytest
from pyspark.sql import SparkSession

from keyload import build_session
from tests.awkward import write_edge_case_tables

# Each example runs a Spark job over many values, so use few examples and disable shrinking.
hypothesis.settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[hypothesis.Phase.generate],
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder, seed=1)
    return str(folder)


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def all_code_is_compiled(spark: SparkSession) -> Iterator[None]:
    """Fail the test if Spark generates a method too long to be JIT-compiled, which would run many times slower."""
    log4j = spark._jvm.org.apache.logging.log4j
    log_output = spark._jvm.java.io.StringWriter()
    logger_name = "org.apache.spark.sql.catalyst.expressions.codegen.CodeGenerator"
    log4j.core.config.Configurator.setLevel(logger_name, log4j.Level.INFO)
    appender = log4j.core.appender.WriterAppender.createAppender(
        None, None, log_output, "compiler", False, True
    )
    appender.start()
    logger = log4j.LogManager.getLogger(logger_name)
    logger.addAppender(appender)
    yield
    logger.removeAppender(appender)
    assert [
        line
        for line in log_output.toString().splitlines()
        if "too long to be JIT compiled" in line
    ] == []
