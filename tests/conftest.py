import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from fallowkeep.session import build_session
from fallowkeep.sources.store import Store
from tests.awkward_export import EdgeCaseRowGenerator, write_export

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.buffer.pageSize": "2m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.maxMetadataStringLength": "400",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST; results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shuffling(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def scattering(spark):
    """Return a session with automatic broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_export(spark, tmp_path_factory):
    return write_export(
        tmp_path_factory.mktemp("awkward"), EdgeCaseRowGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_export(spark, tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def write_plans(monkeypatch):
    """Record the path and physical plan of every subsequent Parquet write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path, *args, **kwargs):
        plans.append((path, writer._df._jdf.queryExecution().executedPlan().toString()))
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.fixture
def new_store(spark, tmp_path):
    """Return a factory for a Store over the given tables, at a path that needs URI escaping."""
    return lambda **tables: Store(spark, str(tmp_path / "the store 100%"), tables)
