import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from ratingloom.models.boosting import BUDGET_VARIABLE
from ratingloom.runtime import build_session, create_report_df
from tests.odd_tables import write_edge_case_tables
from tests.support import physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A time zone with daylight saving exposes code that applies the session time zone to timestamp_ntz values.
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("ratingloom-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", autouse=True)
def small_budget():
    """Reduce the training budget of the named queries."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(
            BUDGET_VARIABLE,
            '{"trials": 3, "trial_rounds": 10, "rounds": 10, "history_rounds": 20}',
        )
        yield


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def frame(spark):
    """Build a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_report_df(spark, rows, schema)


@pytest.fixture
def written(monkeypatch):
    """Capture the columns and physical plan of every DataFrame written as Parquet during a test."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, *args, **options):
        writes.append((writer._df.columns, physical_plan(writer._df)))
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return writes


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
