"""Shared fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pytest

from feedlake.jobs import discover_jobs
from feedlake.session import local_session
from feedlake.sources.lake import Lake, Layers
from tests.awkward import add_edge_case_rows
from tests.rows import write_tables


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        # Jobs must not depend on the session time zone, so run the tests in an unusual one.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = local_session(4, spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables():
    """Return the directory of the medium-sized sample tables (sf0.01)."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_tables():
    """Return the directory of the smallest sample tables (sf0.001)."""
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_tables(tables, tmp_path_factory):
    """Return a directory of sample tables extended with ties, nulls and boundary cases."""
    output_dir = str(tmp_path_factory.mktemp("tables"))
    add_edge_case_rows(tables, output_dir)
    return output_dir


@pytest.fixture
def lake(spark, tmp_path):
    """Return an empty lake with the default streams."""
    return Lake(spark, Layers.under(str(tmp_path / "lake")))


@pytest.fixture
def job(spark, tmp_path_factory):
    """Return a function that runs a job by name on tables containing only the given rows."""

    def run_job(name, **table_rows):
        return discover_jobs()[name](
            spark, write_tables(tmp_path_factory.mktemp("given"), **table_rows)
        )

    return run_job
