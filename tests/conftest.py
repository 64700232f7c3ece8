import os
from itertools import count
from pathlib import Path

import pytest

from tests.support import write_export
from tunetally import Dataset, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """The folder that holds the generated exports sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def export(tmp_path):
    """Return a factory that writes an export from lists of rows and returns its path."""
    export_counter = count()
    return lambda **tables: write_export(
        tmp_path / f"export{next(export_counter)}", tables
    )


@pytest.fixture
def dataset(spark, export):
    """Return a factory that creates a persistent dataset from rows and returns its path."""

    def create_dataset(**tables):
        export_path = export(**tables)
        return Dataset.create(spark, f"{export_path}-dataset", export_path).root

    return create_dataset
