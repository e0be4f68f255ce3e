import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from clubfolio.sources.tables import SCHEMAS


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir_for():
    def pick(name: str) -> str:
        return os.path.join(data_root(), name)
    return pick


@pytest.fixture(scope="session")
def in_part_files(data_dir_for):
    """The tables of the folder "odd", each stored as a folder of two part files."""
    top, d = tempfile.mkdtemp(prefix="clubfolio-parts-"), data_dir_for("odd")
    for name in SCHEMAS:
        rows = pq.read_table(os.path.join(d, f"{name}.parquet"))
        os.mkdir(folder := os.path.join(top, f"{name}.parquet"))
        for i in range(2):
            pq.write_table(rows.slice(i * (rows.num_rows // 2), None if i else rows.num_rows // 2), os.path.join(folder, f"part-{i}.parquet"))
    return top


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="clubfolio-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("clubfolio-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
