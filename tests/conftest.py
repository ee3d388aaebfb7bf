import os
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from landfall.session import build_session
from landfall.sinks.tables import Lake
from tests.support import awkward
from tests.support.data import TABLES, SampleData


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        help="Run the plans on this folder of TEST_DATA_DIR, instead of sf0.001 plus awkward rows.",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Use a large UTC offset to expose any dependency on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data(request, data_root, tmp_path_factory):
    if dataset_name := request.config.getoption("--data", None):
        return SampleData(data_root / dataset_name)
    folder = tmp_path_factory.mktemp("data")
    for name in TABLES:
        sample = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        edge_cases = [
            dict(zip(sample.column_names, row)) for row in getattr(awkward, name)()
        ]
        combined = pa.concat_tables(
            [sample, pa.Table.from_pylist(edge_cases, sample.schema)]
        )
        pq.write_table(combined, folder / f"{name}.parquet")
    return SampleData(folder)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.create(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "tables"))


@pytest.fixture
def land(tmp_path):
    """Return a function that writes ``{relative path: text}`` and returns the landing folder."""
    folder = tmp_path / "landing [1] 100%"
    folder.mkdir()

    def write_files(files):
        for name, text in files.items():
            (folder / name).parent.mkdir(parents=True, exist_ok=True)
            (folder / name).write_bytes(
                text if isinstance(text, bytes) else text.encode()
            )
        return str(folder)

    return write_files
