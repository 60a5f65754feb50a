import os
from pathlib import Path

import pytest

from sheetmart.session import local_session
from sheetmart.sources.codes import read_code_lists
from tests.support.builders import write_tables
from tests.support.plain import table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A time zone with daylight saving exposes any step that treats timestamp_ntz values as instants.
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = local_session(settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root) -> str:
    """Return the directory of the sample tables or, if available, of their variant with extra nulls and duplicates."""
    dataset_dir = data_root / request.param
    if request.param == "odd" and not dataset_dir.exists():
        pytest.skip("no copy of the tables with odd rows")
    return str(dataset_dir)


@pytest.fixture(scope="session")
def code_lists(spark, data_root):
    return read_code_lists(spark, str(data_root / "sf0.001"))


@pytest.fixture(scope="session")
def make_data(spark, data_root, tmp_path_factory):
    """Return a factory that writes the given rows and the standard code lists to a new data directory."""
    code_list_rows = table(str(data_root / "sf0.001"), "code_lists")
    return lambda **tables: write_tables(
        tmp_path_factory.mktemp("data"), code_lists=code_list_rows, **tables
    )


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def like_a_cluster(spark):
    """Disable partition coalescing and automatic broadcast joins so that small inputs are shuffled like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
