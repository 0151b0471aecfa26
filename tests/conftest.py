import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from airledger.session import build_session
from airledger.sources.folders import Folder
from airledger.sources.warehouse import Warehouse
from tests import builders


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the generated sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def tables(tmp_path_factory) -> Callable[..., str]:
    """Provide a factory that writes rows as input tables to a new directory and returns its path."""
    return lambda **rows: builders.write_tables(
        tmp_path_factory.mktemp("tables"), **rows
    )


@pytest.fixture(params=["files", "archive"])
def landing(request, tmp_path_factory) -> Callable[..., str]:
    """Provide a factory that writes a landing zone to a new directory, parametrized over file and archive formats."""
    write = builders.write_files if request.param == "files" else builders.write_archive
    return lambda files=None, pages=(): write(
        tmp_path_factory.mktemp("landing"), files or {}, pages
    )


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Provide a function that overrides Spark settings, and restore the original values on teardown."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def stop_before(monkeypatch) -> Callable[[str], None]:
    """Provide a function that makes a table's next write fail after writing its data files but before committing."""
    original_create_text = Folder.create_text
    tables_to_fail = set()

    def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
        table = name.split("/")[0]
        if table in tables_to_fail:
            tables_to_fail.remove(table)
            raise builders.Stopped(table)
        original_create_text(folder, name, text)

    monkeypatch.setattr(Folder, "create_text", create_text_or_fail)
    return tables_to_fail.add
