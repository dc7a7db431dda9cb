import os
from pathlib import Path

import pytest

from driftwell.session import build_session
from tests import odd_tables
from tests.helpers import SCALE_OUT_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": "local[*, 2]",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny plans, for which the optimising JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "3000",
        "spark.buffer.pageSize": "1m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    with pytest.MonkeyPatch.context() as patch:
        # Start outside the repo so that, as on a cluster, Python workers cannot import the package from the cwd.
        patch.chdir(tmp_path_factory.mktemp("elsewhere"))
        session = build_session(conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("empty"), emptied=odd_tables.SCHEMAS
    )


@pytest.fixture(scope="session")
def no_baseline_dir(tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("no-baseline"), emptied=["baseline_readings"]
    )


@pytest.fixture(scope="module", params=["sample", "odd", "no_baseline", "empty"])
def every_folder(request):
    """Return each test data directory with the Spark config to use for it."""
    return request.getfixturevalue(f"{request.param}_dir"), (
        SCALE_OUT_CONF if request.param == "odd" else {}
    )


@pytest.fixture
def scaled_out(spark):
    with settings(spark, SCALE_OUT_CONF):
        yield


@pytest.fixture(params=["compact", "scaled_out"])
def any_scale(request):
    """Run a test with both the small-input and the scale-out query plans."""
    if request.param == "scaled_out":
        request.getfixturevalue("scaled_out")


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    """Provide the sample tables with small-input plans, then the edge-case tables with scale-out plans."""
    if request.param == "odd":
        request.getfixturevalue("scaled_out")
    return request.getfixturevalue(f"{request.param}_dir")
