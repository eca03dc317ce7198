from __future__ import annotations

from contextlib import chdir

import pytest

from scorewarden.session import build_session
from tests.support import lowered_size_limits


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with daylight saving time to expose arithmetic that depends on the session time zone.
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.ui.showConsoleProgress": "false",
    }
    # Start Spark from a temporary directory so that Python workers can't import the library, as on a cluster.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large():
    with lowered_size_limits():
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")
