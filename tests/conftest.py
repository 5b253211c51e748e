"""One local Spark session for all tests."""

from __future__ import annotations

import pytest

from harvestgrid import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", 8, "harvestgrid-tests")
    session.sparkContext.setLogLevel("ERROR")
    # a fresh folder, so that no table of an earlier run is read
    session.conf.set("harvestgrid.workspace", str(tmp_path_factory.mktemp("workspace")))
    if not session.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()
