"""Shared fixtures: one local Spark session and the folders of test tables.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1 tables.
"""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import pytest

from meterwise.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="meterwise-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="meterwise-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    folder = f"{data_root}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd-row tables beside the scale folders")
    return folder


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def row_key(row):
    return tuple((x is None, "" if isinstance(x, float) else str(x)) for x in row)


def same_rows(a, b) -> bool:
    """Rows equal as multisets, floats compared with a small relative tolerance."""
    a = sorted((tuple(norm(v) for v in r) for r in a), key=row_key)
    b = sorted((tuple(norm(v) for v in r) for r in b), key=row_key)
    if len(a) != len(b):
        return False
    for r1, r2 in zip(a, b):
        if len(r1) != len(r2):
            return False
        for x, y in zip(r1, r2):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6):
                    return False
            elif x != y:
                return False
    return True
