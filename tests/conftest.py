import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from roadsense.functions.columns import REPORT_SCHEMA


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]")
               .appName("roadsense-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    # Tests use their own checkpoint folder when the session names none.
    if not session.conf.get("spark.checkpoint.dir", None) and \
            not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roadsense-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (and odd)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def reports_df(spark, rows):
    """Reports from tuples (time, vid, spd, xway, lane, dir, seg, pos[, seq]).

    Without a seq, rows get arrival numbers in list order."""
    full = [tuple(r) if len(r) == 9 else tuple(r) + (i,) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, REPORT_SCHEMA)


def case_rows(vid, points, spd=50, xway=0, lane=1, dir_=0):
    """Reports of one vehicle from (time, seg, pos) points."""
    return [(t, vid, spd, xway, lane, dir_, s, p) for t, s, p in points]
