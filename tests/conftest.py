import datetime as dt
import tempfile

import pytest

from shelfmark.session import local_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shelfmark-tests-", dir="/tmp")
    session = local_session("shelfmark-tests", cores=4, shuffle_partitions=4, checkpoint_dir=scratch + "/ckpt")
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


def dump_rows(text: str, file_name: str = "dump-000.txt", file_time=dt.datetime(2006, 7, 1)):
    """Rows of the dump_lines table for a dump given as text (lines split on LF, CR kept)."""
    lines = text.split("\n")
    if lines and lines[-1] == "":
        lines = lines[:-1]
    return [(file_name, file_time, i + 1, line) for i, line in enumerate(lines)]


DUMP_SCHEMA = "file_name string, file_time timestamp_ntz, line_no long, line string"


def dump_frame(spark, *files):
    """A dump_lines DataFrame from (text, file_name) pairs or plain texts."""
    rows = []
    for i, f in enumerate(files):
        text, name = (f, f"dump-{i:03d}.txt") if isinstance(f, str) else f
        rows += dump_rows(text, name, dt.datetime(2006, 7, 1 + i))
    return spark.createDataFrame(rows, DUMP_SCHEMA)
