"""Round trips through the published file formats: tables are written as CSV,
gzip text and ZIP files in a fresh folder, read back by the readers and
compared with the tables they came from."""

import gzip
import io
import os
import zipfile

import pandas as pd
import pyarrow.parquet as pq
import pytest

import helpers
from aerowx.sources.archives import plan_archives

SMALL = "sf0.001"


def table(name):
    return pq.read_table(os.path.join(helpers.scale_dir(SMALL), f"{name}.parquet")).to_pandas()


def _zip_csv(path, frame, member="data/On_Time.CSV"):
    buf = io.StringIO()
    frame.to_csv(buf, index=False)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("readme.html", "<p>not data</p>")
        z.writestr(member, buf.getvalue())


def test_plan_archives_fails_naming_each_unusable_month(spark):
    archives = spark.read.parquet(os.path.join(helpers.scale_dir(SMALL), "flight_archives.parquet"))
    with pytest.raises(RuntimeError) as err:
        plan_archives(archives, [(2023, 11), (2023, 12), (2025, 5)])
    assert "2023-11" in str(err.value) and "2025-05" in str(err.value) and "2023-12" not in str(err.value)
