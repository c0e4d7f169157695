"""A local Spark session whose Python workers find the library."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        folder = session.sparkContext.getConf().get("spark.checkpoint.dir", None)
        session.sparkContext.setCheckpointDir(folder or tempfile.mkdtemp(prefix="linkweave-ck-"))
    return session


@pytest.fixture
def documents(spark):
    """Makes documents of texts, numbered from 0, with columns whose names could clash."""

    def make(*texts):
        rows = [(i, text, "x", 1) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, TEXT2 string, kept int")

    return make
