"""Resumable stages: reuse each finished output, redo only unfinished ones.

A stage writes into a new version folder ``<root>/<stage>/v-<id>/`` and, once all
its outputs are committed, creates the marker ``_STAGE_DONE`` in it. A stage counts
as finished only when a version with the marker exists. A stop at any moment
leaves at most a version without the marker; it is never read and never deleted,
and the rerun writes a new version. Inputs of later stages are always read back
from finished versions, so a restart gives the same final output.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from linkweave import session

DONE_MARKER = "_STAGE_DONE"


class Stages:
    """Finished-stage bookkeeping under one output root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.reused: list[str] = []
        self.built: list[str] = []

    def finished(self, name: str) -> str | None:
        """Path of the first finished version of stage ``name``, or None."""
        fs, pattern = session.hadoop_fs(self.spark, f"{self.root}/{name}/v-*/{DONE_MARKER}")
        found = fs.globStatus(pattern)
        if not found:
            return None
        paths = sorted(str(status.getPath().getParent().toString()) for status in found)
        return paths[0]

    def run(self, name: str, build: Callable[[str], None]) -> str:
        """Return the finished version of ``name``, building it with ``build(path)`` if needed."""
        done = self.finished(name)
        if done is not None:
            self.reused.append(name)
            return done
        version = f"{self.root}/{name}/v-{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:8]}"
        build(version)
        fs, marker = session.hadoop_fs(self.spark, f"{version}/{DONE_MARKER}")
        fs.create(marker, False).close()
        self.built.append(name)
        return version
