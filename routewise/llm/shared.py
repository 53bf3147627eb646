"""Intermediate tables in the cluster's shared folder.

Iterative jobs cut their lineage by writing a table and reading it back. The
files lie in the folder named by ``spark.checkpoint.dir``, which every executor
reads, so a lost executor costs only the tasks it was running.
"""

from __future__ import annotations

import sys
import tempfile
import types
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The shared folder of this session; a temporary one only in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    root = tempfile.mkdtemp(prefix="routewise-shared-")
    spark.sparkContext.setCheckpointDir(root)
    return root


#: Rows of whole texts are handed to Python functions in batches of about so many bytes.
TEXT_BATCH_BYTES = 4 << 20


class SharedTables:
    """Parquet tables that one run of one job writes, reads back and may drop."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{shared_root(spark)}/{job}-{uuid.uuid4().hex}"
        self._written: list[tuple[DataFrame, str]] = []

    def write(self, df: DataFrame, batch_bytes: int | None = None) -> DataFrame:
        """Write ``df`` once and return it as a table without lineage.

        Nobody reads the shuffle files behind it any more, so they are removed at once.
        ``batch_bytes`` bounds the rows that Arrow functions in ``df`` are handed at a time (at
        least one row). Every running task holds such batches both in Spark and in Python.
        """
        path = f"{self.root}/{uuid.uuid4().hex}"
        settings = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
        if batch_bytes:
            settings["spark.sql.execution.arrow.maxBytesPerBatch"] = str(batch_bytes)
        before = {name: self.spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                self.spark.conf.set(name, value)
            df.write.parquet(path)
        finally:
            for name, value in before.items():
                if value is None:
                    self.spark.conf.unset(name)
                else:
                    self.spark.conf.set(name, value)
        back = self.spark.read.schema(df.schema).parquet(path)
        self._written.append((back, path))
        return back

    def drop(self, table: DataFrame) -> None:
        """Remove the files of a table that this object wrote and nobody reads any more."""
        path = next(path for written, path in self._written if written is table)
        self._written = [(written, at) for written, at in self._written if at != path]
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)


def number_table(values: list, kind: str = "double") -> Column:
    """A constant array of numbers. Spark folds it to one literal, however long it is."""
    suffix = {"bigint": "L", "int": ""}.get(kind, "D")
    return F.expr(f"array({', '.join(f'{x!r}{suffix}' for x in values)})").cast(f"array<{kind}>")


def worker_object(name: str, make: Callable[[], object]) -> object:
    """An object made once in each Python worker and kept for its later tasks, such as a vocabulary."""
    kept = sys.modules.setdefault("routewise_worker_objects", types.ModuleType("routewise_worker_objects")).__dict__
    if name not in kept:
        kept[name] = make()
    return kept[name]
