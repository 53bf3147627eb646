"""A manifest of landed files: month, line count, byte size and SHA-1 digest.

A file's content is its lines in order, each UTF-8 encoded and followed by a
newline byte. Counts and sizes are plain aggregates. SHA-1 is sequential by
nature, so lines are clustered by file and sorted by line number within each
partition, and a running hash per file folds the sorted Arrow batches: a
task's memory holds one batch and one hash state, never a whole file, however
large the file is. Different files are hashed in parallel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.sources.landing import batch_of

DIGEST_SCHEMA = "file_path STRING, sha1 STRING"


class EmptyLandingError(FileNotFoundError):
    """The landing folder holds no file."""


def file_digests(lines: DataFrame) -> DataFrame:
    """``file_path, sha1`` per file, hashing each file's lines in order in one task.

    The fold is defined here so it travels to the workers by value.
    """

    def fold_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Fold lines sorted by (file_path, line_number) into one SHA-1 per file."""
        current, digest = None, None
        done_paths, done_digests = [], []
        for pdf in batches:
            for path, line in zip(pdf["file_path"], pdf["line"]):
                if path != current:
                    if current is not None:
                        done_paths.append(current)
                        done_digests.append(digest.hexdigest())
                    current, digest = path, hashlib.sha1()
                digest.update(line.encode("utf-8"))
                digest.update(b"\n")
            if done_paths:
                yield pd.DataFrame({"file_path": done_paths, "sha1": done_digests})
                done_paths, done_digests = [], []
        if current is not None:
            yield pd.DataFrame({"file_path": [current], "sha1": [digest.hexdigest()]})

    clustered = (
        lines.select("file_path", "line_number", "line")
        .repartition("file_path")
        .sortWithinPartitions("file_path", "line_number")
    )
    return clustered.select("file_path", "line").mapInPandas(fold_digests, DIGEST_SCHEMA)


def input_manifest(lines: DataFrame) -> DataFrame:
    """One row per landed file: ``file_path, month, n_lines, size_bytes, sha1``."""
    if lines.limit(1).count() == 0:
        raise EmptyLandingError("the landing folder holds no file")
    sizes = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.octet_length("line") + 1).cast("long").alias("size_bytes"),
    )
    return sizes.join(file_digests(lines), "file_path").select(
        "file_path", batch_of(F.col("file_path")).alias("month"), "n_lines", "size_bytes", "sha1"
    )
