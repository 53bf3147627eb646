"""Memory of Python workers that read whole texts."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from routewise.llm import near_duplicates as near
from routewise.llm.shared import TEXT_BATCH_BYTES, SharedTables


def test_shingles_of_many_texts_take_little_memory():
    column = pa.array([" ".join(f"w{t * 7 + i}" for i in range(500)) for t in range(2000)])
    tracemalloc.start()
    try:
        shingles = sum(len(values) for _, _, values, _ in near.shingle_sets(column))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert shingles == 2000 * 496
    assert peak < 48 << 20


def test_near_duplicates_hand_texts_over_in_small_batches(spark, monkeypatch, tmp_path):
    sketch, seen = near._sketch, str(tmp_path / "batches")

    def watched(batches):
        def noted():
            for batch in batches:
                with open(seen, "a") as f:
                    f.write(f"{batch.nbytes}\n")
                yield batch

        return sketch(noted())

    monkeypatch.setattr(near, "_sketch", watched)
    docs = spark.range(0, 3000, numPartitions=1).select(
        F.col("id").alias("doc_id"), F.repeat(F.concat(F.lit("word "), F.col("id").cast("string"), F.lit(" ")), 500).alias("text")
    )
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    assert near.near_duplicates(docs, SharedTables(spark, "test")).count() == 3000
    sizes = [int(line) for line in open(seen)]
    assert sum(sizes) > 2 * TEXT_BATCH_BYTES and max(sizes) < 1.25 * TEXT_BATCH_BYTES
    assert spark.conf.get(setting) == before
