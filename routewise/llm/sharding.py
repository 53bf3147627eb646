"""Shards of bounded size by extendible hashing.

Documents are hashed, and a bucket is named by the first bits of the hash. A directory
starts with few bits; only a bucket that holds more bytes than a shard may is split on
the next bit, again and again until each one fits. Dense and sparse parts of the hash
space thus get buckets of different depths, and adding data splits single buckets
rather than dealing everything out anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routewise.llm.shared import SharedTables

MAX_BITS = 63


def _prefix(key: Column, bits: int) -> Column:
    """The first bits of a hash as a number."""
    return F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0).cast("long")


def shard_directory(sizes: DataFrame, max_bytes: int, tables: SharedTables, step: int = 6) -> DataFrame:
    """The buckets that fit: (depth, prefix, shard_bytes), from rows (key, bytes).

    Each round looks ``step`` bits further, at buckets that are still too large only. A
    bucket whose documents all have one hash cannot be split and ends at the last depth.
    """
    fitting, open_, depth = None, sizes, 0
    while True:
        last = min(depth + step, MAX_BITS)
        cells = tables.write(open_.groupBy(_prefix(F.col("key"), last).alias("cell")).agg(F.sum("bytes").alias("bytes")))
        depths = F.explode(F.sequence(F.lit(depth), F.lit(last))).alias("depth")
        every = cells.select("cell", "bytes", depths).select(
            "depth", F.expr(f"shiftright(cell, {last} - depth)").alias("prefix"), "bytes"
        )
        buckets = every.groupBy("depth", "prefix").agg(F.sum("bytes").alias("shard_bytes"))
        # A bucket is a shard if it fits and the one above it does not.
        above = buckets.where(F.col("shard_bytes") > max_bytes).select(
            (F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent")
        )
        under = buckets.withColumn("parent", F.shiftright("prefix", 1)).join(above, ["depth", "parent"], "left_semi")
        top = buckets.where("depth = 0")  # in the first round
        fits = F.col("shard_bytes") <= max_bytes
        if last == MAX_BITS:
            fits = fits | (F.col("depth") == last)
        chosen = tables.write(under.select(*top.columns).union(top).where(fits))
        fitting = chosen if fitting is None else fitting.union(chosen)
        large = buckets.where((F.col("depth") == last) & (F.col("shard_bytes") > max_bytes)).select(F.col("prefix").alias("cell"))
        if last == MAX_BITS or large.isEmpty():
            return fitting
        open_ = tables.write(open_.withColumn("cell", _prefix(F.col("key"), last)).join(large, "cell", "left_semi").drop("cell"))
        depth = last


def shard_documents(docs: DataFrame, max_bytes: int, tables: SharedTables, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Give every row a shard of at most ``max_bytes`` bytes of text.

    Adds ``shard`` (the bits of its bucket, ``*`` if there is only one), ``shard_bytes``
    and ``text_bytes`` to the input's columns. A single text over the limit has a shard of
    its own, unless another row has the same hash. A null text counts no bytes. The hash
    covers id and text, so repeated ids spread; rows equal in both stay together.
    """
    keyed = docs.withColumn("_key", F.xxhash64(F.col(doc_id), F.col(text))).withColumn(
        "text_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    )
    sizes = tables.write(keyed.select(F.col("_key").alias("key"), F.col("text_bytes").alias("bytes")))
    directory = shard_directory(sizes, max_bytes, tables)
    depths = [r["depth"] for r in directory.select("depth").distinct().collect()]  # at most 64 numbers
    if not depths:
        return keyed.drop("_key").select("*", F.lit("*").alias("shard"), F.lit(0).cast("long").alias("shard_bytes"))
    # A key lies under one bucket only, so one of its prefixes, by depth, names the shard.
    bits = F.lpad(F.bin(F.col("prefix")), F.col("depth"), F.lit("0"))
    names = directory.select(
        F.when(F.col("depth") == 0, "*").otherwise(bits).alias("shard"), "shard_bytes",
        F.col("depth").alias("_depth"), F.col("prefix").alias("_prefix"),
    )
    place = sizes.select(
        "key", F.explode(F.array(*[F.struct(F.lit(d).alias("_depth"), _prefix(F.col("key"), d).alias("_prefix")) for d in depths])).alias("x")
    ).select("key", "x.*").distinct()
    by_key = place.join(names, ["_depth", "_prefix"]).select(F.col("key").alias("_key"), "shard", "shard_bytes")
    return keyed.join(by_key, "_key").drop("_key")


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write one folder ``shard=<bits>`` for each shard, each from one task."""
    sharded.drop("shard_bytes", "text_bytes").repartition("shard").sortWithinPartitions("shard").write.partitionBy("shard").parquet(folder)
