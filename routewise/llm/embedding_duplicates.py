"""Near-duplicate embeddings by Euclidean locality-sensitive hashing.

Normalised vectors are projected on random Gaussian directions, shifted and cut into
cells of a fixed width. The cells of several directions together name a bucket, and
several such tables give near vectors several chances to meet. Vectors that share a
bucket are compared exactly, in double precision.

Equal vectors are one class with a count. A large bucket is dealt out in blocks, each
pair of blocks being one small group of rows, so no task holds a whole bucket. A pair
is counted in the first table where it meets, hence once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.llm.components import connected_components
from routewise.llm.shared import SharedTables
from routewise.llm.wordhash import mix

#: Tables, directions in each, and cell width. At cosine 0.95 two vectors meet in one of
#: the tables with probability 0.998; unrelated ones share a bucket once in 70,000.
TABLES, DIRECTIONS, WIDTH = 48, 24, 3.0
BLOCK_ROWS = 512
SEED = 7


def _units(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and unit vectors, one stack for each dimension found."""
    sizes = np.array([len(v) if v is not None else 0 for v in column.to_numpy(zero_copy_only=False)])
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        stack = values[starts[rows][:, None] + np.arange(size)]
        yield rows, stack / np.linalg.norm(stack, axis=1, keepdims=True)


def bucket_keys(units: np.ndarray) -> np.ndarray:
    """The bucket of each unit vector in each table, as 32-bit hashes."""
    random = np.random.default_rng([SEED, units.shape[1]])
    directions = random.standard_normal((units.shape[1], TABLES * DIRECTIONS))
    cells = np.floor((units @ directions + random.uniform(0, WIDTH, TABLES * DIRECTIONS)) / WIDTH).astype(np.int64)
    cells = cells.view(np.uint64).reshape(len(units), TABLES, DIRECTIONS)
    key = np.full((len(units), TABLES), units.shape[1], np.uint64)
    for d in range(DIRECTIONS):
        key = mix(key + cells[:, :, d])
    return (key >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, units in _units(batch.column("embedding")):
            keys = bucket_keys(units)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * TABLES), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("rep").take(pa.array(rows)), lists], names=["rep", "keys"])


def _runs(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[pa.Table]:
    """Consecutive rows that agree in ``by``, from batches sorted by these columns."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
        keys = np.stack([table[c].to_numpy() for c in by])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()]
        for i, j in zip(cuts, cuts[1:], strict=False):
            yield table.slice(i, j - i)
        rest = table.slice(cuts[-1])
    if rest is not None and rest.num_rows:
        yield rest


def _compare(cosine: float):
    """Count the links in each group and name the lowest vector each member reaches there."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _runs(batches, ["place", "key", "low", "high"]):
            if group.num_rows < 2:
                continue
            group = group.combine_chunks()
            ids, copies, block = (group[c].to_numpy() for c in ("rep", "copies", "block"))
            keys = group["keys"].chunk(0).flatten().to_numpy().reshape(len(ids), TABLES)
            place, low, high = (group[c][0].as_py() for c in ("place", "low", "high"))
            for rows, units in _units(group["embedding"].chunk(0)):
                linked = units @ units.T >= cosine
                if low != high:
                    linked &= block[rows][:, None] != block[rows]
                np.fill_diagonal(linked, False)
                a, b = np.nonzero(linked)
                first = (keys[rows[a]] == keys[rows[b]]).argmax(axis=1) == place
                a, b = a[first], b[first]
                if not len(a):
                    continue
                links = np.bincount(a, weights=copies[rows[b]], minlength=len(rows)).astype(np.int64)
                reach = ids[rows].copy()
                while True:
                    before = reach.copy()
                    np.minimum.at(reach, a, before[b])
                    if (before == reach).all():
                        break
                has = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[rows][has]), pa.array(links[has]), pa.array(reach[has])], names=["rep", "links", "reach"]
                )

    return compare


def embedding_duplicates(
    vectors: DataFrame, tables: SharedTables, cosine: float = 0.95, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """Link vectors with at least this cosine and group them.

    Returns one row per vector: vec_id, n_links (other vectors linked directly),
    component_id (the lowest id that links reach, its own without links) and kept
    (whether it is that vector). A vector that is null, empty or zero, or holds a null or
    a component that is not finite, has no links; vectors of different lengths are never
    linked. Other columns are left out.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding"))
    sound = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(
        "embedding", lambda x: x != 0
    )
    rows = tables.write(rows.withColumn("sound", F.coalesce(sound, F.lit(False))))
    classes = tables.write(
        rows.where("sound").groupBy("embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
    )
    hashed = tables.write(classes.select("rep", "embedding").mapInArrow(_hash_vectors, "rep long, keys array<int>"))
    posts = hashed.select("rep", F.posexplode("keys").alias("place", "key"))
    buckets = posts.groupBy("place", "key").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    dealt = (
        posts.join(buckets, ["place", "key"])
        .withColumn("block", F.pmod(F.xxhash64("rep"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("place", "key", "rep", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    group = ["place", "key", "low", "high"]
    found = tables.write(
        dealt.join(classes, "rep").join(hashed, "rep")
        .repartition(*group).sortWithinPartitions(*group)
        .mapInArrow(_compare(cosine), "rep long, links long, reach long")
    )
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("rep").alias("a"), F.col("reach").alias("b")), tables)
    by_class = (
        classes.join(links, "rep", "left").join(groups.withColumnRenamed("node", "rep"), "rep", "left")
        .select(
            "embedding", F.lit(True).alias("sound"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "rep").alias("component_id"),
        )
    )
    return (
        rows.join(by_class, ["embedding", "sound"], "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
