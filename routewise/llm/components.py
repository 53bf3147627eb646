"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.llm.shared import SharedTables


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Point the larger (or smaller) neighbours of each node at its lowest one."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if larger:
        around, side = both, F.col("b") > F.col("a")
    else:
        around, side = both.where("b < a"), F.lit(True)
    low = _lowest_neighbour(around)
    linked = around.join(low, "a").where(side & (F.col("b") != F.col("low")))
    moved = linked.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not larger:
        moved = moved.union(low.where("low < a").select("a", F.col("low").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame, tables: SharedTables) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``edges`` has two integer columns ``a`` and ``b``; direction, repeats and
    self links do not matter, and rows with a null end are ignored. Returns one
    row (node, component_id) per node with a link to another node; an empty
    table for no links. Alternating large-star and small-star steps keep each
    round linear in the links, so neither a long chain nor a node with very many
    links is gathered in one place.
    """
    current = tables.write(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    )
    state = None
    while True:
        after = tables.write(_star(_star(current, larger=True), larger=False))
        tables.drop(current)
        current = after
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return current.select(F.col("a").alias("node"), F.col("b").alias("component_id")).union(
        current.select(F.col("b").alias("node"), F.col("b").alias("component_id")).distinct()
    )
