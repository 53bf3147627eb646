"""Near-duplicate documents by an inverted join over MinHash coordinates.

Every document has a set of five-word shingles and a signature of MinHash values. It
is posted under each pair (coordinate, value) of its signature, and two documents
collide once for each list that holds both. Similar documents share many lists, so a
pair counts only from a match threshold on, set such that a pair at the wanted
similarity stays below it less than once in 100,000 cases. Candidates are then
confirmed on their full shingle sets.

Three things keep this linear where copies abound. Documents with equal sets are one
class with one representative. Two signatures that agree in t of k places must share
one of their k-t+1 rarest lists, so only those are joined, and a document posted in
fewer than t lists with company is skipped. And each document is first confirmed
against the likest of a few drawn partners, in several rounds; what that links needs no
further comparison, so the join only looks for pairs between groups still apart.

In a crowd of texts that are alike but not similar enough, most have passages of their own.
Shingles that no other candidate holds cannot be in an intersection, nor can those whose place
in a small bitmap is empty for the partner. Counting them bounds the similarity of a pair from
above, and the join leaves out what cannot reach the limit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routewise.llm.components import connected_components
from routewise.llm.shared import TEXT_BATCH_BYTES, SharedTables
from routewise.llm.wordhash import mix, text_bytes, text_slices, window_hashes, word_hashes

SHINGLE_WORDS = 5
#: Signature places: seven to a 64-bit word, whose top byte stays free for sums.
PACKED, PER_WORD = 5, 7
COORDINATES = PACKED * PER_WORD
#: Rounds that link each document to a drawn partner before the remaining pairs are joined.
#: They only save work: crowds of copies grow together, and what they miss the join finds.
DRAWS = 2
#: 64-bit words of a bitmap that marks each shingle of a text at one of its places.
MARK_WORDS = 16
_LOW_BITS = 0x007F7F7F7F7F7F7F
_HIGH_BITS = 0x0080808080808080

MARKS = [f"marks_{k}" for k in range(MARK_WORDS)]
SETS = ", ".join(["doc_id long", "shingles array<long>", *(f"{name} long" for name in MARKS)])
SKETCH = "doc_id long, n_shingles long, sum_a long, sum_b long, places array<long>"


def match_threshold(similarity: float, places: int = COORDINATES, missed: float = 1e-5) -> int:
    """Most agreeing places that a pair of this similarity reaches with probability 1 - ``missed``."""
    below, t = 0.0, 0
    while True:
        below += math.comb(places, t) * similarity**t * (1 - similarity) ** (places - t)
        if below > missed:
            return max(t, 1)
        t += 1


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Distinct shingle hashes of each text, as (first text, end text, hashes, ranges).

    A text of fewer than five words has one shingle, the whole of it; one without words has none.
    """
    raw, offsets = text_bytes(column)
    for i, j in text_slices(offsets):
        words, at = word_hashes(raw[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], lower=True)
        counts = np.diff(at)
        owner = np.repeat(np.arange(j - i), counts)
        grams = window_hashes(words, SHINGLE_WORDS)
        whole = owner[: len(grams)] == owner[SHINGLE_WORDS - 1 :] if len(grams) else np.zeros(0, bool)
        short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
        ends = [mix(window_hashes(words[at[t] : at[t + 1]], int(counts[t])) + np.uint64(counts[t]))[0] for t in short]
        of = np.repeat(np.arange(j - i), np.where(counts < SHINGLE_WORDS, counts > 0, counts - SHINGLE_WORDS + 1))
        values, alone = np.empty(len(of), np.uint64), np.isin(of, short)
        values[alone], values[~alone] = ends, grams[whole]
        ranges = np.searchsorted(of, np.arange(j - i + 1))
        for begin, end in zip(ranges[:-1], ranges[1:]):  # many short sorts take less time than one by text and value
            values[begin:end].sort()
        new = np.ones(len(values), bool)
        new[1:] = (values[1:] != values[:-1]) | (of[1:] != of[:-1])
        values, of = values[new], of[new]
        yield i, j, values, np.searchsorted(of, np.arange(j - i + 1))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seeds = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64))
    for batch in batches:
        for i, j, values, at in shingle_sets(batch.column(1)):
            sizes = np.diff(at)
            full = np.flatnonzero(sizes)
            places = np.zeros((j - i, COORDINATES), np.uint64)
            sums = np.zeros((2, j - i), np.uint64)
            if len(full):
                starts = at[:-1][full]
                for k, seed in enumerate(seeds):
                    places[full, k] = mix(np.minimum.reduceat((values ^ seed) * (seed | np.uint64(1)), starts) + seed)
                sums[0, full] = np.add.reduceat(values, starts)
                sums[1, full] = np.add.reduceat(mix(values), starts)
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(j - i + 1, dtype=np.int32) * COORDINATES), pa.array(places.view(np.int64).ravel())
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(i, j - i), pa.array(sizes), *map(pa.array, sums.view(np.int64)), lists],
                names=["doc_id", "n_shingles", "sum_a", "sum_b", "places"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j, values, at in shingle_sets(batch.column(1)):
            sets = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(values.view(np.int64)))
            marks = np.zeros((j - i, MARK_WORDS), np.uint64)
            word = (values >> np.uint64(6)) % np.uint64(MARK_WORDS)
            owner = np.repeat(np.arange(j - i), np.diff(at))
            np.bitwise_or.at(marks, (owner, word.astype(np.int64)), np.uint64(1) << (values & np.uint64(63)))
            columns = [pa.array(column) for column in np.ascontiguousarray(marks.view(np.int64).T)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(i, j - i), sets, *columns], names=["doc_id", "shingles", *MARKS]
            )


def _packed(places: Column) -> list[Column]:
    """Seven bits of each place, seven places to a word."""
    return [
        F.aggregate(
            F.slice(places, w * PER_WORD + 1, PER_WORD), F.lit(0).cast("long"),
            lambda word, place: F.shiftleft(word, 8).bitwiseOR(place.bitwiseAND(F.lit(127))),
        ).alias(f"w{w}")
        for w in range(PACKED)
    ]


def _agreeing(a: str, b: str) -> Column:
    """How many places of two packed signatures agree: bytes of the difference that are zero."""
    differ = F.lit(0)
    for w in range(PACKED):
        change = F.col(f"{a}.w{w}").bitwiseXOR(F.col(f"{b}.w{w}"))
        differ = differ + F.bit_count((change + F.lit(_LOW_BITS)).bitwiseAND(F.lit(_HIGH_BITS)))
    return F.lit(COORDINATES) - differ


def _most_shared(a: str, b: str) -> Column:
    """An upper bound of how many shingles of document ``a`` are in ``b``: each mark that ``b`` lacks stands for one that is not."""
    lacking = F.lit(0)
    for name in MARKS:
        lacking = lacking + F.bit_count(F.col(f"{a}.{name}").bitwiseAND(F.bitwise_not(F.col(f"{b}.{name}"))))
    return F.least(f"{a}.common", F.col(f"{a}.n_shingles") - lacking)


def _enough(shared: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    """Whether 100 * shared >= percent * union. Join conditions are long and compute every mention again, so ``shared`` stands here once."""
    return (100 + percent) * shared >= percent * (size_a + size_b)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose full sets have 100 * intersection >= percent * union."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    alike = _enough(F.size(F.array_intersect("set_a", "set_b")), F.size("set_a"), F.size("set_b"), percent)
    return pairs.join(left, "a").join(right, "b").where(alike).select("a", "b")


def _with_team(members: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Add the group that each document belongs to so far, at first itself."""
    if groups is None:
        return members.withColumn("team", F.col("doc"))
    named = groups.select(F.col("node").alias("doc"), "component_id")
    return members.join(named, "doc", "left").select(*members.columns, F.coalesce("component_id", "doc").alias("team"))


def _best_partners(members: DataFrame, signatures: DataFrame, draw: int, threshold: int) -> DataFrame:
    """Draw one member of each list; pair every document with the drawn one of another team most like it.

    The first draw takes the member in the fullest lists. In a crowd of edited copies that is one
    of the least edited, which more of them are similar to than to any other. Later draws are random.
    """
    order = F.xxhash64("doc", F.lit(draw)) if draw else F.struct("company", "doc")
    drawn = members.groupBy("list").agg(F.max_by(F.struct("doc", "team"), order).alias("drawn"))
    pairs = members.join(drawn, "list").where("team <> drawn.team").select("doc", F.col("drawn.doc").alias("other")).distinct()
    left, right = signatures.withColumnRenamed("doc", "a").alias("l"), signatures.withColumnRenamed("doc", "b").alias("r")
    scored = pairs.join(left, F.col("doc") == F.col("l.a")).join(right, F.col("other") == F.col("r.b"))
    scored = scored.select("a", "b", _agreeing("l", "r").alias("agreeing")).where(F.col("agreeing") >= threshold)
    return scored.groupBy("a").agg(F.max_by("b", "agreeing").alias("b"))


def _with_common(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Add how many shingles of each document another member holds too; drop documents with too few for any link."""
    documents = members.select(F.col("doc").alias("doc_id")).distinct()
    shingles = sets.join(documents, "doc_id", "left_semi").select("doc_id", F.explode("shingles").alias("shingle"))
    holders = shingles.groupBy("shingle").agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc"))
    own = holders.where("holders = 1").groupBy("doc").agg(F.count("*").alias("own"))
    common = F.col("n_shingles") - F.coalesce("own", F.lit(0))
    able = members.join(own, "doc", "left").withColumn("common", common).where(100 * common >= percent * F.col("n_shingles"))
    return able.join(sets.select(F.col("doc_id").alias("doc"), *MARKS), "doc")


def near_duplicates(docs: DataFrame, tables: SharedTables, percent: int = 85, text: str = "text") -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    Returns one row per document: doc_id, n_shingles, component_id (the lowest id that
    links reach, its own without links) and kept (whether it is that document). A null or
    empty text has no shingles and no links. Rows that share an id are taken for one
    document. Other columns are left out.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketch = tables.write(texts.mapInArrow(_sketch, SKETCH), TEXT_BATCH_BYTES)
    alike = ["n_shingles", "sum_a", "sum_b"]
    classes = tables.write(
        sketch.where("n_shingles > 0").groupBy(alike).agg(F.min("doc_id").alias("rep"), F.min_by("places", "doc_id").alias("places"))
    )
    threshold = match_threshold(percent / 100)

    posts = classes.select(F.col("rep").alias("doc"), F.posexplode("places").alias("place", "value")).select(
        "doc", F.xxhash64("place", "value").alias("list")
    )
    company = posts.groupBy("list").agg(F.count("*").alias("size")).where("size > 1")
    # A document is in at most one list for each place, so these windows stay small.
    of_doc, rarest = Window.partitionBy("doc"), Window.partitionBy("doc").orderBy("size", "list")
    shared = posts.join(company, "list").withColumns({
        "rank": F.row_number().over(rarest), "lists": F.count("*").over(of_doc), "company": F.sum("size").over(of_doc)
    })
    shared = tables.write(shared.where(F.col("lists") >= threshold))

    with_sets = shared.select(F.col("doc").alias("doc_id")).distinct()
    sets = tables.write(texts.join(with_sets, "doc_id", "left_semi").mapInArrow(_sets, SETS), TEXT_BATCH_BYTES)

    signatures = tables.write(classes.select(F.col("rep").alias("doc"), "n_shingles", *_packed(F.col("places"))))
    links, groups = None, None
    for draw in range(DRAWS):
        members = _with_team(shared.select("list", "doc", "company"), groups)
        found = tables.write(_confirmed(_best_partners(members, signatures, draw, threshold), sets, percent))
        links = found if links is None else links.union(found)
        groups = connected_components(links, tables)
        if found.isEmpty():
            break

    prefix = shared.where(F.col("rank") <= F.col("lists") - threshold + 1)
    in_order = prefix.groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("rank", "list")))["list"].alias("prefix"))
    placed = tables.write(_with_team(prefix.select("list", "doc").join(in_order, "doc"), groups))
    by_team = placed.groupBy("list", "team").count()
    main = by_team.groupBy("list").agg(F.max_by("team", "count").alias("main"), F.count("*").alias("teams"))
    apart = tables.write(placed.join(main.where("teams > 1"), "list").join(signatures, "doc"))
    apart = tables.write(_with_common(apart, sets, percent))
    # Members of a list's largest team are only met by the others, never by each other.
    left, right = apart.where("team <> main").alias("l"), apart.alias("r")
    sizes = F.col("l.n_shingles"), F.col("r.n_shingles")
    first_shared = F.array_intersect("l.prefix", "r.prefix")[0]  # a pair is met in one list only
    crossing = left.join(
        right,
        (F.col("l.list") == F.col("r.list"))
        & (F.col("l.team") != F.col("r.team"))
        & ((F.col("r.team") == F.col("r.main")) | (F.col("l.doc") < F.col("r.doc")))
        & (_agreeing("l", "r") >= threshold)
        & _enough(_most_shared("l", "r"), *sizes, percent)  # no intersection is larger
        & _enough(_most_shared("r", "l"), *sizes, percent)
        & (F.col("l.list") == first_shared),
    ).select(F.col("l.doc").alias("a"), F.col("r.doc").alias("b"))
    links = links.union(tables.write(_confirmed(crossing, sets, percent)))
    groups = connected_components(links, tables)

    members = classes.join(groups, classes["rep"] == groups["node"], "left").select(
        *alike, F.coalesce("component_id", "rep").alias("component_id")
    )
    return (
        sketch.select("doc_id", *alike)
        .join(members, alike, "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
