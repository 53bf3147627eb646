"""Repeated passages between documents, found by aligning their lines.

Consecutive lines that together hold enough words are a run. A run that an earlier document
also holds links the two documents; each run links to the first document that holds it, so
a run shared by very many documents gives one link for each of them. Linked pairs are aligned with patience diff: lines that occur
once in either document are anchors, the longest run of anchors in the same order is
kept, and equal neighbours join them. Aligned blocks of enough words are deleted from
the later document. Lines that neither document holds only once give no anchor: when nothing else is
left, the runs that both documents hold are deleted as they are, wherever they stand. The first
holder of a run always keeps it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routewise.llm.shared import SharedTables
from routewise.llm.wordhash import run_hashes

#: A block must hold so many words to be deleted.
MIN_BLOCK_WORDS = 20

WORD = r"[^\x20\x09-\x0D]+"

#: Bits of the filter for each document to cut, and at most.
BITS, MOST_BITS = 16, 1 << 28

_NODE = "struct<doc_id:long,text_hash:long>"


def line_runs(hashes: np.ndarray, words: np.ndarray, sizes: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shortest runs of at least ``min_words`` words from each line on and up to each line: (first, last, hash).

    The lines of all texts stand end to end, ``sizes`` of them for each text. Together the
    runs inside a passage of so many words cover all of it.
    """
    total = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    full = np.flatnonzero(np.diff(total))
    first = np.concatenate([full, np.searchsorted(total, total[full + 1] - min_words, side="right") - 1])
    last = np.concatenate([np.searchsorted(total, total[full] + min_words) - 1, full])
    inside = (first >= 0) & (last < len(hashes))
    first, last = np.divmod(np.unique(first[inside] * (len(hashes) + 1) + last[inside]), len(hashes) + 1)
    text = np.repeat(np.arange(len(sizes)), sizes)
    whole = text[first] == text[last]
    first, last = first[whole], last[whole]
    return first, last, run_hashes(hashes.view(np.uint64), first, last).view(np.int64)


def patience_matches(old: list[int], new: list[int]) -> list[tuple[int, int]]:
    """Places of equal lines in a common order, anchored at lines unique in both lists."""
    in_old, in_new = Counter(old), Counter(new)
    at = {line: i for i, line in enumerate(old)}
    anchors = [(at[line], j) for j, line in enumerate(new) if in_new[line] == 1 and in_old.get(line) == 1]
    # Longest increasing run of places in ``old``.
    tails: list[int] = []
    ends: list[int] = []
    back: list[int] = []
    for n, (i, _) in enumerate(anchors):
        length = bisect_left(tails, i)
        back.append(ends[length - 1] if length else -1)
        if length == len(tails):
            tails.append(i)
            ends.append(n)
        else:
            tails[length], ends[length] = i, n
    run, n = [], ends[-1] if ends else -1
    while n >= 0:
        run.append(anchors[n])
        n = back[n]
    matched: dict[int, int] = {}
    for i, j in reversed(run):
        if j in matched:
            continue
        low = 0
        while i - low > 0 and j - low > 0 and old[i - low - 1] == new[j - low - 1] and j - low - 1 not in matched:
            low += 1
        high = 0
        while i + high < len(old) and j + high < len(new) and old[i + high] == new[j + high]:
            high += 1
        matched.update((j + d, i + d) for d in range(-low, high))
    return sorted((i, j) for j, i in matched.items())


def repeated_places(old: list[int], new: list[int], words: list[int], min_words: int) -> list[int]:
    """Places in ``new`` of common blocks with at least ``min_words`` words.

    Alignment is repeated on what is left, so blocks that changed their order are found
    too. Once no unique line is left, the runs that both documents hold are taken.
    """
    gone: list[int] = []
    left = list(range(len(new)))
    while left:
        pairs = patience_matches(old, [new[j] for j in left])
        if not pairs:
            break
        blocks: list[list[tuple[int, int]]] = []
        for i, j in pairs:
            if blocks and blocks[-1][-1] == (i - 1, j - 1):
                blocks[-1].append((i, j))
            else:
                blocks.append([(i, j)])
        gone += [left[j] for b in blocks if sum(words[left[j]] for _, j in b) >= min_words for _, j in b]
        taken = {j for _, j in pairs}
        left = [place for j, place in enumerate(left) if j not in taken]
    known = set(old)
    if any(new[j] in known for j in left):
        counts = dict(zip(new, words, strict=True))
        in_old = [counts.get(line, min_words) for line in old]  # a line that ``new`` lacks ends a run, which then matches none
        held = line_runs(np.array(old), np.array(in_old), np.array([len(old)]), min_words)[2]
        first, last, runs = line_runs(np.array(new), np.array(words), np.array([len(new)]), min_words)
        shared = np.isin(runs, held)
        gone += [j for a, b in zip(first[shared].tolist(), last[shared].tolist(), strict=True) for j in range(a, b + 1)]
    return sorted(set(gone))


def _align(min_words: int):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("old", "new", "words")), strict=True)
            places = [repeated_places(*row, min_words) for row in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array(places, pa.list_(pa.int32()))], names=["node", "places"]
            )

    return align


def _runs(min_words: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("hashes").value_lengths().to_numpy()
            hashes, words = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("hashes", "words"))
            first, _, found = line_runs(hashes, words, sizes, min_words)
            holder = np.repeat(np.arange(len(sizes)), sizes)[first]
            yield pa.RecordBatch.from_arrays([batch.column("node").take(pa.array(holder)), pa.array(found)], names=["node", "run"])

    return runs


def _node(doc_id: Column, text: Column) -> Column:
    return F.struct(doc_id.cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"))


def repeated_lines(docs: DataFrame, tables: SharedTables, min_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """Lines to delete from each document: (node, places), places counted from 0."""
    lines = (
        docs.where("text is not null")
        .select(_node(F.col("doc_id"), F.col("text")).alias("node"), F.split("text", "\n").alias("lines"))
        .select(
            "node",
            F.transform("lines", lambda x: F.xxhash64(F.trim(x))).alias("hashes"),
            F.transform("lines", lambda x: F.regexp_count(x, F.lit(WORD))).alias("words"),
        )
    )
    lines = tables.write(lines.dropDuplicates(["node"]))
    runs = tables.write(lines.mapInArrow(_runs(min_words), f"node {_NODE}, run long"))
    holders = runs.groupBy("run").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first <> last")
    pairs = tables.write(runs.join(holders, "run").where("node <> first").select("node", "first").distinct())
    old = lines.select(F.col("node").alias("first"), F.col("hashes").alias("old"))
    new = lines.select("node", F.col("hashes").alias("new"), "words")
    found = pairs.join(old, "first").join(new, "node").select("node", "old", "new", "words")
    aligned = found.mapInArrow(_align(min_words), f"node {_NODE}, places array<int>").where(F.size("places") > 0)
    return aligned.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))


def may_be_among(docs: DataFrame, key: str, keys: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Add ``maybe``: true for every row whose ``key`` (a long) is in ``keys``, and for few others.

    The keys are marked in a bitmap of bounded size, which is broadcast; a full one only lets more rows through.
    """
    block = 32768  # bits of one value of Spark's bitmap functions
    blocks = min(max(keys.count() * BITS, block), most_bits) // block
    spot = lambda c: F.pmod(F.xxhash64(c), F.lit(blocks * block))
    marks = keys.select(spot(F.col(key)).alias("spot")).groupBy(F.floor(F.col("spot") / block).alias("block")).agg(
        F.bitmap_construct_agg(F.col("spot") % block).alias("bits")
    )
    at = spot(F.col(key))
    marked = docs.withColumn("block", F.floor(at / block)).join(F.broadcast(marks), "block", "left")
    byte = F.conv(F.hex(F.substring("bits", (at % block / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return marked.withColumn("maybe", F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))).drop("block", "bits")


def dedup_lines(docs: DataFrame, tables: SharedTables, min_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """Delete passages that an earlier document (by ``doc_id``) holds too.

    Returns the input's columns and ``removed_lines``; an input column of that name is replaced. A document
    whose every line with a word was deleted stays with an empty text. A null or empty text stays as it is. Rows
    equal in id and text are one document and change nothing in each other.

    Texts without deletions are passed on where they are read; only the others are shuffled to their deletions.
    """
    columns = [c for c in docs.columns if c != "removed_lines"]
    row = docs.select(F.struct(*columns).alias("row"), F.xxhash64(_node(F.col("doc_id"), F.col("text"))).alias("key"))
    cut = tables.write(repeated_lines(docs, tables, min_words))
    cut = cut.select("node", F.xxhash64("node").alias("key"), "places")
    row = may_be_among(row, "key", cut)
    joined = row.where("maybe").withColumn("node", _node(F.col("row.doc_id"), F.col("row.text"))).join(cut.drop("key"), "node", "left")
    rest = F.array_join(F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains(F.col("places"), i)), "\n")
    text = F.when(F.col("places").isNull(), F.col("row.text")).when(F.trim(rest) == "", F.lit("")).otherwise(rest)
    changed = joined.select(
        *[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in columns],
        F.coalesce(F.size("places"), F.lit(0)).alias("removed_lines"),
    )
    return row.where("not maybe").select(*[F.col("row")[c].alias(c) for c in columns], F.lit(0).alias("removed_lines")).unionByName(changed)
