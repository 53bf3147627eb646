"""Byte passages that an earlier document holds too, found by sorting suffixes.

A byte is repeated if it lies in a string of ``length`` bytes that also starts in a document
with a smaller id. Every such string is named by its *anchor*: the leftmost of its 16-byte
pieces with the least hash. Equal strings have equal anchors, and neighbouring strings mostly
share theirs, so a text shrinks to one row for each run of strings with one anchor.

1. Runs are compared by hash. A run that a smaller document holds as a whole is repeated; a
   run whose anchor no other document holds is not.
2. Of the others, mostly those at the ends of common passages, the bytes are fetched, and all
   strings of one anchor are sorted as suffixes: multikey quicksort on eight bytes at a time
   to a depth of 16, then blind tries for the groups with longer common prefixes.

Runs are shuffled in blocks, one for each batch and range of anchors, whose columns hold bytes of
equal significance: those hardly vary and take little room on disk. Texts are shuffled compressed.

Whatever one batch of rows can settle is settled there, so a passage or an anchor that very many
documents share sends few rows of each batch to the task that compares it. Anchors with very
many different neighbourhoods are split: each of their strings is then compared on its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routewise.llm.shared import SharedTables
from routewise.llm.wordhash import mix

#: Bytes of an anchor, and strings that are hashed at once.
ANCHOR_BYTES = 16
STEP = 1 << 19
#: Suffixes are ordered by so many bytes before the rest of their groups goes into tries.
SHALLOW = 16

_MIX = np.uint64(0x9E3779B97F4A7C15)
_HIGH, _LOW = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)

#: Runs of one anchor in a batch from which on they skip the comparison by hash, and in all from which on they are split.
CROWD, WIDE = 32, 4096

#: How a run stands: not compared yet (``CROWDED``: others of its batch skipped that), held by a smaller document, or to compare by bytes.
NEW, CROWDED, REPEATED, OPEN = range(4)

#: Bits of an anchor's hash that are kept. Two anchors that agree in them only cause a comparison by bytes.
ANCHOR_BITS = 40
#: Bytes of text for each range of anchors, and the least number of ranges.
RANGE_BYTES, LEAST_RANGES = 1 << 22, 1 << 10
#: Bytes of text that a task holds at once.
PORTION = 1 << 23

#: The columns of a block of runs: how many bytes of a value lie in each, from the lowest on.
_BLOCK = {"doc": (1, 1, 1, 5), "text_hash": (8,), "first": (1, 1, 6), "count": (1, 7), "anchor": (4, 1), "content": (8,), "state": (1,)}
_BLOCK_COLUMNS = [f"{name}_{i}" for name, widths in _BLOCK.items() for i in range(len(widths))]
_BLOCKS = ", ".join(["range long", *[f"{name} binary" for name in _BLOCK_COLUMNS]])
_RUN = "doc long, text_hash long, first long, count long, anchor long, state int"
_SPAN = "doc long, text_hash long, first long, count long"
_STRING = "doc long, text_hash long, first long, count long, anchor long, bytes binary"


def gram_hashes(data: np.ndarray, sizes: list[int]) -> list[np.ndarray]:
    """Hashes of all pieces of each size, by doubling: a piece is hashed from two halves or a sum of powers of two."""
    with np.errstate(over="ignore"):
        power = (data.astype(np.uint64) + np.uint64(1)) * _MIX
        found: list[np.ndarray | None] = [None] * len(sizes)
        done = [0] * len(sizes)
        width = 1
        while width <= max(sizes):
            for i, size in enumerate(sizes):
                if size & width:
                    if found[i] is None:
                        found[i] = power
                    else:
                        n = len(data) - done[i] - width + 1
                        found[i] = found[i][: max(n, 0)] * np.uint64(0xA24BAED4963EE407) + power[done[i] :]
                    done[i] += width
            if 2 * width <= max(sizes):
                n = max(len(power) - width, 0)
                power = power[:n] * np.uint64((0xD6E8FEB86659FD93 * (2 * width + 1)) & (2**64 - 1)) + power[width:]
                power ^= power >> np.uint64(31)
            width *= 2
        return [x * _MIX for x in found]


def anchor_runs(data: np.ndarray, ends: np.ndarray, length: int, step: int = STEP) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: (first string, number of strings, hash of the anchor, hash of all their bytes).

    ``data`` holds texts end to end, ``ends`` where each one ends; no string crosses an end.
    """
    reach = length - ANCHOR_BYTES + 1
    out = []
    for start in range(0, len(data) - length + 1, step):
        piece = data[start : start + step + length - 1]
        small, whole = gram_hashes(piece, [ANCHOR_BYTES, length])
        least = (small & _HIGH) | np.arange(len(small), dtype=np.uint64)
        size = 1
        while 2 * size <= reach:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        least = np.minimum(least[: len(whole)], least[reach - size : reach - size + len(whole)])
        at = (least & _LOW).astype(np.int64)
        for end in ends[np.searchsorted(ends, start + 1) : np.searchsorted(ends, start + len(piece))] - start:
            at[max(end - length + 1, 0) : end] = -1
        first = np.flatnonzero(np.diff(at, prepend=-2))
        count = np.diff(first, append=len(at))
        first, count = first[at[first] >= 0], count[at[first] >= 0]
        with np.errstate(over="ignore"):
            content = (whole[first] * _MIX ^ whole[first + count - 1]) * _MIX + count.astype(np.uint64)
        out.append((first + start, count, small[at[first]], content))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True)) if out else (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2


def starts_of(*columns: np.ndarray) -> np.ndarray:
    """Where the groups of equal neighbours begin, as a mask."""
    return np.logical_or.reduce([np.diff(c.astype(np.int64), prepend=~c[:1].astype(np.int64)) != 0 for c in columns])


def settle(runs: dict[str, np.ndarray], crowd: int | None = None) -> np.ndarray:
    """The state of each run by its hashes; with ``crowd`` if runs of other batches are still to come.

    A run is ``REPEATED`` if a smaller document holds all its bytes. The first holders of
    different runs with one anchor are ``OPEN``. Before other batches are seen, that holds for
    more than ``crowd`` of them, and one speaks for all in the comparison to come.
    """
    order = np.lexsort((runs["doc"], runs["content"], runs["anchor"]))
    doc, anchor, content, state = (runs[c][order] for c in ("doc", "anchor", "content", "state"))
    new_anchor = starts_of(anchor)
    new_content = new_anchor | starts_of(content)
    group = np.cumsum(new_anchor) - 1
    repeated = doc > doc[new_content][np.cumsum(new_content) - 1]
    lone = np.where(repeated, np.iinfo(np.int64).max, doc)
    least = np.minimum.reduceat(lone, np.flatnonzero(new_anchor))
    several = np.maximum.reduceat(doc, np.flatnonzero(new_anchor)) > least
    if crowd is not None:
        many = np.bincount(group, weights=~repeated) > crowd
        crowded = (several & many)[group] & ~repeated
        leading = np.flatnonzero(crowded & (doc == least[group]))
        agent = np.isin(np.arange(len(doc)), leading[np.unique(group[leading], return_index=True)[1]])
        found = np.where(repeated, REPEATED, np.where(crowded, np.where(agent, CROWDED, OPEN), NEW))
    else:
        kinds = np.bincount(group, weights=new_content) + np.bincount(group, weights=state == CROWDED)
        many = (several | (np.bincount(group, weights=state == CROWDED) > 0)) & (kinds > 1)
        found = np.where(repeated, REPEATED, np.where(many[group], OPEN, NEW))
    out = np.empty(len(order), np.int32)
    out[order] = found
    return out


def order_strings(data: np.ndarray, starts: np.ndarray, group: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings of ``length`` bytes at ``starts`` within their groups: (order, mask of those that differ from the one before).

    Multikey quicksort takes eight bytes as one symbol: each round orders what is still tied
    by its next symbol. From ``SHALLOW`` bytes on, the tied go into blind tries.
    """
    words = data.astype(np.uint64)
    for width in (1, 2, 4):
        words = (words[:-width] << np.uint64(8 * width)) | words[width:]
    order = np.lexsort((words[starts], group))
    new = starts_of(group[order], words[starts[order]])
    for depth in range(8, SHALLOW, 8):
        tied, label = _tied(new)
        symbol = words[starts[order[tied]] + depth]
        again = np.lexsort((symbol, label))
        order[tied] = order[tied][again]
        new[tied] |= starts_of(label[again], symbol[again])
    tied, label = _tied(new)
    while len(tied):
        # One node of each trie a round: how far its strings agree, and the byte after that.
        own = starts[order[tied]]
        first = np.flatnonzero(starts_of(label))
        leader = own[first][label]
        common = np.full(len(own), length)
        for depth in (length - 8, *range((length - 1) // 8 * 8 - 8, -1, -8)):
            apart = words[own + depth] ^ words[leader + depth]
            byte = sum((apart < np.uint64(1 << (8 * k))).astype(np.int64) for k in range(1, 8))
            common = np.where(apart != 0, depth + byte, common)
        skip = np.minimum.reduceat(common, first)
        split = skip[label] < length
        tied, label, own = tied[split], label[split], own[split]
        branch = data[own + skip[label]]
        again = np.lexsort((branch, label))
        order[tied] = order[tied][again]
        new[tied] |= starts_of(label[again], branch[again])
        left, relabelled = _tied(new[tied])
        tied, label = tied[left], relabelled
    return order, new


def _tied(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in groups of two or more, and the number of each one's group from 0 on."""
    group = np.cumsum(new) - 1
    tied = np.flatnonzero(np.bincount(group)[group] > 1) if len(new) else np.zeros(0, np.int64)
    return tied, np.cumsum(np.diff(group[tied], prepend=-1) != 0) - 1


def repeated_strings(data: np.ndarray, ends: np.ndarray, doc: np.ndarray, anchor: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings that a smaller document holds: (row, first string, number of strings).

    ``data`` holds the bytes of the rows end to end. Only strings of rows with one anchor are compared.
    """
    begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    count = ends - begins - length + 1
    row = np.repeat(np.arange(len(count)), count)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    order, new = order_strings(data, begins[row] + nth, anchor[row], length)
    sorted_doc = doc[row][order]
    least = np.minimum.reduceat(sorted_doc, np.flatnonzero(new)) if len(new) else sorted_doc
    held = np.empty(len(row), bool)
    held[order] = sorted_doc > least[np.cumsum(new) - 1]
    first = np.flatnonzero(held & (~np.roll(held, 1) | (nth == 0)))
    last = np.flatnonzero(held & (~np.roll(held, -1) | (nth == count[row] - 1)))
    return row[first], nth[first], last - first + 1


def raw_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts or binaries, end to end, and where each begins and ends; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def _columns(batch: pa.RecordBatch, names: tuple[str, ...]) -> dict[str, np.ndarray]:
    return {n: batch.column(n).to_numpy(zero_copy_only=False) for n in names}


def _batch(schema: str, columns: dict[str, object]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(columns[n], kinds[k]) for n, k in fields], names=[n for n, _ in fields])


def pack_runs(runs: dict[str, np.ndarray], ranges: int) -> pa.RecordBatch:
    """One block of runs for each range of anchors; settled runs go to any range."""
    with np.errstate(over="ignore"):
        anywhere = mix((runs["doc"] + runs["first"]).astype(np.uint64)) % np.uint64(ranges)
    place = np.where(runs["state"] < REPEATED, runs["anchor"] % ranges, anywhere.astype(np.int64))
    order = np.argsort(place, kind="stable")
    begin = np.flatnonzero(starts_of(place[order]))
    bounds = np.append(begin, len(order))
    columns = [pa.array(place[order][begin])]
    for name, widths in _BLOCK.items():
        octets = runs[name][order].astype("<i8").view(np.uint8).reshape(-1, 8)
        for low, width in zip(np.cumsum((0, *widths)), widths, strict=False):
            part = np.ascontiguousarray(octets[:, low : low + width])
            offsets = pa.py_buffer((bounds * width).astype(np.int32))
            columns.append(pa.BinaryArray.from_buffers(pa.binary(), len(begin), [None, offsets, pa.py_buffer(part)]))
    return pa.RecordBatch.from_arrays(columns, names=["range", *_BLOCK_COLUMNS])


def unpack_runs(blocks: pa.RecordBatch) -> dict[str, np.ndarray]:
    """The runs of all blocks, as :func:`pack_runs` took them."""
    runs = {}
    for name, widths in _BLOCK.items():
        parts = [raw_bytes(blocks.column(f"{name}_{i}"))[0].reshape(-1, width) for i, width in enumerate(widths)]
        octets = np.zeros((len(parts[0]), 8), np.uint8)
        octets[:, : sum(widths)] = np.concatenate(parts, axis=1)
        runs[name] = octets.view("<i8").ravel()
    return runs


def portions(batches: Iterator[pa.RecordBatch], size: int = PORTION) -> Iterator[pa.RecordBatch]:
    """Cut batches into ones of about ``size`` bytes of text, counted by ``n_bytes``."""
    pa.default_memory_pool().release_unused()  # workers are reused, with what earlier tasks left behind
    for batch in batches:
        reach = np.cumsum(batch.column("n_bytes").to_numpy()) // size
        begin = np.flatnonzero(starts_of(reach))
        for start, end in zip(begin, [*begin[1:], batch.num_rows], strict=False):
            yield batch.slice(start, end - start)


def _find_runs(length: int, crowd: int, ranges: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            data, offsets = raw_bytes(batch.column("text"))
            first, count, anchor, content = anchor_runs(data, offsets[1:], length)
            text = np.searchsorted(offsets[1:], first, side="right")
            runs = {n: v[text] for n, v in _columns(batch, ("doc", "text_hash")).items()}
            anchor = (anchor >> np.uint64(64 - ANCHOR_BITS)).astype(np.int64)
            runs |= {"first": first - offsets[text], "count": count, "anchor": anchor, "content": content.view(np.int64)}
            if len(first):
                yield pack_runs(runs | {"state": settle(runs | {"state": np.zeros(len(first), np.int32)}, crowd)}, ranges)

    return find


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 1 << 17) -> Iterator[pa.RecordBatch]:
    """Join batches that are sorted by ``key`` to ones of at least ``rows`` rows that part no group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if cut:
            yield pa.concat_batches([*held[:-1], batch.slice(0, cut)])
            held = [batch.slice(cut)]
    if sum(b.num_rows for b in held):
        yield pa.concat_batches(held)


def _compare_runs(batches: Iterator[pa.RecordBatch], rows: int = 1 << 17) -> Iterator[pa.RecordBatch]:
    pa.default_memory_pool().release_unused()
    for blocks in whole_groups(batches, "range", 1):
        # Whole ranges again, about ``rows`` runs at a time.
        held = np.cumsum(pc.binary_length(blocks.column("state_0")).to_numpy())
        begin = np.flatnonzero(starts_of(blocks.column("range").to_numpy()))
        begin = begin[starts_of((held[begin] - held[0]) // rows)]
        for start, end in zip(begin, [*begin[1:], blocks.num_rows], strict=True):
            runs = unpack_runs(blocks.slice(start, end - start))
            left = runs["state"] <= CROWDED
            if left.any():
                runs["state"][left] = settle({n: runs[n][left] for n in ("doc", "anchor", "content", "state")})
            runs["anchor"][runs["state"] == REPEATED] = 0  # not needed any more
            found = runs["state"] >= REPEATED
            yield _batch(_RUN, {n: v[found] for n, v in runs.items()})


@F.pandas_udf(T.BinaryType())
def _compressed(text: pd.Series) -> pd.Series:
    codec = pa.Codec("zstd", 1)
    return text.map(lambda whole: codec.compress(whole, asbytes=True))


def _restored(texts: Iterable[bytes], sizes: Iterable[int]) -> Iterator[bytes]:
    codec = pa.Codec("zstd")
    return (codec.decompress(text, int(size), asbytes=True) if size else b"" for text, size in zip(texts, sizes, strict=True))


def _cut_strings(length: int):
    """The bytes of each run to compare; a wide anchor's strings one by one, under a hash of their own."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            sizes = batch.column("n_bytes").to_numpy()
            data = np.frombuffer(b"".join(_restored(batch.column("text").to_pylist(), sizes)), np.uint8)
            offsets = np.append(0, np.cumsum(sizes))
            runs = batch.column("runs")
            text = np.repeat(np.arange(batch.num_rows), runs.value_lengths().to_numpy())
            first, count, anchor, wide = (runs.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(4))
            if wide.any():
                each = np.where(wide, count, 1)
                nth = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
                text, first, count, anchor, wide = (np.repeat(x, each) for x in (text, first, count, anchor, wide))
                first, count = first + nth, np.where(wide, 1, count)
            begin = offsets[text] + first
            size = count + length - 1
            ends = np.cumsum(size)
            picked = data[np.repeat(begin - ends + size, size) + np.arange(size.sum())]
            if wide.any():
                own = (np.repeat(begin[wide], length).reshape(-1, length) + np.arange(length))
                with np.errstate(over="ignore"):
                    weights = mix(np.arange(1, length + 1, dtype=np.uint64))
                    anchor = anchor.copy()
                    anchor[wide] = mix((data[own].astype(np.uint64) * weights).sum(axis=1)).view(np.int64)
            strings = {n: v[text] for n, v in _columns(batch, ("doc", "text_hash")).items()}
            strings |= {"first": first, "count": count, "anchor": anchor}
            if wide.any():  # equal strings of this batch: those of larger documents are settled
                order = np.lexsort((strings["doc"], anchor))
                order = order[wide[order]]
                new = starts_of(anchor[order])
                settled = order[strings["doc"][order] > strings["doc"][order][new][np.cumsum(new) - 1]]
            else:
                settled = np.zeros(0, np.int64)
            offset = pa.array(np.concatenate([[0], ends]), pa.int32())
            found = pa.BinaryArray.from_buffers(pa.binary(), len(size), [None, offset.buffers()[1], pa.py_buffer(picked)])
            if len(settled):
                empty = np.zeros(len(size), bool)
                empty[settled] = True
                strings["anchor"][settled] = mix(first[settled] + strings["doc"][settled]).view(np.int64)  # to any task
                found = pc.if_else(pa.array(empty), pa.scalar(None, pa.binary()), found)
            yield _batch(_STRING, strings | {"bytes": found})

    return cut


def _compare_strings(length: int):
    """Spans that a smaller document holds; rows without bytes are settled and pass."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "anchor", 1 << 15):
            settled = batch.filter(batch.column("bytes").is_null())
            yield settled.select(["doc", "text_hash", "first", "count"])
            batch = batch.filter(batch.column("bytes").is_valid())
            if batch.num_rows:
                data, offsets = raw_bytes(batch.column("bytes"))
                own = _columns(batch, ("doc", "text_hash", "first", "anchor"))
                row, nth, count = repeated_strings(data, offsets[1:], own["doc"], own["anchor"], length)
                yield _batch(_SPAN, {"doc": own["doc"][row], "text_hash": own["text_hash"][row], "first": own["first"][row] + nth, "count": count})

    return compare


def _without_spans(length: int):
    """Cut spans of repeated strings out of a compressed text; without spans it is kept whole."""

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def without(text: pd.Series, size: pd.Series, first: pd.Series, count: pd.Series) -> pd.DataFrame:
        rows = []
        for whole, begin, strings in zip(_restored(text, size), first, count, strict=True):
            if begin is None:
                rows.append((whole, 0, 0))
                continue
            order = np.argsort(begin, kind="stable")
            begin = np.asarray(begin)[order]
            reach = np.maximum.accumulate(begin + np.asarray(strings)[order] + length - 1)
            apart = np.flatnonzero(begin[1:] > reach[:-1])
            begins, ends = [*begin[:1], *begin[apart + 1]], [*reach[apart], *reach[-1:]]
            kept = b"".join(whole[a:b] for a, b in zip([0, *ends], [*begins, len(whole)], strict=True))
            rows.append((kept, len(whole) - len(kept), len(begins)))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    return without


def repeated_spans(docs: DataFrame, tables: SharedTables, length: int, crowd: int, wide: int, ranges: int = LEAST_RANGES) -> DataFrame:
    """Runs of repeated strings: (doc, text_hash, first, count). ``docs`` holds doc, text_hash, n_bytes and text."""
    docs = docs.where(F.col("n_bytes") >= length)
    blocks = docs.mapInArrow(_find_runs(length, crowd, ranges), _BLOCKS)
    runs = tables.write(blocks.repartition("range").sortWithinPartitions("range").mapInArrow(_compare_runs, _RUN))
    open_runs = runs.where(F.col("state") == OPEN)
    split = open_runs.groupBy("anchor").count().where(F.col("count") > wide).select("anchor", F.lit(True).alias("wide"))
    place = F.struct("first", "count", "anchor", F.coalesce("wide", F.lit(False)).alias("wide"))
    places = open_runs.join(split, "anchor", "left").groupBy("doc", "text_hash").agg(F.collect_list(place).alias("runs"))
    strings = docs.withColumn("text", _compressed("text")).join(places, ["doc", "text_hash"]).mapInArrow(_cut_strings(length), _STRING)
    compared = strings.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare_strings(length), _SPAN)
    spans = tables.write(runs.where(F.col("state") == REPEATED).select(*compared.columns).unionByName(compared))
    tables.drop(runs)
    return spans


def dedup_passages(docs: DataFrame, tables: SharedTables, length: int = 50, crowd: int = CROWD, wide: int = WIDE) -> DataFrame:
    """Remove every byte of a string of ``length`` bytes that also starts in a document with a smaller ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs of bytes) and
    ``kept``, the bytes left, which may begin or end inside a character. Strings are judged on the
    texts as given. A null or short text stays as it is; other columns are passed over. A null
    id counts as smaller than all others. Rows with one id take nothing from each other, even if their texts differ.
    ``crowd`` and ``wide`` only steer how the work is dealt out.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc"), "text")
    texts = docs.groupBy("doc").agg(
        F.count_distinct(F.xxhash64("text")).alias("n"), F.sum(F.octet_length("text").cast("long")).alias("n_bytes")
    )
    most, n_bytes = texts.agg(F.max("n"), F.sum("n_bytes")).first()
    # Only where ids repeat does a text need a name besides its id.
    named = F.xxhash64("text") if (most or 0) > 1 else F.lit(0).cast("long")
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = docs.select("doc_id", "doc", named.alias("text_hash"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    ranges = max(LEAST_RANGES, (n_bytes or 0) // RANGE_BYTES)
    spans = repeated_spans(docs.drop("doc_id"), tables, length, crowd, wide, ranges)
    spans = spans.groupBy("doc", "text_hash").agg(F.collect_list(F.struct("first", "count")).alias("spans"))
    joined = docs.withColumn("text", _compressed("text")).join(spans, ["doc", "text_hash"], "left")
    cut = _without_spans(length)("text", "n_bytes", F.col("spans.first"), F.col("spans.count"))
    return joined.withColumn("cut", cut).select("doc_id", "n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept")
