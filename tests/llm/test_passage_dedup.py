"""Removal of repeated byte passages, against a brute-force search of all strings. All texts are made up."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from routewise.llm.passage_dedup import anchor_runs, dedup_passages, order_strings, pack_runs, unpack_runs
from routewise.llm.shared import SharedTables

LENGTH = 50


def brute(rows: list[tuple], length: int = LENGTH) -> list[tuple]:
    """(id, bytes, removed, spans, rest) of each row, by a dictionary of all strings."""
    least: dict[bytes, int] = {}
    texts = [(-1 if i is None else i, (t or "").encode()) for i, t in rows]
    for i, t in texts:
        for p in range(len(t) - length + 1):
            least[t[p : p + length]] = min(i, least.get(t[p : p + length], i))
    out = []
    for (name, _), (i, t) in zip(rows, texts, strict=True):
        gone = np.zeros(len(t) + 1, bool)
        for p in range(len(t) - length + 1):
            if least[t[p : p + length]] < i:
                gone[p : p + length] = True
        spans = int((gone[1:] < gone[:-1]).sum())
        out.append((name, len(t), int(gone.sum()), spans, bytes(b for b, g in zip(t, gone, strict=False) if not g)))
    return out


def odd_texts(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    text = lambda n, letters="abcde é": "".join(rng.choices(letters, k=n))
    passage, line, long = text(300), text(55), text(20_000)
    texts = [None, "", "x" * 49, "x" * 50, "x" * 500, "ab" * 200, text(400), passage, long, long[:9000] + "!" + long[9000:]]
    texts += [text(rng.randint(0, 40)) + line + text(rng.randint(0, 40)) for _ in range(60)]
    texts += [text(100) + passage[rng.randint(0, 99) : rng.randint(150, 300)] + text(30) for _ in range(20)]
    texts += [passage, passage, line, line + line, "y" + line[1:], "x" * 120]
    rng.shuffle(texts)
    return [(i * 7 - 100, t) for i, t in enumerate(texts)]


def result(df) -> list[tuple]:
    return sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in df.collect()), key=str)


@pytest.mark.parametrize("seed,crowd,wide", [(1, 32, 4096), (2, 2, 5), (3, 0, 1)])
def test_removed_bytes_equal_brute_force(spark, seed, crowd, wide):
    rows = odd_texts(seed)
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, first string").repartition(5)
    assert result(dedup_passages(docs, SharedTables(spark, "t"), LENGTH, crowd, wide)) == sorted(brute(rows), key=str)


def test_null_repeated_and_missing_rows(spark):
    text = "".join(random.Random(5).choices("abcdefgh ", k=200))
    rows = [(3, text), (3, text), (3, text[:80]), (None, text[100:]), (4, text[:60] + "z"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(dedup_passages(docs, SharedTables(spark, "t"))) == sorted(brute(rows), key=str)
    assert dedup_passages(docs.limit(0), SharedTables(spark, "t")).count() == 0


def test_strings_are_sorted_within_groups():
    rng = np.random.default_rng(2)
    data = np.concatenate([np.tile(rng.integers(97, 99, 60), 3), rng.integers(97, 99, 400), np.full(90, 97)]).astype(np.uint8)
    starts = np.arange(len(data) - LENGTH + 1)
    group = starts % 3
    order, new = order_strings(data, starts, group, LENGTH)
    keys = [(g, data[s : s + LENGTH].tobytes()) for s, g in zip(starts[order], group[order], strict=True)]
    assert keys == sorted(keys)
    assert new.tolist() == [i == 0 or keys[i] != keys[i - 1] for i in range(len(keys))]


@pytest.mark.parametrize("step", [64, 90, 1 << 19])
def test_equal_strings_have_equal_anchors(step):
    data = np.frombuffer(b"the quick brown fox jumps over the lazy dog " * 8 + b"a" * 200, np.uint8)
    first, count, anchor, _ = anchor_runs(data, np.array([180, len(data)]), LENGTH, step)
    at = {int(f) + k: a for f, n, a in zip(first, count, anchor, strict=True) for k in range(n)}
    assert sorted(at) == [p for p in range(len(data) - LENGTH + 1) if not 180 - LENGTH < p < 180]
    named = {}
    for p, a in at.items():
        assert named.setdefault(data[p : p + LENGTH].tobytes(), a) == a


def test_packed_runs_take_little_room():
    rng, n = np.random.default_rng(4), 200_000
    runs = {
        "doc": np.sort(rng.integers(0, 8000, n)) - 5, "text_hash": np.zeros(n, np.int64), "first": rng.integers(0, 4000, n),
        "count": rng.integers(1, 36, n), "anchor": rng.integers(0, 1 << 40, n), "content": rng.integers(-(2**63), 2**63 - 1, n),
        "state": rng.integers(0, 4, n),
    }
    blocks = pack_runs(runs, 500)
    back = unpack_runs(blocks)
    order = np.lexsort((runs["content"], runs["doc"])), np.lexsort((back["content"], back["doc"]))
    assert all((runs[name][order[0]] == back[name][order[1]]).all() for name in runs)
    octets = b"".join(value for column in blocks.columns[1:] for value in column.to_pylist())
    assert len(pa.compress(octets, codec="lz4", asbytes=True)) < 20 * n  # seven whole numbers a run take 30 as rows


def test_only_the_spans_stay_on_disk(spark):
    docs = spark.createDataFrame([(i, "a made-up passage, long enough to count as repeated" + str(i)) for i in range(4)], "doc_id long, text string")
    tables = SharedTables(spark, "t")
    assert dedup_passages(docs, tables).where("n_removed > 0").count() == 3
    assert len(list(Path(tables.root.removeprefix("file:")).iterdir())) == 1
