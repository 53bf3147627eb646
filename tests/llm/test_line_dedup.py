"""Line deduplication against a search of all blocks of lines. All texts are made up."""

from __future__ import annotations

import random
import re

from routewise.llm.line_dedup import dedup_lines, may_be_among
from routewise.llm.shared import SharedTables


def brute(rows: list[tuple], min_words: int = 20) -> dict[int, set[int]]:
    """Lines of every block of enough words that an earlier document holds as a block."""
    lines = [(i, [x.strip(" ") for x in t.split("\n")]) for i, t in sorted(rows)]
    known: set[tuple] = set()
    gone = {}
    for i, own in lines:
        blocks = [
            (a, b) for a in range(len(own)) for b in range(a + 1, len(own) + 1)
            if len(re.findall(r"[^\x20\x09-\x0D]+", "\n".join(own[a:b]))) >= min_words
        ]
        gone[i] = {n for a, b in blocks if tuple(own[a:b]) in known for n in range(a, b)}
        known |= {tuple(own[a:b]) for a, b in blocks}
    return gone


def test_deleted_lines_equal_the_search_of_all_blocks(spark):
    rng = random.Random(12)
    line = lambda: rng.choice([" ", "\t", "  "]).join("".join(rng.choices("abcdef", k=5)) for _ in range(rng.randint(1, 14)))
    pool = [line() for _ in range(60)]
    rows = []
    for i in range(120):
        own = [line() for _ in range(rng.randint(0, 6))]
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(60)
            block = [x for x in pool[at : at + rng.randint(1, 8)] if x not in own]  # no line twice in a text
            own[rng.randint(0, len(own)) : 0] = block
        rows.append((i, "\n".join(dict.fromkeys(own))))
    docs = spark.createDataFrame([(*r, 7, "k") for r in rows], "doc_id long, text string, removed_lines int, node string")
    got = {r.doc_id: r for r in dedup_lines(docs, SharedTables(spark, "t")).collect()}
    gone = brute(rows)
    assert sum(map(len, gone.values())) > 100
    for i, text in rows:
        rest = "\n".join(x for n, x in enumerate(text.split("\n")) if n not in gone[i])
        assert (got[i].removed_lines, got[i].text) == (len(gone[i]), rest if rest.strip(" ") or not gone[i] else "")
    assert {r.node for r in got.values()} == {"k"}


def test_words_are_counted_not_blanks(spark):
    blanks, tabs = "two" + " " * 25 + "words", "\t".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(i, f"{start}\n{x}") for i, (start, x) in enumerate([("a", blanks), ("b", blanks), ("c", tabs), ("d", tabs)])], "doc_id long, text string")
    got = {r.doc_id: r.text for r in dedup_lines(docs, SharedTables(spark, "t")).collect()}
    assert got == {0: f"a\n{blanks}", 1: f"b\n{blanks}", 2: f"c\n{tabs}", 3: "d"}


def test_filter_passes_every_key_and_few_others(spark):
    rows = spark.range(40_000).withColumnRenamed("id", "key")
    found = may_be_among(rows, "key", rows.where("key % 20 = 0"))
    assert found.where("key % 20 = 0 and not maybe").count() == 0
    assert found.where("key % 20 <> 0 and maybe").count() < 4000
    assert may_be_among(rows, "key", rows.limit(0)).where("maybe").count() == 0
