"""Fill-in-the-middle examples against a direct model in Python. All texts are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from routewise.llm.fill_in_middle import TOKEN, SkipList, fill_in_middle, restored_text


def model(doc_id, text):
    text = text or ""
    tokens = TOKEN.findall(text)
    assert "".join(tokens) == text
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    p, m, s = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(tokens), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_examples_equal_the_model_and_restore_exactly(spark):
    rng = random.Random(4)
    parts = ["a", "ß", "\U0001f600", " ", "\n", "\t", " ", "<", "<P", "S>", "<S", "M>", "P>", "word", "  "]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 40)))) for i in range(600)]
    rows += [(700, None), (701, ""), (702, " \n "), (703, "x" * 50_000), (704, "a b " * 30_000), (705, "q <M> r"), (None, "no id"), (3, rows[3][1])]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, form string")
    made = fill_in_middle(docs).withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    key = lambda r: repr(r)
    assert sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in made), key=key) == sorted(
        ((i, *model(i, t)) for i, t in rows), key=key
    )
    assert sorted(((r.doc_id, r.restored) for r in made), key=key) == sorted(((i, t or "") for i, t in rows), key=key)
    assert {r.form for r in made} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("n,stride", [(0, 8), (1, 2), (8, 8), (9, 8), (1000, 3), (4097, 8)])
def test_skip_list_reaches_every_rank(n, stride):
    chars = np.random.default_rng(n).integers(1, 30, n)
    tokens = SkipList(chars, stride)
    assert len(tokens) == n
    assert [tokens.chars_before(r) for r in range(n + 1)] == [0, *np.cumsum(chars).tolist()]
