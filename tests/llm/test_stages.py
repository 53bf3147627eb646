"""Stages of the corpus pipeline, repeated rows and the secret model. Texts, keys and labels are made up for the tests."""

from __future__ import annotations

import random
import string

import pytest

import corpus_pipeline
from routewise.llm import quality, secret_scan
from routewise.llm.shared import SharedTables

SCHEMA = "doc_id long, text string, source string, row_key string, removed_lines string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(n))


def test_repeated_rows_do_not_deplete_a_document(spark):
    rng = random.Random(1)
    menu = "\n".join(words(rng, 9) for _ in range(4))
    rows = [(i, f"{menu}\n{words(rng, 60)}", "host", "k", "r") for i in range(40)]
    rows += [(i + 100, words(rng, 70), "host", "k", "r") for i in range(20)]

    def verdicts(rows):
        judged = quality.judge_documents(spark.createDataFrame(rows, SCHEMA), SharedTables(spark, "t"))
        return {(r.doc_id, r.removed_words, r.kept) for r in judged.collect()}

    once = verdicts(rows)
    assert (1, 36, True) in once and verdicts(rows * 3) == once


def test_secret_model_tells_keys_from_paths_rules_and_names(spark):
    rng = random.Random(2)
    letters = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(a, k=36)) for a in (letters, letters + "+/", letters + "-_", string.ascii_uppercase + string.digits) for _ in range(50)]
    names = ["-" * 26, "=" * 40, "_" * 33, "2019/05/how-to-bake-a-good-bread", "/usr/local/lib/python/site-packages", "MAX_NUMBER_OF_RETRIES_REACHED"]
    common = (
        "open the file and read every line until it ends then count words that people use most often in their letters home "
        "bake good bread with flour water salt some yeast while music plays quietly over there because nobody knows which "
        "package library number returned before another request reached maximum size for local users under pressure please "
        "try again tomorrow morning should anything break down between these large houses how can we solve problems like this "
        "government science history python website location usual retries service value example project general information"
    ).split()
    names += [rng.choice("_-/").join(rng.sample(common, 6)) for _ in range(200)]
    talk = [(i, " ".join(rng.choices(common, k=150))) for i in range(400)]
    ratio = secret_scan.train_ratio(secret_scan.labelled_samples(spark.createDataFrame(talk, "doc_id long, text string")))
    held_out = spark.createDataFrame(list(enumerate(keys + names)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in secret_scan.scan_secrets(held_out, ratio).collect()}
    assert sum(bool(found[i]) for i in range(len(keys))) > 0.95 * len(keys)
    assert [names[i] for i in range(len(names)) if found[len(keys) + i]] == []


def test_each_stage_takes_effect_and_keeps_the_columns(spark, tmp_path):
    rng = random.Random(3)
    passage, original = "\n".join(words(rng, 12) for _ in range(6)), words(rng, 300)
    texts = [words(rng, 90) for _ in range(30)] + [None, "", "too short", f"{words(rng, 80)}\n{passage}", f"{passage}\n{words(rng, 80)}"]
    texts += [f"{passage}\n{words(rng, 20)}", original, original + " more", original]
    spark.createDataFrame([(i, t, "host", "k", "r") for i, t in enumerate(texts)], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, i % 2, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = []
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [f.split()[0] for f in SCHEMA.split(", ")], name
        kept.append({r.doc_id: r.text for r in docs.collect()})
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    assert set(range(39)) - set(kept[0]) == {30, 31, 32}
    assert set(kept[0]) - set(kept[1]) == {35, 38} and kept[1][34] == texts[34].split("\n")[-1]
    assert set(kept[1]) - set(kept[2]) == {37}
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in tokens} <= set(kept[2]) and all(r.n_tokens == len(r.token_ids) > 50 for r in tokens)


@pytest.mark.parametrize("stage", [0, 1, 2, 3, 4])
def test_stages_take_null_texts(spark, tmp_path, stage):
    docs = spark.createDataFrame([(1, None, None, None, None), (2, "", "h", "", "")], SCHEMA)
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    corpus_pipeline.STAGES[stage][1](spark, docs, str(tmp_path)).collect()
