"""Operators over small tables, against brute force, exact round trips and held-out samples.

All texts, secrets and labels here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from routewise.llm import byte_bpe, license_scan, line_dedup, mixing, quality, secret_scan, sharding, token_files
from routewise.llm.components import connected_components
from routewise.llm.embedding_duplicates import embedding_duplicates
from routewise.llm.near_duplicates import _confirmed, match_threshold, near_duplicates, shingle_sets
from routewise.llm.perfect_hash import PerfectHash
from routewise.llm.shared import SharedTables

SCHEMA = "doc_id long, text string, source string, _row_key string, places string"
RNG = random.Random(3)


def words(n: int) -> str:
    return " ".join("".join(RNG.choices("abcdefgh", k=RNG.randint(2, 7))) for _ in range(n))


LONG, PASSAGE = words(3000), words(60)
TEXTS = [
    None, "", "  \n\t ", "one two", "one two", "One TWO", LONG, LONG, LONG.replace("a", "b", 40), words(80) + "\n" + PASSAGE,
    PASSAGE + "\n" + words(90), "don't  stop now\n\n it's x" * 3, "\x01\x02 café \U0001f600 'll", "x" * 9000, words(200),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else "host", "k", "p") for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def roots(n, links):
    group = list(range(n))
    for _ in range(n):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 130)] + [(200, 202), (202, 201), (201, 200), (7, 7)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), SharedTables(spark, "t"))
    assert {r.node: r.component_id for r in got.collect()} == (
        dict.fromkeys(range(1, 31), 1) | dict.fromkeys(range(100, 130), 100) | dict.fromkeys(range(200, 203), 200)
    )


def test_perfect_hash_fills_all_slots():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(5000))
    assert not len(PerfectHash.build(keys[:0]).slots(keys[:0]))


def test_token_files_hold_the_ids_in_order(spark, docs, empty):
    from tokenizers import Tokenizer

    text = token_files.tokenizer_text(tokenizer("byte_bpe_50k.json"))
    whole = Tokenizer.from_str(text)
    whole.encode_special_tokens = True
    tables = SharedTables(spark, "t")
    manifest = token_files.write_token_files(docs, text, f"{tables.root}/files", tables, shard_bytes=4000)
    got, start = by_id(token_files.read_documents(manifest)), 0
    for i, t in enumerate(TEXTS):
        ids = np.array(whole.encode(t or "", add_special_tokens=False).ids + [0], "<u4")
        assert tuple(got[i]) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    first = token_files.Shard(manifest.orderBy("start").first()["shard"])
    assert first.get(0).tolist() == [0] and first.get(10**9) is None
    assert token_files.read_documents(token_files.write_token_files(empty, text, f"{tables.root}/none", tables)).count() == 0


def test_tree_encoding_equals_whole_encoding(spark, docs, empty):
    ranks = byte_bpe.rank_file(tokenizer("byte_bpe_50k.tiktoken"))
    codec = byte_bpe.TreeCodec(ranks, leaf_chars=5, window_chars=2)
    odd = "".join(RNG.choices(["a", "Z", " ", "  ", "\n", "'ll", "'", "9", " ", "é", "!", "\x1c"], k=4000))
    for t in [*TEXTS, odd]:
        assert codec.encode(t or "") == codec._leaf.encode_ordinary(t or "")
        assert codec.decode(codec.encode(t or "")).decode() == (t or "")
    got = by_id(byte_bpe.token_digests(byte_bpe.decode_tokens(byte_bpe.encode_texts(docs, ranks), ranks)))
    for i, t in enumerate(TEXTS):
        assert got[i].decoded_sha256 == hashlib.sha256((t or "").encode()).hexdigest()
    assert byte_bpe.encode_texts(empty, ranks).count() == 0


def test_quality_counts_and_frequent_lines(spark, docs, empty):
    got = by_id(quality.judge_documents(docs, SharedTables(spark, "t")))
    for i, t in enumerate(TEXTS):
        found = re.findall("[^\x20\x09-\x0d]+", t or "")
        windows = list(zip(found, found[1:], found[2:]))
        inside = {j + d for j, w in enumerate(windows) if windows.count(w) > 1 for d in range(3)} if len(found) < 500 else None
        assert (got[i].n_words, got[i].word_chars) == (len(found), sum(map(len, found)))
        assert inside is None or got[i].n_repeat_words == len(inside)
    menu = "home products about us contact"
    pages = [(i, "\n".join([menu] * 30 + [words(60)]) if i == 99 else f"{menu}\n{words(60)}", "shop") for i in range(40)]
    pages = spark.createDataFrame([*pages, (50, menu + "\n" + menu + " " + words(60), "other")], "doc_id long, text string, source string")
    judged = quality.judge_documents(pages, SharedTables(spark, "t"))
    cleaned = by_id(quality.clean_documents(pages, judged))
    assert [i for i, r in cleaned.items() if menu in r.text] == [0, 50]  # the first holder, and another host
    assert len(cleaned) == 41
    assert quality.judge_documents(empty, SharedTables(spark, "t")).count() == 0


def test_secrets_by_form_and_by_randomness(spark, docs, empty):
    def strings(alphabet, n, k=32):
        return ["".join(RNG.choices(alphabet, k=k)) for _ in range(n)]

    keys = strings("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", 300)
    names = ["_".join(RNG.choices(["read", "user", "count", "total", "file", "parse", "index", "value"], k=6)) for _ in range(300)]
    rows = [(t, True) for t in keys[:200]] + [(t, False) for t in names[:200]] + [(None, True), ("x", None)]
    ratio = secret_scan.train_ratio(spark.createDataFrame(rows, "text string, is_random boolean"))
    held_out = spark.createDataFrame([(i, f"see {t} here") for i, t in enumerate(keys[200:] + names[200:])], "doc_id long, text string")
    found = by_id(secret_scan.span_digests(secret_scan.scan_secrets(held_out, ratio)))
    assert np.mean([(found[i].spans == "random:4:36") == (i < 100) for i in range(100)]) > 0.97
    assert np.mean([found[i].spans == "" for i in range(100, 200)]) > 0.97
    text = "\x01\U0001f600 Password = 'abc.def-9' token: secret: abcdefgh AKIA" + "B7" * 8 + " " + "0a" * 16 + " api_key=short"
    row = secret_scan.span_digests(secret_scan.scan_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"), ratio)).first()
    assert (row.n_assign, row.n_access, row.n_hex) == (1, 1, 1)
    assert row.spans.split(",")[:2] == ["assign:3:24", "access:50:70"]
    assert secret_scan.scan_secrets(docs, ratio).count() == len(TEXTS)
    assert secret_scan.train_ratio(secret_scan.labelled_samples(empty)) == [0.0] * len(ratio)


def test_near_duplicates_equal_brute_force(spark, empty):
    base = words(120).split()
    texts = [*TEXTS, "", "ONE two"]
    for edits in range(12):  # a chain and a crowd of copies, some of them across the limit only through others
        copy = list(base)
        for _ in range(edits // 2):
            copy[RNG.randrange(120)] = words(1)
        texts += [" ".join(copy)] * (1 + 6 * (edits == 3))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    sets = []
    for t in texts:
        w = re.findall("[^\x20\x09-\x0d]+", (t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))})
    links = [
        (a, b) for a in range(len(sets)) for b in range(a) if (k := len(sets[a] & sets[b])) and 100 * k >= 85 * (len(sets[a]) + len(sets[b]) - k)
    ]
    got = by_id(near_duplicates(rows, SharedTables(spark, "t")))
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i].component_id for i in range(len(texts))] == roots(len(texts), links)
    assert near_duplicates(empty, SharedTables(spark, "t")).count() == 0
    assert match_threshold(0.85) == 19


def test_pipeline_drops_copies_from_four_fifths_on(spark):
    base = words(400).split()
    near = ["changed" if i in range(20, 180, 20) else w for i, w in enumerate(base)]  # 356 of 436 shingles are shared
    table = spark.createDataFrame([(0, " ".join(base)), (1, " ".join(near)), (2, words(400))], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, table, "").collect()) == [0, 2]


def test_line_dedup_deletes_from_the_later_document(spark, docs, empty):
    got = by_id(line_dedup.dedup_lines(docs, SharedTables(spark, "t")))
    assert got[9].text == TEXTS[9] and got[10].text == TEXTS[10].split("\n")[1]
    assert got[6].text == LONG and got[7].text == "" and got[0].text is None and got[4].text == "one two"
    assert line_dedup.repeated_places([1, 2, 3, 4], [3, 4, 9, 1, 2], [10] * 5, 20) == [0, 1, 3, 4]
    assert line_dedup.repeated_places([1, 2], [2, 8, 1], [10] * 3, 20) == []
    assert line_dedup.dedup_lines(empty, SharedTables(spark, "t")).count() == 0


def test_line_dedup_finds_passages_of_short_lines(spark):
    passage = [words(7) for _ in range(9)]
    long = [words(12) for _ in range(5)]
    texts = [words(30), "\n".join([words(30), *passage]), "\n".join([*passage, words(30)])]
    texts += [f"{line}\n{words(30)}" for line in long]  # each line of the second passage first stands alone
    texts += ["\n".join([words(30), *long]), "\n".join([*long, words(30)])]
    texts += ["\n".join([*passage, words(30), *passage])]
    got = by_id(line_dedup.dedup_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), SharedTables(spark, "t")))
    assert [got[i].removed_lines for i in range(len(texts))] == [0, 0, 9, 0, 0, 0, 0, 0, 0, 5, 18]


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((20, 16))
    near = [c + rng.standard_normal(16) * 0.12 for c in centres for _ in range(12)]
    rows = [[float(x) for x in v] for v in [*near, near[0], near[0], near[1] * 3, np.zeros(16)]]
    rows += [None, [], [float("nan")] * 16, [1.0, None], [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = by_id(embedding_duplicates(table, SharedTables(spark, "t")), "vec_id")
    units = np.array(rows[:243]) / np.linalg.norm(np.array(rows[:243]), axis=1, keepdims=True)
    true = (units @ units.T >= 0.95).sum(axis=1) - 1
    found = [got[i].n_links for i in range(243)]
    assert all(f <= t for f, t in zip(found, true)) and sum(found) >= 0.99 * true.sum()
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(243, len(rows)))
    assert embedding_duplicates(table.where("false"), SharedTables(spark, "t")).count() == 0


def test_shards_stay_within_the_limit(spark, docs, empty):
    rows = spark.createDataFrame([(i, "x" * RNG.randint(0, 400)) for i in range(500)] + [(900, "y" * 5000)], "doc_id long, text string")
    got = sharding.shard_documents(rows, 3000, SharedTables(spark, "t")).collect()
    sums: dict[str, int] = {}
    for r in got:
        sums[r.shard] = sums.get(r.shard, 0) + r.text_bytes
    assert len(got) == 501 and all(r.shard_bytes == sums[r.shard] for r in got)
    assert [r.doc_id for r in got if sums[r.shard] > 3000] == [900]
    names = sorted(sums)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))  # buckets do not overlap
    assert {r.shard for r in sharding.shard_documents(docs, 1 << 30, SharedTables(spark, "t")).collect()} == {"*"}
    assert sharding.shard_documents(empty, 10, SharedTables(spark, "t")).count() == 0


def test_licenses_are_found_inside_texts(spark, docs, empty):
    notices = [(name, t) for name, texts in license_scan.LICENSE_TEMPLATES.items() for t in texts]
    rows = [(i, f"{words(40)}. {t.upper() if i % 2 else t} {words(30)}") for i, (_, t) in enumerate(notices)]
    got = by_id(license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [[m.license for m in got[i].licenses] for i in range(len(rows))] == [[name] for name, _ in notices]
    assert all(r.licenses == [] for r in license_scan.scan_licenses(docs).collect())
    assert license_scan.scan_licenses(empty).count() == 0


def test_short_notices_and_later_parts_of_licenses_are_found(spark):
    parts = license_scan.license_paragraphs()
    texts = ["All rights reserved.", f"{words(9)}. ALL RIGHTS  RESERVED {words(9)}", "all rights are reserved"]
    texts += [f"{words(40)}\n{parts[name][-3]}\n{words(40)}" for name in sorted(parts)]
    got = by_id(license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [[tuple(m) for m in got[i].licenses] for i in range(3)] == [[("All rights reserved", 1.0, 1)], [("All rights reserved", 1.0, 10)], []]
    assert all(name in {m.license for m in got[i].licenses} for i, name in enumerate(sorted(parts), 3))


def test_mix_meets_its_targets(spark, docs, empty):
    rows, labels = [], []
    for i in range(600):
        bad = i % 3 == 0
        rows.append((i, words(60) + (" nasty vile" if bad else " calm fair")))
        labels.append((i, "bad" if bad else "fine"))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame([*labels[:400], (1000, "fine"), (5, None)], "doc_id long, domain string")
    mixed = mixing.mix_documents(table, known, {"fine": 0.9, "bad": 0.1}, SharedTables(spark, "t"))
    got = by_id(mixed)
    right = [(max(got[i].domains, key=got[i].domains.get) == d) for i, d in labels[400:]]
    assert np.mean(right) > 0.98  # held out
    share = sum(got[i].rate * got[i].tokens for i, d in labels if d == "bad") / sum(r.tokens for r in got.values())
    assert abs(share - 0.1) < 0.01 and min(r.rate for r in got.values()) >= 0
    assert mixing.take_mix(table, mixed).count() == sum(r.copies for r in got.values())
    unlabelled = mixing.mix_documents(docs, known.where("false"), {"fine": 1.0}, SharedTables(spark, "t"))
    assert {r.copies for r in unlabelled.collect()} == {1}
    assert mixing.mix_documents(empty, known, {"fine": 1.0}, SharedTables(spark, "t")).count() == 0


def test_every_telling_word_is_kept(spark):
    """Each word of a large made-up vocabulary tells, and each document holds one fifth of it."""
    rows = [(i, " ".join(f"{'bad' if i % 2 else 'fine'}{w}" for w in range(i // 2 % 5, 2000, 5))) for i in range(1000)]
    known = spark.createDataFrame([(i, "bad" if i % 2 else "fine") for i, _ in rows], "doc_id long, domain string")
    model = mixing.train_domains(spark.createDataFrame(rows, "doc_id long, text string"), known)
    assert len(model.lexicon) == 4000


def test_documents_without_bad_words_are_hardly_bad(spark):
    """One document in five is bad and holds a made-up bad word; the others hold no word that tells."""
    rows = [(i, words(30) + (" nasty" if i % 5 == 0 else "")) for i in range(500)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame([(i, "bad" if i % 5 == 0 else "fine") for i, _ in rows], "doc_id long, domain string")
    got = by_id(mixing.domain_posteriors(table, model := mixing.train_domains(table, known)))
    assert max(got[i].posteriors[model.domains.index("bad")] for i in range(500) if i % 5) < 0.05


def test_shingle_sets_of_odd_texts():
    five = "the cat sat on mats"
    texts = [None, "", " \n", "Cat", "cat", "a b c d", five, five.upper(), f"{five} {five}", "x " * 9, None]
    (first, end, values, ranges), = shingle_sets(pa.array(texts, pa.string()))
    sets = [values[a:b].tolist() for a, b in zip(ranges, ranges[1:])]
    assert (first, end) == (0, len(texts)) and all(s == sorted(set(s)) for s in sets)
    assert [len(s) for s in sets] == [0, 0, 0, 1, 1, 1, 1, 1, 5, 1, 0]  # six windows, of which the first and last are equal
    assert sets[3] == sets[4] and sets[6] == sets[7] and set(sets[6]) < set(sets[8])


def test_pairs_are_confirmed_with_one_intersection(spark):
    sets = spark.createDataFrame([(1, [1, 2, 3, 4]), (2, [2, 3, 4]), (3, [3, 4, 5]), (4, [3, 4, 5, 6, 7])], "doc_id long, shingles array<long>")
    pairs = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (1, 4), (1, 9)], "a long, b long")
    confirmed = _confirmed(pairs, sets, 60)
    assert sorted(map(tuple, confirmed.collect())) == [(1, 2), (3, 4)]
    assert confirmed._jdf.queryExecution().optimizedPlan().toString().count("array_intersect") == 1
