"""Secret spans against Python's regular expressions. All texts, keys and passwords are made up for the tests."""

from __future__ import annotations

import random
import re

from routewise.llm import secret_scan

ASSIGN = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def brute(text: str, ratio: list[float], margin: float = 1.0) -> str:
    known = [(m.start(), 0, "assign", m.end()) for m in re.finditer(ASSIGN, text, re.I | re.A) if len(m[1]) >= 8]
    known += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    known += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    free = []
    for m in re.finditer("[A-Za-z0-9+/_=-]{20,}", text):
        pairs = [ratio[ord(a) * 128 + ord(b)] for a, b in zip(m[0], m[0][1:])]
        if sum(pairs) / len(pairs) > margin and not any(k[0] < m.end() and m.start() < k[3] for k in known):
            free.append((m.start(), 3, "random", m.end()))
    return ",".join(f"{kind}:{start}:{stop}" for start, _, kind, stop in sorted(known + free))


def test_spans_equal_regular_expressions_in_texts_of_any_length(spark):
    rng = random.Random(11)

    def draw(letters: str, n: int) -> str:
        return "".join(rng.choices(letters, k=n))

    def piece() -> str:
        return rng.choice([
            lambda: draw("0123456789abcdef", rng.choice([31, 32, 40])),
            lambda: "AKIA" + draw("ABCDEFGH0123", rng.choice([11, 12, 20])),
            lambda: rng.choice(["Password", "api_key", "TOKEN"]) + rng.choice(["=", ": '", '" = ']) + draw(LETTERS, rng.choice([7, 8, 30])),
            lambda: draw(LETTERS, rng.choice([19, 20, 44])),
            lambda: "the_quick_brown_fox_jumps", lambda: "\U0001f600 plain words\n", lambda: "",
        ])()

    samples = [(draw(LETTERS, 40), True) for _ in range(300)] + [("the_quick_brown_fox_jumps_over_lazy_dogs", False)] * 300
    ratio = secret_scan.train_ratio(spark.createDataFrame(samples, "text string, is_random boolean"))
    texts = [rng.choice(["", " ", "-"]).join(piece() for _ in range(rng.randint(0, 12))) for _ in range(300)]
    texts += [" ".join(piece() for _ in range(n)) for n in (127 * 7, 2000)]  # more spans than one block holds
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in secret_scan.span_digests(secret_scan.scan_secrets(docs, ratio)).collect()}
    for i, text in enumerate(texts):
        assert got[i] == brute(text, ratio), text[:500]


def test_a_text_full_of_digests(spark):
    text = " ".join(f"{i:040x}" for i in range(5_000))
    found = secret_scan.scan_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"), [0.0] * 128 * 128).first()
    assert found.n_hex == 5_000 and [s.start for s in found.known] == list(range(0, 5_000 * 41, 41))
