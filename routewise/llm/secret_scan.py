"""Secrets in texts: known forms, and strings that look random.

Three patterns find assignments, access keys and hexadecimal digests. Further
secrets have no fixed form; what they share is that their characters follow each
other like random draws, while identifiers follow the habits of written words. Two
first-order character models, one of random strings and one of ordinary identifiers,
are counted from labelled samples, and a string is reported if the log-likelihood
ratio per character favours the random model by a margin.

Everything is built-in column expressions; the model is one array of a fixed size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routewise.llm.shared import number_table

_KEYWORD = (
    "(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]"
    "|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"
)
_ASSIGN = _KEYWORD + """["']?\\x20*[:=]\\x20*["']?[A-Za-z0-9+/_.=-]"""
#: Kind of secret, its pattern, and what a match must also meet. In the listed order.
KINDS = {
    "assign": (f"{_ASSIGN}+", f"^{_ASSIGN}{{8,}}$"),
    "access": ("AKIA[A-Z0-9]+", ".{16,}"),
    "hex": ("[0-9a-f]{32,}", ".{32,}"),
}
RANDOM = "random"
#: Strings long enough to judge, made of the characters of keys and identifiers.
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"

_OPEN, _CLOSE, _OTHER = "\x01", "\x02", "\x03"
_CODES = 128
_SPANS = "array<struct<start:int,place:int,kind:string,stop:int,value:string>>"
#: Appending copies a list, so spans are gathered in blocks of this size.
_BLOCK = 128
_STATE = f"struct<at:int,blocks:array<{_SPANS}>,block:{_SPANS}>"


def find_spans(text: Column, pattern: str, kind: str, also: str = ".") -> Column:
    """Matches of ``pattern`` as an array of (start, place, kind, stop, value), in code points.

    Matches are fenced with two control characters, which no pattern here contains,
    so the lengths of the pieces between the fences give the places. ``place`` is that
    of the kind in the list of kinds, so sorting spans orders them by start, then kind.
    """
    fenced = text.contains(_OPEN) | text.contains(_CLOSE)
    plain = F.when(fenced, F.translate(text, _OPEN + _CLOSE, _OTHER + _OTHER)).otherwise(text)
    pieces = F.split(F.regexp_replace(plain, f"({pattern})", f"{_OPEN}$1{_CLOSE}"), _OPEN)
    place = [*KINDS, RANDOM].index(kind)

    def step(state: Column, piece: Column) -> Column:
        value, start = F.substring_index(piece, _CLOSE, 1), state["at"]
        span = F.array(F.struct(
            start.alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"),
            (start + F.length(value)).alias("stop"), value.alias("value"),
        ))
        full = F.size(state["block"]) >= _BLOCK
        before_first = F.struct(F.length(piece).alias("at"), state["blocks"].alias("blocks"), state["block"].alias("block"))
        after = F.struct(
            (start + F.length(piece) - 1).alias("at"),
            F.when(full, F.concat(state["blocks"], F.array(state["block"]))).otherwise(state["blocks"]).alias("blocks"),
            F.when(full, span).otherwise(F.concat(state["block"], span)).alias("block"),
        )
        return F.when(start < 0, before_first).otherwise(after)  # a cast would copy all blocks

    none = F.struct(F.lit(-1).alias("at"), F.array().alias("blocks"), F.array().alias("block")).cast(_STATE)
    found = F.aggregate(pieces, none, step, lambda s: F.flatten(F.concat(s["blocks"], F.array(s["block"]))))
    return F.filter(found, lambda s: s["value"].rlike(also))


def _pairs(text: Column) -> Column:
    """Codes of neighbouring characters, as places in the model."""
    codes = F.transform(F.split(text, ""), lambda c: F.least(F.ascii(c), F.lit(_CODES - 1)))
    return F.zip_with(
        F.slice(codes, 1, F.greatest(F.size(codes) - 1, F.lit(0))), F.slice(codes, 2, F.greatest(F.size(codes) - 1, F.lit(0))),
        lambda a, b: a * _CODES + b,
    )


def train_ratio(samples: DataFrame, smoothing: float = 0.5) -> list[float]:
    """Log-likelihood ratio of every character pair, random over ordinary.

    ``samples`` has ``text`` and a boolean ``is_random``; rows with a null are left out.
    The result has a fixed size, whatever the number of samples. Pairs that neither
    class shows are judged by smoothed counts; without samples every ratio is 0.
    """
    counted = (
        samples.where("text is not null and is_random is not null")
        .select("is_random", F.explode(_pairs(F.col("text"))).alias("pair"))
        .groupBy("is_random", "pair")
        .count()
    )
    counts = {True: {}, False: {}}
    for row in counted.collect():  # at most 2 * 128 * 128 rows
        counts[row["is_random"]][row["pair"]] = row["count"]
    alphabet = 65  # letters, digits and the marks of keys

    def log_probability(of: dict[int, int]) -> list[float]:
        """Of the second character after the first; rare first characters fall back on its overall share."""
        first, second = [0] * _CODES, [smoothing] * _CODES
        for pair, n in of.items():
            first[pair // _CODES] += n
            second[pair % _CODES] += n
        every, weight = sum(of.values()) + smoothing * alphabet, smoothing * alphabet
        return [
            math.log((of.get(p, 0) + weight * second[p % _CODES] / every) / (first[p // _CODES] + weight))
            for p in range(_CODES * _CODES)
        ]

    return [a - b for a, b in zip(log_probability(counts[True]), log_probability(counts[False]), strict=True)]


def randomness(text: Column, ratio: list[float]) -> Column:
    """Mean log-likelihood ratio of the character pairs of ``text``; null if it has fewer than two."""
    table = number_table(ratio)
    total = F.aggregate(_pairs(text), F.lit(0.0), lambda s, p: s + F.get(table, p))
    return F.when(F.length(text) > 1, total / (F.length(text) - 1))


#: What keys are written with: characters that replace those of base64 (plus, slash, capitals or small letters).
KEY_ALPHABETS = ("", "base64url", "letters and digits", "capitals and digits", "small letters and digits", "hexadecimal")
#: What joins words in identifiers and paths, and what rules between paragraphs are made of.
JOINTS, RULE_MARKS = ("_", "-", "/", "=", "+", ""), ("-", "=", "_", "+", "/", "-=", "=-")


def labelled_samples(docs: DataFrame, text: str = "text", documents: int = 4000) -> DataFrame:
    """Labelled strings: keys made up in several alphabets, and what people write with the same characters.

    The ordinary ones are identifiers, paths with dates and file names made of neighbouring words of a text,
    and rules of repeated marks. They come from the ``documents`` texts with the smallest hashes of their ids, the
    keys are digests of these ids, so a rerun draws the same samples.
    """
    drawn = docs.select("doc_id", F.coalesce(F.col(text), F.lit("")).alias("body"), F.xxhash64("doc_id").alias("draw"))
    drawn = drawn.orderBy("draw", F.xxhash64("body")).limit(documents)
    key = F.base64(F.unhex(F.sha2(F.concat_ws(":", "draw", "kind"), 256)))
    plain = F.regexp_replace(key, "[+/=]", "")
    keys = drawn.select("draw", F.explode(F.sequence(F.lit(0), F.lit(len(KEY_ALPHABETS) - 1))).alias("kind")).select(
        F.when(F.col("kind") == 0, key)
        .when(F.col("kind") == 1, F.translate(key, "+/=", "-_"))
        .when(F.col("kind") == 2, plain)
        .when(F.col("kind") == 3, F.upper(plain))
        .when(F.col("kind") == 4, F.lower(plain))
        .otherwise(F.sha2(F.col("draw").cast("string"), 256))
        .alias("text"),
        F.lit(True).alias("is_random"),
    )
    phrase = F.explode(F.regexp_extract_all("body", F.lit("([A-Za-z]+(?: [A-Za-z]+){2,5})"), F.lit(1)))
    phrases = drawn.select("draw", phrase.alias("phrase")).withColumn("way", F.pmod(F.xxhash64("phrase"), F.lit(1 << 20)))
    joined = F.coalesce(*[
        F.when(F.col("way") % len(JOINTS) == i, F.replace(F.initcap("phrase") if not j else F.col("phrase"), F.lit(" "), F.lit(j)))
        for i, j in enumerate(JOINTS)
    ])
    number = (F.col("way") % 97).cast("string")
    date = F.concat(F.lit("20"), F.lpad(F.col("way") % 30, 2, "0"), F.lit("/"), F.lpad(F.col("way") % 12 + 1, 2, "0"), F.lit("/"))
    shape = F.floor(F.col("way") / 64) % 5
    names = phrases.select(
        F.when(shape == 0, F.concat(date, joined)).when(shape == 1, F.concat(joined, F.lit("-"), number))
        .when(shape == 2, F.upper(joined)).otherwise(joined).alias("text"),
        F.lit(False).alias("is_random"),
    )
    rules = drawn.select(F.explode(F.lit(list(RULE_MARKS))).alias("mark")).select(
        F.repeat("mark", F.lit(30)).alias("text"), F.lit(False).alias("is_random")
    )
    return keys.unionByName(names).unionByName(rules)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def scan_secrets(docs: DataFrame, ratio: list[float], text: str = "text", margin: float = 1.0) -> DataFrame:
    """All secrets of every document.

    Returns doc_id, ``known`` (spans of the three patterns) and ``spans`` (those and the
    random strings that overlap none of them), each an array of (start, place, kind, stop,
    value) ordered by start, then by kind as listed. A null text has no spans; repeated rows give
    repeated rows; other columns are left out.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        *[find_spans(body, pattern, kind, also).alias(kind) for kind, (pattern, also) in KINDS.items()],
        find_spans(body, CANDIDATE, RANDOM).alias(RANDOM),
    )
    known = F.concat(*[F.col(kind) for kind in KINDS])
    # Access keys and digests lie within one candidate, so its value tells whether it holds one.
    free = F.filter(
        F.col(RANDOM),
        lambda s: ~s["value"].rlike("AKIA[A-Z0-9]{12}|[0-9a-f]{32}")
        & ~F.exists(F.col("assign"), lambda k: (k["start"] < s["stop"]) & (s["start"] < k["stop"]))
        & (randomness(s["value"], ratio) > margin),
    )
    return (
        found.withColumn("known", F.array_sort(known))
        .withColumn("spans", F.array_sort(F.concat(F.col("known"), free)))
        .select("doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS], "known", "spans")
    )


def span_digests(found: DataFrame) -> DataFrame:
    """Counts by known kind, a digest of the known spans, and all spans as text."""
    return found.select(
        "doc_id", *[f"n_{kind}" for kind in KINDS],
        F.sha2(_joined(F.col("known")), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"),
    )
