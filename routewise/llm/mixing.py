"""Mix documents to target shares of domains with soft membership.

A naive Bayes classifier, counted from a labelled table, gives each document a
probability for each domain. A document then adds to all domains at once: its tokens
times its rate times these probabilities. Rates start at one and are fitted by projected
gradient descent on the squared gap between the expected domain totals and the targets,
so they stay as even as the targets allow, and none is negative.

A step changes every rate by a function of the document's probabilities and one small
vector for the whole corpus. Rates therefore follow from the list of these vectors.
Documents with equal probabilities are summed up first, a round costs one aggregation of
these sums, and nothing per document is kept between rounds.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routewise.llm.shared import SharedTables, number_table

log = logging.getLogger(__name__)

#: A word counts if its share of documents differs by so many standard errors, and by this
#: factor. Many common words, a little more frequent in one domain, would else outvote the few that tell.
MIN_SIGNIFICANCE, MIN_LIFT = 7.5, 24.0
#: Probabilities are rounded, so documents fall into few kinds when rates are fitted.
PROBABILITY_DIGITS = 3


@dataclass(frozen=True)
class DomainModel:
    """Log odds of each domain: a constant, one weight for each word of the lexicon, and one for holding no word that speaks for it."""

    domains: list[str]
    priors: list[float]
    lexicon: list[int]
    weights: list[list[float]]
    absent: list[float]


def word_array(text: Column) -> Column:
    """Words of a text in lower case, without punctuation marks; blanks and the controls 9 to 13 part them."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[\\x20\\x09-\\x0D.,;:?!()\"']+"), "")


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _told(words: Column, lexicon: list[int]) -> Column:
    """Places in the lexicon, from 0 on, of the words that a text holds."""
    table = number_table(lexicon, "bigint")
    return F.transform(F.array_intersect(table, _hashes(words)), lambda word: F.array_position(table, word).cast("int") - 1)


def _speaks(weights: list[float]) -> Column:
    """Whether a word in ``told`` has a positive weight."""
    return F.arrays_overlap("told", number_table([at for at, w in enumerate(weights) if w > 0], "int"))


def train_domains(docs: DataFrame, labels: DataFrame, sample: int = 10_000) -> DomainModel:
    """Fit the classifier on labelled documents.

    ``labels`` has doc_id and domain; at most ``sample`` of its rows are used, those with
    the smallest hashes. Labels without a document or a domain are left out. A word weighs
    in only if its share of documents differs between a domain and the rest by a wide
    margin and by more than chance explains. Most documents hold no word that speaks for a
    rare domain; that they don't is counted as evidence too.
    """
    chosen = labels.where("domain is not null and doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    labelled = docs.join(F.broadcast(chosen.select("doc_id", "domain")), "doc_id")  # ``sample`` rows at most
    size = {r["domain"]: r["count"] for r in labelled.groupBy("domain").count().collect()}
    domains, every = sorted(size), sum(size.values())
    if len(domains) < 2:
        return DomainModel(domains, [0.0] * len(domains), [], [[] for _ in domains], [0.0] * len(domains))
    words = labelled.select("domain", F.explode(F.array_distinct(_hashes(word_array(F.col("text"))))).alias("word"))
    found = words.groupBy("word").agg(F.count("*").alias("all"), *[F.count_if(F.col("domain") == d).alias(f"in_{i}") for i, d in enumerate(domains)])
    ratios, margins = [], []
    for i, d in enumerate(domains):
        own, rest = size[d], every - size[d]
        inside, outside = F.col(f"in_{i}"), F.col("all") - F.col(f"in_{i}")
        share = F.col("all") / every
        error = F.sqrt(share * (1 - share) * (1 / own + 1 / rest))
        margins.append(F.when(error > 0, F.abs(inside / own - outside / rest) / error).otherwise(0.0))
        ratios.append(F.log((inside + 0.5) / (own + 1)) - F.log((outside + 0.5) / (rest + 1)))
    telling = [
        F.when((m > MIN_SIGNIFICANCE) & (F.abs(r) >= F.log(F.lit(MIN_LIFT))), r).otherwise(0.0).alias(f"w_{i}")
        for i, (r, m) in enumerate(zip(ratios, margins, strict=True))
    ]
    chosen_words = (
        found.select("word", *telling).where(" or ".join(f"w_{i} <> 0" for i in range(len(domains)))).orderBy("word").collect()
    )
    lexicon, weights = [r["word"] for r in chosen_words], [[r[f"w_{i}"] for r in chosen_words] for i in range(len(domains))]
    told = labelled.select("domain", _told(word_array(F.col("text")), lexicon).alias("told"))
    without = {r["domain"]: r for r in told.groupBy("domain").agg(*[F.count_if(~_speaks(w)).alias(f"no_{i}") for i, w in enumerate(weights)]).collect()}
    absent = []
    for i, d in enumerate(domains):
        own, rest = without[d][f"no_{i}"], sum(without[e][f"no_{i}"] for e in domains if e != d)
        absent.append(math.log((own + 0.5) / (size[d] + 1)) - math.log((rest + 0.5) / (every - size[d] + 1)))
    return DomainModel(domains, [math.log(size[d] / every) for d in domains], lexicon, weights, absent)


def domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Tokens (words) and domain probabilities of each document: (doc_id, row_key, tokens, posteriors)."""
    words = docs.select(
        F.col("doc_id"), F.xxhash64("doc_id", "text").alias("row_key"), word_array(F.col("text")).alias("words")
    )
    told = words.select("doc_id", "row_key", F.size("words").cast("long").alias("tokens"), _told(F.col("words"), model.lexicon).alias("told"))

    def score(prior: float, weights: list[float], absent: float) -> Column:
        table = number_table(weights)
        start = F.when(_speaks(weights), F.lit(prior)).otherwise(F.lit(prior + absent))
        return F.aggregate("told", start, lambda total, at: total + F.get(table, at))

    scores = [score(*of_domain) for of_domain in zip(model.priors, model.weights, model.absent, strict=True)]
    scored = told.select("doc_id", "row_key", "tokens", F.array(*scores).alias("scores"))
    likely = F.transform("scores", lambda s: F.exp(s - F.array_max("scores")))
    shares = scored.select("doc_id", "row_key", "tokens", likely.alias("likely"))
    total = F.aggregate("likely", F.lit(0.0), lambda a, b: a + b)
    return shares.withColumn("total", total).select(
        "doc_id", "row_key", "tokens", F.transform("likely", lambda x: F.round(x / F.col("total"), PROBABILITY_DIGITS)).alias("posteriors")
    )


def _rates(steps: list[list[float]]) -> Column:
    """Rates after the given gradient steps, each projected on the numbers from 0 on."""
    if not steps:
        return F.lit(1.0)
    flat = number_table([x for step in steps for x in step])
    width = len(steps[0])

    def apply(rate: Column, at: Column) -> Column:
        change = sum(
            (F.get("posteriors", F.lit(d)) * F.get(flat, at * width + d) for d in range(1, width)),
            F.get("posteriors", F.lit(0)) * F.get(flat, at * width),
        )
        return F.greatest(rate - change, F.lit(0.0))

    return F.aggregate(F.sequence(F.lit(0), F.lit(len(steps) - 1)), F.lit(1.0), apply)


def fit_rates(
    documents: DataFrame, model: DomainModel, targets: dict[str, float], tables: SharedTables,
    total_tokens: float | None = None, tolerance: float = 0.002,
) -> Column:
    """Rates for ``documents`` (tokens, posteriors) whose expected domain totals match the targets.

    ``targets`` are shares, scaled to one; a domain without a target gets none.
    ``total_tokens`` defaults to the tokens there are. Stops once every domain is within
    ``tolerance`` of the total, or once a step takes less than a hundredth off the sum of squared gaps: targets
    that no rates reach, such as for a domain without documents, are met as closely as that. The gaps left are logged.
    """
    width = len(model.domains)
    wanted = [max(targets.get(d, 0.0), 0.0) for d in model.domains]
    scale = sum(wanted)
    if not width or not scale:
        return F.lit(1.0)
    kinds = tables.write(documents.groupBy("posteriors").agg(F.sum("tokens").alias("tokens")).coalesce(8))
    steps: list[list[float]] = []
    natural: list[float] = []
    squares = float("inf")
    while True:
        expected = kinds.select(F.col("tokens").alias("t"), "posteriors", _rates(steps).alias("rate")).agg(
            F.sum("t"), *[F.sum(F.col("t") * F.col("rate") * F.get("posteriors", F.lit(d))) for d in range(width)]
        ).first()
        if not expected[0]:
            return F.lit(1.0)
        now = [x / expected[0] for x in expected[1:]]
        natural = natural or now
        budget = (total_tokens or expected[0]) / expected[0]
        gap = [n - budget * w / scale for n, w in zip(now, wanted, strict=True)]
        before, squares = squares, sum(g * g for g in gap)
        if max(map(abs, gap)) <= tolerance or squares > 0.99 * before:
            log.info("domain mix after %d steps: %s", len(steps), {d: round(g, 4) for d, g in zip(model.domains, gap, strict=True)})
            return _rates(steps)
        # In units of the domains' own sizes the largest curvature is 1, so a full step converges.
        steps.append([g / n if n > 0 else 0.0 for g, n in zip(gap, natural, strict=True)])


def mix_documents(
    docs: DataFrame, labels: DataFrame, targets: dict[str, float], tables: SharedTables, total_tokens: float | None = None
) -> DataFrame:
    """How often each document goes into the mix.

    Returns one row per document: doc_id, row_key, tokens, ``domains`` (name to probability),
    ``rate`` and ``copies``, the rate rounded up or down by the document's hash such that the
    expected number is the rate. A null text has no tokens. With no usable labels every rate
    is 1.
    """
    model = train_domains(docs, labels)
    scored = tables.write(domain_posteriors(docs, model))
    chance = F.pmod(F.xxhash64("row_key", F.lit("mix")), F.lit(1 << 20)) / (1 << 20)
    names = F.lit(model.domains) if model.domains else F.array().cast("array<string>")
    return scored.withColumn("rate", fit_rates(scored, model, targets, tables, total_tokens)).select(
        "doc_id", "row_key", "tokens", F.map_from_arrays(names, "posteriors").alias("domains"), "rate",
        F.floor(F.col("rate") + chance).cast("int").alias("copies"),
    )


def take_mix(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents of the mix with their columns, each as often as ``copies`` says."""
    copies = mixed.where("copies > 0").select("row_key", "copies").distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", "text").alias("row_key")).join(copies, "row_key")
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*[F.col("row")[c].alias(c) for c in docs.columns])
