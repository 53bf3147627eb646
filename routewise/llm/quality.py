"""Quality rules with line frequencies across the documents of a host.

Page furniture repeats on many pages of one host. Lines are normalised and hashed,
each document counts once for each of its lines, and a line found in more documents
of a host than the limits allow is removed there, except from the document with the
lowest id that holds it. Documents that lose most of their words this way are
rejected, as are documents that fail the basic length and repetition rules.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routewise.llm.shared import TEXT_BATCH_BYTES, SharedTables
from routewise.llm.wordhash import IS_WORD, text_bytes, text_slices, window_hashes, word_hashes

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
#: White space as the words see it: blank and the controls 9 to 13.
BLANK = "[\\x20\\x09-\\x0D]"

STATISTICS = (
    "row_key long, doc_id long, host string, n_words long, word_chars long, n_symbols long, "
    "n_dup_lines long, n_repeat_words long"
)


@dataclass(frozen=True)
class QualityLimits:
    """Limits of the rules. A line must break both line limits to be removed."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 10
    max_line_share: float = 0.01
    min_words_left: float = 0.2


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeated_words(words: np.ndarray, at: np.ndarray, size: int = 3) -> np.ndarray:
    """For each text, how many words lie in a window of ``size`` words found twice or more."""
    n_texts = len(at) - 1
    text_of = np.repeat(np.arange(n_texts), np.diff(at))
    grams = window_hashes(words, size)
    whole = text_of[: len(grams)] == text_of[size - 1 :] if len(grams) else np.zeros(0, bool)
    place = np.flatnonzero(whole)
    order = np.lexsort((grams[place], text_of[place]))
    ranked, owner = grams[place][order], text_of[place][order]
    same = (ranked[1:] == ranked[:-1]) & (owner[1:] == owner[:-1])
    twice = np.zeros(len(place), bool)
    twice[1:] |= same
    twice[:-1] |= same
    covered = np.zeros(len(words), bool)
    for i in range(size):
        covered[place[order[twice]] + i] = True
    return np.bincount(text_of[covered], minlength=n_texts)


def _duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS.encode(), np.uint8))
_STARTS_CHAR = (np.arange(256) & 0xC0) != 0x80


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        raw, offsets = text_bytes(batch.column("text"))
        for i, j in text_slices(offsets):
            part, ends = raw[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
            words, at = word_hashes(part, ends, lower=False)
            texts = batch.column("text").slice(i, j - i).to_pylist()
            counts = [
                np.diff(at), _sums(IS_WORD[part] & _STARTS_CHAR[part], ends), _sums(_IS_SYMBOL[part], ends),
                np.array([_duplicate_lines(t or "") for t in texts], np.int64), _repeated_words(words, at),
            ]
            keys = [batch.column(k).slice(i, j - i) for k in ("row_key", "doc_id", "host")]
            yield pa.RecordBatch.from_arrays(
                keys + [pa.array(c.astype(np.int64)) for c in counts],
                names=["row_key", "doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
            )


def _row_key(doc_id: Column, text: Column) -> Column:
    return F.xxhash64(doc_id.cast("long"), text)


def line_key(line: Column) -> Column:
    """Hash of a line as rules compare it: lower case, digits alike, white space collapsed."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(line), "[1-9]", "0"), f"{BLANK}+", " ")
    return F.xxhash64(F.trim(plain))


def _word_count(line: Column) -> Column:
    return F.size(F.split(F.trim(F.regexp_replace(line, f"{BLANK}+", " ")), " "))


def text_lines(docs: DataFrame, host: str) -> DataFrame:
    """One row for each distinct line with a word of each document, with the words it holds there."""
    lines = docs.select(
        _row_key(F.col("doc_id"), F.col("text")).alias("row_key"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
        F.explode(F.split("text", "\n")).alias("line"),
    ).where(F.col("line").rlike("[^\\x20\\x09-\\x0D]"))
    return lines.select("row_key", "doc_id", "host", line_key(F.col("line")).alias("line"), _word_count(F.col("line")).alias("words"))


def frequent_lines(lines: DataFrame, hosts: DataFrame, limits: QualityLimits) -> DataFrame:
    """Lines above both limits: (host, line, keeper), the keeper being the lowest document id.

    ``lines`` holds each line of a document once; ``hosts`` has the documents per host.
    """
    counted = lines.groupBy("host", "line").agg(F.count("*").alias("documents"), F.min("doc_id").alias("keeper"))
    counted = counted.where(F.col("documents") > limits.max_line_documents)
    return counted.join(hosts, "host").where(
        F.col("documents") > F.col("host_documents") * F.lit(limits.max_line_share)
    ).select("host", "line", "keeper")


def judge_documents(docs: DataFrame, tables: SharedTables, host: str = "source", limits: QualityLimits | None = None) -> DataFrame:
    """Statistics and verdict for every document.

    Returns row_key, doc_id, host, the counts of ``STATISTICS``, base_failed,
    removed_words (words in removed lines), removed_lines (their keys) and kept. A null
    text has no words and fails; a null host is a host of its own; rows equal in id and
    text get equal verdicts; other columns are left out.
    """
    limits = limits or QualityLimits()
    statistics = tables.write(
        docs.select(
            _row_key(F.col("doc_id"), F.col("text")).alias("row_key"), F.col("doc_id").cast("long").alias("doc_id"),
            F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), "text",
        ).mapInArrow(_statistics, STATISTICS),
        TEXT_BATCH_BYTES,
    )
    lines = tables.write(
        text_lines(docs, host).groupBy("row_key", "doc_id", "host", "line").agg(F.sum("words").alias("words"))
    )
    copies = statistics.groupBy("row_key", "host").agg(F.count("*").alias("copies"))  # a repeated row counts once
    hosts = copies.groupBy("host").agg(F.count("*").alias("host_documents"))
    frequent = frequent_lines(lines, hosts, limits)
    removed = (
        lines.join(frequent, ["host", "line"])
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("row_key", "host")
        .agg(F.sum("words").alias("words"), F.collect_list("line").alias("removed_lines"))
        .join(copies, ["row_key", "host"])
        .select("row_key", "host", F.expr("words div copies").alias("removed_words"), "removed_lines")
    )
    base_failed = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words")
    )
    depleted = F.col("n_words") - F.col("removed_words") < F.lit(limits.min_words_left) * F.col("n_words")
    return (
        statistics.join(removed, ["row_key", "host"], "left")
        .withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & ~depleted)
    )


def clean_documents(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The kept documents with their columns, frequent lines taken out of ``text``."""
    kept = verdicts.where("kept").select("row_key", "removed_lines").dropDuplicates(["row_key"])
    rows = docs.select(F.struct(*docs.columns).alias("row"), _row_key(F.col("doc_id"), F.col("text")).alias("row_key"))
    lines = F.filter(F.split("row.text", "\n"), lambda line: ~F.array_contains(F.col("removed_lines"), line_key(line)))
    text = F.when(F.col("removed_lines").isNull(), F.col("row.text")).otherwise(F.array_join(lines, "\n"))
    return rows.join(kept, "row_key").select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
