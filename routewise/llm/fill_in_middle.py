"""Fill-in-the-middle examples: texts cut at two tokens and written in another order.

A text is a row of tokens, each white space with the word after it. The cuts are given as
numbers of tokens, the text is cut at code points. An indexable skip list leads from one to
the other: every link of a lane says how many tokens and how many code points it passes, and
the way down from the highest lane adds them up until the wanted token is reached exactly.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Links of a lane that one link of the next lane passes.
STRIDE = 8


class SkipList:
    """Tokens by their code points, found by number in logarithmic time."""

    def __init__(self, chars: np.ndarray, stride: int = STRIDE):
        self.stride = stride
        self.lanes = [(np.ones(len(chars), np.int64), np.asarray(chars, np.int64))]
        while len(self.lanes[-1][0]) > stride:
            towers = np.arange(0, len(self.lanes[-1][0]), stride)
            self.lanes.append(tuple(np.add.reduceat(widths, towers) for widths in self.lanes[-1]))

    def __len__(self) -> int:
        return int(self.lanes[-1][0].sum())

    def chars_before(self, rank: int) -> int:
        """Code points of the first ``rank`` tokens."""
        link = units = points = 0
        for tokens, chars in reversed(self.lanes):
            while link < len(tokens) and units + tokens[link] <= rank:
                units += int(tokens[link])
                points += int(chars[link])
                link += 1
            link *= self.stride
        return points


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in ("n", "cut", "reach")]))
def _cuts(text: pd.Series, low: pd.Series, high: pd.Series) -> pd.DataFrame:
    """Tokens of each text, and the code points before two cuts drawn from two random numbers."""
    rows = []
    for whole, a, b in zip(text, low, high, strict=True):
        tokens = SkipList(np.fromiter(map(len, TOKEN.findall(whole)), np.int64))
        n = len(tokens)
        first, last = sorted((a % (n + 1), b % (n + 1)))
        rows.append((n, tokens.chars_before(first), tokens.chars_before(last)))
    return pd.DataFrame(rows, columns=["n", "cut", "reach"])


def _draw(seed: int, group: int) -> Column:
    """A number below 2**32 for each document: one group of eight digits of a digest of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * group + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Turn ``percent`` of the documents into fill-in-the-middle examples.

    Returns ``doc_id``, ``n`` (tokens), ``form``, ``prefix_chars`` and ``middle_chars`` (code points,
    null for ``plain``) and ``output``. ``psm`` texts hold prefix, suffix and middle in this order, each after
    its mark; ``spm`` texts begin with the suffix. A text that is empty, null or holds a mark itself stays
    ``plain``, as do those not drawn. The draw depends on seed and id alone, so equal rows give
    equal results. Other columns are passed over.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), *[_draw(seed, i).alias(f"h{i + 1}") for i in range(4)])
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = (
        F.when((F.col("text") == "") | marked | (F.col("h3") % 100 >= percent), "plain")
        .when(F.col("h4") % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    cut = docs.withColumn("at", _cuts("text", "h1", "h2")).withColumn("form", form)
    start, reach = F.col("at.cut").cast("int"), F.col("at.reach").cast("int")
    prefix = F.substring("text", F.lit(1), start)
    middle = F.substring("text", start + 1, reach - start)
    suffix = F.substring("text", reach + 1, F.length("text"))
    output = (
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    drawn = F.col("form") != "plain"
    return cut.select(
        "doc_id",
        F.col("at.n").alias("n"),
        "form",
        F.when(drawn, F.col("at.cut")).alias("prefix_chars"),
        F.when(drawn, F.col("at.reach") - F.col("at.cut")).alias("middle_chars"),
        output.alias("output"),
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text that an example was made of. No part holds a mark, so the first of each kind is the right one."""
    after = lambda mark: F.substring(output, F.instr(output, mark) + len(mark), F.length(output))
    until = lambda text, mark: F.substring(text, F.lit(1), F.instr(text, mark) - 1)
    middle = after(MIDDLE)
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(until(after(PREFIX), SUFFIX), middle, until(after(SUFFIX), MIDDLE)))
        .otherwise(F.concat(until(after(PREFIX), MIDDLE), middle, until(after(SUFFIX), PREFIX)))
    )
