"""License notices in texts, found by MinHash bands and confirmed by containment.

Texts and license templates become sequences of five-word shingles. A window about as
long as a template slides over the text; one MinHash value of the window is one band,
and a band that equals the template's retrieves it. Enough bands are used that a window
holding four fifths of a template is retrieved with a probability of at least 0.9999,
at the worst offset between two windows. The share of the template's shingles that the
window really holds then decides.

A band can only be equal where the window holds the one shingle that gives the
template's value. So windows are formed only in texts that hold such a shingle.

A notice of fewer than five words is one shingle of its own length. It is in a text or not,
so it is looked for as a whole.

Whole licenses are found by their paragraphs, so a later part of one is enough. A paragraph
that several licenses share is reported for each of them.
"""

from __future__ import annotations

import json
import math
import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm.shared import number_table

SHINGLE_WORDS = 5
#: Paragraphs of a license with fewer words, such as headings, go with the next one.
PARAGRAPH_WORDS = 20

#: Short notices and the opening statements of common public licenses.
LICENSE_TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ],
    "LGPL-2.1": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) "
        "any later version.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "All rights reserved": ["All rights reserved."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License."],
}


def license_paragraphs() -> dict[str, list[str]]:
    """The paragraphs of the license texts that come with this package."""
    found: dict[str, list[str]] = {}
    for file in resources.files(__package__).joinpath("license_texts").iterdir():
        parts = [""]
        for paragraph in re.split(r"\n\s*\n", file.read_text(encoding="utf-8")):
            parts[-1] += f" {paragraph}"
            if len(parts[-1].split()) >= PARAGRAPH_WORDS:
                parts.append("")
        if parts[-1] and len(parts) > 1:  # a short end goes with the paragraph before
            parts[-2] += parts[-1]
        found[file.name.removesuffix(".txt")] = parts[:-1]
    return found


def all_templates() -> dict[str, list[str]]:
    """The notices and the paragraphs of all known licenses."""
    paragraphs = license_paragraphs()
    return {name: LICENSE_TEMPLATES.get(name, []) + paragraphs.get(name, []) for name in sorted({*LICENSE_TEMPLATES, *paragraphs})}


def band_count(containment: float, missed: float = 1e-4) -> int:
    """Bands needed so that a window at the worst offset is retrieved with probability 1 - ``missed``.

    Windows are as long as the template and lie a quarter of it apart, so the best one is off
    by an eighth at most and holds at least ``containment`` less an eighth of the template.
    """
    held = containment - 1 / 8
    return math.ceil(math.log(missed) / math.log(1 - held / (2 - held)))


def word_array(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{N}]+"), "")


def shingles(words: Column) -> Column:
    """Hashes of all five-word runs in order; empty for fewer words."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(1)))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS)))
    return F.when(F.size(words) >= SHINGLE_WORDS, hashes).otherwise(F.array().cast("array<bigint>"))


def _band(hashes: Column, band: int) -> Column:
    """The least shingle of a window under the band's order, with that shingle."""
    return F.array_min(F.transform(hashes, lambda h: F.struct(F.xxhash64(h, F.lit(band)).alias("value"), h.alias("shingle"))))


def template_table(spark: SparkSession, templates: dict[str, list[str]], bands: int) -> DataFrame:
    """One row for each template text with a word: its words, its shingles and the shingle that gives each band."""
    rows = [(name, text) for name, texts in templates.items() for text in texts]
    return (
        spark.createDataFrame(rows, "license string, notice string")
        .withColumn("words", word_array(F.col("notice")))
        .where(F.size("words") > 0)
        .withColumn("template", F.array_distinct(shingles(F.col("words"))))
        .withColumn("keys", F.array(*[_band(F.col("template"), b)["shingle"] for b in range(bands)]))
    )


def _whole_notice(license: str, words: list[str], text: Column) -> Column:
    """The first place of a short notice in a text whose words stand between single blanks."""
    at = F.locate(f" {' '.join(words)} ", text)
    before = F.substring(text, F.lit(1), at)
    first_word = F.length(before) - F.length(F.replace(before, F.lit(" "), F.lit("")))
    return F.when(at > 0, F.struct(F.lit(license).alias("license"), F.lit(1.0).alias("containment"), first_word.alias("first_word")))


def _windows(known: Column, hashes: Column, bands: int, containment: float) -> Column:
    """Matches of one template: retrieve windows by their bands, then measure containment."""
    length = F.size(known["template"])
    step = F.greatest(F.floor(length / 4).cast("int"), F.lit(1))
    starts = F.sequence(F.lit(1), F.greatest(F.size(hashes), F.lit(1)), step)

    def retrieved(start: Column) -> Column:
        window = F.slice(hashes, start, length)

        def equal(band: Column) -> Column:
            return F.array_min(F.transform(window, lambda h: F.xxhash64(h, band))) == F.xxhash64(F.get(known["keys"], band), band)

        return F.arrays_overlap(window, known["keys"]) & F.exists(F.sequence(F.lit(0), F.lit(bands - 1)), equal)

    def measured(start: Column) -> Column:
        low = F.greatest(start - step, F.lit(1))
        held = F.size(F.array_intersect(F.slice(hashes, low, length + 2 * step), known["template"]))
        return F.struct(known["license"].alias("license"), (held / length).alias("containment"), start.alias("first_word"))

    return F.filter(F.transform(F.filter(starts, retrieved), measured), lambda m: m["containment"] >= containment)


def scan_licenses(
    docs: DataFrame, templates: dict[str, list[str]] | None = None, containment: float = 0.8, text: str = "text"
) -> DataFrame:
    """Licenses of which a text holds a notice or a paragraph to at least ``containment``.

    Returns one row per document: doc_id and ``licenses``, an array of (license,
    containment, first_word) ordered by name, with the best match of each license. It is
    empty for a null text. Other columns are left out.
    """
    bands = band_count(containment)
    known = template_table(docs.sparkSession, all_templates() if templates is None else templates, bands).collect()  # the templates only
    matches = "array<struct<license:string,containment:double,first_word:int>>"
    none = F.array().cast(matches)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), word_array(F.col(text)).alias("words"))
    rows = rows.select("doc_id", shingles(F.col("words")).alias("hashes"), F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")).alias("plain"))
    short = [_whole_notice(row["license"], row["words"], F.col("plain")) for row in known if len(row["words"]) < SHINGLE_WORDS]
    long = [{k: row[k] for k in ("license", "template", "keys")} for row in known if len(row["words"]) >= SHINGLE_WORDS]
    found = F.filter(F.array(*short), lambda m: m.isNotNull()).cast(matches) if short else none
    if long:
        # Spark parses the constant once, when it plans the query.
        table = F.from_json(F.lit(json.dumps(long)), "array<struct<license:string,template:array<bigint>,keys:array<bigint>>>")
        keys = number_table(sorted({key for row in long for key in row["keys"]}), "bigint")
        near = F.filter(table, lambda t: F.arrays_overlap(t["keys"], F.col("hashes")))
        inside = F.flatten(F.transform(near, lambda t: _windows(t, F.col("hashes"), bands, containment))).cast(matches)
        found = F.concat(found, F.when(F.arrays_overlap("hashes", keys), inside).otherwise(none))
    scanned = rows.select("doc_id", found.alias("found"))

    def best(name: Column) -> Column:
        """Of the matches of one license the best, the first of equals."""
        own = F.filter("found", lambda m: m["license"] == name)
        top = F.array_min(F.transform(own, lambda m: F.struct((-m["containment"]).alias("c"), m["first_word"].alias("w"))))
        return F.struct(name.alias("license"), (-top["c"]).alias("containment"), top["w"].alias("first_word"))

    names = F.array_sort(F.array_distinct(F.transform("found", lambda m: m["license"])))
    return scanned.select("doc_id", F.transform(names, best).cast(matches).alias("licenses"))
