"""Find licence notices in documents by comparing normalised text with templates.

Each line of a text, the text as a whole, and runs of neighbouring sentences and
lines are compared with every template by the Dice coefficient of their sets of
word pairs.  Two sets whose sizes differ too much can't reach the wanted
coefficient, so a line is compared only with templates in reach of its number of
word pairs; most lines have none.  Runs are only looked for in texts with a word
that a notice can't do without.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytrail.llm.words import texts_of

_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
    "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
    "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
    "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the Software."
)
_MIT_WARRANTY = (
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
    "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR "
    "ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH "
    "THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)

#: Licence id and wording of common notices and short licence texts.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT License."),
    ("MIT", _MIT),
    ("MIT", f"{_MIT} {_MIT_WARRANTY}"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies.",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
]


def _words(text: Column) -> Column:
    """Lower-case words of letters, digits and points inside them (versions)."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?![\p{N}])", " ")
    return F.filter(F.split(plain, " "), lambda w: w != "")


def _pairs(words: Column) -> Column:
    """The distinct neighbouring pairs of an array of two words or more."""
    n = F.size(words) - 1
    return F.array_distinct(F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n), lambda a, b: F.concat_ws(" ", a, b)))


def _needed(wordings: list[list[str]], share: float) -> list[str]:
    """Words of which a text must have one to hold ``share`` of any wording's word pairs."""
    needed: set[str] = set()
    for words in wordings:
        for word in sorted(set(words), key=lambda w: (-len(w), w)):
            if sum(not {a, b} & needed for a, b in zip(words, words[1:])) < share * (len(words) - 1) - 1e-9:
                break
            needed.add(word)
    return sorted(needed)


#: Places in a text are counted in sentences, with room for this many in each line.
_LINE = 1 << 32


def _stretches(vocabulary: Column, most: int) -> Column:
    """The sentences of a text, in stretches that begin every ``most`` sentences and are twice as long."""

    def sentences(line: Column, i: Column) -> Column:
        pieces = F.split(line, r"(?<=[.!?;:])(?=\s)")
        return F.transform(pieces, lambda x, k: F.struct(((i + 1) * F.lit(_LINE) + k).alias("at"), F.concat(F.when(k == 0, "\n").otherwise(""), x).alias("piece"), _words(x).alias("words")))

    def counted(u: Column) -> Column:
        return F.struct(u["at"], u["piece"], u["words"], F.size(u["words"]).alias("n"), F.size(F.filter(u["words"], lambda w: F.array_contains(vocabulary, w))).alias("k"))

    units = F.filter(F.transform(F.flatten(F.transform(F.split("text", "\n"), sentences)), counted), lambda u: u["n"] > 0)
    # the outer transform gives the array a name, so that it is worked out once
    cut = F.transform(F.array(units), lambda us: F.when(F.size(us) > 0, F.transform(F.sequence(F.lit(1), F.size(us), F.lit(most)), lambda i: F.slice(us, i, 2 * most))).otherwise(F.array()))
    return F.flatten(cut)


def _starts(units: Column, share: float, most: int) -> Column:
    """Where runs begin in the first half of a stretch: the ``units`` from there on, and how many of them each run has.

    Runs have two or more sentences, or one in a longer line, and enough of the
    vocabulary to be a notice.  Each shared word pair begins with a word of the
    vocabulary, so a run of ``n`` pairs needs ``share * n`` of these.
    """
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("k"), F.lit(0).alias("long"), F.array().cast("array<int>").alias("found"))

    def step(x: Column, u: Column) -> Column:
        n, k, long = x["n"] + u["n"], x["k"] + u["k"], x["long"] + 1
        fits = (u["k"] > 0) & (n > 1) & (n - 1 <= most) & (k >= share * (n - 1) - 1e-9)
        return F.struct(n.alias("n"), k.alias("k"), long.alias("long"), F.when(fits, F.concat(x["found"], F.array(long))).otherwise(x["found"]).alias("found"))

    def begin(u: Column, i: Column) -> Column:
        # every sentence left has a word, so a run of more is too long
        rest = F.slice(units, i + 1, most + 1)
        return F.struct(rest.alias("units"), F.when(u["k"] > 0, F.aggregate(rest, start, step, lambda x: x["found"])).alias("ends"))

    return F.filter(F.transform(F.slice(units, 1, most), begin), lambda x: F.size(x["ends"]) > 0)


def _run(units: Column, long: Column) -> Column:
    """The run of the first ``long`` sentences."""
    part = F.slice(units, 1, long)
    first, last = F.element_at(part, 1)["at"], F.element_at(part, -1)["at"]
    line = F.floor(first / _LINE).cast("int")
    return F.struct(line.alias("line"), F.array_join(part["piece"], "").alias("notice"), F.flatten(part["words"]).alias("words"), first.alias("first"), last.alias("last"), F.lit(True).alias("run"))


def find_licenses(docs: DataFrame, at_least: float = 0.8, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """``doc_id``, ``line`` (from 1; 0 for the whole text), ``notice``, ``license`` and ``dice`` of each notice found.

    Sizes count all word pairs; a shared pair counts once however often it
    occurs.  Each line has one row, for its best template, and on a tie for the
    licence first in the alphabet.  The whole text counts where it has several
    lines.  A notice over several lines, or in a longer line, has the line where
    it begins; of those that overlap the best one counts, and none where a line
    or the whole text is a notice by itself.  Null, empty and one-word texts have no notice.  Rows with the same
    id, line and notice appear once.
    """
    known = docs.sparkSession.createDataFrame(templates or TEMPLATES, "license string, wording string")
    known = known.withColumn("words", _words(F.col("wording"))).withColumn("own_size", F.size("words") - 1).where("own_size > 0")
    wordings = [r["words"] for r in known.select("words").collect()]
    vocabulary = sorted({w for words in wordings for w in words})
    # dice = 2 * shared / (a + b) and shared <= the smaller size, so the sizes that a template can match are bounded
    reach = (2 - at_least) / at_least
    sizes = F.sequence(F.ceil(F.col("own_size") / reach - 1e-9).cast("int"), F.floor(F.col("own_size") * reach + 1e-9).cast("int"))
    share, most = at_least / 2 * (1 + 1 / reach), int(max(map(len, wordings), default=0) * reach)
    known = known.select("license", _pairs(F.col("words")).alias("own"), "own_size", F.explode(sizes).alias("size"))

    # an explode between the steps keeps Spark from working words and pairs out again wherever they are used
    def place(first: Column, last: Column) -> list[Column]:
        return [first.cast("long").alias("first"), last.cast("long").alias("last"), F.lit(False).alias("run")]

    each = F.transform(F.split("text", "\n"), lambda x, i: F.struct((i + 1).alias("line"), x.alias("notice"), _words(x).alias("words"), *place((i + 1) * F.lit(_LINE), (i + 2) * F.lit(_LINE) - 1)))
    lines = texts_of(docs).select("doc_id", "text", F.explode(F.array(each)).alias("lines"))
    words = F.flatten("lines.words")
    whole = F.array(F.struct(F.lit(0).alias("line"), F.col("text").alias("notice"), words.alias("words"), *place(F.lit(0), F.lit((1 << 63) - 1))))
    runs = F.when(F.arrays_overlap(words, F.array(*map(F.lit, _needed(wordings, share)))), _stretches(F.array(*map(F.lit, vocabulary)), most)).otherwise(F.array())
    own = F.transform(F.when(F.size("lines") > 1, F.concat("lines", whole)).otherwise(F.col("lines")), lambda x: F.struct(x.alias("part"), F.lit(None).alias("units")))
    parts = lines.select("doc_id", F.explode(F.concat(own, F.transform(runs, lambda x: F.struct(F.lit(None).alias("part"), x.alias("units"))))).alias("x"))
    # the runs of a text can be thousands of times as large as the text, so they are put together for one start at a time
    parts = parts.select("doc_id", "x.part", F.explode_outer(_starts(F.col("x.units"), share, most)).alias("start"))
    found = F.when(F.col("part").isNotNull(), F.array("part")).otherwise(F.transform("start.ends", lambda long: _run(F.col("start.units"), long)))
    parts = parts.select("doc_id", F.explode(found).alias("part"))
    parts = parts.select("doc_id", "part.*", (F.size("part.words") - 1).alias("size")).where("size > 0")
    # k different words make at most k * k different pairs, and this many pairs must be shared
    least = share * F.col("size")
    common = F.size(F.array_intersect("words", F.array(*map(F.lit, vocabulary))))
    parts = parts.where(common * common >= least - 1e-9)
    parts = parts.select("doc_id", "line", "notice", "first", "last", "run", "size", F.explode(F.array(_pairs(F.col("words")))).alias("pairs"))
    # the templates are a short list that the caller gives, so they fit into every task
    near = parts.join(F.broadcast(known), "size").withColumn("shared", F.size(F.array_intersect("pairs", "own")))
    near = near.withColumn("dice", 2 * F.col("shared") / (F.col("size") + F.col("own_size"))).where(F.col("dice") >= at_least)
    near = near.withColumn("notice", F.when(F.col("run"), F.regexp_replace("notice", r"^\s+|\s+$", "")).otherwise(F.col("notice")))
    best = F.min_by("license", F.struct(-F.col("dice"), F.col("license")))
    found = near.groupBy("doc_id", "line", "notice", "first", "last", "run").agg(best.alias("license"), F.max("dice").alias("dice"))
    row = F.struct("run", (-F.col("dice")).alias("order"), "first", "last", "line", "notice", "license", "dice")
    ranked = found.groupBy("doc_id").agg(F.array_sort(F.collect_list(row)).alias("rows"))

    def choose(kept: Column, x: Column) -> Column:
        taken = x["run"] & F.exists(kept, lambda y: (y["first"] <= x["last"]) & (y["last"] >= x["first"]))
        return F.when(taken, kept).otherwise(F.concat(kept, F.array(x)))

    chosen = F.aggregate("rows", F.slice("rows", 1, 0), choose)
    return ranked.select("doc_id", F.explode(chosen).alias("x")).select("doc_id", "x.line", "x.notice", "x.license", "x.dice")
