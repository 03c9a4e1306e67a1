"""Licence notices against a plain-Python Dice coefficient."""

from __future__ import annotations

import re
import textwrap

from pyspark.sql import functions as F

from paytrail.llm.licenses import TEMPLATES, _starts, _stretches, find_licenses
from tests.llm.support import ODD_TEXTS, documents


def pairs(text: str) -> list[tuple[str, str]]:
    words = [w for w in re.sub(r"[^\w.]+|_|\.(?!\d)", " ", text.lower()).split(" ") if w]
    return list(zip(words, words[1:]))


def dice(a: str, b: str) -> float:
    x, y = pairs(a), pairs(b)
    return 2 * len(set(x) & set(y)) / (len(x) + len(y)) if x and y else 0


def test_every_template_and_near_ones(spark):
    texts = [w for _, w in TEMPLATES]
    texts += ["first line\n** Licensed under the apache license version 2.0 **\nlast", texts[2].replace(". ", ".\n").replace("free of charge", "without charge"), "Licensed to nobody under no licence at all"]
    texts += ["all all all all all all all all all", None] + ODD_TEXTS[:12]
    wanted = {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        for k, line in [*enumerate(lines, 1), *([(0, text)] if len(lines) > 1 else [])]:
            found = [(-dice(line, w), name) for name, w in TEMPLATES if dice(line, w) >= 0.8]
            if found:
                wanted[i, k] = min(found)
    got = {(r.doc_id, r.line): (-r.dice, r.license) for r in find_licenses(documents(spark, texts)).collect()}
    assert got == wanted and len(TEMPLATES) + 2 <= len(wanted)


def test_notices_over_several_lines_and_inside_a_line(spark):
    full = next(w for _, w in TEMPLATES if "WARRANTY OF ANY KIND" in w)
    code = "\n".join(f"value_{i} = compute(value_{i - 1})" for i in range(1, 60))
    header = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version."
    texts = [
        f"import os\n\n{header}\n\n{code}",
        "Our tool sorts long lists of names in no time. Released under the MIT License. Write to us if it fails on yours!",
        "MIT License\n\nCopyright (c) 2020 Some Body\n\n" + "\n".join(textwrap.wrap(full, 78)),
        code,
    ]
    got = {(r.doc_id, r.line, r.license): r.notice for r in find_licenses(documents(spark, texts)).collect()}
    assert set(got) == {(0, 3, "GPL-3.0"), (1, 1, "MIT"), (2, 0, "MIT")}
    assert got[0, 3, "GPL-3.0"] == header and got[1, 1, "MIT"] == "Released under the MIT License."


def test_runs_of_a_text_are_not_held_at_once(spark):
    # made up for the test: short lines with words of a licence, where runs begin at each line
    lines, most = ["the", "software", "is", "any"] * 100, 20
    stretches = documents(spark, ["\n".join(lines)]).select(F.explode(_stretches(F.array(*map(F.lit, lines[:4])), most)).alias("units"))
    rows = stretches.select(F.size("units").alias("held"), _starts(F.col("units"), 0.5, most).alias("starts")).collect()
    assert len(rows) == 20 and max(r.held for r in rows) == 2 * most
    runs = sorted((x.units[0].at, long) for r in rows for x in r.starts for long in x.ends)
    assert runs == [(i << 32, n) for i in range(1, 401) for n in range(2, most + 2) if i + n <= 401]


def test_no_documents(spark):
    assert find_licenses(documents(spark, [])).count() == 0
