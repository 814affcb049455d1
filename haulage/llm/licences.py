"""Which licence each file is under: its own notice, or the one of the nearest directory above.

Notices and licence files are compared with templates by the cosine of sparse
TF-IDF vectors. A word counts once in a passage, so a passage's vector is its
set of words, and each distinct set is compared once however many files have
it. SPDX tags are read as they stand. Everything is DataFrame expressions.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulage.llm.scratch import stored

MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the Software), to deal in the Software without restriction, including without limitation the "
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
    "persons to whom the Software is furnished to do so, subject to the following conditions:"
)
MIT_REST = (
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
    "Software. THE SOFTWARE IS PROVIDED AS IS, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED "
    "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
    "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, "
    "TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)
BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
#: What a licence is called in short notices.
TITLES = (
    ("MIT", ("MIT License", "MIT License (MIT)")),
    ("Apache-2.0", ("Apache License, Version 2.0", "Apache 2.0 License")),
    ("Apache-1.1", ("Apache License, Version 1.1",)),
    ("GPL-2.0", ("GNU General Public License, version 2", "GNU GPL v2", "GPLv2", "GPL 2.0")),
    ("GPL-3.0", ("GNU General Public License, version 3", "GNU GPL v3", "GPLv3", "GPL 3.0")),
    ("LGPL-2.0", ("GNU Library General Public License, version 2", "LGPL v2", "LGPLv2", "LGPL 2.0")),
    ("LGPL-2.1", ("GNU Lesser General Public License, version 2.1", "LGPL v2.1", "LGPLv2.1")),
    ("LGPL-3.0", ("GNU Lesser General Public License, version 3", "LGPL v3", "LGPLv3")),
    ("AGPL-3.0", ("GNU Affero General Public License, version 3", "AGPL v3", "AGPLv3")),
    ("GPL", ("GNU General Public License", "GNU GPL", "GPL")),
    ("LGPL", ("GNU Lesser General Public License", "GNU LGPL", "LGPL")),
    ("AGPL", ("GNU Affero General Public License", "GNU AGPL", "AGPL")),
    *((f"GFDL-{n}", (f"GNU Free Documentation License, Version {n}", f"GFDL {n}")) for n in ("1.1", "1.2", "1.3")),
    ("GFDL", ("GNU Free Documentation License", "GFDL")),
    ("MPL-1.1", ("Mozilla Public License, version 1.1", "MPL 1.1")),
    ("MPL-2.0", ("Mozilla Public License, version 2.0", "MPL 2.0")),
    ("BSD", ("BSD License",)),
    ("BSD-2-Clause", ("BSD 2-Clause License", "Simplified BSD License")),
    ("BSD-3-Clause", ("BSD 3-Clause License", "New BSD License")),
    ("ISC", ("ISC License",)),
    ("Unlicense", ("Unlicense",)),
    ("CC0-1.0", ("CC0 1.0 Universal", "Creative Commons Zero 1.0 Universal License")),
    *(
        (f"CC-{short}-{version}", (f"CC {short} {version}", f"Creative Commons {long} {version} {scope} License"))
        for short, long in (
            ("BY", "Attribution"),
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        )
        for version, scope in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International"))
    ),
)
#: Families named without a version.
UNVERSIONED = ("GPL", "LGPL", "AGPL", "GFDL", "BSD")
FORMS = (
    "The {}",
    "Licensed under the {}.",
    "This project is licensed under the terms of the {}.",
    "This work is licensed under the {}.",
    "This package is released under the {}.",
    "This software file is distributed under the {}.",
)

#: Customary notices and licence texts, by SPDX identifier, or by family if they name no version.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "MIT License. Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
    ),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("BSD-3-Clause", f"{BSD} {BSD_NAMES}"),
    ("BSD-3-Clause", BSD_NAMES),
    ("BSD-2-Clause", BSD),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    (
        "Artistic-1.0",
        "The name of the Copyright Holder may not be used to endorse or promote products derived from this software without "
        "specific prior written permission.",
    ),
    ("MIT", MIT),
    ("MIT", f"{MIT} {MIT_REST}"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
        "purpose, commercial or non-commercial, and by any means.",
    ),
    *(
        (
            name,
            f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} Public "
            f"License as published by the Free Software Foundation; either version {version} of the License, or (at your "
            "option) any later version.",
        )
        for name, work, kind, version in (
            ("GPL-2.0", "program", "General", "2"),
            ("GPL-3.0", "program", "General", "3"),
            ("LGPL-2.0", "library", "Library General", "2"),
            ("LGPL-2.1", "library", "Lesser General", "2.1"),
            ("LGPL-3.0", "library", "Lesser General", "3"),
            ("AGPL-3.0", "program", "Affero General", "3"),
        )
    ),
    *(
        (
            f"GFDL-{version}",
            "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation "
            f"License, Version {version} or any later version published by the Free Software Foundation; with no Invariant "
            "Sections, no Front-Cover Texts, and no Back-Cover Texts.",
        )
        for version in ("1.1", "1.2", "1.3")
    ),
    *((name, form.format(title)) for name, titles in TITLES for title in titles for form in FORMS),
)
#: A tag that names the file's licence, or several joined by AND, OR and WITH.
SPDX = r"SPDX-License-Identifier:[ \t]*(\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*)*)"
#: Templates whose words other licences' notices contain too: they count only if nothing else in the file matches.
CONTAINED = [
    n for n, (name, text) in enumerate(TEMPLATES) if name in UNVERSIONED or name == "BSD-2-Clause" and text.endswith("are met")
]
#: A passage without any of these words grants nothing.
GRANTS = ("license", "licensed", "permission", "permitted", "redistribute", "released", "distributed", "endorse", "cc0")
#: Files of these names, but for program code, state the licence of their directory.
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)(\.(?!(c|cc|cpp|cs|css|go|h|java|js|json|kt|php|py|rb|rs|sh|sql|ts|tsx|xml|ya?ml)$)[a-z]+)?$"
BETWEEN_TERMS = "[^a-z0-9]+"


def _terms(text: str) -> set[str]:
    return set(re.split(BETWEEN_TERMS, text.lower().replace("licence", "license"))) - {""}


def _version(name: str, words: set[str]) -> set[str]:
    """The template's words that a notice of this licence must have: its numbers, and what kind of GNU licence it is.

    A zero at the end is often left out. The text of a BSD licence doesn't say how many clauses it has.
    """
    if name.endswith("-Clause") and "clause" not in words:
        return set()
    return (set(re.findall(r"\d+", name.removeprefix("CC0"))) - {"0"} | {"library", "lesser", "affero"}) & words - ({"library"} if "lesser" in words else set())


def _once(column: Column) -> Column:
    """The same value by a generator: what is built on it does not compute it again."""
    return F.explode(F.array(column))


def match_templates(passages: DataFrame, least: float) -> DataFrame:
    """The best template of each path's passages with a cosine of at least ``least``.

    ``passages`` has ``path`` and ``passage``; returns ``path, licence,
    score``. A word that no template has weighs most, so a passage is only
    compared further if its known words can make up enough of its length.
    """
    templates = [(name, _terms(text)) for name, text in TEMPLATES]
    known = Counter(word for _, words in templates for word in words)
    rarity = [1 + math.log((1 + len(templates)) / (1 + n)) for n in range(len(templates) + 1)]
    by_rarity = defaultdict(list)
    for word, n in known.items():
        by_rarity[rarity[n] ** 2].append(word)
    weights = [
        (
            number, name, word, rarity[known[word]] ** 2 / math.sqrt(sum(rarity[known[w]] ** 2 for w in words)),
            word in _version(name, words), len(_version(name, words)),
        )
        for number, (name, words) in enumerate(templates)
        for word in sorted(words)
    ]
    table = passages.sparkSession.createDataFrame(weights, "template int, licence string, word string, weight double, version boolean, numbers int")

    def among(column: str, some: list[str]) -> Column:
        return F.filter(column, lambda word: word.isin(*some))

    unfamiliar = (F.col("n_words") - F.size("matched")) * rarity[0] ** 2
    familiar = sum((F.size(among("matched", some)) * square for square, some in by_rarity.items()), F.lit(0.0))
    common = [word for word, n in sorted(known.items()) if n > 2]
    at_most = F.size("matched") * rarity[1] ** 2 - F.size(among("matched", common)) * (rarity[1] ** 2 - rarity[3] ** 2)
    measured = (
        passages.select(
            "path",
            _once(F.array_distinct(F.split(F.replace(F.lower("passage"), F.lit("licence"), F.lit("license")), BETWEEN_TERMS))).alias("words"),
        )
        .where(F.arrays_overlap("words", F.array(*map(F.lit, GRANTS))))
        .select(
            "path",
            (F.size("words") - F.array_contains("words", "").cast("int")).alias("n_words"),
            _once(F.array_sort(among("words", sorted(known)))).alias("matched"),
        )
        .where((F.size("matched") > 0) & (at_most * (1 - least**2) >= unfamiliar * least**2))
        .select("path", "matched", _once(familiar + unfamiliar).alias("square"))
        .withColumn("set", F.xxhash64("matched", "square"))
    )
    measured = stored(measured)
    # The scores of a set of words are added up in the task that has the set: nothing is shuffled by word.
    tasks = int(passages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sets = measured.select("set", "matched", "square").dropDuplicates(["set"]).repartition(tasks, "set")
    scores = (
        sets.select("set", "square", F.explode("matched").alias("word"))
        .join(F.broadcast(table), "word")  # the templates' words, whatever the corpus
        .groupBy("set", "template", "licence")
        .agg(
            (F.sum("weight") / F.sqrt(F.max("square"))).alias("score"),
            (F.count_if("version") == F.max("numbers")).alias("same_version"),
        )
        .where((F.col("score") >= least) & F.col("same_version"))
    )
    best = F.max(F.struct(F.round("score", 9).alias("score"), (-F.col("template")).alias("order"), "licence")).alias("best")
    each = measured.select("path", "set").join(scores.groupBy("set").agg(best).select("set", "best.*"), "set")
    whole = ~F.col("order").isin([-n for n in CONTAINED])
    best = F.max(F.struct(whole.alias("whole"), "score", "order", "licence")).alias("best")
    return each.groupBy("path").agg(best).select("path", "best.licence", "best.score")


def scan_licences(files: DataFrame, least: float = 0.8) -> DataFrame:
    """One row per distinct path: ``path, licence, score, origin, licence_path``.

    ``files`` has ``path`` (parts joined by ``/``) and ``text``. Every line,
    sentence and paragraph of a file may be a notice (a line of comment marks
    only ends a paragraph); a licence file is also compared as a whole. An
    SPDX tag overrules all notices; its expression is returned as it stands,
    the first of several. Without a notice a file takes the licence of the
    licence file in the nearest directory at or above its own (``origin``
    ``directory``), or none. A licence file that no template matches has the
    licence NULL, and so has what lies below it. NULL paths are left out, NULL texts have no
    notice. Of several licence files in a directory the best match counts,
    then the first by name.
    """
    files = files.where(F.col("path").isNotNull())
    text = F.col("text")
    sentence = r"[.;!][ \t]+(?=[A-Z])|\n"  # a notice may be followed by more text on its line
    passages = F.concat(
        F.split(text, "\n"),
        F.when(text.rlike(r"(?i)licen[cs]e"), F.split(text, sentence)).otherwise(F.array()),
        F.filter(F.split(text, r"\n(?:[^\p{L}\p{N}\n]*\n)+"), lambda part: part.contains("\n")),
        F.when(F.col("path").rlike(LICENCE_FILE), F.array(text)).otherwise(F.array()),
    )
    tags = files.select("path", F.regexp_extract("text", SPDX, 1).alias("tag")).where(F.col("tag") != "")
    tagged = tags.groupBy("path").agg(F.min("tag").alias("tag"))
    compared = match_templates(files.select("path", F.explode(passages).alias("passage")), least)
    own = stored(
        compared.join(tagged, "path", "full").select(
            "path", F.coalesce("tag", "licence").alias("licence"), F.when(F.col("tag").isNotNull(), 1.0).otherwise(F.col("score")).alias("score")
        )
    )

    folder = F.regexp_replace("path", "(^|/)[^/]*$", "")
    stated = files.select("path").where(F.col("path").rlike(LICENCE_FILE)).distinct()
    first = stated.join(own, "path", "left").fillna(0.0, "score").withColumn("folder", folder)
    named = first.groupBy("folder", "score").agg(F.min_by(F.struct("licence", "path"), "path").alias("found"))
    granted = named.groupBy("folder").agg(F.max_by("found", "score").alias("found")).withColumnRenamed("folder", "above")

    paths = files.select("path").distinct().withColumn("folder", folder)
    parts = F.split("folder", "/")
    depths = F.sequence(F.lit(0), F.size(parts))
    above = F.transform(depths, lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    inherited = (
        paths.select("folder").distinct().select("folder", F.inline(above)).join(granted, "above")
        .groupBy("folder").agg(F.max_by("found", "depth").alias("found"))
    )
    return paths.join(own, "path", "left").join(inherited, "folder", "left").select(
        "path",
        F.coalesce("licence", "found.licence").alias("licence"),
        "score",
        F.when(F.col("licence").isNotNull(), "notice").when(F.col("found").isNotNull(), "directory").alias("origin"),
        F.when(F.col("licence").isNull(), F.col("found.path")).otherwise(F.col("path")).alias("licence_path"),
    )
