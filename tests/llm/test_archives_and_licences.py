import math
import random
from collections import Counter, defaultdict

from haulage.llm import fixity, licences

ARCHIVE = "archive string, offset long, record binary"


def test_audit_finds_each_damaged_record(spark):
    rng = random.Random(3)
    first = {(f"a{i % 3}", 900 * i): rng.randbytes(rng.randrange(1, 900)) for i in range(600)}
    second = dict(first)
    spots = sorted(first)
    expected = {}
    for spot in rng.sample(spots, 5):
        second[spot] = b"?" + second[spot]
        expected[spot] = "changed"
    for spot in rng.sample([s for s in spots if s not in expected], 3):
        del second[spot]
        expected[spot] = "missing in second"
    second["a9", 0] = b"new"
    expected["a9", 0] = "missing in first"
    frames = [spark.createDataFrame([(*k, bytearray(v)) for k, v in x.items()], ARCHIVE) for x in (first, second)]
    found = fixity.audit_replicas(*frames, span=4096, fan_out=4).collect()
    assert {(r.archive, r.offset): r.damage for r in found} == expected
    assert fixity.audit_replicas(frames[0], frames[0]).count() == 0


def test_audit_of_odd_replicas(spark):
    none = spark.createDataFrame([], ARCHIVE)
    odd = spark.createDataFrame([("a", 0, None), ("a", 0, None), (None, None, bytearray(b"x")), ("a", 7, bytearray(b"y"))], ARCHIVE)
    assert fixity.audit_replicas(none, none).count() == 0
    assert fixity.audit_replicas(odd, odd).count() == 0
    assert {r.damage for r in fixity.audit_replicas(odd, none).collect()} == {"missing in second"}


def test_customary_notices_are_told_apart(spark):
    gpl = (
        "/*\n * frob - a tool made up for this test\n *\n * This program is free software; you can redistribute it and/or\n"
        " * modify it under the terms of the GNU General Public License\n * as published by the Free Software Foundation; either"
        " version {}\n * of the License, or (at your option) any later version.\n *\n * You should have received a copy.\n */\nint x;\n"
    )
    mit = "# Copyright 2020 A. Person\n#\n# " + licences.MIT.replace(", ", ",\n# ") + "\n#\n# " + licences.MIT_REST + "\nimport os\n"
    bsd = "// Copyright 2020 A. Person\n//\n// " + licences.BSD.replace(": 1.", ":\n//\n// 1.") + "\n//\n"
    cases = [
        ("MIT", "Licensed under the MIT License."),
        ("MIT", "The MIT License (MIT)"),
        ("MIT", "// SPDX-License-Identifier: MIT"),
        ("MIT", "This package is released under the MIT licence."),
        ("MIT", mit),
        ("GPL-2.0", gpl.format(2)),
        ("GPL-3.0", gpl.format(3)),
        ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
        ("GPL", "Licensed under the GNU General Public License."),
        ("CC-BY-4.0", "Licensed under CC BY 4.0."),
        ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
        ("CC-BY-SA-3.0", "Licensed under CC BY-SA 3.0."),
        ("BSD-2-Clause", bsd),
        ("BSD-3-Clause", bsd + "// " + licences.BSD_NAMES.replace("the copyright holder", "Person Ltd") + "\n"),
        ("Apache-2.0", "# SPDX-License-Identifier: Apache-2.0"),
        ("GPL-2.0-or-later", "/* SPDX-License-Identifier: GPL-2.0-or-later */"),
        ("GPL-2.0-only", "# SPDX-License-Identifier: GPL-2.0-only\nLicensed under the MIT License."),
        ("MIT OR Apache-2.0", "// SPDX-License-Identifier: MIT OR Apache-2.0\n"),
        ("(MIT AND BSD-3-Clause) OR GPL-2.0+", "<!-- SPDX-License-Identifier: (MIT AND BSD-3-Clause) OR GPL-2.0+ -->"),
        ("MIT", "Licensed under the MIT license. See LICENSE file in the project root for full license information."),
        ("BSD", "Released under the BSD license"),
        ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
        (
            "GFDL-1.2",
            "Permission is granted to copy, distribute and/or modify this manual under the terms of the GNU Free Documentation License,"
            " Version 1.2 or any later version published by the Free Software Foundation; with no Invariant Sections.",
        ),
        ("LGPL-2.0", gpl.format(2).replace("program", "library").replace("GNU General", "GNU Library General")),
        ("LGPL-2.1", gpl.format("2.1").replace("program", "library").replace("GNU General", "GNU Lesser General")),
        (None, "The driver showed a license at the gate and the goods were released."),
        (None, "All rights reserved. No license is granted to anyone."),
    ]
    rows = [(f"{i}.c", text) for i, (_, text) in enumerate(cases)]
    found = {r.path: r.licence for r in licences.scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert [(found[f"{i}.c"], text) for i, (_, text) in enumerate(cases)] == cases


def plain_scores(text, least):
    """The best template of one passage, with the whole TF-IDF vectors written out."""
    templates = [(name, licences._terms(t)) for name, t in licences.TEMPLATES]
    known = Counter(w for _, words in templates for w in words)
    rarity = defaultdict(lambda: 1 + math.log(1 + len(templates)), {w: 1 + math.log((1 + len(templates)) / (1 + n)) for w, n in known.items()})
    words = licences._terms(text)
    best = []
    for order, (name, own) in enumerate(templates):
        dot = sum(rarity[w] ** 2 for w in words & own)
        cosine = dot / math.sqrt(sum(rarity[w] ** 2 for w in words) * sum(rarity[w] ** 2 for w in own))
        if cosine >= least and licences._version(name, own) <= words:
            best.append((round(cosine, 9), -order, name))
    return max(best)[::2] if best else None


def test_scores_equal_plain_cosines(spark):
    rng = random.Random(9)
    texts = []
    for _, template in rng.choices(licences.TEMPLATES, k=150):
        words = template.split()
        for _ in range(rng.randrange(4)):
            words.insert(rng.randrange(len(words) + 1), rng.choice(["this", "Software", "zebra", "2", "license"]))
        texts.append(" ".join(w for w in words if rng.random() > 0.05))
    rows = [(f"{i}", text) for i, text in enumerate(texts * 2)]
    found = {r.path: (r.score, r.licence) for r in licences.match_templates(spark.createDataFrame(rows, "path string, passage string"), 0.8).collect()}
    granted = [t for t in texts if licences._terms(t) & set(licences.GRANTS)]
    assert len(granted) > 100
    for i, text in enumerate(texts * 2):
        want = plain_scores(text, 0.8) if licences._terms(text) & set(licences.GRANTS) else None
        assert (want is None) == (f"{i}" not in found)
        assert want is None or (abs(want[0] - found[f"{i}"][0]) < 2e-9 and want[1] == found[f"{i}"][1])


def test_nearest_licence_counts(spark):
    texts = dict(licences.TEMPLATES[::-1])
    files = {
        "LICENSE": texts["MIT"],
        "lib/COPYING.txt": "Copyright 2020 A. Person\n\n" + licences.TEMPLATES[5][1].replace(" and ", "\nand "),
        "lib/deep/er/code.py": "x = 1\n" * 5_000,
        "lib/own.py": f"# {texts['Apache-2.0']}\nimport os\n",
        "lib/about.txt": "the licence of the work is a matter of the law and to be seen to",
        "main.py": None,
        "library/a.py": "",
    }
    rows = [*files.items(), (None, texts["MIT"]), ("main.py", None)]
    found = {r.path: r for r in licences.scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert {path: (r.licence, r.origin) for path, r in found.items()} == {
        "LICENSE": ("MIT", "notice"),
        "lib/COPYING.txt": ("GPL-3.0", "notice"),
        "lib/deep/er/code.py": ("GPL-3.0", "directory"),
        "lib/own.py": ("Apache-2.0", "notice"),
        "lib/about.txt": ("GPL-3.0", "directory"),
        "main.py": ("MIT", "directory"),
        "library/a.py": ("MIT", "directory"),
    }


def test_an_unknown_licence_is_not_passed_over(spark):
    files = {
        "LICENSE": licences.MIT,
        "vendor/LICENSE": "Proprietary. All rights reserved by Person Ltd.",
        "vendor/x.c": "int x;",
        "vendor/own.c": "// Licensed under the MIT License.",
        "empty/COPYING": None,
        "empty/deep/y.c": "int y;",
        "code/license.py": "x = 1",
        "code/z.py": "z = 1",
    }
    found = licences.scan_licences(spark.createDataFrame([*files.items()], "path string, text string")).collect()
    assert {r.path: (r.licence, r.licence_path) for r in found} == {
        "LICENSE": ("MIT", "LICENSE"),
        "vendor/LICENSE": (None, "vendor/LICENSE"),
        "vendor/x.c": (None, "vendor/LICENSE"),
        "vendor/own.c": ("MIT", "vendor/own.c"),
        "empty/COPYING": (None, "empty/COPYING"),
        "empty/deep/y.c": (None, "empty/COPYING"),
        "code/license.py": ("MIT", "LICENSE"),
        "code/z.py": ("MIT", "LICENSE"),
    }


def test_no_files(spark):
    assert licences.scan_licences(spark.createDataFrame([], "path string, text string")).count() == 0
