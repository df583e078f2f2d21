"""Licence matches against a plain TF-IDF computation, and inheritance by folder."""

from __future__ import annotations

import math
import re
from collections import Counter

from matchlake.llm import license_scan


def test_similarity_equals_plain_computation(spark):
    sentences = ["Licensed under the MIT License.", "license license fee", "A GNU license, version 3", "unrelated words"]
    notices = [("MIT", "Released under the MIT License"), ("GPL-3.0", "GNU General Public License, version 3")]
    terms = lambda t: Counter(x.rstrip(".") for x in re.split(r"[^a-z0-9.+-]+", t.lower()) if x.rstrip("."))
    df = Counter(t for s in sentences for t in terms(s))
    vector = lambda t: {k: n * (math.log(5 / (df[k] + 1)) + 1) for k, n in terms(t).items()}
    norm = lambda v: math.sqrt(sum(x * x for x in v.values()))
    cosine = lambda a, b: sum(a[k] * b.get(k, 0) for k in a) / norm(a) / norm(b)
    want = {s: max((round(cosine(vector(s), vector(n)), 6), name) for name, n in notices) for s in sentences}
    got = license_scan.match_notices(spark.createDataFrame([(s,) for s in sentences], "sentence string"),
                                     spark.createDataFrame(notices, "licence string, notice string"), 0.1)
    assert {r.sentence: (round(r.similarity, 6), r.licence) for r in got.collect()} == {s: w for s, w in want.items() if w[0] >= 0.1}


def test_nearest_folder_gives_its_licence(spark):
    apache, mit = "x\nLicensed under the Apache License, Version 2.0.\ny", "Released under the MIT License."
    files = [("LICENSE", apache), ("a/b/LICENSE.txt", mit), ("a/f", "nothing"), ("a/b/f", None), ("a/b/c/d/f", ""), ("a/bc/f", "x"),
             ("a/b/own", apache), ("f", "license " * 20_000), (None, "x"), ("a/f", "nothing")]
    rows = license_scan.scan_licences(spark.createDataFrame([(*f, "q") for f in files], "path string, text string, licence string")).collect()
    assert sorted(((r.path or "", r.licence, r.origin, r.licence_path) for r in rows)) == sorted([
        ("LICENSE", "Apache-2.0", "notice", "LICENSE"), ("a/b/LICENSE.txt", "MIT", "notice", "a/b/LICENSE.txt"),
        ("a/f", "Apache-2.0", "folder", "LICENSE"), ("a/f", "Apache-2.0", "folder", "LICENSE"), ("a/b/f", "MIT", "folder", "a/b/LICENSE.txt"),
        ("a/b/c/d/f", "MIT", "folder", "a/b/LICENSE.txt"), ("a/bc/f", "Apache-2.0", "folder", "LICENSE"),
        ("a/b/own", "Apache-2.0", "notice", "a/b/own"), ("f", "Apache-2.0", "folder", "LICENSE"), ("", "Apache-2.0", "folder", "LICENSE")])


GPL_2 = """Frobs widgets.

Copyright (C) 2020 A. Author

This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.

You should have received a copy of the GNU General Public License along
with this program; if not, write to the Free Software Foundation, Inc.,
51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA."""


def test_whole_headers_and_licence_files_tell_versions_apart(spark):
    header = lambda text, mark: "".join(f"{mark} {line}".rstrip() + "\n" for line in text.splitlines()) + "import os\nprint(1)\n"
    agpl = GPL_2.replace("GNU General", "GNU Affero General").replace("version 2", "version 3")
    lgpl = GPL_2.replace("GNU General", "GNU Lesser General").replace("version 2", "version 2.1").replace("program", "library")
    files = {"gpl2.py": ("GPL-2.0", header(GPL_2, "#")), "gpl3.sql": ("GPL-3.0", header(GPL_2.replace("version 2", "version 3"), "--")),
             "agpl.c": ("AGPL-3.0", "/*\n" + header(agpl, " *")), "lgpl.js": ("LGPL-2.1", header(lgpl, "//"))}
    full = {}
    for licence, text in license_scan.known_texts():
        if len(text) > 600:
            full.setdefault(licence, text)
    for licence, text in full.items():
        files[f"{licence}/LICENSE"] = licence, "Copyright (c) 2020 A. Author\n\n" + text
    for licence in ("BSD-2-Clause", "BSD-3-Clause", "ISC", "Unlicense", "MIT"):
        files[f"{licence}.py"] = licence, header("Copyright (c) 2020 A. Author\n\n" + full[licence], "#")
    rows = license_scan.scan_licences(spark.createDataFrame([(p, t) for p, (_, t) in files.items()], "path string, text string")).collect()
    assert {r.path: r.licence for r in rows} == {p: licence for p, (licence, _) in files.items()}


def test_an_unknown_licence_file_stops_inheritance(spark):
    files = [("LICENSE", "Released under the MIT License."), ("a/COPYING", "Ask the owner before any use."), ("a/b/f", "x"), ("c/LICENSE", None), ("c/f", "x"), ("f", "x")]
    rows = license_scan.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: r.licence for r in rows} == {
        "LICENSE": "MIT", "a/COPYING": "unknown", "a/b/f": "unknown", "c/LICENSE": "unknown", "c/f": "unknown", "f": "MIT"}


def test_files_without_a_path_of_their_own(spark):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    free = "# This is free and unencumbered software released into the public domain.\n\nimport os"
    files = [(None, mit), (None, "plain words"), ("a/f", apache), ("a/f", "other words"), ("a/f", mit), ("g", free)]
    rows = license_scan.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert sorted((r.path or "", r.licence or "") for r in rows) == [
        ("", ""), ("", "MIT"), ("a/f", ""), ("a/f", "Apache-2.0"), ("a/f", "MIT"), ("g", "Unlicense")]


def test_no_files_and_no_notices(spark):
    for rows in ([], [("a", "b"), ("c", None)]):
        found = license_scan.scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()
        assert [r.licence for r in found] == [None] * len(rows)


def test_terms_carry_a_number_not_a_digest(spark, monkeypatch):
    kinds, write = {}, license_scan.materialize
    monkeypatch.setattr(license_scan, "materialize", lambda df, label: kinds.update({label: dict(df.dtypes)}) or write(df, label))
    license_scan.scan_licences(spark.createDataFrame([("LICENSE", "Released under the MIT License.")], "path string, text string"))
    assert kinds["term-counts"]["key"] == kinds["term-weights"]["key"] == "bigint"
