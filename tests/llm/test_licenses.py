"""Licences by notice and by directory, on made-up files."""

from __future__ import annotations

import textwrap

from arbor.llm.license_texts import TEXTS
from arbor.llm.licenses import scan_licences


def test_notices_and_inheritance(spark):
    apache = "Some code.\nLicensed under the Apache License, Version 2.0."
    files = [
        ("a/LICENSE", "The MIT License (MIT)\n\nCopyright someone"),
        ("a/x.py", "no notice"),
        ("a/b/c/y.py", ""),
        ("a/b/c/z.py", apache),
        ("a/d/COPYING.txt", "GNU General Public License version 3, 29 June 2007"),
        ("a/d/e/w.py", None),
        ("ab/v.py", "no licence was ever mentioned by anyone in this long made-up story about a river"),
        ("top.py", "x"),
        (None, apache),
        ("a/x.py", "no notice"),
        ("q/r.md", "word " * 50_000 + ". This work is licensed under CC BY-NC 4.0. " + "word " * 50_000),
    ]
    found = scan_licences(spark.createDataFrame([(*f, "l") for f in files], "path string, text string, license string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [
            ("a/LICENSE", "MIT", "notice"),
            ("a/x.py", "MIT", "directory"),
            ("a/x.py", "MIT", "directory"),
            ("a/b/c/y.py", "MIT", "directory"),
            ("a/b/c/z.py", "Apache-2.0", "notice"),
            ("a/d/COPYING.txt", "GPL-3.0", "notice"),
            ("a/d/e/w.py", "GPL-3.0", "directory"),
            ("ab/v.py", None, None),
            ("top.py", None, None),
            (None, None, None),
            ("q/r.md", "CC-BY-NC-4.0", "notice"),
        ],
        key=str,
    )


GNU = """ *  This {0} is free software{1} you can redistribute it and/or modify
 *  it under the terms of the GNU {2} License as published by
 *  the Free Software Foundation{3} either version {4} of the License, or
 *  (at your option) any later version.
 *
 *  This {0} is distributed in the hope that it will be useful,
 *  but WITHOUT ANY WARRANTY; without even the implied warranty of
 *  MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 *  GNU {2} License for more details.
 */
int x;"""
MPL = """# This Source Code Form is subject to the terms of the Mozilla Public
# License, v. 2.0. If a copy of the MPL was not distributed with this
# file, You can obtain one at http://mozilla.org/MPL/2.0/.
import x"""
BSD = """// All rights reserved.
//
// Redistribution and use in source and binary forms, with or without
// modification, are permitted provided that the following conditions
// are met:
// 1. Redistributions of source code must retain the above copyright
//    notice, this list of conditions and the following disclaimer."""
TITLE = """                    GNU {0} LICENSE
                       Version {1}

 Copyright (C) Free Software Foundation, Inc.
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed."""


def test_wrapped_headers_and_titles(spark):
    """The standard wording, wrapped as it usually is."""
    files = {
        "h/gpl2.c": (GNU.format("program", ";", "General Public", ";", "2"), "GPL-2.0"),
        "h/gpl3.c": (GNU.format("program", ":", "General Public", ",", "3"), "GPL-3.0"),
        "h/lgpl21.c": (GNU.format("library", ";", "Lesser General Public", ";", "2.1"), "LGPL-2.1"),
        "h/lgpl3.c": (GNU.format("program", ":", "Lesser General Public", ",", "3"), "LGPL-3.0"),
        "h/agpl3.c": (GNU.format("program", ":", "Affero General Public", ",", "3"), "AGPL-3.0"),
        "h/mpl.py": (MPL, "MPL-2.0"),
        "h/bsd.cc": (BSD, "BSD-2-Clause"),
        "a/COPYING": (TITLE.format("GENERAL PUBLIC", "2, June 1991"), "GPL-2.0"),
        "a/x.c": ("int x;", "GPL-2.0"),
        "a/b/COPYING": (TITLE.format("GENERAL PUBLIC", "3, 29 June 2007"), "GPL-3.0"),
        "a/b/x.c": ("int x;", "GPL-3.0"),
        "a/b/c/LICENSE": (TITLE.format("LESSER GENERAL PUBLIC", "3, 29 June 2007"), "LGPL-3.0"),
    }
    found = scan_licences(spark.createDataFrame([(path, text) for path, (text, _) in files.items()], "path string, text string"))
    assert {r.path: r.license for r in found.collect()} == {path: license for path, (_, license) in files.items()}


def _commented(text: str, mark: str) -> str:
    """A licence as a file's first comment, newly wrapped, with a made-up copyright line and code below."""
    lines = ["Copyright (c) 2019 Somebody Someone <some@example.org>. All rights reserved.", "", *textwrap.wrap(text, 70)]
    return "\n".join(f"{mark} {line}".rstrip() for line in lines) + "\n\nint x = compute(y);\nreturn x;\n"


def test_whole_texts_told_apart(spark):
    """Licences that begin or end alike, as headers with several marks, without marks, and as licence files."""
    files = {}
    for name, (text,) in TEXTS.items():
        for k, mark in enumerate(("//", "#", " *")):
            files[f"h/{name}/{k}.c"] = (_commented(text, mark), name)
        files[f"h/{name}/plain.txt"] = ("\n".join(textwrap.wrap(text, 60)), name)
        files[f"f/{name}/LICENSE"] = (f"Copyright 2020 Someone\n\n{text}\n", name)
        files[f"f/{name}/x.c"] = ("int x;", name)
    found = scan_licences(spark.createDataFrame([(path, text) for path, (text, _) in files.items()], "path string, text string"))
    assert {r.path: r.license for r in found.collect()} == {path: license for path, (_, license) in files.items()}


def test_declared_identifiers(spark):
    files = {
        "a.c": ("// SPDX-License-Identifier: MIT\nint x;", "MIT"),
        "b.c": ("/* SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note */", "GPL-2.0 WITH Linux-syscall-note"),
        "c.py": ("# SPDX-License-Identifier: (MIT OR Apache-2.0)\n", "MIT OR Apache-2.0"),
        "d.py": ("# SPDX-License-Identifier: LGPL-2.1-or-later\n# Licensed under the Apache License, Version 2.0", "LGPL-2.1"),
        "e.py": ("# SPDX-License-Identifier:", None),
    }
    found = scan_licences(spark.createDataFrame([(path, text) for path, (text, _) in files.items()], "path string, text string"))
    assert {r.path: r.license for r in found.collect()} == {path: license for path, (_, license) in files.items()}


def test_empty_table(spark):
    assert scan_licences(spark.createDataFrame([], "path string, text string")).collect() == []
