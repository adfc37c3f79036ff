"""Known wording of licences, by SPDX identifier: notices, telling clauses and whole texts."""

from __future__ import annotations


def _gnu_headers(kind: str, version: str) -> list[str]:
    """The standard file header of a GNU licence, as programs and libraries have it."""
    return [
        f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} License "
        f"as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version."
        for work in ("program", "library")
    ]


_MIT_GRANT = """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:"""

_MIT_REST = """
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_BSD_GRANT = """\
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:"""

_BSD_CONDITIONS = """
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""

_BSD_REST = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_ISC_GRANT = """\
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"""

_ISC_CONDITION = """,
provided that the above copyright notice and this permission notice appear in all copies."""

_ISC_REST = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

#: Short licences in full, without their title and copyright line.
TEXTS = {
    "MIT": [_MIT_GRANT + _MIT_REST],
    "BSD-2-Clause": [_BSD_GRANT + _BSD_CONDITIONS + _BSD_REST],
    "BSD-3-Clause": [_BSD_GRANT + _BSD_CONDITIONS + _BSD_NAMES + _BSD_REST],
    "ISC": [_ISC_GRANT + _ISC_CONDITION + _ISC_REST],
    "0BSD": [_ISC_GRANT + "." + _ISC_REST],
}

#: Clauses that tell a licence from others that begin alike.
CLAUSES = {"BSD-3-Clause": [_BSD_NAMES]}

#: Usual notices, standard file headers and titles of licence texts.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004",
    ],
    "MIT": [
        "Released under the MIT License",
        "The MIT License (MIT)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        _MIT_GRANT,
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        "GNU General Public License version 3, 29 June 2007",
        *_gnu_headers("General Public", "3"),
    ],
    "GPL-2.0": [
        "This program is licensed under the GNU General Public License, version 2",
        "GNU General Public License version 2, June 1991",
        *_gnu_headers("General Public", "2"),
    ],
    "LGPL-3.0": [
        "Licensed under the GNU Lesser General Public License, version 3",
        "GNU Lesser General Public License version 3, 29 June 2007",
        *_gnu_headers("Lesser General Public", "3"),
    ],
    "LGPL-2.1": [
        "Licensed under the GNU Lesser General Public License, version 2.1",
        "GNU Lesser General Public License version 2.1, February 1999",
        *_gnu_headers("Lesser General Public", "2.1"),
    ],
    "AGPL-3.0": [
        "Licensed under the GNU Affero General Public License, version 3",
        "GNU Affero General Public License version 3, 19 November 2007",
        *_gnu_headers("Affero General Public", "3"),
    ],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        _BSD_GRANT,
        "BSD 2-Clause License",
    ],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "ISC": [_ISC_GRANT + _ISC_CONDITION, "ISC License"],
    "0BSD": [_ISC_GRANT],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International"],
    "CC0-1.0": ["CC0 1.0 Universal Public Domain Dedication"],
}

#: Says nothing about a licence, and also follows the copyright line of free ones.
RESERVED = {"All-Rights-Reserved": ["All rights reserved"]}
