"""Built-in license definitions, keyed by SPDX identifier."""

from collections.abc import Iterator
from itertools import product

# License categories, ordered from least to most restrictive.
TERMS = ("permissive", "copyleft", "restricted")

# Each license's category and the aliases used for it in one-line notices and titles.
LICENSES = {
    "0BSD": ("permissive", ["BSD Zero Clause License", "Zero-Clause BSD"]),
    "Apache-2.0": ("permissive", ["Apache License, Version 2.0", "Apache License 2.0"]),
    "BSD-2-Clause": ("permissive", ["Simplified BSD License"]),
    "BSD-3-Clause": ("permissive", ["New BSD License", "Modified BSD License"]),
    "CC-BY-4.0": (
        "permissive",
        ["Creative Commons Attribution 4.0 International License"],
    ),
    "CC0-1.0": ("permissive", ["CC0", "CC0 1.0 Universal"]),
    "ISC": ("permissive", []),
    "MIT": ("permissive", ["MIT License (MIT)"]),
    "AGPL-3.0": (
        "copyleft",
        ["GNU Affero General Public License, version 3", "AGPLv3"],
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        ["Creative Commons Attribution-ShareAlike 4.0 International License"],
    ),
    "GFDL-1.3": ("copyleft", ["GNU Free Documentation License, version 1.3"]),
    "GPL-2.0": ("copyleft", ["GNU General Public License, version 2", "GPLv2"]),
    "GPL-3.0": ("copyleft", ["GNU General Public License, version 3", "GPLv3"]),
    "LGPL-2.1": (
        "copyleft",
        ["GNU Lesser General Public License, version 2.1", "LGPLv2.1"],
    ),
    "LGPL-3.0": (
        "copyleft",
        ["GNU Lesser General Public License, version 3", "LGPLv3"],
    ),
    "MPL-2.0": (
        "copyleft",
        ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    ),
    "CC-BY-NC-4.0": (
        "restricted",
        ["Creative Commons Attribution-NonCommercial 4.0 International License"],
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        ["Creative Commons Attribution-NoDerivatives 4.0 International License"],
    ),
    "LicenseRef-All-Rights-Reserved": ("restricted", []),
}

# Precomputed canonical digests of licenses whose full text is too long to inline.
LONG_TEXT_DIGESTS = {
    "Apache-2.0": "04e64e0427d80fdde16fa8415931bf2c09bc943f13ec322a09df188bf23a3543",
    "CC0-1.0": "cccf7894e1b9f4ba9f97728bf0c5baf9e07bc2ac93da7a51556451b1fb2b868e",
    "GFDL-1.3": "2d36daeff2ad303badb6dee8149748be25e22974dd468e1e8a55cf40f16fc01d",
    "GPL-2.0": "e95eb1718f9f373d56cc586a5f7d1bfa11668867f6e85e982d2b6108b97d90a1",
    "GPL-3.0": "0a85ab25a52f42a58c2cc4bf76b4808eb5d0505467f60ad614ac4d676f443478",
    "LGPL-2.1": "d3826e4e563a04a354453ff139a32b19d6c3fe283f518eb566107c54e18cd01f",
    "LGPL-3.0": "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be",
    "MPL-2.0": "6fedd8db6adb0e102fc0f69b9e1501d2edaf25940e34910831cab46f9f5d4e4d",
}

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

{clauses}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_CLAUSES = (
    """Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.""",
    """Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.""",
    """Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.""",
)
# Standard file headers recommended by the licenses themselves.
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""
_GNU_HEADER = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU
{variant} General Public License as published by the Free Software Foundation, either version
{version} of the License, or (at your option) any later version.
"""
_GNU_VARIANTS = {"GPL": "", "LGPL": "Lesser", "AGPL": "Affero"}
_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

# Vocabulary for generating one-line license notices.
_WORKS = (
    "work",
    "file",
    "project",
    "software",
    "code",
    "document",
    "program",
    "library",
)
_VERBS = ("licensed", "released", "distributed", "published", "available")
_ARTICLES = ("", "the", "a", "the terms of the")


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(license_id, text)`` for every known license text, header and notice variant."""
    for license_id, body in _iter_short_texts():
        titles = [
            "",
            *(
                f"{article} {name}"
                for article, name in product(("", "The"), _license_names(license_id))
            ),
        ]
        yield from ((license_id, f"{title}\n{body}") for title in titles)
    yield from _iter_headers()
    subjects = ["", *(f"This {work} is" for work in _WORKS)]
    for license_id in LICENSES:
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for words in product(
            subjects, _VERBS, ["under"], _ARTICLES, _license_names(license_id)
        ):
            yield license_id, " ".join(words)
    yield "LicenseRef-All-Rights-Reserved", "All rights reserved."


def _license_names(license_id: str) -> list[str]:
    return [license_id, f"{license_id} License", *LICENSES[license_id][1]]


def _iter_short_texts() -> Iterator[tuple[str, str]]:
    yield "MIT", _MIT
    yield "ISC", _ISC.format(condition=_ISC_CONDITION)
    yield "0BSD", _ISC.format(condition="")
    for num_clauses, bullet in product((2, 3), ("{}.", "*")):
        clauses = (
            f"{bullet.format(i + 1)} {_BSD_CLAUSES[i]}" for i in range(num_clauses)
        )
        yield f"BSD-{num_clauses}-Clause", _BSD.format(clauses="\n".join(clauses))


def _iter_headers() -> Iterator[tuple[str, str]]:
    yield "Apache-2.0", _APACHE_HEADER
    yield "MPL-2.0", _MPL_HEADER
    for license_id, work in product(LICENSES, _WORKS):
        family, _, version = license_id.removesuffix(".0").partition("-")
        if family in _GNU_VARIANTS:
            variant = _GNU_VARIANTS[family]
            yield license_id, _GNU_HEADER.format(
                work=work, variant=variant, version=version
            )
