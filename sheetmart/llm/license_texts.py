"""Default templates for license detection: common notices and standard license texts.

Long license texts are stored verbatim in the ``license_terms`` directory, one file per SPDX identifier.
"""

from importlib.resources import files
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    category: str
    text: str


# License categories, from least to most restrictive.
PUBLIC_DOMAIN = "public_domain"
PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"

_CREATIVE_COMMONS = "a Creative Commons {} 4.0 International License"

# Maps each SPDX identifier to its category and the names used for it in notices.
_LICENSES = {
    "AGPL-3.0": (COPYLEFT, "the GNU Affero General Public License, version 3"),
    "Apache-2.0": (
        PERMISSIVE,
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ),
    "BSD-2-Clause": (PERMISSIVE, "the BSD 2-Clause License"),
    "BSD-3-Clause": (PERMISSIVE, "the BSD 3-Clause License"),
    "CC-BY-4.0": (PERMISSIVE, "CC BY 4.0", _CREATIVE_COMMONS.format("Attribution")),
    "CC-BY-NC-4.0": (
        RESTRICTED,
        "CC BY-NC 4.0",
        _CREATIVE_COMMONS.format("Attribution-NonCommercial"),
    ),
    "CC-BY-NC-ND-4.0": (
        RESTRICTED,
        "CC BY-NC-ND 4.0",
        _CREATIVE_COMMONS.format("Attribution-NonCommercial-NoDerivatives"),
    ),
    "CC-BY-NC-SA-4.0": (
        RESTRICTED,
        "CC BY-NC-SA 4.0",
        _CREATIVE_COMMONS.format("Attribution-NonCommercial-ShareAlike"),
    ),
    "CC-BY-ND-4.0": (
        RESTRICTED,
        "CC BY-ND 4.0",
        _CREATIVE_COMMONS.format("Attribution-NoDerivatives"),
    ),
    "CC-BY-SA-4.0": (
        COPYLEFT,
        "CC BY-SA 4.0",
        _CREATIVE_COMMONS.format("Attribution-ShareAlike"),
    ),
    "CC0-1.0": (PUBLIC_DOMAIN, "CC0 1.0"),
    "EPL-2.0": (COPYLEFT, "the Eclipse Public License, version 2.0"),
    "GFDL-1.2": (COPYLEFT, "the GNU Free Documentation License, version 1.2"),
    "GFDL-1.3": (COPYLEFT, "the GNU Free Documentation License, version 1.3"),
    "GPL-1.0": (COPYLEFT, "the GNU General Public License, version 1"),
    "GPL-2.0": (COPYLEFT, "the GNU General Public License, version 2"),
    "GPL-3.0": (COPYLEFT, "the GNU General Public License, version 3"),
    "ISC": (PERMISSIVE, "the ISC License"),
    "LGPL-2.0": (COPYLEFT, "the GNU Library General Public License, version 2"),
    "LGPL-2.1": (COPYLEFT, "the GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": (COPYLEFT, "the GNU Lesser General Public License, version 3"),
    "MIT": (PERMISSIVE, "the MIT License"),
    "MPL-1.1": (COPYLEFT, "the Mozilla Public License, version 1.1"),
    "MPL-2.0": (COPYLEFT, "the Mozilla Public License, version 2.0"),
    "Unlicense": (PUBLIC_DOMAIN, "the Unlicense"),
    "Zlib": (PERMISSIVE, "the zlib License"),
}

# The texts below are quoted from the published licenses.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE
SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS
"AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR
BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}
Public License as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_LICENSE_NOTICES = {
    "AGPL-3.0": _GNU.format(kind="Affero General", version="3"),
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "GPL-1.0": _GNU.format(kind="General", version="1"),
    "GPL-2.0": _GNU.format(kind="General", version="2"),
    "GPL-3.0": _GNU.format(kind="General", version="3"),
    "ISC": _ISC,
    "LGPL-2.0": _GNU.format(kind="Library General", version="2"),
    "LGPL-2.1": _GNU.format(kind="Lesser General", version="2.1"),
    "LGPL-3.0": _GNU.format(kind="Lesser General", version="3"),
    "MIT": _MIT,
    "MPL-2.0": _MPL,
    "Unlicense": _UNLICENSE,
}

# Text after this marker explains how to apply the license and is often omitted from copies.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

_FULL_LICENSE_TEXTS = {
    file.name.removesuffix(".txt"): file.read_text("utf-8")
    .partition(_END_OF_TERMS)[0]
    .strip()
    for file in sorted(files(__package__).joinpath("license_terms").iterdir(), key=str)
}

TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, _LICENSES[spdx_id][0], full_text)
        for spdx_id, full_text in _FULL_LICENSE_TEXTS.items()
    ),
    *(
        LicenseTemplate(spdx_id, _LICENSES[spdx_id][0], notice)
        for spdx_id, notice in _LICENSE_NOTICES.items()
    ),
    *(
        LicenseTemplate(spdx_id, category, f"{verb} under {name}")
        for spdx_id, (category, *names) in _LICENSES.items()
        for name in names
        for verb in ("Licensed", "Released", "Distributed")
    ),
    *(
        LicenseTemplate(spdx_id, category, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id, (category, *_) in _LICENSES.items()
    ),
    LicenseTemplate("All-Rights-Reserved", RESTRICTED, "All rights reserved"),
)
