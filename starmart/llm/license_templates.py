"""Reference templates for the license scanner, labeled with SPDX identifiers.

The templates are taken from each license's published names, notices and terms.
"""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license template. ``opening`` is a prefix of ``wording`` reported even if found alone."""

    license: str
    family: str
    wording: str
    opening: str = ""


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""

_BSD_3 = f"{_BSD_2} {_NO_ENDORSEMENT}"

_BSD_4 = f"""{_BSD_2} All advertising materials mentioning features or use of this software must
display the following acknowledgement: This product includes software developed by the organization.
{_NO_ENDORSEMENT}"""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

# Maps a license's opening terms to the disclaimer that completes its text.
_DISCLAIMERS = {
    _MIT: _MIT_DISCLAIMER,
    _BSD_2: _BSD_DISCLAIMER,
    _BSD_3: _BSD_DISCLAIMER,
    _BSD_4: _BSD_DISCLAIMER,
    _ISC: _ISC_DISCLAIMER,
}


def _gnu_license_texts(name: str, version: str) -> list[str]:
    notice = (
        f"you can redistribute it and/or modify it under the terms of the GNU {name} Public "
        f"License as published by the Free Software Foundation, either version {version} of the "
        "License"
    )
    return [f"GNU {name} Public License, version {version}", notice]


def _creative_commons_texts(code: str, terms: str) -> list[str]:
    return [f"CC {code} 4.0", f"Creative Commons {terms} 4.0"]


_LICENSE_TEXTS = {
    "public_domain": {
        "CC0-1.0": ["CC0 1.0 Universal"],
        "Unlicense": [_UNLICENSE],
    },
    "permissive": {
        "Apache-2.0": ["Apache License, Version 2.0", _APACHE],
        "BSD-2-Clause": ["BSD 2-Clause License", _BSD_2],
        "BSD-3-Clause": ["BSD 3-Clause License", _BSD_3],
        "BSD-4-Clause": ["BSD 4-Clause License", _BSD_4],
        "CC-BY-4.0": _creative_commons_texts("BY", "Attribution"),
        "ISC": ["ISC License", _ISC],
        "MIT": ["MIT License", _MIT],
    },
    "copyleft": {
        "AGPL-3.0": _gnu_license_texts("Affero General", "3"),
        "CC-BY-SA-4.0": _creative_commons_texts("BY-SA", "Attribution-ShareAlike"),
        "GPL-2.0": _gnu_license_texts("General", "2"),
        "GPL-3.0": _gnu_license_texts("General", "3"),
        "LGPL-2.1": _gnu_license_texts("Lesser General", "2.1"),
        "LGPL-3.0": _gnu_license_texts("Lesser General", "3"),
        "MPL-2.0": ["Mozilla Public License Version 2.0", _MPL],
    },
    "restricted": {
        "CC-BY-NC-4.0": _creative_commons_texts("BY-NC", "Attribution-NonCommercial"),
        "CC-BY-NC-ND-4.0": _creative_commons_texts(
            "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
        ),
        "CC-BY-NC-SA-4.0": _creative_commons_texts(
            "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
        ),
        "CC-BY-ND-4.0": _creative_commons_texts("BY-ND", "Attribution-NoDerivatives"),
        "LicenseRef-Reserved": ["All rights reserved."],
    },
}

TEMPLATES = tuple(
    (
        Template(spdx_id, family, f"{text} {_DISCLAIMERS[text]}", opening=text)
        if text in _DISCLAIMERS
        else Template(spdx_id, family, text)
    )
    for family, licenses in _LICENSE_TEXTS.items()
    for spdx_id, texts in licenses.items()
    for text in (*texts, f"SPDX-License-Identifier: {spdx_id}")
)
