"""License text and notice templates for license detection, labeled by SPDX identifier."""

from dataclasses import dataclass
from importlib import resources
from itertools import product

# Ordered from least to most restrictive.
KINDS = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")
# This phrase also precedes most open licenses, so it applies only when no license is granted.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text that grants or withholds a license, classified as one of :data:`KINDS`.

    A match must contain all ``key_words``, which distinguish the license from similar ones.
    """

    license: str
    kind: str
    text: str
    key_words: str = ""


# A notice is one of these prefixes followed by a license name.
_NOTICE_PREFIXES = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
    "under the terms of",
)

# (SPDX id, kind, name, keywords) for licenses outside the families below.
_SINGLE_LICENSES = (
    ("MIT", "permissive", "the MIT License", "MIT"),
    ("ISC", "permissive", "the ISC License", "ISC"),
    ("Apache-2.0", "permissive", "the Apache License, Version 2.0", "Apache 2"),
    ("Apache-2.0", "permissive", "the Apache 2.0 License", "Apache 2"),
    ("BSD-2-Clause", "permissive", "the BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", "permissive", "the BSD 3-Clause License", "BSD 3"),
    ("BSL-1.0", "permissive", "the Boost Software License, Version 1.0", "Boost"),
    ("MPL-1.1", "copyleft", "the Mozilla Public License, Version 1.1", "Mozilla 1"),
    ("MPL-2.0", "copyleft", "the Mozilla Public License, Version 2.0", "Mozilla 2"),
    ("EPL-2.0", "copyleft", "the Eclipse Public License, Version 2.0", "Eclipse 2"),
    ("ODbL-1.0", "copyleft", "the Open Database License", "Open Database"),
    ("CC0-1.0", "public-domain", "CC0 1.0", "CC0"),
    ("Unlicense", "public-domain", "the Unlicense", "Unlicense"),
)

# (abbreviation, full name, versions) for the GNU licenses.
_GNU_LICENSES = (
    ("GPL", "General Public License", ("1", "2", "3")),
    ("LGPL", "Library General Public License", ("2",)),
    ("LGPL", "Lesser General Public License", ("2.1", "3")),
    ("AGPL", "Affero General Public License", ("3",)),
    ("GFDL", "Free Documentation License", ("1.2", "1.3")),
)

# Creative Commons license conditions, their valid combinations, and versions.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
}
_CC_KINDS = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "restricted",
    "BY-NC": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# Licenses whose full text is bundled in the `license_texts` directory, grouped by kind.
_FULL_TEXT_LICENSES = {
    "public-domain": "CC0-1.0",
    "permissive": "Apache-2.0 Artistic-1.0-Perl",
    "copyleft": (
        "GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 LGPL-2.0 LGPL-2.1 LGPL-3.0 MPL-1.1 MPL-2.0"
    ),
}

# Published texts and file headers of common licenses, with copyright lines removed.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version.
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""
_OLD_MOZILLA_HEADER = """
The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you
may not use this file except in compliance with the License.
"""
_UNLICENSE_OPENING = (
    "This is free and unencumbered software released into the public domain."
)


def standard_templates() -> list[LicenseTemplate]:
    """Build templates for the texts, file headers, one-line notices and SPDX tags of common licenses."""
    templates = [
        LicenseTemplate("MIT", "permissive", _MIT),
        LicenseTemplate("BSD-2-Clause", "permissive", _BSD.format(third_clause="")),
        LicenseTemplate(
            "BSD-3-Clause", "permissive", _BSD.format(third_clause=_BSD_THIRD_CLAUSE)
        ),
        LicenseTemplate("Apache-2.0", "permissive", _APACHE_HEADER, "Apache"),
        LicenseTemplate("MPL-2.0", "copyleft", _MOZILLA_HEADER, "Mozilla"),
        LicenseTemplate("MPL-1.1", "copyleft", _OLD_MOZILLA_HEADER, "Mozilla 1"),
        LicenseTemplate(
            "Unlicense", "public-domain", _UNLICENSE_OPENING, "unencumbered"
        ),
        LicenseTemplate(ALL_RIGHTS_RESERVED, "proprietary", "All rights reserved."),
    ]
    text_dir = resources.files(__package__) / "license_texts"
    for kind, spdx_ids in _FULL_TEXT_LICENSES.items():
        for spdx in spdx_ids.split():
            templates.append(
                LicenseTemplate(
                    spdx, kind, (text_dir / f"{spdx}.txt").read_text("utf-8")
                )
            )

    notice_specs = list(_SINGLE_LICENSES)
    for abbrev, name, versions in _GNU_LICENSES:
        for version in versions:
            spdx = f"{abbrev}-{float(version)}"
            key_words = f"{name} {version}"
            notice_specs.append(
                (spdx, "copyleft", f"the GNU {name}, version {version}", key_words)
            )
            notice_specs.append(
                (spdx, "copyleft", f"the {abbrev}v{version}", f"{abbrev}v{version}")
            )
            header = _GNU_HEADER.format(name=name, version=version)
            templates.append(LicenseTemplate(spdx, "copyleft", header, key_words))
    for (code, kind), version in product(_CC_KINDS.items(), _CC_VERSIONS):
        full_name = " ".join(_CC_CONDITIONS[condition] for condition in code.split("-"))
        spdx = f"CC-{code}-{version}"
        terms = f"{full_name} {version}"
        notice_specs += [
            (spdx, kind, spdx, spdx),
            (spdx, kind, f"a Creative Commons {terms}", terms),
        ]
        url = f"creativecommons.org/licenses/{code}/{version}"
        templates.append(LicenseTemplate(spdx, kind, url, url))

    for (spdx, kind, name, key_words), prefix in product(
        notice_specs, _NOTICE_PREFIXES
    ):
        templates.append(
            LicenseTemplate(spdx, kind, f"{prefix} {name}", f"under {key_words}")
        )
    for spdx, kind in dict.fromkeys(spec[:2] for spec in notice_specs):
        tag = f"SPDX-License-Identifier: {spdx}"
        templates.append(LicenseTemplate(spdx, kind, tag, tag))
    return templates
