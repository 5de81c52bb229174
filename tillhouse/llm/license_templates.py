"""Default license text and notice templates for the license scanner."""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple


class Template(NamedTuple):
    """A license text or notice. A match must contain all ``key_words``, which distinguish it from similar licenses."""

    license: str
    text: str
    key_words: str = ""


# Creative Commons license terms (abbreviation to full name) and the widely used versions.
_CC_TERMS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CC_VERSIONS = ("3.0", "4.0")

# Maps each SPDX identifier to its title as written in prose and the keywords that distinguish it from similar licenses.
_LICENSE_TITLES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "Affero 3"),
    "Apache-2.0": ("the Apache License, Version 2.0", "Apache 2"),
    "BSD-2-Clause": ("the BSD 2-Clause License", "BSD 2"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "BSD 3"),
    **{
        f"CC-{terms}-{version}": (f"CC {terms} {version}", f"CC {terms} {version}")
        for terms, version in product(_CC_TERMS, _CC_VERSIONS)
    },
    "CC0-1.0": ("CC0 1.0 Universal", "CC0"),
    "GPL-2.0": ("the GNU General Public License, version 2", "GNU General 2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "GNU General 3"),
    "ISC": ("the ISC License", "ISC"),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1", "Lesser 2 1"),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "Lesser 3"),
    "MIT": ("the MIT License", "MIT"),
    "MPL-2.0": ("the Mozilla Public License, version 2.0", "Mozilla 2"),
}
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "under the terms of",
)

# Official license texts and their recommended file headers.
_GNU_HEADER = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public
License as published by the Free Software Foundation, either version {version} of the License, or (at your option)
any later version.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
_BSD_TWO_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_UNLICENSE_DEDICATION = (
    "This is free and unencumbered software released into the public domain."
)


def _gnu_header(spdx_id: str, work_type: str, variant: str, version: str) -> Template:
    return Template(
        spdx_id,
        _GNU_HEADER.format(work=work_type, kind=variant, version=version),
        f"{variant} {version}",
    )


def _creative_commons_templates() -> Iterator[Template]:
    """Yield templates for the full title and the deed URL of each Creative Commons license."""
    for (terms, title), version in product(_CC_TERMS.items(), _CC_VERSIONS):
        title = (
            title.replace("NoDerivatives", "NoDerivs") if version == "3.0" else title
        )
        for text in (
            f"Creative Commons {title} {version}",
            f"creativecommons.org/licenses/{terms.lower()}/{version}",
        ):
            yield Template(f"CC-{terms}-{version}", text, key_words=text)


STANDARD_TEMPLATES = (
    *(
        Template(spdx_id, f"{prefix} {title}", keywords)
        for spdx_id, (title, keywords) in _LICENSE_TITLES.items()
        for prefix in _NOTICE_PREFIXES
    ),
    *(
        Template(spdx_id, f"SPDX-License-Identifier: {spdx_id}", spdx_id)
        for spdx_id in _LICENSE_TITLES
    ),
    *_creative_commons_templates(),
    _gnu_header("AGPL-3.0", "program", "Affero General", "3"),
    _gnu_header("GPL-2.0", "program", "General", "2"),
    _gnu_header("GPL-3.0", "program", "General", "3"),
    _gnu_header("LGPL-2.1", "library", "Lesser General", "2.1"),
    _gnu_header("LGPL-3.0", "library", "Lesser General", "3"),
    Template("Apache-2.0", _APACHE_HEADER, "Apache"),
    Template("BSD-2-Clause", _BSD_TWO_CLAUSES),
    Template("BSD-3-Clause", _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE, "endorse"),
    Template("ISC", _ISC_GRANT),
    Template("MIT", MIT_TEXT),
    Template("MPL-2.0", _MOZILLA_HEADER, "Mozilla"),
    Template("Unlicense", _UNLICENSE_DEDICATION, "unencumbered"),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved"),
)
