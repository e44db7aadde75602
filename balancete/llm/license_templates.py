"""Text templates for common licenses, keyed by SPDX id.

Each license has templates for its standard notices and SPDX tag. Short licenses also include the
full text, and long ones include the heading that identifies the full text.
"""

from __future__ import annotations

# Grants no rights, but commonly appears above a license that does.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
"""
_MIT_TERMS = """
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_APACHE_GRANT = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""
_APACHE_TERMS = """
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_BSD_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.
"""
_MPL_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_OLD_MPL_NOTICE = """
The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you
may not use this file except in compliance with the License.
"""
_ARTISTIC_PREAMBLE = """
The intent of this document is to state the conditions under which a Package may be copied, such
that the Copyright Holder maintains some semblance of artistic control over the development of the
package, while giving the users of the package the right to use and distribute the Package in a
more-or-less customary fashion, plus the right to make reasonable modifications.
"""

# Creative Commons license conditions by code, and editions by version.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CC_EDITIONS = {"3.0": "Unported", "4.0": "International"}


def _build_gnu_notices(name: str, version: str, release_date: str) -> tuple[str, ...]:
    return (
        f"Licensed under the GNU {name} Public License, version {version}.",
        f"This work is licensed under the GNU {name} Public License, version {version}.",
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        f" the GNU {name} Public License as published by the Free Software Foundation, either"
        f" version {version} of the License, or (at your option) any later version.",
        f"GNU {name} Public License Version {version}, {release_date}",
    )


def _build_gfdl_notices(version: str) -> tuple[str, ...]:
    return (
        f"Licensed under the GNU Free Documentation License, version {version}.",
        "Permission is granted to copy, distribute and/or modify this document under the terms of"
        f" the GNU Free Documentation License, Version {version} or any later version published by"
        " the Free Software Foundation; with no Invariant Sections, no Front-Cover Texts, and no"
        " Back-Cover Texts.",
    )


def _build_cc_notices(code: str, version: str) -> tuple[str, ...]:
    name = f"{_CC_CONDITIONS[code]} {version} {_CC_EDITIONS[version]}"
    return (
        f"Licensed under CC {code} {version}.",
        f"This work is licensed under a Creative Commons {name} License.",
    )


_NOTICES = {
    "AGPL-3.0": _build_gnu_notices("Affero General", "3", "19 November 2007"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        _APACHE_GRANT,
        _APACHE_GRANT + _APACHE_TERMS,
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    "Artistic-1.0": (_ARTISTIC_PREAMBLE,),
    "BSD-2-Clause": (
        "Licensed under the BSD 2-Clause License.",
        _BSD_CLAUSES + _BSD_DISCLAIMER,
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        _BSD_CLAUSES + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER,
    ),
    **{
        f"CC-{code}-{version}": _build_cc_notices(code, version)
        for code in _CC_CONDITIONS
        for version in _CC_EDITIONS
    },
    "CC0-1.0": (
        "This work is dedicated to the public domain under CC0 1.0 Universal.",
        "CC0 1.0 Universal",
    ),
    "GFDL-1.2": _build_gfdl_notices("1.2"),
    "GFDL-1.3": _build_gfdl_notices("1.3"),
    "GPL-1.0": ("GNU General Public License Version 1, February 1989",),
    "GPL-2.0": _build_gnu_notices("General", "2", "June 1991"),
    "GPL-3.0": _build_gnu_notices("General", "3", "29 June 2007"),
    "ISC": ("Licensed under the ISC License.", _ISC_GRANT),
    "LGPL-2.0": _build_gnu_notices("Library General", "2", "June 1991"),
    "LGPL-2.1": _build_gnu_notices("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": _build_gnu_notices("Lesser General", "3", "29 June 2007"),
    "MIT": (
        "Licensed under the MIT License.",
        "Released under the MIT License.",
        _MIT_TEXT,
        _MIT_TEXT + _MIT_TERMS,
    ),
    "MPL-1.1": (
        "Licensed under the Mozilla Public License, version 1.1.",
        _OLD_MPL_NOTICE,
    ),
    "MPL-2.0": ("Licensed under the Mozilla Public License, version 2.0.", _MPL_NOTICE),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}

LICENSE_TEMPLATES = {
    **{
        name: (*texts, f"SPDX-License-Identifier: {name}")
        for name, texts in _NOTICES.items()
    },
    ALL_RIGHTS_RESERVED: ("All rights reserved.",),
}
