"""Notices, grants and terms of common public licences, by SPDX identifier and form."""

from pathlib import Path

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_3 = f"""{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License."""


def _gnu(name: str, version: str, work: str = "program") -> str:
    """The header that puts a file under a GNU licence."""
    return f"""This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published
by the Free Software Foundation, either version {version} of the License, or (at your option) any later version. This {work} is
distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY
or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."""


#: (licence, form, text); a short notice names the licence, a text grants it.
LICENSE_TEXTS = [
    ("AGPL-3.0", "text", _gnu("Affero General Public License", "3")),
    ("Apache-2.0", "notice", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "text", _APACHE),
    ("BSD-2-Clause", "text", _BSD_2),
    ("BSD-3-Clause", "notice", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", "text", _BSD_3),
    ("CC-BY-4.0", "notice", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "notice", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "notice", "Licensed under CC BY-SA 4.0"),
    ("GPL-2.0", "notice", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "text", _gnu("General Public License", "2")),
    ("GPL-3.0", "notice", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "text", _gnu("General Public License", "3")),
    ("ISC", "text", _ISC),
    ("LGPL-2.0", "text", _gnu("Library General Public License", "2", "library")),
    ("LGPL-2.1", "text", _gnu("Lesser General Public License", "2.1", "library")),
    ("LGPL-3.0", "text", _gnu("Lesser General Public License", "3", "library")),
    ("MIT", "notice", "Released under the MIT License"),
    ("MIT", "notice", "Licensed under the MIT License"),
    ("MIT", "text", _MIT),
    ("MPL-2.0", "notice", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]

#: (licence, terms), for licences whose terms are long.
LICENSE_TERMS = [(file.stem, file.read_text(encoding="utf-8")) for file in sorted(Path(__file__).with_name("license_terms").glob("*.txt"))]
