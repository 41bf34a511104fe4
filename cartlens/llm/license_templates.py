"""What common licences look like: their full texts, the headers they ask for in each file, and usual short notices."""

from __future__ import annotations

import re
from pathlib import Path

_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.
You should have received a copy of the {name} along with this {work}. If not, see <https://www.gnu.org/licenses/>."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""
#: Licences without a usual header; some are close to a better known one, which their texts would be taken for.
_TEXT_ONLY = ("Artistic-1.0-Perl", "CC0-1.0", "GFDL-1.3", "GPL-1.0", "LGPL-2.0", "MPL-1.1", "NCSA", "OFL-1.1", "Unicode-3.0")
_ELEMENTS = {"NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}


def _full(name: str) -> str:
    return (Path(__file__).parent / "license_texts" / f"{name}.txt").read_text("utf-8")


def _gnu(full: str, name: str, version: str, work: str = "program") -> list[str]:
    return [full, _GNU_HEADER.format(work=work, name=name, version=version), f"This work is licensed under the {name}, version {version}",
            f"This {work} is licensed under the {name}, version {version}"]


def _creative_commons(*elements: str) -> list[str]:
    """The texts of this family differ in their names and in the sections about each element."""
    text, name = _full("CC-BY-SA-4.0"), "-".join(["Attribution", *(_ELEMENTS[e] for e in elements)])
    if "SA" not in elements:
        for section in (r"  c\. BY-SA Compatible.*?\n\n", r"  g\. License Elements.*?\n\n", r"  b\. ShareAlike\..*?(?=Section 4)"):
            text = re.sub(section, "", text, count=1, flags=re.S)
    if "NC" in elements:
        text = text.replace("in whole or\n               in part", "in whole or\n               in part, for NonCommercial purposes only") \
            .replace("Share Adapted Material.", "Share Adapted Material for NonCommercial purposes only.") \
            + "\nNonCommercial means not primarily intended for or directed towards commercial advantage or monetary compensation."
    short = "-".join(["CC BY", *elements])
    return [text.replace("Attribution-ShareAlike", name), f"Licensed under {short} 4.0",
            f"This work is licensed under a Creative Commons {name} 4.0 International License"]


def common_licenses() -> dict[str, list[str]]:
    """Texts by SPDX identifier; the best match among those of a licence counts."""
    gpl = _full("GPL-3.0")
    return {name: [_full(name)] for name in _TEXT_ONLY} | {
        # Save for its name and a section on use over networks this is the text of the GPL.
        "AGPL-3.0": _gnu(re.sub("(?i)GNU General", "GNU Affero General", gpl), "GNU Affero General Public License", "3"),
        "Apache-2.0": [_full("Apache-2.0"), _APACHE_HEADER, "Licensed under the Apache License, Version 2.0"],
        "BSD-2-Clause": [_full("BSD-2-Clause"), "Licensed under the BSD 2-Clause License"],
        "BSD-3-Clause": [_full("BSD-3-Clause"), "Licensed under the BSD 3-Clause License",
                         "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
        "CC-BY-4.0": _creative_commons(),
        "CC-BY-NC-4.0": _creative_commons("NC"),
        "CC-BY-NC-ND-4.0": _creative_commons("NC", "ND"),
        "CC-BY-NC-SA-4.0": _creative_commons("NC", "SA"),
        "CC-BY-ND-4.0": _creative_commons("ND"),
        "CC-BY-SA-4.0": _creative_commons("SA"),
        "GPL-2.0": _gnu(_full("GPL-2.0"), "GNU General Public License", "2"),
        "GPL-3.0": _gnu(gpl, "GNU General Public License", "3"),
        "ISC": [_full("ISC"), "Licensed under the ISC License"],
        "LGPL-2.1": _gnu(_full("LGPL-2.1"), "GNU Lesser General Public License", "2.1", "library"),
        "LGPL-3.0": _gnu(_full("LGPL-3.0"), "GNU Lesser General Public License", "3", "library"),
        "MIT": [_full("MIT"), "Released under the MIT License", "Licensed under the MIT License"],
        "MPL-2.0": [_full("MPL-2.0"), _MPL_HEADER],
    }
