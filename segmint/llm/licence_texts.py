"""Wording of common licences: how texts name them, their standard notices, and short licences in full."""

from __future__ import annotations

_LEADS = ("licensed under", "released under", "distributed under", "available under", "published under", "under the terms of")
_NAMES = {
    "MIT-short": ["the MIT License"],
    "Apache": ["the Apache License"],
    "Apache-2.0": ["the Apache License 2.0", "the Apache License, Version 2.0", "the Apache 2.0 License"],
    "GPL": ["the GNU General Public License", "the GNU GPL"],
    "GPL-2.0": ["the GNU General Public License version 2", "the GNU General Public License v2.0", "the GPLv2", "the GNU GPL v2"],
    "GPL-3.0": ["the GNU General Public License version 3", "the GNU General Public License v3.0", "the GPLv3", "the GNU GPL v3"],
    "LGPL": ["the GNU Lesser General Public License", "the GNU LGPL"],
    "LGPL-2.1": ["the GNU Lesser General Public License version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License version 3"],
    "AGPL": ["the GNU Affero General Public License", "the GNU AGPL"],
    "AGPL-3.0": ["the GNU Affero General Public License version 3"],
    "BSD": ["the BSD License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License"],
    "ISC": ["the ISC License"],
    "Unlicense": ["the Unlicense"],
    "Zlib": ["the zlib License"],
    "BSL-1.0": ["the Boost Software License"],
    "MPL-2.0": ["the Mozilla Public License 2.0", "the Mozilla Public License, version 2.0"],
} | {
    f"CC-{code}-4.0": [f"CC {code} 4.0", f"a Creative Commons {name} 4.0 International License", f"the Creative Commons {name} 4.0 License"]
    for code, name in {
        "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    }.items()
}

_GNU = (
    "free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. """
_BSD_3 = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission. """
_BSD_END = """This software is provided by the copyright holders and contributors "as is" and any express or implied
warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are
disclaimed. In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental, special,
exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or services; loss of use,
data, or profits; or business interruption) however caused and on any theory of liability, whether in contract, strict
liability, or tort (including negligence or otherwise) arising in any way out of the use of this software, even if advised of
the possibility of such damage."""

_NOTICES = {
    "GPL-2.0": [_GNU.format("General Public License", "2")],
    "GPL-3.0": [_GNU.format("General Public License", "3")],
    "LGPL-2.1": [_GNU.format("Lesser General Public License", "2.1")],
    "LGPL-3.0": [_GNU.format("Lesser General Public License", "3")],
    "AGPL-3.0": [_GNU.format("Affero General Public License", "3")],
    "Apache-2.0": ["""Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required
by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions
and limitations under the License."""],
    "MIT": ["""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall
be included in all copies or substantial portions of the Software. The Software is provided "as is", without warranty of any
kind, express or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and
noninfringement. In no event shall the authors or copyright holders be liable for any claim, damages or other liability, whether
in an action of contract, tort or otherwise, arising from, out of or in connection with the Software or the use or other dealings
in the Software."""],
    "BSD-2-Clause": [_BSD_2 + _BSD_END],
    "BSD-3-Clause": [_BSD_2 + _BSD_3 + _BSD_END],
    "ISC": ["""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. The software is provided "as
is" and the author disclaims all warranties with regard to this software including all implied warranties of merchantability and
fitness. In no event shall the author be liable for any special, direct, indirect, or consequential damages or any damages
whatsoever resulting from loss of use, data or profits, whether in an action of contract, negligence or other tortious action,
arising out of or in connection with the use or performance of this software."""],
    "Unlicense": ["""This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means."""],
    "Zlib": ["""This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for any
purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions"""],
}

WORDINGS = {
    name: [f"{lead} {x}" for x in _NAMES.get(name, []) for lead in _LEADS] + _NOTICES.get(name, []) for name in {**_NAMES, **_NOTICES}
}
