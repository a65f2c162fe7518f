"""Reference texts for well-known licences and their notices, keyed by SPDX identifier."""

# Paragraphs shared by several licences.
_MIT_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

# Full text for short licences, and the standard file header for long ones.
LICENSE_TEXTS = {
    "0BSD": f"""
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.
{_ISC_DISCLAIMER}""",
    "Apache-2.0": """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
""",
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "GPL-3.0": """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more
details. You should have received a copy of the GNU General Public License along with this program. If not, see
<https://www.gnu.org/licenses/>.
""",
    "ISC": f"""
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
{_ISC_DISCLAIMER}""",
    "MIT": f"""
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
{_MIT_DISCLAIMER}""",
    "MPL-2.0": """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
""",
    "Zlib": """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable
for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
it and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.
3. This notice may not be removed or altered from any source distribution.
""",
}

# Digests of the normalised full text of long licences, computed from Debian's common-licenses files.
LICENSE_DIGESTS = {
    "Apache-2.0": "fee939b456d512d47f6572aea6de5b7d6c6635c4f41a279e1084103d97bd57a6",
    "CC0-1.0": "0be8bc0a921f3b296af4a94f7803ddff664824d9dbc15207f3134fcac4f4a8f5",
    "GFDL-1.3": "a0a1b19376634c47f072841d16b70c7bfde6347cd4360825868979dec6428bfb",
    "GPL-2.0": "ddf147505fc845b577f36ddf9a0887db591f2c964b8a38cc613fa4339e7c6dd1",
    "GPL-3.0": "e07f445b04d51f802db726f8eb91088d2d41f55c3ecfbc11d2250e23040fce18",
    "LGPL-2.1": "97364ec8479e844ff5d27c24950e43c628c4973ec12f5611b941b6db17ff8364",
    "LGPL-3.0": "1dac32efd908fd483261d5f3f3c86d3534039bc719270b7b0a18cc2cabbd21c3",
    "MPL-1.1": "0d0a1188a45a269612a678e477e8d9a7a89676b81bc18d822390d5f3d3d16dd4",
    "MPL-2.0": "e39ea8d0b089465a75f19cf69fa3339f1443edd5b771b89b14f810b62f161d26",
}

# Aliases used for each licence in titles and notices, in addition to its SPDX identifier.
LICENSE_NAMES = {
    "0BSD": ("BSD Zero Clause",),
    "AGPL-3.0": ("AGPLv3", "GNU Affero General Public License, version 3"),
    "Apache-2.0": ("Apache License 2.0", "Apache License, Version 2.0"),
    "BSD-2-Clause": ("2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("3-Clause BSD", "New BSD"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International",),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International",),
    "CC-BY-NC-ND-4.0": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International",
    ),
    "CC-BY-NC-SA-4.0": (
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
    ),
    "CC-BY-ND-4.0": ("Creative Commons Attribution-NoDerivatives 4.0 International",),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International",),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "GPL-2.0": (
        "GPLv2",
        "GNU General Public License, version 2",
        "GNU General Public License v2.0",
    ),
    "GPL-3.0": (
        "GPLv3",
        "GNU General Public License, version 3",
        "GNU General Public License v3.0",
    ),
    "ISC": (),
    "LGPL-2.1": ("LGPLv2.1", "GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": ("LGPLv3", "GNU Lesser General Public License, version 3"),
    "MIT": ("MIT License (MIT)", "Expat"),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, version 2.0"),
    "Unlicense": (),
    "Zlib": (),
}

# Phrases that can precede the licence name in a single-line notice, as one tuple of alternatives per position.
NOTICE_PREFIXES = (
    (
        "",
        "This code is",
        "This file is",
        "This project is",
        "This software is",
        "This work is",
    ),
    ("available", "distributed", "licensed", "released"),
    ("under", "under a", "under the", "under the terms of the"),
)
SPDX_TAG = "SPDX-License-Identifier:"
ALL_RIGHTS_RESERVED_TEXT = "All rights reserved."
ALL_RIGHTS_RESERVED_ID = "LicenseRef-All-Rights-Reserved"
