"""Text templates for detecting common public licences, keyed by SPDX identifier."""

# A notice that grants no rights. It also appears in many licence headers, so other licences take precedence.
RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Common prefixes of one-line licence notices.
NOTICE_PREFIXES = [
    "Licensed under the",
    "Released under the",
    "Distributed under the",
    "This work is licensed under the",
]

# Licence names as they appear in one-line notices.
LICENSE_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0-1.0": ["CC0 1.0 Universal Public Domain Dedication"],
    "GFDL-1.2": ["GNU Free Documentation License, version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, version 1.3"],
    "GPL-1.0": ["GNU General Public License, version 1"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "ISC": ["ISC License"],
    "LGPL-2.0": ["GNU Library General Public License, version 2"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "MIT": ["MIT License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "Unlicense": ["Unlicense"],
}

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any "
    "later version."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)
_BSD_NO_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)

# Grant clauses from the licence texts and their standard file headers.
PARAGRAPHS = {
    "AGPL-3.0": [_GNU_HEADER.format("Affero General", 3)],
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"
    ],
    "BSD-2-Clause": [_BSD_CONDITIONS],
    "BSD-3-Clause": [f"{_BSD_CONDITIONS} {_BSD_NO_ENDORSEMENT}", _BSD_NO_ENDORSEMENT],
    "GPL-2.0": [_GNU_HEADER.format("General", 2)],
    "GPL-3.0": [_GNU_HEADER.format("General", 3)],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ],
    "LGPL-2.0": [_GNU_HEADER.format("Library General", 2)],
    "LGPL-2.1": [_GNU_HEADER.format("Lesser General", 2.1)],
    "LGPL-3.0": [_GNU_HEADER.format("Lesser General", 3)],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:"
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at"
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}

# Official titles of the long licences.
TITLES = {
    "AGPL-3.0": "GNU Affero General Public License, Version 3, 19 November 2007",
    "Apache-2.0": "Apache License, Version 2.0, January 2004, http://www.apache.org/licenses/",
    "CC0-1.0": "CC0 1.0 Universal",
    "GFDL-1.2": "GNU Free Documentation License, Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License, Version 1.3, 3 November 2008",
    "GPL-1.0": "GNU General Public License, Version 1, February 1989",
    "GPL-2.0": "GNU General Public License, Version 2, June 1991",
    "GPL-3.0": "GNU General Public License, Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License, Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License, Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License, Version 3, 29 June 2007",
    "MPL-1.1": "Mozilla Public License, Version 1.1",
    "MPL-2.0": "Mozilla Public License, Version 2.0",
}

_BSD_DISCLAIMER = (
    'This software is provided by the copyright holders and contributors "as is" and any express or implied '
    "warranties, including, but not limited to, the implied warranties of merchantability and fitness for a "
    "particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any "
    "direct, indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, "
    "procurement of substitute goods or services; loss of use, data, or profits; or business interruption) however "
    "caused and on any theory of liability, whether in contract, strict liability, or tort (including negligence or "
    "otherwise) arising in any way out of the use of this software, even if advised of the possibility of such damage."
)

# Text that follows the grant clause in the full text of the short licences, which may have no title.
CLOSING_PARAGRAPHS = {
    "BSD-2-Clause": _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_DISCLAIMER,
    "ISC": (
        'The software is provided "as is" and the author disclaims all warranties with regard to this software '
        "including all implied warranties of merchantability and fitness. In no event shall the author be liable for "
        "any special, direct, indirect, or consequential damages or any damages whatsoever resulting from loss of "
        "use, data or profits, whether in an action of contract, negligence or other tortious action, arising out of "
        "or in connection with the use or performance of this software."
    ),
    "MIT": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        'portions of the Software. The software is provided "as is", without warranty of any kind, express or '
        "implied, including but not limited to the warranties of merchantability, fitness for a particular purpose "
        "and noninfringement. In no event shall the authors or copyright holders be liable for any claim, damages or "
        "other liability, whether in an action of contract, tort or otherwise, arising from, out of or in connection "
        "with the software or the use or other dealings in the software."
    ),
}

# Regex patterns for licence families, matched against normalised text (lower-cased and single-spaced).
FAMILIES = [
    "apache",
    "bsd",
    "cc|creative commons",
    "cc0",
    "gnu|[al]?gpl(v\\d)?|gfdl",
    "isc",
    "mit",
    "mozilla|mpl",
    "unlicense|unencumbered",
]
# Regex patterns for terms that distinguish licence variants or change a notice's meaning, such as negations.
QUALIFIERS = [
    "advertising",
    "affero|agpl(v\\d)?",
    "commercial(ly)?|nc|noncommercial",
    "commons clause",
    "endorse",
    "free documentation|gfdl",
    "lesser|lgpl(v\\d)?|library general",
    "nd|no ?deriv(ative)?s",
    "never|no longer|not(?! limited)|\\w+n t",
    "sa|share ?alike",
]

# (SPDX identifier, template text) pairs.
TEMPLATES = (
    *(
        (spdx_id, f"{prefix} {name}")
        for spdx_id, names in LICENSE_NAMES.items()
        for name in names
        for prefix in NOTICE_PREFIXES
    ),
    *((spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in LICENSE_NAMES),
    *(
        (spdx_id, paragraph)
        for spdx_id, paragraphs in PARAGRAPHS.items()
        for paragraph in paragraphs
    ),
    *(
        (spdx_id, f"{PARAGRAPHS[spdx_id][0]} {closing}")
        for spdx_id, closing in CLOSING_PARAGRAPHS.items()
    ),
    *TITLES.items(),
    (RIGHTS_RESERVED, "All rights reserved."),
)
