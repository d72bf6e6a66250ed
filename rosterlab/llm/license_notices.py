"""Notices and passages that tell common licences apart, by SPDX identifier.

Stars mark words that a text must have as they stand, next to each other: the
licence's name and version, or the clause that sets it apart. The other words
may differ in part.
"""

from __future__ import annotations

#: Names under which notices refer to a licence.
_NAMES = {
    "MIT": ["MIT License"],
    "MIT-0": ["MIT No Attribution License", "MIT-0 License"],
    "Apache-1.1": ["Apache License, Version 1.1", "Apache License 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache License v2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "BSD-4-Clause": ["BSD 4-Clause License", "4-Clause BSD License", "Original BSD License"],
    "ISC": ["ISC License"],
    "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License", "0BSD License"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1", "Mozilla Public License 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"],
    "EPL-1.0": ["Eclipse Public License, Version 1.0", "Eclipse Public License 1.0", "Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License v. 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "Zlib": ["zlib License"],
    "Unlicense": ["The Unlicense"],
    "Artistic-2.0": ["Artistic License 2.0", "Artistic License, Version 2.0"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1", "SIL Open Font License 1.1"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero v1.0", "Creative Commons CC0 1.0"],
}

_GNU = [
    ("GPL", "General Public License", "2.0", "2", "June 1991"),
    ("GPL", "General Public License", "3.0", "3", "29 June 2007"),
    ("LGPL", "Lesser General Public License", "2.1", "2.1", "February 1999"),
    ("LGPL", "Lesser General Public License", "3.0", "3", "29 June 2007"),
    ("AGPL", "Affero General Public License", "3.0", "3", "19 November 2007"),
]

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"Software\"), to *deal in the Software without restriction*, including "
    "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
    "copies of the Software, and to permit persons to whom the Software is furnished to do so"
)
_BSD = (
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the "
)
_ENDORSE = " of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software"
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "

_PASSAGES = [
    ("MIT", "Released under the *MIT License*."),
    ("MIT", _MIT),
    ("MIT-0", f"{_MIT}. *THE SOFTWARE IS PROVIDED*".replace("to do so. *", "to *do so. ")),
    ("GPL-3.0", "This work is licensed under the *GNU General Public License, version 3*."),
    ("BSD-2-Clause", f"{_BSD}*distribution. THIS SOFTWARE IS PROVIDED*"),
    ("BSD-3-Clause", f"{_BSD}*distribution. 3. Neither the name*{_ENDORSE}"),
    ("BSD-3-Clause", f"{_BSD}*distribution. Neither the name*{_ENDORSE}"),
    ("BSD-4-Clause", "*All advertising materials mentioning features* or use of this software must display the following acknowledgement"),
    ("ISC", f"{_ISC}*granted, provided that the above copyright notice* and this permission notice appear in all copies"),
    ("0BSD", f"{_ISC}*granted. THE SOFTWARE IS PROVIDED*"),
    ("Apache-2.0", "*Apache License Version 2.0, January 2004*"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the *Mozilla Public License, v. 2.0*"),
    ("MPL-2.0", "*Mozilla Public License Version 2.0 1. Definitions*"),
    ("EPL-2.0", "*Eclipse Public License - v 2.0* THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE"),
    ("EPL-1.0", "*Eclipse Public License - v 1.0* THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any *person or organization obtaining a copy of the software* and "
                "accompanying documentation covered by this license"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
             "alter it and redistribute it freely, subject to the following restrictions: 1. *The origin of this software must not be misrepresented*"),
    ("Unlicense", "This is *free and unencumbered software* released into the public domain"),
    ("OFL-1.1", "Permission is hereby granted, free of charge, to any person obtaining a *copy of the Font Software*, to use, study, "
                "copy, merge, embed, modify, redistribute, and sell modified and unmodified copies of the Font Software"),
    ("CC0-1.0", "To the extent possible under law, the author has *waived all copyright and related or neighboring rights* to this work"),
    ("CC0-1.0", "*creativecommons.org/publicdomain/zero/1.0*"),
]


def _build() -> list[tuple[str, str]]:
    found, names = list(_PASSAGES), {k: list(v) for k, v in _NAMES.items()}
    for short, name, number, version, date in _GNU:
        key = f"{short}-{number}"
        names[key] = [
            f"GNU {name}, version {version}", f"GNU {name} v{version}", f"{short} version {version}", f"{short} v{version}",
            f"{short}v{version}", f"{short}-{number}", f"version {version} of the GNU {name}",
        ]
        found.append((key, f"*GNU {name} Version {version}, {date}*"))
        found.append((key, f"you can redistribute it and/or modify it under the terms of the *GNU {name}* as published by the "
                           f"Free Software Foundation, either *version {version}* of the License"))
    for short, name in _CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            key = f"CC-{short}-{version}"
            names[key] = [f"CC {short} {version}", f"Creative Commons {name} {version}"]
            found.append((key, f"*creativecommons.org/licenses/{short}/{version}*"))
    for key, own in names.items():
        # Some names start with an article or usually stand without one.
        found += [(key, f"Licensed under {'' if name.startswith(('CC', 'The ')) else 'the '}*{name}*.") for name in own]
        # A name with a version is evidence by itself, other names are so as titles.
        found += [(key, f"*{name}*" if any(c.isdigit() for c in name) else f"*{name} Copyright*") for name in own]
        found.append((key, f"SPDX-License-*Identifier: {key}*"))
        found.append((key, f"*License: {key}*"))
    return found


TEMPLATES = _build()
