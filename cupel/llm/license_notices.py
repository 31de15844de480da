"""Templates for common license notices, keyed by SPDX identifier where one exists.

Square brackets mark a variable part: the standard wording first, then alternatives separated by
`|`. The wildcard `*` matches any name of a few words.
"""

_GNU_HEADER = (
    "This [program|library|file|software] is free software: you can redistribute it and/or modify "
    "it under the terms of the {name} as published by the Free Software Foundation, either version "
    "{version} of the License, or (at your option) any later version."
)
_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: [1.|a|] Redistributions of source "
    "code must retain the [above|] copyright notice, this list of conditions and the following "
    "disclaimer. [2.|b|] Redistributions in binary form must reproduce the [above|] copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or "
    "other materials provided with the distribution."
)
_BSD_ENDORSEMENT = (
    "[3.|c|] Neither the name of [the copyright holder|*] nor the names of its contributors may be "
    "used to endorse or promote products derived from this software without specific prior written "
    "permission."
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any [person|individual] obtaining a copy of "
    'this software and associated documentation files (the "[Software|Materials]"), to deal in the '
    "[Software|Materials] without restriction, including without limitation the rights to use, "
    "copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "[Software|Materials], and to permit persons to whom the [Software is|Materials are] furnished "
    "to do so, subject to the following conditions:"
)
_LICENSE_NAMES = {
    "MIT": "[the|an|] MIT [License|Licence]",
    "Apache-2.0": "[the|] Apache [License|Licence], [Version|v|] 2.0",
    "MPL-2.0": "[the|] Mozilla Public [License|Licence], [version|v|] 2.0",
    "BSD-2-Clause": "[the|a|] BSD 2-Clause [License|Licence]",
    "BSD-3-Clause": "[the|a|] BSD 3-Clause [License|Licence]",
    "CC0-1.0": "CC0 1.0",
    **{
        spdx_id: f"[the|] {name}, [version|v|] {version}"
        for spdx_id, (name, version) in _GNU_LICENSES.items()
    },
    **{f"CC-{terms}-4.0": f"CC {terms} 4.0" for terms in _CREATIVE_COMMONS},
}

# (license id, notice template) pairs. A license can have several templates.
NOTICE_TEMPLATES: tuple[tuple[str, str], ...] = (
    *(
        (spdx_id, f"{verb} under {name}")
        for spdx_id, name in _LICENSE_NAMES.items()
        for verb in (
            "[Licensed|Licenced]",
            "[Released|Distributed|Published|Provided|Available]",
        )
    ),
    *((spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in _LICENSE_NAMES),
    *(
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}-{suffix}")
        for spdx_id in _GNU_LICENSES
        for suffix in ("only", "or-later")
    ),
    *(
        (spdx_id, _GNU_HEADER.format(name=name, version=v))
        for spdx_id, (name, v) in _GNU_LICENSES.items()
    ),
    *(
        (
            f"CC-{terms}-4.0",
            f"licensed under a Creative Commons {name} 4.0 International License",
        )
        for terms, name in _CREATIVE_COMMONS.items()
    ),
    ("MIT", _MIT_GRANT),
    ("BSD-2-Clause", _BSD_CLAUSES),
    ("BSD-3-Clause", f"{_BSD_CLAUSES} {_BSD_ENDORSEMENT}"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("All-Rights-Reserved", "All rights reserved."),
)

# Word prefixes used to locate candidate notices in a text. Every notice contains at least one.
TRIGGER_KEYWORDS = tuple(
    "cc copyright licen permission redistribut releas reserved unencumbered".split()
)

# Words that negate or qualify a notice when they precede or follow it in the same sentence.
NEGATIONS = frozenset(
    "no not never neither nor none nothing cannot false untrue".split()
)
PRECEDING_HEDGE_WORDS = NEGATIONS | frozenset(
    "if unless whether were would could might should formerly previously once".split()
)
FOLLOWING_RESTRICTION_WORDS = NEGATIONS | frozenset(
    "but however only except exception exceptions excluding unless until restriction restrictions "
    "prohibited forbidden revoked withdrawn".split()
)
