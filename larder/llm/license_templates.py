"""Default text templates for license detection."""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")


class Template(NamedTuple):
    """A text snippet that identifies a license. Matching ignores case and punctuation."""

    license: str
    category: str
    text: str


# Maps (SPDX identifier, category) to common license names and the start of the standard notice.
_TEMPLATE_TEXTS = {
    ("AGPL-3.0", "copyleft"): (
        "GNU Affero General Public License, version 3",
        "SPDX-License-Identifier: AGPL-3.0",
        "under the terms of the GNU Affero General Public License as published by the Free Software"
        " Foundation, either version 3 of the License",
    ),
    ("Apache-2.0", "permissive"): (
        "Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "under the Apache 2.0 license",
    ),
    ("BSD-2-Clause", "permissive"): ("BSD 2-Clause License",),
    ("BSD-3-Clause", "permissive"): (
        "BSD 3-Clause License",
        "nor the names of its contributors may be used to endorse or promote products derived from"
        " this software without specific prior written permission",
    ),
    ("CC-BY-4.0", "permissive"): ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    ("CC-BY-NC-4.0", "restricted"): ("CC BY-NC 4.0", "Attribution-NonCommercial 4.0"),
    ("CC-BY-NC-ND-4.0", "restricted"): (
        "CC BY-NC-ND 4.0",
        "NonCommercial-NoDerivatives 4.0",
    ),
    ("CC-BY-NC-SA-4.0", "restricted"): (
        "CC BY-NC-SA 4.0",
        "NonCommercial-ShareAlike 4.0",
    ),
    ("CC-BY-ND-4.0", "restricted"): ("CC BY-ND 4.0", "Attribution-NoDerivatives 4.0"),
    ("CC-BY-SA-4.0", "copyleft"): ("CC BY-SA 4.0", "Attribution-ShareAlike 4.0"),
    ("CC0-1.0", "public_domain"): ("CC0 1.0",),
    ("GPL-2.0", "copyleft"): (
        "General Public License, version 2",
        "SPDX-License-Identifier: GPL-2.0",
        "under the terms of the GNU General Public License as published by the Free Software"
        " Foundation; either version 2 of the License",
    ),
    ("GPL-3.0", "copyleft"): (
        "General Public License, version 3",
        "SPDX-License-Identifier: GPL-3.0",
        "under the terms of the GNU General Public License as published by the Free Software"
        " Foundation, either version 3 of the License",
    ),
    ("ISC", "permissive"): (
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice",
    ),
    ("LGPL-3.0", "copyleft"): (
        "GNU Lesser General Public License, version 3",
        "SPDX-License-Identifier: LGPL-3.0",
        "under the terms of the GNU Lesser General Public License as published by the Free Software"
        " Foundation, either version 3 of the License",
    ),
    ("LicenseRef-All-Rights-Reserved", "proprietary"): ("All rights reserved",),
    ("MIT", "permissive"): (
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    ("MPL-2.0", "copyleft"): (
        "Mozilla Public License, version 2.0",
        "SPDX-License-Identifier: MPL-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    ("Unlicense", "public_domain"): (
        "This is free and unencumbered software released into the public domain",
    ),
}

TEMPLATES = tuple(
    Template(*key, text) for key, texts in _TEMPLATE_TEXTS.items() for text in texts
)
