"""Text templates for detecting common licenses."""

from typing import NamedTuple

# Ordered from least to most restrictive. A document takes the terms of its strictest license.
LICENSE_TERMS = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "noncommercial",
    "reserved",
)


class LicenseTemplate(NamedTuple):
    """One text variant of a license. ``license`` is the SPDX identifier, where one exists."""

    license: str
    terms: str
    text: str


# Each entry is (license, terms, *texts). Texts are short notices or the start of the standard text.
_LICENSE_TEXTS = (
    (
        "MIT",
        "permissive",
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    (
        "Apache-2.0",
        "permissive",
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "BSD",
        "permissive",
        "BSD 2-Clause",
        "BSD 3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    (
        "ISC",
        "permissive",
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    (
        "GPL-2.0",
        "copyleft",
        "GNU General Public License, version 2",
        "SPDX-License-Identifier: GPL-2.0",
    ),
    (
        "GPL-3.0",
        "copyleft",
        "GNU General Public License, version 3",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    (
        "GPL",
        "copyleft",
        "terms of the GNU General Public License as published",
    ),
    ("LGPL", "copyleft", "GNU Lesser General Public License"),
    ("AGPL", "copyleft", "GNU Affero General Public License"),
    (
        "MPL-2.0",
        "copyleft",
        "Mozilla Public License, version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    ("CC0-1.0", "public_domain", "CC0 1.0", "creativecommons.org/publicdomain/zero"),
    (
        "Unlicense",
        "public_domain",
        "This is free and unencumbered software released into the public domain",
    ),
    ("CC-BY-4.0", "permissive", "CC BY 4.0", "Creative Commons Attribution 4.0"),
    (
        "CC-BY-SA-3.0",
        "copyleft",
        "CC BY-SA 3.0",
        "Creative Commons Attribution-ShareAlike 3.0",
    ),
    (
        "CC-BY-SA-4.0",
        "copyleft",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0",
    ),
    (
        "CC-BY-ND-4.0",
        "no_derivatives",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0",
    ),
    (
        "CC-BY-NC-4.0",
        "noncommercial",
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0",
    ),
    (
        "CC-BY-NC-SA-4.0",
        "noncommercial",
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ),
    (
        "CC-BY-NC-ND-4.0",
        "noncommercial",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ),
    ("All-Rights-Reserved", "reserved", "All rights reserved"),
)

LICENSE_TEMPLATES = tuple(
    LicenseTemplate(name, terms, text)
    for name, terms, *texts in _LICENSE_TEXTS
    for text in texts
)
