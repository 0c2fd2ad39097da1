"""License families recognized by the scan, and their notice templates."""

# Category of each license family, ordered from least to most restrictive.
LICENSE_CATEGORIES = {
    "public-domain": "permissive",
    "MIT": "permissive",
    "BSD": "permissive",
    "Apache": "permissive",
    "CC-BY": "permissive",
    "MPL": "copyleft",
    "LGPL": "copyleft",
    "CC-BY-SA": "copyleft",
    "GFDL": "copyleft",
    "GPL": "copyleft",
    "AGPL": "copyleft",
    "CC-BY-ND": "restricted",
    "CC-BY-NC": "restricted",
    "proprietary": "restricted",
}

# Excerpts from the license texts and from the notices their publishers recommend.
NOTICES = {
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights.",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "The contents of this file are subject to the Mozilla Public License Version 1.1.",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation.",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation.",
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation.",
    ),
    "GFDL": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License.",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
}

# License names used in titles and short notices, and their SPDX identifiers, by family.
NAMES = {
    "public-domain": ("CC0", "Unlicense"),
    "MIT": ("MIT License", "MIT License (MIT)"),
    "BSD": ("BSD License", "BSD 3-Clause License"),
    "Apache": ("Apache License", "Apache 2.0"),
    "CC-BY": ("CC BY", "Creative Commons Attribution License"),
    "MPL": ("Mozilla Public License", "MPL"),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL",
        "LGPLv3",
    ),
    "CC-BY-SA": ("CC BY-SA",),
    "GFDL": ("GNU Free Documentation License", "GFDL"),
    "GPL": ("GNU General Public License", "GNU GPL", "GPL", "GPLv2", "GPLv3"),
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPL", "AGPLv3"),
    "CC-BY-ND": ("CC BY-ND",),
    "CC-BY-NC": ("CC BY-NC", "CC BY-NC-SA", "CC BY-NC-ND"),
}
# Spelling variants of the Creative Commons conditions across license versions.
CONDITIONS = {
    "CC-BY-SA": ("ShareAlike", "Share Alike"),
    "CC-BY-ND": ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"),
    "CC-BY-NC": ("NonCommercial", "Non-Commercial"),
}
IDENTIFIERS = {
    "public-domain": ("CC0-1.0", "Unlicense"),
    "MIT": ("MIT",),
    "BSD": ("BSD", "BSD-3-Clause"),
    "Apache": ("Apache-2.0",),
    "CC-BY": ("CC-BY-4.0",),
    "MPL": ("MPL-2.0",),
    "LGPL": ("LGPL-3.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",),
    "GFDL": ("GFDL-1.3",),
    "GPL": ("GPL-3.0",),
    "AGPL": ("AGPL-3.0",),
    "CC-BY-ND": ("CC-BY-ND-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0",),
}
FIELDS = ("SPDX-License-Identifier:", "License:")
GRANT_PHRASES = (
    "Licensed under",
    "Released under",
    "This work is licensed under",
    "Distributed under",
    "Available under",
    "Distributed under the terms of",
)

# Other license families that a license's text cites without granting them.
CITED_LICENSES = {
    "MPL": ("LGPL", "GPL", "AGPL"),
    "LGPL": ("GPL",),
    "GFDL": ("CC-BY-SA", "GPL"),
    "GPL": ("LGPL", "AGPL"),
    "AGPL": ("GPL",),
}

# Words that are ignored, along with numbers, so all versions of a license normalize to the same tokens.
STOP_WORDS = (
    "a",
    "an",
    "the",
    "v",
    "version",
    "international",
    "unported",
    "generic",
    "universal",
    "january",
    "february",
    "march",
    "april",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# Keywords that distinguish licenses. A notice must have exactly the same keywords as its template.
KEY_WORDS = frozenset(
    """cc0 unlicense mit bsd apache mozilla mpl gnu gfdl lesser lgpl lgplv3 gpl gplv2 gplv3 affero agpl agplv3
    cc attribution sa sharealike alike nd noderivatives noderivs derivs derivatives derivative
    nc noncommercial commercial reserved""".split()
)

# Words that negate the rest of their clause or make it hypothetical. "t" comes from tokenizing "n't".
NEGATION_WORDS = frozenset(
    "not no never neither nor cannot none formerly previously if unless whether would t".split()
)

# Sentence templates that mention a license without granting it.
MENTION_TEMPLATES = (
    "This work is not licensed under {}.",
    "It is no longer available under {}.",
    "We have never released anything under {}.",
    "The article compares {} with other options.",
    "What does {} allow?",
)

# Text that often precedes a notice without changing its meaning.
PREAMBLES = (
    "Copyright (c) 2020 The Authors.",
    "Copyright 2019 The Company. All rights reserved.",
    "This project is",
)

# Sentences that share vocabulary with notices but don't grant a license.
HARD_NEGATIVES = (
    "He studied at MIT and later renewed his driving license.",
    "The Apache lived in the southwest, and the gnu is an antelope.",
    "The general public is invited to the foundation's open day.",
    "All seats are reserved, and all tickets are free of charge.",
    "The prisoner was released under the terms of the treaty.",
    "The pharmacy is licensed under the law of the state.",
    "This work is available under the counter at the library.",
    "Version 2.0 of the software was released in May, and version 4.0 by the autumn.",
    "Human rights are the subject of this publication.",
    "The House of Commons granted permission for a creative use of the public domain name.",
    "Which license should I choose for the source code of this program?",
    "The goods are distributed under the following conditions.",
)


def names() -> list[tuple[str, str]]:
    """Return all license names as (family, name) pairs."""
    suffixes = ["", *CONDITIONS["CC-BY-SA"], *CONDITIONS["CC-BY-ND"]]
    variants = {
        **CONDITIONS,
        "CC-BY-NC": [
            f"{nc} {suffix}" for nc in CONDITIONS["CC-BY-NC"] for suffix in suffixes
        ],
    }
    return [
        *((family, name) for family, aliases in NAMES.items() for name in aliases),
        *(
            (family, f"Creative Commons Attribution {term} License")
            for family, terms in variants.items()
            for term in terms
        ),
    ]


def get_titles() -> list[tuple[str, str]]:
    """Return (family, name) pairs for names that declare a license when they make up a whole paragraph."""
    return [
        (family, name)
        for family, name in names()
        if "License" in name or name.startswith("CC")
    ]


def get_templates() -> list[tuple[str, str]]:
    """Return (family, text) pairs for all templates that declare a license anywhere in a paragraph."""
    return [
        *((family, text) for family, texts in NOTICES.items() for text in texts),
        *(
            (family, f"{grant} {name}.")
            for family, name in names()
            for grant in GRANT_PHRASES
        ),
        *(
            (family, f"{field} {spdx_id}")
            for family, ids in IDENTIFIERS.items()
            for spdx_id in ids
            for field in FIELDS
        ),
    ]


def get_negative_examples() -> list[str]:
    """Return sentences that use notice vocabulary or license names without granting a license."""
    return [
        *HARD_NEGATIVES,
        *(
            template.format(name)
            for _, name in names()
            for template in MENTION_TEMPLATES
        ),
    ]
