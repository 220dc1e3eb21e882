"""Text templates for the common licence families: standard notices and well-known sentences."""

from __future__ import annotations

# Phrases that commonly precede a licence name in a notice.
_NOTICE_PREFIXES = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "Available under {}",
    "under the terms of {}",
)

# The names of each family's licences as they appear in notices, and their SPDX identifiers.
_LICENCE_NAMES = {
    "MIT": (("the MIT License",), ("MIT",)),
    "Apache": (
        (
            "the Apache License, Version 2.0",
            "the Apache 2.0 License",
            "the Apache License",
        ),
        ("Apache-2.0",),
    ),
    "BSD": (
        ("the BSD License", "the BSD 3-Clause License", "the BSD 2-Clause License"),
        ("BSD-3-Clause", "BSD-2-Clause"),
    ),
    "ISC": (("the ISC License",), ("ISC",)),
    "MPL": (("the Mozilla Public License",), ("MPL-2.0",)),
    "GPL": (
        (
            "the GNU General Public License",
            "the GNU GPL",
            "the GPL",
            "the GPLv2",
            "the GPLv3",
        ),
        ("GPL-2.0", "GPL-3.0"),
    ),
    "LGPL": (
        ("the GNU Lesser General Public License", "the GNU LGPL", "the LGPL"),
        ("LGPL-2.1", "LGPL-3.0"),
    ),
    "AGPL": (
        ("the GNU Affero General Public License", "the GNU AGPL", "the AGPL"),
        ("AGPL-3.0",),
    ),
    "CC-BY": (
        (
            "CC BY 4.0",
            "CC BY 3.0",
            "a Creative Commons Attribution 4.0 International License",
        ),
        ("CC-BY-4.0",),
    ),
    "CC-BY-SA": (
        (
            "CC BY-SA",
            "a Creative Commons Attribution-ShareAlike",
            "the Creative Commons Attribution-ShareAlike",
        ),
        ("CC-BY-SA-4.0",),
    ),
    "CC-BY-NC": (
        (
            "CC BY-NC",
            "a Creative Commons Attribution-NonCommercial",
            "the Creative Commons Attribution-NonCommercial",
        ),
        ("CC-BY-NC-4.0", "CC-BY-NC-SA-4.0", "CC-BY-NC-ND-4.0"),
    ),
    "CC-BY-ND": (
        ("CC BY-ND", "a Creative Commons Attribution-NoDerivatives"),
        ("CC-BY-ND-4.0",),
    ),
    "public-domain": (("CC0", "the Unlicense"), ("CC0-1.0", "Unlicense")),
}

# Sentences from the published texts of the licences.
_LICENCE_SENTENCES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software",
    ),
    "Apache": (
        "you may not use this file except in compliance with the License",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "If a copy of the MPL was not distributed with this file, You can obtain one",
    ),
    "GPL": (
        "You should have received a copy of the GNU General Public License along with this program",
    ),
    "LGPL": (
        "You should have received a copy of the GNU Lesser General Public License along with this library",
    ),
    "AGPL": (
        "You should have received a copy of the GNU Affero General Public License along with this program",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "dedicated to the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "No part of this publication may be reproduced, distributed, or transmitted in any form or by any means",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
    ),
}

# Training examples for the unknown class: licences outside these families, and licence-like text that grants nothing.
OTHER_TEMPLATES = (
    *(
        prefix.format(name)
        for prefix in _NOTICE_PREFIXES
        for name in (
            "the Artistic License",
            "the Boost Software License, Version 1.0",
            "the Eclipse Public License 2.0",
            "the European Union Public Licence",
            "the GNU Free Documentation License",
            "the Open Database License",
            "the zlib License",
        )
    ),
    "You need a valid license to drive in this state",
    "The library is open to the general public",
    "All seats are reserved",
    "The new version was released under pressure",
)


def _build_templates(family: str) -> tuple[str, ...]:
    names, spdx_ids = _LICENCE_NAMES.get(family, ((), ()))
    return (
        *(prefix.format(name) for name in names for prefix in _NOTICE_PREFIXES),
        *(f"SPDX-License-Identifier: {spdx_id}" for spdx_id in spdx_ids),
        *_LICENCE_SENTENCES.get(family, ()),
    )


TEMPLATES = {
    family: _build_templates(family) for family in _LICENCE_NAMES | _LICENCE_SENTENCES
}
