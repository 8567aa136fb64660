"""Text templates for detecting common licences, keyed by SPDX identifier."""

# This notice grants no rights. Any licence found in the same file takes precedence.
RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Common names for each licence.
LICENCE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the GNU AGPLv3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "EPL-2.0": ["the Eclipse Public License 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPLv3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the GNU LGPLv3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "Unlicense": ["the Unlicense"],
}

# Typical notice phrases, with a placeholder for the licence name.
PHRASE_TEMPLATES = [
    "{}",
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "Distributed under the terms of {}",
    "This file is licensed under {}",
    "This project is licensed under {}",
    "This work is licensed under {}",
]

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {} Public License as published by the Free Software Foundation, either version {} of "
    "the License, or (at your option) any later version."
)

# Standard licence headers and distinctive sentences from the full licence texts.
LICENCE_PASSAGES = {
    "AGPL-3.0": [
        _GNU_HEADER.format("Affero General", "3"),
        "GNU Affero General Public License Version 3, 19 November 2007",
    ],
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
        'The ASF licenses this file to You under the Apache License, Version 2.0 (the "License"); '
        "you may not use this file except in compliance with the License.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:"
    ],
    "BSD-3-Clause": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written "
        "permission."
    ],
    "GPL-2.0": [
        _GNU_HEADER.format("General", "2"),
        "GNU General Public License Version 2, June 1991",
    ],
    "GPL-3.0": [
        _GNU_HEADER.format("General", "3"),
        "GNU General Public License Version 3, 29 June 2007",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ],
    "LGPL-2.1": [
        _GNU_HEADER.format("Lesser General", "2.1"),
        "GNU Lesser General Public License Version 2.1, February 1999",
    ],
    "LGPL-3.0": [
        _GNU_HEADER.format("Lesser General", "3"),
        "GNU Lesser General Public License Version 3, 29 June 2007",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:"
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/."
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    RIGHTS_RESERVED: ["All rights reserved."],
}


def build_default_templates() -> dict[str, list[str]]:
    """Return each licence's passages, SPDX tag and all combinations of name and notice phrase."""
    templates = {
        licence: list(passages) for licence, passages in LICENCE_PASSAGES.items()
    }
    for licence, names in LICENCE_NAMES.items():
        notices = [phrase.format(name) for name in names for phrase in PHRASE_TEMPLATES]
        templates.setdefault(licence, []).extend(
            [f"SPDX-License-Identifier: {licence}", *notices]
        )
    return templates
