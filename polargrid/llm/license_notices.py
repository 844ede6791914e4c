"""Default licence names and notice templates for licence scans."""

from __future__ import annotations

from typing import NamedTuple


class Notice(NamedTuple):
    """A licence label and the text that identifies it."""

    label: str
    text: str


# Licence names, matched as exact word sequences anywhere in a document.
LICENSE_NAMES = (
    Notice("mit", "MIT License"),
    Notice("apache", "Apache License"),
    Notice("gpl", "General Public License"),
)

# Distinctive sentences from common public licences, and the one-line notices that refer to them.
TEMPLATES = (
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ),
    Notice("mit", "SPDX-License-Identifier: MIT"),
    Notice(
        "apache",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the "
        "License. You may obtain a copy of the License",
    ),
    Notice("apache", "Licensed under the Apache License, Version 2.0"),
    Notice("apache", "SPDX-License-Identifier: Apache-2.0"),
    Notice(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    Notice("gpl", "Licensed under the GNU General Public License"),
    Notice("gpl", "SPDX-License-Identifier: GPL"),
    Notice("lgpl", "GNU Lesser General Public License"),
    Notice("agpl", "GNU Affero General Public License"),
    Notice(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies. "
        "The author disclaims all warranties with regard to this software",
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Notice("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    Notice("creative-commons", "Licensed under CC BY"),
    Notice("creative-commons", "Licensed under a Creative Commons Attribution License"),
    Notice("cc-by-sa", "Licensed under CC BY-SA"),
    Notice("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Notice("cc-by-nc", "Licensed under CC BY-NC"),
    Notice("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Notice("all-rights-reserved", "All rights reserved"),
)
