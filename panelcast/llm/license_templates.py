"""Templates for license detection: names of public licenses and their standard notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """License text whose matches are reported as ``label``. Without ``key_phrases``, all of it must match verbatim."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Names of the three most common licenses.
COMMON_NAMES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
)

# Other license names and short identifiers, plus the standard "All rights reserved" statement.
OTHER_NAMES = (
    Template("lgpl", "Lesser General Public License"),
    Template("agpl", "Affero General Public License"),
    Template("mpl", "Mozilla Public License"),
    Template("bsd", "BSD License"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc0", "CC0 1.0"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("apache", "SPDX-License-Identifier: Apache"),
    Template("gpl", "SPDX-License-Identifier: GPL"),
    Template("bsd", "SPDX-License-Identifier: BSD"),
    Template("all-rights-reserved", "All rights reserved"),
)

# Grant clauses of the standard notices, each with the key phrases that every variant must contain.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so",
        ("is hereby granted, free of charge", "without restriction"),
    ),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        ("under the Apache", "except in compliance"),
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version",
        ("can redistribute it", "GNU General Public"),
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
        ("subject to the terms", "Mozilla Public"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        ("with or without fee is hereby granted", "appear in all copies"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
        ("free and unencumbered", "public domain"),
    ),
)

TEMPLATES = (*COMMON_NAMES, *OTHER_NAMES, *NOTICES)
