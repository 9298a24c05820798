"""Wording of common licences and their notices, by SPDX identifier."""

import re
from collections.abc import Iterator
from importlib import resources

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met"""
_BSD_CLAUSES = f"""{_BSD}:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_ENDORSE = "used to endorse or promote products derived from this software without specific prior written permission"

# Phrases that name a licence wherever their words stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# The notices that licences ask to be put into files, and the usual one-line forms. After label and text come the
# phrases that tell the licence from its relatives; each must stand unbroken in the text.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0", "apache", "2"),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at",
        "apache",
        "2",
    ),
    ("MIT", "Released under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3", "gnu general", "3"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2", "gnu general", "2"),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
        "gnu general",
        "3",
    ),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
        "gnu general",
        "2",
    ),
    (
        "LGPL-3.0",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
        "the Free Software Foundation, either version 3 of the License",
        "lesser general",
        "3",
    ),
    (
        "LGPL-2.1",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
        "the Free Software Foundation; either version 2.1 of the License",
        "lesser general",
        "2 1",
    ),
    (
        "LGPL-2.0",
        "you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by "
        "the Free Software Foundation; either version 2 of the License",
        "library general",
        "2",
    ),
    (
        "AGPL-3.0",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by "
        "the Free Software Foundation, either version 3 of the License",
        "affero general",
        "3",
    ),
    # All BSD licences open alike, so the opening alone names the family only.
    ("BSD", _BSD),
    ("BSD-2-Clause", _BSD_CLAUSES),
    (
        "BSD-3-Clause",
        f"{_BSD_CLAUSES} 3. Neither the name of the copyright holder nor the names of its contributors may be {_ENDORSE}",
        "endorse or promote products",
    ),
    ("BSD-3-Clause", f"{_BSD_CLAUSES} 3. The name of the author may not be {_ENDORSE}", "endorse or promote products"),
    (
        "BSD-4-Clause",
        f"{_BSD_CLAUSES} 3. All advertising materials mentioning features or use of this software must display the following "
        f"acknowledgement: This product includes software developed by the organization. "
        f"4. Neither the name of the copyright holder nor the names of its contributors may be {_ENDORSE}",
        "advertising materials mentioning features",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
        "provided that",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla", "2"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0", "by 4"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0", "by sa 4"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0", "by nc 4"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License", "attribution 4"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "attribution sharealike 4"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "attribution noncommercial 4"),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License", "attribution noderivatives 4"),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", "attribution noncommercial sharealike 4"),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License", "attribution noncommercial noderivatives 4"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to this work"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]


def passages(min_words: int = 20) -> Iterator[tuple[str, str]]:
    """Licence and text of every passage of the full licence texts in ``licenses/``, which are named by identifier.

    A passage is a paragraph; one of fewer than ``min_words`` words goes with the
    next. What follows the terms, such as advice on their use, is left out.
    """
    for file in sorted(resources.files(__package__).joinpath("licenses").iterdir(), key=lambda f: f.name):
        text = file.read_text(encoding="utf-8")
        terms = re.split(r"END OF TERMS AND CONDITIONS|^ADDENDUM|^(?i:exhibit) A", text, flags=re.MULTILINE)[0]
        passage = ""
        for paragraph in re.split(r"\n\s*\n", terms):
            passage = f"{passage} {paragraph}"
            if len(passage.split()) >= min_words:
                yield file.name.removesuffix(".txt"), passage
                passage = ""
