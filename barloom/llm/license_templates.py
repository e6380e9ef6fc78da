"""Text templates for license detection."""

import re
from dataclasses import dataclass
from functools import cached_property

# A word is a run of digits, lowercase ASCII letters and non-ASCII characters. Lowercase A-Z before matching.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text that identifies the license `label`.

    `tolerance` is the maximum word-level edit distance (substitutions, deletions and insertions) as a
    fraction of the template's word count. Matching ignores punctuation, line breaks and ASCII case.
    """

    label: str
    text: str
    tolerance: float = 0.0

    @cached_property
    def words(self) -> list[str]:
        return re.findall(WORD_PATTERN, self.text.encode().lower().decode())

    @property
    def max_edits(self) -> int:
        return int(self.tolerance * len(self.words))

    def min_votes(self, kgram_size: int) -> int:
        """Return the minimum number of k-grams a match retains: an edit breaks at most k (Ukkonen's q-gram lemma)."""
        return len(self.words) + 1 - kgram_size * (self.max_edits + 1)


# The most common one-line license references.
BASE_PHRASES = (
    LicenseTemplate("mit", "under the MIT license"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

# Titles and SPDX tags of public licenses.
NAME_TEMPLATES = (
    LicenseTemplate("agpl-3", "GNU Affero General Public License, version 3"),
    LicenseTemplate("agpl-3", "SPDX-License-Identifier: AGPL-3.0"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate("bsd", "SPDX-License-Identifier: BSD"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("gpl-2", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3"),
    LicenseTemplate("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("lgpl", "SPDX-License-Identifier: LGPL"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("mpl-2", "Mozilla Public License Version 2.0"),
    LicenseTemplate("mpl-2", "SPDX-License-Identifier: MPL-2.0"),
)

_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
    License as published by the Free Software Foundation, either version {} of the License, or (at your option)
    any later version."""

# Opening sentences of the standard notice for each license.
_NOTICE_TEXTS = {
    "agpl-3": _GNU_NOTICE.format("Affero General", 3),
    "apache-2": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer.""",
    "gpl-2": _GNU_NOTICE.format("General", 2),
    "gpl-3": _GNU_NOTICE.format("General", 3),
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies.""",
    "lgpl": _GNU_NOTICE.format("Lesser General", 3),
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software""",
    "mpl-2": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software""",
}
NOTICE_TEMPLATES = tuple(
    LicenseTemplate(label, text, tolerance=0.2) for label, text in _NOTICE_TEXTS.items()
)

TEMPLATES = BASE_PHRASES + NAME_TEMPLATES + NOTICE_TEMPLATES
