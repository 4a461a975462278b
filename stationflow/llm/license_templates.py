"""Notice templates used by the license scanner."""

import re
from dataclasses import dataclass

from stationflow.llm.batches import PUNCTUATION_TO_SPACE


@dataclass(frozen=True)
class Template:
    """A notice's ``words`` and the ``(start, end)`` spans of its required key phrases."""

    name: str
    label: str
    words: tuple[str, ...]
    key_phrases: tuple[tuple[int, int], ...]

    @classmethod
    def of(cls, name: str, label: str, notice: str) -> "Template":
        """Parse a notice whose key phrases are enclosed in square brackets."""
        words, key_phrases = [], []
        for i, part in enumerate(re.split(r"[\[\]]", notice)):
            part_words = [
                word.decode()
                for word in part.encode().translate(PUNCTUATION_TO_SPACE).split()
            ]
            if i % 2 and part_words:
                key_phrases.append((len(words), len(words) + len(part_words)))
            words += part_words
        if not key_phrases:
            raise ValueError(f"template {name} needs a key phrase in square brackets")
        return cls(name, label, tuple(words), tuple(key_phrases))


# Standalone phrases that identify a license family.
FAMILY_PHRASES = (
    Template.of("cc-by phrase", "cc-by", "[CC BY]"),
    Template.of("gpl phrase", "gpl", "[General Public License]"),
    Template.of("reserved phrase", "reserved", "[All rights reserved]"),
)

# Standard notices and opening lines of public licenses, keyed by label.
_NOTICES = {
    "agpl": ["under the terms of the [GNU Affero General Public License]"],
    "apache-2.0": [
        "Licensed under the [Apache License], Version [2.0]",
        "[SPDX-License-Identifier: Apache-2.0]",
        "[apache.org/licenses/LICENSE-2.0]",
    ],
    "bsd": [
        "[Redistribution and use] in [source and binary forms], with or without modification, "
        "are permitted provided that the following conditions are met",
        "[SPDX-License-Identifier: BSD]",
    ],
    "cc-by": ["licensed under a [Creative Commons Attribution] License"],
    "cc-by-nc": ["[CC BY-NC]", "[Creative Commons Attribution-NonCommercial]"],
    "cc-by-nd": ["[CC BY-ND]", "[Creative Commons Attribution-NoDerivatives]"],
    "cc-by-sa": ["[CC BY-SA]", "[Creative Commons Attribution-ShareAlike]"],
    "cc0": ["[CC0 1.0]", "[CC0] Universal [Public Domain] Dedication"],
    "gpl-2.0": [
        "under the [GNU General Public License], [version 2]",
        "[GNU General Public License] as published by the Free Software Foundation; either "
        "[version 2] of the License",
        "[SPDX-License-Identifier: GPL-2.0]",
    ],
    "gpl-3.0": [
        "under the [GNU General Public License], [version 3]",
        "[GNU General Public License] as published by the Free Software Foundation, either "
        "[version 3] of the License",
        "[SPDX-License-Identifier: GPL-3.0]",
    ],
    "isc": [
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted"
    ],
    "lgpl": ["under the terms of the [GNU Lesser General Public License]"],
    "mit": [
        "under the [MIT License]",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        "software and associated documentation files",
        "[SPDX-License-Identifier: MIT]",
    ],
    "mpl-2.0": [
        "subject to the terms of the [Mozilla Public License], v. [2.0]",
        "[SPDX-License-Identifier: MPL-2.0]",
    ],
    "unlicense": [
        "This is [free and unencumbered software] released into the [public domain]"
    ],
}

TEMPLATES = FAMILY_PHRASES + tuple(
    Template.of(f"{label} notice {i}", label, notice)
    for label, notices in _NOTICES.items()
    for i, notice in enumerate(notices, 1)
)
