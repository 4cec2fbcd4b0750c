"""Notice templates used by the licence scanner."""

import re
from dataclasses import dataclass

# Matches the separators between words. Words consist of digits, a-z and non-ASCII characters.
WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A licence's standard wording, with required key phrases marked by square brackets."""

    label: str
    wording: str

    def __post_init__(self):
        if not self.key_phrases or not all(self.key_phrases):
            raise ValueError(
                f"The notice for {self.label} needs key phrases in square brackets."
            )

    @property
    def words(self) -> list[str]:
        """The notice's words in order, with ASCII letters lowercased."""
        return _split_words(self.wording)

    @property
    def key_phrases(self) -> list[range]:
        """The range of word positions for each key phrase."""
        return [
            range(*(len(_split_words(self.wording[:end])) for end in phrase.span()))
            for phrase in re.finditer(r"\[.*?\]", self.wording)
        ]


def _split_words(text: str) -> list[str]:
    return list(
        filter(None, re.split(WORD_SEPARATOR_PATTERN, text.encode().lower().decode()))
    )


# The most common licences, which match on the name alone.
NAMED_LICENSES = (
    Notice("gpl", "licensed under the [GNU General Public License], version"),
    Notice("apache", "Licensed under the [Apache License], Version 2.0"),
    Notice("cc-by", "licensed under [CC BY] 4.0"),
    Notice("mit", "under the [MIT License]"),
)

# The opening words of standard licence texts and headers, and the names of other licences.
OTHER_NOTICES = (
    Notice(
        "agpl",
        "under the terms of the [GNU Affero General Public License] as published",
    ),
    Notice(
        "apache",
        "a copy of the License at http://www.[apache.org/licenses]/LICENSE-2.0",
    ),
    Notice("apache", "[SPDX-License-Identifier: Apache]-2.0"),
    Notice(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification,"
        " [are permitted] provided that the following conditions are met",
    ),
    Notice("bsd", "[SPDX-License-Identifier: BSD]"),
    Notice(
        "cc-by",
        "licensed under a [Creative Commons Attribution] 4.0 International License",
    ),
    Notice("cc-by-nc", "licensed under [CC BY-NC] 4.0"),
    Notice(
        "cc-by-nc", "licensed under a [Creative Commons Attribution-NonCommercial] 4.0"
    ),
    Notice("cc-by-nd", "licensed under [CC BY-ND] 4.0"),
    Notice(
        "cc-by-nd", "licensed under a [Creative Commons Attribution-NoDerivatives] 4.0"
    ),
    Notice("cc-by-sa", "licensed under [CC BY-SA] 4.0"),
    Notice(
        "cc-by-sa", "licensed under a [Creative Commons Attribution-ShareAlike] 4.0"
    ),
    Notice("cc0", "[CC0 1.0] Universal Public Domain Dedication"),
    Notice("gpl", "[SPDX-License-Identifier: GPL]"),
    Notice(
        "isc",
        "[Permission to use, copy, modify, and/or distribute] this software for any purpose"
        " [with or without fee] is hereby granted",
    ),
    Notice(
        "lgpl",
        "under the terms of the [GNU Lesser General Public License] as published",
    ),
    Notice(
        "mit",
        "[Permission is hereby granted, free of charge], to any person [obtaining a copy] of this"
        " software and associated documentation files",
    ),
    Notice("mit", "[SPDX-License-Identifier: MIT]"),
    Notice("mpl", "is subject to the terms of the [Mozilla Public License], v. 2.0"),
    Notice("reserved", "[All rights reserved]"),
    Notice(
        "unlicense",
        "This is [free and unencumbered software] released into the public domain",
    ),
)

NOTICES = NAMED_LICENSES + OTHER_NOTICES
