"""Notice templates for detecting well-known public licences."""

from __future__ import annotations

import re
from dataclasses import dataclass

from tablewright.llm.words import NORMALISED_WORD_PATTERN


@dataclass(frozen=True)
class Template:
    """A licence's ``label`` and ``wording``, with required key phrases marked by ``{braces}``.

    If there are no braces, the entire wording is the key phrase. Matches of ``base`` templates are
    counted separately.
    """

    label: str
    wording: str
    base: bool = False

    def __post_init__(self) -> None:
        if not all(self.key_phrases):
            raise ValueError(f"a key phrase of {self.label} has no words")

    @property
    def words(self) -> list[str]:
        return _words(self.wording)

    @property
    def key_phrases(self) -> list[list[str]]:
        return [
            _words(phrase)
            for phrase in re.findall(r"{(.*?)}", self.wording) or [self.wording]
        ]


def _words(text: str) -> list[str]:
    return re.findall(NORMALISED_WORD_PATTERN, text.encode().lower().decode())


# Licence names and the opening words of their standard notices.
TEMPLATES = (
    Template("gpl", "GNU General Public License", base=True),
    Template("apache", "Apache License", base=True),
    Template("cc-by", "CC BY", base=True),
    Template("mit", "MIT License", base=True),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("mpl", "Mozilla Public License"),
    Template("epl", "Eclipse Public License"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache-2.0", "Licensed under the {Apache License}, {Version 2.0}"),
    Template("gpl-2.0", "under the {GNU General Public License} {version 2}"),
    Template("gpl-3.0", "under the {GNU General Public License} {version 3}"),
    Template("cc-by", "licensed under a {Creative Commons Attribution} License"),
    Template(
        "mit",
        "{Permission is hereby granted}, {free of charge}, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
    ),
    Template(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, "
        "{are permitted} provided that the following conditions are met",
    ),
    Template(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee} is hereby granted",
    ),
    Template(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
)
