"""Detect licence notices by template matching. See `token_automaton` for the template markup syntax."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tierhouse.llm.frames import annotate_documents
from tierhouse.llm.token_automaton import TokenAutomaton, split_words


@dataclass(frozen=True)
class LicenseTemplate:
    """A licence pattern, with the `confidence` (0 to 1) that a matching text is licensed under `label`."""

    name: str
    label: str
    confidence: float
    markup: str


# The bare names of four licence families. A text may mention one without being licensed under it.
FAMILY_NAMES = (
    LicenseTemplate("gpl name", "gpl", 0.5, "GNU General Public License"),
    LicenseTemplate("apache name", "apache", 0.5, "Apache License"),
    LicenseTemplate("cc-by name", "cc-by", 0.5, "CC BY"),
    LicenseTemplate("mit name", "mit", 0.5, "MIT License"),
)

_LICENSED_UNDER = (
    "licensed|licenced|released|distributed|available under [the terms of] [the|a|an]"
)
_GPL = f"{_LICENSED_UNDER} GNU General Public License|Licence [GPL] [as published by {{publisher:6}}] [either] version|v"
_CREATIVE_COMMONS = "Creative Commons Attribution"
_CC_VERSION = "[1|2|3|4 0|5] [International|Unported|Generic] [License|Licence]"

# Single-sentence licence notices.
NOTICES = (
    LicenseTemplate("gpl-2.0 notice", "gpl-2.0", 0.9, f"{_GPL} 2 [0]"),
    LicenseTemplate("gpl-3.0 notice", "gpl-3.0", 0.9, f"{_GPL} 3 [0]"),
    LicenseTemplate(
        "lgpl notice",
        "lgpl",
        0.9,
        f"{_LICENSED_UNDER} GNU Lesser|Library General Public License|Licence",
    ),
    LicenseTemplate(
        "agpl notice",
        "agpl",
        0.9,
        f"{_LICENSED_UNDER} GNU Affero General Public License|Licence",
    ),
    LicenseTemplate(
        "apache-2.0 notice",
        "apache-2.0",
        0.9,
        f"{_LICENSED_UNDER} Apache [License|Licence] [Version|v] 2.0",
    ),
    LicenseTemplate("mit notice", "mit", 0.9, f"{_LICENSED_UNDER} MIT License|Licence"),
    LicenseTemplate(
        "mpl-2.0 notice",
        "mpl-2.0",
        0.9,
        "terms of the Mozilla Public License, [v|version] 2.0",
    ),
    LicenseTemplate(
        "cc-by notice",
        "cc-by",
        0.9,
        f"{_LICENSED_UNDER} {_CREATIVE_COMMONS} {_CC_VERSION}",
    ),
    LicenseTemplate(
        "cc-by-nc code",
        "cc-by-nc",
        0.8,
        f"[{_LICENSED_UNDER}] CC BY-NC [SA|ND] {_CC_VERSION}",
    ),
    LicenseTemplate(
        "cc-by-nd code",
        "cc-by-nd",
        0.8,
        f"[{_LICENSED_UNDER}] CC BY [NC] ND {_CC_VERSION}",
    ),
    LicenseTemplate(
        "cc-by-sa code",
        "cc-by-sa",
        0.8,
        f"[{_LICENSED_UNDER}] CC BY [NC] SA {_CC_VERSION}",
    ),
    LicenseTemplate(
        "cc-by-nc title", "cc-by-nc", 0.8, f"{_CREATIVE_COMMONS} NonCommercial"
    ),
    LicenseTemplate(
        "cc-by-nd title",
        "cc-by-nd",
        0.8,
        f"{_CREATIVE_COMMONS} [NonCommercial] NoDerivatives|NoDerivs",
    ),
    LicenseTemplate(
        "cc-by-sa title",
        "cc-by-sa",
        0.8,
        f"{_CREATIVE_COMMONS} [NonCommercial] ShareAlike",
    ),
    LicenseTemplate(
        "cc0 notice",
        "cc0",
        0.9,
        f"{_LICENSED_UNDER} [Creative Commons] CC0 [1.0] [Universal]",
    ),
    LicenseTemplate(
        "reserved rights",
        "all-rights-reserved",
        0.7,
        "[Copyright [c|©] {holder:12}] All rights reserved",
    ),
)

# The grant clauses of common licences, in their standard wording.
GRANTS = (
    LicenseTemplate(
        "mit grant",
        "mit",
        1.0,
        """[Copyright [c|©] {holder:12}] Permission is hereby granted, free of charge, to any person obtaining a copy of
        {work:12} to deal in the Software|Materials without restriction, including without limitation the rights to
        use, copy, modify, merge, publish, distribute, [sublicense,] and/or sell copies of the Software|Materials""",
    ),
    LicenseTemplate(
        "bsd grant",
        "bsd",
        1.0,
        """Redistribution and use [of {work:6}] in source and binary forms, with or without modification, are|is
        permitted provided that the following conditions are met: [1] Redistributions of source code must retain the
        [above] copyright notice, this list of conditions and the following disclaimer""",
    ),
    LicenseTemplate(
        "isc grant",
        "isc",
        1.0,
        """Permission to use, copy, modify, and [or] distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies""",
    ),
    LicenseTemplate(
        "apache-2.0 header",
        "apache-2.0",
        1.0,
        """[Copyright [c|©] {holder:12}] Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        {work:4} except in compliance with the License""",
    ),
    LicenseTemplate(
        "gpl header",
        "gpl",
        1.0,
        """is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License
        as published by the Free Software Foundation, [either] version {version:2} of the License""",
    ),
    LicenseTemplate(
        "unlicense grant",
        "unlicense",
        1.0,
        "This is free and unencumbered {work:3} released into the public domain",
    ),
)

TEMPLATES = (*FAMILY_NAMES, *NOTICES, *GRANTS)

_OUTPUT_SCHEMA = """n_words long, licenses array<struct<
    first_word: long, end_word: long, template: string, label: string, confidence: double,
    replaced: map<string, string>>>"""


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Add `n_words` and `licenses`, the spans that exactly match a template's required wording, without a shuffle.

    Spans use zero-based word offsets with an exclusive `end_word`, and are sorted by start, then by `templates` order.
    Null and empty texts have no words or spans; long texts are not truncated. Existing columns with these two names
    are overwritten, duplicate rows get identical results, and empty input produces empty output.
    """
    compiled = [(template, TokenAutomaton(template.markup)) for template in templates]

    def scan(texts: list[bytes]) -> Iterator[tuple]:
        for words in map(split_words, texts):
            vocabulary = set(words)
            spans = [
                (
                    match.start,
                    match.end,
                    template.name,
                    template.label,
                    template.confidence,
                    match.replaced,
                )
                for template, automaton in compiled
                for match in automaton.find(words, vocabulary)
            ]
            yield len(words), sorted(spans, key=lambda span: span[0])

    return annotate_documents(docs, _OUTPUT_SCHEMA, scan)
