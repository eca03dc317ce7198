"""Licence sentence patterns, and the rules that map sequences of matched sentences to licences.

Patterns are taken from the public licence texts and their standard notices. They apply to normalised sentences: lower
case, single spaces, and no punctuation except ``+`` and the dots inside version numbers.
"""

from __future__ import annotations

from typing import NamedTuple

# Prefilter: only sentences containing one of these keywords are treated as licence-related.
KEYWORDS = (
    "advertising",
    "copyright",
    "distribut",
    "domain",
    "endorse",
    "licen",
    "misrepresented",
    "permission",
    "reserved",
    "under",
    "warrant",
    "©",
)

# Ordered from least to most restrictive.
USAGE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)


class LicenseRule(NamedTuple):
    """A licence's SPDX identifier, usage category and ordered sentence ids. A trailing ``?`` marks an optional id."""

    license: str
    usage: str
    sentences: str


_GRANT_PATTERN = (
    r"(?:(?<!not )(?<!never )(?:licensed|released|distributed|published|available|modify it) under"
    r"|governed by|subject to|spdx license identifier)(?: the terms(?: and conditions)? of)?(?: the| an?)? "
)
_GNU_FAMILIES = {
    "GPL": ("general public license|gpl", ("2.0", "3.0")),
    "LGPL": ("(?:lesser|library) general public license|lgpl", ("2.0", "2.1", "3.0")),
    "AGPL": ("affero general public license|agpl", ("3.0",)),
}
_CC_TERMS = {
    "BY": "attribution",
    "NC": "non ?commercial",
    "ND": "no ?deriv(?:ative)?s",
    "SA": "share ?alike",
}
_CC_USAGE_BY_KIND = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "no_derivatives",
    "BY-NC": "non_commercial",
    "BY-NC-SA": "non_commercial",
    "BY-NC-ND": "non_commercial",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return rf"(?: license)? ?(?:version |v ?)?{major}(?:\.{minor}){'?' if minor == '0' else ''}(?![.0-9])"


def _gnu_title_pattern(family: str, version: str) -> str:
    publisher = "(?: as published by the free software foundation)?(?: either)?"
    return (
        f"(?:gnu )?(?:{_GNU_FAMILIES[family][0]}){publisher}{_version_pattern(version)}"
    )


def _cc_title_pattern(kind: str, version: str) -> str:
    terms = " ".join(
        f"(?:{term.lower()}|{_CC_TERMS[term]})" for term in kind.split("-")
    )
    return f"(?:cc|creative commons) {terms}{_version_pattern(version)}"


# Licences identified by a single grant sentence that mentions their title.
_TITLED_LICENSES = {
    "Apache-2.0": ("permissive", f"apache(?: software)?{_version_pattern('2.0')}"),
    "BSD-2-Clause": ("permissive", "bsd 2 clause|2 clause bsd|simplified bsd"),
    "BSD-3-Clause": ("permissive", "bsd 3 clause|3 clause bsd|(?:new|modified) bsd"),
    "BSL-1.0": ("permissive", f"(?:boost software|bsl){_version_pattern('1.0')}"),
    "CC0-1.0": ("public_domain", "cc0|creative commons (?:zero|cc0)"),
    "EPL-1.0": ("copyleft", f"(?:eclipse public|epl){_version_pattern('1.0')}"),
    "EPL-2.0": ("copyleft", f"(?:eclipse public|epl){_version_pattern('2.0')}"),
    "ISC": ("permissive", r"isc\b"),
    "MIT": ("permissive", r"mit\b"),
    "MPL-2.0": ("copyleft", f"(?:mozilla public|mpl){_version_pattern('2.0')}"),
    "Unlicense": ("public_domain", r"unlicense\b"),
    "Zlib": ("permissive", r"zlib\b"),
} | {
    f"CC-{kind}-{version}": (usage, _cc_title_pattern(kind, version))
    for kind, usage in _CC_USAGE_BY_KIND.items()
    for version in _CC_VERSIONS
}
_GNU_TITLE_PATTERNS = {
    f"{family}-{version}": _gnu_title_pattern(family, version)
    for family, (_, versions) in _GNU_FAMILIES.items()
    for version in versions
}

SENTENCE_PATTERNS = {
    **{
        f"grant_{name}": f"{_GRANT_PATTERN}(?:{title})"
        for name, (_, title) in _TITLED_LICENSES.items()
    },
    **{
        f"grant_{name}": f"{_GRANT_PATTERN}(?:{title})"
        for name, title in _GNU_TITLE_PATTERNS.items()
    },
    "or_later": r"or (?:at your option )?any later version|[0-9] or later|gpl ?v?[0-9.]{1,3}\+",
    "copyright": "copyright (?:c )?[0-9]{4}",
    "rights_reserved": "all rights reserved",
    "public_domain": "(?:work|file|text|code|document) is (?:hereby )?(?:in|dedicated to|placed in) the public domain",
    "unlicense_release": "this is free and unencumbered software released into the public domain",
    "no_warranty": "(?:is provided|distributed on an)[a-z ]{0,80} as is|without any warranty",
    "license_copy": "(?:may obtain|should have received) a copy of the[a-z ]{0,40} license",
    "license_details": "see the[a-z ]{0,40} license for (?:more details|the specific language)",
    "mit_permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "copyright notice and this permission notice shall be included in all copies",
    "isc_permission": "permission to use copy modify and(?: or)? distribute this software for any purpose with or",
    "bsd_permission": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the(?: above)? copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the(?: above)? copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "zlib_permission": "permission is granted to anyone to use this software for any purpose including commercial",
    "zlib_origin": "the origin of this software must not be misrepresented",
}

# The first matching rule consumes its sentences, so list each licence before any licence whose text it extends.
LICENSE_RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_advertising bsd_endorsement?",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_endorsement",
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", "bsd_permission bsd_source bsd_binary no_warranty"
    ),
    LicenseRule("MIT", "permissive", "mit_permission mit_notice"),
    LicenseRule("MIT-0", "permissive", "mit_permission no_warranty"),
    LicenseRule("ISC", "permissive", "isc_permission"),
    LicenseRule("Zlib", "permissive", "zlib_permission zlib_origin"),
    LicenseRule("Unlicense", "public_domain", "unlicense_release"),
    *(
        LicenseRule(f"{name}-or-later", "copyleft", f"grant_{name} or_later")
        for name in _GNU_TITLE_PATTERNS
    ),
    *(
        LicenseRule(f"{name}-only", "copyleft", f"grant_{name}")
        for name in _GNU_TITLE_PATTERNS
    ),
    *(
        LicenseRule(name, usage, f"grant_{name}")
        for name, (usage, _) in _TITLED_LICENSES.items()
    ),
    LicenseRule("LicenseRef-Public-Domain", "public_domain", "public_domain"),
    LicenseRule("LicenseRef-All-Rights-Reserved", "proprietary", "rights_reserved"),
)
