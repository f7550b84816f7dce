"""Patterns for known licence sentences, and the rules that map sequences of them to SPDX licence identifiers.

Patterns are matched against normalised sentences: lower case, American spelling of "license", "or later" for a plus
after a version, and single spaces in place of all other punctuation except decimal points.
"""

from typing import NamedTuple

# A sentence is legal text if one of its words starts with one of these keywords, or if it matches
# `NAMED_GRANT_PATTERN` or a known sentence.
LEGAL_KEYWORDS = (
    "licen|unlicen|copyright|rights reserved|permission|redistribut|warrant|liab|endorse|advertising|public domain"
    "|creative commons|cc by|cc0|gpl|lgpl|agpl|apache 2|bsd"
)

# Some known sentences contain no keyword. These hints detect them, provided the text has legal wording elsewhere.
LEGAL_HINTS = "commercial|noncommercial|only|not be|terms and conditions|mpl"

GRANT_PHRASES = (
    "(?:licensed|released|distributed|published|provided|available|offered|modify it) under"
    "|governed by|subject to the terms of"
)

# A sentence that matches `GRANT_PATTERN` but not `NEGATED_GRANT_PATTERN` gets the identifier of every licence named
# after the grant phrase.
GRANT_PATTERN = rf"(?:{GRANT_PHRASES}|^spdx license identifier|^license)\b"
_NEGATION = r"\b(?:not|cannot|never|no|none|nothing|neither|nor|[a-z]{1,8}n t)\b"
NEGATED_GRANT_PATTERN = f"^(?>.*?{_NEGATION}).*{GRANT_PATTERN}"

_VERSION = r"(?: license)?(?: as published by the free software foundation)?(?: either)?(?: version | ?v ?| )?"
_OR_LATER = r"(?: of the license)? or(?: at your option)?(?: any)? later"
_CREATIVE_COMMONS = r"\b(?:cc by|creative commons attribution)"
_NON_COMMERCIAL = r" (?:nc|non ?commercial)"
_SHARE_ALIKE = r" (?:sa|share ?alike)"
_NO_DERIVATIVES = r" (?:nd|no ?deriv\w+)"

_GNU_FAMILIES = {
    "GPL": (r"\b(?:gnu general public|gpl)", ("2.0", "3.0"), "copyleft"),
    "LGPL": (
        r"\b(?:(?:lesser|library) general public|lgpl)",
        ("2.0", "2.1", "3.0"),
        "weak_copyleft",
    ),
    "AGPL": (r"\b(?:affero general public|agpl)", ("3.0",), "copyleft"),
}
_CREATIVE_COMMONS_FAMILIES = {
    "CC-BY": ("", "permissive"),
    "CC-BY-SA": (_SHARE_ALIKE, "copyleft"),
    "CC-BY-ND": (_NO_DERIVATIVES, "no_derivatives"),
    "CC-BY-NC": (_NON_COMMERCIAL, "non_commercial"),
    "CC-BY-NC-SA": (_NON_COMMERCIAL + _SHARE_ALIKE, "non_commercial"),
    "CC-BY-NC-ND": (_NON_COMMERCIAL + _NO_DERIVATIVES, "non_commercial"),
}

# Ordered from least to most restrictive. `unknown` ranks above every licence that allows all types of use.
CATEGORIES = "public_domain permissive weak_copyleft copyleft unknown no_derivatives non_commercial reserved".split()


class LicenseRule(NamedTuple):
    """A rule that maps a sequence of consecutive sentence identifiers to a licence.

    Identifiers in `sequence` are space-separated, and a trailing `?` marks one as optional. `...` matches the body of a
    long licence, up to its end, a grant or a restriction. `$` matches the end of the text. A `fallback` rule applies
    only if no earlier rule matched.
    """

    license: str
    category: str
    sequence: str
    fallback: bool = False


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return (
        _VERSION
        + (rf"{major}(?:\.0)?" if minor == "0" else rf"{major}\.{minor}")
        + r"(?![.\w])"
    )


def _build_license_name_patterns() -> dict[str, tuple[str, str]]:
    """Map each SPDX identifier to a regex for the licence's name in prose and to its category."""
    patterns = {
        "MIT": (r"\b(?:mit|expat)\b", "permissive"),
        "ISC": (r"\bisc\b", "permissive"),
        "Apache-2.0": (
            r"\bapache(?: software)?" + _version_pattern("2.0"),
            "permissive",
        ),
        "BSD-2-Clause": (
            r"\b(?:bsd 2 clause|2 clause bsd|simplified bsd)\b",
            "permissive",
        ),
        "BSD-3-Clause": (
            r"\b(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)\b",
            "permissive",
        ),
        "BSL-1.0": (
            r"\b(?:boost software|bsl)" + _version_pattern("1.0"),
            "permissive",
        ),
        "MPL-2.0": (
            r"\b(?:mozilla public|mpl)" + _version_pattern("2.0"),
            "weak_copyleft",
        ),
        "EPL-2.0": (
            r"\b(?:eclipse public|epl)" + _version_pattern("2.0"),
            "weak_copyleft",
        ),
        "CC0-1.0": (r"\b(?:cc0|creative commons zero)\b", "public_domain"),
        "Unlicense": (r"\bunlicense\b", "public_domain"),
    }
    for family, (name_pattern, versions, category) in _GNU_FAMILIES.items():
        for version in versions:
            patterns[f"{family}-{version}-only"] = (
                f"{name_pattern}{_version_pattern(version)}(?!{_OR_LATER})",
                category,
            )
            patterns[f"{family}-{version}-or-later"] = (
                name_pattern + _version_pattern(version) + _OR_LATER,
                category,
            )
    for family, (terms_pattern, category) in _CREATIVE_COMMONS_FAMILIES.items():
        for version in ("2.0", "3.0", "4.0"):
            patterns[f"{family}-{version}"] = (
                _CREATIVE_COMMONS + terms_pattern + _version_pattern(version),
                category,
            )
    return patterns


_LICENSE_NAME_PATTERNS = _build_license_name_patterns()

# These names are also common words or institutions, so they match only as the object of a grant or before "license".
_AMBIGUOUS_LICENSES = ("MIT", "ISC")
_GRANT_PREFIX = r"(?:(?: \S+){1,6} (?:or|and))?(?: (?:the|an?|terms|and|conditions|of|either|both|permissive|open source)){0,8} "
GRANT_SENTENCES = {
    f"grant:{spdx_id}": (
        f"^{_GRANT_PREFIX}{pattern}|{pattern}(?: style)? license"
        if spdx_id in _AMBIGUOUS_LICENSES
        else pattern
    )
    for spdx_id, (pattern, _) in _LICENSE_NAME_PATTERNS.items()
}
_GRANTED_LICENSE_PATTERNS = (
    (_GRANT_PREFIX if spdx_id in _AMBIGUOUS_LICENSES else ".*") + pattern
    for spdx_id, (pattern, _) in _LICENSE_NAME_PATTERNS.items()
)
NAMED_GRANT_PATTERN = f"{GRANT_PATTERN}(?:{'|'.join(_GRANTED_LICENSE_PATTERNS)})"

# Clauses that restrict the rights a licence grants.
_RESTRICTIONS = (
    _NEGATION + r"(?: \w+){0,6} commercial",
    r"commercial (?:\w+ ){1,4}(?:prohibited|forbidden|requires|not)\b",
    r"(?:non ?commercial|research|educational|academic|personal|evaluation|internal) (?:\w+ ){0,3}only\b",
    r"\bonly (?:\w+ ){0,3}for (?:non ?commercial|research|educational|academic|personal|evaluation|internal)\b",
    r"(?:may|must|shall) not be (?:sold|copied|redistributed|modified|used (?!to endorse))",
)

# Patterns for the sentences of licence texts and notices, in the order in which they usually appear.
TEXT_SENTENCES = {
    "title": r"^(?:the )?(?:mit|isc|bsd [234] clause) license(?: mit)?(?:$| copyright)",
    "apache_title": r"^apache license version 2\.0 january 2004",
    "mpl_title": r"^mozilla public license version 2\.0",
    **{
        f"title:{family}-{version}": rf"^(?:gnu )?{name_pattern}{_version_pattern(version)} (?:[0-9]+ )?[a-z]+ [0-9]{{4}}"
        for family, (name_pattern, versions, _) in _GNU_FAMILIES.items()
        for version in versions
    },
    "copyright": r"\bcopyright (?:c )?[0-9]{4}\b|^copyright c\b",
    "rights_reserved": r"\ball rights reserved\b",
    "mit_permission": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_condition": r"copyright notice and this permission notice (?:\w+ ){0,5}shall be included in all copies",
    "mit_as_is": r"software is provided as is without warranty of any kind",
    "isc_permission": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    "isc_as_is": r"software is provided as is and (?:\w+ ){1,6}disclaims? all warranties",
    "bsd_permission": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"redistributions? of source code must retain the (?:above )?copyright notice",
    "bsd_binary": r"redistributions? in binary form must reproduce the (?:above )?copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "bsd_as_is": r"as is and any express(?:ed)? or implied warranties",
    "apache_compliance": r"you may not use this file except in compliance with the license",
    "apache_copy": r"you may obtain a copy of the license at",
    "apache_as_is": r"distributed on an as is basis without warranties or conditions of any kind",
    "apache_see": r"see the license for the specific language governing permissions",
    "gnu_as_is": r"in the hope that it will be useful but without any warranty",
    "gnu_see": r"see the gnu (?:\w+ )?general public license for more details",
    "gnu_copy": r"you should have received a copy of the gnu (?:\w+ )?general public license",
    "gnu_verbatim": r"everyone is permitted to copy and distribute verbatim copies of this license document",
    "mpl_copy": r"if a copy of the mpl was not distributed with this file",
    "license_link": r"^(?:if not see )?https? www (?:apache|gnu) org licenses(?: license 2\.0)?$",
    "apache_terms": r"terms and conditions for use reproduction and distribution",
    "end_of_terms": r"^end of terms and conditions",
    "no_liability": r"in no event shall (?:\w+ ){1,12}be liable for any",
    "unlicense_release": r"free and unencumbered software released into the public domain",
    "public_domain": rf"^(?!.*{_NEGATION}).*\b(?:dedicated to|placed in|released into|is in) the public domain",
    "restriction": "|".join(_RESTRICTIONS),
}

# Sentences that may appear anywhere in a notice without breaking a rule match.
NEUTRAL_SENTENCES = (
    "title",
    "copyright",
    "rights_reserved",
    "license_link",
    "no_liability",
)

# The sentences that follow the grant in each licence family's standard notice.
_NOTICES = {
    "Apache": "apache_compliance? apache_copy? apache_as_is? apache_see?",
    "MPL": "mpl_copy?",
    **dict.fromkeys(_GNU_FAMILIES, "gnu_as_is? gnu_see? gnu_copy?"),
}

# The identifiers that terminate the `...` wildcard.
BODY_TERMINATORS = ("restriction", "end_of_terms", "gnu_verbatim", "grant:")

# Rules consume the sentences they match, so a longer sequence must come before any rule that matches its prefix.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_advertising bsd_endorsement bsd_as_is?",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_endorsement bsd_as_is?",
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", "bsd_permission bsd_source bsd_binary bsd_as_is"
    ),
    LicenseRule("MIT", "permissive", "mit_permission mit_condition mit_as_is"),
    LicenseRule("MIT", "permissive", "mit_permission mit_condition $"),
    LicenseRule("MIT-0", "permissive", "mit_permission mit_as_is"),
    LicenseRule("ISC", "permissive", "isc_permission isc_as_is"),
    LicenseRule("Unlicense", "public_domain", "unlicense_release public_domain?"),
    LicenseRule(
        "Apache-2.0", "permissive", "apache_title apache_terms ... end_of_terms?"
    ),
    LicenseRule("MPL-2.0", "weak_copyleft", "mpl_title ..."),
    *(
        LicenseRule(
            f"{family}-{version}-only",
            category,
            f"title:{family}-{version} ... gnu_verbatim ... end_of_terms?",
        )
        for family, (_, versions, category) in _GNU_FAMILIES.items()
        for version in versions
    ),
    *(
        LicenseRule(
            spdx_id,
            category,
            f"grant:{spdx_id} {_NOTICES.get(spdx_id.split('-')[0], '')}",
        )
        for spdx_id, (_, category) in _LICENSE_NAME_PATTERNS.items()
    ),
    LicenseRule("LicenseRef-Public-Domain", "public_domain", "public_domain"),
    LicenseRule(
        "LicenseRef-All-Rights-Reserved", "reserved", "rights_reserved", fallback=True
    ),
)
