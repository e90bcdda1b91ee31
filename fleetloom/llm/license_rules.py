"""Sentence patterns of public licences, and the ordered rules the licence scan uses to identify them.

Patterns are written against normalised sentences: lower case, ``license`` with an s, and a single
space for every run of non-alphanumeric characters, so ``2.0`` becomes ``2 0``.
"""

from collections.abc import Iterable
from itertools import groupby
from typing import NamedTuple

# Licence categories, from the most to the least restrictive.
CATEGORIES = ("proprietary", "restricted", "copyleft", "permissive", "public_domain")

# An unrecognised sentence still counts as licence-related if it contains one of these stems.
LEGAL_STEMS = (
    "licen[cs]|copyright|rights|warrant|liab|permi|distribut|endorse|acknowledg|domain|commons"
    r"|(?:released|available|published|provided)\W{1,9}under"
)


class LicenseRule(NamedTuple):
    """Maps consecutive sentence IDs to a licence. A trailing ``?`` marks an optional sentence."""

    license: str
    category: str
    sentences: str
    only_alone: bool = False


_LICENSED_UNDER = (
    "(?:(?<!not |never |longer )(?:licensed|released|distributed|available|published|provided"
    "|modify it) under(?: the terms(?: and conditions)? of)?|governed by|subject to(?: the terms of)?"
    "|spdx license identifier)(?: the| an?)?"
)


def _version_pattern(version_regex: str) -> str:
    return f"(?: license)?(?: as published by the free software foundation)?(?: either)? ?{version_regex}"


# Licences identifiable from one sentence: ID, category, pattern after "licensed under", versions.
_GPL = "(?:gnu )?(?:general public|gpl)"
_LGPL = "(?:gnu )?(?:(?:lesser|library) general public|lgpl)"
_AGPL = "(?:gnu )?(?:affero general public|agpl)"
_CC_BY = "(?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_ND = "(?:nd|no ?deriv(?:ative)?s)"
_SA = "(?:sa|share ?alike)"
_NAMED_LICENSES = (
    ("MIT", "permissive", "mit", ()),
    ("ISC", "permissive", "isc", ()),
    (
        "BSD-3-Clause",
        "permissive",
        "(?:bsd 3 clause|(?:3 clause|new|modified) bsd)",
        (),
    ),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)", ()),
    ("BSD", "permissive", "bsd", ()),
    ("Apache", "permissive", "apache(?: software)?", ("2.0", "1.1")),
    ("BSL", "permissive", "(?:boost software|bsl)", ("1.0",)),
    ("MPL", "copyleft", "(?:mozilla public|mpl)", ("2.0", "1.1")),
    ("EPL", "copyleft", "(?:eclipse public|epl)", ("2.0", "1.0")),
    ("AGPL", "copyleft", _AGPL, ("3.0",)),
    ("LGPL", "copyleft", _LGPL, ("3.0", "2.1", "2.0")),
    ("GPL", "copyleft", _GPL, ("3.0", "2.0")),
    ("CC-BY-NC-SA", "restricted", f"{_CC_BY} {_NC} {_SA}", ("4.0", "3.0")),
    ("CC-BY-NC-ND", "restricted", f"{_CC_BY} {_NC} {_ND}", ("4.0", "3.0")),
    ("CC-BY-NC", "restricted", f"{_CC_BY} {_NC}", ("4.0", "3.0")),
    ("CC-BY-ND", "restricted", f"{_CC_BY} {_ND}", ("4.0", "3.0")),
    ("CC-BY-SA", "copyleft", f"{_CC_BY} {_SA}", ("4.0", "3.0")),
    ("CC-BY", "permissive", _CC_BY, ("4.0", "3.0")),
    ("CC0", "public_domain", "(?:cc0|creative commons zero)", ("1.0",)),
    ("Unlicense", "public_domain", "unlicense", ()),
)


def _build_notices() -> list[tuple[str, str, str]]:
    """Return (ID, category, pattern) for each version of each named licence, then its unversioned form."""
    notices = []
    for name, category, name_regex, versions in _NAMED_LICENSES:
        for version in versions:
            version_regex = "(?:version |v ?)?" + version.replace(
                ".0", "(?: 0)?"
            ).replace(".", " ")
            notices.append(
                (
                    f"{name}-{version}",
                    category,
                    f"{_LICENSED_UNDER} {name_regex}{_version_pattern(version_regex)}",
                )
            )
        notices.append((name, category, f"{_LICENSED_UNDER} {name_regex}"))
    return notices


def build_alternation(patterns: Iterable[str]) -> str:
    """Build an ordered regex alternation, guarding notices with a lookahead for their shared prefix."""
    guards = {pattern: f"(?={_LICENSED_UNDER})" for _, _, pattern in _build_notices()}
    groups = groupby(patterns, lambda pattern: guards.get(pattern, ""))
    return "|".join(f"{guard}(?:{'|'.join(group)})" for guard, group in groups)


# Sentence patterns by ID. If two match at the same position, the earlier entry takes precedence.
SENTENCES = {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_keep_notice": "the above copyright notice and this permission notice .{0,40}be included",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any "
    "purpose with or without fee is hereby granted",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification "
    "are permitted",
    "bsd_source": "redistributions of source code must retain the(?: above)? copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the(?: above)? copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_no_endorsement": "be used to endorse or promote products derived from this software",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose including "
    "commercial applications",
    "apache_title": "apache license version 2 0 january 2004",
    "gpl_3_title": "gnu general public license version 3 29 june 2007",
    "gpl_2_title": "gnu general public license version 2 june 1991",
    "lgpl_3_title": "gnu lesser general public license version 3 29 june 2007",
    "gfdl_title": "gnu free documentation license version 1 [23](?: 3)? november",
    "psf_title": "python software foundation license version 2",
    "unlicense_grant": "free and unencumbered software released into the public domain",
    "public_domain": "(?<!not )(?:dedicated to|placed in(?:to)?|released into) the public domain",
    "comply": "you may not use this file except in compliance with the license",
    "obtain_copy": "you (?:may obtain|should have received) a copy of the",
    "see_license": "see the .{0,40}license for (?:more details|the specific language)",
    "no_warranty": "is provided .{0,60}as is|on an as is basis|without any warranty",
    "no_liability": "in no event (?:shall|will) .{0,80}liable",
    "rights_reserved": "all rights reserved",
    "copyright": "copyright(?: c)? [0-9]{4}",
    **{f"under_{name}": pattern for name, _, pattern in _build_notices()},
}

# Rules in priority order. Each sentence is consumed by the first rule that matches it.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_no_endorsement?",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_no_endorsement",
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary"),
    LicenseRule(
        "MIT", "permissive", "mit_grant mit_keep_notice no_warranty? no_liability?"
    ),
    LicenseRule(
        "NCSA", "permissive", "mit_grant bsd_source bsd_binary bsd_no_endorsement"
    ),
    LicenseRule("MIT-0", "permissive", "mit_grant no_warranty no_liability"),
    LicenseRule("ISC", "permissive", "isc_grant no_warranty? no_liability?"),
    LicenseRule("Zlib", "permissive", "no_warranty no_liability zlib_grant"),
    LicenseRule("Apache-2.0", "permissive", "apache_title"),
    LicenseRule("GPL-3.0", "copyleft", "gpl_3_title"),
    LicenseRule("GPL-2.0", "copyleft", "gpl_2_title"),
    LicenseRule("LGPL-3.0", "copyleft", "lgpl_3_title"),
    LicenseRule("GFDL", "copyleft", "gfdl_title"),
    LicenseRule("PSF-2.0", "permissive", "psf_title"),
    LicenseRule("Unlicense", "public_domain", "unlicense_grant"),
    LicenseRule("Public-Domain", "public_domain", "public_domain"),
    *(
        LicenseRule(name, category, f"under_{name}")
        for name, category, _ in _build_notices()
    ),
    # Many licences open with "all rights reserved", so it only counts if no other licence matches.
    LicenseRule(
        "All-Rights-Reserved", "proprietary", "rights_reserved", only_alone=True
    ),
)
