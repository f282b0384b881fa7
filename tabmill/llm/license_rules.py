"""Patterns for known licence sentences, and rules that map sentence sequences to licences.

Patterns match normalised sentences: lower case, American spelling, and punctuation collapsed to single spaces,
except for plus signs and the dots in version numbers.
"""

from typing import NamedTuple

CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)
"""Licence categories, ordered from least to most restrictive."""

# Version qualifiers such as "by 3" and "or later" also occur in ordinary prose. Identifiers with these prefixes
# count only if the sentence also matches a non-qualifier pattern or contains a context word.
QUALIFIER_PATTERN = r"^(?:gnu:|cc:|or_later)"
CONTEXT_WORDS = (
    "licen",
    "copyright",
    "©",
    "reserved",
    "permission",
    "warrant",
    "liab",
    "distribut",
    "domain",
    "commons",
    "acknowledg",
    "misrepresent",
    "gpl",
    "cc by",
    "cc0",
    "ed under",
    "available under",
)

# Case-insensitive prefilter: a sentence must contain one of these to be classified. Here and in CONTEXT_WORDS, a
# space matches any run of non-alphanumeric characters, such as a line break followed by comment markers.
KEYWORDS = (
    *CONTEXT_WORDS,
    "governed by",
    "subject to",
    "to you under",
    "modify it under",
    "is provided",
    "advertising",
    "endorse",
    "unencumbered",
)

# Unrecognised sentences that contain one of these terms are counted for manual review.
LEGAL_TERMS = r"\b(?:licens\w+|copyright\w*|warrant(?:y|ies)|redistribut\w+|rights reserved|public domain)\b"

# Matches a licence grant phrase, up to the name of the licence or of an alternative licence.
_GRANT_PATTERN = (
    r"(?<!not )(?<!n t )(?<!never )(?<!no longer )"
    r"(?:(?:licensed|released|distributed|published|available|provided|shared)(?: to you)? under"
    r"|(?:licenses this file to you|modify it) under|governed by|subject to|spdx license identifier|^license)"
    r" (?:.{0,80}? (?:or|and) )??(?:either )?(?:the terms (?:and conditions )?of )?(?:the |an? )?"
)

# Licences that a single sentence can grant: SPDX identifier -> (category, name pattern).
_NAMED_LICENSES = {
    "MIT": ("permissive", r"mit|expat"),
    "Apache-2.0": (
        "permissive",
        r"apache (?:software )?(?:license )?(?:version |v ?)?2(?:\.0)?",
    ),
    "BSD-3-Clause": (
        "permissive",
        r"bsd 3 clause|(?:3 clause|three clause|new|modified) bsd",
    ),
    "BSD-2-Clause": (
        "permissive",
        r"bsd 2 clause|(?:2 clause|two clause|simplified) bsd",
    ),
    "BSD": ("permissive", r"bsd (?:style )?license"),
    "ISC": ("permissive", r"isc"),
    "Zlib": ("permissive", r"zlib"),
    "BSL-1.0": ("permissive", r"boost software license|bsl 1\.0"),
    "MPL-2.0": ("copyleft", r"(?:mozilla public license|mpl) (?:version |v ?)?2\.0"),
    "EPL-1.0": ("copyleft", r"(?:eclipse public license|epl) (?:version |v ?)?1\.0"),
    "EPL-2.0": ("copyleft", r"(?:eclipse public license|epl) (?:version |v ?)?2\.0"),
    "ODbL-1.0": ("copyleft", r"open database license|odbl"),
    "CC0-1.0": ("public_domain", r"(?:creative commons )?cc0|creative commons zero"),
    "Unlicense": ("public_domain", r"unlicense"),
}

# GNU licences: family -> (name pattern, versions).
_GNU_LICENSES = {
    "GPL": (r"general public license|gpl(?:v[\d.]+)?", ("1.0", "2.0", "3.0")),
    "LGPL": (
        r"(?:lesser|library) general public license|lgpl(?:v[\d.]+)?",
        ("2.0", "2.1", "3.0"),
    ),
    "AGPL": (r"affero general public license|agpl(?:v[\d.]+)?", ("3.0",)),
    "GFDL": (r"free documentation license|gfdl", ("1.1", "1.2", "1.3")),
}
_GNU_NAME_END = r"(?:general public license|documentation license|[al]?gpl|gfdl|software foundation|either)"

# Creative Commons licences with their categories, component terms and versions.
_CC_LICENSES = {
    "CC-BY": "permissive",
    "CC-BY-SA": "copyleft",
    "CC-BY-ND": "no_derivatives",
    "CC-BY-NC": "non_commercial",
    "CC-BY-NC-SA": "non_commercial",
    "CC-BY-NC-ND": "non_commercial",
}
_CC_TERMS = {
    "CC": r"(?:cc|creative commons)",
    "BY": r"(?:by|attribution)",
    "NC": r"(?:nc|non ?commercial)",
    "SA": r"(?:sa|share ?alike)",
    "ND": r"(?:nd|no ?deriv(?:s|atives?)(?: works)?)",
}
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
_CC_TERM_PATTERN = (
    f"(?:{'|'.join(_CC_TERMS[term] for term in ('BY', 'NC', 'SA', 'ND'))})"
)


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return (
        rf" ?(?:version |v ?)?{major}"
        + (r"(?:\.0)?" if minor == "0" else rf"\.{minor}")
        + r"(?![.\d])"
    )


def _cc_name_pattern(name: str) -> str:
    return " ".join(map(_CC_TERMS.get, name.split("-"))) + rf"(?! {_CC_TERM_PATTERN}\b)"


# Sentence identifier -> regex. The literal phrases are taken from licence texts.
SENTENCE_PATTERNS = {
    **{
        f"grant:{name}": f"{_GRANT_PATTERN}(?:{pattern})"
        for name, (_, pattern) in _NAMED_LICENSES.items()
    },
    **{
        f"grant:{name}": f"{_GRANT_PATTERN}(?:gnu )?(?:{pattern})"
        for name, (pattern, _) in _GNU_LICENSES.items()
    },
    **{
        f"grant:{name}": _GRANT_PATTERN + _cc_name_pattern(name)
        for name in _CC_LICENSES
    },
    **{
        f"gnu:{version}": _GNU_NAME_END + _version_pattern(version)
        for _, versions in _GNU_LICENSES.values()
        for version in versions
    },
    **{
        f"cc:{version}": _CC_TERM_PATTERN + _version_pattern(version)
        for version in _CC_VERSIONS
    },
    "or_later": r"any later version|or later|(?<=\d)(?=\+)",
    "copyright": r"copyright (?:c )?\d{4}",
    "reserved": r"all rights reserved",
    "as_is": r"(?:software|work) is provided (?:by .{0,120}? )?as is",
    "no_liability": r"in no event (?:shall|will) .{0,160}?be (?:held )?liable",
    "mit:permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit:notice": r"copyright notice and this permission notice (?:.{0,40}? )?shall be included in all copies",
    "isc:permission": r"permission to use copy modify and (?:or )?distribute this software for any purpose",
    "isc:notice": r"copyright notice and this permission notice appear in all copies",
    "bsd:permission": r"redistribution and use in source and binary forms with or without modification",
    "bsd:source": r"redistributions of source code must retain the (?:above )?copyright notice",
    "bsd:binary": r"redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd:advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd:endorsement": r"be used to endorse or promote products derived from this software",
    "zlib:permission": r"permission is granted to anyone to use this software for any purpose",
    "zlib:origin": r"the origin of this software must not be misrepresented",
    "unlicense:dedication": r"this is free and unencumbered software",
    "dedication": r"(?<!not )(?:released|placed|dedicated|(?:work|file|code) is) (?:into|in|to) the public domain",
}


class Rule(NamedTuple):
    """A sequence of sentence identifiers that identifies a licence when matched in order."""

    license: str
    category: str
    sentences: tuple[str, ...]


_BSD_CLAUSES = ("bsd:permission", "bsd:source", "bsd:binary")

# The first rule that matches at a position takes precedence, so longer rules must come before their prefixes.
RULES = (
    Rule("MIT", "permissive", ("mit:permission", "mit:notice")),
    Rule("MIT-0", "permissive", ("mit:permission", "as_is")),
    Rule("ISC", "permissive", ("isc:permission", "isc:notice")),
    Rule("0BSD", "permissive", ("isc:permission", "as_is")),
    Rule(
        "BSD-4-Clause",
        "permissive",
        (*_BSD_CLAUSES, "bsd:advertising", "bsd:endorsement"),
    ),
    Rule("BSD-3-Clause", "permissive", (*_BSD_CLAUSES, "bsd:endorsement")),
    Rule("BSD-2-Clause", "permissive", _BSD_CLAUSES),
    Rule("Zlib", "permissive", ("zlib:permission", "zlib:origin")),
    Rule("Unlicense", "public_domain", ("unlicense:dedication", "dedication")),
    *(
        Rule(name, category, (f"grant:{name}",))
        for name, (category, _) in _NAMED_LICENSES.items()
    ),
    *(
        Rule(
            f"{name}-{version}-{suffix}",
            "copyleft",
            (f"grant:{name}", f"gnu:{version}", *qualifiers),
        )
        for name, (_, versions) in _GNU_LICENSES.items()
        for version in versions
        for suffix, qualifiers in (("or-later", ("or_later",)), ("only", ()))
    ),
    *(Rule(name, "copyleft", (f"grant:{name}",)) for name in _GNU_LICENSES),
    *(
        Rule(f"{name}-{version}", category, (f"grant:{name}", f"cc:{version}"))
        for name, category in _CC_LICENSES.items()
        for version in _CC_VERSIONS
    ),
    *(
        Rule(name, category, (f"grant:{name}",))
        for name, category in _CC_LICENSES.items()
    ),
    Rule("Public-Domain", "public_domain", ("dedication",)),
    Rule("All-Rights-Reserved", "proprietary", ("reserved",)),
)
