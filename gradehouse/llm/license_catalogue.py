"""Catalogue of recognised licences: SPDX identifiers, obligations and aliases used in notices."""

from __future__ import annotations

from collections.abc import Iterator
from enum import IntFlag, auto
from itertools import product
from typing import NamedTuple


class Obligation(IntFlag):
    """Conditions that a licence imposes on reuse, ordered from least to most restrictive."""

    ATTRIBUTION = auto()
    WEAK_COPYLEFT = auto()
    COPYLEFT = auto()
    NETWORK_COPYLEFT = auto()
    NO_DERIVATIVES = auto()
    NON_COMMERCIAL = auto()
    UNKNOWN = auto()
    NO_REUSE = auto()


class License(NamedTuple):
    """A licence's SPDX ``identifier``, family ``label`` and obligations (``duties``)."""

    identifier: str
    label: str
    duties: Obligation


ALL_RIGHTS_RESERVED = License(
    "LicenseRef-All-Rights-Reserved", "proprietary", Obligation.NO_REUSE
)
UNPARSEABLE_LICENSE = License("LicenseRef-Unreadable", "unknown", Obligation.UNKNOWN)

_PERMISSIVE = Obligation.ATTRIBUTION
_WEAK_COPYLEFT = _PERMISSIVE | Obligation.WEAK_COPYLEFT
_STRONG_COPYLEFT = _WEAK_COPYLEFT | Obligation.COPYLEFT
_NETWORK_COPYLEFT = _STRONG_COPYLEFT | Obligation.NETWORK_COPYLEFT

# SPDX identifiers by family. GNU and Creative Commons identifiers are generated separately.
_FAMILIES = {
    "public-domain": (Obligation(0), "0BSD CC0-1.0 MIT-0 PDDL-1.0 Unlicense WTFPL"),
    "mit": (_PERMISSIVE, "MIT X11"),
    "apache": (_PERMISSIVE, "Apache-1.0 Apache-1.1 Apache-2.0"),
    "bsd": (_PERMISSIVE, "BSD-2-Clause BSD-3-Clause BSD-4-Clause"),
    "isc": (_PERMISSIVE, "ISC"),
    "zlib": (_PERMISSIVE, "Zlib"),
    "boost": (_PERMISSIVE, "BSL-1.0"),
    "python": (_PERMISSIVE, "PSF-2.0 Python-2.0"),
    "artistic": (_WEAK_COPYLEFT, "Artistic-1.0 Artistic-2.0"),
    "mpl": (_WEAK_COPYLEFT, "MPL-1.1 MPL-2.0"),
    "epl": (_WEAK_COPYLEFT, "EPL-1.0 EPL-2.0"),
    "cddl": (_WEAK_COPYLEFT, "CDDL-1.0 CDDL-1.1"),
    "odbl": (_STRONG_COPYLEFT, "ODbL-1.0"),
    "eupl": (_NETWORK_COPYLEFT, "EUPL-1.1 EUPL-1.2"),
    "sspl": (_NETWORK_COPYLEFT, "SSPL-1.0"),
}

# GNU licence families: (obligations, versions, aliases).
_GNU_FAMILIES = {
    "GPL": (_STRONG_COPYLEFT, "1.0 2.0 3.0", ["general public license", "gnu gpl"]),
    "LGPL": (
        _WEAK_COPYLEFT,
        "2.0 2.1 3.0",
        ["lesser general public license", "library general public license", "gnu lgpl"],
    ),
    "AGPL": (
        _NETWORK_COPYLEFT,
        "1.0 3.0",
        ["affero general public license", "gnu agpl"],
    ),
    "GFDL": (_STRONG_COPYLEFT, "1.1 1.2 1.3", ["free documentation license"]),
}

# Creative Commons elements that can be added to attribution (BY): (obligations, spellings).
_CC_ELEMENTS = {
    "NC": (Obligation.NON_COMMERCIAL, ["nc", "noncommercial", "non commercial"]),
    "SA": (_STRONG_COPYLEFT, ["sa", "sharealike", "share alike"]),
    "ND": (
        Obligation.NO_DERIVATIVES,
        ["nd", "noderivs", "noderivatives", "no derivatives"],
    ),
}
_CC_VARIANTS = (), ("SA",), ("ND",), ("NC",), ("NC", "SA"), ("NC", "ND")
_CC_VERSIONS = "1.0", "2.0", "2.5", "3.0", "4.0"

# Aliases of the remaining licences, mapped to the default identifier when no version is given.
_BASE_ALIASES = {
    "mit license": "MIT",
    "apache license": "Apache-2.0",
    "apache software license": "Apache-2.0",
    "bsd license": "BSD-3-Clause",
    "bsd 2 clause": "BSD-2-Clause",
    "bsd 3 clause": "BSD-3-Clause",
    "isc license": "ISC",
    "zlib license": "Zlib",
    "boost software license": "BSL-1.0",
    "python software foundation license": "PSF-2.0",
    "perl artistic license": "Artistic-2.0",
    "mozilla public license": "MPL-2.0",
    "eclipse public license": "EPL-2.0",
    "common development and distribution license": "CDDL-1.0",
    "open database license": "ODbL-1.0",
    "european union public license": "EUPL-1.2",
    "server side public license": "SSPL-1.0",
    "cc0 1 0": "CC0-1.0",
    "creative commons zero": "CC0-1.0",
}

# Excerpts from licence texts, which indicate that a licence is included rather than just mentioned.
LICENSE_EXCERPTS = {
    "permission is hereby granted free of charge to any person obtaining a copy": "MIT",
    "redistribution and use in source and binary forms": "BSD-3-Clause",
    "permission to use copy modify and or distribute this software for any purpose": "ISC",
    "free and unencumbered software released into the public domain": "Unlicense",
    "all rights reserved": ALL_RIGHTS_RESERVED.identifier,
    "alle rechte vorbehalten": ALL_RIGHTS_RESERVED.identifier,
    "tous droits réservés": ALL_RIGHTS_RESERVED.identifier,
    "todos los derechos reservados": ALL_RIGHTS_RESERVED.identifier,
}

# SPDX exceptions that allow combining a work with others without extending copyleft to them.
LINKING_EXCEPTIONS = {
    name.lower(): name
    for name in """Autoconf-exception-3.0 Bison-exception-2.2 Classpath-exception-2.0
        Font-exception-2.0 GCC-exception-3.1 Linux-syscall-note LLVM-exception""".split()
}


def _build_cc_license(elements: tuple[str, ...], version: str) -> License:
    family = "-".join(["CC-BY", *elements])
    obligations = (
        Obligation(sum(_CC_ELEMENTS[element][0] for element in elements)) | _PERMISSIVE
    )
    return License(f"{family}-{version}", family.lower(), obligations)


def _iter_licenses() -> Iterator[License]:
    yield from (ALL_RIGHTS_RESERVED, UNPARSEABLE_LICENSE)
    for label, (obligations, identifiers) in _FAMILIES.items():
        yield from (
            License(identifier, label, obligations)
            for identifier in identifiers.split()
        )
    for family, (obligations, versions, _) in _GNU_FAMILIES.items():
        for version, suffix in product(versions.split(), ["", "-only", "-or-later"]):
            yield License(f"{family}-{version}{suffix}", family.lower(), obligations)
    for elements, version in product(_CC_VARIANTS, _CC_VERSIONS):
        yield _build_cc_license(elements, version)


LICENSES = {license_.identifier.lower(): license_ for license_ in _iter_licenses()}


def get_license(identifier: str) -> License:
    """Look up a licence by case-insensitive identifier. A trailing ``+`` means "or later"."""
    base_id = identifier.removesuffix("+")
    license_ = LICENSES.get(
        base_id.lower(), UNPARSEABLE_LICENSE._replace(identifier=base_id)
    )
    return license_._replace(
        identifier=license_.identifier + identifier[len(base_id) :]
    )


def _iter_versioned_names(name: str, version: str) -> Iterator[str]:
    for number in {
        version.replace(".", " "),
        version.removesuffix(".0").replace(".", " "),
    }:
        yield from (f"{name} {prefix}{number}" for prefix in ("version ", "v ", "v"))
    yield f"{name} {version.replace('.', ' ')}"


def _iter_aliases() -> Iterator[tuple[str, str]]:
    for name, identifier in _BASE_ALIASES.items():
        yield name, identifier
        family = f"{identifier.partition('-')[0]}-"
        for candidate_id, _, _ in LICENSES.values():
            if candidate_id.startswith(family) and "." in candidate_id:
                version = candidate_id.removeprefix(family)
                yield from (
                    (phrase, candidate_id)
                    for phrase in _iter_versioned_names(name, version)
                )
    for family, (_, versions, names) in _GNU_FAMILIES.items():
        for name in names:
            yield name, f"{family}-{versions.split()[0]}-or-later"
            or_later_prefix = (
                f"{name} as published by the free software foundation either"
            )
            for version, (prefix, suffix) in product(
                versions.split(), [(name, "only"), (or_later_prefix, "or-later")]
            ):
                identifier = f"{family}-{version}-{suffix}"
                yield from (
                    (phrase, identifier)
                    for phrase in _iter_versioned_names(prefix, version)
                )
    for elements in _CC_VARIANTS:
        spellings = (_CC_ELEMENTS[element][1] for element in elements)
        for words in product(["cc by", "creative commons attribution"], *spellings):
            yield " ".join(words), _build_cc_license(
                elements, _CC_VERSIONS[-1]
            ).identifier
            for version in _CC_VERSIONS:
                phrase = " ".join([*words, version.replace(".", " ")])
                yield phrase, _build_cc_license(elements, version).identifier


# Maps each lower-case alias, in both the "license" and "licence" spellings, to its identifier.
LICENSE_ALIASES = {
    alias: identifier
    for name, identifier in _iter_aliases()
    for alias in (name, name.replace("license", "licence"))
}
