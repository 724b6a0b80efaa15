"""Signatures for detecting licenses by name, notice or license text.

Each pattern is a regular expression over normalized text: whole lowercase words, separated by single spaces, with no
punctuation. For example, "Apache-2.0" becomes `apache 2 0`. A signature's keyword is a word that every match must
contain. Ties are resolved in favor of the earlier signature.
"""

from __future__ import annotations

from typing import NamedTuple

# Priorities in ascending order, from a bare license name to a statement that the license does not apply.
NAME, VERSION, VARIANT, WORDING, DENIAL = range(1, 6)
CONFIDENCE_BY_PRIORITY = {NAME: 0.6, VERSION: 0.85, VARIANT: 0.9, WORDING: 0.95}


class Signature(NamedTuple):
    """A license detection rule. A signature without a label only suppresses other matches."""

    label: str | None
    priority: int
    keyword: str
    pattern: str


_LICENSE_PATTERN = "licen[cs]e"
_LICENSED_UNDER_PATTERN = "(?:licen[cs]ed|released|distributed|available|published|provided) under (?:the terms of )?(?:the |an? )?"
_NON_COMMERCIAL = " non ?commercial"
_SHARE_ALIKE = " share ?alike"
_NO_DERIVATIVES_PATTERN = " no ?deriv(?:s|atives|ative works)"
_PUBLISHED_BY_FSF_PATTERN = (
    "(?:as published by the free software foundation )?(?:either )?"
)
_OR_LATER_PATTERN = (
    "(?: of the licen[cs]e)? or (?:at your option )?(?:any )?(?:later|newer)"
)


def _version(version: str, prefix: str = "(?:version |ver |v ?)?") -> str:
    """Build a regex for a version number: 2.0 also matches `v2`, `version 2` and `v 2 0`, but not `2 1`."""
    major, minor = version.split(".", 1)
    minor_pattern = (
        "(?: 0|(?! [1-9](?![^ ])))" if minor == "0" else " " + minor.replace(".", " ")
    )
    return prefix + major + minor_pattern


def _version_signatures(
    family: str, keyword: str, name_pattern: str, *versions: str
) -> list[Signature]:
    return [
        Signature(
            f"{family}-{version}",
            VERSION,
            keyword,
            f"{name_pattern} {_version(version)}",
        )
        for version in versions
    ]


def _gnu_signatures(
    family: str, keyword: str, name_pattern: str, *versions: str
) -> list[Signature]:
    """Build signatures for each version of a GNU license, spelled out or abbreviated, with and without "or later"."""
    signatures = []
    for version in versions:
        spellings = (
            (
                keyword,
                f"(?:gnu )?{name_pattern} (?:{family} )?{_PUBLISHED_BY_FSF_PATTERN}{_version(version)}",
            ),
            (keyword, f"{_version(version)} of the (?:gnu )?{name_pattern}"),
            (family, f"(?:gnu )?{family} {_version(version)}"),
            (f"{family}v{version[0]}", _version(version, f"{family}v")),
        )
        for pattern_keyword, pattern in spellings:
            signatures.append(
                Signature(
                    f"{family}-{version}-or-later",
                    VARIANT,
                    pattern_keyword,
                    pattern + _OR_LATER_PATTERN,
                )
            )
            signatures.append(
                Signature(f"{family}-{version}", VERSION, pattern_keyword, pattern)
            )
    return signatures


def _creative_commons_signatures(code: str, terms_pattern: str) -> list[Signature]:
    """Build unversioned and versioned signatures for a Creative Commons license's code, name and URL."""
    label = f"cc-{code}"
    normalized_code = code.replace("-", " ")
    spellings = (
        ("cc", f"cc {normalized_code}"),
        ("attribution", f"creative commons attribution{terms_pattern}"),
        ("creativecommons", f"creativecommons org licenses {normalized_code}"),
    )
    signatures = [
        Signature(label, NAME, keyword, pattern) for keyword, pattern in spellings
    ]
    for keyword, pattern in spellings:
        signatures += _version_signatures(
            label, keyword, pattern, "2.0", "2.5", "3.0", "4.0"
        )
    return signatures


# The three basic license names. Their match positions are reported even when a more specific signature covers them.
BASE_SIGNATURES = (
    Signature("mit", NAME, "mit", "mit license"),
    Signature("apache", NAME, "apache", "apache license"),
    Signature("gpl", NAME, "general", "general public license"),
)

_NAME_RULES = (
    ("mit", "mit", "mit licence"),
    ("mit", "mit", "mit licen[cs]ed"),
    ("mit", "mit", f"{_LICENSED_UNDER_PATTERN}mit"),
    ("mit", "mit", "(?:spdx license identifier|opensource org licenses?) mit"),
    ("mit", "lizenz", "unter der mit lizenz"),
    ("mit", "mit", "(?:sous licence|bajo (?:la )?licencia) mit"),
    ("mit", "expat", f"expat {_LICENSE_PATTERN}"),
    ("x11", "x11", f"x11 {_LICENSE_PATTERN}"),
    ("apache", "apache", f"apache (?:licence|software {_LICENSE_PATTERN})"),
    ("apache", "apache", "(?:licence|licencia) apache|apache lizenz"),
    ("gpl", "general", "general public licence"),
    ("gpl", "gpl", f"gnu gpl|gpl {_LICENSE_PATTERN}d?|{_LICENSED_UNDER_PATTERN}gpl"),
    ("gpl", "générale", "licence publique générale"),
    ("gpl", "pública", "licencia pública general"),
    (
        "lgpl",
        "lesser",
        f"(?:gnu )?lesser (?:gnu )?(?:general )?public {_LICENSE_PATTERN}",
    ),
    ("lgpl", "library", f"(?:gnu )?library general public {_LICENSE_PATTERN}"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    (
        "agpl",
        "affero",
        f"(?:gnu )?affero (?:gpl|(?:gnu )?(?:general )?public {_LICENSE_PATTERN})",
    ),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("gfdl", "documentation", f"(?:gnu )?free documentation {_LICENSE_PATTERN}"),
    ("gfdl", "gfdl", "gfdl"),
    (
        "bsd",
        "bsd",
        f"bsd (?:style |like )?{_LICENSE_PATTERN}d?|{_LICENSED_UNDER_PATTERN}bsd",
    ),
    (
        "isc",
        "isc",
        f"isc {_LICENSE_PATTERN}|(?:spdx license identifier |{_LICENSED_UNDER_PATTERN})isc",
    ),
    ("mpl", "mozilla", f"mozilla public {_LICENSE_PATTERN}"),
    ("npl", "netscape", f"netscape public {_LICENSE_PATTERN}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE_PATTERN}"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {_LICENSE_PATTERN}"),
    ("cpl", "common", f"common public {_LICENSE_PATTERN}"),
    ("cpal", "attribution", f"common public attribution {_LICENSE_PATTERN}"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE_PATTERN}"),
    ("cddl", "cddl", "cddl"),
    ("eupl", "union", f"european union public {_LICENSE_PATTERN}"),
    ("eupl", "eupl", "eupl"),
    ("cecill", "cecill", "cecill"),
    (
        "artistic",
        "artistic",
        f"(?:perl |clarified |{_LICENSED_UNDER_PATTERN})artistic {_LICENSE_PATTERN}",
    ),
    ("afl", "academic", f"academic free {_LICENSE_PATTERN}"),
    ("osl", "open", f"open software {_LICENSE_PATTERN}"),
    ("ecl", "educational", f"educational community {_LICENSE_PATTERN}"),
    ("apsl", "apple", f"apple public source {_LICENSE_PATTERN}"),
    ("ipl", "ibm", f"ibm public {_LICENSE_PATTERN}"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE_PATTERN}"),
    ("ms-rl", "reciprocal", f"microsoft reciprocal {_LICENSE_PATTERN}"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE_PATTERN}"),
    ("qpl", "q", f"q public {_LICENSE_PATTERN}"),
    ("lppl", "latex", f"latex project public {_LICENSE_PATTERN}"),
    ("bsl", "boost", f"boost software {_LICENSE_PATTERN}"),
    (
        "zlib",
        "zlib",
        f"zlib (?:libpng )?{_LICENSE_PATTERN}|spdx license identifier zlib",
    ),
    ("psf", "python", f"python software foundation {_LICENSE_PATTERN}"),
    ("psf", "psf", f"psf {_LICENSE_PATTERN}"),
    ("php", "php", f"the php {_LICENSE_PATTERN}"),
    ("ruby", "ruby", f"the ruby {_LICENSE_PATTERN}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE_PATTERN}"),
    ("openssl", "openssl", f"openssl {_LICENSE_PATTERN}"),
    ("oldap", "openldap", f"openldap public {_LICENSE_PATTERN}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE_PATTERN}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE_PATTERN}"),
    ("upl", "permissive", f"universal permissive {_LICENSE_PATTERN}"),
    ("mulanpsl", "mulan", f"mulan (?:psl|permissive software {_LICENSE_PATTERN})"),
    ("blueoak", "oak", f"blue oak model {_LICENSE_PATTERN}"),
    ("zpl", "zope", f"zope public {_LICENSE_PATTERN}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document) (?:and document )?(?:notice and )?{_LICENSE_PATTERN}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE_PATTERN} (?:agreement|v3)"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE_PATTERN}"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beer", f"beer ware {_LICENSE_PATTERN}"),
    (
        "unlicense",
        "unlicense",
        "(?:the|spdx license identifier) unlicense|unlicense org",
    ),
    ("cc0", "cc0", "cc0"),
    ("cc0", "zero", "creative commons zero|creativecommons org publicdomain zero"),
    (
        "creative-commons",
        "commons",
        f"creative commons (?:{_LICENSE_PATTERN}|lizenz)|licenc(?:e|ia) creative commons",
    ),
    ("odbl", "database", f"open database {_LICENSE_PATTERN}"),
    ("odbl", "odbl", "odbl"),
    ("odc-by", "commons", f"open data commons attribution {_LICENSE_PATTERN}"),
    ("pddl", "dedication", f"public domain dedication and {_LICENSE_PATTERN}"),
    ("cdla", "community", f"community data {_LICENSE_PATTERN} agreement"),
    ("ogl", "government", f"open government {_LICENSE_PATTERN}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("lal", "art", f"free art {_LICENSE_PATTERN}|licence art libre"),
    ("opl", "publication", f"open publication {_LICENSE_PATTERN}"),
    ("sspl", "server", f"server side public {_LICENSE_PATTERN}"),
    ("busl", "business", f"business source {_LICENSE_PATTERN}"),
    ("elastic", "elastic", f"elastic {_LICENSE_PATTERN}"),
    ("polyform-noncommercial", "polyform", "polyform noncommercial"),
    ("commons-clause", "commons", f"commons clause {_LICENSE_PATTERN} condition"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE_PATTERN}"),
    ("openrail", "openrail", "openrail"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated|put) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (?:work|file|code|text|image|software) is in the public domain",
    ),
    ("public-domain", "publicdomain", "creativecommons org publicdomain mark"),
    ("public-domain", "gemeinfrei", "ist gemeinfrei"),
    ("public-domain", "domaine", "(?:est|placée?) dans le domaine public"),
    ("public-domain", "dominio", "(?:es de|está en el) dominio público"),
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[eéÉ]serv[eéÉ]s"),
    (
        "all-rights-reserved",
        "derechos",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("all-rights-reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE_PATTERN} agreement"),
    (
        "non-commercial",
        "only",
        "for (?:personal (?:and )?)?non ?commercial (?:use|purposes) only",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
)

_VARIANT_RULES = (
    ("mit-0", "mit", "mit no attribution|spdx license identifier mit 0"),
    ("0bsd", "0bsd", "0bsd"),
    ("0bsd", "bsd", "bsd zero clause|zero clause bsd"),
    (
        "bsd-2-clause",
        "bsd",
        f"bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd {_LICENSE_PATTERN}",
    ),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE_PATTERN}"),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause (?:plus )?patent"),
    (
        "bsd-3-clause",
        "bsd",
        f"bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd {_LICENSE_PATTERN}",
    ),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {_LICENSE_PATTERN}"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd {_LICENSE_PATTERN}",
    ),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    (
        "apache-2.0-with-llvm-exception",
        "llvm",
        f"apache (?:{_LICENSE_PATTERN} )?v?2 0 with llvm exceptions?",
    ),
    ("classpath-exception", "classpath", "classpath exception"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:cdla|community data {_LICENSE_PATTERN} agreement) permissive",
    ),
    (
        "cdla-sharing",
        "sharing",
        f"(?:cdla|community data {_LICENSE_PATTERN} agreement) sharing",
    ),
)

_ANY_PURPOSE_PATTERN = "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee"
_WORDING_RULES = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("isc", "hereby", f"{_ANY_PURPOSE_PATTERN} is hereby granted provided that"),
    ("0bsd", "hereby", f"{_ANY_PURPOSE_PATTERN} is hereby granted"),
    (
        "hpnd",
        "hereby",
        "this software and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "be used to endorse or promote products derived from this software without",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-2.0",
        "agreed",
        "unless required by applicable law or agreed to in writing software distributed under",
    ),
    (
        "gpl-2.0",
        "freedom",
        "the licenses for most software are designed to take away your freedom",
    ),
    (
        "gpl-3.0",
        "copyleft",
        "is a free copyleft license for software and other kinds of works(?! specifically)",
    ),
    (
        "agpl-3.0",
        "cooperation",
        "to ensure cooperation with the community in the case of network server software",
    ),
    (
        "lgpl-3.0",
        "supplemented",
        "supplemented by the additional permissions listed below",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "epl",
        "accompanying",
        "this program and the accompanying materials are made available under",
    ),
    (
        "bsl-1.0",
        "hereby",
        "permission is hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    ("artistic", "perl", "under the same terms as perl (?:5 )?itself"),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    ("php", "php", "this product includes php software freely available"),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    ("cc0", "waived", "has waived all copyright and related or neighbou?ring rights"),
    ("beerware", "beer", "you think this stuff is worth it you can buy me a beer"),
    (
        "public-domain",
        "disclaims",
        "the authors? disclaims copyright to this source code",
    ),
    (
        "proprietary",
        "copying",
        "unauthori[sz]ed copying of this(?: [^ ]+){1,7} is strictly prohibited",
    ),
    ("proprietary", "reproduced", "no part of this [^ ]+ may be reproduced"),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "no-text-mining",
        "mining",
        "(?:rights? (?:for|to)|those for|reserved for) text and data mining",
    ),
    (
        "no-model-training",
        "used",
        "(?:may|must) not be used (?:to train|for training) (?:ai|artificial|machine)",
    ),
)

_LICENSE_NAME_PATTERN = f"(?:(?!but |and |it )[^ ]+ ){{0,5}}?{_LICENSE_PATTERN}"
_DENIAL_RULES = (
    (None, "not", f"not {_LICENSED_UNDER_PATTERN}{_LICENSE_NAME_PATTERN}"),
    (None, "longer", f"no longer {_LICENSED_UNDER_PATTERN}{_LICENSE_NAME_PATTERN}"),
    (None, "covered", f"not covered by (?:the |an? )?{_LICENSE_NAME_PATTERN}"),
    (None, "incompatible", f"incompatible with (?:the )?{_LICENSE_NAME_PATTERN}"),
    (
        None,
        "domain",
        "(?:not|never) (?:been )?(?:released|placed|dedicated|put) (?:in|into|to) the public domain",
    ),
)


def _build_signatures(
    priority: int, rules: tuple[tuple[str | None, str, str], ...]
) -> list[Signature]:
    return [
        Signature(label, priority, keyword, pattern)
        for label, keyword, pattern in rules
    ]


SIGNATURES = (
    *BASE_SIGNATURES,
    *_build_signatures(DENIAL, _DENIAL_RULES),
    *_build_signatures(WORDING, _WORDING_RULES),
    *_build_signatures(VARIANT, _VARIANT_RULES),
    *_gnu_signatures(
        "agpl", "affero", f"affero general public {_LICENSE_PATTERN}", "3.0"
    ),
    *_gnu_signatures(
        "lgpl",
        "general",
        f"(?:lesser|library) general public {_LICENSE_PATTERN}",
        "2.0",
        "2.1",
        "3.0",
    ),
    *_gnu_signatures(
        "gpl", "general", f"general public {_LICENSE_PATTERN}", "1.0", "2.0", "3.0"
    ),
    *_version_signatures(
        "gfdl",
        "documentation",
        f"free documentation {_LICENSE_PATTERN}",
        "1.1",
        "1.2",
        "1.3",
    ),
    *_version_signatures(
        "apache",
        "apache",
        f"apache (?:software )?{_LICENSE_PATTERN}",
        "1.0",
        "1.1",
        "2.0",
    ),
    *_version_signatures(
        "apache",
        "apache",
        f"(?:{_LICENSE_PATTERN} |spdx license identifier |{_LICENSED_UNDER_PATTERN})apache",
        "1.1",
        "2.0",
    ),
    Signature(
        "apache-2.0",
        VERSION,
        "apache",
        f"apache {_version('2.0')} {_LICENSE_PATTERN}d?",
    ),
    *_version_signatures(
        "mpl", "mozilla", f"mozilla public {_LICENSE_PATTERN}", "1.0", "1.1", "2.0"
    ),
    *_version_signatures("mpl", "mpl", "mpl", "1.1", "2.0"),
    *_version_signatures(
        "epl", "eclipse", f"eclipse public {_LICENSE_PATTERN}", "1.0", "2.0"
    ),
    *_version_signatures(
        "epl",
        "epl",
        f"(?:identifier |legal |{_LICENSED_UNDER_PATTERN})epl",
        "1.0",
        "2.0",
    ),
    *_version_signatures("cddl", "cddl", "cddl", "1.0", "1.1"),
    *_version_signatures("eupl", "eupl", "eupl", "1.1", "1.2"),
    *_version_signatures(
        "artistic", "artistic", f"artistic {_LICENSE_PATTERN}", "1.0", "2.0"
    ),
    *_version_signatures(
        "afl", "academic", f"academic free {_LICENSE_PATTERN}", "2.1", "3.0"
    ),
    *_version_signatures("bsl", "boost", f"boost software {_LICENSE_PATTERN}", "1.0"),
    *_version_signatures("ofl", "font", f"open font {_LICENSE_PATTERN}", "1.0", "1.1"),
    *_version_signatures(
        "busl", "business", f"business source {_LICENSE_PATTERN}", "1.1"
    ),
    *_version_signatures("elastic", "elastic", f"elastic {_LICENSE_PATTERN}", "2.0"),
    *_version_signatures(
        "ogl", "government", f"open government {_LICENSE_PATTERN}", "1.0", "2.0", "3.0"
    ),
    *_creative_commons_signatures(
        "by-nc-nd", _NON_COMMERCIAL + _NO_DERIVATIVES_PATTERN
    ),
    *_creative_commons_signatures("by-nc-sa", _NON_COMMERCIAL + _SHARE_ALIKE),
    *_creative_commons_signatures("by-nc", _NON_COMMERCIAL),
    *_creative_commons_signatures("by-nd", _NO_DERIVATIVES_PATTERN),
    *_creative_commons_signatures("by-sa", _SHARE_ALIKE),
    *_creative_commons_signatures("by", ""),
    *_build_signatures(NAME, _NAME_RULES),
)
