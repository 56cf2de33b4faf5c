"""Regex rules for detecting licenses and other terms of use.

Patterns match whole words, case-insensitively, in normalized text: ASCII punctuation is removed and words
are separated by single spaces, so `GPL-2.0+` is matched as `gpl 2 0`. Each pattern has exactly one
uppercase word, its keyword, which every match must contain as a whole word or with a version suffix.
Labels follow SPDX identifiers where available.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum


class Priority(IntEnum):
    """Strength of evidence for a rule type. When two detections overlap, the higher priority wins."""

    MENTION = 0
    NAME = 1
    VERSION = 2
    WORDING = 3
    TAG = 4
    DENIAL = 5


SCORES = {
    Priority.MENTION: 0.3,
    Priority.NAME: 0.7,
    Priority.VERSION: 0.85,
    Priority.WORDING: 0.95,
    Priority.TAG: 1.0,
    Priority.DENIAL: 0.0,
}


@dataclass(frozen=True)
class Rule:
    """A signature of `label`. A rule without a label only suppresses what it overlaps."""

    label: str | None
    pattern: str
    priority: Priority

    @property
    def keyword(self) -> str:
        """The prefilter keyword. The pattern can be skipped for texts that don't contain it."""
        uppercase_words = re.findall(r"(?<!\\)[A-Z][A-Z0-9]+", self.pattern)
        if len(uppercase_words) != 1:
            raise ValueError(f"exactly one word must be in capitals: {self.pattern}")
        return uppercase_words[0].lower()


def _parse_rule_table(priority: Priority, table: str) -> tuple[Rule, ...]:
    """Parse one rule from each line of label and pattern. Patterns accept both spellings of "license"."""
    lines = (line.split(maxsplit=1) for line in table.strip().splitlines())
    return tuple(
        Rule(label, pattern.replace("license", "licen[sc]e"), priority)
        for label, pattern in lines
    )


CORE_RULES = (
    Rule("mit", "MIT license", Priority.NAME),
    Rule("apache", "APACHE license", Priority.NAME),
    Rule("gpl", "general public LICENSE", Priority.NAME),
)

# Each pattern also consumes the first word of the following license name, so it overlaps and suppresses that match.
_NEGATION_RULES = tuple(
    Rule(
        None,
        f"(?:not|never|no longer) {verb} under (?:the )?(?:terms of (?:the )?)?(?:gnu )?[^ ]+",
        Priority.DENIAL,
    )
    for verb in ("LICENSED", "LICENCED", "RELEASED", "DISTRIBUTED", "PUBLISHED")
)

_SPDX_TAG_PATTERNS = """
    0bsd            SPDX license identifier 0bsd
    beerware        SPDX license identifier beerware
    bsd-2-clause    SPDX license identifier bsd 2 clause
    bsd-3-clause    SPDX license identifier bsd 3 clause
    bsd-4-clause    SPDX license identifier bsd 4 clause
    curl            SPDX license identifier curl
    isc             SPDX license identifier isc
    mit             SPDX license identifier mit
    mit-0           SPDX license identifier mit 0
    ms-pl           SPDX license identifier ms pl
    ms-rl           SPDX license identifier ms rl
    ncsa            SPDX license identifier ncsa
    openssl         SPDX license identifier openssl
    postgresql      SPDX license identifier postgresql
    unlicense       SPDX license identifier unlicense
    wtfpl           SPDX license identifier wtfpl
    x11             SPDX license identifier x11
    zlib            SPDX license identifier zlib
"""

# Excerpts from license texts and their standard notices, plus license URLs.
_LICENSE_TEXT_PATTERNS = """
    0bsd            for any purpose with or without fee is HEREBY granted the software is provided
    agpl-3.0        GNU org licenses agpl(?: 3 0)?
    agpl-3.0        users interacting with it REMOTELY through a computer network
    apache-1.1      includes software developed by the APACHE software foundation
    apache-2.0      APACHE org licenses license 2 0
    apache-2.0      each contributor HEREBY grants to you a perpetual worldwide non exclusive no charge
    artistic        maintains some SEMBLANCE of artistic control
    beerware        you can buy me a BEER in return
    blessing        in place of a legal notice here is a BLESSING
    bsd             REDISTRIBUTION and use in source and binary forms with or without modification are permitted
    bsd-3-clause    may be used to ENDORSE or promote products derived from this software without specific prior
    bsd-4-clause    all advertising materials MENTIONING features or use of this software must display
    bsl-1.0         BOOST org license 1 0
    bsl-1.0         permission is HEREBY granted free of charge to any person or organization obtaining a copy
    busl-1.1        effective on the change date or the fourth ANNIVERSARY of the first publicly available
    cc0-1.0         CREATIVECOMMONS org publicdomain zero 1 0
    cc0-1.0         has WAIVED all copyright and related or neighbou?ring rights
    cc-pdm-1.0      CREATIVECOMMONS org publicdomain mark 1 0
    elastic-2.0     you may not provide the software to third parties as a HOSTED or managed service
    epl-1.0         ECLIPSE org legal epl v10
    epl-2.0         ECLIPSE org legal epl (?:2 0|v20)
    fsfap           with or without modification are permitted in any medium without ROYALTY
    fsful           the free software foundation gives UNLIMITED permission to copy
    gfdl            with no INVARIANT sections no front cover texts and no back cover texts
    hpnd            and its documentation for any purpose and without fee is HEREBY granted
    ijg             based in part on the work of the independent JPEG group
    isc             for any purpose with or without fee is HEREBY granted provided that
    json            the software shall be used for good not EVIL
    mit             OPENSOURCE org licenses? mit
    mit             permission is HEREBY granted free of charge to any person obtaining a copy
    mpl-1.1         the contents of this file are subject to the MOZILLA public license version 1 1
    mpl-2.0         if a copy of the MPL was not distributed with this file
    mpl-2.0         MOZILLA org mpl 2 0
    ncsa            to deal with the software without RESTRICTION
    odbl-1.0        OPENDATACOMMONS org licenses odbl
    odc-by-1.0      OPENDATACOMMONS org licenses by
    ofl-1.1         permission is HEREBY granted free of charge to any person obtaining a copy of the font software
    ofl-1.1         scripts sil org OFL
    openssl         includes software developed by the OPENSSL project
    pddl-1.0        OPENDATACOMMONS org licenses pddl
    perl            under the same terms as (?:the )?PERL(?: 5)? (?:programming language system )?itself
    php             this product includes PHP(?: software)? freely available from
    postgresql      without fee and without a written agreement is HEREBY granted
    proprietary     no part of this (?:[^ ]+ ){1,3}may be REPRODUCED
    proprietary     UNAUTHORIZED (?:copying|reproduction|distribution) (?:[^ ]+ ){0,8}is (?:strictly )?prohibited
    proprietary     may not be (?:[^ ]+ ){0,6}REDISTRIBUTED without (?:[^ ]+ ){0,3}permission
    python          this license agreement is between the PYTHON software foundation
    unlicense       this is free and UNENCUMBERED software released into the public domain
    zlib            the origin of this software must not be MISREPRESENTED
"""

_LICENSE_NAME_PATTERNS = """
    0bsd            (?:zero clause|0 clause) BSD(?: license)?
    0bsd            BSD zero clause(?: license)?
    agpl            (?:gnu )?AFFERO gpl
    beerware        BEERWARE license
    beerware        BEER ware license
    bsd             BSD (?:style )?licensed?
    bsd-2-clause    (?:simplified|2 clause|two clause) BSD(?: license)?
    bsd-2-clause    BSD (?:2|two) clause(?: simplified)?(?: license)?
    bsd-2-clause    FREEBSD license
    bsd-3-clause    (?:new|modified|revised|3 clause|three clause) BSD license
    bsd-3-clause    BSD (?:3|three) clause(?: new or revised)?(?: license)?
    bsd-3-clause-clear  clear BSD license
    bsd-4-clause    (?:original|old|4 clause|four clause) BSD license
    bsd-4-clause    BSD (?:4|four) clause(?: license)?
    cc              creative COMMONS(?: public)? licensed?
    cc0-1.0         CC0(?: 1 0)?(?: universal)?
    cc0-1.0         creative COMMONS zero
    cdla-permissive community data LICENSE agreement permissive
    cdla-sharing    community data LICENSE agreement sharing
    cecill-b        CECILL b
    cecill-c        CECILL c
    commons-clause  COMMONS clause(?: license condition)?
    curl            CURL license
    etalab          licence OUVERTE
    eula            end user LICENSE agreement
    eula            end user LICENCE agreement
    fal             free art LICENSE
    fal             LICENCE art libre
    ftl             FREETYPE (?:project )?license
    gpl             general public LICENCE
    gpl             licence PUBLIQUE générale
    gpl             LICENCIA pública general
    hippocratic     HIPPOCRATIC license
    hpnd            historical permission notice and DISCLAIMER
    icu             ICU license
    imagemagick     IMAGEMAGICK license
    isc             ISC licensed?
    json            JSON license
    lgpl            (?:gnu )?(?:lesser|library) general public LICENCE
    lgpl            (?:gnu )?lesser GPL
    libpng          LIBPNG license
    miros           MIROS license
    mit             MIT (?:licence|licensed|style license|lizenz)
    mit             (?:license|licencia) MIT
    mit             EXPAT license
    mit-0           MIT no attribution(?: license)?
    ms-pl           MICROSOFT public license
    ms-rl           MICROSOFT reciprocal license
    ncsa            NCSA (?:open source )?license
    odc-by          open data COMMONS attribution license
    openldap        OPENLDAP public license
    openrail        (?:creativeml |bigscience )?OPENRAIL(?: m)?
    openssl         OPENSSL license
    pddl            public domain DEDICATION and license
    polyform-noncommercial  POLYFORM noncommercial(?: license)?
    polyform-shield POLYFORM shield(?: license)?
    postgresql      POSTGRESQL license
    proprietary     all rights RESERVED
    proprietary     alle rechte VORBEHALTEN
    proprietary     alle rechten VOORBEHOUDEN
    proprietary     tous DROITS réservés
    proprietary     todos (?:los derechos|os direitos) RESERVADOS
    proprietary     tutti i diritti (?:sono )?RISERVATI
    proprietary     PROPRIETARY and confidential
    proprietary     confidential and PROPRIETARY
    public-domain   (?:released|placed|dedicated) (?:in|into|to) the public DOMAIN
    ruby            RUBY license
    sleepycat       SLEEPYCAT (?:public )?license
    unicode         UNICODE (?:inc )?license(?: agreement)?
    unlicense       the UNLICENSE
    vim             VIM license
    w3c             W3C (?:software )?(?:and document )?(?:notice and )?license
    wtfpl           WTFPL
    x11             X11 license
    zlib            ZLIB (?:libpng )?license
"""

# Versioned licenses as (label, name pattern, versions). The label doubles as the acronym.
_LICENSE_FAMILIES = (
    ("afl", "academic free LICENSE", "1.1 1.2 2.0 2.1 3.0"),
    ("agpl", "(?:gnu )?AFFERO general public licen[sc]e", "1.0 3.0"),
    ("apache", "APACHE (?:software )?licen[sc]e", "1.0 1.1 2.0"),
    ("apsl", "apple public source LICENSE", "1.0 2.0"),
    ("artistic", "ARTISTIC licen[sc]e", "1.0 2.0"),
    ("bsl", "BOOST software licen[sc]e", "1.0"),
    ("busl", "business source LICENSE", "1.1"),
    ("cddl", "common development and distribution LICENSE", "1.0 1.1"),
    ("cecill", "CECILL (?:free software )?licen[sc]e(?: agreement)?", "1.1 2.0 2.1"),
    ("cpal", "common public attribution LICENSE", "1.0"),
    ("cpl", "common public LICENSE", "1.0"),
    ("ecl", "educational community LICENSE", "1.0 2.0"),
    ("elastic", "ELASTIC licen[sc]e", "2.0"),
    ("epl", "ECLIPSE public licen[sc]e", "1.0 2.0"),
    ("eupl", "european union public LICENCE", "1.0 1.1 1.2"),
    ("gfdl", "(?:gnu )?free documentation LICENSE", "1.1 1.2 1.3"),
    ("gpl", "GNU (?:general )?public licen[sc]e", "1.0 2.0 3.0"),
    ("lgpl", "(?:gnu )?(?:lesser|library) general public LICENSE", "2.0 2.1 3.0"),
    ("lppl", "LATEX project public licen[sc]e", "1.2 1.3c"),
    ("mpl", "MOZILLA public licen[sc]e", "1.0 1.1 2.0"),
    ("mulanpsl", "MULAN permissive software licen[sc]e", "1.0 2.0"),
    ("odbl", "open database LICENSE", "1.0"),
    ("ofl", "(?:sil )?open font LICENSE", "1.0 1.1"),
    ("ogl", "open government LICENCE", "1.0 2.0 3.0"),
    ("osl", "open software LICENSE", "2.1 3.0"),
    ("psf", "PYTHON software foundation licen[sc]e", "2.0"),
    ("sspl", "server side public LICENSE", "1.0"),
    ("upl", "universal permissive LICENSE", "1.0"),
    ("zpl", "ZOPE public licen[sc]e", "2.0 2.1"),
)
# Acronyms that rarely produce false positives, even without a version.
_UNAMBIGUOUS_ACRONYMS = (
    "agpl",
    "cddl",
    "eupl",
    "gfdl",
    "gpl",
    "lgpl",
    "lppl",
    "odbl",
    "sspl",
)
_OR_LATER_FAMILIES = ("agpl", "gfdl", "gpl", "lgpl")

# Creative Commons license conditions and their valid combinations.
_CC_CONDITIONS = {
    "by": "attribution",
    "nc": "non ?commercial",
    "nd": "no ?deriv(?:s|atives?)",
    "sa": "share ?alike",
}
_CC_COMBINATIONS = ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _generate_family_rules() -> Iterator[Rule]:
    publisher = "(?: as published by the free software foundation(?: either)?)?"
    or_later = "(?: of the licen[sc]e)? or (?:at your option )?(?:any )?(?:later|newer)"
    for label, name, versions in _LICENSE_FAMILIES:
        yield Rule(label, name, Priority.NAME)
        if label in _UNAMBIGUOUS_ACRONYMS:
            yield Rule(label, label.upper(), Priority.MENTION)
        for version in versions.split():
            major, minor = version.split(".")
            version_pattern = (
                f"{major}(?: 0|(?! [1-9] ))" if minor == "0" else f"{major} {minor}"
            )
            for prefix in (
                f"{name}(?: {label})?{publisher} (?:version |v ?)?",
                f"{label.upper()}(?: version | ?v ?| )?",
            ):
                yield Rule(
                    f"{label}-{version}", prefix + version_pattern, Priority.VERSION
                )
                if label in _OR_LATER_FAMILIES:
                    yield Rule(
                        f"{label}-{version}-or-later",
                        prefix + version_pattern + or_later,
                        Priority.VERSION,
                    )


def _generate_cc_rules() -> Iterator[Rule]:
    for codes in _CC_COMBINATIONS:
        label = "cc-" + codes.replace(" ", "-")
        long_form = " ".join(_CC_CONDITIONS[code] for code in codes.split())
        for name in (
            f"CC {codes}",
            f"creative COMMONS (?:{long_form}|{codes})",
            f"CREATIVECOMMONS org licenses {codes}",
        ):
            yield Rule(label, name, Priority.NAME)
            for version in _CC_VERSIONS:
                pattern = (
                    f"{name}(?: licen[sc]e)? (?:version |v)?{version.replace('.', ' ')}"
                )
                yield Rule(f"{label}-{version}", pattern, Priority.VERSION)


RULES = (
    *CORE_RULES,
    *_NEGATION_RULES,
    *_parse_rule_table(Priority.TAG, _SPDX_TAG_PATTERNS),
    *_parse_rule_table(Priority.WORDING, _LICENSE_TEXT_PATTERNS),
    *_parse_rule_table(Priority.NAME, _LICENSE_NAME_PATTERNS),
    *_generate_family_rules(),
    *_generate_cc_rules(),
)
