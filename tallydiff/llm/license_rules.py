"""Detection rules for public licenses and rights notices.

Patterns are Java regular expressions. They match whole words in text normalized to lowercase words
separated by single spaces, so "CC BY-NC 4.0" becomes "cc by nc 4 0". Every match must contain the
rule's keyword as a whole word. Labels follow SPDX identifiers where those exist.
"""

from typing import NamedTuple

# Rule priorities, also used as detection confidence percentages.
HINT_PRIORITY = 40
FAMILY_PRIORITY = 60
NAME = 75
VERSION_PRIORITY = 90
URL_PRIORITY = 95
LICENSE_TEXT_PRIORITY = 100


class Rule(NamedTuple):
    """A detection rule whose pattern is evaluated only on texts containing the word ``keyword``."""

    label: str
    keyword: str
    pattern: str
    priority: int


def _build_rules(priority: int, *signatures: tuple[str, str, str]) -> tuple[Rule, ...]:
    return tuple(Rule(*signature, priority) for signature in signatures)


_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_LICENSED_UNDER = (
    "(?:licen[cs]ed|released|distributed|available|published) under (?:the )?"
)
_PUBLIC_LICENSE = f"public {_LICENSE}"
_GPL = f"general {_PUBLIC_LICENSE}"
_BY_FSF = "as published by the free software foundation (?:either )?version"
_OR_LATER = f"(?:of the {_LICENSE} )?or (?:at your option )?(?:any )?later"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"

FAMILY_RULES = _build_rules(
    FAMILY_PRIORITY,
    ("mit", "mit", "mit license"),
    ("apache", "apache", "apache license"),
    ("gpl", "general", "general public license"),
)

_LICENSE_TEXT_RULES = _build_rules(
    LICENSE_TEXT_PRIORITY,
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial",
        "included in all copies or substantial portions of the software",
    ),
    (
        "apache-2.0",
        "compliance",
        f"not use this file except in compliance with the {_LICENSE}",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    (
        "bsd-3-clause",
        "endorse",
        r"neither the name of (?:\S+ ){1,12}may be used to endorse",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use",
    ),
    (
        "isc",
        "fee",
        "for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "fee",
        "for any purpose with or without fee is hereby granted the software is",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "bsl-1.0",
        "organization",
        "free of charge to any person or organization obtaining a copy",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "mpl-2.0",
        "mozilla",
        f"source code form is subject to the terms of the mozilla {_PUBLIC_LICENSE}",
    ),
    ("gpl-2.0", "foundation", f"gnu {_GPL} {_BY_FSF} 2"),
    ("gpl-3.0", "foundation", f"gnu {_GPL} {_BY_FSF} 3"),
    ("gpl-2.0-or-later", "later", f"gnu {_GPL} {_BY_FSF} 2 {_OR_LATER}"),
    ("gpl-3.0-or-later", "later", f"gnu {_GPL} {_BY_FSF} 3 {_OR_LATER}"),
    ("lgpl-2.1", "lesser", f"lesser {_GPL} {_BY_FSF} 2 1"),
    ("lgpl-3.0", "lesser", f"lesser {_GPL} {_BY_FSF} 3"),
    ("lgpl-2.1-or-later", "lesser", f"lesser {_GPL} {_BY_FSF} 2 1 {_OR_LATER}"),
    ("lgpl-3.0-or-later", "lesser", f"lesser {_GPL} {_BY_FSF} 3 {_OR_LATER}"),
    ("agpl-3.0", "affero", f"affero {_GPL} {_BY_FSF} 3"),
    ("agpl-3.0-or-later", "affero", f"affero {_GPL} {_BY_FSF} 3 {_OR_LATER}"),
    ("gfdl", "invariant", "with no invariant sections no front cover texts"),
    ("cc0-1.0", "waived", "waived all copyright and related or neighbou?ring rights"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "postgresql",
        "fee",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright",
    ),
    ("fsful", "unlimited", "gives unlimited permission to copy (?:and or )?distribute"),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    ("ncsa", "deal", "to deal with the software without restriction"),
)

_URL_RULES = _build_rules(
    URL_PRIORITY,
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("lgpl", "gnu", "gnu org (?:licenses lgpl|copyleft lesser)"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu", "gnu org licenses lgpl 3 0"),
    ("agpl-3.0", "gnu", "gnu org licenses agpl(?: 3 0)?"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("ofl", "sil", "scripts sil org ofl"),
    ("cc-by", "creativecommons", r"creativecommons org licenses by \d \d"),
    ("cc-by-sa", "creativecommons", r"creativecommons org licenses by sa \d \d"),
    ("cc-by-nd", "creativecommons", r"creativecommons org licenses by nd \d \d"),
    ("cc-by-nc", "creativecommons", r"creativecommons org licenses by nc \d \d"),
    ("cc-by-nc-sa", "creativecommons", r"creativecommons org licenses by nc sa \d \d"),
    ("cc-by-nc-nd", "creativecommons", r"creativecommons org licenses by nc nd \d \d"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("mit", "spdx", "spdx license identifier mit"),
    ("mit-0", "spdx", "spdx license identifier mit 0"),
    ("isc", "spdx", "spdx license identifier isc"),
    ("zlib", "spdx", "spdx license identifier zlib"),
    ("unlicense", "spdx", "spdx license identifier unlicense"),
    ("bsl-1.0", "spdx", "spdx license identifier bsl 1 0"),
    ("apache-2.0", "spdx", "spdx license identifier apache 2 0"),
)

_VERSION_RULES = _build_rules(
    VERSION_PRIORITY,
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?|{_LICENSED_UNDER}apache {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("gpl-1.0", "general", f"{_GPL} {_VERSION_PREFIX}1(?: 0)?"),
    ("gpl-2.0", "general", f"{_GPL} (?:gpl )?{_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3.0", "general", f"{_GPL} (?:gpl )?{_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-2.0", "gpl", f"gpl {_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3.0", "gpl", f"gpl {_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-2.0", "gplv2", "gplv2"),
    ("gpl-3.0", "gplv3", "gplv3"),
    (
        "gpl-2.0-or-later",
        "later",
        f"(?:{_GPL} |gpl ?){_VERSION_PREFIX}2(?: 0)? {_OR_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        "later",
        f"(?<!lesser |affero )(?:{_GPL} |gpl ?){_VERSION_PREFIX}3(?: 0)? {_OR_LATER}",
    ),
    (
        "lgpl-2.0",
        "library",
        f"library {_GPL} {_VERSION_PREFIX}2(?: 0)?(?: {_OR_LATER})?",
    ),
    ("lgpl-2.1", "lesser", f"lesser {_GPL} (?:lgpl )?{_VERSION_PREFIX}2 1"),
    ("lgpl-3.0", "lesser", f"lesser {_GPL} (?:lgpl )?{_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-2.1", "lgpl", f"lgpl {_VERSION_PREFIX}2 1"),
    ("lgpl-3.0", "lgpl", f"lgpl {_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    (
        "agpl-3.0",
        "affero",
        f"affero (?:{_GPL}|gpl) (?:agpl )?{_VERSION_PREFIX}3(?: 0)?",
    ),
    ("agpl-3.0", "agpl", f"agpl {_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agplv3", "agplv3"),
    (
        "gfdl-1.2",
        "documentation",
        f"free documentation {_LICENSE} {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.3",
        "documentation",
        f"free documentation {_LICENSE} {_VERSION_PREFIX}1 3",
    ),
    ("mpl-1.1", "mozilla", f"mozilla {_PUBLIC_LICENSE} {_VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla {_PUBLIC_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("mpl-1.1", "mpl", f"mpl {_VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mpl", f"mpl {_VERSION_PREFIX}2 0"),
    ("epl-1.0", "eclipse", f"eclipse {_PUBLIC_LICENSE} {_VERSION_PREFIX}1 0"),
    ("epl-2.0", "eclipse", f"eclipse {_PUBLIC_LICENSE} {_VERSION_PREFIX}2 0"),
    ("epl-1.0", "epl", f"epl {_VERSION_PREFIX}1 0"),
    ("epl-2.0", "epl", f"epl {_VERSION_PREFIX}2 0"),
    ("eupl-1.1", "eupl", f"eupl {_VERSION_PREFIX}1 1"),
    ("eupl-1.2", "eupl", f"eupl {_VERSION_PREFIX}1 2"),
    ("cddl-1.0", "cddl", f"cddl {_VERSION_PREFIX}1 0"),
    ("cddl-1.1", "cddl", f"cddl {_VERSION_PREFIX}1 1"),
    ("artistic-1.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}1 0"),
    ("artistic-2.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}2 0"),
    ("0bsd", "0bsd", "0bsd"),
    ("0bsd", "bsd", "bsd (?:zero|0) clause|(?:zero|0) clause bsd"),
    ("bsd-2-clause", "bsd", "bsd (?:two|2) clause|(?:two|2) clause bsd"),
    ("bsd-3-clause", "bsd", "bsd (?:three|3) clause|(?:three|3) clause bsd"),
    ("bsd-4-clause", "bsd", "bsd (?:four|4) clause|(?:four|4) clause bsd"),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {_LICENSE}"),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause (?:plus )?patent"),
    ("mit-0", "mit", f"mit no attribution|mit 0 {_LICENSE}"),
    ("ofl-1.1", "font", f"open font {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("afl-3.0", "academic", f"academic free {_LICENSE} {_VERSION_PREFIX}3 0"),
    ("osl-3.0", "software", f"open software {_LICENSE} {_VERSION_PREFIX}3 0"),
    ("lppl-1.3c", "lppl", f"lppl {_VERSION_PREFIX}1 3c"),
    ("php-3.01", "php", f"php {_LICENSE} {_VERSION_PREFIX}3 01"),
    ("zpl-2.1", "zope", f"zope {_PUBLIC_LICENSE} (?:zpl )?{_VERSION_PREFIX}2 1"),
    ("cecill-2.1", "cecill", f"cecill (?:{_LICENSE} )?{_VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("busl-1.1", "business", f"business source {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    (
        "mulanpsl-2.0",
        "mulan",
        f"mulan (?:psl|permissive software {_LICENSE}) {_VERSION_PREFIX}2",
    ),
    ("cc0-1.0", "cc0", "cc0 1 0(?: universal)?"),
)

_NAME_RULES = _build_rules(
    NAME,
    ("mit", "mit", f"{_LICENSED_UNDER}mit(?: {_LICENSE})?|mit licen[cs]ed|mit licence"),
    ("mit", "mit", "unter der mit lizenz|(?:licence|licencia|licenza|licença) mit"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    (
        "apache",
        "apache",
        f"apache (?:software {_LICENSE}|licence|lizenz)|licen(?:ce|cia) apache",
    ),
    ("gpl", "gpl", f"gnu gpl|gpl {_LICENSE}d?|{_LICENSED_UNDER}gpl"),
    ("gpl", "general", "general public licence|licencia pública general"),
    ("gpl", "publique", "licence publique générale"),
    ("lgpl", "lesser", f"lesser (?:gnu )?(?:{_GPL}|gpl)"),
    ("lgpl", "library", f"library {_GPL}"),
    ("agpl", "affero", f"affero (?:{_GPL}|gpl)"),
    ("gfdl", "documentation", f"free documentation {_LICENSE}"),
    ("classpath-exception", "classpath", "with (?:the )?classpath exception"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("bsd-2-clause", "bsd", f"simplified bsd {_LICENSE}"),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    ("bsd-3-clause", "bsd", f"(?:new|revised|modified) bsd {_LICENSE}"),
    ("bsd-4-clause", "bsd", f"(?:original|old) bsd {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}d?"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("libpng", "libpng", f"libpng {_LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beerware", "beerware"),
    ("mpl", "mozilla", f"mozilla {_PUBLIC_LICENSE}"),
    ("npl", "netscape", f"netscape {_PUBLIC_LICENSE}"),
    ("epl", "eclipse", f"eclipse {_PUBLIC_LICENSE}"),
    ("edl", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cpl", "common", f"common {_PUBLIC_LICENSE}"),
    ("cpal", "common", f"common public attribution {_LICENSE}"),
    ("cddl", "common", f"common development and distribution {_LICENSE}"),
    ("ipl", "ibm", f"ibm {_PUBLIC_LICENSE}"),
    ("spl", "sun", f"sun {_PUBLIC_LICENSE}"),
    ("eupl", "european", f"european union {_PUBLIC_LICENSE}"),
    (
        "artistic",
        "artistic",
        f"(?:perl|clarified) artistic {_LICENSE}|{_LICENSED_UNDER}artistic {_LICENSE}",
    ),
    ("artistic", "perl", "under the same terms as perl(?: 5)? itself"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("osl", "software", f"open software {_LICENSE}"),
    ("ecl", "educational", f"educational community {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft (?:public|permissive) {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("upl", "permissive", f"universal permissive {_LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal {_PUBLIC_LICENSE}"),
    ("qpl", "q", f"q {_PUBLIC_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{_LICENSE}"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("psf", "python", f"python software foundation {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("oldap", "openldap", f"openldap {_PUBLIC_LICENSE}"),
    ("erlpl", "erlang", f"erlang {_PUBLIC_LICENSE}"),
    ("zpl", "zope", f"zope {_PUBLIC_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("lppl", "latex", f"latex project {_PUBLIC_LICENSE}"),
    ("ofl", "font", f"open font {_LICENSE}"),
    ("ufl", "ubuntu", f"ubuntu font {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document)(?: notice and| and document)? {_LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("blueoak", "oak", f"blue oak model {_LICENSE}"),
    ("cecill", "cecill", f"cecill {_LICENSE}|licence cecill"),
    ("cpol", "project", f"code project open {_LICENSE}"),
    ("cern-ohl", "cern", f"cern (?:ohl|open hardware {_LICENSE})"),
    ("sspl", "server", f"server side {_PUBLIC_LICENSE}"),
    ("busl", "business", f"business source {_LICENSE}"),
    ("fsl", "functional", f"functional source {_LICENSE}"),
    ("commons-clause", "commons", "commons clause"),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("openrail", "openrail", f"openrail (?:m|{_LICENSE})"),
    ("cc-by", "commons", _CC),
    ("cc-by-sa", "commons", f"{_CC} {_SA}"),
    ("cc-by-nd", "commons", f"{_CC} {_ND}"),
    ("cc-by-nc", "commons", f"{_CC} {_NC}"),
    ("cc-by-nc-sa", "commons", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nc-nd", "commons", f"{_CC} {_NC} {_ND}"),
    ("cc-by", "cc", f"cc by (?:[1-4] [05]|{_LICENSE})"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by", "namensnennung", "creative commons namensnennung"),
    (
        "cc-by-sa",
        "namensnennung",
        "creative commons namensnennung weitergabe unter gleichen",
    ),
    ("cc-by-nc", "namensnennung", "creative commons namensnennung nicht ?kommerziell"),
    ("cc0-1.0", "commons", "creative commons (?:zero|cc0)"),
    ("odbl", "database", f"open database {_LICENSE}"),
    ("odc-by", "commons", f"open data commons attribution {_LICENSE}"),
    ("pddl", "dedication", f"public domain dedication and {_LICENSE}"),
    ("cdla-permissive", "community", f"community data {_LICENSE} agreement permissive"),
    ("cdla-sharing", "community", f"community data {_LICENSE} agreement sharing"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("lal", "art", f"free art {_LICENSE}|licence art libre"),
    ("opubl", "publication", f"open publication {_LICENSE}"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    ("all-rights-reserved", "reproduced", r"no part of this \S+ may be reproduced"),
)

_HINT_RULES = _build_rules(
    HINT_PRIORITY,
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[ée]serv[ée]s"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("creative-commons", "commons", f"creative commons {_LICENSE}"),
    ("creative-commons", "reserved", "some rights reserved"),
    ("non-commercial", "only", f"for {_NC} (?:use|purposes) only"),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    (
        "no-redistribution",
        "redistribution",
        "redistribution is (?:strictly )?prohibited",
    ),
    ("lgpl", "lgpl", "lgpl"),
    ("agpl", "agpl", "agpl"),
    ("gfdl", "gfdl", "gfdl"),
    ("odbl", "odbl", "odbl"),
    ("cc0-1.0", "cc0", "cc0"),
)

RULES = (
    *FAMILY_RULES,
    *_LICENSE_TEXT_RULES,
    *_URL_RULES,
    *_VERSION_RULES,
    *_NAME_RULES,
    *_HINT_RULES,
)
"""All rules in order, starting with the generic license family rules."""
