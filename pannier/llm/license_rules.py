"""License detection rules, in descending order of confidence.

Each pattern is a regular expression matched against lowercased words joined by single spaces, so
``CC BY-NC 4.0`` is normalized to ``cc by nc 4 0``. Patterns match whole words only. The single
uppercase word in a pattern is its keyword, which every match must contain. It acts as a prefilter:
the pattern is never evaluated on texts without that word.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

# Placeholders for regex fragments shared by many rules.
_SHORTHANDS = {
    "{lic}": "licen[cs]e",
    "{v}": "(?:version |ver |v ?)?",
    "{later}": "or (?:at your option )?(?:any )?later(?: version)?",
    "{fsf}": "as published by the free software foundation (?:either )?version",
    "{nc}": "non ?commercial",
    "{sa}": "share ?alike",
    "{nd}": "no ?deriv(?:s|atives|ative works)",
    "{under}": "(?:licen[cs]ed|released|distributed|available) under (?:the terms of )?(?:the )?",
    "{spdx}": "SPDX license identifier",
    "{cc.org}": "CREATIVECOMMONS org",
    "{osi}": "OPENSOURCE org licenses?",
}

# SPDX identifiers and license URLs.
_IDENTIFIERS = """
    agpl-3.0        {spdx} agpl 3 0(?: only| or later)?
    lgpl-2.1        {spdx} lgpl 2 1(?: only| or later)?
    lgpl-3.0        {spdx} lgpl 3 0(?: only| or later)?
    gpl-2.0         {spdx} gpl 2 0(?: only| or later)?
    gpl-3.0         {spdx} gpl 3 0(?: only| or later)?
    apache-2.0      {spdx} apache 2 0
    mit-0           {spdx} mit 0
    mit             {spdx} mit
    bsd-2-clause    {spdx} bsd 2 clause
    bsd-3-clause    {spdx} bsd 3 clause
    bsd-4-clause    {spdx} bsd 4 clause
    0bsd            {spdx} 0bsd
    isc             {spdx} isc
    mpl-2.0         {spdx} mpl 2 0
    epl-1.0         {spdx} epl 1 0
    epl-2.0         {spdx} epl 2 0
    eupl-1.2        {spdx} eupl 1 2
    bsl-1.0         {spdx} bsl 1 0
    zlib            {spdx} zlib
    unlicense       {spdx} unlicense
    cc0             {spdx} cc0 1 0
    cc-by-nc-nd     {cc.org} licenses by nc nd(?: [1-4] [05])?
    cc-by-nc-sa     {cc.org} licenses by nc sa(?: [1-4] [05])?
    cc-by-nc        {cc.org} licenses by nc(?: [1-4] [05])?
    cc-by-nd        {cc.org} licenses by nd(?: [1-4] [05])?
    cc-by-sa        {cc.org} licenses by sa(?: [1-4] [05])?
    cc-by           {cc.org} licenses by(?: [1-4] [05])?
    cc0             {cc.org} publicdomain zero(?: 1 0)?
    public-domain   {cc.org} publicdomain mark(?: 1 0)?
    apache-2.0      APACHE org licenses license 2 0
    agpl-3.0        GNU org licenses agpl(?: 3 0)?
    lgpl-2.1        GNU org licenses (?:old licenses )?lgpl 2 1
    lgpl-3.0        GNU org licenses lgpl(?: 3 0)?
    gpl-2.0         GNU org licenses (?:old licenses )?gpl 2 0
    gpl-3.0         GNU org licenses gpl(?: 3 0)?
    gfdl            GNU org (?:licenses|copyleft) fdl
    mpl-1.1         MOZILLA org mpl (?:mpl )?1 1
    mpl-2.0         MOZILLA org mpl 2 0
    epl-1.0         ECLIPSE org legal epl v10
    epl-2.0         ECLIPSE org legal epl (?:2 0|v20)
    bsl-1.0         BOOST org license 1 0
    mit             {osi} mit
    bsd-2-clause    {osi} bsd 2 clause
    bsd-3-clause    {osi} bsd 3 clause
    isc             {osi} isc
    unlicense       UNLICENSE org
    ofl-1.1         scripts SIL org ofl
    odbl            OPENDATACOMMONS org licenses odbl
    odc-by          OPENDATACOMMONS org licenses by
    pddl            OPENDATACOMMONS org licenses pddl
"""

# Phrases from license texts and standard headers, and versioned license names.
_NOTICES = """
    agpl-3.0        (?:gnu )?AFFERO general public {lic} {fsf} 3
    lgpl-2.1        (?:gnu )?LESSER general public {lic} {fsf} 2 1
    lgpl-3.0        (?:gnu )?LESSER general public {lic} {fsf} 3
    lgpl-2.0        (?:gnu )?library GENERAL public {lic} {fsf} 2
    gpl-2.0         (?:gnu )?GENERAL public {lic} {fsf} 2
    gpl-3.0         (?:gnu )?GENERAL public {lic} {fsf} 3
    agpl-1.0        (?:gnu )?AFFERO general public {lic} {v}1(?: 0)?
    agpl-3.0        (?:gnu )?AFFERO (?:general public {lic}|gpl) {v}3(?: 0)?(?: {later})?
    agpl-3.0        (?:gnu )?AGPL {v}3(?: 0)?(?: {later})?
    agpl-3.0        (?:gnu )?AGPLV3(?: {later})?
    lgpl-2.1        (?:gnu )?LESSER (?:general public {lic}|gpl) {v}2 1(?: {later})?
    lgpl-3.0        (?:gnu )?LESSER (?:general public {lic}|gpl) {v}3(?: 0)?(?: {later})?
    lgpl-2.0        (?:gnu )?library GENERAL public {lic} {v}2(?: 0)?(?: {later})?
    lgpl-2.1        (?:gnu )?LGPL {v}2 1(?: {later})?
    lgpl-3.0        (?:gnu )?LGPL {v}3(?: 0)?(?: {later})?
    lgpl-2.1        (?:gnu )?LGPLV2 1(?: {later})?
    lgpl-3.0        (?:gnu )?LGPLV3(?: {later})?
    gpl-1.0         (?:gnu )?GENERAL public {lic} (?:gpl )?{v}1(?: 0)?(?: {later})?
    gpl-2.0         (?:gnu )?GENERAL public {lic} (?:gpl )?{v}2(?: 0)?(?: {later})?
    gpl-3.0         (?:gnu )?GENERAL public {lic} (?:gpl )?{v}3(?: 0)?(?: {later})?
    gpl-2.0         version 2 of the GNU general public {lic}
    gpl-3.0         version 3 of the GNU general public {lic}
    gpl-2.0         (?:gnu )?GPL {v}2(?: 0)?(?: {later})?
    gpl-3.0         (?:gnu )?GPL {v}3(?: 0)?(?: {later})?
    gpl-2.0         (?:gnu )?GPLV2(?: {later})?
    gpl-3.0         (?:gnu )?GPLV3(?: {later})?
    gfdl            (?:gnu )?free DOCUMENTATION {lic} {v}1 [123](?: {later})?
    apache-1.0      APACHE (?:software )?{lic} {v}1 0
    apache-1.1      APACHE (?:software )?{lic} {v}1 1
    apache-2.0      APACHE (?:software )?{lic} {v}2(?: 0)?
    apache-2.0      APACHE {v}2(?: 0)? {lic}
    apache-2.0      {under}APACHE {v}2(?: 0)?
    apache-2.0      licensed to the APACHE software foundation asf under one or more
    mit             permission is HEREBY granted free of charge to any person obtaining a copy
    mit             this permission notice shall be included in all copies or SUBSTANTIAL portions
    mit-0           MIT no attribution(?: {lic})?
    bsl-1.0         permission is HEREBY granted free of charge to any person or organization
    bsl-1.0         BOOST software {lic}(?: {v}1 0)?
    isc             distribute this software for any purpose with or without fee is HEREBY granted
    bsd-4-clause    all ADVERTISING materials mentioning features or use of this software
    bsd-3-clause    may (?:not )?be used to ENDORSE or promote products derived from this software
    bsd             REDISTRIBUTION and use in source and binary forms with or without modification
    bsd-2-clause    BSD (?:2|two) clause(?: simplified)?(?: {lic})?
    bsd-3-clause    BSD (?:3|three) clause(?: new or revised)?(?: {lic})?
    bsd-4-clause    BSD (?:4|four) clause(?: original or old)?(?: {lic})?
    bsd-2-clause    (?:2 clause|two clause|simplified) BSD {lic}
    bsd-3-clause    (?:3 clause|three clause|new|modified|revised) BSD {lic}
    bsd-4-clause    (?:4 clause|four clause|original) BSD {lic}
    0bsd            BSD zero clause(?: {lic})?
    zlib            the origin of this software must not be MISREPRESENTED
    unlicense       free and UNENCUMBERED software released into the public domain
    json            the software shall be used for good not EVIL
    beerware        you can buy me a BEER in return
    mpl-1.0         MOZILLA public {lic} {v}1 0
    mpl-1.1         MOZILLA public {lic} {v}1 1
    mpl-2.0         MOZILLA public {lic} {v}2(?: 0)?
    mpl-2.0         MPL {v}2 0
    mpl-2.0         if a copy of the MPL was not distributed with this file
    epl-1.0         ECLIPSE public {lic} {v}1(?: 0)?
    epl-2.0         ECLIPSE public {lic} {v}2(?: 0)?
    cddl-1.0        common development and DISTRIBUTION {lic} (?:cddl )?{v}1 0
    cddl-1.1        common development and DISTRIBUTION {lic} (?:cddl )?{v}1 1
    eupl-1.1        EUPL {v}1 1
    eupl-1.2        EUPL {v}1 2
    eupl-1.2        EUROPEAN union public {lic} (?:eupl )?{v}1 2
    artistic-1.0    ARTISTIC {lic} {v}1 0
    artistic-2.0    ARTISTIC {lic} {v}2 0
    perl            under the same terms as PERL itself
    afl-3.0         ACADEMIC free {lic} (?:afl )?{v}3 0
    osl-3.0         open SOFTWARE {lic} (?:osl )?{v}3 0
    ecl-2.0         EDUCATIONAL community {lic} {v}2 0
    lppl-1.3        LATEX project public {lic} (?:either )?{v}1 3c?
    ofl-1.1         (?:sil )?open FONT {lic} {v}1 1
    php-3.01        version 3 01 of the PHP {lic}
    cecill-2.1      CECILL (?:{lic} )?{v}2 1
    cecill-b        CECILL b
    cecill-c        CECILL c
    mulan-2.0       MULAN (?:psl|permissive software {lic}) {v}2
    busl-1.1        BUSINESS source {lic} {v}1 1
    elastic-2.0     ELASTIC {lic} {v}2(?: 0)?
    cc-by-nc-nd     CC by nc nd(?: [1-4] [05])?
    cc-by-nc-sa     CC by nc sa(?: [1-4] [05])?
    cc-by-nc        CC by nc(?: [1-4] [05])?
    cc-by-nd        CC by nd(?: [1-4] [05])?
    cc-by-sa        CC by sa(?: [1-4] [05])?
    cc-by           CC by [1-4] [05]
    cc-by-nc-nd     (?:creative commons )?ATTRIBUTION {nc} {nd}(?: [1-4] [05])?
    cc-by-nc-sa     (?:creative commons )?ATTRIBUTION {nc} {sa}(?: [1-4] [05])?
    cc-by-nc        (?:creative commons )?ATTRIBUTION {nc}(?: [1-4] [05])?
    cc-by-nd        (?:creative commons )?ATTRIBUTION {nd}(?: [1-4] [05])?
    cc-by-sa        (?:creative commons )?ATTRIBUTION {sa}(?: [1-4] [05])?
    cc-by           creative COMMONS attribution(?: [1-4] [05])?
    cc-by           ATTRIBUTION [1-4] [05] (?:international|unported|generic)
    cc-by-nc        NAMENSNENNUNG nicht ?kommerziell
    cc-by-sa        NAMENSNENNUNG weitergabe unter gleichen bedingungen
    cc-by-nd        NAMENSNENNUNG keine ?bearbeitung(?:en)?
    cc-by-nc        ATTRIBUTION pas d[ ’]utilisation commerciale
    cc-by-sa        ATTRIBUTION partage dans les mêmes conditions
    cc-by-nd        ATTRIBUTION pas de modifications?
    cc-by-nc        COMMONS (?:atribución|reconocimiento) no ?comercial
    cc-by-sa        COMMONS (?:atribución|reconocimiento) compartir ?igual
    cc-by-nd        COMMONS (?:atribución|reconocimiento) sin ?(?:obra ?)?derivadas?
    cc0             CC0 1 0(?: universal)?(?: public domain dedication)?
    cc0             creative COMMONS (?:zero|cc0)
    odbl            open DATABASE {lic}(?: odbl)?(?: {v}1 0)?
    odc-by          open data COMMONS attribution {lic}
    pddl            public domain DEDICATION and {lic}
    cdla-permissive COMMUNITY data {lic} agreement permissive
    cdla-sharing    COMMUNITY data {lic} agreement sharing
    ogl             open GOVERNMENT {lic} {v}[123] 0
    dl-de-by        DATENLIZENZ deutschland namensnennung
    dl-de-zero      DATENLIZENZ deutschland zero
"""

# Unversioned license names and usage restrictions.
_NAMES = """
    agpl            (?:gnu )?AFFERO (?:general public {lic}|gpl)
    agpl            {under}(?:gnu )?AGPL
    lgpl            (?:gnu )?(?:lesser|library) GENERAL public {lic}
    lgpl            {under}(?:gnu )?LGPL
    gpl             GNU (?:general public {lic}|gpl)
    gpl             {under}GPL
    gpl             licence PUBLIQUE générale(?: gnu)?
    gpl             LICENCIA pública general(?: de)?(?: gnu)?
    gfdl            GNU (?:free documentation {lic}|fdl)
    gfdl            {under}GFDL
    apache          APACHE (?:software )?{lic}
    mit             MIT (?:style )?{lic}d?
    mit             {under}MIT
    mit             EXPAT {lic}
    x11             X11 {lic}
    bsd             BSD (?:style )?{lic}d?
    bsd-2-clause    FREEBSD {lic}
    isc             ISC {lic}
    zlib            ZLIB (?:libpng )?{lic}
    ncsa            NCSA open source {lic}
    postgresql      POSTGRESQL {lic}
    openssl         OPENSSL {lic}
    psf             PYTHON software foundation {lic}
    ruby            {under}RUBY {lic}
    php             PHP {lic}
    unicode         UNICODE (?:inc )?{lic}(?: agreement)?
    w3c             W3C software (?:and document )?(?:notice and )?{lic}
    unlicense       {under}UNLICENSE
    wtfpl           WTFPL
    mpl             MOZILLA public {lic}
    npl             NETSCAPE public {lic}
    epl             ECLIPSE public {lic}
    edl             ECLIPSE distribution {lic}
    cpl             COMMON public {lic}
    cddl            common development and DISTRIBUTION {lic}
    eupl            EUROPEAN union public {lic}
    ms-pl           MICROSOFT public {lic}
    ms-rl           microsoft RECIPROCAL {lic}
    apsl            APPLE public source {lic}
    upl             universal PERMISSIVE {lic}
    zpl             ZOPE public {lic}
    afl             ACADEMIC free {lic}
    lppl            LATEX project public {lic}
    ofl             open FONT {lic}
    blueoak         blue OAK model {lic}
    sspl            SERVER side public {lic}
    busl            BUSINESS source {lic}
    polyform-nc     POLYFORM {nc} {lic}
    commons-clause  COMMONS clause {lic} condition
    openrail        (?:creativeml |bigscience )?OPENRAIL(?: m)?
    ogl             open GOVERNMENT {lic}
    etalab          licence OUVERTE(?: open licence)?
    fal             free ART {lic}
    public-domain   (?:released|placed|dedicated) (?:in|into|to) the public DOMAIN
    public-domain   this (?:work|file|code|image|text) is in the public DOMAIN
    public-domain   no RIGHTS reserved
    proprietary     PROPRIETARY and confidential
    proprietary     confidential and PROPRIETARY
    proprietary     unauthori[sz]ed (?:copying|reproduction) (?:[^ ]+ ){0,8}?PROHIBITED
    proprietary     no part of this [^ ]+ may be REPRODUCED
    proprietary     may not be (?:[^ ]+ ){0,4}?REDISTRIBUTED
    proprietary     end user {lic} AGREEMENT
    non-commercial  for (?:personal (?:and )?)?{nc} (?:use|purposes) ONLY
    no-ai-training  (?:may|must|shall) not be used (?:for|in) (?:ai|machine learning) TRAINING
    no-ai-training  text and data MINING (?:rights )?(?:is |are )?(?:prohibited|reserved)
    reserved        alle rechte VORBEHALTEN
    reserved        tous DROITS réservés
    reserved        todos los derechos RESERVADOS
    reserved        todos os direitos RESERVADOS
    reserved        tutti i diritti RISERVATI
    reserved        alle rechten VOORBEHOUDEN
"""

# The minimal set of phrases for a baseline scan.
_BASE_PHRASES = """
    cc-by           CC by
    gpl             GENERAL public license
    reserved        all rights RESERVED
"""

# Weak signals that license terms apply, without identifying the license.
_HINTS = """
    cc              creative COMMONS
    cc              some rights RESERVED
    copyright       COPYRIGHT (?:c |© ?)?(?:19|20)[0-9]{2}
    unspecified     SEE the {lic} file
"""

_KEYWORD = re.compile(r"\b[A-Z][A-Z0-9]+\b")
_GROUP = re.compile(r"\([^()]*\)")


@dataclass(frozen=True)
class LicenseRule:
    """A regex ``pattern`` with no capturing groups whose matches always contain ``keyword``."""

    label: str
    keyword: str
    pattern: str
    confidence: float


def parse_rules(lines: str, confidence: float) -> tuple[LicenseRule, ...]:
    """Parse one rule per line: a label followed by a pattern with its keyword in uppercase."""
    rules = []
    for line in lines.strip().splitlines():
        label, pattern = line.split(maxsplit=1)
        for shorthand, expansion in _SHORTHANDS.items():
            pattern = pattern.replace(shorthand, expansion)
        top_level = pattern
        while _GROUP.search(top_level):
            top_level = _GROUP.sub(" ", top_level)
        keywords = _KEYWORD.findall(top_level)
        if len(keywords) != 1 or "|" in top_level or re.compile(pattern).groups:
            raise ValueError(
                f"needs one keyword outside all groups, and no captures: {pattern}"
            )
        keyword = keywords[0].lower()
        rules.append(
            LicenseRule(
                label, keyword, pattern.replace(keywords[0], keyword), confidence
            )
        )
    return tuple(rules)


BASE_RULES = parse_rules(_BASE_PHRASES, 0.6)
RULES = (
    *parse_rules(_IDENTIFIERS, 1.0),
    *parse_rules(_NOTICES, 0.95),
    *parse_rules(_NAMES, 0.8),
    *BASE_RULES,
    *parse_rules(_HINTS, 0.3),
)
