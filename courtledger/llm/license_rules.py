"""License detection rules, ordered from highest to lowest priority.

Each pattern is a regular expression over lowercased words separated by single spaces, so "GPL-2.0"
is normalized to ``gpl 2 0``. Matches start and end at word boundaries. A pattern needs at least one
literal word outside any brackets to use as its keyword. ``license`` also matches ``licence``.
Labels are lowercase SPDX identifiers wherever the text is specific enough.
"""

from enum import Enum
from typing import NamedTuple


class Evidence(Enum):
    """The type of evidence a rule matches. Values are the confidence that the license applies."""

    WORDING = 1.0
    ADDRESS = 0.9
    NAME = 0.75
    NOTICE = 0.6
    FAMILY = 0.5
    BASE = 0.4


class Rule(NamedTuple):
    """A regex ``pattern`` and the ``label`` assigned to its matches."""

    label: str
    pattern: str
    evidence: Evidence


# Optional phrases before a license name that grant or negate the license.
GRANT_PATTERN = (
    "(licen[cs]ed|released|distributed|published|available|provided|covered|offered)"
    " (under|by)( the terms( and conditions)? of)?( the| an?)?"
)
NEGATION_PATTERN = "(not|never|no longer)"
GRANTED_CONFIDENCE = 0.95

# Excerpts from license texts and their standard headers.
_LICENSE_TEXT_PATTERNS = r"""
agpl-3.0-or-later  gnu affero general public license {FSF} either version 3 {LATER}
lgpl-3.0-or-later  gnu lesser general public license {FSF} either version 3 {LATER}
lgpl-2.1-or-later  gnu lesser general public license {FSF} either version 2 1 {LATER}
lgpl-2.0-or-later  gnu library general public license {FSF} either version 2 {LATER}
gpl-3.0-or-later   gnu general public license {FSF} either version 3 {LATER}
gpl-2.0-or-later   gnu general public license {FSF} either version 2 {LATER}
gpl-1.0-or-later   gnu general public license {FSF} either version 1 {LATER}
agpl-3.0           gnu affero general public license {FSF} version 3
lgpl-3.0           gnu lesser general public license {FSF} version 3
lgpl-2.1           gnu lesser general public license {FSF} version 2 1
gpl-3.0            gnu general public license {FSF} version 3
gpl-2.0            gnu general public license {FSF} version 2
agpl-3.0           gnu affero general public license is a free copyleft license
gpl-3.0            gnu general public license is a free copyleft license
gfdl               permission is granted to copy distribute and or modify this document
apache-2.0         apache license version 2 0 the license you may not use this file
apache-2.0         licensed to the apache software foundation asf under one or more contributor
mit                permission is hereby granted free of charge to any person obtaining a copy of
ofl-1.1            {HEREBY} to any person obtaining a copy of the font software
bsl-1.0            {HEREBY} to any person or organization obtaining a copy of the software
unicode            {HEREBY} to any person obtaining a copy of the unicode data files
ncsa               to deal with the software without restriction
isc                for any purpose with or without fee is hereby granted provided that the above
0bsd               for any purpose with or without fee is hereby granted the software is provided
hpnd               and its documentation for any purpose and without fee is hereby granted
postgresql         without fee and without a written agreement is hereby granted
bsd-4-clause       all advertising materials mentioning features or use of this software must
bsd-3-clause       be used to endorse or promote products derived from this software without
bsd                redistribution and use in source and binary forms with or without modification
zlib               the origin of this software must not be misrepresented
mpl-2.0            this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1            contents of this file are subject to the mozilla public license version 1 1
unlicense          this is free and unencumbered software released into the public domain
cc0-1.0            has waived all copyright and related or neighbou?ring rights
wtfpl              do what the \w+ you want to public license
beerware           you can buy me a beer in return
json               the software shall be used for good not evil
fsfap              are permitted in any medium without royalty provided the copyright notice
fsful              the free software foundation gives unlimited permission to copy
blessing           the author disclaims copyright to this source code in place of a legal notice
artistic-or-gpl    under the same terms as perl itself
lppl               may be distributed and or modified under the conditions of the latex project
"""

# License URLs.
_URL_PATTERNS = r"""
cc-by-nc-nd   creativecommons org licenses by nc nd
cc-by-nc-sa   creativecommons org licenses by nc sa
cc-by-nc      creativecommons org licenses by nc
cc-by-nd      creativecommons org licenses by nd
cc-by-sa      creativecommons org licenses by sa
cc-by         creativecommons org licenses by
cc0-1.0       creativecommons org publicdomain zero
cc-pdm-1.0    creativecommons org publicdomain mark
apache-2.0    apache org licenses license 2 0
apache-1.1    apache org licenses license 1 1
agpl-3.0      gnu org licenses agpl( 3 0)?
lgpl-2.1      gnu org licenses (old licenses )?lgpl 2 1
lgpl-3.0      gnu org licenses lgpl( 3 0)?
gpl-2.0       gnu org licenses (old licenses )?gpl 2 0
gpl-3.0       gnu org licenses gpl( 3 0)?
gfdl          gnu org (licenses|copyleft) fdl
mpl-2.0       mozilla org (en us )?mpl 2 0
epl-2.0       eclipse org legal epl (2 0|v20)
epl-1.0       eclipse org legal epl v10
mit           opensource org licenses? mit( license)?
isc           opensource org licenses? isc
bsl-1.0       boost org license 1 0
unlicense     unlicense org
wtfpl         wtfpl net
ofl           scripts sil org ofl
odbl-1.0      opendatacommons org licenses odbl
odc-by-1.0    opendatacommons org licenses by
pddl-1.0      opendatacommons org licenses pddl
ogl-uk        nationalarchives gov uk doc open government license
"""

# Names and identifiers of specific licenses.
_NAME_PATTERNS = r"""
agpl-3.0-or-later  (gnu )?agpl {V}3( 0)? {LATER}
agpl-3.0-or-later  (gnu )?affero general public license {V}3( 0)? {LATER}
agpl-3.0           (gnu )?affero general public license (agpl )?{V}3( 0)?
agpl-3.0           (gnu )?agpl {V}3( 0)?
agpl-3.0           (gnu )?agplv3
agpl-1.0           affero general public license {V}1( 0)?
lgpl-3.0-or-later  (gnu )?lesser general public license (lgpl )?{V}3( 0)? {LATER}
lgpl-2.1-or-later  (gnu )?lesser general public license (lgpl )?{V}2 1 {LATER}
lgpl-3.0-or-later  (gnu )?lgpl {V}3( 0)? {LATER}
lgpl-2.1-or-later  (gnu )?lgpl {V}2 1 {LATER}
lgpl-2.0-or-later  (gnu )?lgpl {V}2( 0)? {LATER}
lgpl-3.0           (gnu )?lesser general public license (lgpl )?{V}3( 0)?
lgpl-2.1           (gnu )?lesser general public license (lgpl )?{V}2 1
lgpl-2.0           (gnu )?(library|lesser) general public license (lgpl )?{V}2( 0)?
lgpl-3.0           (gnu )?lgpl {V}3( 0)?
lgpl-2.1           (gnu )?lgpl {V}2 1
lgpl-2.0           (gnu )?lgpl {V}2( 0)?
lgpl-3.0           (gnu )?lgplv3
lgpl-2.1           (gnu )?lgplv2 1
lgpl-2.0           (gnu )?lgplv2
gpl-3.0-or-later   (gnu )?general public license (gpl )?{V}3( 0)? {LATER}
gpl-2.0-or-later   (gnu )?general public license (gpl )?{V}2( 0)? {LATER}
gpl-3.0-or-later   (gnu )?gpl {V}3( 0)? {LATER}
gpl-2.0-or-later   (gnu )?gpl {V}2( 0)? {LATER}
gpl-3.0-or-later   (gnu )?gplv3 {LATER}
gpl-2.0-or-later   (gnu )?gplv2 {LATER}
gpl-3.0            (gnu )?general public license (gpl )?{V}3( 0)?
gpl-2.0            (gnu )?general public license (gpl )?{V}2( 0)?
gpl-1.0            (gnu )?general public license (gpl )?{V}1( 0)?
gpl-3.0            version 3 of the gnu general public license
gpl-2.0            version 2 of the gnu general public license
gpl-3.0            (gnu )?gpl {V}3( 0)?
gpl-2.0            (gnu )?gpl {V}2( 0)?
gpl-1.0            (gnu )?gpl {V}1 0
gpl-3.0            (gnu )?gplv3
gpl-2.0            (gnu )?gplv2
gfdl-1.3           (gnu )?free documentation license {V}1 3
gfdl-1.2           (gnu )?free documentation license {V}1 2
gfdl-1.1           (gnu )?free documentation license {V}1 1
gfdl-1.3           gfdl {V}1 3
gfdl-1.2           gfdl {V}1 2
apache-2.0         apache (software )?(license )?{V}2 0
apache-2.0         apache (software )?license {V}2
apache-1.1         apache (software )?license {V}1 1
apache-1.0         apache (software )?license {V}1 0
mit-0              mit no attribution
mit-0              spdx license identifier mit 0
mit                mit (x11 |expat )?license
mit                spdx license identifier mit
mit                expat license
x11                x11 license
isc                isc license
isc                spdx license identifier isc
0bsd               0bsd
0bsd               bsd zero clause
bsd-2-clause       bsd (2|two) clause
bsd-2-clause       (2|two) clause bsd( license)?
bsd-2-clause       simplified bsd license
bsd-2-clause       freebsd license
bsd-3-clause-clear bsd 3 clause clear
bsd-3-clause       bsd (3|three) clause
bsd-3-clause       (3|three) clause bsd( license)?
bsd-3-clause       (new|revised|modified) bsd license
bsd-4-clause       bsd (4|four) clause
bsd-4-clause       original bsd license
mpl-2.0            mozilla public license (mpl )?{V}2( 0)?
mpl-1.1            mozilla public license (mpl )?{V}1 1
mpl-1.0            mozilla public license (mpl )?{V}1 0
mpl-2.0            mpl {V}2 0
mpl-1.1            mpl {V}1 1
npl-1.1            netscape public license {V}1 1
epl-2.0            eclipse public license (epl )?{V}2( 0)?
epl-1.0            eclipse public license (epl )?{V}1( 0)?
epl-2.0            epl {V}2 0
epl-1.0            epl {V}1 0
bsd-3-clause       eclipse distribution license
cpl-1.0            common public license
ipl-1.0            ibm public license
cddl-1.1           common development and distribution license (cddl )?{V}1 1
cddl-1.0           common development and distribution license (cddl )?{V}1 0
cddl-1.1           cddl {V}1 1
cddl-1.0           cddl {V}1 0
eupl-1.2           european union public license (eupl )?{V}1 2
eupl-1.1           european union public license (eupl )?{V}1 1
eupl-1.2           eupl {V}1 2
eupl-1.1           eupl {V}1 1
cecill-2.1         cecill {V}2 1
cecill-b           cecill b
cecill-c           cecill c
artistic-2.0       artistic (license )?{V}2 0
artistic-1.0       artistic (license )?{V}1 0
afl-3.0            academic free license (afl )?{V}3 0
afl-2.1            academic free license (afl )?{V}2 1
osl-3.0            open software license (osl )?{V}3 0
osl-3.0            osl 3 0
ecl-2.0            educational community license {V}2 0
bsl-1.0            boost software license
bsl-1.0            bsl 1 0
busl-1.1           business source license
busl-1.1           busl 1 1
sspl-1.0           server side public license
sspl-1.0           sspl {V}1( 0)?
elastic-2.0        elastic license {V}2( 0)?
upl-1.0            universal permissive license
ms-pl              microsoft public license
ms-rl              microsoft reciprocal license
apsl-2.0           apple public source license {V}2 0
cpal-1.0           common public attribution license
qpl-1.0            q public license
rpl-1.5            reciprocal public license {V}1 5
psf-2.0            python software foundation license
php-3.01           php license {V}3 01
ruby               ruby license
vim                vim license
zlib               zlib (libpng )?license
libpng             libpng license
openssl            openssl license
curl               curl license
postgresql         postgresql license
sleepycat          sleepycat (public )?license
zpl-2.1            zope public license (zpl )?{V}2 1
ncsa               ncsa open source license
w3c                w3c software (and document )?(notice and )?license
lppl-1.3c          latex project public license (lppl )?{V}1 3c?
ofl-1.1            (sil )?open font license (ofl )?{V}1 1
ofl-1.1            ofl 1 1
mulanpsl-2.0       mulan (permissive software license|psl) {V}2
blueoak-1.0.0      blue oak model license
hippocratic        hippocratic license
polyform-nc        polyform noncommercial license
unlicense          unlicense
wtfpl              wtfpl
beerware           beer ware license
cc0-1.0            cc0( 1 0)?( universal)?( public domain dedication)?
cc0-1.0            creative commons zero
cc-pdm-1.0         public domain mark
cc-by-nc-nd        cc by nc nd
cc-by-nc-sa        cc by nc sa
cc-by-nc           cc by nc
cc-by-nd           cc by nd
cc-by-sa           cc by sa
cc-by              cc by [1-4] [05]
cc-by-nc-nd        {CC}attribution {NC} {ND}
cc-by-nc-sa        {CC}attribution {NC} {SA}
cc-by-nc           {CC}attribution {NC}
cc-by-nd           {CC}attribution {ND}
cc-by-sa           {CC}attribution {SA}
cc-by              creative commons attribution
cc-by-nc-nd        {CC}namensnennung nicht kommerziell keine bearbeitung(en)?
cc-by-nc-sa        {CC}namensnennung nicht kommerziell weitergabe unter gleichen bedingungen
cc-by-nc           {CC}namensnennung nicht kommerziell
cc-by-sa           {CC}namensnennung weitergabe unter gleichen bedingungen
cc-by              creative commons namensnennung
cc-by-nc           {CC}attribution pas (d utilisation|d’utilisation) commerciale
cc-by-sa           {CC}attribution partage dans les mêmes conditions
cc-by-nc           {CC}atribución (nocomercial|no comercial)
cc-by-sa           {CC}atribución (compartirigual|compartir igual)
odbl-1.0           open database license
odbl-1.0           odbl
odc-by-1.0         open data commons attribution license
odc-by-1.0         odc by
pddl-1.0           public domain dedication and license
cdla-permissive    (community data license agreement|cdla) permissive
cdla-sharing       (community data license agreement|cdla) sharing
ogl-uk-3.0         open government license {V}3( 0)?
ogl-canada-2.0     open government license canada
etalab-2.0         license ouverte
dl-de-by-2.0       datenlizenz deutschland namensnennung
dl-de-zero-2.0     datenlizenz deutschland zero
lal                free art license
openrail           (creativeml )?openrail
"""

# Rights notices that do not name a license.
_NOTICE_PATTERNS = r"""
proprietary          proprietary and confidential
proprietary          confidential and proprietary
proprietary          unauthori[sz]ed (copying|reproduction|use)( \w+){0,8} prohibited
proprietary          no part of this \w+ may be reproduced
proprietary          may not be published broadcast rewritten or redistributed
proprietary          end user license agreement
no-training          may not be used to train
no-training          may not be used for training
no-training          rights for text and data mining( \w+){0,6} reserved
non-commercial       for (personal )?(and )?noncommercial (use|purposes) only
non-commercial       for (personal )?(and )?non commercial (use|purposes) only
research-only        for (academic )?research (use|purposes) only
public-domain        (released|placed|dedicated) (in|into|to) the public domain
public-domain        this (work|file|code|software|text|image) is in the public domain
public-domain        no known copyright restrictions
all-rights-reserved  all rights reserved
all-rights-reserved  alle rechte vorbehalten
all-rights-reserved  tous droits réservés
all-rights-reserved  todos los derechos reservados
all-rights-reserved  todos os direitos reservados
all-rights-reserved  tutti i diritti riservati
all-rights-reserved  alle rechten voorbehouden
"""

# License family names that do not specify a version or variant.
_FAMILY_PATTERNS = r"""
agpl              (gnu )?affero general public license
agpl              (gnu )?agpl
lgpl              (gnu )?lesser general public license
lgpl              (gnu )?library general public license
lgpl              lesser gnu general public license
lgpl              (gnu )?lgpl
gpl               (gnu )?general public license
gpl               gnu gpl
gpl               gpl license
gfdl              (gnu )?free documentation license
apache            apache (software )?license
bsd               bsd (style )?license
mpl               mozilla public license
epl               eclipse public license
cddl              common development and distribution license
eupl              european union public license
cecill            cecill
artistic          artistic license
afl               academic free license
osl               open software license
ofl               (sil )?open font license
lppl              latex project public license
ogl               open government license
cc-by             cc by
creative-commons  creative commons
"""

# Base phrases, matched with this exact spelling. Every occurrence is reported.
_BASE_PATTERNS = """
gpl     gnu general public license
apache  apache license
cc-by   cc by
mit     mit license
"""

_FRAGMENTS = {
    "{V}": "(version |ver |v |v)?",
    "{FSF}": "as published by the free software foundation",
    "{HEREBY}": "permission is hereby granted free of charge",
    "{LATER}": "(of the license )?or (at your option )?(any )?later( version)?",
    "{CC}": "(creative commons )?",
    "{NC}": "(noncommercial|non commercial)",
    "{ND}": "(noderivatives|noderivs|no derivatives|no derivs|no derivative works)",
    "{SA}": "(sharealike|share alike)",
}


def _rules(table: str, evidence: Evidence) -> list[Rule]:
    for placeholder, fragment in _FRAGMENTS.items():
        table = table.replace(placeholder, fragment)
    return [
        Rule(*line.split(maxsplit=1), evidence) for line in table.strip().splitlines()
    ]


RULES = (
    *_rules(_LICENSE_TEXT_PATTERNS, Evidence.WORDING),
    *_rules(_URL_PATTERNS, Evidence.ADDRESS),
    *_rules(_NAME_PATTERNS, Evidence.NAME),
    *_rules(_NOTICE_PATTERNS, Evidence.NOTICE),
    *_rules(_FAMILY_PATTERNS, Evidence.FAMILY),
    *_rules(_BASE_PATTERNS, Evidence.BASE),
)
