"""Hand-written signatures for detecting license statements, listed in tie-breaking order.

Patterns match normalized text (lowercase, single-spaced, no ASCII punctuation), so "GPL-2.0+"
becomes "gpl 2 0". Each line has a label, a keyword that every match contains as a whole word,
and a Java regular expression. Labels follow SPDX identifiers where available.
"""

from typing import NamedTuple


class Signature(NamedTuple):
    """A license detection rule. A higher `priority` (1 to 100) means stronger evidence."""

    label: str
    keyword: str
    pattern: str
    priority: int


def _parse_signatures(priority: int, table: str) -> list[Signature]:
    return [
        Signature(*line.split(maxsplit=2), priority)
        for line in table.strip().splitlines()
    ]


# Machine-readable SPDX tags and license URLs.
IDENTIFIER_RULES = """
apache-2.0     spdx             spdx license identifier apache 2 0
mit-0          spdx             spdx license identifier mit 0
mit            spdx             spdx license identifier mit
isc            spdx             spdx license identifier isc
0bsd           spdx             spdx license identifier 0bsd
bsd-2-clause   spdx             spdx license identifier bsd 2 clause
bsd-3-clause   spdx             spdx license identifier bsd 3 clause
bsd-4-clause   spdx             spdx license identifier bsd 4 clause
gpl-2.0        spdx             spdx license identifier gpl 2 0(?: only| or later)?
gpl-3.0        spdx             spdx license identifier gpl 3 0(?: only| or later)?
lgpl-2.1       spdx             spdx license identifier lgpl 2 1(?: only| or later)?
lgpl-3.0       spdx             spdx license identifier lgpl 3 0(?: only| or later)?
agpl-3.0       spdx             spdx license identifier agpl 3 0(?: only| or later)?
mpl-2.0        spdx             spdx license identifier mpl 2 0
epl-2.0        spdx             spdx license identifier epl 2 0
bsl-1.0        spdx             spdx license identifier bsl 1 0
zlib           spdx             spdx license identifier zlib
unlicense      spdx             spdx license identifier unlicense
cc0            spdx             spdx license identifier cc0 1 0
cc-by-nc-nd    creativecommons  creativecommons org licenses by nc nd
cc-by-nc-sa    creativecommons  creativecommons org licenses by nc sa
cc-by-nc       creativecommons  creativecommons org licenses by nc
cc-by-nd       creativecommons  creativecommons org licenses by nd
cc-by-sa       creativecommons  creativecommons org licenses by sa
cc-by          creativecommons  creativecommons org licenses by
cc0            creativecommons  creativecommons org publicdomain zero
public-domain  creativecommons  creativecommons org publicdomain mark
apache-2.0     apache           apache org licenses license 2 0
agpl           agpl             gnu org licenses agpl
lgpl           lgpl             gnu org licenses (?:old licenses )?lgpl
gpl-2.0        gpl              gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0        gpl              gnu org licenses gpl 3 0
gpl            gpl              gnu org (?:licenses|copyleft) gpl
gfdl           fdl              gnu org (?:licenses|copyleft) fdl
mit            opensource       opensource org licenses? mit(?: license)?
isc            opensource       opensource org licenses? isc
bsd-2-clause   opensource       opensource org licenses? bsd 2 clause
bsd-3-clause   opensource       opensource org licenses? bsd 3 clause
mpl-2.0        mozilla          mozilla org mpl 2 0
epl-1.0        eclipse          eclipse org legal epl v10
epl-2.0        eclipse          eclipse org legal epl (?:v20|2 0)
bsl-1.0        boost            boost org license 1 0
unlicense      unlicense        unlicense org
wtfpl          wtfpl            wtfpl net
ofl            sil              scripts sil org ofl
odbl           opendatacommons  opendatacommons org licenses odbl
pddl           opendatacommons  opendatacommons org licenses pddl
odc-by         opendatacommons  opendatacommons org licenses by
"""

# Statements that a license does not apply. These suppress the license name they contain.
NEGATION_RULES = """
not-open  domain    not (?:in|part of) the public domain
not-open  domain    not public domain
not-open  source    (?:is|are) not open source
not-open  software  (?:is|are) not free software
not-open  commons   not (?:licen[cs]ed|available|released) under (?:a |the )?creative commons
not-open  gpl       not (?:licen[cs]ed|covered|released) (?:under|by) the (?:gnu )?gpl
not-open  mit       not (?:licen[cs]ed|covered|released) (?:under|by) the mit licen[cs]e
not-open  granted   no licen[cs]e is granted
"""

# Phrases from license texts and their standard notices.
LICENSE_TEXT_RULES = """
mit           hereby           permission is hereby granted free of charge to any person obtaining
mit           substantial      shall be included in all copies or substantial portions
bsl-1.0       hereby           hereby granted free of charge to any person or organization obtaining
isc           fee              distribute this software for any purpose with or without fee
bsd           redistribution   redistribution and use in source and binary forms
bsd           redistributions  redistributions of source code must retain the above copyright
bsd-3-clause  endorse          be used to endorse or promote products derived from this software
bsd-4-clause  advertising      all advertising materials mentioning features or use
apache-2.0    compliance       you may not use this file except in compliance with the license
apache-2.0    asf              licensed to the apache software foundation asf under one or more
gpl           gnu              under the terms of the gnu general public licen[cs]e as published
gpl           gnu              received a copy of the gnu general public licen[cs]e
lgpl          gnu              a copy of the gnu (?:lesser|library) general public licen[cs]e
agpl          affero           received a copy of the gnu affero general public licen[cs]e
gfdl          invariant        with no invariant sections no front cover texts
mpl-2.0       mpl              if a copy of the mpl was not distributed with this file
epl           accompanying     this program and the accompanying materials are made available
zlib          misrepresented   the origin of this software must not be misrepresented
unlicense     unencumbered     free and unencumbered software released into the public domain
cc0           waived           waived all copyright and related or neighbou?ring rights
ofl           font             this font software is licensed under the sil open font license
postgresql    fee              for any purpose without fee and without a written agreement
beerware      beer             you can buy me a beer in return
json          evil             the software shall be used for good not evil
artistic      perl             under the same terms as perl itself
cc-by         unrestricted     permits unrestricted use distribution and reproduction in any medium
cc-by-nc      permits          permits (?:unrestricted )?non ?commercial use distribution
reserved      reproduced       no part of this (?:publication|book|work|document) may be reproduced
reserved      rewritten        may not be published broadcast rewritten or redistributed
proprietary   copying          unauthori[sz]ed copying of this (?:file|software)
"""

# License names that include a version or conditions.
FULL_NAME_RULES = """
apache-2.0    apache         apache (?:software )?licen[cs]e (?:version |v ?)?2(?: 0)?
apache-2.0    apache         apache v?2(?: 0)? licen[cs]ed?
apache-1.1    apache         apache (?:software )?licen[cs]e (?:version |v ?)?1 1
agpl-3.0      affero         affero general public licen[cs]e (?:version |v ?)?3(?: 0)?
lgpl-3.0      lesser         lesser general public licen[cs]e (?:version |v ?)?3(?: 0)?
lgpl-2.1      lesser         lesser general public licen[cs]e (?:version |v ?)?2 1
lgpl-2.0      library        library general public licen[cs]e (?:version |v ?)?2(?: 0)?
gpl-3.0       general        (?:gnu )?general public licen[cs]e (?:gpl )?(?:version |v ?)?3(?: 0)?
gpl-2.0       general        (?:gnu )?general public licen[cs]e (?:gpl )?(?:version |v ?)?2(?: 0)?
gpl-1.0       general        (?:gnu )?general public licen[cs]e (?:version |v ?)1(?: 0)?
agpl-3.0      agpl           agpl (?:version |v ?)?3(?: 0)?
agpl-3.0      agplv3         agplv3
lgpl-3.0      lgpl           lgpl (?:version |v ?)?3(?: 0)?
lgpl-3.0      lgplv3         lgplv3
lgpl-2.1      lgpl           lgpl (?:version |v ?)?2 1
lgpl-2.1      lgplv2         lgplv2 1
gpl-3.0       gpl            (?:gnu )?gpl (?:version |v ?)?3(?: 0)?
gpl-3.0       gplv3          gplv3
gpl-2.0       gpl            (?:gnu )?gpl (?:version |v ?)?2(?: 0)?
gpl-2.0       gplv2          gplv2
gfdl-1.3      documentation  free documentation licen[cs]e (?:version |v ?)?1 3
gfdl-1.2      documentation  free documentation licen[cs]e (?:version |v ?)?1 2
mpl-2.0       mozilla        mozilla public licen[cs]e (?:version |v ?)?2(?: 0)?
mpl-1.1       mozilla        mozilla public licen[cs]e (?:version |v ?)?1 1
mpl-2.0       mpl            mpl (?:version |v ?)?2 0
mpl-1.1       mpl            mpl (?:version |v ?)?1 1
epl-2.0       eclipse        eclipse public licen[cs]e (?:version |v ?)?2(?: 0)?
epl-1.0       eclipse        eclipse public licen[cs]e (?:version |v ?)?1(?: 0)?
epl-2.0       epl            epl (?:version |v ?)?2 0
epl-1.0       epl            epl (?:version |v ?)?1 0
eupl-1.2      eupl           eupl (?:version |v ?)?1 2
eupl-1.1      eupl           eupl (?:version |v ?)?1 1
cddl-1.1      cddl           cddl (?:version |v ?)?1 1
cddl-1.0      cddl           cddl (?:version |v ?)?1 0
artistic-2.0  artistic       artistic licen[cs]e (?:version |v ?)?2(?: 0)?
artistic-1.0  artistic       artistic licen[cs]e (?:version |v ?)?1(?: 0)?
ofl-1.1       font           open font licen[cs]e (?:version |v ?)?1 1
bsl-1.0       boost          boost software licen[cs]e(?: version 1 0)?
busl-1.1      business       business source licen[cs]e(?: 1 1)?
elastic-2.0   elastic        elastic licen[cs]e (?:version |v ?)?2(?: 0)?
mit-0         attribution    mit no attribution(?: licen[cs]e)?
0bsd          bsd            (?:zero clause bsd|bsd zero clause)(?: licen[cs]e)?
bsd-2-clause  bsd            (?:(?:2|two) clause bsd|bsd (?:2|two) clause)(?: licen[cs]e)?
bsd-2-clause  bsd            simplified bsd licen[cs]e
bsd-2-clause  freebsd        freebsd licen[cs]e
bsd-3-clause  bsd            (?:(?:3|three) clause bsd|bsd (?:3|three) clause)(?: licen[cs]e)?
bsd-3-clause  bsd            (?:new|modified|revised) bsd licen[cs]e
bsd-4-clause  bsd            (?:(?:4|four) clause bsd|bsd (?:4|four) clause)(?: licen[cs]e)?
cc-by-nc-nd   cc             cc by nc nd(?: [1-4] [05])?
cc-by-nc-sa   cc             cc by nc sa(?: [1-4] [05])?
cc-by-nc      cc             cc by nc(?: [1-4] [05])?
cc-by-nd      cc             cc by nd(?: [1-4] [05])?
cc-by-sa      cc             cc by sa(?: [1-4] [05])?
cc-by         cc             cc by [1-4] [05]
cc0           cc0            cc0 1 0(?: universal)?
cc-by-nc-nd   attribution    (?:creative commons )?attribution non ?commercial no ?deriv[a-z]*
cc-by-nc-sa   attribution    (?:creative commons )?attribution non ?commercial share ?alike
cc-by-nc      attribution    (?:creative commons )?attribution non ?commercial
cc-by-nd      attribution    (?:creative commons )?attribution no ?deriv[a-z]*
cc-by-sa      attribution    (?:creative commons )?attribution share ?alike
cc-by-nc      attribution    (?:creative commons )?attribution pas d[ ’]utilisation commerciale
cc-by-nd      attribution    (?:creative commons )?attribution pas de modification
cc-by-sa      attribution    (?:creative commons )?attribution partage dans les mêmes conditions
cc-by         attribution    creative commons attribution
cc-by-nc      namensnennung  (?:creative commons )?namensnennung nicht ?kommerziell
cc-by-nd      namensnennung  (?:creative commons )?namensnennung keine bearbeitung(?:en)?
cc-by-sa      namensnennung  (?:creative commons )?namensnennung weitergabe unter gleichen
cc-by         namensnennung  creative commons namensnennung
cc-by-nc      atribución     (?:creative commons )?atribución no ?comercial
cc-by-nd      atribución     (?:creative commons )?atribución sin ?derivadas
cc-by-sa      atribución     (?:creative commons )?atribución compartir ?igual
cc-by         atribución     creative commons atribución
"""

# Unversioned license names and "all rights reserved" notices in several languages.
SHORT_NAME_RULES = """
mit            mit            mit (?:x11 |expat )?licen[cs]ed?
mit            mit            licen[cs]ed? (?:under (?:the )?)?mit
mit            expat          expat licen[cs]e
x11            x11            x11 licen[cs]e
isc            isc            isc licen[cs]ed?
bsd            bsd            bsd (?:style |like )?licen[cs]ed?
apache         apache         apache (?:software )?licen[cs]ed?
agpl           affero         affero (?:general public licen[cs]e|gpl)
lgpl           general        (?:lesser|library) general public licen[cs]e
gpl            gnu            gnu (?:general )?public licen[cs]e
gpl            gpl            gnu gpl
gpl            publique       licence publique générale gnu
gpl            pública        licencia pública general (?:de )?gnu
gfdl           documentation  free documentation licen[cs]e
mpl            mozilla        mozilla public licen[cs]e
epl            eclipse        eclipse public licen[cs]e
eupl           european       european union public licen[cs]e
cddl           development    common development and distribution licen[cs]e
cpl            common         common public licen[cs]e
ms-pl          microsoft      microsoft public licen[cs]e
ms-rl          microsoft      microsoft reciprocal licen[cs]e
afl            academic       academic free licen[cs]e
osl            software       open software licen[cs]e
ecl            educational    educational community licen[cs]e
upl            permissive     universal permissive licen[cs]e
sspl           server         server side public licen[cs]e
lppl           latex          latex project public licen[cs]e
psf            python         python software foundation licen[cs]e
php            php            php licen[cs]e
ruby           ruby           ruby licen[cs]e
postgresql     postgresql     postgresql licen[cs]e
openssl        openssl        openssl licen[cs]e
zlib           zlib           zlib (?:libpng )?licen[cs]e
ncsa           ncsa           ncsa open source licen[cs]e
zpl            zope           zope public licen[cs]e
cecill         cecill         licence cecill|cecill(?: [bc])? licen[cs]e
ofl            font           open font licen[cs]e
odbl           database       open database licen[cs]e
odc-by         commons        open data commons attribution licen[cs]e
pddl           dedication     public domain dedication and licen[cs]e
cdla           community      community data licen[cs]e agreement
ogl            government     open government licen[cs]e
etalab         ouverte        licence ouverte
dl-de          datenlizenz    datenlizenz deutschland
polyform       polyform       polyform (?:noncommercial|shield|strict|small business)
cc0            commons        creative commons (?:zero|cc0)
public-domain  domain         (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain  domain         (?:is|are) in the public domain
public-domain  domaine        dans le domaine public
public-domain  dominio        (?:de|en el) dominio público
reserved       rechte         alle rechte vorbehalten
reserved       droits         tous droits réservés
reserved       derechos       todos los derechos reservados|reservados todos los derechos
reserved       direitos       todos os direitos reservados
reserved       diritti        tutti i diritti (?:sono )?riservati
reserved       rechten        alle rechten voorbehouden
reserved       prawa          wszelkie prawa zastrzeżone
reserved       права          [Вв]се права защищены
proprietary    proprietary    proprietary and confidential|confidential and proprietary
proprietary    agreement      end user licen[cs]e agreement
"""

# Weak signals: hints that license terms exist, and ambiguous bare abbreviations.
HINT_RULES = """
apache-2.0     apache      apache 2 0
agpl           agpl        agpl
lgpl           lgpl        lgpl
gpl            gpl         gpl
gfdl           gfdl        gfdl
eupl           eupl        eupl
cddl           cddl        cddl
odbl           odbl        odbl
sspl           sspl        sspl
wtfpl          wtfpl       wtfpl
cc0            cc0         cc0
unlicense      unlicense   the unlicense
openrail       openrail    openrail
cc             commons     creative commons
cc             rights      some rights reserved
public-domain  domain      public domain
public-domain  gemeinfrei  gemeinfrei
copyright      copyright   copyright (?:c |© ?)?(?:19|20)[0-9]{2}
copyright      ©           © (?:19|20)[0-9]{2}
noncommercial  commercial  (?:non commercial|not for commercial) (?:use|purposes)
noncommercial  personal    for personal use only
no-training    training    not be used for (?:ai|machine learning|model) training
no-training    mining      text and data mining (?:rights )?(?:is|are) (?:reserved|prohibited)
"""

# Minimal forms of the most common statements. These come first in the rule order.
BASE_PHRASES = (
    Signature("cc-by", "cc", "cc by", 60),
    Signature("gpl", "general", "general public license", 60),
    Signature("reserved", "reserved", "all rights reserved", 60),
)

SIGNATURES = (
    *BASE_PHRASES,
    *_parse_signatures(100, IDENTIFIER_RULES),
    *_parse_signatures(90, NEGATION_RULES),
    *_parse_signatures(90, LICENSE_TEXT_RULES),
    *_parse_signatures(80, FULL_NAME_RULES),
    *_parse_signatures(60, SHORT_NAME_RULES),
    *_parse_signatures(30, HINT_RULES),
)
