"""License detection with ordered signature rules.

A rule is a regular expression over the words of a text, gated by a keyword:
only texts that hold the keyword are searched.  Rules are ordered; a detection
that lies inside one of an earlier rule is suppressed, so "Apache License,
Version 2.0" is not reported again as "Apache License".
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from annospark.llm.common import id_and_text

# Characters that separate words become spaces, A-Z become lower case; all bytes of non-ASCII characters are kept.
_WORDS = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b > 0x7F else b + 32 if 0x41 <= b <= 0x5A else 32
               for b in range(256))

# SPDX identifier | keyword | what the license is called, after normalisation ("/" separates names).
LICENSES = """
agpl-1.0 | affero | affero general public license (?:as published by the free software foundation )?(?:either )?(?:version |v )?1(?: 0)?
agpl-3.0 | affero | (?:gnu )?affero general public license (?:as published by the free software foundation )?(?:either )?(?:version |v )?3(?: 0)?
gpl-1.0 | general public | gnu general public license (?:as published by the free software foundation )?(?:either )?(?:version |v )1(?: 0)?
gpl-2.0 | general public | gnu general public license (?:as published by the free software foundation )?(?:either )?(?:version |v )2(?: 0)?
gpl-3.0 | general public | gnu general public license (?:as published by the free software foundation )?(?:either )?(?:version |v )3(?: 0)?
lgpl-2.0 | general public | gnu (?:lesser|library) general public license (?:as published by the free software foundation )?(?:either )?(?:version |v )?2(?: 0)?(?! 1)
lgpl-2.1 | general public | gnu (?:lesser|library) general public license (?:as published by the free software foundation )?(?:either )?(?:version |v )?2 1
lgpl-3.0 | general public | gnu lesser general public license (?:as published by the free software foundation )?(?:either )?(?:version |v )?3(?: 0)?
gfdl-1.1 | free documentation | gnu free documentation license (?:version |v )?1 1
gfdl-1.2 | free documentation | gnu free documentation license (?:version |v )?1 2
gfdl-1.3 | free documentation | gnu free documentation license (?:version |v )?1 3
apache-1.0 | apache | apache (?:software )?license (?:version |v )?1 0
apache-1.1 | apache | apache (?:software )?license (?:version |v )?1 1
apache-2.0 | apache | apache (?:software )?license (?:version |v )?2(?: 0)?
mit | mit license | (?:the )?mit license
mit-0 | mit no attribution | mit no attribution(?: license)?
x11 | x11 license | x11 license
isc | isc license | isc license
0bsd | bsd | (?:zero clause bsd|bsd zero clause|bsd 0 clause)(?: license)?
bsd-1-clause | bsd | (?:bsd 1 clause|1 clause bsd|one clause bsd)(?: license)?
bsd-2-clause | bsd | (?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: license)?
bsd-3-clause | bsd | (?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)(?: license)?
bsd-4-clause | bsd | (?:bsd 4 clause|4 clause bsd|original bsd|old bsd)(?: license)?
mpl-1.0 | mozilla | mozilla public license (?:version |v )?1 0
mpl-1.1 | mozilla | mozilla public license (?:version |v )?1 1
mpl-2.0 | mozilla | mozilla public license (?:version |v )?2(?: 0)?
epl-1.0 | eclipse | eclipse public license (?:version |v )?1(?: 0)?
epl-2.0 | eclipse | eclipse public license (?:version |v )?2(?: 0)?
cddl-1.0 | distribution license | common development and distribution license (?:version |v )?1(?: 0)?
cddl-1.1 | distribution license | common development and distribution license (?:version |v )?1 1
eupl-1.1 | european union | european union public licen[cs]e (?:version |v )?1 1
eupl-1.2 | european union | european union public licen[cs]e (?:version |v )?1 2
artistic-1.0 | artistic | artistic license (?:version |v )?1(?: 0)?
artistic-2.0 | artistic | artistic license (?:version |v )?2(?: 0)?
bsl-1.0 | boost | boost software license(?: version 1 0| 1 0)?
busl-1.1 | business source | business source license(?: version 1 1| 1 1)?
zlib | zlib | zlib(?: libpng)? license
libpng | libpng | libpng license
openssl | openssl | openssl license
php-3.01 | php license | php license(?: version 3 01| 3 01)?
python-2.0 | python | python (?:software foundation )?license(?: version 2| 2 0)?
postgresql | postgresql | postgresql license
ruby | ruby | ruby license
unlicense | unlicense | (?:the )?unlicense
wtfpl | do what the | do what the f[a-z]* you want to public license
ofl-1.1 | open font | (?:sil )?open font license(?: version 1 1| 1 1)?
odbl-1.0 | database license | open (?:data commons open )?database license(?: version 1 0| v1 0| 1 0)?
odc-by-1.0 | data commons | open data commons attribution license(?: version 1 0| v1 0)?
pddl-1.0 | data commons | open data commons public domain dedication and license
cpl-1.0 | common public | common public license(?: version 1 0| 1 0)?
ipl-1.0 | ibm public | ibm public license(?: version 1 0| 1 0)?
ms-pl | microsoft public | microsoft public license
ms-rl | microsoft reciprocal | microsoft reciprocal license
ncsa | ncsa | (?:university of illinois )?ncsa(?: open source)? license
afl-3.0 | academic free | academic free license(?: version 3 0| v 3 0| 3 0)?
osl-3.0 | open software | open software license(?: version 3 0| v 3 0| 3 0)?
sspl-1.0 | server side | server side public license(?: version 1| v1)?
elastic-2.0 | elastic | elastic license(?: version 2(?: 0)?| 2 0)?
cecill-2.1 | cecill | cecill(?: free software)? license(?: agreement)?(?: version 2 1| 2 1)?
w3c | w3c | w3c software(?: notice and)? license
vim | vim license | vim license
upl-1.0 | universal permissive | universal permissive license(?: version 1 0| v 1 0)?
qpl-1.0 | q public | q public license(?: version 1 0)?
lppl-1.3c | latex project | latex project public license(?: version 1 3c?)?
"""

# Further licenses by their full names; they come first, as some hold a name or an open version of the list above.
MORE_LICENSES = """
gpl-2.0 | general public | version 2(?: 0)? of the gnu general public license
gpl-3.0 | general public | version 3(?: 0)? of the gnu general public license
lgpl-2.1 | general public | version 2 1 of the gnu lesser general public license
lgpl-3.0 | general public | version 3(?: 0)? of the gnu lesser general public license
agpl-3.0 | affero | version 3(?: 0)? of the gnu affero general public license
apache-2.0 | apache | version 2 0 of the apache license
mpl-2.0 | mozilla | version 2 0 of the mozilla public license
afl-1.1 | academic free | academic free license (?:version |v ?)?1 1
afl-1.2 | academic free | academic free license (?:version |v ?)?1 2
afl-2.0 | academic free | academic free license (?:version |v ?)?2 0
afl-2.1 | academic free | academic free license (?:version |v ?)?2 1
aladdin | aladdin | aladdin free public license
apl-1.0 | adaptive public | adaptive public license
apsl-1.0 | apple public | apple public source license (?:version |v ?)?1 0
apsl-2.0 | apple public | apple public source license(?: version 2 0| 2 0)?
aal | attribution assurance | attribution assurance license
beerware | beer | beer ?ware license
bittorrent-1.1 | bittorrent | bittorrent open source license
blueoak-1.0.0 | blue oak | blue oak model license(?: 1 0 0)?
bsd-3-clause-clear | clear bsd | (?:the )?clear bsd license
bsd-2-clause-patent | bsd | bsd 2 clause plus patent license
cal-1.0 | cryptographic autonomy | cryptographic autonomy license
catosl-1.1 | trusted open | computer associates trusted open source license
cdla-permissive-2.0 | data license agreement | community data license agreement permissive(?: version)? 2 0
cdla-permissive-1.0 | data license agreement | community data license agreement permissive(?: version 1 0| 1 0)?
cdla-sharing-1.0 | data license agreement | community data license agreement sharing(?: version 1 0| 1 0)?
cecill-b | cecill | cecill b(?: license)?
cecill-c | cecill | cecill c(?: license)?
cern-ohl-p-2.0 | cern open | cern open hardware licen[cs]e version 2 permissive
cern-ohl-s-2.0 | cern open | cern open hardware licen[cs]e version 2 strongly reciprocal
cern-ohl-w-2.0 | cern open | cern open hardware licen[cs]e version 2 weakly reciprocal
cnri-python | cnri | cnri (?:open source )?(?:python )?license(?: agreement)?
cpal-1.0 | common public attribution | common public attribution license(?: version 1 0| 1 0)?
cpol-1.02 | code project | code project open license(?: 1 02)?
cua-opl-1.0 | cua office | cua office public license
curl | curl license | curl license
ecl-1.0 | educational community | educational community license (?:version |v ?)?1 0
ecl-2.0 | educational community | educational community license(?: version 2 0| 2 0)?
efl-2.0 | eiffel forum | eiffel forum license(?: version 2| 2)?
entessa | entessa | entessa public license
eudatagrid | datagrid | eu datagrid software license
eupl-1.0 | european union | european union public licen[cs]e (?:version |v ?)?1 0
fair | fair license | fair license
frameworx-1.0 | frameworx | frameworx open license
ftl | freetype | freetype (?:project )?license
glide | glide | 3dfx glide source code general public license
hippocratic-2.1 | hippocratic | hippocratic license(?: version 2 1| 2 1)?
hpnd | historical permission | historical permission notice and disclaimer
icu | icu license | icu license
ijg | independent jpeg | independent jpeg group license
imagemagick | imagemagick | imagemagick license
intel | intel open | intel open source license
ipa | ipa font | ipa font license
jasper-2.0 | jasper | jasper license
json | json license | (?:the )?json license
liliq-p-1.1 | licence libre du qu | licence libre du qu[^ ]+bec permissive
lpl-1.0 | lucent public | lucent public license (?:version |v ?)?1 0
lpl-1.02 | lucent public | lucent public license(?: version 1 02| 1 02)?
miros | miros | (?:the )?miros licen[cs]e
motosoto | motosoto | motosoto open source license
mulanpsl-2.0 | mulan | mulan permissive software license(?: version 2| v2)?
multics | multics | multics license
naist-2003 | naist | (?:nara institute of science and technology|naist) license
nasa-1.3 | nasa open | nasa open source agreement(?: version 1 3| 1 3)?
naumen | naumen | naumen public license
ngpl | nethack | nethack general public license
nokia | nokia open | nokia open source license
npl-1.1 | netscape | netscape public license(?: version 1 1| 1 1)?
nposl-3.0 | non profit | non profit open software license(?: version 3 0| 3 0)?
ntp | ntp license | ntp license
oclc-2.0 | oclc | oclc research public license(?: version 2 0| 2 0)?
ogl-uk-3.0 | open government | open government licen[cs]e(?: version 3 0| v3 0| 3 0)?
ogtsl | open group test | open group test suite license
oldap-2.8 | openldap | openldap public license(?: version 2 8| 2 8)?
oset-pl-2.1 | oset | oset public license
osl-1.0 | open software | open software license (?:version |v ?)?1 0
osl-2.1 | open software | open software license (?:version |v ?)?2 1
parity-7.0.0 | parity | parity public license(?: 7 0 0)?
php-3.0 | php license | php license (?:version |v ?)?3 0
polyform-noncommercial-1.0.0 | polyform | polyform non ?commercial license(?: 1 0 0)?
polyform-small-business-1.0.0 | polyform | polyform small business license(?: 1 0 0)?
prosperity-3.0.0 | prosperity | prosperity public license(?: 3 0 0)?
bigscience-openrail-m | rail | (?:bigscience )?open ?rail m(?: license)?
llama-community | llama | llama (?:[0-9] )*community license(?: agreement)?
rpl-1.5 | reciprocal public | reciprocal public license(?: version 1 5| 1 5)?
rpsl-1.0 | realnetworks | realnetworks public source license
rscpl | ricoh | ricoh source code public license
simpl-2.0 | simple public | simple public license(?: version 2 0| 2 0)?
sissl | sun industry | sun industry standards source license
sleepycat | sleepycat | (?:the )?sleepycat license
spl-1.0 | sun public | sun public license(?: version 1 0| 1 0)?
tcl | tcl tk license | tcl tk license
ucl-1.0 | upstream compatibility | upstream compatibility license
unicode-3.0 | unicode license | unicode license v3
unicode-dfs-2016 | unicode | unicode license agreement data files and software
vsl-1.0 | vovida | vovida software license
watcom-1.0 | watcom | sybase open watcom public license
wxwindows | wxwindows | wxwindows library licen[cs]e
xfree86-1.1 | xfree86 | xfree86 license(?: 1 1)?
zpl-2.1 | zope public | zope public license(?: version 2 1| 2 1)?
"""

# The usual short names.
SHORT_NAMES = """
agpl-3.0 | agpl | (?:gnu )?agpl ?(?:version |v ?)?3(?: 0)?(?: only| or later)?
agpl-1.0 | agpl | agpl ?(?:version |v ?)?1(?: 0)?(?: only| or later)?
lgpl-2.1 | lgpl | (?:gnu )?lgpl ?(?:version |v ?)?2 1(?: only| or later)?
lgpl-2.0 | lgpl | (?:gnu )?lgpl ?(?:version |v ?)?2(?: 0)?(?: only| or later)?
lgpl-3.0 | lgpl | (?:gnu )?lgpl ?(?:version |v ?)?3(?: 0)?(?: only| or later)?
gpl-1.0 | gpl | (?:gnu )?gpl ?(?:version |v ?)?1(?: 0)?(?: only| or later)?
gpl-2.0 | gpl | (?:gnu )?gpl ?(?:version |v ?)?2(?: 0)?(?: only| or later)?
gpl-3.0 | gpl | (?:gnu )?gpl ?(?:version |v ?)?3(?: 0)?(?: only| or later)?
gfdl-1.3 | fdl | (?:gnu fdl|gfdl) ?(?:version |v ?)?1 3(?: only| or later)?
gfdl-1.2 | fdl | (?:gnu fdl|gfdl) ?(?:version |v ?)?1 2(?: only| or later)?
gfdl-1.1 | fdl | (?:gnu fdl|gfdl) ?(?:version |v ?)?1 1(?: only| or later)?
apache-2.0 | apache | (?:apache|asl) ?(?:version |v ?)?2 0
apache-2.0 | apache | apache ?v?2 license
apache-1.1 | apache | apache ?(?:version |v ?)?1 1
mpl-2.0 | mpl | mpl ?(?:version |v ?)?2(?: 0)?
mpl-1.1 | mpl | mpl ?(?:version |v ?)?1 1
mpl-1.0 | mpl | mpl ?(?:version |v ?)?1 0
epl-2.0 | epl | epl ?(?:version |v ?)?2(?: 0)?
epl-1.0 | epl | epl ?(?:version |v ?)?1(?: 0)?
eupl-1.2 | eupl | eupl ?(?:version |v ?)?1 2
eupl-1.1 | eupl | eupl ?(?:version |v ?)?1 1
cddl-1.1 | cddl | cddl ?(?:version |v ?)?1 1
cddl-1.0 | cddl | cddl ?(?:version |v ?)?1 0
sspl-1.0 | sspl | sspl ?(?:version |v ?)?1(?: 0)?
busl-1.1 | busl | busl ?(?:version |v ?)?1 1
ofl-1.1 | ofl | (?:sil )?ofl ?(?:version |v ?)?1 1
osl-3.0 | osl | osl ?(?:version |v ?)?3 0
afl-3.0 | afl | afl ?(?:version |v ?)?3 0
odbl-1.0 | odbl | odbl(?: ?v?1 0)?
bsd-2-clause | bsd | (?:bsd ?2|2 clause bsd style)
bsd-3-clause | bsd | (?:bsd ?3|3 clause bsd style)
wtfpl | wtfpl | wtfpl(?: ?v?2)?
agpl | agpl | (?:gnu )?agpl
lgpl | lgpl | (?:gnu )?lgpl
gpl | gpl | (?:gnu )?gpl
cddl | cddl | cddl
eupl | eupl | eupl
sspl-1.0 | sspl | sspl
"""

# Short names that are also words: only after "licensed under" and the like.
SHORT_AFTER_NOTICE = """
mit | mit | (?:an? )?(?:mit|expat)(?: x11)?(?: style)?
apache-2.0 | apache | apache ?v?2
apache | apache | apache
isc | isc | (?:an? )?isc
bsd | bsd | (?:an? )?bsd(?: style)?
mpl | mpl | mpl
epl | epl | epl
zlib | zlib | zlib
unlicense | unlicense | unlicense
x11 | x11 | x11
artistic | artistic | artistic
postgresql | postgresql | postgresql
public-domain | public domain | public domain
"""

# Passages of license texts, which need not name the license.
PASSAGES = """
mit | the above copyright | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
mit | without restriction | to deal in the software without restriction including without limitation the rights to use copy modify merge publish
mit-0 | without restriction | permit persons to whom the software is furnished to do so the software is provided as is
bsd | redistributions of source | redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
bsd | redistributions in binary | redistributions in binary form must reproduce the above copyright notice this list of conditions
bsd-3-clause | endorse or promote | neither the name of (?:[^ ]+ ){1,12}?nor the names of its contributors may be used to endorse or promote products
bsd-4-clause | advertising materials | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
isc | permission to use | permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted
apache-2.0 | apache org licenses | (?:http|https) www apache org licenses license 2 0
apache-2.0 | except in compliance | you may not use this file except in compliance with the license
apache-2.0 | perpetual worldwide | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
gpl | free software | this program is free software you can redistribute it and or modify it under the terms of the gnu general public license
gpl | without even the implied | without even the implied warranty of merchantability or fitness for a particular purpose see the gnu general public license
gpl | guarantee your freedom | guarantee your freedom to share and change
gpl-2.0 | share and change free | the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu general public license is intended to guarantee your freedom to share and change free software
gpl-3.0 | free copyleft license | the gnu general public license is a free copyleft license for software and other kinds of works
agpl-3.0 | free copyleft license | the gnu affero general public license is a free copyleft license for software and other kinds of works
lgpl-2.1 | successor of the gnu | this is the first released version of the lesser gpl it also counts as the successor of the gnu library public license
lgpl-3.0 | incorporates the terms | this version of the gnu lesser general public license incorporates the terms and conditions of version 3
gfdl | invariant sections | with no invariant sections no front cover texts and no back cover texts
mpl-2.0 | mozilla org mpl | (?:http|https) (?:www )?mozilla org mpl 2 0
mpl-2.0 | source code form | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1 | mozilla org mpl | (?:http|https) www mozilla org mpl mpl 1 1
epl-2.0 | eclipse org | (?:http|https) www eclipse org legal epl (?:2 0|v20)
epl-1.0 | eclipse org | (?:http|https) www eclipse org legal epl v10
zlib | altered source | altered source versions must be plainly marked as such and must not be misrepresented as being the original software
zlib | origin of this software | the origin of this software must not be misrepresented you must not claim that you wrote the original software
bsl-1.0 | machine executable | unless such copies or derivative works are solely in the form of machine executable object code generated by a source language processor
unlicense | unencumbered | this is free and unencumbered software released into the public domain
wtfpl | what the f | you just do what the f[a-z]* you want to
cc0-1.0 | publicdomain zero | creativecommons org publicdomain zero 1 0
cc-by-4.0 | licenses by 4 0 | creativecommons org licenses by 4 0
cc-by-sa-4.0 | licenses by sa 4 0 | creativecommons org licenses by sa 4 0
cc-by-sa-3.0 | licenses by sa 3 0 | creativecommons org licenses by sa 3 0
cc-by-nc-4.0 | licenses by nc 4 0 | creativecommons org licenses by nc 4 0
cc-by-nc-sa-4.0 | licenses by nc sa | creativecommons org licenses by nc sa 4 0
cc-by-nc-nd-4.0 | licenses by nc nd | creativecommons org licenses by nc nd 4 0
beerware | buy me a beer | you can buy me a beer in return
json | good not evil | the software shall be used for good not evil
ofl-1.1 | reserved font name | no modified version of the font software may use the reserved font name
postgresql | without a written | without fee and without a written agreement is hereby granted
sspl-1.0 | program as a service | make the functionality of the program or a modified version available to third parties as a service
elastic-2.0 | managed service | you may not provide the software to third parties as a hosted or managed service
busl-1.1 | non production use | create derivative works redistribute and make non production use of the licensed work
openssl | openssl toolkit | this product includes software developed by the openssl project for use in the openssl toolkit
"""

# Families whose version is left open, and passages that stand for a license without naming it.
FAMILIES = """
agpl | affero | (?:gnu )?affero general public license
lgpl | general public | gnu (?:lesser|library) general public license
gfdl | free documentation | gnu free documentation license
mpl | mozilla | mozilla public license
epl | eclipse | eclipse public license
bsd | bsd | bsd(?: style)? license
artistic | artistic | artistic license
cddl | distribution license | common development and distribution license
public-domain | public domain | (?:released|dedicated|placed) (?:in|in to|into|to) the public domain
mit | permission is hereby | permission is hereby granted free of charge to any person obtaining a copy
isc | permission to use | permission to use copy modify and or distribute this software for any purpose with or without fee
bsd | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted
zlib | as is without | provided as is without any express or implied warranty in no event will the authors be held liable
all-rights-reserved | all rights | copyright (?:c )?(?:[0-9]{4} )?(?:[^ ]+ ){0,6}?all rights reserved
"""

# Phrases that every text is searched for, whatever else is found around them.
PHRASES = """
gpl | gnu general | gnu general public license
apache | apache license | apache license
cc-by | cc by | cc by
mit | mit license | mit license
"""


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: bytes
    pattern: re.Pattern[bytes]
    confidence: float
    phrase: bool = False
    setting: bool = False  # only in texts that set a license, as package files do


# A license that is set rather than mentioned: license: MIT, "license" = "MIT".
_SETTING = re.compile(r"""licen[cs]e["']?[ \t]*[:=]""", re.I)


def _rules(table: str, confidence: float, before: str = "", after: str = "", phrase: bool = False, setting: bool = False) -> list[Rule]:
    rows = [[x.strip() for x in line.split("|", 2)] for line in table.strip().splitlines()]
    return [Rule(label, keyword.encode(), re.compile(f" {before}(?:{name}){after}(?= )".encode()), confidence, phrase, setting)
            for label, keyword, name in rows]


def _creative_commons() -> str:
    """Rules of the six Creative Commons licenses in each version, by short and by long name."""
    long = {"by": "attribution", "nc": "non ?commercial", "sa": "share ?alike", "nd": "no ?deriv(?:ative)?s"}
    out = ["cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)?"]
    for version in ("4.0", "3.0", "2.5", "2.0", "1.0", ""):
        for kind in ("by-nc-sa", "by-nc-nd", "by-nc", "by-sa", "by-nd", "by"):
            number = f" {version.replace('.', ' ')}" if version else ""
            label = f"cc-{kind}" + f"-{version}" * bool(version)
            out += [f"{label} | cc by | cc {kind.replace('-', ' ')}{number}",
                    f"{label} | creative commons | creative commons {' '.join(long[x] for x in kind.split('-'))}{number}"]
    return "\n".join(out)


def default_rules() -> list[Rule]:
    """All rules, earliest first: tags, licenses named in a notice, named licenses, short names, passages, families, phrases."""
    ids = [line.split("|")[0].strip() for line in (LICENSES + MORE_LICENSES.lstrip() + _creative_commons()).strip().splitlines()]
    tags = "\n".join(f"{i} | spdx | {re.sub('[-.]', ' ', i)}(?: only| or later)?"
                     for i in sorted(dict.fromkeys(ids), key=lambda i: (-len(i), i)))
    # A further number makes it the version of a program: Apache 2.0.52, BSD 2.11.
    no_number = "(?! [0-9]+ )"
    brief = "(?:(?:licensed|released|distributed)(?: [^ ]+){0,3}?|available|provided) under (?:the )?(?:terms of (?:the )?)?"
    notice = "(?:licensed|released|distributed|available|provided)(?: [^ ]+){0,3}? under (?:the )?(?:terms of (?:the )?)?"
    return [*_rules(tags, 1.0, "spdx license identifier "), *_rules(MORE_LICENSES, 0.95, notice),
            *_rules(LICENSES, 0.95, notice), *_rules(SHORT_NAMES, 0.9, notice, no_number), *_rules(SHORT_AFTER_NOTICE, 0.8, brief),
            *_rules(SHORT_NAMES, 0.9, "licen[cs]e ", no_number, setting=True), *_rules(SHORT_AFTER_NOTICE, 0.8, "licen[cs]e ", setting=True),
            *_rules(SHORT_AFTER_NOTICE, 0.8, after=" licensed"),
            *_rules(_creative_commons(), 0.95, notice), *_rules(MORE_LICENSES, 0.85), *_rules(LICENSES, 0.85), *_rules(_creative_commons(), 0.85),
            *_rules(SHORT_NAMES, 0.75, after=no_number), *_rules(PASSAGES, 0.7), *_rules(FAMILIES, 0.6), *_rules(PHRASES, 0.5, phrase=True)]


def detect(text: str, rules: list[Rule], keywords: list[bytes]) -> tuple[int, list[dict]]:
    """The number of words of ``text`` and its detections, suppressed ones included, in order of their rules."""
    words = text.encode().translate(_WORDS).split()
    data = b" " + b" ".join(words) + b" "
    there = {k for k in keywords if k in data}
    found: list[dict] = []
    if not there:
        return len(words), found
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    # First words of the detections so far that stand, in order, and the last word that any up to there reaches.
    firsts, reach = np.array([], np.int64), np.array([], np.int64)
    sets_license = _SETTING.search(text) is not None
    for rule in rules:
        if rule.keyword not in there or rule.setting and not sets_license or not (spans := [m.span() for m in rule.pattern.finditer(data)]):
            continue
        starts, ends = np.array(spans).T
        first, last = np.searchsorted(spaces, starts), np.searchsorted(spaces, ends) - 1
        earlier = np.searchsorted(firsts, first, "right") - 1
        inside = (earlier >= 0) & (np.append(reach, -1)[earlier] >= last)
        found += [{"label": rule.label, "first_word": a, "last_word": b, "confidence": rule.confidence, "phrase": rule.phrase,
                   "suppressed": hidden} for a, b, hidden in zip(first.tolist(), last.tolist(), inside.tolist())]
        firsts, reach = np.append(firsts, first[~inside]), np.append(reach, last[~inside])
        order = np.argsort(firsts, kind="stable")
        firsts, reach = firsts[order], np.maximum.accumulate(reach[order])
    return len(words), found


DETECTION = "struct<label:string,first_word:long,last_word:long,confidence:double,phrase:boolean,suppressed:boolean>"


def scan_licenses(docs: DataFrame, rules: list[Rule] | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words`` and its ``detections``.

    A detection has a label, its first and last word (from 0), the confidence
    of its rule, whether the rule is one of the plain phrases, and whether an
    earlier rule's detection holds it whole (``suppressed``).  A null or empty
    text has no words and no detections.  Repeated rows stay.
    """
    rules = default_rules() if rules is None else rules
    keywords = sorted({r.keyword for r in rules})
    kind = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                               ("confidence", pa.float64()), ("phrase", pa.bool_()), ("suppressed", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = zip(*(detect(t, rules, keywords) for t in batch.column("text").to_pylist())) \
                if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(found, kind)],
                                             ["doc_id", "n_words", "detections"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, f"doc_id long, n_words long, detections array<{DETECTION}>")
