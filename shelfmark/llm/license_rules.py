"""Signatures of licences, in the order in which they win.

Each line of ``RULES`` holds a level, a keyword, a label and a regular
expression. Expressions match texts in lower case in which one space stands
between words and all ASCII marks are gone, so "GPL-3.0" reads "gpl 3 0"; they
match whole words only. A rule is tried only on texts that hold its keyword.

Levels: 1 the licence's own wording or its machine-readable tag, 2 a notice that
puts something under a licence, 3 the name of a licence, 4 a word that only hints
at one.
"""

RULES = r"""
1 permission mit permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
1 whom mit to permit persons to whom the software is furnished to do so subject to the following conditions
1 merge mit use copy modify merge publish distribute sublicense and or sell copies of the software
1 redistribution bsd redistribution and use in source and binary forms with or without modification are permitted
1 endorse bsd-3 neither the name of .{1,80}? nor the names of its contributors may be used to endorse or promote products
1 acknowledgment bsd-4 all advertising materials mentioning features or use of this software must display the following acknowledgment
1 acknowledgement bsd-4 all advertising materials mentioning features or use of this software must display the following acknowledgement
1 fee isc permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
1 apache apache-2 you may not use this file except in compliance with the license you may obtain a copy of the license at https? www apache org licenses license 2 0
1 redistribute gpl you can redistribute it and or modify it under the terms of the gnu general public license
1 redistribute lgpl you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license
1 redistribute agpl you can redistribute it and or modify it under the terms of the gnu affero general public license
1 mozilla mpl-2 this source code form is subject to the terms of the mozilla public license v(?:ersion)? 2 0
1 mozilla mpl-1.1 the contents of this file are subject to the mozilla public license version 1 1
1 misrepresented zlib the origin of this software must not be misrepresented you must not claim that you wrote the original software
1 boost bsl-1 boost software license version 1 0 august 17th 2003
1 unencumbered unlicense this is free and unencumbered software released into the public domain
1 fuck wtfpl you just do what the fuck you want to
1 beer beerware if we meet some day and you think this stuff is worth it you can buy me a beer
1 evil json the software shall be used for good not evil
1 deed cc0 the person who associated a work with this deed has dedicated the work to the public domain
1 waived cc0 to the extent possible under law .{1,120}? has waived all copyright and related or neighboring rights
1 eclipse epl this program and the accompanying materials are made available under the terms of the eclipse public license
1 development cddl the contents of this file are subject to the terms of the common development and distribution license
1 invariant gfdl with no invariant sections no front cover texts and no back cover texts
1 font ofl-1.1 this font software is licensed under the sil open font license version 1 1
1 blessing blessing the author disclaims copyright to this source code in place of a legal notice here is a blessing
1 spdx mit spdx license identifier mit
1 spdx mit-0 spdx license identifier mit 0
1 spdx apache-1.1 spdx license identifier apache 1 1
1 spdx apache-2 spdx license identifier apache 2 0
1 spdx 0bsd spdx license identifier 0bsd
1 spdx bsd-2 spdx license identifier bsd 2 clause
1 spdx bsd-3 spdx license identifier bsd 3 clause
1 spdx bsd-4 spdx license identifier bsd 4 clause
1 spdx isc spdx license identifier isc
1 spdx gpl-2 spdx license identifier gpl 2 0(?: only| or later)?
1 spdx gpl-3 spdx license identifier gpl 3 0(?: only| or later)?
1 spdx lgpl-2.1 spdx license identifier lgpl 2 1(?: only| or later)?
1 spdx lgpl-3 spdx license identifier lgpl 3 0(?: only| or later)?
1 spdx agpl-3 spdx license identifier agpl 3 0(?: only| or later)?
1 spdx mpl-2 spdx license identifier mpl 2 0
1 spdx epl-1 spdx license identifier epl 1 0
1 spdx epl-2 spdx license identifier epl 2 0
1 spdx cddl spdx license identifier cddl 1 [01]
1 spdx bsl-1 spdx license identifier bsl 1 0
1 spdx zlib spdx license identifier zlib
1 spdx unlicense spdx license identifier unlicense
1 spdx cc0 spdx license identifier cc0 1 0
1 spdx cc-by spdx license identifier cc by [1-4] [05]
1 spdx cc-by-sa spdx license identifier cc by sa [1-4] [05]
1 spdx cc-by-nc spdx license identifier cc by nc [1-4] [05]
1 spdx wtfpl spdx license identifier wtfpl
1 spdx artistic-2 spdx license identifier artistic 2 0
1 spdx eupl spdx license identifier eupl 1 [012]
1 spdx ofl-1.1 spdx license identifier ofl 1 1
1 spdx busl spdx license identifier busl 1 1
1 spdx sspl spdx license identifier sspl 1 0
1 creativecommons cc0 creativecommons org publicdomain zero 1 0
1 creativecommons public-domain creativecommons org (?:publicdomain mark 1 0|licenses publicdomain)
1 creativecommons cc-by-nc-sa creativecommons org licenses by nc sa(?: [1-4] [05])?
1 creativecommons cc-by-nc-nd creativecommons org licenses by nc nd(?: [1-4] [05])?
1 creativecommons cc-by-nc creativecommons org licenses by nc(?: [1-4] [05])?
1 creativecommons cc-by-sa creativecommons org licenses by sa(?: [1-4] [05])?
1 creativecommons cc-by-nd creativecommons org licenses by nd(?: [1-4] [05])?
1 creativecommons cc-by creativecommons org licenses by(?: [1-4] [05])?
1 gnu gpl-3 gnu org licenses gpl 3 0
1 gnu gpl-2 gnu org licenses (?:old licenses )?gpl 2 0
1 gnu gpl gnu org (?:licenses|copyleft) gpl
1 gnu lgpl gnu org (?:licenses|copyleft) lgpl
1 gnu agpl-3 gnu org licenses agpl(?: 3 0)?
1 gnu gfdl gnu org (?:licenses|copyleft) fdl
1 apache apache-2 apache org licenses license 2 0
1 mozilla mpl-2 mozilla org (?:mpl 2 0|en us mpl 2 0)
1 opensource mit opensource org licenses? mit(?: license)?
1 opensource bsd-2 opensource org licenses? bsd 2 clause
1 opensource bsd-3 opensource org licenses? bsd 3 clause
1 opensource isc opensource org licenses? isc(?: license)?
1 unlicense unlicense unlicense org
2 mit mit (?:released|distributed|licen[sc]ed|available|provided|published|covered) under (?:the )?(?:terms of the )?mit(?: x11)?(?: licen[sc]e)?
2 mit mit under the (?:terms of the )?mit licen[sc]e
2 mit mit mit licen[sc]ed
2 mit mit unter der mit lizenz
2 mit mit sous (?:la )?licence mit
2 mit mit bajo (?:la )?licencia mit
2 mit mit sotto (?:la )?licenza mit
2 apache apache-2 (?:released|distributed|licen[sc]ed|available|provided|published|covered) under (?:the )?(?:terms of the )?apache(?: software)?(?: licen[sc]e)?(?: version| v)? 2(?: 0)?
2 apache apache under the (?:terms of the )?apache(?: software)? licen[sc]e
2 apache apache-2 unter der apache lizenz(?: version)? 2(?: 0)?
2 apache apache-2 sous (?:la )?licence apache(?: version)? 2(?: 0)?
2 apache apache-2 bajo (?:la )?licencia apache(?: version)? 2(?: 0)?
2 bsd bsd-2 under (?:the |a )?(?:terms of the )?(?:simplified|freebsd|2 clause|two clause) bsd(?: style)? licen[sc]e
2 bsd bsd-3 under (?:the |a )?(?:terms of the )?(?:new|modified|revised|3 clause|three clause) bsd(?: style)? licen[sc]e
2 bsd bsd under (?:the |a )?(?:terms of the )?bsd(?: style)? licen[sc]e
2 isc isc under (?:the )?(?:terms of the )?isc licen[sc]e
2 gnu gpl-3 under (?:the )?(?:terms of the )?gnu (?:general public licen[sc]e|gpl)(?: as published by the free software foundation)?(?: either)?(?: version| v)? v?3(?: 0)?(?: of the licen[sc]e)?(?: or at your option any later version| or later| only)?
2 gnu gpl-2 under (?:the )?(?:terms of the )?gnu (?:general public licen[sc]e|gpl)(?: as published by the free software foundation)?(?: either)?(?: version| v)? v?2(?: 0)?(?: of the licen[sc]e)?(?: or at your option any later version| or later| only)?
2 gnu gpl under (?:the )?(?:terms of the )?gnu (?:general public licen[sc]e|gpl)
2 gpl gpl-3 under (?:the )?(?:terms of the )?gpl (?:version |v )?v?3(?: 0)?(?: or later| only)?
2 gplv3 gpl-3 under (?:the )?(?:terms of the )?(?:gnu )?gplv3
2 gpl gpl-2 under (?:the )?(?:terms of the )?gpl (?:version |v )?v?2(?: 0)?(?: or later| only)?
2 gplv2 gpl-2 under (?:the )?(?:terms of the )?(?:gnu )?gplv2
2 gpl gpl under (?:the )?(?:terms of the )?gpl
2 lesser lgpl-2.1 under (?:the )?(?:terms of the )?gnu lesser general public licen[sc]e(?: version| v)? 2 1
2 lesser lgpl-3 under (?:the )?(?:terms of the )?gnu lesser general public licen[sc]e(?: version| v)? 3(?: 0)?
2 lesser lgpl under (?:the )?(?:terms of the )?gnu lesser general public licen[sc]e
2 lgpl lgpl under (?:the )?(?:terms of the )?(?:gnu )?lgpl
2 affero agpl-3 under (?:the )?(?:terms of the )?gnu affero general public licen[sc]e(?: version| v)? 3(?: 0)?
2 affero agpl under (?:the )?(?:terms of the )?gnu affero general public licen[sc]e
2 agpl agpl under (?:the )?(?:terms of the )?(?:gnu )?agpl
2 mozilla mpl-2 under (?:the )?(?:terms of the )?mozilla public licen[sc]e(?: version| v)? 2(?: 0)?
2 mozilla mpl under (?:the )?(?:terms of the )?mozilla public licen[sc]e
2 eclipse epl under (?:the )?(?:terms of the )?eclipse public licen[sc]e
2 artistic artistic under (?:the )?(?:terms of the )?(?:perl )?artistic licen[sc]e
2 perl perl under the same terms as perl(?: itself)?
2 ruby ruby under the same terms as ruby(?: itself)?
2 boost bsl-1 under (?:the )?(?:terms of the )?boost software licen[sc]e
2 python psf under (?:the )?(?:terms of the )?python(?: software foundation)? licen[sc]e
2 zlib zlib under (?:the )?(?:terms of the )?zlib(?: libpng)? licen[sc]e
2 cc cc-by-nc-sa licen[sc]ed under (?:a |the )?cc by nc sa(?: [1-4] [05])?
2 cc cc-by-nc-nd licen[sc]ed under (?:a |the )?cc by nc nd(?: [1-4] [05])?
2 cc cc-by-nc licen[sc]ed under (?:a |the )?cc by nc(?: [1-4] [05])?
2 cc cc-by-sa licen[sc]ed under (?:a |the )?cc by sa(?: [1-4] [05])?
2 cc cc-by-nd licen[sc]ed under (?:a |the )?cc by nd(?: [1-4] [05])?
2 cc cc-by licen[sc]ed under (?:a |the )?cc by(?: [1-4] [05])?
2 cc0 cc0 (?:released|dedicated|licen[sc]ed|available) (?:under|to|with) (?:the )?cc0(?: 1 0)?
2 domain public-domain (?:released|dedicated|placed|put) (?:in|into|to) the public domain
2 domain public-domain (?:is|are) in the public domain
2 gemeinfrei public-domain (?:ist|sind) gemeinfrei
2 público public-domain (?:es|está|son) de(?: l)? dominio público
3 attribution mit-0 mit no attribution(?: licen[sc]e)?
3 mit mit (?:the )?mit(?: x11| expat)? licen[sc]e
3 mit mit mit lizenz
3 mit mit licen(?:cia|za|ce) mit
3 expat mit expat licen[sc]e
3 x11 x11 x11 licen[sc]e
3 apache apache-2 apache(?: software)? licen[sc]e(?: version| v)? v?2(?: 0)?
3 apache apache-1.1 apache(?: software)? licen[sc]e(?: version| v)? 1 1
3 apache apache-1 apache(?: software)? licen[sc]e(?: version| v)? 1 0
3 apache apache-2 apache (?:v )?v?2 0
3 apache apache apache(?: software)? licen[sc]e
3 apache apache apache lizenz
3 bsd bsd-2 (?:(?:simplified|freebsd|2 clause|two clause) bsd(?: licen[sc]e)?|bsd 2 clause(?: licen[sc]e)?)
3 bsd bsd-3 (?:(?:new|modified|revised|3 clause|three clause) bsd(?: licen[sc]e)?|bsd 3 clause(?: licen[sc]e)?)
3 bsd bsd-4 (?:(?:original|old|4 clause|four clause) bsd(?: licen[sc]e)?|bsd 4 clause(?: licen[sc]e)?)
3 0bsd 0bsd 0bsd(?: licen[sc]e)?
3 zero 0bsd zero clause bsd(?: licen[sc]e)?
3 bsd bsd bsd(?: style)? licen[sc]e
3 isc isc isc licen[sc]e
3 gnu gpl-3 gnu general public licen[sc]e(?: gpl)?(?: version| v)? v?3(?: 0)?
3 gnu gpl-2 gnu general public licen[sc]e(?: gpl)?(?: version| v)? v?2(?: 0)?
3 gnu gpl-1 gnu general public licen[sc]e(?: gpl)?(?: version| v)? v?1(?: 0)?
3 gnu gpl gnu general public licen[sc]e
3 gnu gpl gnu gpl
3 gpl gpl-3 gpl (?:version |v )?v?3(?: 0)?(?: or later| only)?
3 gplv3 gpl-3 gplv3
3 gpl gpl-2 gpl (?:version |v )?v?2(?: 0)?(?: or later| only)?
3 gplv2 gpl-2 gplv2
3 lesser lgpl-3 (?:gnu )?lesser general public licen[sc]e(?: lgpl)?(?: version| v)? v?3(?: 0)?
3 lesser lgpl-2.1 (?:gnu )?lesser general public licen[sc]e(?: lgpl)?(?: version| v)? v?2 1
3 lesser lgpl (?:gnu )?lesser general public licen[sc]e
3 library lgpl-2 (?:gnu )?library general public licen[sc]e
3 lgpl lgpl-3 lgpl (?:version |v )?v?3(?: 0)?(?: or later| only)?
3 lgplv3 lgpl-3 lgplv3
3 lgpl lgpl-2.1 lgpl (?:version |v )?v?2 1(?: or later| only)?
3 lgpl lgpl lgpl(?: licen[sc]e)?
3 affero agpl-3 (?:gnu )?affero general public licen[sc]e(?: agpl)?(?: version| v)? v?3(?: 0)?
3 affero agpl (?:gnu )?affero general public licen[sc]e
3 agpl agpl-3 agpl (?:version |v )?v?3(?: 0)?(?: or later| only)?
3 agplv3 agpl-3 agplv3
3 agpl agpl agpl(?: licen[sc]e)?
3 mozilla mpl-2 mozilla public licen[sc]e(?: mpl)?(?: version| v)? v?2(?: 0)?
3 mozilla mpl-1.1 mozilla public licen[sc]e(?: mpl)?(?: version| v)? v?1 1
3 mozilla mpl mozilla public licen[sc]e
3 mpl mpl-2 mpl (?:version |v )?v?2 0
3 netscape npl netscape public licen[sc]e
3 eclipse epl-2 eclipse public licen[sc]e(?: epl)?(?: version| v)? v?2(?: 0)?
3 eclipse epl-1 eclipse public licen[sc]e(?: epl)?(?: version| v)? v?1(?: 0)?
3 eclipse epl eclipse public licen[sc]e
3 eclipse edl-1 eclipse distribution licen[sc]e
3 ibm ipl-1 ibm public licen[sc]e
3 common cpl-1 common public licen[sc]e
3 cpl cpl-1 cpl 1 0
3 development cddl common development and distribution licen[sc]e(?: version)?(?: 1 [01])?
3 cddl cddl cddl(?: 1 [01])?
3 artistic artistic-2 artistic licen[sc]e(?: version| v)? 2(?: 0)?
3 artistic artistic-1 artistic licen[sc]e(?: version| v)? 1(?: 0)?
3 artistic artistic (?:perl )?artistic licen[sc]e
3 zlib zlib zlib(?: libpng)? licen[sc]e
3 libpng libpng libpng licen[sc]e(?: version)?(?: 2)?
3 boost bsl-1 boost(?: software)? licen[sc]e(?: version)?(?: 1 0)?
3 unlicense unlicense the unlicense
3 wtfpl wtfpl wtfpl
3 fuck wtfpl do what the fuck you want to public licen[sc]e
3 beerware beerware (?:the )?beerware licen[sc]e
3 python psf python software foundation licen[sc]e(?: version)?(?: 2)?
3 php php php licen[sc]e(?: version)?(?: 3 0[01]?)?
3 ruby ruby ruby licen[sc]e
3 vim vim vim licen[sc]e
3 openssl openssl openssl licen[sc]e
3 postgresql postgresql postgresql licen[sc]e
3 curl curl curl licen[sc]e
3 icu icu icu licen[sc]e
3 unicode unicode unicode(?: data files and software)? licen[sc]e(?: agreement)?
3 w3c w3c w3c software(?: and document)?(?: notice and)? licen[sc]e
3 ncsa ncsa (?:university of illinois )?ncsa(?: open source)? licen[sc]e
3 intel intel intel open source licen[sc]e
3 tcl tcl tcl tk licen[sc]e
3 academic afl academic free licen[sc]e(?: version| v)?(?: [123] [01])?
3 software osl open software licen[sc]e(?: version| v)? [123] [01]
3 osl osl osl(?: version| v)? [123] [01]
3 reciprocal ms-rl microsoft reciprocal licen[sc]e
3 microsoft ms-pl microsoft public licen[sc]e
3 european eupl european union public licen[sc]e(?: version| v)?(?: 1 [012])?
3 eupl eupl eupl(?: version| v)?(?: 1 [012])?
3 cecill cecill-b cecill b(?: licen[sc]e)?
3 cecill cecill-c cecill c(?: licen[sc]e)?
3 cecill cecill cecill(?: licen[sc]e)?(?: version)?(?: 2 [01])?
3 q qpl q public licen[sc]e
3 sleepycat sleepycat sleepycat licen[sc]e
3 mulan mulan-psl mulan psl(?: v2)?
3 permissive upl universal permissive licen[sc]e
3 documentation gfdl (?:gnu )?free documentation licen[sc]e(?: version| v)?(?: 1 [123])?
3 gfdl gfdl gfdl(?: 1 [123])?
3 font ofl-1.1 (?:sil )?open font licen[sc]e(?: version)?(?: 1 1)?
3 ubuntu ufl-1 ubuntu font licen[sc]e(?: 1 0)?
3 server sspl server side public licen[sc]e
3 sspl sspl sspl(?: v1| 1 0)?
3 business busl business source licen[sc]e(?: version)?(?: 1 1)?
3 elastic elastic-2 elastic licen[sc]e(?: version| v)? v?2(?: 0)?
3 elastic elastic elastic licen[sc]e
3 clause commons-clause commons clause(?: licen[sc]e condition)?
3 odbl odbl odbl(?: v?1 0)?
3 database odbl open database licen[sc]e(?: odbl)?
3 odc odc-by odc by(?: v?1 0)?
3 attribution odc-by open data commons attribution licen[sc]e(?: v?1 0)?
3 dedication pddl public domain dedication and licen[sc]e(?: v?1 0)?
3 pddl pddl pddl(?: v?1 0)?
3 government ogl open government licen[sc]e(?: v?[123](?: 0)?)?
3 datenlizenz dl-de datenlizenz deutschland(?: (?:zero|namensnennung))?(?: version)?(?: 2 0)?
3 ouverte etalab-2 licence ouverte(?: open licence)?(?: etalab)?(?: 2 0)?
3 openrail openrail (?:bigscience |bigcode |creativeml )?openrail(?: [ms])?(?: licen[sc]e)?
3 responsible rail responsible ai licen[sc]e
3 llama llama llama [234](?: [1-3])? community licen[sc]e(?: agreement)?
3 cc0 cc0 (?:creative commons )?cc0(?: 1 0)?(?: universal)?
3 zero cc0 creative commons zero
3 cc cc-by-nc-sa cc by nc sa(?: [1-4] [05])?
3 cc cc-by-nc-nd cc by nc nd(?: [1-4] [05])?
3 cc cc-by-nc cc by nc(?: [1-4] [05])?
3 cc cc-by-sa cc by sa(?: [1-4] [05])?
3 cc cc-by-nd cc by nd(?: [1-4] [05])?
3 cc cc-by cc by(?: [1-4] [05])?
3 noncommercial cc-by-nc-sa creative commons attribution noncommercial share ?alike(?: [1-4] [05])?(?: (?:international|unported))?
3 noncommercial cc-by-nc-nd creative commons attribution noncommercial no ?deriv(?:ative)?s(?: works)?(?: [1-4] [05])?(?: (?:international|unported))?
3 noncommercial cc-by-nc creative commons attribution noncommercial(?: [1-4] [05])?(?: (?:international|unported))?
3 commercial cc-by-nc-sa creative commons attribution non commercial share ?alike(?: [1-4] [05])?(?: (?:international|unported))?
3 commercial cc-by-nc creative commons attribution non commercial(?: [1-4] [05])?(?: (?:international|unported))?
3 sharealike cc-by-sa creative commons attribution sharealike(?: [1-4] [05])?(?: (?:international|unported))?
3 alike cc-by-sa creative commons attribution share alike(?: [1-4] [05])?(?: (?:international|unported))?
3 attribution cc-by-nd creative commons attribution no ?deriv(?:ative)?s(?: works)?(?: [1-4] [05])?(?: (?:international|unported))?
3 attribution cc-by creative commons attribution(?: [1-4] [05])?(?: (?:international|unported))?(?: licen[sc]e)?
4 commons creative-commons creative commons
4 gpl gpl gpl
4 copyleft copyleft copyleft
4 reserved proprietary all rights reserved
4 vorbehalten proprietary alle rechte vorbehalten
4 réservés proprietary tous droits réservés
4 reservados proprietary todos los derechos reservados
4 proprietary proprietary proprietary and confidential
4 proprietary proprietary proprietary licen[sc]e
4 eula proprietary eula
4 user proprietary end user licen[sc]e agreement
4 shareware shareware shareware
4 freeware freeware freeware
"""
