"""Hand-written signatures of software, data and content licenses.

One rule per line: a label, then a regular expression over a text's lower-cased
words joined by single spaces (``2.0`` reads ``2 0``). The word in ``<>`` is the
keyword without which the expression is not tried. Rules stand in order of
priority: of two rules that match the same words, the earlier one counts.
"""

RULES = r"""
agpl-3.0  <affero> general public license(?: v| version)? ?3(?: 0)?(?: or later)?
agpl-3.0  <agpl> ?v?3(?: 0)?(?: only| or later)?
agpl-3.0  <agplv3>(?: or later)?
agpl-1.0  <affero> general public license(?: v| version)? ?1(?: 0)?
agpl      gnu <affero> general public license
agpl      <affero> general public license
agpl      licensed under(?: the)? <agpl>
lgpl-3.0  gnu <lesser> general public license(?: as published by the free software foundation)?(?: either)?(?: v| version)? ?3(?: 0)?
lgpl-3.0  <lgpl> ?v?3(?: 0)?(?: only| or later)?
lgpl-3.0  <lgplv3>
lgpl-2.1  gnu <lesser> general public license(?: as published by the free software foundation)?(?: either)?(?: v| version)? ?2 1
lgpl-2.1  <lgpl> ?v?2 1(?: only| or later)?
lgpl-2.0  gnu <library> general public license(?: v| version)? ?2(?: 0)?
lgpl-2.0  <lgpl> ?v?2 0(?: only| or later)?
lgpl      gnu <lesser> general public license
lgpl      gnu <library> general public license
lgpl      licensed under(?: the)? <lgpl>
gpl-3.0   <gnu> general public license(?: as published by the free software foundation)?(?: either)?(?: v| version)? ?3(?: 0)?(?: or(?: at your option)? any later version)?
gpl-3.0   <gpl> ?v?3(?: 0)?(?: only| or later)?
gpl-3.0   <gplv3>(?: or later)?
gpl-2.0   <gnu> general public license(?: as published by the free software foundation)?(?: either)?(?: v| version)? ?2(?: 0)?(?: or(?: at your option)? any later version)?
gpl-2.0   <gpl> ?v?2(?: 0)?(?: only| or later)?
gpl-2.0   <gplv2>(?: or later)?
gpl-2.0   gnu general public license for more details you should have received a copy .* 51 <franklin> street
gpl-1.0   <gnu> general public license(?: v| version)? ?1(?: 0)?
gpl       licensed under(?: the)?(?: gnu)? <gpl>
gpl       under the terms of the <gnu> general public license
gpl       under the terms of the <gpl>
gfdl-1.3  <gnu> free documentation license(?: v| version)? ?1 3
gfdl-1.2  <gnu> free documentation license(?: v| version)? ?1 2
gfdl-1.1  <gnu> free documentation license(?: v| version)? ?1 1
gfdl      <gnu> free documentation license
gfdl      licensed under(?: the)? <gfdl>
classpath-exception  <classpath> exception(?: 2 0)?
gcc-exception  gcc runtime library <exception>
apache-2.0  <apache> license(?: v| version)? ?2(?: 0)?
apache-2.0  <apache> 2(?: 0)?(?: license)?
apache-2.0  <apache> software license(?: v| version)? ?2(?: 0)?
apache-2.0  www <apache> org licenses license 2 0
apache-1.1  <apache> software license(?: v| version)? ?1 1
apache-1.1  <apache> 1 1
apache-1.0  <apache> software license(?: v| version)? ?1 0
apache-1.0  <apache> 1 0
mit       permission is <hereby> granted free of charge to any person obtaining a copy of this software
mit       released under(?: the| an)? <mit>(?: open source)? license
mit       licensed under(?: the| an)? <mit>(?: license)?
mit       opensource org licenses <mit>
mit       <expat> license
mit-0     <mit> no attribution
mit-0     <mit> 0
x11       <x11> license
isc       <isc> license
isc       permission to use copy modify and or distribute this software for any purpose with or without fee is <hereby> granted
bsd-4-clause  <bsd> 4 clause(?: license)?
bsd-4-clause  4 clause <bsd>(?: license)?
bsd-4-clause  all <advertising> materials mentioning features or use of this software
bsd-3-clause  <bsd> 3 clause(?: new or revised)?(?: license)?
bsd-3-clause  3 clause <bsd>(?: license)?
bsd-3-clause  (?:new|revised|modified) <bsd>(?: license)?
bsd-3-clause  may be used to <endorse> or promote products derived from this software
bsd-2-clause  <bsd> 2 clause(?: simplified)?(?: license)?
bsd-2-clause  2 clause <bsd>(?: license)?
bsd-2-clause  (?:simplified|freebsd) <bsd>(?: license)?
bsd-0-clause  <0bsd>
bsd-0-clause  zero clause <bsd>
bsd       <bsd>(?: style)? license
bsd       licensed under(?: the)? <bsd>
bsd       <redistributions> of source code must retain the above copyright notice
mpl-2.0   <mozilla> public license(?: v| version)? ?2(?: 0)?
mpl-2.0   <mpl> ?v?2(?: 0)?
mpl-1.1   <mozilla> public license(?: v| version)? ?1 1
mpl-1.1   <mpl> ?1 1
mpl-1.0   <mozilla> public license(?: v| version)? ?1 0
mpl       <mozilla> public license
epl-2.0   <eclipse> public license(?: v| version)? ?2(?: 0)?
epl-2.0   <epl> 2 0
epl-1.0   <eclipse> public license(?: v| version)? ?1(?: 0)?
epl-1.0   <epl> 1 0
epl       <eclipse> public license
edl-1.0   <eclipse> distribution license
cddl-1.1  common development and distribution license(?: v| version)? <1> 1
cddl-1.0  <cddl> ?1 0
cddl-1.1  <cddl> ?1 1
cddl      common <development> and distribution license
cpl-1.0   <common> public license(?: v| version)?(?: 1 0)?
cpal-1.0  common public <attribution> license
ipl-1.0   <ibm> public license
eupl-1.2  european union <public> licen[cs]e(?: v| version)? ?1 2
eupl-1.1  european union <public> licen[cs]e(?: v| version)? ?1 1
eupl      <european> union public licen[cs]e
eupl      <eupl>(?: 1 [12])?
cecill-2.1  <cecill> 2 1
cecill-b  <cecill> b
cecill-c  <cecill> c
cecill    <cecill>(?: free software)? license
artistic-2.0  <artistic> license 2 0
artistic-1.0  <artistic> license 1 0
artistic  <artistic> license
zlib      <zlib>(?: libpng)? license
zlib      altered source versions must be <plainly> marked as such
libpng    <libpng> license
bsl-1.0   <boost> software license(?:(?: v| version)? ?1 0)?
bsl-1.0   <bsl> 1 0
busl-1.1  business source <license>(?: v| version)? ?1 1
busl-1.1  <busl> 1 1
sspl-1.0  server side <public> license(?: v| version)?(?: 1(?: 0)?)?
sspl-1.0  <sspl>(?: 1 0)?
elastic-2.0  <elastic> license(?: v| version)?(?: 2 0)?
commons-clause  <commons> clause(?: license condition)?
polyform-noncommercial  <polyform> noncommercial license
polyform-small-business  <polyform> small business license
unlicense  this is free and <unencumbered> software released into the public domain
unlicense  the <unlicense>
wtfpl     do what the fuck you want to public <license>
wtfpl     <wtfpl>
beerware  <beerware>(?: license)?
beerware  beer <ware> license
jsonlic   the software shall be used for good not <evil>
postgresql  <postgresql> licen[cs]e
openssl   <openssl>(?: ssleay)? license
openssl   original <ssleay> license
php-3.01  <php> license(?: v| version)? ?3 0?1
php       <php> license
python-2.0  <python> software foundation license(?:(?: v| version)? ?2(?: 0)?)?
python-2.0  <psf> license
ruby      <ruby> license
perl      same terms as <perl>(?: itself)?
tcl       <tcl> tk license
w3c       <w3c> software(?: notice and)? license
vim       <vim> license
ofl-1.1   sil open <font> license(?: v| version)? ?1 1
ofl-1.0   sil open <font> license(?: v| version)? ?1 0
ofl       <sil> open font license
ofl       open <font> license
ubuntu-font  <ubuntu> font licen[cs]e
bitstream-vera  <bitstream> vera fonts? license
lppl-1.3c  <latex> project public license(?: v| version)? ?1 3c?
lppl      <latex> project public license
lppl      <lppl>(?: 1 3c?)?
ncsa      university of illinois <ncsa> open source license
ncsa      <ncsa> license
ms-pl     <microsoft> public license
ms-rl     <microsoft> reciprocal license
ms-ref    <microsoft> reference source license
apsl-2.0  apple <public> source license(?: v| version)?(?: 2 0)?
afl-3.0   <academic> free license(?: v| version)? ?3 0
afl       <academic> free license
osl-3.0   <open> software license(?: v| version)? ?3 0
upl-1.0   <universal> permissive license
blueoak-1.0  blue <oak> model license
mulanpsl-2.0  <mulan> permissive software license
openrail-m  <creativeml> open rail m?
openrail  <openrail>(?: m)?(?: license)?
rail      responsible <ai> licenses?
llama     <llama> (?:2 |3 |3 1 )?community license
gemma     <gemma> terms of use
odc-by-1.0  open data commons <attribution> license
odc-by-1.0  <odc> by(?: 1 0)?
odbl-1.0  open <database> license(?:(?: v| version)? ?1 0)?
odbl-1.0  <odbl>(?: 1 0)?
pddl-1.0  public domain <dedication> and license
cdla-permissive-2.0  community data license agreement <permissive>(?: version)?(?: 2 0)?
cdla-sharing-1.0  community data license agreement <sharing>(?: version)?(?: 1 0)?
ogl-uk-3.0  open <government> licen[cs]e(?: v| version)? ?3 0
ogl       open <government> licen[cs]e
cc0-1.0   <cc0>(?: 1 0)?(?: universal)?
cc0-1.0   creative commons <zero>
cc-by-nc-nd-4.0  <cc> by nc nd 4 0
cc-by-nc-nd-3.0  <cc> by nc nd 3 0
cc-by-nc-nd  <cc> by nc nd
cc-by-nc-nd  creative <commons> attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?
cc-by-nc-sa-4.0  <cc> by nc sa 4 0
cc-by-nc-sa-3.0  <cc> by nc sa 3 0
cc-by-nc-sa  <cc> by nc sa
cc-by-nc-sa  creative <commons> attribution non ?commercial share ?alike
cc-by-nc-4.0  <cc> by nc 4 0
cc-by-nc-3.0  <cc> by nc 3 0
cc-by-nc  <cc> by nc
cc-by-nc  creative <commons> attribution non ?commercial
cc-by-nd-4.0  <cc> by nd 4 0
cc-by-nd  <cc> by nd(?: 3 0)?
cc-by-nd  creative <commons> attribution no ?deriv(?:ative)?s?(?: works)?
cc-by-sa-4.0  <cc> by sa 4 0
cc-by-sa-3.0  <cc> by sa 3 0
cc-by-sa  <cc> by sa(?: 2 [05])?
cc-by-sa  creative <commons> attribution share ?alike
cc-by-4.0  <cc> by 4 0
cc-by-3.0  <cc> by 3 0
cc-by-2.0  <cc> by 2 [05]
cc-by     creative <commons> attribution(?: \d 0)?(?: international)?(?: unported)?
cc-by     creativecommons org <licenses> by
public-domain  released into the public <domain>
public-domain  dedicated to the public <domain>
public-domain  this work is in the public <domain>
proprietary  all rights <reserved>
proprietary  proprietary and <confidential>
proprietary  unauthorized copying of this file via any medium is strictly <prohibited>
shareware  this is <shareware>
non-commercial  for non ?commercial <use> only
evaluation  for <evaluation> purposes only
"""
