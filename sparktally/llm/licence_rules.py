"""What licence notices say: SPDX identifiers, names, short names, file headers and sentences of the texts.

All are compared as lower-case words, so punctuation and case do not matter here.  "v" before a
number stands for "v", "version", or nothing.
"""

from __future__ import annotations

import re

# Identifiers as they stand after "SPDX-License-Identifier:"; a label is the identifier in lower case without the version of some families.
IDENTIFIERS = """
0BSD AAL AFL-1.1 AFL-2.0 AFL-2.1 AFL-3.0 AGPL-1.0-only AGPL-1.0-or-later AGPL-3.0 AGPL-3.0-only AGPL-3.0-or-later Apache-1.0 Apache-1.1 Apache-2.0
APSL-1.0 APSL-2.0 Artistic-1.0 Artistic-1.0-Perl Artistic-2.0 Beerware BlueOak-1.0.0 BSD-1-Clause BSD-2-Clause BSD-2-Clause-Patent BSD-3-Clause
BSD-3-Clause-Clear BSD-3-Clause-LBNL BSD-4-Clause BSD-4-Clause-UC BSL-1.0 BUSL-1.1 bzip2-1.0.6 CAL-1.0 CC-BY-1.0 CC-BY-2.0 CC-BY-2.5 CC-BY-3.0 CC-BY-4.0
CC-BY-NC-2.0 CC-BY-NC-3.0 CC-BY-NC-4.0 CC-BY-NC-ND-3.0 CC-BY-NC-ND-4.0 CC-BY-NC-SA-3.0 CC-BY-NC-SA-4.0 CC-BY-ND-3.0 CC-BY-ND-4.0 CC-BY-SA-2.0
CC-BY-SA-2.5 CC-BY-SA-3.0 CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 CDDL-1.1 CECILL-2.0 CECILL-2.1 CECILL-B CECILL-C CERN-OHL-P-2.0 CERN-OHL-S-2.0 CERN-OHL-W-2.0
CPAL-1.0 CPL-1.0 curl ECL-2.0 EFL-2.0 Elastic-2.0 EPL-1.0 EPL-2.0 EUPL-1.1 EUPL-1.2 FSFAP FTL GFDL-1.1 GFDL-1.2 GFDL-1.3 GFDL-1.3-only
GFDL-1.3-or-later GPL-1.0 GPL-1.0-only GPL-1.0-or-later GPL-2.0 GPL-2.0-only GPL-2.0-or-later GPL-3.0 GPL-3.0-only GPL-3.0-or-later HPND ICU IJG
Intel IPL-1.0 ISC JSON LGPL-2.0 LGPL-2.0-only LGPL-2.0-or-later LGPL-2.1 LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0 LGPL-3.0-only LGPL-3.0-or-later
Libpng libtiff LPL-1.02 LPPL-1.3c MirOS MIT MIT-0 MPL-1.0 MPL-1.1 MPL-2.0 MS-PL MS-RL MulanPSL-2.0 NCSA NPL-1.1 ODbL-1.0 ODC-By-1.0 OFL-1.0 OFL-1.1
OLDAP-2.8 OpenSSL OSL-1.0 OSL-2.1 OSL-3.0 PDDL-1.0 PHP-3.0 PHP-3.01 PostgreSQL PSF-2.0 Python-2.0 QPL-1.0 Ruby RPL-1.5 SGI-B-2.0 Sleepycat SSPL-1.0
TCL Unicode-3.0 Unicode-DFS-2016 Unlicense UPL-1.0 Vim W3C WTFPL X11 Zend-2.0 Zlib ZPL-2.1
""".split()
# Identifiers that are also plain words; they count only where a licence is being named.
PLAIN = frozenset("""
AAL bzip2-1.0.6 CAL-1.0 curl Elastic-2.0 FTL HPND ICU IJG Intel ISC JSON Libpng libtiff MirOS MIT MIT-0 NCSA OpenSSL PHP-3.0 PHP-3.01 PostgreSQL
Python-2.0 Ruby Sleepycat TCL Unicode-3.0 Vim W3C X11 Zend-2.0 Zlib
""".split())
LABELS = {name: re.sub(r"^(cc-by-[a-z-]+|gfdl)-[0-9.]+$", r"\1", re.sub("-(only|or-later)$", "", name.lower())) for name in IDENTIFIERS}

# Names that mean one licence wherever they stand.
NAMES = {
    "0bsd": ["zero clause BSD", "BSD zero clause"],
    "afl-3.0": ["Academic Free License", "AFL v3.0"],
    "agpl-3.0": ["GNU Affero General Public License", "GNU Affero General Public License v3", "Affero GPL", "GNU AGPL", "AGPLv3", "AGPL v3", "AGPL 3"],
    "apache-1.1": ["Apache License v1.1", "Apache Software License v1.1"],
    "apache-2.0": ["Apache License v2.0", "Apache License v2", "Apache Software License v2.0", "Apache Software License v2", "Apache Public License v2.0", "Apache v2.0",
                   "Apache v2 license", "Apache2 license", "ASL v2.0"],
    "apsl-2.0": ["Apple Public Source License"],
    "artistic-1.0": ["Artistic License v1.0"],
    "artistic-2.0": ["Artistic License v2.0", "Artistic License v2"],
    "beerware": ["beer ware license", "beerware license"],
    "bsd-2-clause": ["2 clause BSD", "two clause BSD", "simplified BSD", "FreeBSD license"],
    "bsd-3-clause": ["3 clause BSD", "three clause BSD", "new BSD", "modified BSD", "revised BSD"],
    "bsd-4-clause": ["4 clause BSD", "four clause BSD", "original BSD"],
    "bsd": ["BSD license", "BSD licence", "BSD style license", "BSD licensed"],
    "bsl-1.0": ["Boost Software License", "Boost license"],
    "busl-1.1": ["Business Source License"],
    "cc0-1.0": ["CC0", "Creative Commons Zero", "CC0 v1.0 universal"],
    "cc-by-4.0": ["CC BY v4.0", "Creative Commons Attribution v4.0", "creativecommons.org/licenses/by/4.0"],
    "cc-by-3.0": ["CC BY v3.0", "Creative Commons Attribution v3.0", "creativecommons.org/licenses/by/3.0"],
    "cc-by-sa": ["CC BY SA", "Creative Commons Attribution ShareAlike", "Creative Commons Attribution Share Alike", "creativecommons.org/licenses/by-sa"],
    "cc-by-nc": ["CC BY NC", "Creative Commons Attribution NonCommercial", "Creative Commons Attribution Non Commercial", "creativecommons.org/licenses/by-nc"],
    "cc-by-nc-sa": ["CC BY NC SA", "Creative Commons Attribution NonCommercial ShareAlike", "creativecommons.org/licenses/by-nc-sa"],
    "cc-by-nc-nd": ["CC BY NC ND", "Creative Commons Attribution NonCommercial NoDerivatives", "creativecommons.org/licenses/by-nc-nd"],
    "cc-by-nd": ["CC BY ND", "Creative Commons Attribution NoDerivs", "Creative Commons Attribution NoDerivatives", "Creative Commons Attribution No Derivatives",
                 "Creative Commons Attribution No Derivs", "creativecommons.org/licenses/by-nd"],
    "cddl-1.0": ["Common Development and Distribution License", "CDDL v1.0", "CDDL license"],
    "cecill-2.1": ["CeCILL license", "CeCILL free software license agreement"],
    "cpl-1.0": ["Common Public License"],
    "ecl-2.0": ["Educational Community License"],
    "elastic-2.0": ["Elastic License v2.0", "Elastic License v2"],
    "epl-1.0": ["Eclipse Public License v1.0", "Eclipse Public License v1", "EPL v1.0"],
    "epl-2.0": ["Eclipse Public License v2.0", "Eclipse Public License v2", "EPL v2.0"],
    "eupl-1.2": ["European Union Public Licence", "European Union Public License", "EUPL v1.2"],
    "gfdl": ["GNU Free Documentation License", "GNU FDL"],
    "gpl-2.0": ["GNU General Public License v2", "GNU General Public License v2.0", "GNU GPL v2", "GPLv2", "GPL v2", "GPL v2.0", "GPLv2+"],
    "gpl-3.0": ["GNU General Public License v3", "GNU General Public License v3.0", "GNU GPL v3", "GPLv3", "GPL v3", "GPL v3.0", "GPLv3+"],
    "gpl": ["GNU General Public License", "GNU GPL", "GPL license", "GPL licensed"],
    "isc": ["ISC license", "ISC licence"],
    "lgpl-2.0": ["GNU Library General Public License", "GNU Library General Public License v2"],
    "lgpl-2.1": ["GNU Lesser General Public License v2.1", "GNU LGPL v2.1", "LGPLv2.1", "LGPL v2.1"],
    "lgpl-3.0": ["GNU Lesser General Public License v3", "GNU Lesser General Public License v3.0", "GNU LGPL v3", "LGPLv3", "LGPL v3"],
    "lgpl": ["GNU Lesser General Public License", "GNU LGPL", "LGPL license"],
    "lppl-1.3c": ["LaTeX Project Public License"],
    "apache": ["Apache License"],
    "mit": ["MIT license", "MIT licence", "MIT licensed", "Expat license", "MIT/X11 license"],
    "mit-0": ["MIT No Attribution"],
    "mpl-1.1": ["Mozilla Public License v1.1", "MPL v1.1"],
    "mpl-2.0": ["Mozilla Public License v2.0", "Mozilla Public License v2", "MPL v2.0", "MPLv2"],
    "ms-pl": ["Microsoft Public License"],
    "ms-rl": ["Microsoft Reciprocal License"],
    "mulanpsl-2.0": ["Mulan Permissive Software License", "Mulan PSL v2"],
    "ncsa": ["NCSA Open Source License", "University of Illinois/NCSA Open Source License"],
    "odbl-1.0": ["Open Database License", "Open Data Commons Open Database License"],
    "odc-by-1.0": ["Open Data Commons Attribution License"],
    "ofl-1.1": ["SIL Open Font License"],
    "openssl": ["OpenSSL license"],
    "osl-3.0": ["Open Software License v3.0", "Open Software License"],
    "pddl-1.0": ["Public Domain Dedication and License"],
    "php-3.01": ["PHP license"],
    "postgresql": ["PostgreSQL license", "PostgreSQL licence"],
    "psf-2.0": ["Python Software Foundation License", "PSF license"],
    "qpl-1.0": ["Q Public License"],
    "ruby": ["Ruby license", "Ruby's license"],
    "sspl-1.0": ["Server Side Public License"],
    "unlicense": ["Unlicense", "unlicense.org"],
    "upl-1.0": ["Universal Permissive License"],
    "vim": ["Vim license"],
    "w3c": ["W3C Software Notice and License", "W3C Software License"],
    "wtfpl": ["Do What The Fuck You Want To Public License"],
    "x11": ["X11 license"],
    "zlib": ["zlib license", "zlib/libpng license"],
    "zpl-2.1": ["Zope Public License"],
}

# Sentences of file headers and of the licences' own texts, with their confidence.
SENTENCES = {
    ("agpl-3.0", 0.95): ["it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
                         "if your software can interact with users remotely through a computer network"],
    ("apache-2.0", 0.95): ["licensed under the Apache License, Version 2.0 (the \"License\")", "apache.org/licenses/LICENSE-2.0",
                           "licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements"],
    ("apache", 0.8): ["you may not use this file except in compliance with the License",
                      "unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS",
                      "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license"],
    ("artistic-2.0", 0.9): ["everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed. Preamble This license establishes"],
    ("beerware", 0.95): ["if we meet some day, and you think this stuff is worth it, you can buy me a beer in return"],
    ("bsd", 0.9): ["redistribution and use in source and binary forms", "redistributions of source code must retain the above copyright notice",
                   "redistributions in binary form must reproduce the above copyright notice", "use of this source code is governed by a BSD-style license"],
    ("bsd-3-clause", 0.9): ["may be used to endorse or promote products derived from this software without specific prior written permission"],
    ("bsd-4-clause", 0.95): ["all advertising materials mentioning features or use of this software must display the following acknowledgement"],
    ("bsl-1.0", 0.95): ["distributed under the Boost Software License, Version 1.0", "boost.org/LICENSE_1_0.txt",
                        "permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"],
    ("cc0-1.0", 0.95): ["creativecommons.org/publicdomain/zero/1.0", "to the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights",
                        "has waived all copyright and related or neighboring rights to"],
    ("cddl-1.0", 0.95): ["the contents of this file are subject to the terms of the Common Development and Distribution License"],
    ("epl-1.0", 0.95): ["eclipse.org/legal/epl-v10.html"],
    ("epl-2.0", 0.95): ["eclipse.org/legal/epl-2.0", "eclipse.org/legal/epl-v20.html",
                        "this program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"],
    ("fsfap", 0.95): ["copying and distribution of this file, with or without modification, are permitted in any medium without royalty"],
    ("gfdl", 0.95): ["permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License"],
    ("gpl", 0.9): ["it under the terms of the GNU General Public License as published by the Free Software Foundation",
                   "you should have received a copy of the GNU General Public License along with", "see the GNU General Public License for more details",
                   "the licenses for most software are designed to take away your freedom to share and change it",
                   "the GNU General Public License is a free, copyleft license for software and other kinds of works"],
    ("gpl-2.0", 0.95): ["General Public License as published by the Free Software Foundation; either version 2 of the License",
                        "General Public License version 2 as published by the Free Software Foundation", "General Public License as published by the Free Software Foundation; version 2",
                        "gnu.org/licenses/gpl-2.0", "gnu.org/licenses/old-licenses/gpl-2.0"],
    ("gpl-3.0", 0.95): ["General Public License as published by the Free Software Foundation, either version 3 of the License",
                        "General Public License version 3 as published by the Free Software Foundation", "gnu.org/licenses/gpl-3.0"],
    ("isc", 0.95): ["permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
                    "permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"],
    ("json", 0.95): ["the software shall be used for good, not evil"],
    ("lgpl", 0.9): ["it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
                    "you should have received a copy of the GNU Lesser General Public License along with"],
    ("lgpl-2.1", 0.95): ["Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License", "gnu.org/licenses/lgpl-2.1"],
    ("lgpl-3.0", 0.95): ["Lesser General Public License as published by the Free Software Foundation, either version 3 of the License", "gnu.org/licenses/lgpl-3.0"],
    ("mit", 0.9): ["permission is hereby granted, free of charge", "opensource.org/licenses/MIT",
                   "permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
                   "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
                   "use of this source code is governed by an MIT-style license"],
    ("mpl-1.1", 0.95): ["the contents of this file are subject to the Mozilla Public License Version 1.1", "mozilla.org/MPL/1.1"],
    ("mpl-2.0", 0.95): ["this source code form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla.org/MPL/2.0"],
    ("ofl-1.1", 0.95): ["this font software is licensed under the SIL Open Font License", "scripts.sil.org/OFL"],
    ("openssl", 0.95): ["this product includes software developed by the OpenSSL Project for use in the OpenSSL Toolkit"],
    ("postgresql", 0.9): ["permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, and without a written agreement is hereby granted"],
    ("unlicense", 0.95): ["this is free and unencumbered software released into the public domain",
                          "anyone is free to copy, modify, publish, use, compile, sell, or distribute this software"],
    ("wtfpl", 0.95): ["you just do what the fuck you want to"],
    ("zlib", 0.95): ["this software is provided 'as-is', without any express or implied warranty", "altered source versions must be plainly marked as such",
                     "the origin of this software must not be misrepresented"],
    ("public-domain", 0.4): ["public domain"],
    ("public-domain", 0.8): ["released into the public domain", "placed in the public domain", "dedicated to the public domain"],
    ("all-rights-reserved", 0.5): ["all rights reserved"],
    ("proprietary", 0.7): ["proprietary and confidential", "unauthorized copying of this file, via any medium, is strictly prohibited"],
}
