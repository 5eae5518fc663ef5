"""Default templates for license scanning, keyed by SPDX identifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.literals import inline_table

# Creative Commons variants: abbreviation to full name.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Names used for each license in one-line notices, in addition to its SPDX identifier.
LICENSE_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "GPL-1.0": ["GNU General Public License, version 1"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3"],
    "LGPL-2.0": ["GNU Library General Public License, version 2"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "GFDL-1.2": ["GNU Free Documentation License, version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, version 1.3"],
    "MPL-1.1": ["Mozilla Public License, version 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "EPL-1.0": ["Eclipse Public License, version 1.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0"],
    "BSL-1.0": ["Boost Software License, version 1.0"],
    "PSF-2.0": ["Python Software Foundation License, version 2"],
    "Artistic-1.0": ["Artistic License 1.0"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0 Universal", "Creative Commons Zero"],
    **{
        f"CC-{variant}-4.0": [
            f"CC {variant} 4.0",
            f"Creative Commons {title} 4.0 International",
        ]
        for variant, title in _CREATIVE_COMMONS.items()
    },
}

# License grant clauses and recommended file headers.
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU {0} Public License as published by the Free Software Foundation, either version {1} of the
License, or (at your option) any later version. This program is distributed in the hope that it will
be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS
FOR A PARTICULAR PURPOSE. See the GNU {0} Public License for more details."""
_GNU_DOCUMENTATION = """Permission is granted to copy, distribute and/or modify this document under
the terms of the GNU Free Documentation License, Version {0} or any later version published by the
Free Software Foundation; with no Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts.
A copy of the license is included in the section entitled "GNU Free Documentation License"."""
LICENSE_PASSAGES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": f"""{_BSD} Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission.""",
    "GPL-1.0": _GNU.format("General", "1"),
    "GPL-2.0": _GNU.format("General", "2"),
    "GPL-3.0": _GNU.format("General", "3"),
    "LGPL-2.0": _GNU.format("Library General", "2"),
    "LGPL-2.1": _GNU.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU.format("Lesser General", "3"),
    "AGPL-3.0": _GNU.format("Affero General", "3"),
    "GFDL-1.2": _GNU_DOCUMENTATION.format("1.2"),
    "GFDL-1.3": _GNU_DOCUMENTATION.format("1.3"),
    "MPL-1.1": """The contents of this file are subject to the Mozilla Public License Version 1.1
        (the "License"); you may not use this file except in compliance with the License. You may
        obtain a copy of the License at http://www.mozilla.org/MPL/ Software distributed under the
        License is distributed on an "AS IS" basis, WITHOUT WARRANTY OF ANY KIND, either express or
        implied. See the License for the specific language governing rights and limitations under
        the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v.
        2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    "BSL-1.0": """Permission is hereby granted, free of charge, to any person or organization
        obtaining a copy of the software and accompanying documentation covered by this license (the
        "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and
        to prepare derivative works of the Software, and to permit third-parties to whom the
        Software is furnished to do so, all subject to the following:""",
    "PSF-2.0": """Subject to the terms and conditions of this License Agreement, PSF hereby grants
        Licensee a nonexclusive, royalty-free, world-wide license to reproduce, analyze, test,
        perform and/or display publicly, prepare derivative works, distribute, and otherwise use
        Python alone or in any derivative version, provided, however, that PSF's License Agreement
        and PSF's notice of copyright are retained in Python alone or in any derivative version
        prepared by Licensee.""",
    "Artistic-1.0": """The intent of this document is to state the conditions under which a Package
        may be copied, such that the Copyright Holder maintains some semblance of artistic control
        over the development of the package, while giving the users of the package the right to use
        and distribute the Package in a more-or-less customary fashion, plus the right to make
        reasonable modifications.""",
    "Zlib": """Permission is granted to anyone to use this software for any purpose, including
        commercial applications, and to alter it and redistribute it freely, subject to the
        following restrictions: The origin of this software must not be misrepresented; you must not
        claim that you wrote the original software.""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
        source code form or as a compiled binary, for any purpose, commercial or non-commercial, and
        by any means.""",
    "LicenseRef-Proprietary": "All rights reserved.",
}


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return the default templates, with one row of ``license`` and ``text`` per template."""
    notices = [(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in LICENSE_NAMES]
    notices += [
        (spdx, f"Licensed under {name}")
        for spdx in LICENSE_NAMES
        for name in LICENSE_NAMES[spdx]
    ]
    rows = (
        {"license": spdx, "text": text}
        for spdx, text in [*notices, *LICENSE_PASSAGES.items()]
    )
    return inline_table(spark, rows, "license string, text string")
