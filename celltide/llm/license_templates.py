"""Default text templates for license detection."""

from typing import NamedTuple

# License categories, from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)


class Template(NamedTuple):
    """A license text variant. A match must include the `required` words, which distinguish it from similar licenses."""

    license: str
    category: str
    text: str
    required: str = ""


# Maps (SPDX identifier, category) to the license names used in one-line notices.
_LICENSE_NAMES = {
    ("CC0-1.0", "public_domain"): ["CC0 1.0", "Creative Commons Zero"],
    ("MIT", "permissive"): ["the MIT License"],
    ("ISC", "permissive"): ["the ISC License"],
    ("BSD-2-Clause", "permissive"): ["BSD 2-Clause License", "2-Clause BSD License"],
    ("BSD-3-Clause", "permissive"): ["BSD 3-Clause License", "3-Clause BSD License"],
    ("Apache-2.0", "permissive"): [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    ("MPL-2.0", "copyleft"): ["Mozilla Public License 2.0"],
    ("LGPL-2.1", "copyleft"): ["GNU Lesser General Public License, version 2.1"],
    ("LGPL-3.0", "copyleft"): ["GNU Lesser General Public License, version 3"],
    ("GPL-2.0", "copyleft"): [
        "GNU General Public License, version 2",
        "GNU General Public License v2",
    ],
    ("GPL-3.0", "copyleft"): [
        "GNU General Public License, version 3",
        "GNU General Public License v3",
    ],
    ("AGPL-3.0", "copyleft"): ["GNU Affero General Public License, version 3"],
    ("GFDL-1.3", "copyleft"): ["GNU Free Documentation License, Version 1.3"],
}

# Creative Commons licenses as (abbreviation, category, full name).
_CREATIVE_COMMONS = (
    ("BY", "permissive", "Attribution"),
    ("BY-SA", "copyleft", "Attribution-ShareAlike"),
    ("BY-ND", "no_derivatives", "Attribution-NoDerivatives"),
    ("BY-NC", "non_commercial", "Attribution-NonCommercial"),
    ("BY-NC-SA", "non_commercial", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "non_commercial", "Attribution-NonCommercial-NoDerivatives"),
)
_LICENSE_NAMES |= {
    (f"CC-{abbreviation}-{version}", category): [
        f"CC {abbreviation} {version}",
        f"Creative Commons {name.replace('NoDerivatives', no_derivatives)} {version}",
    ]
    for abbreviation, category, name in _CREATIVE_COMMONS
    for version, no_derivatives in (("3.0", "NoDerivs"), ("4.0", "NoDerivatives"))
}

# Standard license grants and file headers, as published by the license stewards.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at"""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}
General Public License as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version."""
_UNLICENSE = (
    """This is free and unencumbered software released into the public domain."""
)

TEMPLATES = (
    Template("MIT", "permissive", _MIT, "sublicense"),
    Template("ISC", "permissive", _ISC, "fee"),
    Template("BSD-2-Clause", "permissive", _BSD, "redistributions"),
    Template(
        "BSD-3-Clause",
        "permissive",
        f"{_BSD} {_BSD_THIRD_CLAUSE}",
        "redistributions endorse",
    ),
    Template("Apache-2.0", "permissive", _APACHE, "Apache 2"),
    Template("MPL-2.0", "copyleft", _MOZILLA, "Mozilla 2"),
    Template("GPL-2.0", "copyleft", _GNU.format(kind="", version="2"), "GNU 2"),
    Template("GPL-3.0", "copyleft", _GNU.format(kind="", version="3"), "GNU 3"),
    Template(
        "LGPL-2.1",
        "copyleft",
        _GNU.format(kind="Lesser", version="2.1"),
        "GNU Lesser 2.1",
    ),
    Template(
        "LGPL-3.0", "copyleft", _GNU.format(kind="Lesser", version="3"), "GNU Lesser 3"
    ),
    Template(
        "AGPL-3.0", "copyleft", _GNU.format(kind="Affero", version="3"), "GNU Affero 3"
    ),
    Template("Unlicense", "public_domain", _UNLICENSE, "unencumbered"),
    Template(
        "All-Rights-Reserved",
        "proprietary",
        "All rights reserved",
        "all rights reserved",
    ),
    *(
        Template(spdx_id, category, notice, notice)
        for (spdx_id, category), names in _LICENSE_NAMES.items()
        for notice in (*names, f"SPDX-License-Identifier: {spdx_id}")
    ),
)
