"""Templates for the standard notices and short-form references of widely used licences."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence text to match against.

    ``required`` lists any words a match must contain to distinguish it from other licences. The first must occur
    exactly once in ``text``.
    """

    license: str
    category: str
    required: str
    text: str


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

_NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at"""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the {name} as published
by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""

# The identifier, variant name and version of each GNU licence.
_GNU = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
)
_GNU += (("AGPL-3.0", "Affero", "3"),)

# The code, name and category of each Creative Commons licence.
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)

_NOTICES = (
    LicenseTemplate("MIT", "permissive", "", _MIT),
    LicenseTemplate("MIT", "permissive", "License MIT", "MIT License"),
    LicenseTemplate("ISC", "permissive", "", _ISC),
    LicenseTemplate("ISC", "permissive", "License ISC", "ISC License"),
    LicenseTemplate("BSD-2-Clause", "permissive", "", _BSD),
    LicenseTemplate("BSD-2-Clause", "permissive", "BSD 2", "BSD 2-Clause"),
    LicenseTemplate("BSD-3-Clause", "permissive", "", f"{_BSD} {_NO_ENDORSEMENT}"),
    LicenseTemplate("BSD-3-Clause", "permissive", "BSD 3", "BSD 3-Clause"),
    LicenseTemplate("Apache-2.0", "permissive", "Apache 2", _APACHE),
    LicenseTemplate(
        "Apache-2.0", "permissive", "Apache 2", "Apache License, Version 2.0"
    ),
    LicenseTemplate("MPL-2.0", "copyleft", "2", _MOZILLA),
    LicenseTemplate(
        "MPL-2.0", "copyleft", "Mozilla 2", "Mozilla Public License, Version 2.0"
    ),
    LicenseTemplate("Unlicense", "public-domain", "", _UNLICENSE),
    LicenseTemplate("CC0-1.0", "public-domain", "CC0", "CC0 1.0"),
    LicenseTemplate(
        "All-Rights-Reserved", "restricted", "reserved", "All rights reserved"
    ),
    *(
        LicenseTemplate(
            license_id,
            "copyleft",
            f"{family} {variant} {version}",
            text_format.format(name=full_name, version=version),
        )
        for license_id, variant, version in _GNU
        for full_name in [f"GNU {variant} General Public License"]
        for family, text_format in (
            ("", _GNU_NOTICE),
            ("GNU", "{name}, version {version}"),
        )
    ),
    *(
        LicenseTemplate(
            f"CC-{code}-{version}",
            category,
            f"{phrase} {version}",
            f"{phrase} {version}",
        )
        for code, name, category in _CREATIVE_COMMONS
        for version in ("3.0", "4.0")
        for phrase in (f"CC {code}", f"Creative Commons {name}")
    ),
)
_SPDX_TAGS = {
    license_id: LicenseTemplate(
        license_id,
        category,
        f"SPDX {license_id}",
        f"SPDX-License-Identifier: {license_id}",
    )
    for license_id, category, _, _ in _NOTICES
    if license_id != "All-Rights-Reserved"
}

TEMPLATES = (*_NOTICES, *_SPDX_TAGS.values())
