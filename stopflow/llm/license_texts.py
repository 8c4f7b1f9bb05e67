"""Templates for common licences, keyed by SPDX identifier: titles, standard notices and the terms of short licences."""

_REDISTRIBUTION = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or implied
warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular
purpose are disclaimed."""


def _build_notices(*names: str) -> list[str]:
    return [
        f"{prefix} under the {name}"
        for name in names
        for prefix in ("This work is licensed", "Released")
    ]


def _gnu_templates(name: str, version: str) -> list[str]:
    header = f"""This program is free software: you can redistribute it and/or modify it under the terms of the {name}
    as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
    later version."""
    return [
        f"{name} Version {version}",
        *_build_notices(f"{name}, version {version}"),
        header,
    ]


def _creative_commons_templates(code: str, name: str) -> list[str]:
    title = f"Creative Commons {name} 4.0 International License"
    return [f"Licensed under CC {code} 4.0", title, *_build_notices(title)]


_LICENSE_TEXTS = {
    "MIT": [
        *_build_notices("MIT License"),
        "The MIT License (MIT)",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.""",
    ],
    "ISC": [
        *_build_notices("ISC License"),
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ],
    "BSD-2-Clause": [
        *_build_notices("BSD 2-Clause License"),
        f"{_REDISTRIBUTION} {_DISCLAIMER}",
    ],
    "BSD-3-Clause": [
        *_build_notices("BSD 3-Clause License"),
        f"{_REDISTRIBUTION} {_ENDORSEMENT} {_DISCLAIMER}",
    ],
    "Apache-2.0": [
        *_build_notices("Apache License, Version 2.0"),
        "Apache License Version 2.0, January 2004",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at. Unless required by applicable law or
        agreed to in writing, software distributed under the License is distributed on an "as is" basis, without
        warranties or conditions of any kind, either express or implied.""",
    ],
    "MPL-2.0": [
        *_build_notices("Mozilla Public License Version 2.0"),
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    ],
    "GPL-2.0": _gnu_templates("GNU General Public License", "2"),
    "GPL-3.0": _gnu_templates("GNU General Public License", "3"),
    "LGPL-2.1": _gnu_templates("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu_templates("GNU Lesser General Public License", "3"),
    "AGPL-3.0": _gnu_templates("GNU Affero General Public License", "3"),
    "CC-BY-4.0": _creative_commons_templates("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-4.0": _creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND-4.0": _creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC0-1.0": ["CC0 1.0 Universal Public Domain Dedication"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}

TEMPLATES = {
    spdx_id: [*texts, f"SPDX-License-Identifier: {spdx_id}"]
    for spdx_id, texts in _LICENSE_TEXTS.items()
}
TEMPLATES["LicenseRef-Proprietary"] = ["All rights reserved."]
