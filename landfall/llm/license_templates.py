"""Text templates for common public licenses and their notices, identified by SPDX id."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """One wording of a license or notice. A match must include all the ``required`` words.

    ``set_phrase`` marks a fixed phrase, such as a tag, that must not match if a clause is inserted
    into it.
    """

    license: str
    text: str
    required: str = ""
    set_phrase: bool = False


_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software.
"""
_MIT_DISCLAIMER = """
    The software is provided "as is", without warranty of any kind, express or implied, including
    but not limited to the warranties of merchantability, fitness for a particular purpose and
    noninfringement. In no event shall the authors or copyright holders be liable for any claim,
    damages or other liability, whether in an action of contract, tort or otherwise, arising from,
    out of or in connection with the software or the use or other dealings in the software.
"""
_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies.
"""
_ISC_DISCLAIMER = """
    The software is provided "as is" and the author disclaims all warranties with regard to this
    software including all implied warranties of merchantability and fitness. In no event shall the
    author be liable for any special, direct, indirect, or consequential damages or any damages
    whatsoever resulting from loss of use, data or profits, whether in an action of contract,
    negligence or other tortious action, arising out of or in connection with the use or
    performance of this software.
"""
_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions
    in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the
    distribution.
"""
_BSD_THIRD_CLAUSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""
_BSD_DISCLAIMER = """
    This software is provided by the copyright holders and contributors "as is" and any express or
    implied warranties, including, but not limited to, the implied warranties of merchantability
    and fitness for a particular purpose are disclaimed. In no event shall the copyright holder or
    contributors be liable for any direct, indirect, incidental, special, exemplary, or
    consequential damages (including, but not limited to, procurement of substitute goods or
    services; loss of use, data, or profits; or business interruption) however caused and on any
    theory of liability, whether in contract, strict liability, or tort (including negligence or
    otherwise) arising in any way out of the use of this software, even if advised of the
    possibility of such damage.
"""
_APACHE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
    except in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
    writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
    WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
    specific language governing permissions and limitations under the License.
"""
_MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_UNLICENSE = "This is free and unencumbered software released into the public domain."
_UNLICENSE_TERMS = """
    Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software,
    either in source code form or as a compiled binary, for any purpose, commercial or
    non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author or
    authors of this software dedicate any and all copyright interest in the software to the public
    domain. We make this dedication for the benefit of the public at large and to the detriment of
    our heirs and successors. We intend this dedication to be an overt act of relinquishment in
    perpetuity of all present and future rights to this software under copyright law. The software
    is provided "as is", without warranty of any kind, express or implied, including but not
    limited to the warranties of merchantability, fitness for a particular purpose and
    noninfringement. In no event shall the authors be liable for any claim, damages or other
    liability, whether in an action of contract, tort or otherwise, arising from, out of or in
    connection with the software or the use or other dealings in the software. For more
    information, please refer to https://unlicense.org
"""
_GNU_HEADER = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU {variant}
    General Public License as published by the Free Software Foundation, either version {version}
    of the License, or (at your option) any later version.
"""
_GNU_NOTICE = "under the GNU {variant} General Public License, version {version}"
# (SPDX id, variant name, version as written in notices)
_GNU_LICENSES = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)
# (abbreviation, full name)
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

_NOTICE_TEMPLATES = (
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("MIT", "under the MIT License", "MIT"),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("BSD-2-Clause", _BSD),
    LicenseTemplate("BSD-3-Clause", _BSD + _BSD_THIRD_CLAUSE, "endorse"),
    LicenseTemplate("Apache-2.0", _APACHE, "Apache"),
    LicenseTemplate("Apache-2.0", "under the Apache License, Version 2.0", "Apache 2"),
    LicenseTemplate("MPL-2.0", _MOZILLA, "Mozilla 2"),
    LicenseTemplate("Unlicense", _UNLICENSE, "unencumbered"),
    # The opening paragraphs above are often quoted alone. When the full text is present, the
    # templates below match more words and take precedence.
    LicenseTemplate("MIT", _MIT + _MIT_DISCLAIMER),
    LicenseTemplate("ISC", _ISC + _ISC_DISCLAIMER),
    LicenseTemplate("BSD-2-Clause", _BSD + _BSD_DISCLAIMER),
    LicenseTemplate(
        "BSD-3-Clause", _BSD + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER, "endorse"
    ),
    LicenseTemplate("Unlicense", _UNLICENSE + _UNLICENSE_TERMS, "unencumbered"),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "All rights reserved.", set_phrase=True
    ),
    *(
        LicenseTemplate(
            spdx_id,
            notice.format(variant=variant, version=version),
            f"{variant} {version}",
        )
        for spdx_id, variant, version in _GNU_LICENSES
        for notice in (_GNU_HEADER, _GNU_NOTICE)
    ),
    *(
        LicenseTemplate(
            f"CC-{abbrev}-{version}", f"{title} {version}", f"{title} {version}", is_tag
        )
        for abbrev, full_name in _CREATIVE_COMMONS
        for title, is_tag in (
            (f"CC {abbrev}", True),
            (f"Creative Commons {full_name}", False),
        )
        for version in ("3.0", "4.0")
    ),
)
_SPDX_TEMPLATES = tuple(
    LicenseTemplate(
        spdx_id,
        f"SPDX-License-Identifier: {spdx_id}",
        f"SPDX {spdx_id}",
        set_phrase=True,
    )
    for spdx_id in dict.fromkeys(template.license for template in _NOTICE_TEMPLATES)
    if not spdx_id.startswith("LicenseRef-")
)

TEMPLATES = _NOTICE_TEMPLATES + _SPDX_TEMPLATES
