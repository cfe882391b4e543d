"""Default license text and notice templates for license scanning, keyed by SPDX identifier."""

from collections.abc import Iterator
from importlib.resources import files

# Opening phrases and license name variants used to build one-line notices.
NOTICE_OPENINGS = (
    *(
        f"{verb} under"
        for verb in ("Licensed", "Released", "Distributed", "Published", "Available")
    ),
    *(
        f"This {subject} is licensed under"
        for subject in ("work", "project", "software", "file")
    ),
    "Licensed under the terms of",
    "Distributed under the terms of",
)
_GNU_TITLES = {
    "GPL": ("General Public License", ("2", "3")),
    "LGPL": ("Lesser General Public License", ("2.1", "3")),
    "AGPL": ("Affero General Public License", ("3",)),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
LICENSE_NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "BSL-1.0": ("the Boost Software License, Version 1.0",),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "EPL-2.0": ("the Eclipse Public License 2.0",),
    "ISC": ("the ISC License",),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, Version 2.0",),
    **{
        f"{code}-{float(version)}": (
            f"the GNU {title}, version {version}",
            f"the GNU {code} version {version}",
        )
        for code, (title, versions) in _GNU_TITLES.items()
        for version in versions
    },
    **{
        f"CC-{code}-{version}": (
            f"CC {code} {version}",
            f"a Creative Commons {'-'.join(map(_CREATIVE_COMMONS_TERMS.get, code.split('-')))} {version} {scope} License",
        )
        for code in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
        for version, scope in (("3.0", "Unported"), ("4.0", "International"))
    },
}

# Official text of the short licenses and standard headers of the long ones.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{title} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version."""
_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any theory
of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out
of the use of this software, even if advised of the possibility of such damage."""
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
_MIT_TERMS = """The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software. The software is provided "as is", without warranty of any kind, express or implied, including
but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event
shall the authors or copyright holders be liable for any claim, damages or other liability, whether in an action of
contract, tort or otherwise, arising from, out of or in connection with the Software or the use or other dealings in the
Software."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at"""
LICENSE_TEXTS = (
    ("Apache-2.0", _APACHE_HEADER),
    ("BSD-2-Clause", f"{_BSD_TERMS} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_TERMS} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", _BSD_THIRD_CLAUSE),
    ("ISC", _ISC_GRANT),
    ("MIT", _MIT_GRANT),
    ("MIT", f"{_MIT_GRANT} {_MIT_TERMS}"),
    ("MPL-2.0", _MOZILLA_HEADER),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)


def load_license_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(identifier, full text)`` for each file in ``license_texts``. Files are named by SPDX identifier."""
    for file in sorted(
        (files(__package__) / "license_texts").iterdir(), key=lambda file: file.name
    ):
        yield file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")


def _generate_fallback_texts() -> Iterator[tuple[str, str]]:
    """Approximate licenses that have no file by retitling a similar license, so they are not misclassified as it."""
    texts = dict(load_license_texts())
    agpl_text = texts["GPL-3.0"].replace("GNU General", "GNU Affero General")
    yield "AGPL-3.0", agpl_text.replace("29 June 2007", "19 November 2007")
    for identifier in LICENSE_NAMES:
        if identifier.startswith("CC-") and identifier not in texts:
            base_id = identifier.replace("-NC", "").replace("-ND", "")
            source_id = base_id if base_id in texts else "CC-BY-SA-4.0"
            yield identifier, texts[source_id].replace(
                _creative_commons_title(source_id), _creative_commons_title(identifier)
            )


def _creative_commons_title(identifier: str) -> str:
    _, *terms, version = identifier.split("-")
    return f"{'-'.join(map(_CREATIVE_COMMONS_TERMS.get, terms))} {version}"


def standard_templates() -> Iterator[tuple[str, str]]:
    """Yield the default ``(identifier, template text)`` pairs. A license can have multiple templates."""
    yield from LICENSE_TEXTS
    yield from _generate_fallback_texts()
    for identifier, text in load_license_texts():
        yield identifier, text
        # Copies often omit the appendix on how to apply the license.
        terms, _, appendix = text.partition("END OF TERMS AND CONDITIONS")
        if appendix:
            yield identifier, terms
    for code, (title, versions) in _GNU_TITLES.items():
        for version in versions:
            yield f"{code}-{float(version)}", _GNU_HEADER.format(
                title=title, version=version
            )
    for identifier, names in LICENSE_NAMES.items():
        yield identifier, f"SPDX-License-Identifier: {identifier}"
        yield from (
            (identifier, f"{opening} {name}")
            for opening in NOTICE_OPENINGS
            for name in names
        )
