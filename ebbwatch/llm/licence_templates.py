"""Default licence text and notice templates for licence scanning, keyed by SPDX identifier."""

from importlib import resources

# Names used for each licence in notices.
_LICENCE_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "the AGPLv3"),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC0-1.0": (
        "CC0 1.0",
        "the Creative Commons CC0 1.0 Universal Public Domain Dedication",
    ),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GPLv2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GPLv3"),
    "ISC": ("the ISC License",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "the LGPLv3"),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, Version 2.0",),
    "Unlicense": ("the Unlicense",),
    "Zlib": ("the zlib License",),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CREATIVE_COMMONS_VERSIONS = {"3.0": "Unported", "4.0": "International"}
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)


def load_default_templates() -> list[tuple[str, str]]:
    """Return (licence, text) pairs for full texts, file headers, one-line notices and SPDX tags.

    The CC BY licences have only notices and tags. Files marked ``unverified`` have not been checked
    against the published licence and should only be used for matching.
    """
    licence_names = dict(_LICENCE_NAMES)
    for terms, title in _CREATIVE_COMMONS.items():
        for version, scope in _CREATIVE_COMMONS_VERSIONS.items():
            full_name = f"a Creative Commons {title} {version} {scope} License"
            licence_names[f"CC-{terms}-{version}"] = (
                f"CC {terms} {version}",
                full_name,
            )
    templates = [("LicenseRef-All-Rights-Reserved", "All rights reserved.")]
    for licence, aliases in licence_names.items():
        templates.append((licence, f"SPDX-License-Identifier: {licence}"))
        templates += [
            (licence, f"{prefix} {name}.")
            for name in aliases
            for prefix in _NOTICE_PREFIXES
        ]
    for path in (resources.files(__package__) / "licence_texts").iterdir():
        licence = (
            path.name.removesuffix(".txt")
            .removesuffix(".full")
            .removesuffix(".unverified")
        )
        templates.append((licence, path.read_text(encoding="utf-8")))
    return sorted(templates)
