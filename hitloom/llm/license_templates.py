"""License templates used by the scanner: official license text and common short forms.

Labels are lowercase SPDX identifiers. Matching ignores case and punctuation.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license notice and the key phrases that a matching text must contain verbatim."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Phrases that identify a license family regardless of context.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_BSD_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. Redistributions in binary
form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution.
"""
_BSD_KEY_PHRASES = "source and binary forms", "must retain", "must reproduce"

_NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
        ("hereby granted, free of charge", "without restriction"),
    ),
    LicenseTemplate("mit", "under the MIT License", ("MIT License",)),
    LicenseTemplate(
        "apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
        ("Apache License", "Version 2.0"),
    ),
    LicenseTemplate(
        "apache-2.0", "the Apache License, Version 2.0", ("Apache License", "2.0")
    ),
    LicenseTemplate("bsd-2-clause", _BSD_CLAUSES, _BSD_KEY_PHRASES),
    LicenseTemplate(
        "bsd-3-clause",
        f"""{_BSD_CLAUSES} Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission.""",
        (*_BSD_KEY_PHRASES, "endorse or promote"),
    ),
    LicenseTemplate(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
        ("with or without fee", "appear in all copies"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("free and unencumbered", "public domain"),
    ),
    LicenseTemplate("cc0-1.0", "CC0 1.0", ("CC0 1.0",)),
    LicenseTemplate(
        "all-rights-reserved", "All rights reserved.", ("All rights reserved",)
    ),
)

_GNU_LICENSES = {
    "gpl-2.0": ("GNU General Public License", "2"),
    "gpl-3.0": ("GNU General Public License", "3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "2.1"),
    "lgpl-3.0": ("GNU Lesser General Public License", "3"),
    "agpl-3.0": ("GNU Affero General Public License", "3"),
}
_GNU_NOTICE = """
free software: you can redistribute it and/or modify it under the terms of the {}
as published by the Free Software Foundation, either version {} of the License,
or (at your option) any later version.
"""
_GNU_TEMPLATES = tuple(
    LicenseTemplate(label, pattern.format(name, version), (name, f"version {version}"))
    for label, (name, version) in _GNU_LICENSES.items()
    for pattern in (_GNU_NOTICE, "{}, version {}")
)

_CC_TERMS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_CC_TEMPLATES = tuple(
    LicenseTemplate(f"cc-{code}-4.0", name, (name,))
    for code, terms in _CC_TERMS.items()
    for name in (f"CC {code} 4.0", f"Creative Commons {terms} 4.0")
)

_SPDX_TEMPLATES = tuple(
    LicenseTemplate(
        label, f"SPDX-License-Identifier: {label}", (f"Identifier: {label}",)
    )
    for label in sorted(
        {
            template.label
            for template in _NOTICE_TEMPLATES + _GNU_TEMPLATES + _CC_TEMPLATES
        }
    )
    if label != "all-rights-reserved"
)

TEMPLATES = _NOTICE_TEMPLATES + _GNU_TEMPLATES + _CC_TEMPLATES + _SPDX_TEMPLATES
