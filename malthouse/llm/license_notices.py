"""Default notices for license scanning."""

from typing import NamedTuple


class LicenseNotice(NamedTuple):
    """One wording of a license. Similar notices share a ``family``, within which only the best matches are reported."""

    license: str
    family: str
    text: str


_BSD_NOTICE = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met"
)
_GNU_NOTICE_TEMPLATE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published "
    "by the Free Software Foundation, either version {version} of the License"
)
# SPDX identifier, name and version of the GNU licenses.
_GNU_LICENSES = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)
# Short and long names of the Creative Commons 4.0 licenses.
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

# One-line statements and standard opening sentences of widely used licenses, by SPDX identifier.
NOTICES = (
    LicenseNotice("LicenseRef-All-Rights-Reserved", "reserved", "All rights reserved"),
    LicenseNotice("MIT", "MIT", "under the MIT License"),
    LicenseNotice(
        "MIT",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseNotice("Apache-2.0", "Apache", "under the Apache License, Version 2.0"),
    LicenseNotice("BSD-2-Clause", "BSD", _BSD_NOTICE),
    LicenseNotice(
        "BSD-3-Clause",
        "BSD",
        "nor the names of its contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission",
    ),
    LicenseNotice(
        "ISC",
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
    ),
    LicenseNotice(
        "MPL-2.0",
        "MPL",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseNotice(
        "Unlicense",
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseNotice("CC0-1.0", "CC0", "CC0 1.0 Universal"),
    *(
        LicenseNotice(spdx, "GNU", f"GNU {name}, version {version}")
        for spdx, name, version in _GNU_LICENSES
    ),
    *(
        LicenseNotice(
            spdx, "GNU", _GNU_NOTICE_TEMPLATE.format(name=name, version=version)
        )
        for spdx, name, version in _GNU_LICENSES
    ),
    *(
        LicenseNotice(f"CC-{code}-4.0", "CC", f"CC {code} 4.0")
        for code, _ in _CREATIVE_COMMONS_LICENSES
    ),
    *(
        LicenseNotice(f"CC-{code}-4.0", "CC", f"Creative Commons {name} 4.0")
        for code, name in _CREATIVE_COMMONS_LICENSES
    ),
)
