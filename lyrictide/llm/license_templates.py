"""Common license names and standard notices, by label. Matching ignores case and punctuation."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Text that identifies a license. ``name`` distinguishes templates with the same ``label``."""

    label: str
    name: str
    text: str


# Names of the three most common licenses.
BASE_PHRASES = (
    LicenseTemplate("mit", "mit name", "MIT License"),
    LicenseTemplate("apache", "apache name", "Apache License"),
    LicenseTemplate("gpl", "gpl name", "General Public License"),
)

# Short statements and identifiers.
PHRASES = (
    LicenseTemplate("all-rights-reserved", "rights reserved", "All rights reserved"),
    LicenseTemplate("lgpl", "lgpl name", "Lesser General Public License"),
    LicenseTemplate("agpl", "agpl name", "Affero General Public License"),
    LicenseTemplate("gpl", "gpl short name", "GNU GPL"),
    LicenseTemplate("mpl", "mpl name", "Mozilla Public License"),
    LicenseTemplate("epl", "epl name", "Eclipse Public License"),
    LicenseTemplate("bsd", "bsd name", "BSD License"),
    LicenseTemplate("cc0", "cc0 name", "CC0 1.0"),
    LicenseTemplate("mit", "mit identifier", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("apache", "apache identifier", "SPDX-License-Identifier: Apache"),
    LicenseTemplate("gpl", "gpl identifier", "SPDX-License-Identifier: GPL"),
    LicenseTemplate("bsd", "bsd identifier", "SPDX-License-Identifier: BSD"),
)

# The Creative Commons licenses by code, and their versions.
CREATIVE_COMMONS_TERMS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
CREATIVE_COMMONS_TEMPLATES = tuple(
    LicenseTemplate(f"cc-{code}", phrase, phrase)
    for code, terms in CREATIVE_COMMONS_TERMS.items()
    for version in CREATIVE_COMMONS_VERSIONS
    for phrase in (
        f"CC {code.upper()} {version}",
        f"Creative Commons {terms} {version}",
    )
)

GNU_NOTICE = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the "
    "GNU {kind} Public License as published by the Free Software Foundation, either version 3 of "
    "the License, or (at your option) any later version."
)

# The opening of each license's standard notice.
NOTICES = (
    LicenseTemplate(
        "mit",
        "mit notice",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    LicenseTemplate(
        "apache",
        "apache notice",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate(
        "gpl", "gpl notice", GNU_NOTICE.format(work="program", kind="General")
    ),
    LicenseTemplate(
        "lgpl", "lgpl notice", GNU_NOTICE.format(work="library", kind="Lesser General")
    ),
    LicenseTemplate(
        "agpl", "agpl notice", GNU_NOTICE.format(work="program", kind="Affero General")
    ),
    LicenseTemplate(
        "bsd",
        "bsd notice",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "isc notice",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "mpl",
        "mpl notice",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    LicenseTemplate(
        "unlicense",
        "unlicense notice",
        "This is free and unencumbered software released into the public domain.",
    ),
)

TEMPLATES = BASE_PHRASES + PHRASES + CREATIVE_COMMONS_TEMPLATES + NOTICES
