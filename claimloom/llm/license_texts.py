"""Default templates for license scanning: license names and standard notices."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Text that identifies a license. Matching ignores ASCII case and ASCII punctuation."""

    name: str
    label: str
    text: str


def _build_phrase_templates(*pairs: tuple[str, str]) -> tuple[LicenseTemplate, ...]:
    return tuple(LicenseTemplate(phrase, label, phrase) for phrase, label in pairs)


# The names of the three most common license families.
FAMILY_NAMES = _build_phrase_templates(
    ("mit license", "mit"),
    ("apache license", "apache"),
    ("general public license", "gpl"),
)

# Short names of other licenses, and rights-reserved statements.
OTHER_NAMES = _build_phrase_templates(
    ("lesser general public license", "lgpl"),
    ("affero general public license", "agpl"),
    ("mozilla public license", "mpl"),
    ("eclipse public license", "epl"),
    ("bsd license", "bsd"),
    ("isc license", "isc"),
    ("cc by 4.0", "cc-by"),
    ("cc by-sa", "cc-by-sa"),
    ("cc by-nc", "cc-by-nc"),
    ("cc by-nd", "cc-by-nd"),
    ("cc0 1.0", "cc0"),
    ("creative commons attribution-sharealike", "cc-by-sa"),
    ("creative commons attribution-noncommercial", "cc-by-nc"),
    ("all rights reserved", "all-rights-reserved"),
)

# Grant clauses and notices of common licenses, in their official wording.
NOTICES = (
    LicenseTemplate(
        "mit grant",
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    ),
    LicenseTemplate(
        "apache notice",
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ),
    LicenseTemplate(
        "apache disclaimer",
        "apache",
        """Unless required by applicable law or agreed to in writing, software distributed under the
        License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions
        and limitations under the License.""",
    ),
    LicenseTemplate(
        "gpl notice",
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version.""",
    ),
    LicenseTemplate(
        "bsd grant",
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
    ),
    LicenseTemplate(
        "isc grant",
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    LicenseTemplate(
        "mpl notice",
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    LicenseTemplate(
        "unlicense grant",
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
        means.""",
    ),
)

DEFAULT_TEMPLATES = (*FAMILY_NAMES, *OTHER_NAMES, *NOTICES)
