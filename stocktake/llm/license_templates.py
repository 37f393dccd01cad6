"""Text templates used to detect licence declarations."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence phrase and its label. A `verbatim` template matches only its exact word sequence."""

    label: str
    text: str
    verbatim: bool = False


# Licence names and sentences from their standard notices. Templates that distinguish related
# licences have fewer than ten distinct words, so the default threshold requires all of them.
TEMPLATES = (
    LicenseTemplate("cc-by", "CC BY", verbatim=True),
    LicenseTemplate("gpl", "General Public License", verbatim=True),
    LicenseTemplate("reserved", "All rights reserved", verbatim=True),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    LicenseTemplate("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    LicenseTemplate("cc-by", "Creative Commons Attribution License"),
    LicenseTemplate("cc-by-nc", "Licensed under CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-sa", "Licensed under CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseTemplate("epl", "under the terms of the Eclipse Public License"),
    LicenseTemplate("gfdl", "GNU Free Documentation License"),
    LicenseTemplate("gpl-2.0", "under the GNU General Public License, version 2"),
    LicenseTemplate("gpl-3.0", "under the GNU General Public License, version 3"),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("mit", "under the MIT License"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
    ),
    LicenseTemplate(
        "mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
