"""Text templates used by the license scan to detect licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """License text and the label assigned to its matches. Matching ignores case and punctuation.

    An `exact` template must match word for word. Other templates allow small edits, but a match
    must contain the `key_words`, which distinguish it from the notices of related licenses.
    """

    label: str
    text: str
    exact: bool = False
    key_words: str = ""


# Short phrases that name a license.
PHRASES = (
    LicenseTemplate("mit", "under the MIT license", exact=True),
    LicenseTemplate("apache-2", "Apache License, Version 2", exact=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", exact=True),
)

# Standard notices and opening clauses of common public licenses.
NOTICES = (
    LicenseTemplate(
        "agpl-3",
        "under the terms of the GNU Affero General Public License as published by the Free "
        "Software Foundation, either version 3 of the License",
        key_words="Affero 3",
    ),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License",
        key_words="Apache",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "cc-by",
        "licensed under a Creative Commons Attribution 4.0 International License",
    ),
    LicenseTemplate(
        "cc-by-nc",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        key_words="NonCommercial",
    ),
    LicenseTemplate(
        "cc-by-nd",
        "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
        key_words="NoDerivatives",
    ),
    LicenseTemplate(
        "cc-by-sa",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        key_words="ShareAlike",
    ),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate(
        "gpl-2", "under the GNU General Public License, version 2", key_words="2"
    ),
    LicenseTemplate(
        "gpl-2",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation; either version 2 of the License",
        key_words="2",
    ),
    LicenseTemplate(
        "gpl-3", "under the GNU General Public License, version 3", key_words="3"
    ),
    LicenseTemplate(
        "gpl-3",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 3 of the License",
        key_words="3",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted",
    ),
    LicenseTemplate(
        "lgpl",
        "under the GNU Lesser General Public License, version",
        key_words="Lesser",
    ),
    LicenseTemplate(
        "lgpl",
        "under the terms of the GNU Lesser General Public License as published by the Free "
        "Software Foundation, either version 3 of the License",
        key_words="Lesser",
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        key_words="Mozilla",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

TEMPLATES = PHRASES + NOTICES
