"""Phrases and notice templates used for licence detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A notice template. Wording may vary except for ``name``, which distinguishes the licence."""

    label: str
    name: str
    text: str


# Phrases that assign their label wherever they occur in a text.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Maps each licence label to the names used for it in one-line notices.
_LICENSE_NAMES = {
    "agpl": ["GNU Affero General Public License"],
    "apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0"],
    "bsd": ["BSD License", "BSD 2-Clause", "BSD 3-Clause"],
    "cc-by": ["CC BY 3.0", "CC BY 4.0", "Creative Commons Attribution 4.0"],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0 1.0"],
    "gfdl": ["GNU Free Documentation License"],
    "gpl": ["GNU General Public License"],
    "lgpl": ["GNU Lesser General Public License"],
    "mit": ["MIT License"],
    "mpl": ["Mozilla Public License"],
}

# Phrases that precede the licence name in a one-line notice.
_NOTICE_PREFIXES = (
    "licensed under",
    "licensed under the",
    "released under the",
    "under the terms of the",
)

# Standard notices that the licences ask authors to include in their work.
_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the {} as "
    "published by the Free Software Foundation"
)
_STANDARD_NOTICES = (
    *(
        Template(
            label,
            _LICENSE_NAMES[label][0],
            _GNU_NOTICE.format(_LICENSE_NAMES[label][0]),
        )
        for label in ("agpl", "gpl", "lgpl")
    ),
    Template(
        "apache-2.0",
        "Apache License",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "bsd",
        "source and binary forms",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "isc",
        "with or without fee",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ),
    Template(
        "mit",
        "free of charge",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "mpl",
        "Mozilla Public License",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Template("reserved", "rights reserved", "All rights reserved"),
    Template(
        "unlicense",
        "public domain",
        "This is free and unencumbered software released into the public domain",
    ),
)

TEMPLATES = _STANDARD_NOTICES + tuple(
    Template(label, name, f"{prefix} {name}")
    for label, names in _LICENSE_NAMES.items()
    for name in names
    for prefix in _NOTICE_PREFIXES
)
