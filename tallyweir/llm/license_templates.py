"""Key phrases for detecting the notices and full texts of well-known licences."""

from typing import NamedTuple


class Template(NamedTuple):
    """A file gets ``label`` if it contains every ``mandatory`` phrase; ``supporting`` phrases only raise its score."""

    label: str
    mandatory: tuple[str, ...]
    supporting: tuple[str, ...] = ()


# Names that are sufficient on their own to identify a licence family.
FAMILY_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

GNU_NOTICE = ("free software foundation", "without any warranty")
BSD_GRANT = (
    "redistribution and use in source and binary forms",
    "must retain the above copyright notice",
)

TEMPLATES = (
    *(
        Template(label, (name,), ("licensed under",))
        for name, label in FAMILY_NAMES.items()
    ),
    Template("gpl-2.0", ("gnu general public license version 2",), GNU_NOTICE),
    Template(
        "gpl-2.0",
        ("gnu general public license", "either version 2 of the license"),
        GNU_NOTICE,
    ),
    Template("gpl-2.0", ("spdx license identifier gpl 2 0",)),
    Template("gpl-3.0", ("gnu general public license version 3",), GNU_NOTICE),
    Template(
        "gpl-3.0",
        ("gnu general public license", "either version 3 of the license"),
        GNU_NOTICE,
    ),
    Template("gpl-3.0", ("spdx license identifier gpl 3 0",)),
    Template("lgpl", ("gnu lesser general public license",), GNU_NOTICE),
    Template("agpl", ("gnu affero general public license",), GNU_NOTICE),
    Template(
        "apache-2.0",
        ("apache license version 2 0",),
        ("you may not use this file except in compliance",),
    ),
    Template("apache-2.0", ("spdx license identifier apache 2 0",)),
    Template(
        "mit",
        (
            "permission is hereby granted free of charge",
            "this permission notice shall be included",
        ),
        ("without warranty of any kind",),
    ),
    Template("mit", ("spdx license identifier mit",)),
    Template("bsd", BSD_GRANT, ("provided by the copyright holders and contributors",)),
    Template("bsd-3-clause", (*BSD_GRANT, "to endorse or promote products")),
    Template(
        "isc",
        (
            "distribute this software for any purpose with or without fee is hereby granted",
        ),
    ),
    Template(
        "mpl",
        ("mozilla public license",),
        ("this source code form is subject to the terms",),
    ),
    Template("cc-by", ("creative commons attribution",), ("licensed under",)),
    Template("cc-by-sa", ("cc by sa",), ("licensed under",)),
    Template("cc-by-nc", ("cc by nc",), ("licensed under",)),
    Template("cc-by-nd", ("cc by nd",), ("licensed under",)),
    Template("cc0", ("cc0 1 0",), ("public domain",)),
    Template(
        "unlicense", ("free and unencumbered software released into the public domain",)
    ),
    Template("all-rights-reserved", ("all rights reserved",), ("copyright c",)),
)
