"""Templates and phrases used for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license notice. Similar notices share a ``family``, in which only the best match counts."""

    label: str
    family: str
    text: str


# License names that are matched as exact phrases anywhere in a text.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {}"
    " Public License as published by the Free Software Foundation"
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met"
)
# Creative Commons license names, keyed by their condition codes.
_CREATIVE_COMMONS_NAMES = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# The standard notices and opening grants of widely used public licenses.
TEMPLATES = (
    Template(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files, to deal in the Software without restriction",
    ),
    Template("mit", "mit", "under the MIT License"),
    Template("apache", "apache", "Licensed under the Apache License, Version 2.0"),
    Template("gpl", "gnu", _GNU_NOTICE.format("General")),
    Template("lgpl", "gnu", _GNU_NOTICE.format("Lesser General")),
    Template("agpl", "gnu", _GNU_NOTICE.format("Affero General")),
    Template("gpl", "gnu", "GNU General Public License"),
    Template("lgpl", "gnu", "GNU Lesser General Public License"),
    Template("agpl", "gnu", "GNU Affero General Public License"),
    Template("gfdl", "gfdl", "GNU Free Documentation License"),
    Template("bsd", "bsd", _BSD_GRANT),
    Template(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    Template("mpl", "apache", "Mozilla Public License 2.0"),
    Template("epl", "apache", "Eclipse Public License"),
    Template(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("cc0", "cc0", "CC0 1.0 Universal"),
    *(
        Template(f"cc-{code}", "commons", f"CC {code} 4.0")
        for code in _CREATIVE_COMMONS_NAMES
    ),
    *(
        Template(f"cc-{code}", "commons", f"Creative Commons {name}")
        for code, name in _CREATIVE_COMMONS_NAMES.items()
    ),
    Template("all-rights-reserved", "reserved", "All rights reserved"),
)
