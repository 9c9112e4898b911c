"""Common licence notices by family, the templates that scans compare paragraphs with."""

import re

# Wordings that projects put into their files, after the licences' own instructions.
FULL_NOTICES: dict[str, tuple[str, ...]] = {
    "mit": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction.",
    ),
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an AS IS BASIS, without warranties or conditions of any kind.",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
    ),
    "lgpl": (
        "This library is licensed under the GNU Lesser General Public License.",
        "This library is free software; you can redistribute it under the terms of the GNU Lesser General Public License.",
    ),
    "bsd": (
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met.",
    ),
    "mpl-2.0": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and dedicated this work to the public "
        "domain under CC0.",
    ),
}

# Sentences that use the same words without granting a licence.
OTHER_LEGAL_WORDS = (
    "Copyright by the authors. All rights reserved.", "You need a licence to drive a car in this country.",
    "The warranty covers parts for two years.", "Please ask for permission before you enter.",
    "The restaurant lost its license last year.", "No warranty claims are accepted after this date.",
    "See the license file for details.", "The public library is open until six.",
    "Free software was handed out at the fair.", "He redistributed the leaflets without permission.",
)

# Short names of each family's licences, and how files refer to a licence by its name.
NAMES: dict[str, tuple[str, ...]] = {
    "mit": ("MIT",),
    "apache-2.0": ("Apache-2.0", "Apache"),
    "gpl": ("GPLv2", "GPLv3", "GPL-2.0", "GPL-3.0", "GPL-3.0-or-later", "GNU GPL"),
    "lgpl": ("LGPLv2.1", "LGPLv3", "LGPL-2.1", "LGPL-3.0", "GNU LGPL"),
    "bsd": ("BSD", "BSD-2-Clause", "BSD-3-Clause"),
    "mpl-2.0": ("MPL-2.0", "MPLv2"),
    "cc-by": ("CC BY 4.0", "CC BY 3.0"),
    "cc-by-sa": ("CC BY-SA 4.0", "CC BY-SA 3.0"),
    "cc-by-nc": ("CC BY-NC 4.0", "CC BY-NC 3.0"),
    "public-domain": ("CC0", "CC0 1.0", "CC0-1.0", "Unlicense"),
}
REFERENCES = (
    "SPDX-License-Identifier: {}", "License: {}", "{} License", "Licensed under {}", "Licensed under the {} license.",
    "Released under the {} license.", "This file is distributed under the {} license.",
)
# Sentences that name a licence without granting it.
MENTIONS = ("The {} license is popular.", "We discussed {} and other licenses.", "I prefer {} for small projects.")


def _references(names: tuple[str, ...]) -> tuple[str, ...]:
    """Every reference to these names; a name with a number, such as GPLv3, also stands alone."""
    return tuple(form.format(name) for name in names
                 for form in (*REFERENCES, *(["{}"] if re.search("[0-9]", name) else [])))


NOTICES = {family: (*notices, *_references(NAMES[family])) for family, notices in FULL_NOTICES.items()}


def refusals(family: str) -> list[str]:
    """What resembles a family's notices but grants nothing: their negations, and mentions of its names."""
    denied = [re.sub(r"\b(licensed|released|distributed)\b", r"not \1", notice, count=1, flags=re.IGNORECASE)
              for notice in NOTICES[family]]
    return [d for d, notice in zip(denied, NOTICES[family], strict=True) if d != notice] + [
        mention.format(name) for name in NAMES[family] for mention in MENTIONS]
