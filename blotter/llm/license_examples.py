"""License templates and rule-based generation of labelled training paragraphs."""

from __future__ import annotations

import random
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from blotter.llm.expressions import create_text_table
from blotter.llm.licenses import NO_LICENSE, UNKNOWN

# Common names and SPDX identifiers for each license family.
LICENSE_NAMES = {
    "agpl": ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"),
    "apache": (
        "Apache License, Version 2.0",
        "Apache License",
        "Apache-2.0",
        "Apache Software License",
    ),
    "bsd": ("BSD License", "BSD-3-Clause", "BSD-2-Clause", "BSD-style license"),
    "cc-by": (
        "Creative Commons Attribution 4.0 International License",
        "Creative Commons Attribution License",
        "Creative Commons Attribution 3.0",
        "CC BY 4.0",
        "CC BY 3.0",
    ),
    "cc-by-nc": (
        "Creative Commons Attribution-NonCommercial",
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 3.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "cc-by-nd": (
        "Creative Commons Attribution-NoDerivatives",
        "Attribution-NoDerivs",
        "CC BY-ND",
        "CC BY-ND 4.0",
    ),
    "cc-by-sa": (
        "Creative Commons Attribution-ShareAlike",
        "Attribution-Share Alike",
        "CC BY-SA",
        "CC BY-SA 4.0",
    ),
    "gpl": (
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ),
    "isc": ("ISC License",),
    "lgpl": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
        "LGPLv3",
    ),
    "mit": ("MIT License", "MIT/X11 license", "Expat License", "MIT-style license"),
    "mpl": ("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"),
    "public-domain": ("CC0 1.0", "CC0", "Creative Commons Zero", "Unlicense"),
}

# Standard sentences from each family's license text or recommended notice.
LICENSE_NOTICES = {
    "apache": (
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "SPDX-License-Identifier: ISC",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
        "SPDX-License-Identifier: MIT",
        "License: MIT",
    ),
    "proprietary": (
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "Released into the public domain.",
        "Dedicated to the public domain.",
        "This work is in the public domain.",
    ),
}

# Licenses outside the families above, used as training examples for the unknown class.
OTHER_LICENSE_NAMES = (
    "Artistic License 2.0",
    "Boost Software License",
    "Common Development and Distribution License",
    "Eclipse Public License",
    "European Union Public Licence",
    "GNU Free Documentation License",
    "Microsoft Public License",
    "Open Database License",
    "Open Font License, Version 1.1",
    "Open Government Licence",
    "Python Software Foundation License",
    "zlib License",
)

# Notice templates with a placeholder for the license name.
NOTICE_TEMPLATES = (
    "{}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "This project is licensed under the terms of the {}.",
    "Distributed under the {}. See the LICENSE file for details.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by the {} that can be found in the LICENSE file.",
    "This Source Code Form is subject to the terms of the {}.",
    "You should have received a copy of the {} along with this program.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published "
    "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
)

# Synthetic sentences that use license vocabulary without granting a license.
HARD_NEGATIVES = (
    "She renewed her driving license at the town hall on Monday.",
    "The bar lost its liquor licence after the inspection.",
    "He is a licensed electrician and has worked under the same firm for years.",
    "A fishing license is required for anyone over the age of sixteen.",
    "The museum is open to the general public free of charge.",
    "She studied physics at MIT before moving abroad.",
    "Er fährt mit dem Zug und sie kommt mit der Bahn.",
    "The Apache lived in the mountains of the southwest.",
    "Restart the Apache web server after you modify this file.",
    "The prisoner was released under the terms of the treaty.",
    "The album was released under a different name.",
    "All seats are reserved, and the rights of passengers are printed on the ticket.",
    "Version 2.0 of the software is available, and version 3 is planned.",
    "The gnu is a large antelope.",
    "The House of Commons debated funding for the creative industries.",
    "Please cc me on the reply and send a copy by post.",
    "You need permission from the owner to use this path.",
    "The library has a public reading room.",
    "Mozilla published a new version of its browser.",
    "This work is the result of a project at the foundation.",
    "The source code of the program is distributed over several files.",
    "See the documentation for details; conditions may apply.",
    "The domain name is registered to a public school.",
)

# Common English, German, French and Spanish words, used to generate filler text around notices.
COMMON_WORDS = """
    the of and to a in is it that was for on are as with at be this from or by an not all you may can any its has
    der die das und ist mit von den zu ein eine nicht für sich des dem als
    le la les de et un une du en est pour que qui dans par sur avec au
    el los las y del se con para por es no lo una todos
""".split()


def templates() -> dict[str, tuple[str, ...]]:
    """Return the reference names and notices used to confirm each license family."""
    return {
        family: LICENSE_NAMES.get(family, ()) + LICENSE_NOTICES.get(family, ())
        for family in sorted(LICENSE_NAMES | LICENSE_NOTICES)
    }


def generate_example_paragraphs(seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``(text, family)`` rows: known and unknown license notices, with or without context, and negatives."""
    rng = random.Random(seed)

    def make_pseudoword() -> str:
        return "".join(
            rng.choice("bcdfghklmnprstvz") + rng.choice("aeiou")
            for _ in range(rng.randint(3, 4))
        )

    def make_filler() -> str:
        words = (
            rng.choice(COMMON_WORDS) if rng.random() < 0.5 else make_pseudoword()
            for _ in range(2 ** rng.randrange(8))
        )
        return " ".join(words).capitalize() + "."

    def add_random_context(notice: str) -> str:
        copyright_line = (
            f"Copyright (c) {rng.randrange(1990, 2030)} {make_pseudoword().title()}."
        )
        return rng.choice(
            [
                notice,
                notice,
                f"{copyright_line} {notice}",
                f"{make_filler()} {notice}",
                f"{notice} {make_filler()}",
            ]
        )

    names_by_family = LICENSE_NAMES | {UNKNOWN: OTHER_LICENSE_NAMES}
    notices = [
        (template.format(name), family)
        for family in names_by_family
        for template, name in product(NOTICE_TEMPLATES, names_by_family[family])
    ]
    notices += [
        (template.format(f"{make_pseudoword()} {suffix}"), UNKNOWN)
        for template in NOTICE_TEMPLATES[1:]
        for suffix in ("", "License") * 4
    ]
    notices += [
        (notice, family)
        for family in LICENSE_NOTICES
        for notice in LICENSE_NOTICES[family] * 8
    ]
    # "All rights reserved" often precedes an open license, in which case the text is not proprietary.
    notices += [
        (f"All rights reserved. {notice}", family)
        for notice, family in rng.sample(notices, 40)
    ]
    negatives = (
        [make_filler() for _ in range(300)]
        + [f"{make_filler()} {hard_negative}" for hard_negative in HARD_NEGATIVES * 4]
        + list(HARD_NEGATIVES)
    )
    # A single word from a notice does not imply a license, so embed each one in filler as a negative example.
    notice_words = " ".join(NOTICE_TEMPLATES[3:]).replace("{}", "license").split()
    negatives += [
        f"{make_filler()} {rng.choice(['a', 'the', ''])} {word} {make_filler()}"
        for word in notice_words
    ]
    return [(add_random_context(notice), family) for notice, family in notices] + [
        (text, NO_LICENSE) for text in negatives
    ]


def create_labelled_paragraphs(spark: SparkSession) -> DataFrame:
    """Return the rows from ``generate_example_paragraphs`` as a DataFrame for ``train_license_model``."""
    return create_text_table(spark, ("text", "family"), generate_example_paragraphs())
