"""Tests for licence detection on real-world notices. The copyright holders and added clauses are fictitious."""

import random
import re
from itertools import chain

from tests.building import get_physical_plan, values
from tests.llm.samples import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    get_preserved_columns,
    make_docs_df,
    prose,
    add_colliding_columns,
)
from tidebook.llm import license_rules as known
from tidebook.llm.licenses import scan_licenses

BSD = """/* Copyright (c) 2020 Nobody Ltd. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this
 *    list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
 {}* THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS" AND ANY EXPRESS OR IMPLIED
 * WARRANTIES ARE DISCLAIMED. */"""
ADVERTISING_CLAUSE = "* All advertising materials mentioning features or use of this software must display a notice.\n"
ENDORSEMENT_CLAUSE = (
    "* No name may be used to endorse or promote products derived from this software.\n"
)
MIT_PERMISSION = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software. "
MIT_CONDITION = "The above copyright notice and this permission notice shall be included in all copies. "
MIT_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GPL_HEADER = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""
GNU_NOTICE = """
#
# This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY. See the
# GNU General Public License for more details.
#
# You should have received a copy of the GNU General Public License
# along with this program.  If not, see <https://www.gnu.org/licenses/>."""
APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND.
See the License for the specific language governing permissions and limitations under the License."""
APACHE_TEXT = """Apache License
Version 2.0, January 2004
http://www.apache.org/licenses/

TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION

1. Definitions. "Licensor" shall mean the copyright owner. """
GPL_TEXT = """GNU GENERAL PUBLIC LICENSE
Version 3, 29 June 2007

Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>
Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed.

Preamble

The GNU General Public License is a free, copyleft license for software and other kinds of works."""
MIT_TEXT = MIT_PERMISSION + MIT_CONDITION + "{}" + MIT_DISCLAIMER

NOTICES = {
    "MIT License\n\nCopyright (c) 2020 Nobody\n\n"
    + MIT_TEXT.format(""): (["MIT"], "permissive"),
    MIT_TEXT.format(
        "This license does not permit commercial use or redistribution. "
    ): ([], "unknown"),
    MIT_TEXT.format("Banks are left out. "): ([], "unknown"),
    MIT_TEXT.format("")
    + " The Software may not be used commercially.": (["MIT"], "unknown"),
    "Released under MIT. The rest is licensed under the GNU General Public License.": (
        ["MIT"],
        "unknown",
    ),
    "Released under MIT. For research purposes only.": (["MIT"], "unknown"),
    "Released under MIT. It is the only commercial port in town.": (
        ["MIT"],
        "permissive",
    ),
    "No part of this work is in the public domain.": ([], "unknown"),
    "This code isn't licensed under the MIT license.": ([], "unknown"),
    "Licensed under a proprietary agreement with MIT.": ([], "unknown"),
    "SPDX-License-Identifier: GPL-2.0+": (["GPL-2.0-or-later"], "copyleft"),
    "Released under GPLv3+.": (["GPL-3.0-or-later"], "copyleft"),
    GPL_HEADER.format("", 2) + GNU_NOTICE: (["GPL-2.0-or-later"], "copyleft"),
    APACHE_NOTICE: (["Apache-2.0"], "permissive"),
    APACHE_TEXT: (["Apache-2.0"], "permissive"),
    APACHE_TEXT + "The Work may not be sold.": (["Apache-2.0"], "unknown"),
    GPL_TEXT: (["GPL-3.0-only"], "copyleft"),
    BSD.format(""): (["BSD-2-Clause"], "permissive"),
    BSD.format(ENDORSEMENT_CLAUSE): (["BSD-3-Clause"], "permissive"),
    BSD.format(ADVERTISING_CLAUSE + ENDORSEMENT_CLAUSE): (
        ["BSD-4-Clause"],
        "permissive",
    ),
    MIT_PERMISSION + MIT_CONDITION + MIT_DISCLAIMER: (["MIT"], "permissive"),
    MIT_PERMISSION + MIT_DISCLAIMER: (["MIT-0"], "permissive"),
    MIT_CONDITION + MIT_PERMISSION: ([], "unknown"),
    MIT_PERMISSION
    + "This permission excludes banks. "
    + MIT_CONDITION: ([], "unknown"),
    GPL_HEADER.format("", 3): (["GPL-3.0-or-later"], "copyleft"),
    GPL_HEADER.format("Lesser ", 2.1): (["LGPL-2.1-or-later"], "weak_copyleft"),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "a | b |\nLicenced under the Apache Licence, Version 2.0.": (
        ["Apache-2.0"],
        "permissive",
    ),
    "It is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    "// SPDX-License-Identifier: MIT OR Apache-2.0": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "Released under the MIT License. Photos: licensed under CC BY-NC 4.0.": (
        ["CC-BY-NC-4.0", "MIT"],
        "non_commercial",
    ),
    "Text is available under CC BY-SA 3.0.": (["CC-BY-SA-3.0"], "copyleft"),
    "Released under GPLv2 or later.": (["GPL-2.0-or-later"], "copyleft"),
    "Copyright 2020 Nobody. All rights\nreserved.": (
        ["LicenseRef-All-Rights-Reserved"],
        "reserved",
    ),
    "This map is in the public domain.": (
        ["LicenseRef-Public-Domain"],
        "public_domain",
    ),
    "This file is not licensed under the MIT License.": ([], "unknown"),
    "Their essay compares the MIT License with others.": ([], "unknown"),
    "Licensed under the Apache License, Version 1.1.": ([], "unknown"),
    "The island is governed by a council mit dem Rat.": ([], "none"),
    "The novel was published under a pseudonym by MIT Press.": ([], "none"),
    "Parking is available under the bridge.": ([], "none"),
    "This file is not released under MIT.": ([], "unknown"),
    "# Distributed\n# under the terms of either ISC or MIT.": (
        ["ISC", "MIT"],
        "permissive",
    ),
    prose("plain", 50): ([], "none"),
}


def test_classifies_notices_by_sentence_sequence(spark):
    actual = values(
        scan_licenses(make_docs_df(spark, NOTICES)),
        "text",
        "licenses",
        "license_category",
    )
    assert {
        text: (licenses, category) for text, licenses, category in actual
    } == NOTICES


def reference_identifiers(sentence: str) -> list[str]:
    normalized = " ".join(
        re.findall(
            r"[a-z0-9]+(?:(?<=[0-9])\.[0-9]+)*",
            sentence.lower().replace("+", " or later"),
        )
    )
    grant = not re.search(known.NEGATED_GRANT_PATTERN, normalized) and re.search(
        f"{known.GRANT_PATTERN}(.*)", normalized
    )
    matches = [
        name
        for name, pattern in known.GRANT_SENTENCES.items()
        if grant and re.search(pattern, grant[1])
    ]
    matches += [
        name
        for name, pattern in known.TEXT_SENTENCES.items()
        if re.search(pattern, normalized)
    ]
    return matches or [
        (
            "unknown"
            if re.search(
                rf"\b(?:{known.LEGAL_KEYWORDS})|{known.NAMED_GRANT_PATTERN}", normalized
            )
            else "prose"
        )
    ]


def reference_match_end(
    steps: list[str], sentence_ids: list[str], pos: int
) -> int | None:
    """Return the exclusive end index if the rule's steps match starting at `pos`, otherwise None."""
    for step_index, step in enumerate(steps):
        while step_index and sentence_ids[pos] in known.NEUTRAL_SENTENCES:
            pos += 1
        while step == "..." and not sentence_ids[pos].startswith(
            ("$", "[", *known.BODY_TERMINATORS)
        ):
            pos += 1
        if sentence_ids[pos] == step.rstrip("?"):
            pos += step != "$"
        elif not step.endswith(("?", "...")):
            return None
    return pos


def test_random_sentence_sequences_match_reference_implementation(spark):
    rng = random.Random(4)
    mit = [part.strip(" .") for part in (MIT_PERMISSION, MIT_CONDITION, MIT_DISCLAIMER)]
    other_sentences = [
        "Released under GPLv2+",
        "It isn't released under MIT",
        "Copyright 2020 Nobody",
        "The weather is fine",
        "It may not be sold",
        "Ask about our license",
        "This map is in the public domain",
        "END OF TERMS AND CONDITIONS",
        "Photos are licensed under CC BY-NC 4.0",
        "See the GNU General Public License for more details",
    ]
    fragments = [
        mit,
        mit[:2],
        mit[::2],
        APACHE_TEXT.split("\n\n")[:2],
        *zip(mit + other_sentences),
    ]
    texts = [
        ["Copyright 2021", *chain(*rng.choices(fragments, k=rng.randint(1, 4)))]
        for _ in range(300)
    ]
    scanned_df = scan_licenses(
        make_docs_df(spark, (". ".join(sentences) for sentences in texts))
    )
    for sentences, row in zip(
        texts,
        values(
            scanned_df, "doc_id", "license_sentences", "licenses", "license_category"
        ),
    ):
        sentence_ids, matched_rules = [
            *(
                name
                for sentence in sentences
                for name in reference_identifiers(sentence)
            ),
            "$",
        ], []
        assert row[1] == [name for name in sentence_ids[:-1] if name != "prose"]
        for rule, pos in (
            (rule, pos) for rule in known.RULES for pos in range(len(sentence_ids))
        ):
            if pos < len(sentence_ids) and (
                end := reference_match_end(rule.sequence.split(), sentence_ids, pos)
            ):
                sentence_ids[pos:end], matched_rules = ["["], [*matched_rules, rule]
        unmatched_ids = set(sentence_ids) - {
            "$",
            "[",
            "prose",
            *known.NEUTRAL_SENTENCES,
        }
        categories = [rule.category for rule in matched_rules] + ["unknown"] * bool(
            unmatched_ids or not matched_rules
        )
        assert row[2:] == (
            sorted({rule.license for rule in matched_rules}),
            max(categories, key=known.CATEGORIES.index),
        )


def test_detects_grants_without_license_keyword(spark):
    verbs = [
        "Released",
        "Distributed",
        "Published",
        "Provided",
        "Available",
        "Offered",
        "You may modify it",
    ]
    grants = [
        *(f"{verb} under" for verb in verbs),
        "Governed by",
        "Subject to the terms of",
    ]
    spdx_ids = {
        "MIT": "MIT",
        "Expat": "MIT",
        "ISC": "ISC",
        "MPL 2.0": "MPL-2.0",
        "Mozilla Public 2.0": "MPL-2.0",
        "EPL-2.0": "EPL-2.0",
        "Eclipse Public v2": "EPL-2.0",
        "BSL-1.0": "BSL-1.0",
        "Boost Software 1.0": "BSL-1.0",
        "Apache v2": "Apache-2.0",
        "Apache2": "Apache-2.0",
        "GNU General Public v3": "GPL-3.0-only",
        "Lesser General Public 2.1 or later": "LGPL-2.1-or-later",
        "Affero General Public 3": "AGPL-3.0-only",
    }
    expected = {
        f"{grant} {name}.": [spdx_id]
        for grant in grants
        for name, spdx_id in spdx_ids.items()
    }
    assert (
        dict(values(scan_licenses(make_docs_df(spark, expected)), "text", "licenses"))
        == expected
    )


def test_sentence_identifiers_are_in_text_order(spark):
    (sentences,) = values(
        scan_licenses(make_docs_df(spark, [BSD.format(ENDORSEMENT_CLAUSE)])),
        "license_sentences",
    )
    clauses = [
        "bsd_permission",
        "bsd_source",
        "bsd_binary",
        "bsd_endorsement",
        "bsd_as_is",
    ]
    assert sentences == ["copyright", "rights_reserved", *clauses]


def test_scans_full_text_of_edge_case_rows_without_shuffle(spark):
    rows = [
        (doc_id, text and f"{text}\nReleased under the MIT License.", source)
        for doc_id, text, source in EDGE_CASE_ROWS
    ]
    scanned_df = scan_licenses(add_colliding_columns(documents(spark, rows)))
    assert get_preserved_columns(scanned_df) == set(COLLIDING_COLUMNS) - {"licenses"}
    assert [row.licenses for row in scanned_df.collect()] == [
        ["MIT"] if text else [] for _, text, _ in rows
    ]
    assert "Exchange" not in get_physical_plan(scanned_df)
