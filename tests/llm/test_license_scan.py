"""Tests for license detection in notices and license texts, including false positives."""

import random
import re

from fleetloom.llm.license_rules import RULES, SENTENCES
from fleetloom.llm.license_scan import find_licenses
from fleetloom.llm.queries import license_findings
from tests.llm.corpus import EDGE_CASE_TEXTS, column, make_documents, read_sample_rows
from tests.support import final_plan

BSD_2 = """/* Copyright (c) 2020 Nobody. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
NO_ENDORSEMENT = """ * 3. Neither the name of the holder nor those of contributors may be used to
 * endorse or promote products derived from this software without permission.
"""
MIT_GRANT = "# Permission is hereby granted, free of charge, to any\n# person obtaining a copy.\n"
MIT_NOTICE = (
    "# The above copyright notice and this permission notice shall be included in it.\n"
)
GPL_HEADER = """This program is free software; you can redistribute it and/or modify it under the
terms of the GNU Lesser General Public License as published by the Free Software Foundation;
either version 2.1 of the License, or any later version."""

CASES = [
    (BSD_2, ["BSD-2-Clause"], "permissive"),
    (BSD_2 + NO_ENDORSEMENT, ["BSD-3-Clause"], "permissive"),
    (MIT_GRANT + MIT_NOTICE, ["MIT"], "permissive"),
    (MIT_NOTICE + MIT_GRANT, [], "unknown"),
    (MIT_GRANT + "No licence is given for profit. " + MIT_NOTICE, [], "unknown"),
    (GPL_HEADER, ["LGPL-2.1"], "copyleft"),
    ("// SPDX-License-Identifier: GPL-2.0-only", ["GPL-2.0"], "copyleft"),
    (
        "It is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("LICENCED UNDER CC BY-NC-SA 4.0", ["CC-BY-NC-SA-4.0"], "restricted"),
    (
        "Available under CC BY 4.0. Licensed under GPLv3.",
        ["CC-BY-4.0", "GPL-3.0"],
        "copyleft",
    ),
    ("Released under MIT\nReleased under the MIT License", ["MIT"], "permissive"),
    ("This is released under the GPL.", ["GPL"], "copyleft"),
    ("This code is governed by the GPL v3.", ["GPL-3.0"], "copyleft"),
    ("Content subject to CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    ("You may modify it under the terms of the GNU GPL.", ["GPL"], "copyleft"),
    ("Like it or not. Modify it under the GPL.", ["GPL"], "copyleft"),
    ("Prices are subject to change. The town is governed by a council.", [], "none"),
    ("All rights reserved.", ["All-Rights-Reserved"], "proprietary"),
    ("Released under the ISC license. All rights reserved.", ["ISC"], "permissive"),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("They studied at MIT, under Mitchell.", [], "none"),
    (
        "A word. " * 200_000 + "Placed in the public domain",
        ["Public-Domain"],
        "public_domain",
    ),
    *((text, [], "none") for text in EDGE_CASE_TEXTS),
]


def test_identifies_licenses_from_sentence_sequences(spark):
    texts, licenses, categories = map(list, zip(*CASES))
    result_df = find_licenses(make_documents(spark, texts, licenses="old")).cache()
    assert column(result_df, "licenses") == licenses
    assert column(result_df, "license_category") == categories
    expected_sentences = [
        "copyright",
        "rights_reserved",
        "bsd_grant",
        "bsd_source",
        "bsd_binary",
    ]
    assert column(result_df, "license_sentences")[0] == expected_sentences


def _generate_matching_text(pattern, rng):
    """Generate text that matches the regex pattern, choosing among alternatives at random."""

    def choose_alternative(match):
        return rng.choice(match[1].split("|") + [""] * len(match[2]))

    text = re.sub(r"\(\?<!.*?\)|\.\{0,\d+\}", "", f"(?:{pattern})")
    text = re.sub(
        r"\[(\d).*?\](?:\{(\d)\})?", lambda match: match[1] * int(match[2] or 1), text
    )
    text = re.sub(r"([\w ])\?", r"(?:\1)?", text)
    num_replaced = 1
    while num_replaced:
        text, num_replaced = re.subn(r"\(\?:([^()]*)\)(\??)", choose_alternative, text)
    return text


def test_detects_each_known_sentence_in_isolation(spark):
    rng = random.Random(1)
    names_by_text = {
        _generate_matching_text(pattern, rng): [name]
        for name, pattern in SENTENCES.items()
        for _ in range(40)
    }
    result_df = find_licenses(make_documents(spark, names_by_text))
    assert column(result_df, "license_sentences") == list(names_by_text.values())


def test_rules_use_only_known_sentences():
    assert {
        name.rstrip("?") for rule in RULES for name in rule.sentences.split()
    } <= set(SENTENCES)


def test_empty_input_returns_empty_result(spark):
    assert find_licenses(make_documents(spark, [])).isEmpty()


def test_job_detects_notices_without_python_udfs_or_shuffle(spark, sample_dir):
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": "All-Rights-Reserved",
    }
    result_df = license_findings(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", final_plan(result_df))
    licenses_by_id = {
        row.doc_id: set(row.licenses.split(",")) - {""} for row in result_df.collect()
    }
    assert licenses_by_id == {
        doc["doc_id"]: {
            name for notice, name in notices.items() if notice in doc["text"]
        }
        for doc in read_sample_rows(sample_dir, "documents")
    }
