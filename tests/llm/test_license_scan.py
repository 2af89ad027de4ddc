"""Notices are found wherever they stand, and near misses are not."""

from __future__ import annotations

from toponym.llm import license_scan
from toponym.llm.license_templates import TEMPLATES


def notices(spark, texts):
    documents = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, license string").repartition(3)
    return {(r.doc_id, r.license): (r.containment, r.word) for r in license_scan.scan_licenses(documents).collect()}


def test_every_template_at_many_places(spark):
    texts, expected = [], set()
    for name, wordings in TEMPLATES.items():
        for wording in wordings:
            for before in (0, 3, 29, 64, 1000):
                expected.add((len(texts), name))
                texts.append(" ".join(f"w{k}" for k in range(before)) + " " + wording.upper() + ", and\nso on" * (before % 4))
    found = notices(spark, texts)
    assert expected <= set(found)
    assert all(found[key][0] == 1.0 for key in expected)


def test_texts_without_notices(spark):
    texts = [None, "", "the license", "Released under the new management. " * 50, "Permission is hereby denied to any person obtaining a copy", "under the " * 100_000]
    assert notices(spark, texts) == {}
    assert notices(spark, []) == {}


def test_usual_short_wordings(spark):
    texts = {
        "This project is licensed under the MIT License": {"MIT"},
        "// SPDX-License-Identifier: MIT\nint main": {"MIT"},
        "Code is available under the Apache License 2.0": {"Apache-2.0"},
        "# SPDX-License-Identifier: GPL-3.0-or-later": {"GPL"},
        "This library is covered by the GNU Lesser General Public License v3": {"LGPL"},
        "Distributed under the BSD 3-Clause License, see the file": {"BSD"},
        "All texts are published under CC BY-SA 4.0 unless noted": {"CC-BY-SA-4.0"},
        "SPDX-License-Identifier: CC-BY-4.0": {"CC-BY-4.0"},
        "You may use it under the Mozilla Public License, version 2.0": {"MPL-2.0"},
        "The driver needs a license under the law of the land": set(),
    }
    found = notices(spark, list(texts))
    assert [{name for row, name in found if row == k} for k in range(len(texts))] == list(texts.values())


def test_place_and_edits(spark):
    text = "Intro words. Redistribution and use in source and binary forms, with or without changes, are permitted provided that the following conditions are met: x"
    (containment, word), = (v for k, v in notices(spark, [text]).items() if k[1] == "BSD")
    assert 0.8 <= containment < 1 and word == 2
