"""Tests for license detection. The notices quote public license texts with fictional copyright holders."""

import pytest

from scorewarden.llm import queries
from scorewarden.llm.__main__ import main
from scorewarden.llm.license_rules import LICENSE_RULES, SENTENCE_PATTERNS
from scorewarden.llm.licenses import scan_licenses
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    assert_native_plan,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_data_dir,
    index_by_key,
    collect_rows,
    read_table_rows,
)

BSD_HEADER = """/*
 * Copyright (c) 2020 Example Works. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * - Redistributions of source code must retain the above copyright notice,
 *   this list of conditions and the following disclaimer.
 * - Redistributions in binary form must reproduce the above copyright notice.
 * {}
 * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS".
 */"""
BSD_ENDORSEMENT_CLAUSE = """Neither the name of the holder nor the names of its contributors may be used to endorse or promote
 * products derived from this software without specific prior written permission."""
GNU_HEADER_TEMPLATE = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""
MIT_PERMISSION = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies."

LICENSE_CASES = {
    BSD_HEADER.format(BSD_ENDORSEMENT_CLAUSE): (["BSD-3-Clause"], "permissive"),
    BSD_HEADER.format(""): (["BSD-2-Clause"], "permissive"),
    BSD_HEADER.format("No permission is given for use on Sundays."): (
        ["LicenseRef-All-Rights-Reserved"],
        "proprietary",
    ),
    GNU_HEADER_TEMPLATE.format("", "3"): (["GPL-3.0-or-later"], "copyleft"),
    GNU_HEADER_TEMPLATE.format("Lesser ", "2.1"): (["LGPL-2.1-or-later"], "copyleft"),
    f"{MIT_PERMISSION}\n\n{MIT_NOTICE}": (["MIT"], "permissive"),
    f"{MIT_NOTICE}\n\n{MIT_PERMISSION}": ([], "unstated"),
    "// SPDX-License-Identifier: GPL-2.0-only\nint main() {}": (
        ["GPL-2.0-only"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: AGPL-3.0+": (["AGPL-3.0-or-later"], "copyleft"),
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Available under a Creative Commons Attribution-ShareAlike 3.0 licence": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "RELEASED  UNDER THE\nMIT LICENCE! Licensed under CC BY-NC-ND 4.0. Released under the MIT License.": (
        ["MIT", "CC-BY-NC-ND-4.0"],
        "non_commercial",
    ),
    "This file is not licensed under the Apache License, Version 2.0.": (
        [],
        "unstated",
    ),
    "They studied at MIT and lost their driving license under a bridge.": (
        [],
        "unstated",
    ),
}
INJECTED_LICENSE_NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


@pytest.fixture(scope="module")
def scanned(spark):
    return index_by_key(
        scan_licenses(documents(spark, enumerate(LICENSE_CASES))), "text"
    )


@pytest.mark.parametrize("text", LICENSE_CASES, ids=range(len(LICENSE_CASES)))
def test_rules_detect_licenses_by_sentence_sequence(scanned, text):
    assert (scanned[text]["licenses"], scanned[text]["usage"]) == LICENSE_CASES[text]


def test_sentence_ids_include_known_and_unknown_sentences(scanned):
    assert scanned[BSD_HEADER.format("No permission is given for use on Sundays.")][
        "sentence_ids"
    ] == [
        *(
            "copyright",
            "rights_reserved",
            "bsd_permission",
            "bsd_source",
            "bsd_binary",
            "unknown",
            "no_warranty",
        )
    ]


def test_rules_reference_only_defined_sentence_patterns():
    assert {
        name.rstrip("?") for rule in LICENSE_RULES for name in rule.sentences.split()
    } <= SENTENCE_PATTERNS.keys()


def test_corpus_licenses_match_injected_notices(spark):
    data_dir = get_data_dir("sf0.01")
    result_df = queries.scan_licenses(spark, data_dir)
    assert_native_plan(result_df)
    actual = index_by_key(result_df, "doc_id")
    for row in read_table_rows(data_dir, "documents"):
        assert set(actual[row["doc_id"]]["licenses"]) == {
            license_id
            for notice, license_id in INJECTED_LICENSE_NOTICES.items()
            if notice in row["text"]
        }


def test_cli_writes_scan_results(spark, tmp_path):
    data_dir = get_data_dir("sf0.001")
    main(
        [
            "scan_licenses",
            "--data",
            data_dir,
            "--output",
            str(tmp_path / "licenses.parquet"),
        ]
    )
    assert_same_rows(
        queries.scan_licenses(spark, data_dir),
        read_table_rows(str(tmp_path), "licenses"),
    )


def test_handles_edge_case_rows(spark):
    long_text = (
        generate_text("north", 200_000, 1)
        + "." * 100_000
        + " " * 100_000
        + "\nReleased under the MIT License."
    )
    docs = documents(
        spark, [(None, text) for text in (*EDGE_CASE_TEXTS, long_text, long_text)]
    )
    actual = collect_rows(scan_licenses(with_conflicting_columns(docs)))
    assert [row["licenses"] for row in actual] == [[]] * len(EDGE_CASE_TEXTS) + [
        ["MIT"]
    ] * 2
    assert (actual[0]["usage"], actual[0]["sentence_ids"]) == ("unstated", [])
    assert {
        row[name] for row in actual for name in CONFLICTING_COLUMNS if name != "usage"
    } == {"kept"}
    assert scan_licenses(documents(spark, [])).collect() == []
