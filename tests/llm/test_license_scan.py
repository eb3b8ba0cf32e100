from panelrank.llm.license_scan import scan_licenses


def test_own_notice_wins_over_the_nearest_licence_file(spark):
    rows = [
        (1, "a/LICENSE", "Released under the MIT License."),
        (2, "a/b/x.txt", "plain words only"),
        (3, "a/b/c/COPYING.md", "Hello there.\nThis work is licensed under the GNU General Public License, version 3."),
        (4, "a/b/c/d/y.txt", "nothing"),
        (5, "a/b/c/z.txt", "# Licensed under the apache license, version 2.0. And more text follows here"),
        (6, "q/x.txt", "no licence above this file"),
        (7, "a/b/LICENSE", "all rights reserved by nobody"),
        (8, None, None), (9, "top.txt", ""), (10, "ab/x", "the license of a driver, under the sun"),
    ]
    files = spark.createDataFrame([(*r, 1) for r in rows], "file_id long, path string, text string, license int")
    got = {r.file_id: (r.license, r.inherited_from) for r in scan_licenses(files).collect()}
    assert got == {
        1: ("MIT", None), 2: ("unknown", "a/b"), 3: ("GPL-3.0", None), 4: ("GPL-3.0", "a/b/c"), 5: ("Apache-2.0", None),
        6: (None, None), 7: ("unknown", "a/b"), 8: (None, None), 9: (None, None), 10: (None, None),
    }
    assert scan_licenses(files.limit(0)).count() == 0


GPL_HEADER = """/*
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU{} General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful.
 */
int main() {{ return 0; }}"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice.
"""
NO_ENDORSEMENT = """3. Neither the name of Example Inc. nor the names of its contributors may be
used to endorse or promote products derived from this software without
specific prior written permission.
"""


def test_headers_that_run_over_several_lines(spark):
    rows = [
        ("GPL-3.0", GPL_HEADER.format("")), ("AGPL-3.0", GPL_HEADER.format(" Affero")), ("LGPL-3.0", GPL_HEADER.format(" Lesser")),
        ("BSD-2-Clause", BSD), ("BSD-3-Clause", BSD + NO_ENDORSEMENT),
        ("Apache-2.0", "# Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this file except in\n# compliance with the License."),
        (None, "This program is free for all users of the library, and the terms are in the contract."),
    ]
    plain = [(100 + i, "a/x", f"note {i}: the software of this library is in use, for any purpose") for i in range(40)]
    files = spark.createDataFrame([(i, "a/x", text) for i, (_, text) in enumerate(rows)] + plain, "file_id long, path string, text string")
    got = {r.file_id: r.license for r in scan_licenses(files).collect()}
    assert [got[i] for i in range(len(rows))] == [name for name, _ in rows]
    assert not any(got[i] for i, *_ in plain)
