import textwrap

from linegate.llm import licences

DOCS = "doc_id long, text string, family string"
PROSE = "The rest of this text is about the weather.\nIt was released in June, under a grey sky.\nWe have the license to dream."


def found(spark, rows):
    df = spark.createDataFrame([(*r, "clash") for r in rows], DOCS)
    return sorted((r.doc_id, r.paragraph, r.family) for r in licences.scan(df).collect())


def test_names_the_family_of_notices(spark):
    rows = [
        (1, f"{PROSE}\nReleased under the MIT License."),
        (2, "Copyright 2020 the authors. LICENSED under the Apache License, version 2.0!\n" + PROSE),
        (3, "Licensed under CC BY-NC 4.0.\n\nThis work is licensed under the GNU General Public License, version 3."),
        (4, "This work is licensed under the terms of the publisher agreement."),
        (5, PROSE), (6, None), (7, ""), (8, "word " * 20_000), (9, "\n\n"), (1, "Released under the MIT License."),
    ]
    assert found(spark, rows) == [
        (1, 0, "MIT"), (1, 3, "MIT"), (2, 0, "Apache-2.0"), (3, 0, "CC-BY-NC"), (3, 2, "GPL"), (4, 0, "unknown"),
    ]


def test_names_licences_in_other_wordings(spark):
    # Made-up notices; none is a sentence that the classifier learns from.
    notices = {
        "// SPDX-License-Identifier: MIT": "MIT",
        "# SPDX-License-Identifier: GPL-3.0-only": "GPL",
        " * SPDX-License-Identifier: BSD-3-Clause */": "BSD",
        "SPDX-License-Identifier: Foo-9.9": "unknown",
        '"license": "MIT",': "MIT",
        "Photos: CC0 1.0 Universal": "CC0",
        "Everything here is GPLv3, folks.": "GPL",
        "Code: MIT licensed. Pictures: ask us.": "MIT",
        "Everything here may be reused under CC BY-NC-SA 4.0, with thanks.": "CC-BY-NC-SA",
        "See https://creativecommons.org/licenses/by/4.0/ for what you may do": "CC-BY",
        "You may copy this package under the terms of the Eclipse Public License v2.0": "EPL",
        "Released under the Acme License.": "unknown",
    }
    prose = [
        "She works at MIT on free software for the general public.", "Prices increased by 4.0 percent in May.",
        "He got his driving license in 1999 and lost it.", "The terms of the deal are available in the file.",
    ]
    rows = list(enumerate([*notices, *prose]))
    assert found(spark, rows) == [(n, 0, family) for n, family in enumerate(notices.values())]


def test_notices_in_documents_are_found_whole(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    stated = docs.selectExpr("doc_id", "explode(split(text, '\n')) line").where("line rlike '(?i)licen[sc]e'").count()
    scanned = licences.scan(docs)
    assert scanned.count() == stated and scanned.where("family = 'unknown'").count() == 0


def test_empty_table(spark):
    assert found(spark, []) == []


#: The usual openings of licence texts and of notices at the head of source files.
OPENINGS = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software.",
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
    "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
    "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
    '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    "GPL": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
    "version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice.",
}


def test_openings_are_named_however_lines_break(spark):
    rows, expected = [], []
    for family, text in OPENINGS.items():
        for width, sign in ((10_000, ""), (70, ""), (60, "# "), (50, " * "), (30, "// ")):
            lines = "\n".join(sign + line for line in textwrap.wrap(text, width, break_long_words=False))
            expected.append((len(rows), family))
            rows.append((len(rows), f"{PROSE}\n{lines}\n{PROSE}"))
    rows.append((len(rows), "This work is licensed under the GNU\nGeneral Public License, version 3."))
    notices = found(spark, rows)
    assert [(doc_id, family) for doc_id, _, family in notices] == [*expected, (len(expected), "GPL")]
    assert all(line >= 3 for _, line, _ in notices[:-1]) and notices[-1][1] == 0


def test_a_notice_is_given_as_it_stands(spark):
    text = "Fine weather today.\n\n-- Released under the\n-- MIT License.\n\nMore about the weather."
    row = licences.scan(spark.createDataFrame([(1, text, None)], DOCS)).first()
    assert (row.paragraph, row.notice) == (2, "Released under the\n-- MIT License.")
