"""Licences by sentence rules: whole texts with wrapped lines, references, and rule order."""

from __future__ import annotations

import textwrap

from citeweave.llm import licences


def found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r for r in licences.find_licences(docs).collect()}


def quoted(*names, marks=("",)):
    sentences = [licences.SENTENCES[name][0] for name in names]
    return "\n".join("\n".join(textwrap.wrap(marks[i % len(marks)] + s, 400)) for i, s in enumerate(sentences))


def test_rules_use_up_sentences(spark):
    bsd3 = quoted("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement", marks=("", "1. ", "2. ", "3. "))
    bsd2 = quoted("bsd-grant", "bsd-source", "bsd-binary")
    got = found(spark, [
        bsd3, bsd2, quoted("mit-grant", "mit-notice", "mit-warranty"), "Some prose\nReleased under the MIT License.\nMore prose, the end.",
        quoted("bsd-source"), "No licence here.", None, "", "Licensed   under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0.",
        bsd3 + "\n" + bsd2,
    ])
    assert {i: r.licences for i, r in got.items()} == {
        0: ["BSD-3-Clause"], 1: ["BSD-2-Clause"], 2: ["MIT"], 3: ["MIT"], 4: [], 8: ["Apache-2.0", "CC-BY-NC-4.0"], 9: ["BSD-3-Clause", "BSD-2-Clause"],
    }
    assert got[4].sentences == ["bsd-source"]


def test_every_known_sentence_is_found_by_itself(spark):
    forms = [(name, form) for name, all_forms in licences.SENTENCES.items() for form in all_forms]
    got = found(spark, [form for _, form in forms])
    assert [got[i].sentences for i in range(len(forms))] == [[name] for name, _ in forms]


def test_documents(spark, medium_dir, odd_documents, no_documents):
    lines = {"Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Released under the MIT License.": "MIT", "All rights reserved.": "All-rights-reserved"}
    got = {r.doc_id: r.licences for r in licences.document_licences(spark, medium_dir).collect()}
    for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect():
        for line, name in lines.items():
            assert (line in (r.text or "").split("\n")) == (name in got.get(r.doc_id, []))
    assert licences.find_licences(odd_documents).isEmpty() and licences.find_licences(no_documents).isEmpty()


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""


def test_notices_in_block_comments(spark):
    blocks = ["int a;\n/*\n" + "".join(f" * {line}".rstrip() + "\n" for line in text.split("\n")) + " */\nint b;" for text in (MIT, APACHE, GPL)]
    got = found(spark, [*blocks, "* released under the MIT License\n* more"])
    assert {i: r.licences for i, r in got.items()} == {0: ["MIT"], 1: ["Apache-2.0"], 2: ["GPL-3.0-or-later"], 3: ["MIT"]}
    assert got[1].sentences == ["apache-2-reference", "apache-2-compliance", "apache-2-warranty"]


def test_notices_of_other_common_licences(spark):
    gnu = "This is free software; you can redistribute it and/or modify\nit under the terms of the GNU {}General Public License as published by\nthe Free Software Foundation; either version {} of the License, or\n(at your option) any later version."
    notices = {
        "GPL-2.0-or-later": gnu.format("", "2"),
        "LGPL-2.1-or-later": gnu.format("Lesser ", "2.1").replace("Public License", "Public\nLicense"),
        "LGPL-3.0-or-later": gnu.format("Lesser ", "3").replace("Foundation;", "Foundation,"),
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.",
        "CC0-1.0": "To the extent possible under law, the author(s) have dedicated all copyright\nand related and neighboring rights to this software to the public domain\nworldwide.",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
    }
    got = found(spark, list(notices.values()))
    assert [got[i].licences if i in got else [] for i in range(len(notices))] == [[name] for name in notices]
