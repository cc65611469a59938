"""Licence recognition by sentences.

The sentences of a text are normalised (lower case, punctuation and line breaks
folded) and looked up among known licence sentences.  What remains of the text is
the sequence of the identifiers found, in which ordered rules look for licences:
longer rules come first, and the identifiers that a rule has matched are used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.sources.tables import read_table

# Known licence sentences, by identifier.
SENTENCES = {
    "all-rights-reserved": ["All rights reserved."],
    "apache-2-reference": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License");',
    ],
    "apache-2-compliance": ["you may not use this file except in compliance with the License."],
    "apache-2-warranty": [
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.'
    ],
    "mit-reference": ["Released under the MIT License.", "Licensed under the MIT License.", "This project is licensed under the MIT License."],
    "mit-grant": [
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'
    ],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "mit-warranty": [
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.'
    ],
    "bsd-grant": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    ],
    "bsd-source": [
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    ],
    "bsd-binary": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
    ],
    "bsd-endorsement": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    ],
    "gpl-3-reference": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
    ],
    "gpl-redistribution": [
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ],
    "gpl-warranty": [
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;"
    ],
    "gpl-terms": [
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation;"
    ],
    "gpl-2-only": [
        "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."
    ],
    "lgpl-terms": [
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation;"
    ],
    "lgpl-3-redistribution": [
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ],
    "version-2-or-later": ["either version 2 of the License, or (at your option) any later version."],
    "version-2.1-or-later": ["either version 2.1 of the License, or (at your option) any later version."],
    "mpl-2-reference": ["This Source Code Form is subject to the terms of the Mozilla Public License, v."],
    "isc-grant": [
        f"Permission to use, copy, modify, {conjunction} distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
        for conjunction in ("and/or", "and")
    ],
    "cc0-dedication": [
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide."
    ],
    "unlicense-dedication": ["This is free and unencumbered software released into the public domain."],
    "cc-by-reference": ["Licensed under CC BY 4.0."],
    "cc-by-sa-reference": ["Licensed under CC BY-SA 4.0."],
    "cc-by-nc-reference": ["Licensed under CC BY-NC 4.0."],
}

# Licences and the sentence sequences that stand for them, in the order in which they are tried.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice", "mit-warranty"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("Apache-2.0", ["apache-2-reference", "apache-2-compliance", "apache-2-warranty"]),
    ("GPL-3.0-or-later", ["gpl-redistribution", "gpl-warranty"]),
    ("GPL-3.0-or-later", ["gpl-redistribution"]),
    ("GPL-2.0-or-later", ["gpl-terms", "version-2-or-later"]),
    ("GPL-2.0-only", ["gpl-2-only"]),
    ("LGPL-2.1-or-later", ["lgpl-terms", "version-2.1-or-later"]),
    ("LGPL-3.0-or-later", ["lgpl-3-redistribution"]),
    ("MPL-2.0", ["mpl-2-reference"]),
    ("ISC", ["isc-grant"]),
    ("CC0-1.0", ["cc0-dedication"]),
    ("Unlicense", ["unlicense-dedication"]),
    ("Apache-2.0", ["apache-2-reference"]),
    ("MIT", ["mit-reference"]),
    ("GPL-3.0-only", ["gpl-3-reference"]),
    ("CC-BY-4.0", ["cc-by-reference"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-reference"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-reference"]),
    ("All-rights-reserved", ["all-rights-reserved"]),
]

# Every known sentence holds one of these: texts without them need no splitting.
ANCHORS = ("licens", "permission", "copyright", "warrant", "rights reserved", "redistribut", "public domain")

# A sentence ends at final punctuation before white space, and at a line feed before a blank line, a list mark or a
# capitalised word, unless that goes on with a licence's name; other line feeds only wrap it.
SENTENCE_END = r"(?<=[.;:!?])\s+|\n(?=\s*\n|\s*(?:[0-9]+[.)]|[*-])\s)|(?<!Public|GNU|Lesser|General| the)\n(?=[A-Z][a-z])"

# The line starts " * " of a block comment, each with the rest of the line before it; a match begins at the comment's
# opening or where the last one ended, so list marks in other text stay.
COMMENT_LINE = r"((?:/\*|(?!\A)\G)[^\n]*+\n)[\x20\t]*+\*(?!/)[\x20\t]?"


def normalised(sentence: Column) -> Column:
    """Lower-cased words and numbers of a sentence, without list marks, comment signs and punctuation."""
    words = F.regexp_replace(F.lower(sentence), r"[^a-z0-9]+", " ")
    return F.trim(F.regexp_replace(words, r"^ ?[0-9]{1,2} (?=[a-z])", ""))


def _plain(sentence: str) -> str:
    return " ".join("".join(c if c.isascii() and c.isalnum() else " " for c in sentence.lower()).split())


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known licence sentences of a text, in their order."""
    known = F.create_map(*[F.lit(x) for name, forms in SENTENCES.items() for form in forms for x in (_plain(form), name)])
    found = F.transform(F.split(F.regexp_replace(text, COMMENT_LINE, "$1"), SENTENCE_END, -1), lambda s: known[normalised(s)])
    lower = F.lower(text)
    anchored = F.lit(False)
    for anchor in ANCHORS:
        anchored |= lower.contains(anchor)
    return F.when(anchored, F.filter(found, lambda x: x.isNotNull())).otherwise(F.array().cast("array<string>"))


def licences_of(ids: Column) -> Column:
    """Licences that the rules find in a sequence of sentence identifiers, in order of the rules, each once."""
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("|" + "||".join(sequence) + "|").alias("sequence")) for name, sequence in RULES])
    start = F.struct(
        F.concat(F.lit("|"), F.array_join(ids, "||"), F.lit("|")).alias("left"), F.array().cast("array<string>").alias("names")
    )
    used = F.aggregate(
        rules,
        start,
        lambda state, rule: F.struct(
            F.replace(state["left"], rule["sequence"], F.lit("#")).alias("left"),
            F.when(state["left"].contains(rule["sequence"]), F.array_append(state["names"], rule["name"])).otherwise(state["names"]).alias("names"),
        ),
    )
    return F.array_distinct(used["names"])


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs`` with a known licence sentence: the id, ``licences`` and ``sentences``.

    Sentences that no complete rule matched are listed, but name no licence.  Null and empty texts have none.
    """
    found = docs.select(F.col(id_col), sentence_ids(F.col(text_col)).alias("sentences")).filter(F.size("sentences") > 0)
    return found.select(id_col, licences_of(F.col("sentences")).alias("licences"), "sentences")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in the documents."""
    return find_licences(read_table(spark, folder, "documents"))
