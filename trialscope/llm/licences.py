"""Licences named or quoted in texts, recognised by their sentences.

Texts are normalised and searched for known licence sentences, which may run
over several lines. What is left of a text is the sequence of their
identifiers, and ordered rules tell which licences such a sequence stands for:
full texts first, then notices and mere mentions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.work import table

#: What a licence may be said of: "this project is". Up to six words in one line, none of which denies or doubts.
SUBJECT = r"(?:(?:(?!(?:no|not|none|nothing|never|neither|nor|if|unless|whether)\x20)[\p{L}\p{N}]++\x20){1,6}(?:is|are) (?:also |dual )?)?"

#: What comes before a licence's name: "licensed under", "This project is released under the terms of the" and the like.
UNDER = (SUBJECT + "(?:licensed|released|distributed|published|provided|available|made available) under (?:the terms of )?(?:an? |the )?")

#: What may follow it: "see the LICENSE file for details".
SEE = "(?: see(?: the| license| licence| copying| file| md| txt| for| more| full| text| details| information){1,12})?"

#: How notices of the GNU licences begin. The words before "you can" end in a colon or semicolon and may name any program.
GNU = "(?:this (?:program|library) is free software )?you can redistribute it and or modify it under the terms of the gnu {}general public license"
GPL, LGPL, AGPL = GNU.format(""), GNU.format("(?:lesser|library) "), GNU.format("affero ")
BY_FSF = " as published by the free software foundation"
OR_LATER = BY_FSF + " either version {} of the license or at your option any later version"

#: Names that licences go by in mentions and SPDX tags, by identifier. "GPL-2.0" is "gpl 2 0" in normal form.
_GPL = "(?:gnu )?(?:general public license|gpl)(?: version)? ?v?"
_LGPL, _AGPL = "(?:gnu )?(?:lesser general public license|lgpl)(?: version)? ?v?", "(?:gnu )?(?:affero general public license|agpl)(?: version)? ?v?"
_LATER, _ONLY = "(?: 0)? or(?: any)? later(?: version)?", "(?: 0)?(?: only)?(?: license)?"
MENTIONED = {
    "apache-notice": "apache(?: software)?(?: license)?(?: version)? ?v?2(?: 0)?(?: the)?(?: license)?",
    "gpl-2-later": f"{_GPL}2{_LATER}",
    "gpl-3-later": f"{_GPL}3{_LATER}",
    "gpl-2-notice": f"{_GPL}2{_ONLY}",
    "gpl-3-notice": f"{_GPL}3{_ONLY}",
    "lgpl-2-later": f"{_LGPL}2 1 or(?: any)? later(?: version)?",
    "lgpl-3-later": f"{_LGPL}3{_LATER}",
    "lgpl-2-notice": f"{_LGPL}2 1(?: only)?(?: license)?",
    "lgpl-3-notice": f"{_LGPL}3{_ONLY}",
    "agpl-3-later": f"{_AGPL}3{_LATER}",
    "agpl-3-notice": f"{_AGPL}3{_ONLY}",
    "mpl-notice": "(?:mozilla public license|mpl)(?: version)? ?v? ?2(?: 0)?(?: license)?",
    "bsd-2-notice": "(?:bsd 2 clause|2 clause bsd|simplified bsd)(?: license)?",
    "bsd-3-notice": "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)(?: license)?",
    "cc-by-notice": "(?:cc by 4 0|creative commons attribution 4 0 international)(?: license)?",
    "cc-by-sa-notice": "(?:cc by sa 4 0|creative commons attribution sharealike 4 0 international)(?: license)?",
    "cc-by-nc-notice": "(?:cc by nc 4 0|creative commons attribution noncommercial 4 0 international)(?: license)?",
    "isc-notice": "isc(?: license)?",
    "unlicense-notice": "unlicense(?: license)?",
    "mit-notice": "mit(?: license)?",
}

#: Patterns of known sentences in normal form (lower case, words and numbers with single spaces) and their identifiers.
SENTENCES = {
    **{f"(?:{UNDER}{name}|{SUBJECT}{name} licensed|spdx license identifier {name}){SEE}": found for found, name in MENTIONED.items()},
    "you may not use this file except in compliance with the license": "apache-compliance",
    GPL + OR_LATER.format("2"): "gpl-2-later",
    GPL + OR_LATER.format("3"): "gpl-3-later",
    f"{GPL}(?: version 2{BY_FSF}|{BY_FSF} version 2(?: of the license)?)": "gpl-2-notice",
    f"{GPL}(?: version 3{BY_FSF}|{BY_FSF} version 3(?: of the license)?)": "gpl-3-notice",
    LGPL + OR_LATER.format("2 1"): "lgpl-2-later",
    LGPL + OR_LATER.format("3"): "lgpl-3-later",
    AGPL + OR_LATER.format("3"): "agpl-3-later",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-notice",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided "
    "that the above copyright notice and this permission notice appear in all copies": "isc-permission",
    "this is free and unencumbered software released into the public domain": "unlicense-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation "
    "files the software to deal in the software without restriction including without limitation the rights to use copy modify "
    "merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is "
    "furnished to do so subject to the following conditions": "mit-permission",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
    "software": "mit-condition",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties "
    "of merchantability fitness for a particular purpose and noninfringement": "mit-warranty",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following "
    "conditions are met": "bsd-permission",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
    "disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    r"neither the name of (?:[\p{L}\p{N}]++ ){1,15}?nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission": "bsd-names",
}

#: Licence and the identifiers it takes, in this order; others may stand between them. The first rules go first.
RULES = [
    ("BSD-3-Clause", ["bsd-permission", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-permission", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-permission", "mit-condition", "mit-warranty"]),
    ("Apache-2.0", ["apache-notice", "apache-compliance"]),
    ("Apache-2.0", ["apache-notice"]),
    ("GPL-2.0-or-later", ["gpl-2-later"]),
    ("GPL-3.0-or-later", ["gpl-3-later"]),
    ("GPL-2.0", ["gpl-2-notice"]),
    ("GPL-3.0", ["gpl-3-notice"]),
    ("LGPL-2.1-or-later", ["lgpl-2-later"]),
    ("LGPL-3.0-or-later", ["lgpl-3-later"]),
    ("LGPL-2.1", ["lgpl-2-notice"]),
    ("LGPL-3.0", ["lgpl-3-notice"]),
    ("AGPL-3.0-or-later", ["agpl-3-later"]),
    ("AGPL-3.0", ["agpl-3-notice"]),
    ("MPL-2.0", ["mpl-notice"]),
    ("ISC", ["isc-permission"]),
    ("ISC", ["isc-notice"]),
    ("Unlicense", ["unlicense-notice"]),
    ("BSD-2-Clause", ["bsd-2-notice"]),
    ("BSD-3-Clause", ["bsd-3-notice"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("MIT", ["mit-notice"]),
]

#: Every known sentence has one of these; a text without them is not cut into sentences.
HINT = r"(?i)licen|permi|redistribut|warrant|unencumbered|creative\s+commons|under\s+(?:an?\s+|the\s+)?(?:cc\W+by|mit|bsd|isc|gnu|[la]?gpl|mpl|apache|mozilla)"

#: Between two words of a sentence: a space, or the number of the next piece where a line or part of a sentence ends.
GAP = r"(?:\x20|\n\d+#)"


def _matched(sequence: Column) -> Column:
    """Licences that ``sequence`` (identifiers, each between two spaces) stands for.

    A rule uses up the identifiers it matches, so a full text is not reported
    again as a mere mention.
    """
    found = F.struct(sequence.alias("rest"), F.array().cast("array<string>").alias("licences"))
    for licence, sentences in RULES:
        found = F.transform(F.array(found), _rule(licence, sentences))[0]
    return F.array_distinct(found.licences)


def _rule(licence: str, sentences: list[str]) -> Callable[[Column], Column]:
    pattern = "(.*?)".join(f" {s} " for s in sentences)
    between = "".join(f"${k}" for k in range(1, len(sentences)))
    return lambda s: F.struct(
        F.regexp_replace(s.rest, pattern, between).alias("rest"),
        F.when(s.rest.rlike(pattern), F.array_append(s.licences, F.lit(licence))).otherwise(s.licences).alias("licences"))


def _name(sentence: Column) -> Column:
    """Identifier of a known sentence in normal form."""
    return F.coalesce(*[F.when(F.trim(sentence).rlike(f"^(?:{pattern})$"), F.lit(name)) for pattern, name in SENTENCES.items()])


def with_licences(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``licence_sentences`` and ``licences``, both empty where nothing is known.

    ``licence_sentences`` has the identifiers in text order with the
    numbers of the pieces where they begin (texts are cut at sentence marks,
    colons, semicolons and new lines; the first piece is 0), ``licences`` each licence once. Every row stays;
    a null text has neither. Input columns of these names are replaced.
    """
    cut = F.split(F.lower(F.when(F.col(text).rlike(HINT), F.col(text)).otherwise("")), r"(?<=[.!?;:])\s+|\n")
    plain = F.transform(cut, lambda s, at: F.concat(at.cast("string"), F.lit("#"), F.trim(F.regexp_replace(s, r"[^\p{L}\p{N}]+", " "))))
    # A known sentence begins and ends with a piece, and may run over the ends of others, but not over an empty one.
    known = r"\d+#(?:" + "|".join(s.replace(" ", GAP) for s in SENTENCES) + r")(?=\n)"
    matches = F.regexp_extract_all(F.concat(F.array_join(plain, "\n"), F.lit("\n")), F.lit(known), F.lit(0))
    found = documents.withColumn("licence_sentences", F.transform(matches, lambda m: F.struct(
        F.substring_index(m, "#", 1).cast("int").alias("sentence"), _name(F.regexp_replace(m, r"\n?\d+#", " ")).alias("name"))))
    sequence = F.concat(F.lit(" "), F.array_join("licence_sentences.name", "  "), F.lit(" "))
    return found.withColumn("licences", F.when(F.size("licence_sentences") > 0, _matched(sequence)).otherwise(
        F.array().cast("array<string>")))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the licence sentences it holds and the licences they stand for."""
    return with_licences(table(spark, root, "documents").select("doc_id", "text")).drop("text")
