"""Finds licence notices in documents and names the licence family.

Paragraphs are judged by a logistic regression over their word pairs, trained on
notices of known families, on notices of other licences and on prose. Notices
are whole sentences and the licences' names, long and short, in the phrases that
usually carry them, such as SPDX tags. The model is sparse: a paragraph without
any word pair that speaks for a licence is prose, which settles nearly all of
them. In the others the stretch of words that speaks most for a licence is judged, wherever lines
break and however long the paragraph is. A family is confirmed by comparing the paragraph with the family's
templates; notices below the calibrated probability, or too unlike every
template, are reported as ``unknown``.

Everything runs as DataFrame operations. The documents are read once and never
shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linegate.llm.samples import LONGEST

PROSE, UNKNOWN = "prose", "unknown"

#: Customary wording of notices by licence family.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License.",
    ],
    "BSD": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
    ],
    "CC-BY": ["Licensed under CC BY 4.0.", "Licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License.",
    ],
    "LGPL": ["This library is licensed under the GNU Lesser General Public License, version 2.1."],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
    ],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}
#: Notices that belong to none of the families.
OTHER_NOTICES = [
    "Licensed under the Example Public License, version 1.",
    "Released under a proprietary license.",
    "This work is licensed under the terms of the vendor agreement.",
    "All rights reserved. No part of this work may be reproduced without permission.",
    "Distributed under the terms of the attached license.",
    "This work is licensed under a custom license.",
    "This material is licensed under our terms of use.",
    "Licensed under the terms of a written agreement with the owner.",
    "Use of this software is governed by the license agreement.",
    "SPDX-License-Identifier",
]
#: Names by licence family that state it wherever they stand.
NAMES = {
    "AGPL": ["GNU Affero General Public License", "AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later", "AGPLv3", "GNU AGPL"],
    "Apache-2.0": ["Apache License 2.0", "Apache License Version 2.0", "Apache-2.0", "Apache 2"],
    "Artistic": ["Artistic License 2.0", "Artistic-2.0", "Artistic-1.0"],
    "BSD": ["BSD-3-Clause", "BSD-2-Clause", "BSD 3-Clause License", "BSD 2-Clause License", "New BSD License",
            "Simplified BSD License", "0BSD"],
    "BSL-1.0": ["Boost Software License", "Boost Software License 1.0", "BSL-1.0"],
    "CC-BY": ["creativecommons.org/licenses/by/4.0", "CC BY 4.0", "CC BY 3.0", "CC-BY",
              "Creative Commons Attribution 4.0 International", "Creative Commons Attribution 3.0 Unported",
              "Creative Commons Attribution License"],
    "CC-BY-NC": ["creativecommons.org/licenses/by-nc/4.0", "CC BY-NC 4.0", "CC BY-NC 3.0", "CC-BY-NC",
                 "Creative Commons Attribution-NonCommercial 4.0 International"],
    "CC-BY-NC-ND": ["creativecommons.org/licenses/by-nc-nd/4.0", "CC BY-NC-ND 4.0", "CC BY-NC-ND 3.0", "CC-BY-NC-ND",
                    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International"],
    "CC-BY-NC-SA": ["creativecommons.org/licenses/by-nc-sa/4.0", "CC BY-NC-SA 4.0", "CC BY-NC-SA 3.0", "CC-BY-NC-SA",
                    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"],
    "CC-BY-ND": ["creativecommons.org/licenses/by-nd/4.0", "CC BY-ND 4.0", "CC BY-ND 3.0", "CC-BY-ND",
                 "Creative Commons Attribution-NoDerivatives 4.0 International"],
    "CC-BY-SA": ["creativecommons.org/licenses/by-sa/4.0", "CC BY-SA 4.0", "CC BY-SA 3.0", "CC-BY-SA",
                 "Creative Commons Attribution-ShareAlike 4.0 International"],
    "CC0": ["creativecommons.org/publicdomain/zero/1.0", "CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero"],
    "CDDL": ["Common Development and Distribution License", "CDDL-1.0", "CDDL-1.1"],
    "EPL": ["Eclipse Public License", "Eclipse Public License 2.0", "EPL-2.0", "EPL-1.0"],
    "EUPL": ["European Union Public Licence", "EUPL-1.2", "EUPL-1.1", "EUPL"],
    "GFDL": ["GNU Free Documentation License", "GFDL-1.3", "GFDL-1.3-or-later", "GFDL"],
    "GPL": ["GNU General Public License", "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later", "GPL-2.0", "GPL-2.0-only",
            "GPL-2.0-or-later", "GPLv3", "GPLv2", "GPL v3", "GPL v2", "GNU GPL"],
    "ISC": ["ISC License"],
    "LGPL": ["GNU Lesser General Public License", "GNU Library General Public License", "LGPL-3.0", "LGPL-3.0-only",
             "LGPL-3.0-or-later", "LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPLv3", "LGPLv2", "GNU LGPL"],
    "MIT": ["MIT License", "Expat License"],
    "MPL": ["Mozilla Public License", "Mozilla Public License 2.0", "MPL-2.0", "MPL-1.1"],
    "ODbL": ["Open Database License", "Open Data Commons Open Database License", "ODbL-1.0", "ODbL"],
    "OFL": ["SIL Open Font License", "SIL Open Font License 1.1", "OFL-1.1"],
    "PSF": ["Python Software Foundation License", "PSF-2.0", "PSF License"],
    "Unlicense": ["Unlicense", "The Unlicense"],
    "WTFPL": ["WTFPL"],
    "Zlib": ["zlib License", "zlib/libpng License"],
}
LONE_NAMES = sorted({name.lower() for names in NAMES.values() for name in names if name.isalnum()})
#: Names with other meanings, which state a licence only in one of the phrases.
SHORT_NAMES = {
    "Apache-2.0": ["Apache"], "Artistic": ["Artistic"], "BSD": ["BSD"], "BSL-1.0": ["Boost"], "GPL": ["GPL"], "ISC": ["ISC"],
    "LGPL": ["LGPL"], "AGPL": ["AGPL"], "MIT": ["MIT"], "MPL": ["MPL"], "OFL": ["OFL"], "Zlib": ["Zlib"],
}
#: Words next to a name that make it a notice.
BESIDE = ["Identifier: {}", "License: {}", "Licence: {}", "{} license", "{} licence", "{} licensed", "licensed {}", "under {}"]
#: Phrases that carry a name.
PHRASES = [
    "SPDX-License-Identifier: {}",
    "Licensed under {}",
    "Licensed under the {} license",
    "Released under the {} licence",
    "Distributed under the terms of the {}",
    "This project is licensed under the {} - see the LICENSE file for details",
    "Available under {}",
]
#: Names of no family.
OTHER_NAMES = ["Proprietary", "Commercial", "Custom", "LicenseRef-Vendor", "Example-1.0", "Sample Public License", "NONE"]
#: Sentences that share words with notices and are none; their word pairs alone never make a notice.
PROSE_LINES = [
    "The license to dream is free, and we have the license to try.",
    "They lost the driver license and the fishing license on the way.",
    "The license fee was paid in June, under the terms of the contract.",
    "Under the terms of the treaty the river is open to all, see the map for details.",
    "The film was shown under a grey sky and distributed in three countries.",
    "It was released in May and is available in the shop and the library too.",
    "This project is late, and this work is hard.",
    "The code is available and the documentation is in the file.",
    "This file is the first of two; the source is a table of the results.",
    "Prices rose by 4.0 percent, from 2.0 to 3.0, and fell by 3.0 or 1.0 later.",
    "Version 2.0 of the game and version 3 of the book are out, version 1.1 is not.",
    "She studied at MIT and works at the MIT lab.",
    "The Apache helicopter flew under the bridge, the boost came later.",
    "The general public was not permitted to enter without a ticket.",
    "The software foundation and the union met in the European capital.",
    "A copy of the letter is in the box, with any part of this story.",
    "The creative team has a common goal, and any person is welcome free of charge.",
    "All rights and duties of the owner are in the agreement with the city.",
    "The identifier is printed on the back of the card.",
    "The letters were signed by NC, by ND and by SA.",
    "You can use the bridge and the road in the summer, with or without a guide.",
]
#: Training paragraphs made of each name in each phrase.
PHRASE_VARIANTS = 5
#: Training paragraphs made of each notice, and documents whose paragraphs stand for prose.
VARIANTS = 40
PROSE_DOCUMENTS = 300
#: What parts words, and where a word starts behind such signs.
NOT_WORD, WORD_START = r"[^\p{L}\p{N}]+", r"(?<=[^\p{L}\p{N}])(?=[\p{L}\p{N}])"
#: The place where a blank line starts; a notice does not go on there.
BLANK_LINE = r"(?<=\n)(?=[ \t\r]*+\n)"
#: Words between two cues of one notice at most, and what a word pair that the classifier does not know takes from a stretch.
GAP, UNRELATED = 30, 0.2
#: Words before and after the cues that may still belong to the notice.
MARGIN = 8
#: Least share of a template's word pairs that a paragraph must hold to confirm its family.
LIKE_TEMPLATE = 0.5
#: Share of held-out notices of known families that may fall below the calibrated probability.
MISSED = 0.01


def word_pairs(text: Column) -> Column:
    """The distinct pairs of neighbouring words, in lower case; words are runs of letters and digits.

    Names of a single word that state a licence wherever they stand are added as they are.
    """
    words = F.filter(F.split(F.lower(text), NOT_WORD), lambda w: w != "")

    def neighbours(w: Column) -> Column:
        before, after = F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.size(w))
        return F.zip_with(before, after, lambda a, b: F.concat_ws(" ", a, b))

    return F.array_distinct(_once(words, lambda w: F.concat(neighbours(w), F.filter(w, lambda x: x.isin(LONE_NAMES)))))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``; as a lambda's argument the value is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def scan(docs: DataFrame) -> DataFrame:
    """One row per licence notice in ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, paragraph (the line of the document on which the notice starts, from 0), notice (its
    words as they stand there), family (``unknown`` for licences without a template), probability of
    the family and template_share, how much of the closest template the notice
    holds. A notice is a stretch of words; line breaks and comment signs between them do not matter, and words further than
    ``GAP`` apart, or parted by a blank line, belong to different notices. A licence without a template is noticed by the
    words around its name, so ``License:`` before a name of no family is not enough.
    Null and empty texts have none; repeated rows are reported each.
    """
    model = train(docs)
    names = model["classes"]
    cues = [pair for pair, w in model["weights"].items() if max(w) > 0 and pair not in model["common"]]
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where(_has_cue(F.col("text"), cues))
    paired = _stretches(texts, cues, model["weights"]).withColumn("pairs", word_pairs(F.col("notice")))
    weights = _constant(model["weights"], "map<string, array<double>>")
    score = F.aggregate(
        F.filter("pairs", lambda pair: pair.isin([*model["weights"]])),
        F.lit(model["intercepts"]),
        lambda total, pair: F.zip_with(total, F.element_at(weights, pair), lambda a, b: a + b),
    )
    # Scores are relative to prose, whose own is zero.
    likely = paired.withColumn("odds", F.transform(score, F.exp))
    best = F.array_position("odds", F.array_max("odds")).cast("int")
    total = F.aggregate("odds", F.lit(1.0), lambda a, b: a + b)
    judged = likely.where(total > 2).select(
        "doc_id", "paragraph", "notice", "pairs",
        F.element_at(F.lit(names), best).alias("likeliest"), (F.array_max("odds") / total).alias("probability"),
    )
    by_family = _constant(_template_pairs(docs.sparkSession), "map<string, array<array<string>>>")
    templates = F.element_at(by_family, F.col("likeliest"))
    closest = _once(F.col("pairs"), lambda pairs: F.array_max(F.transform(templates, lambda t: _share(pairs, t))))
    confirmed = (F.col("template_share") >= LIKE_TEMPLATE) & (F.col("probability") >= model["least"])
    return judged.withColumn("template_share", F.coalesce(closest, F.lit(0.0))).select(
        "doc_id", "paragraph", "notice",
        F.when(confirmed, F.col("likeliest")).otherwise(UNKNOWN).alias("family"), "probability", "template_share",
    )


def _has_cue(text: Column, cues: list[str]) -> Column:
    """Whether a text has any word pair that speaks for a licence; this settles nearly all texts."""
    words = F.filter(F.split(F.lower(text), NOT_WORD), lambda w: w != "")
    return _once(words, lambda w: F.exists(_followed(w), lambda p: p.isin(cues)) | F.exists(w, lambda x: x.isin(cues)))


def _followed(words: Column) -> Column:
    """Each word with the one after it, the last one with nothing."""
    after = F.concat(F.slice(words, 2, F.size(words)), F.array(F.lit("")))
    return F.zip_with(words, after, lambda a, b: F.concat_ws(" ", a, b))


def _stretches(texts: DataFrame, cues: list[str], weights: dict[str, list[float]]) -> DataFrame:
    """The stretches of words (doc_id, paragraph, notice) that speak most for a licence, one for each run of cues."""
    blocks = texts.select("doc_id", F.split("text", BLANK_LINE).alias("blocks"))
    lines = F.transform("blocks", lambda b: F.size(F.split(b, "\n")) - 1)
    block = blocks.select("doc_id", lines.alias("lines"), F.posexplode("blocks").alias("number", "block"))
    above = F.aggregate(F.slice("lines", 1, F.col("number")), F.lit(0), lambda a, b: a + b)
    # A piece is a word with the signs behind it, so that pieces together give the text again.
    pieces = block.where(_has_cue(F.col("block"), cues)).select(
        "doc_id", "block", above.alias("above"), F.split("block", WORD_START).alias("pieces")
    )
    # Word by word the same as the pieces, but quicker to get than from them.
    words = F.transform(F.split("block", NOT_WORD), F.lower)
    speaks = _once(words, lambda w: F.zip_with(_followed(w), w, lambda a, b: a.isin(cues) | b.isin(cues)))

    def joined(runs: Column, at: Column) -> Column:
        """Add a cue's place to the last run, or start another."""
        last = F.get(runs, F.size(runs) - 1)
        near = (F.size(runs) > 0) & (at - last["last"] <= GAP)
        others = F.when(near, F.slice(runs, 1, F.greatest(F.size(runs) - 1, F.lit(0)))).otherwise(runs)
        first = F.when(near, last["first"]).otherwise(at)
        return F.concat(others, F.array(F.struct(first.alias("first"), at.alias("last"))))

    places = F.array_compact(F.transform(speaks, lambda cue, i: F.when(cue, i)))
    runs = F.aggregate(places, F.array().cast("array<struct<first: int, last: int>>"), joined)

    def cut(state: Column, run: Column) -> Column:
        """Take a run's own pieces, with the words around it that may belong to the notice, and the line it starts on."""
        first = F.greatest(run["first"] - MARGIN, F.lit(0))
        between = F.array_join(F.slice("pieces", state["at"] + 1, first - state["at"]), "")
        line = (state["line"] + F.size(F.split(between, "\n")) - 1).alias("line")
        own = F.slice("pieces", first + 1, run["last"] + MARGIN + 1 - first).alias("pieces")
        return F.struct(first.alias("at"), line, F.concat(state["found"], F.array(F.struct(line, own))).alias("found"))

    none = F.array().cast("array<struct<line: int, pieces: array<string>>>")
    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("line"), none.alias("found"))
    found = pieces.withColumn("runs", runs).select(
        "doc_id", "above", F.inline(F.aggregate("runs", start, cut, lambda state: state["found"]))
    )
    values = _constant({p: max(w) for p, w in weights.items()}, "map<string, double>")

    def value(term: Column, otherwise: float) -> Column:
        return F.when(term.isin([*weights]), F.element_at(values, term)).otherwise(otherwise)

    gains = _once(
        _words(F.col("pieces")),
        lambda w: F.zip_with(_followed(w), w, lambda pair, word: value(pair, -UNRELATED) + value(word, 0.0)),
    )
    best = F.aggregate(gains, F.struct(*[F.lit(v).alias(n) for n, v in _BEST.items()]), _extend)
    found = found.withColumn("best", best)
    before = F.array_join(F.slice("pieces", 1, F.col("best.start")), "")
    notice = F.array_join(F.slice("pieces", F.col("best.start") + 1, F.col("best.end") - F.col("best.start") + 2), "")
    return found.select(
        "doc_id",
        (F.col("above") + F.col("line") + F.size(F.split(before, "\n")) - 1).alias("paragraph"),
        F.regexp_replace(notice, r"\s+\z", "").alias("notice"),
    )


def _words(pieces: Column) -> Column:
    return F.transform(pieces, lambda p: F.lower(F.regexp_replace(p, NOT_WORD, "")))


#: State of the search for the stretch of largest sum: the sum of the stretch at hand, its start, the place, and the best so far.
_BEST = {"sum": 0.0, "since": 0, "at": 0, "most": 0.0, "start": 0, "end": 0}


def _extend(state: Column, gain: Column) -> Column:
    goes_on = state["sum"] > 0
    total = F.when(goes_on, state["sum"]).otherwise(0.0) + gain
    since = F.when(goes_on, state["since"]).otherwise(state["at"])
    better = total > state["most"]
    return F.struct(
        total.alias("sum"), since.alias("since"), (state["at"] + 1).alias("at"),
        F.when(better, total).otherwise(state["most"]).alias("most"),
        F.when(better, since).otherwise(state["start"]).alias("start"),
        F.when(better, state["at"]).otherwise(state["end"]).alias("end"),
    )


def train(docs: DataFrame) -> dict:
    """Fit the classifier; prose comes from a bounded sample of the documents' own paragraphs.

    Returns the classes without prose, their intercepts and word pair weights
    relative to prose, the word pairs that prose is known to have too, and the
    least probability at which a family is trusted.
    """
    notices = _training_notices(docs.sparkSession)
    vectorizer = CountVectorizer(inputCol="pairs", outputCol="features", binary=True, vocabSize=4096).fit(notices)
    names = [PROSE, UNKNOWN, *NAMES]
    label = (F.array_position(F.lit(names), F.col("family")) - 1).cast("double")
    rows = vectorizer.transform(notices.union(_prose(docs))).withColumn("label", label).coalesce(4).cache()
    regression = LogisticRegression(family="multinomial", regParam=0.0005, elasticNetParam=0.5, maxIter=60)
    fitted = regression.fit(rows.where("not held_out"))
    known = fitted.transform(rows.where("held_out and label >= 2"))
    least = known.agg(F.percentile(F.array_max(vector_to_array("probability")), MISSED)).first()[0]
    rows.unpersist()
    matrix, intercepts = fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray()
    relative = (matrix[1:] - matrix[0]).round(6)
    weights = {p: relative[:, i].tolist() for i, p in enumerate(vectorizer.vocabulary) if relative[:, i].any()}
    lines = _notices(docs.sparkSession, [(PROSE, text, "") for text in PROSE_LINES]).select(word_pairs(F.col("text")))
    return {
        "classes": names[1:], "weights": weights, "least": least,
        "common": {pair for pairs, in lines.collect() for pair in pairs},
        "intercepts": (intercepts[1:] - intercepts[0]).tolist(),
    }


def _constant(value: object, kind: str) -> Column:
    """A literal of nested values, sent as one text instead of one call for each value."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def _share(pairs: Column, template: Column) -> Column:
    return F.size(F.array_intersect(pairs, template)) / F.size(template)


def _notices(spark: SparkSession, notices: list[tuple[str, str, str]]) -> DataFrame:
    """Rows of family, text and the name that the text carries (empty if it is a sentence of its own)."""
    rows = _constant([dict(zip(("family", "text", "name"), n, strict=True)) for n in notices],
                     "array<struct<family: string, text: string, name: string>>")
    return spark.range(1).select(F.inline(rows))


def _named(phrases: list[str], names: dict[str, list[str]]) -> list[tuple[str, str, str]]:
    return [(family, p.format(name), name) for family, found in names.items() for name in found for p in phrases]


def _training_notices(spark: SparkSession) -> DataFrame:
    """Variants (family, pairs, held_out) of all notices: each but the first lacks about an eighth of the words.

    A name is never left out of the phrase that carries it, as nothing else tells the family.
    """
    sentences = [(family, text, "") for family, texts in TEMPLATES.items() for text in texts]
    sentences += [(UNKNOWN, text, "") for text in OTHER_NOTICES] + [(PROSE, text, "") for text in PROSE_LINES]
    phrases = [*PHRASES, *BESIDE]
    named = _named(["{}", *phrases], NAMES) + _named(phrases, SHORT_NAMES) + _named(PHRASES, {UNKNOWN: OTHER_NAMES})
    count = F.when(F.col("name") == "", VARIANTS).otherwise(PHRASE_VARIANTS)
    variants = _notices(spark, sentences + named).withColumn("n", F.explode(F.sequence(F.lit(0), count - 1)))

    def stays(w: Column) -> Column:
        return (F.col("n") == 0) | F.array_contains(F.split("name", " "), w) | (F.pmod(F.xxhash64(w, "n"), F.lit(8)) > 0)

    kept = F.filter(F.split("text", " "), stays)
    pairs = word_pairs(F.array_join(kept, " ")).alias("pairs")
    return variants.select("family", pairs, (F.col("n") % 5 == 4).alias("held_out")).where(F.size("pairs") > 0)


def _prose(docs: DataFrame) -> DataFrame:
    """Paragraphs (family, pairs, held_out) of a few documents, without those that resemble a notice."""
    chance = F.xxhash64("doc_id", F.lit("prose")).bitwiseAND(0x7FFFFFFF) / float(1 << 31)
    some = docs.where((chance < PROSE_DOCUMENTS / max(docs.count(), 1)) & (F.octet_length("text") <= LONGEST))
    lines = some.select(F.explode(F.split("text", "\n")).alias("line")).select(word_pairs(F.col("line")).alias("pairs"))
    known = [pairs for templates in _template_pairs(docs.sparkSession, others=True).values() for pairs in templates]
    cues, templates = sorted({pair for pairs in known for pair in pairs}), _constant(known, "array<array<string>>")

    def like_notice(pairs: Column) -> Column:
        # Most lines share no pair with any notice, which is quicker to see than how much of each they hold.
        return F.exists(pairs, lambda p: p.isin(cues)) & F.exists(templates, lambda t: _share(pairs, t) >= LIKE_TEMPLATE)

    return lines.where(~_once(F.col("pairs"), like_notice)).select(F.lit(PROSE), "pairs", F.lit(False))


def _template_pairs(spark: SparkSession, others: bool = False) -> dict[str, list[list[str]]]:
    """Word pairs of what confirms each family, and with ``others`` of what marks a notice of no family."""
    texts = [(family, text, "") for family, templates in TEMPLATES.items() for text in templates]
    texts += _named(["{}", *BESIDE], NAMES) + _named(BESIDE, SHORT_NAMES)
    if others:
        texts += [(UNKNOWN, text, "") for text in OTHER_NOTICES]
    found: dict[str, list[list[str]]] = {}
    for family, pairs in _notices(spark, texts).select("family", word_pairs(F.col("text"))).distinct().collect():
        found.setdefault(family, []).append(pairs)
    return found
