"""Name the licence families that the paragraphs of a document refer to.

A paragraph ends at a line without letters or digits; its lines are joined, so
wrapped notices are read as a whole. A multinomial logistic regression over word
n-grams, trained here on licence phrases in varying surroundings and on lines of
the corpus as the unknown class, weighs each family against unknown. The
probability it must reach is calibrated on unknown lines kept out of the
training. A comparison with the family's phrases confirms the answer, so a
paragraph can name several families. What a text says not to be licensed under
is left out. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_GPL_NOTICE = "free software you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version"
_GPL_ONLY = "under the terms of the GNU General Public License version {} as published by the Free Software Foundation"
# Names, titles, standard notices and opening passages of the licences of each family.
PHRASES = {
    "apache-2.0": [
        "licensed under the Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0 licensed", "SPDX-License-Identifier: Apache-2.0", "Apache License Version 2.0, January 2004",
        "Apache License, Version 2.0", "Apache License v2.0", "Apache 2.0 license", "License: Apache-2.0", "Identifier: Apache-2.0", "licensed under Apache 2.0",
    ],
    "mit": [
        "released under the MIT License", "licensed under the MIT license", "SPDX-License-Identifier: MIT", "the terms of the MIT License", "The MIT License (MIT)", "MIT License",
        "License: MIT", "Identifier: MIT", "MIT licensed", "under MIT license", "licensed under MIT", "licenses/MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "bsd": [
        "licensed under the BSD license", "BSD 3-Clause License", "BSD 2-Clause License", "governed by a BSD-style license",
        "BSD License", "License: BSD", "Identifier: BSD", "BSD licensed", "BSD-3-Clause", "BSD-2-Clause", "licensed under BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "gpl-3.0": [
        "licensed under the GNU General Public License, version 3", "GNU GPL version 3", "SPDX-License-Identifier: GPL-3.0", "GPLv3 license", "GNU General Public License Version 3, 29 June 2007",
        _GPL_NOTICE.format("", 3), _GPL_ONLY.format(3),
        "GPL-3.0", "GPLv3", "GPL v3", "GPL version 3", "GNU General Public License v3", "GNU General Public License v3.0",
    ],
    "gpl-2.0": [
        "licensed under the GNU General Public License, version 2", "GNU GPL version 2", "SPDX-License-Identifier: GPL-2.0", "GPLv2 license", "GNU General Public License Version 2, June 1991",
        _GPL_NOTICE.format("", 2), _GPL_ONLY.format(2),
        "GPL-2.0", "GPLv2", "GPL v2", "GPL version 2", "GNU General Public License v2", "GNU General Public License v2.0",
    ],
    "lgpl": [
        "GNU Lesser General Public License", "SPDX-License-Identifier: LGPL-2.1", "LGPL license", _GPL_NOTICE.format("Lesser ", 3), _GPL_NOTICE.format("Lesser ", 2.1),
        "GNU Lesser General Public License v3", "GNU Lesser General Public License v3.0", "LGPL-3.0", "LGPL-2.1", "LGPLv3", "LGPLv2.1", "LGPL v3", "License: LGPL", "under the LGPL",
    ],
    "agpl-3.0": [
        "GNU Affero General Public License", "GNU Affero General Public License v3", "GNU Affero General Public License v3.0", "licensed under the GNU Affero General Public License, version 3",
        "GNU Affero General Public License Version 3, 19 November 2007", _GPL_NOTICE.format("Affero ", 3), "AGPL-3.0", "AGPLv3", "AGPL v3", "License: AGPL", "AGPL license", "under the AGPL",
    ],
    "isc": [
        "ISC License", "License: ISC", "Identifier: ISC", "ISC licensed", "licensed under ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "epl-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, Version 2.0", "terms of the Eclipse Public License", "EPL-2.0", "EPL v2.0"],
    "bsl-1.0": ["Boost Software License", "Boost Software License, Version 1.0", "Distributed under the Boost Software License", "BSL-1.0"],
    "unlicense": ["The Unlicense", "License: Unlicense", "Identifier: Unlicense", "This is free and unencumbered software released into the public domain"],
    "mpl-2.0": [
        "subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "SPDX-License-Identifier: MPL-2.0", "Mozilla Public License Version 2.0", "MPL-2.0", "MPL v2.0",
    ],
    "cc-by": ["licensed under CC BY 4.0", "available under CC BY 4.0", "Creative Commons Attribution 4.0 International License", "CC-BY-4.0 license", "CC BY 4.0", "licenses/by/4.0"],
    "cc-by-sa": ["licensed under CC BY-SA 4.0", "available under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License", "CC-BY-SA-4.0 license", "CC BY-SA 4.0", "licenses/by-sa/4.0"],
    "cc-by-nc": ["licensed under CC BY-NC 4.0", "available under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License", "CC-BY-NC-4.0 license", "CC BY-NC 4.0", "licenses/by-nc/4.0"],
    "cc0": ["Creative Commons CC0 1.0 Universal", "dedicated to the public domain under a CC0 license", "SPDX-License-Identifier: CC0-1.0", "CC0-1.0", "License: CC0", "CC0 license"],
}
UNKNOWN = "unknown"
# Surroundings of the phrases in training; {} stands for the phrase.
FRAMES = ("{}", "{}.", "This work is {}.", "This file is {}; see the file for details.", "Copyright 2019 The Authors. {}", "The source code is {}", "# {}", "All text on this page is {} unless noted", "Distributed as {} without warranty")
# Lines that speak of licences without naming a family.
DECOYS = (
    "a driving license is required", "the license was revoked last year", "licensed under a commercial agreement", "all rights reserved", "the license fee is due in version 2 of the contract",
    "see the license for the specific language", "a fishing licence for the public lake", "licensed to practise medicine", "the creative work of the commons committee", "released under pressure from the public",
    "License: see below", "License: commercial", "license number 3", "the general public in version 3 of the play", "a boost for software sales", "permission to use the hall for any purpose",
)
# A statement that something is not under a licence, up to where it turns to something else.
DENIED = r"(?i)\b(?:not|never|no longer|isn't|aren't)\s+(?:\w+\s+)?(?:licen[cs]ed|released|available|distributed|published|covered)\s+(?:under|by|as)\b(?:(?!\bbut\b|\binstead\b)[^;.]|\.(?=\d))*"
CONFIRMED = 0.7  # share of a phrase's word pairs that a paragraph must hold


def _phrase_pairs(phrase: str) -> list[str]:
    kept = "".join(c if c.isalnum() or c == "." else " " for c in phrase.lower()).split()
    words = [word.rstrip(".") for word in kept if word.strip(".")]
    return [f"{a} {b}" for a, b in zip(words, words[1:])] or words


def _telling(family: str, pairs: list[str]) -> list[str]:
    """Pairs that tell a phrase from the phrases of other families that hold enough of it to confirm it."""
    others = [set(_phrase_pairs(phrase)) for name, phrases in PHRASES.items() if name != family for phrase in phrases]
    return sorted({pair for other in others if len(other & set(pairs)) >= CONFIRMED * len(pairs) for pair in set(pairs) - other})


def _cues() -> str:
    """A pattern found in every text that can confirm a phrase.

    A phrase needs all its telling pairs, so one of them will do. Without any,
    so many pairs are taken that not all of them can be missing.
    """
    cues: dict[str, set[str]] = {}
    uses = Counter(pair for phrases in PHRASES.values() for phrase in phrases for pair in set(_phrase_pairs(phrase)))

    def rare(pair: str) -> tuple[int, int, str]:
        return -uses[pair], len(pair), pair

    for family, phrases in PHRASES.items():
        for pairs in map(_phrase_pairs, phrases):
            longest = sorted(_telling(family, pairs), key=rare)[-1:] or sorted(set(pairs), key=rare)[-int((1 - CONFIRMED) * len(pairs) + 1.001) :]
            for pair in longest:
                first, _, second = pair.replace(".", r"\.").replace("license", "licen[cs]e").partition(" ")
                cues.setdefault(first, set()).add(second)
    starts = [first + (r"[^\p{L}\p{N}]+(?:" + "|".join(sorted(seconds)) + ")" if all(seconds) else "") for first, seconds in sorted(cues.items())]
    return r"(?i)(?<![a-z0-9])(?:" + "|".join(starts) + ")"


# Paragraphs without a match can't be confirmed and aren't looked at further.
CUES = _cues()
PARAGRAPH_END = r"(?:\r\n?|\n)(?:[^\p{L}\p{N}\r\n]*(?:\r\n?|\n))+"


@dataclass
class LicenceModel:
    families: list[str]
    bias: list[float]
    weights: dict[str, list[float]]  # by n-gram
    least: float  # calibrated probability, against unknown, that a family needs


def _let(value: Column, use) -> Column:
    """`use(value)` with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def _texts(values: Iterable[str]) -> Column:
    """A constant array of texts without tabs."""
    return F.split(F.lit("\t".join(values)), "\t")


def word_grams(line: Column) -> Column:
    """Distinct words and pairs of words of a line; dots stay inside numbers."""
    plain = F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"\.(?!\d)", " "), r"[^\p{L}\p{N}.]+", " "))
    plain = F.regexp_replace(plain, r"\blicence", "license")
    return _let(F.split(plain, " "), lambda words: F.array_distinct(F.concat(words, _pairs(words))))


def _pairs(words: Column) -> Column:
    rest = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.filter(F.zip_with(words, rest, lambda a, b: F.concat_ws(" ", a, F.coalesce(b, F.lit("")))), lambda pair: ~pair.endswith(" "))


def train_licences(spark: SparkSession, documents: DataFrame, unknown_lines: int = 3000) -> LicenceModel:
    """Train on the phrases and on about `unknown_lines` lines of the corpus, one a document; a third calibrates."""
    known = [(family, frame.format(phrase)) for family, phrases in PHRASES.items() for phrase in phrases for frame in FRAMES]
    decoys = [(UNKNOWN, frame.format(line)) for line in DECOYS for frame in FRAMES]
    total = documents.count()
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < (1 << 30) * min(1.0, unknown_lines / max(1, total))
    line = F.split("text", r"[\r\n]+")[0]
    corpus = documents.filter(chosen).select(F.lit(UNKNOWN).alias("family"), F.substring(line, 1, 400).alias("line")).filter(~F.col("line").rlike(CUES))
    phrases = [F.struct(F.lit(family).alias("family"), F.lit(phrase).alias("phrase")) for family, texts in PHRASES.items() for phrase in texts]
    hosted = corpus.withColumn("one", F.array(*phrases)[F.pmod(F.xxhash64("line"), F.lit(len(phrases))).cast("int")])
    hosted = hosted.select("one.family", F.concat_ws(" ", "line", "one.phrase").alias("line"))  # phrases amid other text
    rows = spark.createDataFrame(known + decoys, "family string, line string").unionAll(corpus).unionAll(hosted)
    rows = rows.select("family", "line", word_grams(F.col("line")).alias("grams"), (F.pmod(F.xxhash64("line"), F.lit(3)) == 0).alias("kept_out")).cache()

    families = [UNKNOWN, *sorted(PHRASES)]
    label = F.array_position(F.array(*map(F.lit, families)), F.col("family")).cast("double") - 1
    training = rows.filter((F.col("family") != UNKNOWN) | ~F.col("kept_out"))
    counter = CountVectorizer(inputCol="grams", outputCol="features", binary=True, minDF=3, vocabSize=4000).fit(training)
    fitted = LogisticRegression(family="multinomial", regParam=0.002, elasticNetParam=0.5, maxIter=60).fit(counter.transform(training.withColumn("label", label)))
    weights = fitted.coefficientMatrix.toArray()
    used = {gram: weights[:, k].tolist() for k, gram in enumerate(counter.vocabulary) if abs(weights[:, k]).max() > 1e-6}
    unknown = fitted.transform(counter.transform(rows.filter((F.col("family") == UNKNOWN) & F.col("kept_out"))))
    chances = vector_to_array("probability")
    highest = F.array_max(F.slice(chances, 2, len(families)))
    least = unknown.agg(F.percentile_approx(highest / (highest + chances[0]), 0.995)).first()[0]
    rows.unpersist()
    return LicenceModel(families, fitted.interceptVector.toArray().tolist(), used, max(0.5, min(0.95, least or 0.5)))


def _judged(paragraph: Column, model: LicenceModel) -> Column:
    """family, probability and line for each family that a paragraph names."""
    weights = F.create_map(*[F.lit(x) if isinstance(x, str) else F.array(*map(F.lit, x)) for item in model.weights.items() for x in item])
    none = F.array(*[F.lit(0.0)] * len(model.families))

    in_phrases = sorted({pair for phrases in PHRASES.values() for phrase in phrases for pair in _phrase_pairs(phrase)})

    def confirmed(held: Column, family: str) -> Column:
        """Whether the pairs of phrases that a paragraph holds are enough of one of the family's."""
        fits = []
        for pairs in map(_phrase_pairs, PHRASES[family]):
            enough = F.size(F.array_intersect(held, _texts(pairs))) >= CONFIRMED * len(set(pairs))
            telling = _telling(family, pairs)
            fits.append(enough & (F.size(F.array_except(_texts(telling), held)) == 0) if telling else enough)
        return F.greatest(*fits) if len(fits) > 1 else fits[0]

    def judge(grams: Column) -> Column:
        sums = F.aggregate(grams, F.array(*map(F.lit, model.bias)), lambda total, gram: F.zip_with(total, F.coalesce(weights[gram], none), lambda a, b: a + b))
        known = F.struct(sums.alias("total"), F.array_intersect(grams, _texts(in_phrases)).alias("held"))
        return _let(known, lambda one: F.filter(F.array(*[choose(one["held"], one["total"], k) for k in range(1, len(model.families))]), lambda named: named.isNotNull()))

    def choose(held: Column, total: Column, k: int) -> Column:
        chance = 1 / (1 + F.exp(total[0] - total[k]))
        named = F.struct(F.lit(model.families[k]).alias("family"), chance.alias("probability"), paragraph.alias("line"))
        return F.when((chance >= model.least) & confirmed(held, model.families[k]), named)

    return _let(word_grams(F.regexp_replace(paragraph, DENIED, " ")), judge)


def with_licences(documents: DataFrame, model: LicenceModel, column: str = "licences") -> DataFrame:
    """Add an array of (family, probability, line) for the paragraphs that name licences, in their order.

    `line` is the paragraph with its lines joined. One that names several
    families has an entry for each. The array is empty for texts that name none,
    null and empty ones included.
    """
    cued = F.when(F.col("text").rlike(CUES), F.filter(F.split("text", PARAGRAPH_END), lambda paragraph: paragraph.rlike(CUES)))
    paragraphs = F.coalesce(cued, F.array().cast("array<string>"))
    joined = F.transform(paragraphs, lambda paragraph: F.trim(F.regexp_replace(paragraph, r"[\r\n]+", " ")))
    return documents.withColumn(column, F.flatten(F.transform(joined, lambda paragraph: _judged(paragraph, model))))
