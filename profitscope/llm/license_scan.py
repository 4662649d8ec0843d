"""Which licence each file is under: from its own header, or from the nearest directory above that has one.

A header is an SPDX tag or one of the usual licence notices. Notices may stand
anywhere in a text: around each word that notices hinge on, as many words as the
notice has are compared with it as sparse TF-IDF vectors, once across line ends
and once within the sentence. Texts without any such word are left out before.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitscope.llm.tables import stored

#: Sentences by which texts usually name each licence. The licence's name is in the words in stars: a notice must hold them, and none of another licence.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the *Apache* License, Version *2.0*.",
        'Licensed under the *Apache* License, Version *2.0* (the "License"); you may not use this file except in compliance with the License.',
    ],
    "BSD-2-Clause": [
        "*BSD* *2-Clause* License",
        "Licensed under the *BSD* *2-Clause* License.",
        "*Redistribution* and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "BSD-3-Clause": [
        "*BSD* *3-Clause* License",
        "Licensed under the *BSD* *3-Clause* License.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to *endorse* or *promote* products derived from this software",
    ],
    "BSL-1.0": ["*Boost* Software License, Version *1.0*", "Licensed under the *Boost* Software License, Version *1.0*."],
    "CC0-1.0": ["Licensed under *CC0* *1.0*.", "This work is licensed under the Creative Commons *CC0* *1.0* Universal License."],
    "EPL-2.0": ["Licensed under the *Eclipse* Public License *2.0*.", "This program is made available under the terms of the *Eclipse* Public License *2.0*"],
    "ISC": ["Licensed under the *ISC* License.", "*Permission* to use, copy, modify, and/or distribute this software for any *purpose* with or without fee is hereby granted"],
    "MIT": ["Released under the *MIT* License.", "*Permission* is hereby granted, free of *charge*, to any person obtaining a copy of this software and associated documentation files"],
    "MPL-2.0": ["Licensed under the *Mozilla* Public License, version *2.0*.", "This Source Code Form is subject to the terms of the *Mozilla* Public License, v. *2.0*."],
    "Unlicense": ["This is free and *unencumbered* software released into the public domain."],
}
for _name, _long, _versions in [("GPL", "*General*", ["2", "3"]), ("LGPL", "*Lesser* *General*", ["2.1", "3"]), ("AGPL", "*Affero* *General*", ["3"])]:
    for _version in _versions:
        NOTICES[f"{_name}-{_version}" + ".0" * ("." not in _version)] = [
            f"*GNU* {_long} Public License Version *{_version}*",
            f"This work is licensed under the *GNU* {_long} Public License, version *{_version}*.",
            f"Licensed under the *GNU* {_long} Public License version *{_version}* or later.",
            f"under the terms of the *GNU* {_long} Public License as published by the Free Software Foundation, either version *{_version}* of the License",
            f"Licensed under the *{_name}v{_version}*.",
        ]
for _name, _long in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    for _version, _area in [("3.0", "Unported"), ("4.0", "International")]:
        NOTICES[f"CC-{_name}-{_version}"] = [f"Licensed under *CC* *{_name}* *{_version}*.", f"This work is licensed under a Creative Commons *{_long}* *{_version}* {_area} License."]
#: Licences that hold all the words of another one, and more.
EXTENDED = {"BSD-2-Clause": "BSD-3-Clause"}
#: Cosine from which words count as a notice.
LEAST_COSINE = 0.7
#: Names of files that speak for their whole directory.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)"


#: A word, version number or hyphenated name; plain enough to mean the same in Python and Java.
TERM = "[a-z0-9]+(?:[.-][a-z0-9]+)*"
#: Words that say nothing about a licence.
COMMON_WORDS = frozenset("a and any are by following for in is may not of or that the this to under with you".split())
#: Other words for "licensed" and "license".
SAME_WORDS = {r"\b(?:released|distributed|available|published)\b": "licensed", r"\blicence": "license"}
SENTENCE_END = r"\n|[.!?;:]\s"
_SPDX_NAME = r"\(*[A-Za-z0-9]+(?:[.-][A-Za-z0-9]+)*\+?\)*"
#: The licence expression after an SPDX tag.
SPDX_TAG = rf"(?i:SPDX-License-Identifier):[ \t]*({_SPDX_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_NAME})*)"


def _terms(text: str) -> list[str]:
    text = text.lower()
    for pattern, word in SAME_WORDS.items():
        text = re.sub(pattern, word, text)
    return [t for t in re.findall(TERM, text) if t not in COMMON_WORDS]


@dataclass
class NoticeTables:
    """Notices as rows: unit vectors, the weight of each term, and where in a notice its hinges stand."""

    vectors: list[tuple[int, str, float]]
    terms: list[tuple[str, float, bool]]
    hinges: list[tuple[str, int, str, int, int, list[str]]]
    unknown: float

    @classmethod
    def of(cls, notices: Mapping[str, Sequence[str]]) -> NoticeTables:
        texts = [(licence, text, _terms(text), set(_terms(" ".join(re.findall(r"\*(.+?)\*", text))))) for licence, held in notices.items() for text in held]
        held = Counter(term for _, _, terms, _ in texts for term in set(terms))
        rarity = {term: math.log((1 + len(texts)) / (1 + n)) + 1 for term, n in held.items()}
        names = set().union(*(own for *_, own in texts))
        vectors, hinges = [], []
        for number, (licence, text, terms, own) in enumerate(texts):
            counts = Counter(terms)
            length = math.sqrt(sum((n * rarity[t]) ** 2 for t, n in counts.items()))
            vectors += [(number, t, n * rarity[t] / length) for t, n in counts.items()]
            # Names such as MIT are everyday words in other languages, so notices rather hinge on "license".
            by = {t for t in terms if t.startswith("licens")} if "licens" in text.lower() else own
            hinges += [(t, number, licence, at, len(terms), sorted(own)) for at, t in enumerate(terms) if t in by]
        return cls(vectors, [(t, r, t in names) for t, r in rarity.items()], hinges, math.log(1 + len(texts)) + 1)


def _first(at: Column, longest: int) -> Column:
    """Where the words kept around a hinge begin."""
    return F.greatest(at - longest, F.lit(0))


def header_licences(files: DataFrame, path: str = "path", text: str = "text", notices: Mapping[str, Sequence[str]] = NOTICES) -> DataFrame:
    """The SPDX tag, or else the words closest to a notice, in each file that has one: file, own_licence and cosine (1 for a tag)."""
    spark = files.sparkSession
    known = NoticeTables.of(notices)
    longest = max(length for *_, length, _ in known.hinges)
    words = sorted({hinge[0] for hinge in known.hinges})
    telling = r"\b(?:" + "|".join(map(re.escape, words)) + r")\b"
    tags = files.select(F.col(path).alias("file"), F.regexp_extract(text, SPDX_TAG, 1).alias("licence")).where("licence <> ''")
    lowered = files.select(F.col(path).alias("file"), F.lower(F.col(text)).alias("body")).where(F.col("body").rlike(telling.replace("license", "licen[cs]e")))
    body = F.col("body")
    for pattern, word in SAME_WORDS.items():
        body = F.regexp_replace(body, pattern, word)
    parts = lowered.select("file", body.alias("body")).select("file", F.posexplode(F.concat(F.array("body"), F.split("body", SENTENCE_END))).alias("part", "words")).where(F.col("words").rlike(telling))
    terms = parts.select("file", "part", F.filter(F.regexp_extract_all("words", F.lit(TERM), F.lit(0)), lambda t: ~t.isin(*COMMON_WORDS)).alias("terms"))
    places = F.filter(F.transform("terms", lambda t, at: F.struct(t.alias("hinge"), at.alias("at"))), lambda x: x["hinge"].isin(*words))
    around = terms.select("file", "part", F.explode(F.transform(places, lambda x: F.struct(x["hinge"].alias("hinge"), x["at"].alias("at"), F.slice("terms", _first(x["at"], longest) + 1, F.lit(2 * longest)).alias("near")))).alias("x")).select("file", "part", "x.*")
    hinges = F.broadcast(spark.createDataFrame(known.hinges, "hinge string, notice int, licence string, offset int, length int, names array<string>"))
    begin = F.col("at") - F.col("offset")
    skipped = F.greatest(-begin, F.lit(0))
    window = F.slice("near", begin + skipped - _first(F.col("at"), longest) + 1, F.col("length") - skipped)
    windows = around.join(hinges, "hinge").select("file", "part", begin.alias("begin"), "notice", "licence", "names", window.alias("window")).where(F.size(F.array_except("names", "window")) == 0)
    place = ["file", "part", "begin", "notice", "licence", "content"]
    counted = windows.withColumn("content", F.xxhash64("window")).select(*place, F.explode("window").alias("term")).groupBy(*place, "term").agg(F.count("*").alias("times"))
    weights = F.broadcast(spark.createDataFrame(known.terms, "term string, rarity double, name boolean"))
    vectors = F.broadcast(spark.createDataFrame(known.vectors, "notice int, term string, share double"))
    weight = F.col("times") * F.coalesce("rarity", F.lit(known.unknown))
    named = F.coalesce("name", F.lit(False))
    scored = counted.join(weights, "term", "left").join(vectors, ["notice", "term"], "left").groupBy(*place).agg(
        F.round(F.sum(weight * F.coalesce("share", F.lit(0.0))) / F.sqrt(F.sum(weight * weight)), 6).alias("cosine"),
        F.count_if(named & F.col("share").isNull()).alias("other_names"),
    )
    near = scored.where((F.col("cosine") >= LEAST_COSINE) & (F.col("other_names") == 0))
    found = near.select("file", "cosine", "part", "begin", "licence").unionByName(tags.select("file", F.lit(1.0).alias("cosine"), F.lit(-1).alias("part"), F.lit(0).alias("begin"), "licence"))
    best = found.groupBy("file").agg(F.min(F.struct(F.col("part") >= 0, -F.col("cosine"), "part", "begin", "licence", "cosine")).alias("best"), F.collect_set(F.when(F.col("part") >= 0, F.col("licence"))).alias("all"))
    licence = F.col("best.licence")
    for shorter, longer in EXTENDED.items():
        licence = F.when((F.col("best.part") >= 0) & (licence == shorter) & F.array_contains("all", longer), longer).otherwise(licence)
    return best.select("file", licence.alias("own_licence"), "best.cosine")


def file_licences(files: DataFrame, path: str = "path", text: str = "text", notices: Mapping[str, Sequence[str]] = NOTICES) -> DataFrame:
    """One row per file: path, licence, cosine (null if inherited) and licence_from.

    licence_from is "header", or the directory whose licence file was nearest
    above ('' is the top). Both it and licence are null if there is none. Of
    several licence files in a directory the closest to a notice counts, then
    the first by name. SPDX expressions are given as written. Rows that share a path count as one file with all their
    texts; rows without a path are left out. Null and empty texts have no
    header. Other columns are not read.
    """
    named = files.where(F.col(path).isNotNull())
    own = stored(header_licences(named, path, text, notices), "header_licences")
    folder = F.regexp_replace("file", r"/?[^/]*$", "")
    heads = own.where(F.element_at(F.split("file", "/"), -1).rlike(LICENCE_FILE)).withColumn("folder", folder)
    ruling = heads.groupBy("folder").agg(F.min(F.struct(-F.col("cosine"), "file", "own_licence")).alias("best")).select(F.col("folder").alias("above"), F.col("best.own_licence").alias("ruling"))
    paths = named.select(F.col(path).alias("file")).distinct().withColumn("folder", folder)
    steps = F.split("folder", "/")
    upwards = paths.select("folder").distinct().select("folder", F.explode(F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(steps, 1, n), "/").alias("above")))).alias("up"))
    inherited = upwards.select("folder", "up.*").join(ruling, "above").groupBy("folder").agg(F.max(F.struct("depth", "above", "ruling")).alias("nearest"))
    joined = paths.join(own, "file", "left").join(inherited, "folder", "left")
    return joined.select(
        F.col("file").alias(path),
        F.coalesce("own_licence", "nearest.ruling").alias("licence"),
        "cosine",
        F.when(F.col("own_licence").isNotNull(), "header").otherwise(F.col("nearest.above")).alias("licence_from"),
    )
