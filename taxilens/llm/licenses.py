"""License notices found by MinHash bands and verified by shingle containment.

Texts and notices are reduced to lower-case words and cut into shingles of
three words. A window of three shingles slides over the text one word at a
time. Its MinHash signature has four bands of one value: two windows that
share half of their shingles collide in a band with a probability of 94
percent, equal ones always. Windows of the notices are few, so their band
values are a fixed set that the scan compares with. Around each collision the
notice's shingles are then counted exactly; a notice counts as found if the
text holds at least ``CONTAINMENT`` of them there.

Everything is a column expression over whole texts; no row is moved between
tasks.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.llm.tables import documents

SHINGLE_WORDS, WINDOW = 3, 3
CONTAINMENT = 0.8
#: Constants of the four MinHash permutations.
BANDS = (0x1B873593CC9E2D51, 0x2545F4914F6CDD1D, 0x5851F42D4C957F2D, 0x14057B7EF767814F)

_GNU_HEADER = "it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License"
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. "
)
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. "
)
_BSD_END = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS"

#: Notices by SPDX identifier: usual short statements, the standard file headers, and the openings or terms of full texts.
STATEMENTS = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License 2.0.",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Apache License Version 2.0, January 2004",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        _GNU_HEADER.format("General Public License", "3"),
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        _GNU_HEADER.format("General Public License", "2"),
        "it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    ),
    "LGPL-3.0": (
        "Licensed under the GNU Lesser General Public License, version 3.",
        _GNU_HEADER.format("Lesser General Public License", "3"),
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ),
    "LGPL-2.1": (
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        _GNU_HEADER.format("Lesser General Public License", "2.1"),
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    ),
    "LGPL-2.0": (
        _GNU_HEADER.format("Library General Public License", "2"),
        "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",
    ),
    "AGPL-3.0": (
        "Licensed under the GNU Affero General Public License, version 3.",
        _GNU_HEADER.format("Affero General Public License", "3"),
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
        "Mozilla Public License Version 2.0 1. Definitions",
    ),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE",
    ),
    "BSD-2-Clause": (
        _BSD_TERMS + _BSD_END,
        "Licensed under the BSD 2-Clause License.",
    ),
    "BSD-3-Clause": (
        _BSD_TERMS + _BSD_NAMES + _BSD_END,
        "Licensed under the BSD 3-Clause License.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "Licensed under the ISC License.",
    ),
    "0BSD": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted.",
    ),
    "Zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions",
    ),
    "BSL-1.0": (
        "Distributed under the Boost Software License, Version 1.0.",
        "Boost Software License - Version 1.0 - August 17th, 2003",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "licensed under a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC0-1.0": ("Released under CC0 1.0 Universal.", "CC0 1.0 Universal Creative Commons Legal Code"),
}
NOTICES = {name: (*texts, f"SPDX-License-Identifier: {name}") for name, texts in STATEMENTS.items()}


def with_shingles(texts: DataFrame) -> DataFrame:
    """``texts`` with ``shingles``, the hashes of every three words in a row."""
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    words = F.transform(F.split(plain, " "), lambda word: F.xxhash64(word))
    following = lambda i, ahead: F.get("license_words", i + ahead)
    shingle = lambda word, i: F.xxhash64(word, *(following(i, ahead) for ahead in range(1, SHINGLE_WORDS)))
    texts = texts.withColumn("license_words", words)
    count = F.greatest(F.size("license_words") - SHINGLE_WORDS + 1, F.lit(0))
    return texts.withColumn("shingles", F.slice(F.transform("license_words", shingle), F.lit(1), count)).drop(
        "license_words"
    )


def band_value(shingle: Column, at: Column, permutation: int) -> Column:
    """MinHash of the window that starts at a shingle; windows at the end of a text are shorter."""
    ahead = [F.get("shingles", at + step).bitwiseXOR(F.lit(permutation)) for step in range(1, WINDOW)]
    return F.least(shingle.bitwiseXOR(F.lit(permutation)), *ahead)


def notice_table(spark: SparkSession, notices: Mapping[str, tuple[str, ...]]) -> list[tuple[str, list[int], list[list[int]]]]:
    """License, shingles and band values of each notice; as small as the list of notices."""
    rows = [(name, text) for name, texts in notices.items() for text in texts]
    table = with_shingles(spark.createDataFrame(rows, "license string, text string"))

    def band(permutation: int) -> Column:
        return F.transform("shingles", lambda shingle, at: band_value(shingle, at, permutation))

    bands = [band(permutation).alias(f"band{i}") for i, permutation in enumerate(BANDS)]
    return [(row[0], row[1], list(row[2:])) for row in table.select("license", "shingles", *bands).collect()]


def find_licenses(docs: DataFrame, notices: Mapping[str, tuple[str, ...]] = NOTICES) -> DataFrame:
    """``doc_id, license, containment, word`` for each license that a document of ``docs`` names.

    ``word`` is where the best match begins, counted in words from 0. A
    document without a notice, and so a NULL or empty text, has no row. A
    place that fits several notices equally well counts for the longest one.
    Rows that share a ``doc_id`` count as one document. Other columns are
    ignored.
    """
    table = notice_table(docs.sparkSession, notices)
    values = [sorted({value for _, _, bands in table for value in bands[band]}) for band in range(len(BANDS))]

    def collides(place: Column) -> Column:
        hits = [
            band_value(place["shingle"], place["at"], permutation).isin(values[band])
            for band, permutation in enumerate(BANDS)
        ]
        return hits[0] | hits[1] | hits[2] | hits[3]

    places = F.transform("shingles", lambda s, i: F.struct(s.alias("shingle"), i.alias("at")))
    scanned = with_shingles(docs.select("doc_id", "text")).select(
        "doc_id", "shingles", F.filter(places, collides).alias("places")
    )
    # An inner explode would push a filter on the arrays below the columns they are made from.
    found = scanned.select("doc_id", "shingles", F.explode_outer("places").alias("place")).where("place is not null")
    found = found.select("doc_id", "shingles", "place.at")

    known = [
        {"license": name, "size": len(set(shingles)), "length": len(shingles), "shingles": shingles} for name, shingles, _ in table
    ]
    shapes = "array<struct<license:string,size:int,length:int,shingles:array<long>>>"

    def match(notice: Column) -> Column:
        # Wherever in a notice the place lies, the whole notice is in reach.
        begin = F.greatest(F.col("at") - notice["length"], F.lit(0))
        near = F.slice("shingles", begin + 1, 2 * notice["length"] + 1)
        held = F.size(F.array_intersect(near, notice["shingles"])) / notice["size"]
        opening = F.array_position(near, F.get(notice["shingles"], F.lit(0))).cast("int")
        word = F.when(opening > 0, begin + opening - 1).otherwise(F.col("at"))
        return F.struct(
            held.alias("containment"), notice["size"].alias("size"), notice["license"].alias("license"), word.alias("word")
        )

    # Notices of one license's versions differ in a word or two: each place counts for the closest only,
    # and for the longest of those that are equally close.
    candidates = F.transform(F.from_json(F.lit(json.dumps(known)), shapes), match)
    matches = found.select("doc_id", F.array_max(candidates).alias("match"))
    best = F.max(F.struct("match.containment", (-F.col("match.word")).alias("before")))
    return matches.where(F.col("match.containment") >= CONTAINMENT).groupBy(
        "doc_id", F.col("match.license").alias("license")
    ).agg(best.alias("best")).select("doc_id", "license", "best.containment", (-F.col("best.before")).alias("word"))


def run_find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses named in all documents."""
    return find_licenses(documents(spark, folder))
