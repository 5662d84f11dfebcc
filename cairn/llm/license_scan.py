"""License notices in texts, in DataFrame functions only.

Texts are cut into windows that overlap by half, in a few sizes that suit the templates. MinHash bands of a window
retrieve templates, and a match is confirmed on its exact share of the template's five-word shingles.
With 24 bands of one minhash, a window that holds a whole template, and so at least a fourth of it is the template, retrieves it with
probability 0.999.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

SHINGLE_WORDS = 5
BANDS = 24
#: Share of a template's shingles that a window must hold.
CONTAINED = 0.75

#: Common notices by SPDX identifier.
TEMPLATES = {
    "MIT": "Released under the MIT License.",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-text": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "BSD-text": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "ISC-text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
}


def _shingles(words: Column) -> Column:
    """Hashes of all runs of five words, in their order."""
    run = words
    for k in range(2, SHINGLE_WORDS + 1):
        run = F.zip_with(run, F.slice(words, F.lit(k), F.greatest(F.size(words), F.lit(1))), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
    return F.array_compact(run)


def _word_hashes(text: Column) -> Column:
    """Hashes of the words: runs of ASCII letters and digits in lower case; other characters part them."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " ")), " ")
    return F.transform(words, lambda w: F.xxhash64(w))


def _bands(part: Column) -> Column:
    """One key for each band: its number and the least hash of the window's shingles under its seed."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.xxhash64(band, F.array_min(F.transform(part, lambda s: F.xxhash64(s, band)))))


def _prepared(df: DataFrame, templates: Mapping[str, str]) -> list:
    """Shingles, window size and band keys of the templates, a table of a few rows for each template."""
    spark = df.sparkSession
    rows = spark.createDataFrame(list(templates.items()), "license string, notice string")
    rows = rows.withColumn("words", _word_hashes(F.col("notice"))).withColumn("part", F.array_distinct(_shingles(F.col("words")))).where(F.size("part") > 0)
    return rows.select("license", "part", _bands(F.col("part")).alias("bands")).collect()


def window_size(shingles: int) -> int:
    """Power of two whose overlapping windows hold every run of so many shingles whole."""
    return 1 if shingles == 1 else 1 << (2 * shingles - 1).bit_length()


def find_licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Notices found in texts: doc_id, license, contained (share of the template's shingles), word (number of the first word of the window).

    One row for each document and template, that of the best and first window. Null and empty texts and texts without a notice
    give none. Templates of fewer than five words are not searched; their number should stay in the hundreds. Rows that repeat an id are one document.
    """
    known = _prepared(docs, templates)
    spark = docs.sparkSession
    if not known:
        return spark.createDataFrame([], "doc_id bigint, license string, contained double, word int")
    longs = lambda values: F.lit(sorted(set(values))).cast("array<bigint>")
    every = longs(s for r in known for s in r["part"])
    keys = longs(b for r in known for b in r["bands"])
    lookup = spark.createDataFrame([(r["license"], window_size(len(r["part"])), r["part"], b) for r in known for b in r["bands"]],
                                   "license string, size int, template array<bigint>, band bigint").distinct()

    def windows(found: Column) -> Column:
        parts = []
        for size in sorted({window_size(len(r["part"])) for r in known}):
            step = max(1, size // 2)
            starts = F.sequence(F.lit(0), F.greatest(F.size(found) - 1, F.lit(0)), F.lit(step))
            parts.append(F.transform(starts, lambda at: F.struct(F.lit(size).alias("size"), at.cast("int").alias("word"), F.slice(found, at + 1, F.lit(size)).alias("part"))))
        # A window without any shingle of a template cannot hold one.
        return F.filter(F.concat(*parts), lambda w: F.arrays_overlap(w["part"], every))

    hashes = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.transform(F.array(_word_hashes(F.col(text_col).cast("string"))), _shingles)[0].alias("found"))
    holding = F.transform(F.array("found"), lambda f: F.when(F.arrays_overlap(f, every), windows(f)))[0]
    parts = hashes.select("doc_id", F.explode(holding).alias("w"))
    near = parts.select("doc_id", "w", F.explode(F.array_intersect(_bands(F.col("w.part")), keys)).alias("band"))
    met = near.join(F.broadcast(lookup), (near["band"] == lookup["band"]) & (near["w.size"] == lookup["size"]))
    share = F.size(F.array_intersect("w.part", "template")) / F.size("template")
    sure = met.select("doc_id", "license", share.alias("contained"), F.col("w.word").alias("word")).where(F.col("contained") >= CONTAINED)
    return sure.groupBy("doc_id", "license").agg(F.max("contained").alias("contained"), F.min_by("word", F.struct(-F.col("contained"), "word")).alias("word"))
