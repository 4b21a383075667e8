"""Find license notices in texts, also reworded ones.

Every run of two or three words of a text is looked up among those of known
notices. A hit votes for the offset between text and notice. Votes for one offset,
or for neighbouring ones where words were put in or left out, make a span, which
counts if enough of the notice lies in it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases that count wherever they stand, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Usual notices of licenses, by label.
NOTICES = {
    "mit": (
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ),
    "bsd": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that",),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    "lgpl": ("licensed under the GNU Lesser General Public License",),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License",),
    "isc": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial"),
    "cc-by-sa": ("Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike"),
    "public-domain": ("released into the public domain",),
}

GRAM = 3  # words looked up together; two for a phrase of two
SLACK = 3  # words put in or left out at one place
SIMILAR = 0.6
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _grams(spark: SparkSession) -> DataFrame:
    """The word runs of all notices. The row of offset NULL stands for the beginning of a text."""
    rows = [("", None, None, None, None, None, None)]
    for label, notice in [*((v, k) for k, v in PHRASES.items()), *((k, n) for k, notices in NOTICES.items() for n in notices)]:
        words = [w for w in re.split(_SEPARATORS, notice.lower()) if w]
        for at in range(max(len(words) - GRAM + 1, 1)):
            rows.append((*[*words[at : at + GRAM], None][:3], notice, label, at, len(words)))
    names = "first string, second string, third string, notice string, label string, offset int, size int"
    return spark.createDataFrame(rows, names).withColumn("code", F.xxhash64("first", "second"))


def license_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key, n_words, and the license notices it
    holds (``found``: notice, label, start, end, similarity), by start.

    Words are runs of letters, digits and characters beyond ASCII, counted from 0;
    ``end`` is exclusive. A notice needs 60 % of its words in a span that is not much
    longer; the short ``PHRASES`` match only exactly, at every place. A NULL text is
    empty, repeated rows come back as often, and other columns don't matter.
    """
    folded = F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _LOWER)
    # The spaces put an empty word at both ends: the first stands for the text itself.
    rows = docs.select(
        F.col(key).alias("key"), F.xxhash64(text).alias("body"), F.split(F.concat(F.lit(" "), folded, F.lit(" ")), _SEPARATORS).alias("words")
    )
    placed = rows.select("key", "body", "words", F.posexplode("words").alias("at", "word"))
    placed = placed.withColumn("following", F.when(F.col("at") > 0, F.coalesce(F.get("words", F.col("at") + 1), F.lit(""))))
    grams = F.broadcast(_grams(docs.sparkSession))  # a few hundred rows, whatever the input
    same = (
        (F.xxhash64("word", "following") == F.col("code")) & (F.col("word") == F.col("first"))
        & F.col("following").eqNullSafe(F.col("second"))
        & (F.col("third").isNull() | (F.get("words", F.col("at") + 2) == F.col("third")))
    )
    votes = placed.join(grams, same).select(
        "key", "body", (F.size("words") - 2).cast("long").alias("n_words"), "notice", "label", "size", "offset",
        (F.col("at") - 1).alias("at"),
    ).repartition("key", "body")
    text_of = ["key", "body"]
    diagonals = votes.withColumn("diagonal", F.col("at") - F.col("offset")).groupBy(*text_of, "n_words", "notice", "label", "size", "diagonal").agg(
        F.count("*").alias("votes"), F.bit_or(F.expr("shiftleft(1L, offset)")).alias("held"), F.min("at").alias("start"), F.max("at").alias("last")
    )
    along = Window.partitionBy(*text_of, "notice", "label").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("size") > GRAM, SLACK).otherwise(0)
    spans = diagonals.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("span", F.sum("apart").over(along))
    spans = spans.groupBy(*text_of, "n_words", "notice", "label", "size", "span").agg(
        F.max("votes").alias("votes"), F.bit_or("held").alias("held"), F.min("start").alias("start"), F.max("last").alias("last")
    )
    held = F.expr(f"bit_count(held | shiftleft(held, 1) | if(size < {GRAM}, 0L, shiftleft(held, 2)))")
    spans = spans.withColumn("end", F.col("last") + F.least("size", F.lit(GRAM)))
    spans = spans.withColumn("similarity", held / F.greatest("size", F.col("end") - F.col("start")))
    match = F.struct(*[F.col(c).cast("long").alias(c) for c in ("start", "end")], "notice", "label", "similarity")
    texts = spans.groupBy(*text_of, "n_words").agg(
        F.max(F.when(F.col("notice").isNull(), F.col("votes"))).alias("copies"),
        F.array_sort(F.collect_list(F.when(F.col("similarity") >= SIMILAR, match))).alias("found"),
    )
    return texts.select("key", "n_words", "found", F.explode(F.sequence(F.lit(1), "copies"))).select(F.col("key").alias(key), "n_words", "found")


def joined_labels(found: Column) -> Column:
    """The distinct labels of some spans, sorted, with commas between."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda m: m["label"]))), ",")
