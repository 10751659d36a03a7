"""Find license notices in texts by an exact set-similarity join with known notices.

A notice is found where a block of text holds at least `CONTAINMENT` of its distinct
words. Words are ordered by how many documents hold them, rarest first. A block that
holds enough of a notice shares one of the notice's first words, so only such blocks are
joined; how many words lie behind a shared word in both lists limits what else they can
share, and blocks that are too short or too late are left out before words are compared.

Blocks overlap by half and are sized by powers of two, so that any run of words as long
as a notice lies whole in a block at most four times as long.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbox.session import checkpointed, table_path

CONTAINMENT = 0.9
SEPARATORS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"

#: Phrases that name a license wherever their words stand in a row.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: The usual wording of license notices, with their labels.
NOTICES = [
    ("all-rights-reserved", "All rights reserved"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. "
               "You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("gpl", "licensed under the GNU General Public License, version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License "
            "as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose "
            "with or without fee is hereby granted"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]


def words_of(text: Column | str) -> Column:
    """Lower-case words of a whole text: letters and digits, and all characters from U+0080 up.

    `lower` also changes letters beyond A to Z, but none of them into a letter of `PHRASES`.
    """
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def phrase_places(words: Column) -> Column:
    """(`start`, `label`) of each place where the words of a phrase stand in a row."""
    def found(phrase: str, label: str) -> Column:
        first, *others = phrase.split()
        starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: reduce(
            lambda held, k: held & F.coalesce(F.get(words, i + k) == others[k - 1], F.lit(False)),
            range(1, len(others) + 1), F.get(words, i) == first))
        return F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(label).alias("label")))

    nothing = F.array().cast("array<struct<start: int, label: string>>")
    # Every phrase ends in the same word, which most texts lack.
    return F.when(F.array_contains(words, "license"),
                  F.concat(*(found(phrase, label) for phrase, label in PHRASES.items()))).otherwise(nothing)


def by_rarity(texts: DataFrame, tokens: list[str]) -> list[str]:
    """The tokens ordered by how many texts hold them, rarest first."""
    held = texts.select(F.explode(F.array_intersect(F.array(*map(F.lit, tokens)), words_of("text"))).alias("token"))
    counts = {r.token: r.n for r in held.groupBy("token").agg(F.count("*").alias("n")).collect()}
    return sorted(tokens, key=lambda token: (counts.get(token, 0), token))


def text_blocks(words: Column, half: int, order: Column) -> Column:
    """For blocks of `2 * half` words, one every `half`, the known tokens they hold, in order."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(words) - 1) / half).cast("int")), lambda i: F.struct(
        F.lit(half).alias("half"), F.array_intersect(order, F.slice(words, i * half + 1, 2 * half)).alias("held")))


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None,
                  containment: float = CONTAINMENT) -> DataFrame:
    """License phrases and notices in each whole text, one row per row of `docs`.

    `places` lists where phrases start, in words counted from 0. `labels` are those of
    phrases and notices, each once and sorted. `score` is the largest share of a
    notice's words found in one block, 1 for a phrase and 0 without a label. Null and
    empty texts have no words and no labels.
    """
    tokens_of = [(label, sorted({*filter(None, words)})) for label, words in (
        (label, "".join(c if c.isalnum() else " " for c in notice.lower()).split(" "))
        for label, notice in (NOTICES if notices is None else notices))]
    order = by_rarity(docs, sorted({t for _, tokens in tokens_of for t in tokens}))
    known = F.array(*map(F.lit, order))
    prefixes, halves = [], {}
    for label, tokens in tokens_of:
        tokens = sorted(tokens, key=order.index)
        needed = math.ceil(containment * len(tokens) - 1e-9)
        half = 1 << max(1, len(tokens) - 1).bit_length()
        halves.setdefault(half, []).append(needed)
        prefixes += [(label, half, needed, tokens, place, token)
                     for place, token in enumerate(tokens[:len(tokens) - needed + 1])]
    names = ("label", "half", "needed", "tokens", "place", "token")
    index = docs.sparkSession.range(1).select(F.inline(F.array(*(
        F.struct(*(F.lit(value).alias(name) for name, value in zip(names, row))) for row in prefixes))))
    first = F.array(*map(F.lit, sorted({row[-1] for row in prefixes})))

    words = docs.select(F.struct("*").alias("row"), words_of("text").alias("words"))
    blocks = F.concat(*(F.filter(text_blocks(F.col("words"), half, known), lambda b: F.size(b.held) >= min(needed))
                        for half, needed in sorted(halves.items())))
    # Stored, as the number that tells rows apart is not the same when worked out again.
    scanned = checkpointed(words.select(
        F.monotonically_increasing_id().alias("number"), F.col("row.doc_id").alias("doc_id"),
        F.size("words").cast("long").alias("n_words"), phrase_places(F.col("words")).alias("places"),
        F.when(F.arrays_overlap("words", first), blocks).alias("blocks")))

    shared = scanned.select("number", F.posexplode("blocks").alias("at", "block")).select(
        "number", "at", "block.*", F.posexplode("block.held").alias("i", "token"))
    behind = F.least(F.size("held") - F.col("i"), F.size("tokens") - F.col("place"))
    overlap = F.size(F.array_intersect("held", "tokens"))
    matched = (shared.join(F.broadcast(index), ["half", "token"])
               .where((F.size("held") >= F.col("needed")) & (behind >= F.col("needed")))
               .withColumn("overlap", overlap).where("overlap >= needed"))
    found = matched.groupBy("number").agg(
        F.collect_set("label").alias("noticed"), F.max(F.col("overlap") / F.size("tokens")).alias("share"))

    named = F.array_sort(F.array_distinct(F.concat(
        F.transform("places", lambda p: p.label), F.coalesce("noticed", F.array().cast("array<string>")))))
    return scanned.drop("blocks").join(found, "number", "left").select(
        "doc_id", "n_words", "places", named.alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def scan_licenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and labels of every document."""
    found = find_licenses(spark.read.parquet(table_path(data_dir, "documents")))
    starts = F.transform("places", lambda p: p.start.cast("long"))
    base = F.array_sort(F.array_distinct(F.transform("places", lambda p: p.label)))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(base, ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
