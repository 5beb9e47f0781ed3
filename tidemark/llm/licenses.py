"""Finding license notices in texts.

Two searches add up. Named licenses are places where a phrase like ``mit
license`` stands word for word. Notices that were reworded or broken up are
found by an exact set-similarity join of text blocks with known notices: a
block matches when it holds at least a given share of a notice's words.

The join looks at few blocks. The words of all notices are ordered by how many
documents hold them, rarest first. A block that holds enough words of a notice
shares one of the notice's first words (prefix filter), holds enough words of
any notice at all (length filter), and has enough words left after the first
shared one (positional filter). Only such pairs are compared in full.
"""

from __future__ import annotations

from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import let, read, staged
from tidemark.session import ship_package

#: Phrases that name a license, with its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Sentences by which texts are put under a license, with its label.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
)
#: Share of a notice's different words that a block has to hold.
CONTAINED = 0.8
#: Words in a block; blocks begin every half block, so any passage of half a block lies in one.
BLOCK = 64

# Letters and digits of ASCII, lower-cased, and all bytes of other characters stay; the rest becomes a space.
_NORMAL = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
                for b in range(256))


def normal_text(text: Column) -> Column:
    """The words of a text, lower-cased in A-Z, with one space between; empty for null."""
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([b" ".join((t.as_py() or b"").translate(_NORMAL).split()).decode() for t in texts.cast(pa.binary())], pa.string())

    return F.arrow_udf(of, "string")(text)


def _split(normal: Column) -> Column:
    return F.when(normal != "", F.split(normal, " ", -1)).otherwise(F.array().cast("array<string>"))


def named(words: Column, phrases: dict[str, str] = PHRASES) -> Column:
    """Every place where a phrase stands, as an array of ``label`` and the number of its first word."""
    kind = "array<struct<label:string,word:int>>"
    lasts = sorted({p.split()[-1] for p in phrases})

    def at(word: Column, i: Column) -> Column:
        found = F.lit(None).cast("struct<label:string,word:int>")
        for phrase, label in phrases.items():
            parts = phrase.split()
            first = i - (len(parts) - 1)
            fits = (word == parts[-1]) & (first >= 0)
            for k, part in enumerate(parts[:-1]):
                fits &= F.get(words, first + k) == part
            found = F.when(fits, F.struct(F.lit(label).alias("label"), first.alias("word"))).otherwise(found)
        return found

    places = F.filter(F.transform(words, at), lambda p: p.isNotNull())
    return F.when(F.arrays_overlap(words, F.array(*map(F.lit, lasts))), places).otherwise(F.array().cast(kind)).cast(kind)


def _notice_table(spark: SparkSession, notices: tuple[tuple[str, str], ...], order: list[str], contained: float) -> DataFrame:
    """One row for each notice: its words in the common order and how many of them a block needs."""
    place = {word: k for k, word in enumerate(order)}
    rows = []
    for k, (label, text) in enumerate(notices):
        words = sorted(set(text.encode().translate(_NORMAL).decode().split()), key=place.__getitem__)
        rows.append((k, label, words, ceil(contained * len(words) - 1e-9)))
    return spark.createDataFrame(rows, "notice int, label string, words array<string>, need int")


def _blocks(words: Column, order: list[str], need: int, prefixes: list[str], size: int) -> Column:
    """For each block that passes the length filter and holds a word of some prefix, the notices' words in it, in order."""
    half, vocabulary = size // 2, F.array(*map(F.lit, order))
    starts = F.sequence(F.lit(0), F.greatest(F.ceil(F.size(words) / half).cast("int") - 2, F.lit(0)))
    held = F.transform(starts, lambda k: F.array_intersect(vocabulary, F.slice(words, k * half + 1, F.lit(size))))
    return F.filter(held, lambda b: (F.size(b) >= need) & F.arrays_overlap(b, F.array(*map(F.lit, prefixes))))


def find_licenses(docs: DataFrame, into: str, text: str = "text", notices: tuple[tuple[str, str], ...] = NOTICES,
                  contained: float = CONTAINED, block: int = BLOCK) -> DataFrame:
    """Add column ``into`` with the license notices of each document.

    It is a struct of ``n_words``, ``named`` (see there), ``matches`` (label
    and share of each known notice that some block holds) and ``score`` (the
    largest share, 1 where a license is named, 0 without any). Words are runs
    of ASCII letters and digits and other non-ASCII characters. A null or empty
    text has none. Equal rows get equal results and an empty table stays empty.

    Notices are few and part of the query, so their words go to every task.
    They should have no more words than half a block. The documents are
    written once; only the columns given are carried along.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = sorted({w for _, t in notices for w in t.encode().translate(_NORMAL).decode().split()})
    words = _split(normal_text(F.col(text)))
    counts = docs.select(F.explode(F.array_intersect(F.array(*map(F.lit, known)), words)).alias("word")).groupBy("word").count()
    frequency = {r["word"]: r["count"] for r in counts.collect()}
    order = sorted(known, key=lambda w: (frequency.get(w, 0), w))
    table = _notice_table(spark, notices, order, contained)
    rows = table.collect()
    need = min((r["need"] for r in rows), default=1)
    prefixes = sorted({w for r in rows for w in r["words"][:len(r["words"]) - r["need"] + 1]})

    scanned = let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), named(w).alias("named"),
                                            _blocks(w, order, need, prefixes, block).alias("blocks")))
    numbered = staged(docs.withColumns({"_scan": scanned, "_row": F.monotonically_increasing_id()}), "scanned-documents")
    blocks = numbered.select("_row", F.explode("_scan.blocks").alias("held"))
    found = blocks.select("_row", "held", F.posexplode(F.slice("held", F.lit(1), F.size("held") - need + 1)).alias("at", "word"))
    starts = table.select("*", F.posexplode(F.slice("words", F.lit(1), F.size("words") - F.col("need") + 1)).alias("first", "word"))
    shared = F.size(F.array_intersect("held", "words"))
    pairs = found.join(starts, "word").where(
        (F.size("held") >= F.col("need"))
        & (F.least(F.size("held") - F.col("at"), F.size("words") - F.col("first")) >= F.col("need"))).where(shared >= F.col("need"))
    matches = pairs.groupBy("_row", "label").agg(F.max(shared / F.size("words")).alias("share")).groupBy("_row").agg(
        F.sort_array(F.collect_list(F.struct("label", "share"))).alias("_matches"))
    listed = F.coalesce("_matches", F.array().cast("array<struct<label:string,share:double>>"))
    score = F.when(F.size("_scan.named") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform(listed, lambda m: m["share"])), F.lit(0.0)))
    return numbered.join(matches, "_row", "left").withColumn(into, F.struct(
        "_scan.n_words", "_scan.named", listed.alias("matches"), score.alias("score"))).drop("_row", "_scan", "_matches")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names or is put under, and where it names them."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = find_licenses(docs, "found")
    places = F.transform("found.named", lambda p: p["word"].cast("long"))
    base = F.transform("found.named", lambda p: p["label"])
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "found.n_words", F.size("found.named").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"), listed(base).alias("base_labels"),
        listed(F.concat(base, F.transform("found.matches", lambda m: m["label"]))).alias("labels"), "found.score")
