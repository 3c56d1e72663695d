"""Licence notices in texts: fixed phrases, and text blocks that contain most words of a notice.

A block is a run of words hardly longer than the notice, wherever lines end in it. It matches if it has at
least ``threshold`` of the notice's distinct words, and the licence's name as it stands. The search is an exact
set-similarity join: the notices' words are ordered from the rarest in the whole corpus to the most frequent, and
a text that shares enough words with a notice must have one of its first few. Only texts with such a word
are joined; their number of known words and the places of the shared word in both orders then rule out most of the
rest before blocks are looked at.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .columns import ALNUM_WORD, ascii_lower, let, word_count, words

# Labels of fixed phrases.
PHRASES: tuple[tuple[str, str], ...] = (
    ("cc by", "cc-by"),
    ("general public license", "gpl"),
    ("all rights reserved", "reserved"),
)

# Notices as authors put them into their works: the label each stands for, the words in a row that tell it from similar
# notices (none where no other is similar), and the notice.
NOTICES: tuple[tuple[str, str, str], ...] = (
    ("mit", "mit", "released under the MIT License"),
    ("mit", "", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2.0", "apache license", "licensed under the Apache License, Version 2.0"),
    ("gpl-3.0", "version 3", "licensed under the GNU General Public License, version 3"),
    ("gpl-2.0", "version 2", "licensed under the GNU General Public License, version 2"),
    ("cc-by-4.0", "cc by 4 0", "licensed under CC BY 4.0"),
    ("cc-by-nc-4.0", "cc by nc 4 0", "licensed under CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "cc by sa 4 0", "licensed under CC BY-SA 4.0"),
    ("bsd", "", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl-2.0", "mozilla public license", "subject to the terms of the Mozilla Public License, v. 2.0"),
)

THRESHOLD = 0.85


def longest_block(notice: str) -> int:
    """Words that a block may have: those of the notice, and a quarter more or four."""
    n = len(re.findall("[0-9a-z]+", notice.lower()))
    return n + max(4, n // 4)


def notice_words(notice: str) -> list[str]:
    """Distinct words of a notice in lower case."""
    return sorted(set(re.findall("[0-9a-z]+", notice.lower())))


def any_word(vocabulary: list[str]) -> str:
    """Pattern of any of the words standing alone, whatever the case of A-Z."""
    inside = ALNUM_WORD[:-1]
    return f"(?i)(?<!{inside})(?:{'|'.join(sorted(vocabulary))})(?!{inside})"


def rarest_first(texts: DataFrame, vocabulary: list[str]) -> list[str]:
    """The vocabulary by the number of texts that hold each word, over the whole table.

    The vocabulary comes from the notices, so a fixed number of counts reaches the driver.
    """
    found = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(any_word(vocabulary)), F.lit(0)), F.lower))
    counts = texts.select(found.alias("found")).agg(
        *[F.count_if(F.array_contains("found", w)).alias(f"w{k}") for k, w in enumerate(vocabulary)]
    ).first()
    return [w for _, w in sorted((counts[k] or 0, w) for k, w in enumerate(vocabulary))]


def word_ranks(text: Column, order: list[str]) -> Column:
    """The places in ``order`` of the words that a text has, from 1, sorted."""
    found = F.regexp_extract_all(text, F.lit(any_word(order)), F.lit(0))
    return F.sort_array(F.array_distinct(F.transform(found, lambda w: F.array_position(F.array(*map(F.lit, order)), F.lower(w)).cast("int"))))


def matching_blocks(text: Column) -> Column:
    """The blocks of a text that match the row's ``notice_words``: an array of (``start``, ``shared``).

    A block starts at each word of the notice. Of blocks that follow each other, only those count that share more
    words with the notice than the one before.
    """

    def block(w: Column, hits: Column, k: Column) -> Column:
        start = hits[k]["at"]
        inside = F.filter(F.slice(hits, k + 1, F.col("longest")), lambda h: h["at"] < start + F.col("longest"))
        shared = F.size(F.array_distinct(F.transform(inside, lambda h: h["word"])))
        named = F.concat(F.lit(" "), F.array_join(F.slice(w, start + 1, F.col("longest")), " "), F.lit(" ")).contains(F.col("name"))
        return F.struct(start.cast("long").alias("start"), F.when((shared >= F.col("least")) & named, shared).otherwise(0).alias("shared"))

    def matching(w: Column) -> Column:
        hits = F.filter(F.transform(w, lambda word, at: F.struct(at.alias("at"), word.alias("word"))), lambda h: F.array_contains("notice_words", h["word"]))
        found = let(hits, lambda h: F.transform(h, lambda _, k: block(w, h, k)))
        return let(found, lambda every: F.filter(every, lambda b, k: b["shared"] > F.when(k > 0, F.get(every, k - 1)["shared"]).otherwise(0)))

    return let(words(ascii_lower(text), ALNUM_WORD), matching)


def notice_blocks(
    docs: DataFrame, notices: tuple[tuple[str, str, str], ...] = NOTICES, threshold: float = THRESHOLD
) -> DataFrame:
    """Every block that contains a notice: ``doc_id``, ``start`` (its first word, from 0), ``label``, ``containment``."""
    texts = docs.select("doc_id", "text")
    order = rarest_first(texts, sorted({w for *_, n in notices for w in notice_words(n)}))
    rank = {w: k + 1 for k, w in enumerate(order)}
    entries, first_words = [], set()
    for label, name, notice in notices:
        ranks = sorted(rank[w] for w in notice_words(notice))
        least = math.ceil(threshold * len(ranks) - 1e-9)
        for place in range(len(ranks) - least + 1):
            first_words.add(order[ranks[place] - 1])
            entries.append(
                F.struct(
                    F.lit(label).alias("label"), F.lit(f" {name} " if name else "").alias("name"), F.lit(ranks[place]).alias("word"),
                    F.lit(place).alias("place"), F.array(*map(F.lit, ranks)).alias("notice"), F.lit(least).alias("least"),
                    F.array(*[F.lit(order[r - 1]) for r in ranks]).alias("notice_words"), F.lit(longest_block(notice)).alias("longest"),
                )
            )
    index = docs.sparkSession.range(1).select(F.inline(F.array(*entries)))
    known = texts.where(F.col("text").rlike(any_word(sorted(first_words)))).withColumn("known", word_ranks(F.col("text"), order))
    shared = F.array_intersect("notice", "known")
    return (
        # Outer, as Spark would otherwise look for the words once more to leave out empty arrays.
        known.select("*", F.posexplode_outer("known").alias("known_place", "word"))
        .join(F.broadcast(index), "word")  # a few rows per notice
        .where(F.size("known") >= F.col("least"))
        .where(
            F.least("place", "known_place")
            + F.least(F.size("notice") - F.col("place"), F.size("known") - F.col("known_place"))
            >= F.col("least")
        )
        .where((F.size(shared) >= F.col("least")) & (F.array_min(shared) == F.col("word")))  # once per text and notice
        .select("doc_id", "label", F.size("notice").alias("n"), F.inline(matching_blocks(F.col("text"))))
        .groupBy("doc_id", "start", "label")
        .agg(F.max(F.col("shared") / F.col("n")).alias("containment"))
    )


def phrase_places(text: Column, phrases: tuple[tuple[str, str], ...] = PHRASES) -> Column:
    """Places where a phrase's words stand in a row: an array of (``start``, ``label``)."""
    gap = ALNUM_WORD.replace("[^", "[", 1)
    any_phrase = "(?i)" + "|".join(gap.join(p.split()) for p, _ in phrases)

    def places_of(w: Column, phrase: str, label: str) -> Column:
        parts = phrase.split()
        starts = F.filter(
            F.transform(w, lambda _, i: i),
            lambda i: F.slice(w, i + 1, len(parts)) == F.array(*map(F.lit, parts)),
        )
        return F.transform(starts, lambda i: F.struct(i.cast("long").alias("start"), F.lit(label).alias("label")))

    def places(w: Column) -> Column:
        return F.concat(*[places_of(w, phrase, label) for phrase, label in phrases])

    return F.when(text.rlike(any_phrase), let(words(ascii_lower(text), ALNUM_WORD), places)).otherwise(
        F.expr("cast(array() AS array<struct<start: bigint, label: string>>)")
    )


def scan_licenses(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: word count, phrase places and the licence labels found.

    ``labels`` joins the labels of phrases and notices; ``score`` is the highest containment of a
    notice, or 1 where only a phrase was found. Null and empty texts have no words and no labels.
    IDs identify documents: rows that share one also share the notices found in either.
    """
    best = notice_blocks(docs, threshold=threshold).groupBy("doc_id").agg(
        F.collect_set("label").alias("_notices"), F.max("containment").alias("_best")
    )
    text = F.coalesce(F.col("text"), F.lit(""))
    base = docs.select(
        "doc_id", word_count(text, ALNUM_WORD).alias("n_words"), phrase_places(text).alias("_places")
    )
    none = F.expr("cast(array() AS array<string>)")
    phrase_labels = F.array_distinct(F.col("_places.label"))
    return base.join(best.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id",
        "n_words",
        F.size("_places").cast("long").alias("n_base"),
        F.array_min("_places.start").alias("first_word"),
        F.array_max("_places.start").alias("last_word"),
        F.array_join(F.sort_array(phrase_labels), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(phrase_labels, F.coalesce("_notices", none))), ",").alias("labels"),
        F.coalesce("_best", F.when(F.size("_places") > 0, 1.0).otherwise(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence labels of all documents."""
    return scan_licenses(read_table(spark, tables, "documents"))
