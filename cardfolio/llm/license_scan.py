"""Licence statements in documents, as an exact set-similarity join of text blocks with licence templates.

The words of all templates are ordered by how often they occur in the corpus, rarest first.  A block that holds the
needed share of a template's words must hold one of its few rarest, so only blocks around those words are compared
(prefix filter), and only with templates that they are long enough for (length filter).  A phrase is a template whose
words must all be there and stand in a row.

Templates are few and fixed, so each row of documents is joined with them where it lies, and nothing is shuffled.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardfolio.llm.common import documents, texts_of

#: Phrases that name a licence.
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
#: Notices and opening statements of public licences, lower case and without punctuation.
TEMPLATES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
           "documentation files to deal in the software without restriction",
    "apache-2": "licensed under the apache license version 2 0 you may not use this file except in compliance with the "
                "license you may obtain a copy of the license at",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that "
           "the following conditions are met",
    "gpl-notice": "licensed under the gnu general public license version 3",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
           "public license as published by the free software foundation",
    "cc-by": "this work is licensed under a creative commons attribution international license",
}
#: Share of a template's different words that a block must hold.
CONTAINMENT = 0.8
#: A block is two steps long and begins at every step, so that any statement of up to one step lies within a block.  The
#: step is the template's number of words, but at least this.
STEP = 32
#: ASCII characters that are no part of a word.
BETWEEN = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def words_of(text: Column) -> Column:
    """Words in a row, with A-Z in lower case; other letters stay as they are.  A text without words gives one empty."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.split(F.btrim(lower, F.lit(BETWEEN)), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def word_frequencies(docs: DataFrame, vocabulary: set[str]) -> dict[str, int]:
    """How often each word of a small vocabulary occurs in all documents."""
    known = F.filter(words_of(F.col("text")), lambda word: word.isin(sorted(vocabulary)))
    found = docs.select(F.explode(known).alias("word"))
    counted = found.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()  # one row per word of the vocabulary
    return dict.fromkeys(vocabulary, 0) | {r.word: r.n for r in counted}


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES,
                  containment: float = CONTAINMENT) -> DataFrame:
    """For each row its ``n_words``, the ``places`` of phrases and the ``blocks`` that hold enough of a template.

    Both give ``start`` (in words from 0) and ``label``; a block also gives the ``share`` of the template's words in it.
    A null or empty text has none.
    """
    docs = texts_of(docs)
    phrase_words = {label: phrase.split() for label, phrase in phrases.items()}
    template_words = {label: set(text.split()) for label, text in templates.items()}
    often = word_frequencies(docs, set().union(*phrase_words.values(), *template_words.values()))

    def rarest_first(words: set[str]) -> list[str]:
        return sorted(words, key=lambda word: (often[word], word))

    rarest = {label: rarest_first(set(words))[0] for label, words in phrase_words.items()}
    needed = {label: math.ceil(containment * len(words)) for label, words in template_words.items()}
    prefixes = {label: rarest_first(words)[: len(words) - needed[label] + 1] for label, words in template_words.items()}
    anchor_words = sorted({*rarest.values(), *(word for prefix in prefixes.values() for word in prefix)})
    docs = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    docs = docs.withColumn("anchors", F.filter(F.transform("words", lambda word, i: F.when(
        word.isin(anchor_words), F.struct(i.alias("at"), word.alias("word")))), lambda a: a.isNotNull()))

    def places(label: str) -> Column:
        phrase, begins = phrase_words[label], phrase_words[label].index(rarest[label])
        stands = F.filter("anchors", lambda a: F.when((a["word"] == rarest[label]) & (a["at"] >= begins), F.slice(
            "words", a["at"] - begins + 1, len(phrase)) == F.array(*map(F.lit, phrase))).otherwise(False))
        return F.transform(stands, lambda a: F.struct((a["at"] - begins).alias("start"), F.lit(label).alias("label")))

    def blocks(label: str) -> Column:
        step = max(STEP, len(templates[label].split()))
        near = F.filter("anchors", lambda a: a["word"].isin(prefixes[label]))
        steps = F.array_distinct(F.flatten(F.transform(near, lambda a: F.array(
            F.greatest(F.floor(a["at"] / step) - 1, F.lit(0)), F.floor(a["at"] / step)))))
        long_enough = F.filter(steps, lambda k: F.size("words") - k * step >= needed[label])
        n, words = len(template_words[label]), F.array(*map(F.lit, sorted(template_words[label])))
        compared = F.transform(long_enough, lambda k: F.struct(
            (k * step).cast("int").alias("start"), F.lit(label).alias("label"), (F.size(F.array_intersect(
                F.slice("words", (k * step + 1).cast("int"), 2 * step), words)) / F.lit(n)).alias("share")))
        return F.filter(compared, lambda b: b["share"] * n >= needed[label] - 1e-9)

    n_words = F.when(F.get("words", F.lit(0)) == "", 0).otherwise(F.size("words")).cast("bigint")
    return docs.select("doc_id", n_words.alias("n_words"),
                       F.sort_array(F.concat(*map(places, phrases))).alias("places"),
                       F.sort_array(F.concat(*map(blocks, templates))).alias("blocks"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licence phrases, all licences that it seems to state, and how sure that is."""
    found = scan_licenses(documents(spark, folder))

    def labels(*arrays: Column) -> Column:
        names = F.concat(*[F.transform(a, lambda x: F.regexp_replace(x["label"], "-notice$", "")) for a in arrays])
        return F.array_join(F.sort_array(F.array_distinct(names)), ",")

    places, blocks = F.col("places"), F.col("blocks")
    best = F.array_max(F.transform(blocks, lambda b: b["share"]))
    return found.select(
        "doc_id", "n_words", F.size(places).cast("bigint").alias("n_base"),
        F.get(places, F.lit(0))["start"].cast("bigint").alias("first_word"),
        F.get(places, F.size(places) - 1)["start"].cast("bigint").alias("last_word"),
        labels(places).alias("base_labels"), labels(places, blocks).alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(F.coalesce(best, F.lit(0.0))).alias("score"))
