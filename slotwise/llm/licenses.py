"""Licences of text files by a positional index of rare licence words.

Each licence template keeps its highest-IDF words with their positions.  A
file's occurrences of those words vote for (template, file position minus
template position); where enough words agree on one relative position and a
mandatory phrase of the template stands there, the file carries the licence.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import tables

#: Phrases that name a licence outright.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


@dataclass(frozen=True)
class Template:
    label: str
    text: str
    phrase: str  # must stand in the text that the rare words point to


#: Opening sentences of public licences.
TEMPLATES = (
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                    "and associated documentation files (the Software), to deal in the Software without restriction, "
                    "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                    "sublicense, and/or sell copies of the Software",
             "permission is hereby granted free of charge"),
    Template("apache", "you may not use this file except in compliance with the License. You may obtain a copy of "
                       "the License at", "except in compliance with the license"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                    "GNU General Public License as published by the Free Software Foundation",
             "you can redistribute it and or modify it"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met",
             "redistribution and use in source and binary forms"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
                    "without fee is hereby granted, provided that the above copyright notice and this permission "
                    "notice appear in all copies", "for any purpose with or without fee is hereby granted"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
             "subject to the terms of the mozilla public license"),
    Template("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License",
             "creative commons attribution"),
)

#: Runs of digits, letters and characters beyond ASCII; texts need not be in lower case.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Every text with a phrase or template has one of these.
HINT = r"(?i)license|permission|redistribution|commons|cc[^0-9a-z]"
RARE_WORDS = 10  # indexed words per template
AGREEING = 0.6  # share of a template's indexed words that must agree on one position
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def template_words(text: str) -> list[str]:
    return re.findall(r"[0-9a-z]+", text.lower())


def rare_word_index(templates: tuple[Template, ...] = TEMPLATES) -> list[tuple[str, int, int]]:
    """(word, template number, position) of each template's highest-IDF words, first places only."""
    found = [template_words(t.text) for t in templates]
    holders = Counter(w for words in found for w in set(words))
    postings = []
    for number, words in enumerate(found):
        ranked = sorted(set(words), key=lambda w: (-math.log(len(found) / holders[w]), -len(w), w))
        postings += [(w, number, words.index(w)) for w in ranked[:RARE_WORDS]]
    return postings


def places(words: Column, phrase: str) -> Column:
    """Word positions at which the phrase's words stand one after another."""
    parts = phrase.split()

    def here(word: Column, at: Column) -> Column:
        fits = word == parts[0]
        for k, part in enumerate(parts[1:], 1):
            fits = fits & F.coalesce(F.get(words, at + k) == part, F.lit(False))
        return F.when(fits, at)

    return F.filter(F.transform(words, here), lambda at: at.isNotNull())


def scan(documents: DataFrame) -> DataFrame:
    """Per document its word count, phrase places and indexed words, from ``doc_id`` and ``text``."""
    postings = rare_word_index()
    indexed = sorted({w for w, _, _ in postings})
    text = F.coalesce(F.col("text"), F.lit(""))
    listed = documents.select("doc_id", F.size(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("n_words"),
                              F.when(text.rlike(HINT), F.regexp_extract_all(
                                  F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))).alias("words"))
    words = F.col("words")
    label = lambda name, at: F.transform(at, lambda p: F.struct(F.lit(name).alias("label"), p.alias("at")))
    return listed.select(
        "doc_id", "n_words",
        F.concat(*[label(name, places(words, phrase)) for phrase, name in PHRASES.items()]).alias("named"),
        F.concat(*[label(t.phrase, places(words, t.phrase)) for t in TEMPLATES]).alias("phrases"),
        F.filter(F.transform(words, lambda w, at: F.struct(w.alias("word"), at.alias("at"))),
                 lambda x: x["word"].isin(indexed)).alias("rare"))


def aligned_templates(scanned: DataFrame) -> DataFrame:
    """(doc_id, label, share) of templates whose rare words and mandatory phrase stand in place."""
    row = lambda **values: F.struct(*[F.lit(v).alias(k) for k, v in values.items()])
    sizes = Counter(number for _, number, _ in rare_word_index())
    postings = scanned.sparkSession.range(1).select(F.inline(F.array(*[
        row(word=w, template=n, position=p, size=sizes[n], label=TEMPLATES[n].label, phrase=TEMPLATES[n].phrase,
            length=len(template_words(TEMPLATES[n].text))) for w, n, p in rare_word_index()])))
    words = scanned.filter(F.size("rare") > 1).select("doc_id", "phrases", F.inline("rare"))
    begin = F.col("at") - F.col("position")
    stands = F.exists("phrases", lambda p: (p["label"] == F.col("phrase")) & (p["at"] >= F.col("begin"))
                      & (p["at"] < F.col("begin") + F.col("length")))
    votes = words.join(F.broadcast(postings), "word").withColumn("begin", begin).filter(stands)
    return (votes.groupBy("doc_id", "template", "begin", "label", "size").agg(F.count("*").alias("votes"))
            .withColumn("share", F.col("votes") / F.col("size")).filter(F.col("share") >= AGREEING)
            .groupBy("doc_id", "label").agg(F.max("share").alias("share")))


def find_licenses(documents: DataFrame) -> DataFrame:
    """One row per document: its words, phrase places and licence labels.

    Needs ``doc_id`` and ``text``; other columns are ignored.  NULL and empty
    texts have no words and no labels; ``score`` is 1 where a phrase names a
    licence, else the best share of agreeing template words, else 0.
    """
    scanned = scan(documents).checkpoint()
    aligned = aligned_templates(scanned).groupBy("doc_id").agg(
        F.collect_set("label").alias("more"), F.max("share").alias("share"))
    named = F.coalesce("named", F.array().cast("array<struct<label:string,at:int>>"))
    labels = F.transform(named, lambda x: x["label"])
    starts = F.transform(named, lambda x: x["at"].cast("long"))
    return scanned.join(aligned, "doc_id", "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(labels, F.coalesce("more", F.array().cast("array<string>")))), ",")
        .alias("labels"),
        F.when(F.size(named) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences of all documents."""
    return find_licenses(tables.texts(spark, sf_dir))
