"""License notices in texts, found by an exact set-similarity join with templates.

A notice may wrap over lines, so line ends don't matter: a template is found in a stretch of
the text's words, a third longer than itself and beginning with one of its words, that has
at least the share ``CONTAINMENT`` of its distinct words. To find all such stretches, texts
are cut into overlapping blocks, long enough that each stretch lies whole in one, and blocks
are joined with the templates. Words are ordered from rare to frequent by their counts in all
blocks. A block that shares enough words with a template must have one of the template's
rarest words (prefix filter), enough words at all (length filter), and enough words left after
the first shared one (position filter); only pairs that pass are joined, and their stretches
are then compared one by one. No stretch that meets the threshold is missed.

Similar licenses are told apart by the words in which their templates differ: a notice of
the Lesser GPL must say "lesser", and one that says so isn't taken for the plain GPL.

Besides, fixed phrases are counted where their words stand consecutively. Everything
is DataFrame functions; templates and their words are the only broadcast data, and
their number is that of the templates given.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.strings import lower_ascii
from starloom.llm.tables import run_folder, settle, texts

CONTAINMENT = 0.9

#: Phrases whose places are counted, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices as projects put them into their files, and their labels.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "mit": "Released under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
                 "software and associated documentation files",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are "
           "permitted provided that the following conditions are met",
    "gpl-2.0": "This work is licensed under the GNU General Public License, version 2",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "gpl": "under the terms of the GNU General Public License as published by the Free Software Foundation",
    "lgpl": "under the terms of the GNU Lesser General Public License as published by the Free "
            "Software Foundation",
    "agpl": "under the terms of the GNU Affero General Public License as published by the Free "
            "Software Foundation",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by-nd": "Licensed under CC BY-ND 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "cc-by-nc-nd": "Licensed under CC BY-NC-ND 4.0",
    "cc-by-nc-sa": "Licensed under CC BY-NC-SA 4.0",
    "reserved": "All rights reserved",
}

#: Characters between words: ASCII other than digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def words_of(text: Column) -> Column:
    """The words of a text in order, A-Z in lower case."""
    return F.filter(F.split(lower_ascii(text), f"{BETWEEN}+"), lambda w: w != "")


def windows(words: Column, length: int, step: int) -> Column:
    """Stretches of ``length`` words, one from every ``step``-th word on; the last ones are shorter."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(step))
    return F.transform(starts, lambda at: F.slice(words, at, length))


def phrase_pattern(phrase: str) -> str:
    """Places where the words of a phrase stand consecutively, in either case."""
    return f"(?i)(?<!{WORD})" + f"{BETWEEN}+".join(phrase.split()) + f"(?!{WORD})"


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"{WORD}+"))


def phrase_places(text: Column, n_words: Column, phrases: Mapping[str, str]) -> Column:
    """Per phrase with a place: label, number of places, first word of the first and last one."""
    found = []
    for phrase, label in phrases.items():
        around = F.split(text, phrase_pattern(phrase), -1)
        last = n_words - count_words(F.element_at(around, -1)) - len(phrase.split())
        place = F.struct(F.lit(label).alias("label"), (F.size(around) - 1).cast("long").alias("n"),
                         count_words(around[0]).cast("long").alias("first"),
                         last.cast("long").alias("last"))
        found.append(F.when(text.rlike(phrase_pattern(phrase)), place))
    return F.filter(F.array(*found), lambda p: p.isNotNull())


@dataclass(frozen=True)
class Template:
    """A notice to look for, as a set of words."""

    label: str
    words: list[str]        #: distinct words
    least: int              #: how many of them a stretch must have
    span: int               #: words in a stretch
    needed: list[str]       #: words that a stretch must have, as similar templates lack them
    others: list[list[str]]  #: words of larger templates that it may not have all of


def prepare(templates: Mapping[str, str], containment: float) -> list[Template]:
    """The templates with the words that tell them from similar ones."""
    words = {label: _plain_words(text) for label, text in templates.items()}
    found = []
    for label, own in words.items():
        distinct = set(own)
        least = math.ceil(containment * len(distinct) - 1e-9)
        alike = [set(w) for other, w in words.items() if other != label and len(distinct & set(w)) >= least]
        found.append(Template(
            label, sorted(distinct), least, len(own) + len(own) // 3,
            sorted({w for other in alike for w in distinct - other}),
            [sorted(other - distinct) for other in alike if distinct < other]))
    return found


def best_stretch(words: Column, starts: int) -> Column:
    """The most words of the joined template in one of its notices; 0 if there is none.

    Compared are the stretches that begin with a word of the template, at one of the first ``starts``
    places of ``words``.
    """
    starts = F.filter(F.sequence(F.lit(1), F.least(F.size(words), F.lit(starts))),
                      lambda at: F.array_contains("template", F.element_at(words, at)))

    def shared(at: Column) -> Column:
        stretch = F.slice(words, at, F.col("span"))
        sound = (F.size(F.array_except("needed", stretch)) == 0) & F.forall(
            "others", lambda other: F.size(F.array_except(other, stretch)) > 0)
        return F.when(sound, F.size(F.array_intersect(stretch, "template"))).otherwise(0)

    return F.array_max(F.transform(starts, shared))


def find_licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES,
                  phrases: Mapping[str, str] = PHRASES, containment: float = CONTAINMENT) -> DataFrame:
    """Phrases and license notices of each whole text.

    Returns ``doc_id``, ``n_words``, ``places`` (per phrase: label, number, first and last word)
    and ``notices`` (label and the highest containment found). Null and empty texts have no
    words and no notices. Rows that repeat another are answered alike.
    """
    spark = docs.sparkSession
    prepared = prepare(templates, containment)
    known = sorted({w for t in prepared for w in t.words})
    fewest = min((t.least for t in prepared), default=0)
    longest = max((t.span for t in prepared), default=1)
    n_words = count_words(F.col("text"))
    marked = F.transform(words_of(F.col("text")), lambda w: F.when(w.isin(known), w).otherwise(""))
    blocks = F.transform(windows(F.col("marked"), 2 * longest, longest), lambda block: F.struct(
        F.array_remove(F.array_distinct(block), "").alias("words"), block.alias("all")))
    summary = settle(
        texts(docs).withColumns({"n_words": n_words.cast("long"), "marked": marked}).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "n_words",
            phrase_places(F.col("text"), F.col("n_words"), phrases).alias("places"),
            F.filter(blocks, lambda block: F.size(block.words) >= fewest).alias("blocks")),
        f"{run_folder(spark, 'licenses')}/blocks")
    counts = {r.word: r["count"] for r in  # one row per word of the templates
              summary.select(F.explode("blocks.words").alias("words"))
              .select(F.explode("words").alias("word")).groupBy("word").count().collect()}
    rows = []
    for t in prepared:
        ordered = sorted(t.words, key=lambda w: (counts.get(w, 0), w))
        for at, word in enumerate(ordered[:len(ordered) - t.least + 1]):
            rows.append((word, at, t.label, ordered, t.least, t.span, t.needed, t.others))
    prefixes = spark.createDataFrame(
        rows, "word string, at int, label string, template array<string>, least int, span int, "
              "needed array<string>, others array<array<string>>")
    rare = sorted({row[0] for row in rows})
    pairs = (summary.select("row", F.explode("blocks").alias("block")).select("row", "block.*")
             .withColumn("word", F.explode(F.filter("words", lambda w: w.isin(rare))))
             .join(F.broadcast(prefixes), "word")
             .where((F.size("words") >= F.col("least"))
                    & (F.size("template") - F.col("at") >= F.col("least"))
                    & (F.size(F.array_intersect("words", "template")) >= F.col("least")))
             .withColumn("shared", best_stretch(F.col("all"), longest))
             .where(F.col("shared") >= F.col("least")))
    notices = (pairs.groupBy("row", "label").agg(F.max(F.col("shared") / F.size("template")).alias("share"))
               .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("label", "share"))).alias("notices")))
    return summary.join(notices, "row", "left").select(
        "doc_id", "n_words", "places",
        F.coalesce("notices", F.array().cast("array<struct<label:string,share:double>>")).alias("notices"))


def _plain_words(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()
