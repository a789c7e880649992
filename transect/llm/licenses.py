"""Find license notices in documents, with DataFrame operations only.

Two searches run over the words of every text: license names whose words stand side by side, and
an exact set-similarity join of text blocks with notice templates. A block contains a template
if it holds at least ``CONTAINMENT`` of the template's words. The join orders words by how many
blocks hold them, rarest first, compares only blocks and templates that share a word among the
template's first few (prefix filter), drops pairs whose remaining words cannot suffice (length
and positional filters), and counts the common words of the rest.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transect.llm.staging import read_corpus, staged

#: License names: words that stand side by side, and their label.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
#: Notices as their words appear after lower-casing, and their label.
TEMPLATES = [
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("licensed under the apache license version 2 0", "apache"),
    ("you may not use this file except in compliance with the license", "apache"),
    ("licensed under the gnu general public license version 3", "gpl"),
    ("you can redistribute it and or modify it under the terms of the gnu general public license", "gpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
    ("licensed under cc by sa 4 0", "cc-by-sa"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("licensed under a creative commons attribution 4 0 international license", "cc-by"),
]
CONTAINMENT = 0.9
#: Words per block; blocks begin every half block, so a notice of up to half a block is in one whole.
BLOCK_WORDS = 40
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_text(text: Column) -> Column:
    """The words of a text (ASCII letters in lower case, digits, all other characters), one space apart."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.trim(F.regexp_replace(lower, SEPARATORS, " "))


def _spaces(text: Column) -> Column:
    return (F.char_length(text) - F.char_length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def with_license_names(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``n_base`` (places of license names), ``first_word``, ``last_word`` and
    ``base_labels`` (an array) from the column ``words``."""
    padded = F.concat(F.lit(" "), "words", F.lit(" "))
    pattern = f"(?<= )(?:{'|'.join(PHRASES)})(?= )"
    around = F.when(F.contains("words", F.lit("license")), F.split(padded, pattern, -1))
    last_name = F.element_at(F.regexp_extract_all(padded, F.lit(pattern), F.lit(0)), -1)
    labels = [F.when(F.contains(F.col("padded"), F.lit(f" {phrase} ")), F.lit(label)) for phrase, label in PHRASES.items()]
    found = F.col("n_base") > 0
    return (docs
            .withColumn("n_words", F.when(F.col("words") == "", F.lit(0)).otherwise(_spaces(F.col("words")) + 1))
            .withColumn("padded", padded)
            .withColumn("around", around)
            .withColumn("n_base", F.coalesce(F.array_size("around") - 1, F.lit(0)).cast("long"))
            .withColumn("first_word", F.when(found, _spaces(F.col("around")[0]) - 1))
            .withColumn("last_word", F.when(found, F.col("n_words") - _spaces(F.element_at("around", -1)) - _spaces(last_name)))
            .withColumn("base_labels", F.when(found, F.array_compact(F.array(*labels))).otherwise(F.array().cast("array<string>")))
            .drop("padded", "around"))


def anchor_words(templates: list[tuple[str, str]], containment: float) -> list[str]:
    """Words of which every text that contains a template has at least one.

    A match may lack only a few words of its template, so it has one of any few more than that;
    the longest words are taken, as they are rare.
    """
    anchors = set()
    for text, _ in templates:
        words = sorted(set(text.split()), key=lambda w: (-len(w), w))
        anchors.update(words[:len(words) - math.ceil(containment * len(words)) + 1])
    return sorted(anchors)


def template_blocks(words: Column, templates: list[tuple[str, str]], containment: float) -> Column:
    """Per block of the text that could hold a template: the template words in it."""
    vocabulary = F.array(*[F.lit(w) for w in sorted({w for text, _ in templates for w in text.split()})])
    least = min(math.ceil(containment * len(set(text.split()))) for text, _ in templates)
    all_words = F.split(words, " ")
    half = BLOCK_WORDS // 2
    starts = F.sequence(F.lit(1), F.greatest(F.size(all_words) - half, F.lit(1)), F.lit(half))
    blocks = F.transform(starts, lambda at: F.array_intersect(vocabulary, F.slice(all_words, at, BLOCK_WORDS)))
    possible = reduce(Column.__or__, [F.contains(words, F.lit(word)) for word in anchor_words(templates, containment)])
    return F.when(possible, F.filter(blocks, lambda block: F.size(block) >= least)).otherwise(
        F.array().cast("array<array<string>>"))


def contained_templates(blocks: DataFrame, templates: list[tuple[str, str]] | None = None,
                        containment: float = CONTAINMENT) -> DataFrame:
    """``row_id``, ``label`` and ``containment`` for every block and template that match.

    ``blocks`` has ``row_id`` and ``blocks`` (see ``template_blocks``). The templates and their
    words are a fixed list, so their table and word counts are small whatever the documents.
    """
    templates = TEMPLATES if templates is None else templates
    spark = blocks.sparkSession
    blocks = blocks.select("row_id", F.posexplode("blocks").alias("block", "words"))
    counts = {r.word: r["count"] for r in blocks.select(F.explode("words").alias("word")).groupBy("word").count().collect()}
    order = sorted({w for text, _ in templates for w in text.split()}, key=lambda w: (counts.get(w, 0), w))
    prefixes = []
    for number, (text, label) in enumerate(templates):
        words = [w for w in order if w in text.split()]
        needed = math.ceil(containment * len(words))
        prefixes += [(word, at, number, label, words, needed) for at, word in enumerate(words[:len(words) - needed + 1])]
    prefixes = spark.createDataFrame(
        prefixes, "word string, template_at int, template int, label string, template_words array<string>, needed int")
    in_order = blocks.withColumn("words", F.array_intersect(F.array(*[F.lit(w) for w in order]), "words"))
    pairs = (in_order.select("*", F.posexplode("words").alias("block_at", "word"))
             .join(F.broadcast(prefixes), "word")
             .where(F.size("words") - F.col("block_at") >= F.col("needed") - F.col("template_at"))
             .where(F.size("template_words") - F.col("template_at") >= F.col("needed") - F.col("block_at"))
             .withColumn("common", F.size(F.array_intersect("words", "template_words")))
             .where("common >= needed"))
    return pairs.select("row_id", "label", (F.col("common") / F.size("template_words")).alias("containment"))


def scan_texts(docs: DataFrame) -> DataFrame:
    """License names and notices of every text, one row per row of ``docs``.

    Needs ``doc_id`` and ``text`` (null: empty). ``labels`` holds those of names and notices;
    ``score`` is 1 where a license name stands, else the best containment of a notice, else 0.
    """
    words = docs.select("doc_id", word_text(F.col("text").cast("string")).alias("words"))
    scanned = with_license_names(words).withColumn("blocks", template_blocks(F.col("words"), TEMPLATES, CONTAINMENT))
    scanned = staged(scanned.drop("words").withColumn("row_id", F.monotonically_increasing_id()), "license_names")
    notices = contained_templates(scanned.where(F.size("blocks") > 0)).groupBy("row_id").agg(
        F.collect_set("label").alias("notice_labels"), F.max("containment").alias("containment"))
    return scanned.join(notices, "row_id", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_sort("base_labels").alias("base_labels"),
        F.array_sort(F.array_union("base_labels", F.coalesce("notice_labels", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Scan all ``documents``; labels as comma-joined text."""
    return scan_texts(read_corpus(spark, folder, "documents")).withColumns(
        {c: F.array_join(c, ",") for c in ("base_labels", "labels")})
