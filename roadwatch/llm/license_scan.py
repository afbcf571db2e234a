"""Find license phrases and license texts in documents by diagonal voting.

Hashes of all runs of two words of a document are joined to their places in the templates.  Where a document repeats a
template, the distance between the two places stays the same, so the matches of a copy lie on one diagonal.  Each
diagonal counts its votes; diagonals next to each other, which a copy with missing or added words leaves, are merged;
and a span is verified by how much of its template it covers.

Everything here is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases that count wherever their words stand together, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Passages that also count when a few of their words differ, with their labels.
PASSAGES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation"
    " files": "mit",
    "licensed under the apache license version 2 0": "apache-2.0",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache-2.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public"
    " license as published by the free software foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following"
    " conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under a creative commons attribution": "cc-by",
}
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Diagonals at most so far apart are one copy.
NEAR = 3
COVERED = 0.75


def _words(text: Column) -> Column:
    """The words of a text, A to Z in lower case."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, SEPARATORS), "")


def _runs(words: str) -> str:
    """SQL: a hash of each two words that follow one another; none for fewer words."""
    return f"transform(slice({words}, 2, greatest(size({words}) - 1, 0)), (w, i) -> xxhash64({words}[i], w))"


def template_places(spark: SparkSession, phrases: dict[str, str], passages: dict[str, str]) -> DataFrame:
    """The two-word hashes of all templates with their places; as small as the templates are."""
    rows = [
        F.struct(F.lit(i).alias("template"), F.lit(label).alias("label"), F.lit(exact).alias("exact"), F.split(F.lit(text), " ").alias("words"))
        for i, (text, label, exact) in enumerate([(t, x, True) for t, x in phrases.items()] + [(t, x, False) for t, x in passages.items()])
    ]
    return (
        spark.range(1)
        .select(F.inline(F.array(*rows)))
        .select("template", "label", "exact", (F.size("words") - 1).alias("n_runs"), F.posexplode(F.expr(_runs("words"))).alias("place", "run"))
    )


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, passages: dict[str, str] = PASSAGES) -> DataFrame:
    """The license phrases and passages of each whole text.

    Columns: doc_id; n_words; n_base, the places where the words of a phrase stand together; first_word and last_word, the
    first and last such place (words count from 0; null without one); base_labels of the phrases
    and labels of all templates found, distinct, sorted and joined by commas; score, the largest share of a template that was
    found, 1 for a phrase.  A template has two words or more.  Null and empty texts have no
    words.  Rows that repeat a doc_id are documents of their own if their words differ; equal rows return one.
    """
    words = _words(F.coalesce(F.col("text").cast("string"), F.lit("")))
    runs = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), words.alias("words"))
        .select("doc_id", F.xxhash64("words").alias("text_key"), F.size("words").alias("n_words"), F.expr(_runs("words")).alias("runs"))
        .select("doc_id", "text_key", "n_words", F.posexplode_outer("runs").alias("at", "run"))
    )
    places = F.broadcast(template_places(docs.sparkSession, phrases, passages))
    # A document's first row stays without a match, so that every document has a row.
    votes = (
        runs.join(places, "run", "left")
        .where("template is not null or coalesce(at, 0) = 0")
        .withColumn("diagonal", F.col("at") - F.col("place"))
        .groupBy("doc_id", "text_key", "template", "label", "exact", "n_runs", "diagonal")
        .agg(F.max("n_words").alias("n_words"), F.collect_set("place").alias("places"))
    )
    along = Window.partitionBy("doc_id", "text_key", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("exact"), F.lit(True)) | (F.col("diagonal") - F.lag("diagonal").over(along) > NEAR)
    copies = (
        votes.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("copy", F.sum("new").over(along))
        .groupBy("doc_id", "text_key", "template", "label", "exact", "n_runs", "copy")
        .agg(
            F.max("n_words").alias("n_words"),
            F.min("diagonal").alias("start"),
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n_found"),
        )
        .withColumn("share", F.col("n_found") / F.col("n_runs"))
        .withColumn("base", F.coalesce(F.col("exact") & (F.col("n_found") == F.col("n_runs")), F.lit(False)))
        .withColumn("found", F.col("base") | F.coalesce(~F.col("exact") & (F.col("share") >= COVERED), F.lit(False)))
    )

    def listed(flag: str) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(F.col(flag), F.col("label")))), ",")

    by_document = copies.groupBy("doc_id", "text_key").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.count_if("base").alias("n_base"),
        F.min(F.when(F.col("base"), F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("base"), F.col("start"))).cast("long").alias("last_word"),
        listed("base").alias("base_labels"),
        listed("found").alias("labels"),
        F.coalesce(F.max(F.when(F.col("found"), F.col("share"))), F.lit(0.0)).alias("score"),
    )
    return by_document.drop("text_key")
