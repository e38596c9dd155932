"""License scan by diagonal voting.

Every run of three words in every text is joined, by hash, to its positions in
a small table of license phrases. A match at word ``p`` of a text and word ``q``
of a phrase votes for the diagonal ``p - q``. A phrase that stands in a text word
for word has all its votes on one diagonal; a word put in or left out moves the
rest to a neighbouring one, so neighbouring diagonals are merged. Where a diagonal
has a vote, the words of text and phrase are compared along it, and a phrase counts
by the share of its words that stand there. Everything is DataFrame work, and only
votes leave the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: What a word is, after lower-casing: ASCII letters and digits and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 3
NEIGHBOURS = 2
COVERED = 0.8
#: Words of a phrase are bits of a long.
MOST_WORDS = 62
#: The words of a phrase that a text has along the diagonal ``p - q``.
STANDING = """aggregate(sequence(0, size(phrase_words) - 1), 0L, (found, i) ->
    found | IF(get(words, p - q + i) <=> get(phrase_words, i), shiftleft(1L, i), 0L))"""

#: Phrases that give their label wherever they stand word for word.
BASE_PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

#: Words that tell one license from another. Where a phrase has one, a text must have it too.
TELLING = {"gnu", "affero", "lesser", "mozilla", "apache", "non", "commercial", "noncommercial", "sharealike", "2", "3"}

#: Phrases that also count when a few words differ, as long as three in a row are intact.
NOTICES = {
    "agpl-3": ["gnu affero general public license version 3",
               "gnu affero general public license as published by the free software foundation either version 3 of the license"],
    "apache-2": ["licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"],
    "cc-by-nc": ["creative commons attribution noncommercial", "creative commons attribution non commercial"],
    "cc-by-sa": ["cc by sa", "creative commons attribution sharealike"],
    "gpl-2": ["gnu general public license version 2",
              "gnu general public license as published by the free software foundation either version 2 of the license"],
    "gpl-3": ["gnu general public license version 3",
              "gnu general public license as published by the free software foundation either version 3 of the license"],
    "lgpl": ["gnu lesser general public license"],
    "mit": ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"],
    "mpl-2": ["mozilla public license version 2", "mozilla public license v 2 0",
              "this source code form is subject to the terms of the mozilla public license v 2 0"],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
}


def phrase_grams(spark: SparkSession, base: dict[str, str], notices: dict[str, list[str]]) -> DataFrame:
    """One row per three-word run of each phrase; a table of fixed size."""
    phrases = [(label, text, True) for label, text in base.items()]
    phrases += [(label, text, False) for label, texts in notices.items() for text in texts]
    rows = []
    for number, (label, text, exact) in enumerate(phrases):
        words = text.split(" ")
        last = len(words) - GRAM
        if last < 0 or len(words) > MOST_WORDS:
            raise ValueError(f"a phrase needs {GRAM} to {MOST_WORDS} words: {text!r}")
        telling = sum(1 << i for i, word in enumerate(words) if word in TELLING)
        rows += [(number, label, exact, last + 1, words, telling, q, *words[q:q + GRAM]) for q in range(last + 1)]
    names = [f"word{i}" for i in range(GRAM)]
    schema = "phrase int, label string, exact boolean, grams int, phrase_words array<string>, telling long, q int, " + ", ".join(f"{n} string" for n in names)
    return spark.createDataFrame(rows, schema).select(
        "phrase", "label", "exact", "grams", "phrase_words", "telling", "q", F.xxhash64(*names).alias("hash"), F.concat_ws(" ", *names).alias("gram"))


def license_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 base: dict[str, str] = BASE_PHRASES, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """Find license phrases in every whole text.

    Returns one row per input row: ``id_col``, ``n_words``, ``n_base`` (places where a
    base phrase stands word for word), ``first_word`` and ``last_word`` (their smallest and
    largest start, else null), ``base_labels`` and ``labels`` (with those of near matches;
    distinct, sorted, joined by commas, empty if none) and ``score``, the largest share of a
    phrase's words that was found. A null text counts as empty.
    """
    grams = phrase_grams(docs.sparkSession, base, notices)
    words = F.regexp_extract_all(F.lower(F.coalesce(text_col, F.lit(""))), F.lit(WORD), F.lit(0))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("__id"), words.alias("words"))
    places = texts.select("row", "__id", "words", F.posexplode_outer("words").alias("p", "word"))
    run = ["word", *[F.get("words", F.col("p") + i) for i in range(1, GRAM)]]
    same = (F.xxhash64(*run) == F.col("hash")) & (F.concat_ws(" ", *run) == F.col("gram"))
    # The first word of a text is kept without a match too, so that every row comes out.
    votes = (places.join(F.broadcast(grams), same, "left").where("phrase IS NOT NULL OR coalesce(p, 0) = 0")
             .withColumn("standing", F.when(F.col("phrase").isNotNull(), F.expr(STANDING)))
             .withColumn("length", F.when(F.col("phrase").isNotNull(), F.size("phrase_words")))
             .groupBy("row", "__id", F.size("words").cast("long").alias("n_words"), "phrase", "label", "exact", "grams", "length", "telling",
                      (F.col("p") - F.col("q")).cast("long").alias("diagonal"))
             .agg(F.count("phrase").alias("votes"), F.bit_or("standing").alias("standing")))

    along = Window.partitionBy("row", "phrase").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > NEIGHBOURS
    spans = votes.withColumn("span", F.sum(F.coalesce(apart, F.lit(False)).cast("int")).over(along))
    spans = spans.withColumn("standing", F.bit_or("standing").over(Window.partitionBy("row", "phrase", "span")))
    spans = spans.withColumn("share", F.coalesce(F.bit_count("standing") / F.col("length"), F.lit(0.0)))
    whole = F.col("exact") & (F.col("votes") == F.col("grams"))
    found = whole | (~F.col("exact") & (F.col("share") >= COVERED) & (F.col("standing").bitwiseAND(F.col("telling")) == F.col("telling")))

    def listed(condition):
        return F.concat_ws(",", F.array_sort(F.collect_set(F.when(condition, F.col("label")))))

    return spans.groupBy("row", "__id").agg(
        F.max("n_words").alias("n_words"), F.count_if(whole).alias("n_base"),
        F.min(F.when(whole, F.col("diagonal"))).alias("first_word"), F.max(F.when(whole, F.col("diagonal"))).alias("last_word"),
        listed(whole).alias("base_labels"), listed(found).alias("labels"),
        F.max("share").alias("score")).drop("row").withColumnRenamed("__id", id_col)
