"""Licence notices in texts, found by votes of word pairs for the place where a notice would begin.

Each pair of neighbouring words of a text that also stands in a notice votes for a diagonal: its place in the
text minus its place in the notice. The pairs of an unchanged notice vote for one diagonal; words put in or
left out move the rest to a neighbouring one, so near diagonals are merged. The words of each span found are
then compared with the notice itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Phrases that name a licence wherever their words stand together.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
    "mozilla public license": "mpl",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
}
#: Notices that count although some words were changed. None has more than 64 words.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "you may not use this file except in compliance with the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
#: Share of a notice's word pairs that a span must have.
NEEDED = 0.6
#: Words that may be put in or left out at one place of a notice.
SLACK = 3

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, A to Z in lower case; none for a null."""
    plain = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.array_remove(F.split(plain, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _pairs(words: Column, make) -> Column:
    rest = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, rest), F.slice(words, 2, rest), make)


def _hashed(a: Column, b: Column) -> Column:
    return F.xxhash64(a, b)


def find_notices(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """The licence phrases and notices in each text of ``docs`` (``doc_id``, ``text``).

    Returns one row for each document: ``doc_id``, ``n_words`` and ``spans``, with the ``phrase`` found, its
    ``label``, the words from ``begin`` up to ``end`` (counted from 0) that hold it, and the ``share`` of its
    word pairs there. Phrases need all their words in a row. A null text has no words; rows that repeat an id
    or a text each get their spans; other columns are ignored.
    """
    spark = docs.sparkSession
    known = [(k, phrase, label, len(phrase.split()), phrase in phrases)
             for k, (phrase, label) in enumerate((phrases | notices).items())]
    # A row for each word pair of the phrases above: some hundred.
    index = spark.createDataFrame(known, "notice int, phrase string, label string, length int, exact boolean") \
        .withColumn("words", F.split("phrase", " "))
    pairs = F.broadcast(index.select("notice", "length", "exact", F.posexplode(_pairs(F.col("words"), _hashed)).alias("at", "pair")))

    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("code"))
    votes = docs.select("doc_id", "code", words_of(F.col("text")).alias("words")) \
        .select("doc_id", "code", F.posexplode(_pairs(F.col("words"), _hashed)).alias("place", "pair")) \
        .join(pairs, "pair").withColumn("diagonal", F.col("place") - F.col("at"))
    # Votes are bits, as equal rows with one id vote twice.
    bits = F.bit_or(F.expr("shiftleft(1L, at)")).alias("bits")
    found = votes.groupBy("doc_id", "code", "notice", "length", "exact", "diagonal").agg(
        bits, F.min("place").alias("begin"), (F.max("place") + 2).alias("end"))
    whole = found.where(F.col("exact") & (F.bit_count("bits") == F.col("length") - 1))
    # Single pairs, such as "of the", stand everywhere.
    partly = found.where(~F.col("exact") & (F.bit_count("bits") > 1))
    by_notice = Window.partitionBy("doc_id", "code", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_notice) > SLACK, F.lit(True))
    merged = partly.withColumn("apart", apart.cast("int")).withColumn("group", F.sum("apart").over(by_notice)) \
        .groupBy("doc_id", "code", "notice", "length", "group").agg(
            F.bit_or("bits").alias("bits"), F.min("begin").alias("begin"), F.max("end").alias("end")) \
        .where(F.bit_count("bits") >= NEEDED * (F.col("length") - 1))
    place = ["doc_id", "code", "notice", "begin", "end"]
    spans = whole.select(place).unionByName(merged.select(place)).join(
        F.broadcast(index.select("notice", "phrase", "label", "exact", F.col("words").alias("wanted"))), "notice")
    spans = spans.groupBy("doc_id", "code").agg(F.sort_array(F.collect_list(
        F.struct("begin", "end", "phrase", "label", "exact", "wanted"))).alias("spans"))
    return _verified(docs, spans)


def _verified(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Each document with those spans whose words are the notice's."""
    joined = docs.join(spans.withColumnsRenamed({"doc_id": "id", "code": "of"}),
                       F.col("doc_id").eqNullSafe(F.col("id")) & F.col("code").eqNullSafe(F.col("of")), "left")
    text_pair = lambda a, b: F.concat_ws(" ", a, b)

    def compared(span: Column) -> Column:
        words = F.slice(F.col("words"), span["begin"] + 1, span["end"] - span["begin"])
        wanted = F.array_distinct(_pairs(span["wanted"], text_pair))
        share = F.size(F.array_intersect(wanted, _pairs(words, text_pair))) / F.size(wanted)
        share = F.when(span["exact"], (words == span["wanted"]).cast("double")).otherwise(share)
        return F.struct(*[span[c].alias(c) for c in ("begin", "end", "phrase", "label")], share.alias("share"))

    checked = F.filter(F.transform(F.coalesce("spans", F.array()), compared), lambda s: s["share"] >= NEEDED)
    return joined.select("doc_id", "spans", words_of(F.col("text")).alias("words")) \
        .select("doc_id", F.size("words").cast("long").alias("n_words"), checked.alias("spans"))
