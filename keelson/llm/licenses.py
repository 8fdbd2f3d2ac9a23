"""Licence scans with a positional index of rare licence words.

The index lists the rarer words of short licence notices with their places.  All of
a document's licence words are looked up: hits that agree on where a notice would
begin are added up, weighted by inverse document frequency over the corpus.  A
notice counts when enough of its weight lies in place and its key phrase stands
in the text, whatever other licence words the document has.  Fixed phrases are
located besides.

Everything is built-in column functions: no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.quality import _let
from keelson.llm.scratch import stored

#: Phrases that are always reported, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label, notice and mandatory key phrase, as lower-case words.
NOTICES = (
    ("agpl-3.0", "gnu affero general public license version 3", "affero general public license"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("cc-by-4.0", "licensed under cc by 4 0", "cc by 4"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    ("lgpl", "gnu lesser general public license", "lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free of charge"),
    ("mit", "released under the mit license", "mit license"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
)
#: Notice words too common in any text to be looked up.
COMMON = frozenset("0 2 3 4 a and any are by copy charge forms free in is nc of or person sa source subject terms the this to under use v version with without".split())
MIN_WEIGHT = 0.6

_NOT_WORD = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_VOCABULARY = sorted({w for _, notice, _ in NOTICES for w in notice.split()} - COMMON | {"cc", "rights", "reserved"})
#: Matches every text that holds a licence word, in any ASCII case.
_HAS_LICENCE_WORD = rf"(?i)(?<![^{_NOT_WORD}])(?:{'|'.join(_VOCABULARY)})(?![^{_NOT_WORD}])"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _phrase_starts(words: Column, phrase: str) -> Column:
    parts = phrase.split()
    places = F.when(F.size(words) >= len(parts), F.sequence(F.lit(0), F.size(words) - len(parts))).otherwise(F.array().cast("array<int>"))

    def stands(i: Column) -> Column:
        found = F.get(words, i) == parts[0]
        for k, part in enumerate(parts[1:], 1):
            found = found & (F.get(words, i + k) == part)
        return found

    return F.filter(places, stands)


def _scan(words: Column) -> Column:
    """Everything the later steps need to know of one text's words."""
    joined = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    keys = F.array(*(F.lit(k) for k in sorted({key for _, _, key in NOTICES})))
    placed = F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at")))
    return F.struct(
        *(_phrase_starts(words, p).alias(label) for p, label in PHRASES.items()),
        F.filter(keys, lambda k: F.contains(joined, F.concat(F.lit(" "), k, F.lit(" ")))).alias("keys"),
        F.filter(placed, lambda x: x["word"].isin(_VOCABULARY)).alias("hits"),
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score`` per row.

    ``n_base`` counts the places of the fixed phrases, ``first_word`` and
    ``last_word`` are the smallest and largest word number where one starts (null
    without any), and ``score`` is the weight found of the best notice, 1 for a fixed
    phrase.  A null text has no words and no labels.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    lowered = F.translate(text, _UPPER, _LOWER)
    words = F.filter(F.split(lowered, rf"[{_NOT_WORD}]+"), lambda w: w != "")
    scanned = stored(
        docs.select(
            "doc_id", F.xxhash64("doc_id", "text").alias("row"), F.regexp_count(text, F.lit(rf"[^{_NOT_WORD}]+")).cast("long").alias("n_words"),
            F.when(text.rlike(_HAS_LICENCE_WORD), _let(words, _scan)).alias("found"),
        ), "licence-scan"
    )
    starts = F.array_sort(F.flatten(F.array(*(F.col(f"found.{label}") for label in PHRASES.values()))))
    base = F.filter(F.array(*(F.when(F.size(f"found.{label}") > 0, label) for label in PHRASES.values())), lambda x: x.isNotNull())

    hits = scanned.where("found is not null").dropDuplicates(["row"]).select("row", "found.keys", F.inline("found.hits"))
    frequency = hits.groupBy("word").agg(F.countDistinct("row").alias("documents")).crossJoin(scanned.agg(F.count("*").alias("total")))
    weights = frequency.select(F.col("word").alias("_word"), F.log(1 + F.col("total") / F.col("documents")).alias("weight"))
    index = spark.createDataFrame(
        [(n, label, key, w, at) for n, (label, notice, key) in enumerate(NOTICES) for at, w in enumerate(notice.split()) if w not in COMMON],
        "notice int, label string, key string, _word string, place int",
    )
    # Words the corpus lacks weigh as much as its rarest word could.
    rarest = scanned.agg(F.log(1 + F.count("*")).alias("rarest"))
    index = index.join(weights, "_word", "left").crossJoin(rarest).withColumn("weight", F.coalesce("weight", "rarest"))
    full = index.groupBy("notice").agg(F.sum("weight").alias("full"))
    index = stored(index.join(full, "notice").drop("rarest"), "licence-index")

    aligned = (
        hits.join(index, F.col("word") == F.col("_word"))
        .groupBy("row", "notice", "label", "key", "keys", "full", (F.col("at") - F.col("place")).alias("begin"))
        .agg(F.sum("weight").alias("sum"))
    )
    verified = (
        aligned.where(F.array_contains("keys", F.col("key")) & (F.col("sum") >= MIN_WEIGHT * F.col("full")))
        .groupBy("row").agg(F.collect_set("label").alias("noticed"), F.max(F.least(F.lit(1.0), F.col("sum") / F.col("full"))).alias("weight"))
    )
    none = F.array().cast("array<string>")
    return (
        scanned.withColumns({"starts": starts, "base": F.coalesce(base, none)}).join(verified, "row", "left")
        .select(
            "doc_id", "n_words", F.coalesce(F.size("starts"), F.lit(0)).cast("long").alias("n_base"),
            F.array_min("starts").cast("long").alias("first_word"), F.array_max("starts").cast("long").alias("last_word"),
            F.array_join(F.array_sort("base"), ",").alias("base_labels"),
            F.array_join(F.array_sort(F.array_union("base", F.coalesce("noticed", none))), ",").alias("labels"),
            F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("weight", F.lit(0.0))).alias("score"),
        )
    )
