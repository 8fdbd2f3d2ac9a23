"""Quality rules whose cut-offs follow each language and source.

Every text gets countable measures (shares of symbols, capitals, repeated words
and repeated lines).  A quantile sketch of each measure is built per language
and source; the sketches merge into one per language and one for the corpus.  A
document is rejected when a measure lies far above the middle of its own group.
Groups too small for stable quantiles use the merged sketches of their
language, then of the corpus.

Everything is built-in column functions: no Python runs on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.scratch import stored

MIN_WORDS = 10
WINDOW = 5
MAX_REPEAT_PERCENT = 20

#: Each measure, and the least distance above the group's median that counts as far.
SLACK = {"symbol_share": 0.05, "capital_share": 0.30, "repeat_share": 0.17, "dup_line_share": 0.40}
#: Distance above the median, in units of the median less the tenth percentile.
SPREADS = 6.0
MIN_GROUP = 200
SKETCH_K = 200

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines")


def _let(value: Column, use) -> Column:
    """Evaluate ``value`` once per row and hand it to ``use`` as a variable."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null or blank text has none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _covered_words(windows: Column) -> Column:
    """Words covered by the windows whose hash occurs more than once, given all window hashes."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    again = _let(
        placed,
        lambda s: F.filter(s, lambda x, k: F.coalesce((F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]),
                                                      F.get(s, k - 1)["h"] == x["h"], F.get(s, k + 1)["h"] == x["h"], F.lit(False))),
    )
    covered = F.aggregate(
        F.sort_array(F.transform(again, lambda x: x["i"])),
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")),
        lambda a: a["n"],
    )
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered)


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add word, symbol, repetition and line counts of every whole text.

    ``n_repeat_words`` counts the words inside five-word windows found twice or
    more in the text; ``n_dup_lines`` the lines with a word that equal an earlier
    line.  A null text counts as empty: all counts are zero.
    """
    raw = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(raw, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def counts(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(1), F.size(w) - WINDOW + 1), lambda i: F.xxhash64(F.slice(w, i, WINDOW)))
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.when(F.size(w) <= WINDOW, 0).otherwise(_let(windows, _covered_words)).cast("long").alias("n_repeat_words"),
        )

    return (
        docs.withColumn("_w", _let(words_of(F.col(text)), counts))
        .withColumns({
            "n_words": F.col("_w.n_words"),
            "word_chars": F.col("_w.word_chars"),
            "n_symbols": F.regexp_count(raw, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
            "n_repeat_words": F.col("_w.n_repeat_words"),
            "n_capitals": F.regexp_count(raw, F.lit("[A-Z]")).cast("long"),
            "n_lines": (F.regexp_count(raw, F.lit("\n")) + 1).cast("long"),
        })
        .drop("_w")
    )


def _shares() -> dict[str, Column]:
    chars, words = F.greatest(F.col("word_chars"), F.lit(1)), F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbol_share": F.col("n_symbols") / chars,
        "capital_share": F.col("n_capitals") / chars,
        "repeat_share": F.col("n_repeat_words") / words,
        "dup_line_share": F.col("n_dup_lines") / F.col("n_lines"),
    }


def group_limits(measured: DataFrame) -> DataFrame:
    """Highest admitted value of each share per language and source (null is a group of its own).

    Sketches are built once per group and merged upwards, so the corpus is read
    once however many levels there are.
    """
    groups = stored(
        measured.select("lang", "source", *(c.alias(k) for k, c in _shares().items()))
        .groupBy("lang", "source")
        .agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(k, F.lit(SKETCH_K)).alias(k) for k in SLACK)),
        "quality-sketches",
    )
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(k).alias(k) for k in SLACK)]
    by_lang = groups.groupBy("lang").agg(*merged).select("lang", *(F.col(c).alias(f"lang_{c}") for c in ("n", *SLACK)))
    overall = groups.groupBy().agg(*merged).select(*(F.col(c).alias(f"all_{c}") for c in ("n", *SLACK)))
    wide = groups.join(by_lang.withColumnRenamed("lang", "_l"), F.col("lang").eqNullSafe(F.col("_l"))).crossJoin(overall)

    def limit(k: str) -> Column:
        sketch = F.when(F.col("n") >= MIN_GROUP, F.col(k)).when(F.col("lang_n") >= MIN_GROUP, F.col(f"lang_{k}")).otherwise(F.col(f"all_{k}"))
        at = lambda q: F.kll_sketch_get_quantile_double(sketch, F.lit(q))
        return at(0.5) + F.greatest(F.lit(SLACK[k]), F.lit(SPREADS) * (at(0.5) - at(0.1)))

    return wide.select("lang", "source", *(limit(k).alias(f"max_{k}") for k in SLACK))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with exactly their own columns.

    Rows may repeat, any column may be null, and other columns may have any
    name.  An empty table stays empty.  Measuring is most of the work, so every row
    is written once beside its counts and judged where it stands: no text is
    measured again or shuffled.
    """
    row = F.col("_row")
    rows = docs.select(F.struct("*").alias("_row")).select("_row", *(row.getField(c).alias(c) for c in ("text", "lang", "source")))
    measured = stored(text_measures(rows).drop("text"), "measured-rows")
    return _judged(measured, _limits(measured)).where("kept").select(*(row.getField(c).alias(c) for c in docs.columns))


def document_quality(docs: DataFrame) -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` per row of ``docs``, without the text.

    ``base_failed`` marks fewer than ten words or more than a fifth of the words
    in repeated windows.  ``kept`` is false for these and for documents with a
    share above the limit of their language and source.  A null text counts as
    empty and fails.
    """
    counts = stored(text_measures(docs.select("doc_id", "text", "lang", "source")).drop("text"), "quality-counts")
    return _judged(counts, _limits(counts)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def _limits(counts: DataFrame) -> DataFrame:
    return stored(group_limits(counts), "quality-limits").withColumnsRenamed({"lang": "_lang", "source": "_source"})


def _judged(measured: DataFrame, limits: DataFrame) -> DataFrame:
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    within = reduce(lambda a, b: a & b, (c <= F.col(f"max_{k}") for k, c in _shares().items()))
    return (
        measured.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & within)
        .drop("_lang", "_source", *(f"max_{k}" for k in SLACK))
    )
