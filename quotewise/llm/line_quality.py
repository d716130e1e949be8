"""Quality rules: clean texts line by line, then reject documents that lose too much."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
SENTENCE_END = r"[.!?:;…。！？][\"'”’»)\]]*(?:[\x20\x09-\x0D]|$)"
SEPARATORS = "[|»·]"
BOILERPLATE = (r"(?i)(?:accept (?:all )?cookies|uses cookies|cookie policy|privacy policy|terms of (?:use|service)"
               r"|all rights reserved|enable javascript|lorem ipsum|sign up for our newsletter|click here to)")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def has_word(text: Column) -> Column:
    return F.length(F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))) > 0


def failed_lines(line: Column) -> Column:
    """Whether a line fails a rule.

    It fails if no sentence ends in it, has three or more separators
    as menus do, is all in capitals, is a short line with a boilerplate phrase,
    or if more than one in ten of its characters is a symbol.
    """
    return (
        ~line.rlike(SENTENCE_END)
        | (F.regexp_count(line, F.lit(SEPARATORS)) >= 3)
        | ((F.length(line) <= 200) & line.rlike(BOILERPLATE))
        | ((F.upper(line) == line) & (F.lower(line) != line) & (F.length(line) >= 20))
        | (F.regexp_count(line, F.lit(SYMBOLS)) * 10 > F.length(line))
    )


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that occurs more than once in the list."""
    def windows(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
                           lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(placed, lambda p: F.filter(p, lambda x, j: (
            (x["h"] == F.get(p, j - 1)["h"]) | (x["h"] == F.get(p, j + 1)["h"])) & x["h"].isNotNull()))
        return F.size(F.array_distinct(F.flatten(F.transform(again, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    return let(let(words, windows), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def assess_quality(docs: DataFrame, min_words: int = 50, max_repeated: float = 0.5, max_lost: float = 0.3,
                   text: str = "text", cleaned: str | None = None) -> DataFrame:
    """Measure every whole text, clean it line by line and judge it.

    Adds ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (words in three-word windows that the text repeats),
    ``base_failed`` (under ``min_words`` words, or more than ``max_repeated`` of
    them repeated), ``n_lost`` (characters of lines that fail a rule) and
    ``kept``: not failed, and no more than ``max_lost`` of the text lost. With
    ``cleaned``, a column of that name gets the text without the failed lines.

    A null text counts as empty and fails. Rows are judged by themselves and
    nothing is shuffled. Existing columns with these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(whole, SPACES), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), has_word)
    measured = docs.withColumn("_m", F.struct(
        let(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n"), F.length(F.array_join(w, "")).cast("long").alias("chars"), repeated_words(w).cast("long").alias("r"))).alias("words"),
        F.regexp_count(whole, F.lit(SYMBOLS)).cast("long").alias("symbols"),
        let(lines, lambda ls: F.struct(
            (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("dup"),
            F.aggregate(F.filter(ls, failed_lines), F.lit(0).cast("long"), lambda n, line: n + F.length(line)).alias("lost"),
        )).alias("lines")))
    m = F.col("_m")
    judged = (
        measured.withColumns({
            "n_words": m["words"]["n"], "word_chars": m["words"]["chars"], "n_symbols": m["symbols"],
            "n_dup_lines": m["lines"]["dup"], "n_repeat_words": m["words"]["r"], "n_lost": m["lines"]["lost"]})
        .withColumn("base_failed", (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("n_lost") <= max_lost * F.length(whole)))
        .drop("_m"))
    if cleaned:
        judged = judged.withColumn(cleaned, F.array_join(F.filter(F.split(whole, "\n"), lambda x: ~(has_word(x) & failed_lines(x))), "\n"))
    return judged
