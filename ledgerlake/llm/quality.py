"""Quality rules: one threshold table compiled into column expressions.

Each rule names a measure of the text and the range that a good text stays in.
``quality_measures`` computes every measure with Spark's own functions and
``judge`` turns the table into one boolean, so a whole corpus is judged in a
single pass without a shuffle or a user function.

A null text counts as an empty one.  Texts with too few words, or in which too
many words lie in repeated eight-word windows, fail whatever the table says.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it was on with as by at this be are from or an have not you he she they we but "
    "der die das und ist in zu den von mit ein eine nicht auf für im des sich auch als dem es an werden aus er hat "
    "le la les de des et en un une du que qui est pour dans par sur au pas plus ne se avec il elle sont "
    "el los las y que en un una es por con para del se no su al lo como más o pero"
).split()


@dataclass(frozen=True)
class Rule:
    """A text is good if ``low <= measure <= high``; an absent bound is open."""

    measure: str
    low: float | None = None
    high: float | None = None


MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
RULES = (
    Rule("mean_word_chars", 2, 14),
    Rule("symbols_per_word", high=0.3),
    Rule("stop_words_per_word", low=0.02),
    Rule("shouted_words_per_word", high=0.4),
    Rule("stuttered_words_per_word", high=0.3),
    Rule("repeated_lines_per_line", high=0.5),
)


def _repeated_window_words(words: Column, window: int) -> Column:
    """Words lying in a window that occurs at least twice in the text, as (hashes, then positions).

    ``words`` is used through lambda arguments only, so it is computed once per row.
    """
    starts = F.sequence(F.lit(1), F.size(words) - window + 1)
    return F.transform(starts, lambda i: F.xxhash64(*[F.element_at(words, i + k) for k in range(window)]))


def quality_measures(docs: DataFrame, text: str = "text", window: int = 8) -> DataFrame:
    """``docs`` with a struct column ``quality`` holding counts and ratios of the text.

    Counts: n_words, word_chars, n_symbols, n_lines (lines with a word), n_dup_lines (such lines equal
    to an earlier one), n_repeat_words (words in a window found at least twice), n_stop_words,
    n_shouted_words (longer than one letter, all capitals) and n_stuttered_words (equal to the word before).
    """
    body = F.coalesce(F.col(text), F.lit(""))
    # The replacement leaves one plain separator, so that a split on one character gives the words.
    flat = F.btrim(F.regexp_replace(body, r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    lines = F.filter(F.split(body, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    parts = docs.withColumn("__q", F.struct(
        F.when(flat == "", F.array().cast("array<string>")).otherwise(F.split(flat, " ", -1)).alias("words"),
        flat.alias("flat"), lines.alias("lines"),
        F.char_length(F.translate(body, SYMBOLS, "")).alias("plain"), F.char_length(body).alias("chars")))
    words = F.col("__q.words")
    parts = parts.withColumn("__h", F.when(F.size(words) > window, _repeated_window_words(words, window)))
    hashes = F.col("__h")
    # Only texts with a repeated window pay for sorting: windows sorted by hash, then those with an equal neighbour.
    again = F.size(F.array_distinct(hashes)) < F.size(hashes)
    parts = parts.withColumn("__s", F.when(again, F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    s = F.col("__s")
    same = lambda x, j: x["h"] == F.try_element_at(s, j)["h"]
    parts = parts.withColumn("__p", F.when(s.isNotNull(), F.sort_array(F.transform(
        F.filter(s, lambda x, k: F.coalesce(F.when(k > 0, same(x, F.greatest(k, F.lit(1)))), F.lit(False))
                 | F.coalesce(same(x, k + 2), F.lit(False))), lambda x: x["i"]))))
    p = F.col("__p")
    covered = F.aggregate(p, F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last")), lambda a, i: F.struct(
        (a["n"] + F.least(F.lit(window), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"])
    padded = F.concat(F.lit(" "), F.col("__q.flat"), F.lit(" "))
    n_words = F.size(words).cast("long")
    stop = F.size(F.filter(F.split(F.lower(F.col("__q.flat")), " ", -1), lambda w: w.isin(*STOP_WORDS)))
    shouted = F.regexp_count(padded, F.lit(r" (?=\p{Lu}[^\p{Ll} ]*\p{Lu}[^\p{Ll} ]* )"))
    stuttered = F.size(F.filter(F.arrays_zip(words.alias("w"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("v")), lambda x: x["w"] == x["v"]))
    return parts.withColumn("quality", F.struct(
        n_words.alias("n_words"),
        F.when(n_words == 0, F.lit(0)).otherwise(F.char_length("__q.flat") - n_words + 1).cast("long").alias("word_chars"),
        (F.col("__q.chars") - F.col("__q.plain")).cast("long").alias("n_symbols"),
        F.size("__q.lines").cast("long").alias("n_lines"),
        (F.size("__q.lines") - F.size(F.array_distinct("__q.lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        stop.cast("long").alias("n_stop_words"), shouted.cast("long").alias("n_shouted_words"),
        stuttered.cast("long").alias("n_stuttered_words"),
    )).drop("__q", "__h", "__s", "__p")


def _measures(q: Column) -> dict[str, Column]:
    per = lambda a, b: F.coalesce(F.try_divide(q[a], q[b]), F.lit(0.0))
    return {
        "mean_word_chars": per("word_chars", "n_words"), "symbols_per_word": per("n_symbols", "n_words"),
        "stop_words_per_word": per("n_stop_words", "n_words"), "shouted_words_per_word": per("n_shouted_words", "n_words"),
        "stuttered_words_per_word": per("n_stuttered_words", "n_words"), "repeated_lines_per_line": per("n_dup_lines", "n_lines"),
    }


def base_failed(q: Column) -> Column:
    return (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > MAX_REPEATED_PERCENT * q["n_words"])


def judge(q: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """True for a text that passes the base limits and every rule of the table."""
    measures, good = _measures(q), ~base_failed(q)
    for rule in rules:
        if rule.low is not None:
            good = good & (measures[rule.measure] >= rule.low)
        if rule.high is not None:
            good = good & (measures[rule.measure] <= rule.high)
    return good


def quality_filter(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text passes, with unchanged columns."""
    measured = quality_measures(docs.select(F.struct("*").alias("__row"), F.col(text).alias("__text")), "__text")
    # The row number keeps the optimizer from moving the condition below the measures, which would repeat each of them
    # for every mention.
    measured = measured.withColumn("__number", F.monotonically_increasing_id())
    return measured.where((F.col("__number") >= 0) & judge(F.col("quality"), rules)).select("__row.*")
