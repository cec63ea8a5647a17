"""Normal form of product texts, so that the same size or word looks the same in a query and a title.

Sizes become a number and a unit name, products of sizes are joined by one marker,
and misspelt query words are mended with the words that product titles use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .search import WHITESPACE

# Name of each unit, and how it is written after a number. Longer units come before those they contain.
UNITS = {
    "square foot": r"(?:sq|square)\.?\s*(?:ft|foot|feet)",
    "cubic foot": r"(?:cu|cubic)\.?\s*(?:ft|foot|feet)",
    # "in" is also a preposition: it is a unit before a full stop, another size or the end.
    "inch": r"inch(?:es)?|in(?=\.|\s*(?:$|[^\sa-z0-9]|(?:x|by)\s*[0-9]))",
    "foot": r"ft|foot|feet",
    "pound": r"lbs?|pounds?",
    "ounce": r"oz|ounces?",
    "gallon": r"gal|gallons?",
    "centimeter": r"cm|centimet(?:er|re)s?",
    "millimeter": r"mm|millimet(?:er|re)s?",
    "degree": r"deg|degrees?",
    "volt": r"v|volts?",
    "watt": r"w|watts?",
    "ampere": r"amps?|amperes?",
}
# Marks written right after a number.
MARKS = {"''": "inch", '"': "inch", "″": "inch", "'": "foot", "′": "foot", "°": "degree"}
FRACTIONS = {"¼": "1/4", "½": "1/2", "¾": "3/4"}
DIGITS = ["zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine"]
TIMES = "xby"  # stands between the sides of a size, "3 x 4", "3 by 4" or "3*4"


def normal_form(text: Column) -> Column:
    """Lower case, sizes with unit names, words and numbers apart, no other punctuation. NULL stays NULL."""
    s = F.lower(text)
    for sign, plain in FRACTIONS.items():
        s = F.replace(F.regexp_replace(s, f"(?<=[0-9]){sign}", f" {plain}"), F.lit(sign), F.lit(plain))
    s = F.regexp_replace(s, r"(?<=[0-9]),(?=[0-9]{3}(?![0-9]))", "")
    for mark, unit in MARKS.items():
        s = F.regexp_replace(s, f"(?<=[0-9])\\s?{mark}", f" {unit} ")
    for unit, names in UNITS.items():
        s = F.regexp_replace(s, f"(?<=[0-9])[\\s-]*(?:{names})(?![a-z0-9])\\.?", f" {unit} ")
    side = "|".join(["[0-9]", *(unit + " " for unit in UNITS)])
    s = F.regexp_replace(s, f"(?<={side})\\s{{0,2}}(?:x|by|\\*|×)\\s*(?=[0-9])", f" {TIMES} ")
    s = F.regexp_replace(s, r"(?<=[0-9])(?=\p{L})|(?<=\p{L})(?=[0-9])", " ")
    s = F.regexp_replace(s, r"(?<![0-9])[./-]|[./-](?![0-9])|[^\p{L}\p{N}./-]", " ")
    for value, word in enumerate(DIGITS):
        s = F.regexp_replace(s, f"\\b{word}\\b", str(value))
    return F.trim(F.regexp_replace(s, WHITESPACE, " "))


def _with_keys(words: DataFrame) -> DataFrame:
    """Each word with itself and all its forms that lack one letter; words one slip apart share one."""
    shorter = F.transform(F.sequence(F.lit(1), F.length("word")), lambda i: F.concat(
        F.substring("word", F.lit(1), i - 1), F.substring("word", i + 1, F.length("word"))))
    return words.withColumn("key", F.explode(F.array_distinct(F.concat(F.array("word"), shorter))))


def spelling_fixes(queries: Column, titles: Column, pairs: DataFrame, shortest: int = 5) -> DataFrame:
    """``wrong, right``: query words that no title has, with the most frequent title word one slip away.

    A slip is a letter too many, too few, replaced, or moved. Words with a digit or of fewer than ``shortest``
    letters stay. ``queries`` and ``titles`` are columns of ``pairs`` in normal form.
    """
    plain = lambda text: (pairs.select(F.explode(F.split(text, " ")).alias("word"))
                               .where((F.length("word") >= shortest) & ~F.col("word").rlike("[0-9]")))
    known = plain(titles).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    unknown = plain(queries).distinct().join(known, "word", "left_anti")
    near = _with_keys(known).select("key", F.col("word").alias("right"), "n")
    return (_with_keys(unknown).select("key", F.col("word").alias("wrong")).join(near, "key")
            .groupBy("wrong").agg(F.min_by("right", F.struct(-F.col("n"), F.col("right"))).alias("right")))


def mend(texts: DataFrame, key: str, column: str, fixes: DataFrame) -> DataFrame:
    """``texts`` (one row per ``key``) with the words of ``column`` replaced by their fixes."""
    words = texts.select(key, F.posexplode(F.split(column, " ")).alias("at", "wrong")).join(fixes, "wrong", "left")
    mended = words.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("at", F.coalesce("right", "wrong").alias("word")))).alias("_words"))
    return (texts.join(mended, key, "left")
                 .withColumn(column, F.when(F.col(column).isNotNull(), F.array_join("_words.word", " "))).drop("_words"))
