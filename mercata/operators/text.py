"""Text operators over document tables: tokens, counts, n-grams and term weights.

Every operator keeps the work in JVM expressions (``split``, ``transform``,
``explode``) and aggregates with Spark's two-phase hash aggregate, so a
frequent term is combined inside each map task before any shuffle. Whole
texts are always processed; nothing is cut to a prefix.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Runs of white space: Java's \s plus every Unicode White_Space character
# (no-break, ideographic and other wide spaces).
WHITESPACE = r"[\s\p{IsWhite_Space}]+"


def strip_ws(text: Column) -> Column:
    """Remove white space at both ends (``trim`` alone removes only spaces)."""
    return F.regexp_replace(text, f"^{WHITESPACE}|{WHITESPACE}$", "")


def lower_tokens(text: Column) -> Column:
    """The text lower-cased and split on runs of white space, empty pieces dropped.

    A NULL text gives an empty array.
    """
    pieces = F.split(F.lower(F.coalesce(text, F.lit(""))), WHITESPACE)
    return F.filter(pieces, lambda t: t != F.lit(""))


def line_words(text: Column) -> Column:
    """Words of every line: each line stripped, split on single spaces, empties dropped."""
    lines = F.split(F.coalesce(text, F.lit("")), r"\r?\n|\r")
    words = F.flatten(F.transform(lines, lambda line: F.split(strip_ws(line), " ")))
    return F.filter(words, lambda w: w != F.lit(""))


def word_count(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, count) over all lines of all texts; case and punctuation kept."""
    words = docs.select(F.explode(line_words(F.col(text))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def by_document(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with all rows of a document in one partition.

    What is then counted per document needs no shuffle of its own: texts are much smaller than their terms or n-grams.
    """
    partitions = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 4 * docs.rdd.getNumPartitions())
    return docs.repartition(partitions, key)


def term_counts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, term, tf): occurrences of each lower-cased token per document."""
    terms = by_document(docs, key).select(key, F.explode(lower_tokens(F.col(text))).alias("term"))
    return terms.groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))


PART_CHARACTERS = 10_000_000  # about as much text meets in one task


def weighted_terms(docs: DataFrame, idf: Callable[[Column], Column], key: str, text: str, characters: int | None = None) -> DataFrame:
    """(part, key, term, tf, df, weight): ``tf * idf((N + 1) / (df + 1))`` per document and term present.

    N counts every document row. Documents are dealt into parts, and each part gets the document frequencies of
    its own terms. So texts and vocabularies are shuffled, but not the terms of every document. All rows of a part
    are in one partition.
    """
    n_docs, size = docs.agg(F.count(F.lit(1)), F.sum(F.length(text))).first()
    least = 1 if characters else docs.sparkSession.sparkContext.defaultParallelism
    parts = max(least, math.ceil((size or 0) / (characters or PART_CHARACTERS)))
    part = F.coalesce(F.pmod(F.xxhash64(key), F.lit(parts)).cast("int"), F.lit(0))  # never null, so both uses share one shuffle
    dealt = docs.select(part.alias("part"), key, text).repartitionById(parts, "part")
    counts = (dealt.select("part", key, F.explode(lower_tokens(F.col(text))).alias("term"))
                   .groupBy("part", key, "term").agg(F.count(F.lit(1)).alias("tf")))
    held = counts.groupBy("part", "term").agg(F.count(F.lit(1)).alias("_n"))
    frequencies = held.groupBy("term").agg(F.sum("_n").alias("df"), F.collect_list("part").alias("_parts"))
    known = frequencies.select(F.explode("_parts").alias("part"), "term", "df").repartitionById(parts, "part")
    return (counts.join(known.hint("shuffle_hash"), ["part", "term"])
                  .withColumn("weight", F.col("tf") * idf(F.lit(n_docs + 1.0) / (F.col("df") + F.lit(1.0)))))


def tf_idf(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``tf * ln((N + 1) / (df + 1))`` per document and term present."""
    return weighted_terms(docs, F.log, key, text).select(key, "term", "tf", F.col("weight").alias("tf_idf"))


def tf_idf_l2(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Smoothed TF-IDF with ``idf + 1``, each document scaled to unit L2 length."""
    weighted = weighted_terms(docs, lambda ratio: F.log(ratio) + F.lit(1.0), key, text)
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("part", key)))
    return weighted.select(key, "term", (F.col("weight") / norm).alias("weight"))


def word_ngrams(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts of each token (n = 1) and each adjacent token pair (n = 2) per document."""
    toks = by_document(docs, key).select(key, lower_tokens(F.col(text)).alias("_t"))
    bigrams = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("_t") - 1, F.lit(1))),
        lambda i: F.concat_ws(" ", F.element_at("_t", i), F.element_at("_t", i + 1)))
    bigrams = F.when(F.size("_t") >= 2, bigrams).otherwise(F.array().cast("array<string>"))
    grams = F.concat(F.transform("_t", lambda t: F.struct(t.alias("gram"), F.lit(1).alias("n"))),
                     F.transform(bigrams, lambda g: F.struct(g.alias("gram"), F.lit(2).alias("n"))))
    rows = toks.select(key, F.explode(grams).alias("g")).select(key, "g.gram", "g.n")
    return rows.groupBy(key, "gram", "n").agg(F.count(F.lit(1)).alias("count"))


def code_points(text: Column) -> Column:
    """The code points of a text as an array of one-character strings (NULL gives empty)."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"(?s)(.)"), 1)


def char_trigrams(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts of 3-code-point runs of each space-padded token per document."""
    toks = by_document(docs, key).select(key, F.explode(lower_tokens(F.col(text))).alias("_tok"))
    chars = toks.select(key, code_points(F.concat(F.lit(" "), F.col("_tok"), F.lit(" "))).alias("_c"))
    grams = F.transform(F.sequence(F.lit(1), F.size("_c") - 2),
                        lambda i: F.concat(F.element_at("_c", i), F.element_at("_c", i + 1),
                                           F.element_at("_c", i + 2)))
    rows = chars.select(key, F.explode(grams).alias("gram"))
    return rows.groupBy(key, "gram").agg(F.count(F.lit(1)).alias("count"))


def hashing_tf(docs: DataFrame, key: str = "doc_id", text: str = "text",
               buckets: int = 1 << 18) -> DataFrame:
    """Term counts per document folded into ``buckets`` buckets by MurmurHash3.

    One projection: each document's tokens become a sparse vector whose entries are unfolded
    again, without a shuffle. Rows that repeat a document id are added up.
    """
    from pyspark.ml.feature import HashingTF
    tokens = docs.select(key, lower_tokens(F.col(text)).alias("_t"))
    vectors = HashingTF(inputCol="_t", outputCol="_v", numFeatures=buckets).transform(tokens)
    entries = vectors.select(key, F.unwrap_udt("_v").alias("_v")).select(key, F.explode(F.arrays_zip("_v.indices", "_v.values")).alias("_e"))
    return entries.groupBy(key, F.col("_e.indices").alias("bucket")).agg(F.sum("_e.values").cast("bigint").alias("count"))


# --- MLlib text stages ----------------------------------------------------------

# Token patterns: words of two or more letters/digits, and runs of word or space characters.
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"
WORD_OR_SPACE_RUNS = r"[\p{L}\p{N}_]+|\s+"


def tokenize(df: DataFrame, text: str, out: str = "tokens") -> DataFrame:
    """Lower-case and split on white space (MLlib ``Tokenizer``); empty pieces are dropped."""
    from pyspark.ml.feature import Tokenizer
    split = Tokenizer(inputCol=text, outputCol=out).transform(df.fillna({text: ""}))
    return split.withColumn(out, F.filter(out, lambda t: t != ""))


def regex_tokenize(df: DataFrame, text: str, pattern: str = WORD_PATTERN, out: str = "tokens",
                   min_len: int = 1) -> DataFrame:
    """Tokens matching ``pattern`` (lower-cased), of at least ``min_len`` characters."""
    from pyspark.ml.feature import RegexTokenizer
    return RegexTokenizer(inputCol=text, outputCol=out, pattern=pattern, gaps=False,
                          minTokenLength=min_len).transform(df.fillna({text: ""}))


def remove_stopwords(df: DataFrame, tokens: str, words: list[str] | None = None, out: str = "filtered") -> DataFrame:
    """Drop stop words, case-insensitively (MLlib's English list unless ``words`` is given)."""
    from pyspark.ml.feature import StopWordsRemover
    remover = StopWordsRemover(inputCol=tokens, outputCol=out, caseSensitive=False)
    if words is not None:
        remover.setStopWords(words)
    return remover.transform(df)


def count_vectorize(train: DataFrame, df: DataFrame, tokens: str, min_df: float = 1.0,
                    binary: bool = False, out: str = "counts"):
    """Fit a vocabulary on ``train`` (every term with document frequency ≥ min_df) and
    count (or flag) its terms in ``df``. Returns (counted rows, fitted model)."""
    from pyspark.ml.feature import CountVectorizer
    max_features = max(1, train.select(F.explode(tokens)).distinct().count())
    model = CountVectorizer(inputCol=tokens, outputCol=out, minDF=min_df, vocabSize=max_features,
                            binary=binary).fit(train)
    return model.transform(df), model
