"""Drop the lines that many documents share, in Spark SQL alone.

Lines are compared by 96-bit hashes of their keys. The hashes are range-partitioned and sorted
by hash, document and position, so each partition streams past the first occurrence of a
line in every document, and a line that a third of all documents hold still spreads over many
partitions. What comes back is a run-length bitmap of each document's lines; texts
never enter the comparison.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import output_dir
from ..sources.tables import table

BLANKS = " \t\n\x0b\x0c\r"  # stripped from both ends of a line
_LINE = ["high", "low"]  # the hash of a line's key
_OWNER = ["id", "copy"]  # a document: its id and the hash of its text


def _occurrences(texts: DataFrame, min_chars: int) -> DataFrame:
    """The hash, document and position of every line whose key is long enough."""
    plain = F.split(F.translate("text", ascii_uppercase, ascii_lowercase), "\n")
    keys = F.transform(plain, lambda line: F.btrim(line, F.lit(BLANKS)))
    return (texts.select(*_OWNER, F.posexplode(keys).alias("line", "key"))
             .where(F.char_length("key") >= min_chars)
             .select(F.xxhash64("key").alias("high"), F.hash("key").alias("low"), *_OWNER, "line"))


def _first_in_document(lines: DataFrame) -> DataFrame:
    """The first line with its hash in every document, met in order of hash, document and position."""
    ordered = lines.repartitionByRange(*_LINE, *_OWNER).sortWithinPartitions(*_LINE, *_OWNER, "line")
    place = F.row_number().over(Window.partitionBy(*_LINE, *_OWNER).orderBy("line"))
    return ordered.withColumn("place", place).where("place = 1").drop("place")


def _runs(dropped: DataFrame) -> DataFrame:
    """Per document, the dropped lines as sorted runs ``[start, end)``."""
    run = F.col("line") - F.dense_rank().over(Window.partitionBy(*_OWNER).orderBy("line"))  # repeated rows share a rank
    return (dropped.select(*_OWNER, "line", run.alias("run"))
            .groupBy(*_OWNER, "run").agg(F.min("line").alias("start"), (F.max("line") + 1).alias("end"))
            .groupBy(*_OWNER).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("dropped")))


def line_bitmaps(docs: DataFrame, min_documents: int = 10, min_chars: int = 1, keep_first: bool = False,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which lines of every row of ``docs`` to drop: ``n_lines``, ``n_dropped`` and ``dropped``, with the id and text.

    ``dropped`` is a run-length bitmap: the runs ``[start, end)`` of dropped lines, in order. A line goes if at
    least ``min_documents`` documents hold a line with the same key, which is the line without white space at both
    ends and with A-Z in lower case. Keys under ``min_chars`` characters never go. With ``keep_first`` the
    first line with a key stays, in the document with the smallest id.

    A null text is one empty line. Equal rows count as one document; rows that share an id (null is an
    id, too) but not the text are different documents. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("copy", F.xxhash64("text"))
    lines = _occurrences(texts, min_chars)
    common = (_first_in_document(lines).groupBy(*_LINE)
              .agg(F.count(F.lit(1)).alias("documents"), *[F.min(F.struct(*_OWNER, "line")).alias("kept")] * keep_first)
              .where(F.col("documents") >= min_documents).drop("documents"))
    # Written down, the common lines have a known size: Spark sends them to every task if they are few, and
    # otherwise splits the rows of a very common line over several tasks.
    path = output_dir(docs.sparkSession, "common-lines")
    common.write.parquet(path)
    dropped = lines.join(docs.sparkSession.read.parquet(path), _LINE)
    if keep_first:
        dropped = dropped.where(~F.struct(*_OWNER, "line").eqNullSafe(F.col("kept")))
    runs = _runs(dropped).withColumnsRenamed({"id": "same_id", "copy": "same_copy"})
    found = texts.join(runs, F.col("id").eqNullSafe(F.col("same_id")) & (F.col("copy") == F.col("same_copy")), "left")
    runs = F.coalesce("dropped", F.array().cast("array<struct<start:int,end:int>>"))
    length = F.aggregate("dropped", F.lit(0).cast("bigint"), lambda n, run: n + run["end"] - run["start"])
    return (found.select("id", "text", runs.alias("dropped"))
            .select(F.col("id").alias(id_col), F.col("text").alias(text_col), (F.regexp_count("text", F.lit("\n")) + 1).cast("bigint").alias("n_lines"),
                    length.alias("n_dropped"), "dropped"))


def kept_lines(text: Column, dropped: Column) -> Column:
    """``text`` without the lines in the runs ``dropped``; the others stay joined by line breaks."""
    def between(lines: Column) -> Column:
        start = lambda i: F.coalesce(F.get(dropped, i - 1)["end"], F.lit(0))
        end = lambda i: F.coalesce(F.get(dropped, i)["start"], F.size(lines))
        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(dropped)), lambda i: F.slice(lines, start(i) + 1, end(i) - start(i))))

    # The lines are made once, as the argument of a function, not for every run.
    kept = F.get(F.transform(F.array(F.split(text, "\n")), between), F.lit(0))
    return F.when(F.size(dropped) == 0, text).otherwise(F.array_join(kept, "\n"))


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's lines, how many of them ten documents or more hold, and the digest of the others."""
    found = line_bitmaps(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(kept_lines(F.col("text"), F.col("dropped")), 256).alias("kept_sha256"))
