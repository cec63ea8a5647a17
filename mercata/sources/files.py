"""File sources and sinks: delimited text, media listings, annotation manifests, matrix triples.

Media files are listed with the ``binaryFile`` source selecting only path and
length, so file contents are never read.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_delimited(spark: SparkSession, paths: str | list[str], schema: StructType, sep: str = ",",
                   header: bool = True, encoding: str = "UTF-8", defaults: Mapping[str, object] | None = None,
                   columns: list[str] | None = None) -> DataFrame:
    """CSV, TSV or ';' files by path or glob with a declared schema, a column subset and defaults."""
    df = (spark.read.schema(schema).option("sep", sep).option("header", header)
               .option("encoding", encoding).option("mode", "PERMISSIVE").csv(paths))
    if columns:
        df = df.select(*columns)
    return df.fillna(dict(defaults)) if defaults else df


def write_delimited(df: DataFrame, path: str, columns: list[str], sep: str = ",", decimals: int | None = None) -> None:
    """Write the columns with a header; doubles formatted with a fixed number of decimals."""
    types = dict(df.dtypes)
    cols = [F.format_string(f"%.{decimals}f", c).alias(c) if decimals is not None and types[c] == "double"
            else F.col(c) for c in columns]
    df.select(*cols).write.mode("errorifexists").option("header", True).option("sep", sep).csv(path)


def media_manifest(spark: SparkSession, folder: str, glob: str = "*", min_bytes: int = 240_000,
                   labels: DataFrame | None = None) -> DataFrame:
    """(path, stem, parent, length, label) of files under ``folder`` of at least ``min_bytes``.

    With ``labels`` (stem, label) the files are inner-joined on their stem;
    without, the label is the parent folder's name.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
                  .load(folder).select("path", "length").filter(F.col("length") >= min_bytes))
    name = F.element_at(F.split("path", "/"), -1)
    files = files.select("path", F.regexp_replace(name, r"\.[^.]*$", "").alias("stem"),
                         F.element_at(F.split("path", "/"), -2).alias("parent"), "length")
    if labels is not None:
        return files.join(labels.select("stem", "label"), "stem")
    return files.withColumn("label", F.col("parent"))


def annotation_manifest(spark: SparkSession, manifest_path: str, files: DataFrame | None = None) -> DataFrame:
    """(image_id, file_name, label) from a JSON manifest with ``images`` and ``annotations`` arrays.

    The label is ``label_id − 1``, or −1 without an annotation; with ``files``
    (a ``file_name`` column) only images whose file exists are kept.
    """
    doc = spark.read.option("multiLine", True).json(manifest_path)
    images = doc.select(F.explode("images").alias("i")).select(F.col("i.id").alias("image_id"),
                                                               F.col("i.file_name").alias("file_name"))
    notes = doc.select(F.explode("annotations").alias("a")).select(F.col("a.image_id").alias("image_id"),
                                                                   F.col("a.label_id").alias("label_id"))
    out = images.join(notes, "image_id", "left").select(
        "image_id", "file_name", F.coalesce(F.col("label_id") - 1, F.lit(-1)).alias("label"))
    if files is not None:
        out = out.join(files.select("file_name"), "file_name", "left_semi")
    return out


def save_matrix(df: DataFrame, path: str, row: str, col: str, value: str) -> None:
    """Persist a (row, col, value) matrix as Parquet triples."""
    df.select(F.col(row).alias("row"), F.col(col).alias("col"), F.col(value).alias("value")) \
        .write.mode("errorifexists").parquet(path)


def load_matrix(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
