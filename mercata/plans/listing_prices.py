"""Listing prices from several text models, blended by what validation listings show."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, FeatureHasher, HashingTF, Normalizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import seeded_hash
from ..operators.models import fit_huber, nonnegative_blend
from ..session import output_dir
from ..sources.tables import table
from .listings import clean_text, price_features

VALIDATION_CUT = 0x0CCCCCCC  # 5 % of the seeded hashes lie below
LOWEST, HIGHEST = 3.0, 2000.0
FIELDS = ["category", "cat1", "cat2", "brand", "condition", "ship"]
MODELS = ["words", "pairs", "weighted"]


def _words(*texts: Column) -> Column:
    return F.filter(F.split(F.concat_ws(" ", *map(clean_text, texts)), " "), lambda w: w != "")


def _neighbours(words: Column) -> Column:
    """Each word with the next one."""
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
                      lambda a, b: F.concat(a, F.lit(" "), b))


def text_terms(listings: DataFrame) -> DataFrame:
    """Category, brand, condition and shipping of every listing, and three kinds of terms from its texts."""
    name = clean_text(F.col("name"))
    trigrams = F.transform(F.sequence(F.lit(1), F.greatest(F.length(name) - 2, F.lit(1))), lambda i: F.concat(F.lit("c="), F.substring(name, i, F.lit(3))))
    everything = _words(F.col("name"), F.col("brand_name"), F.translate("category_name", "/", " "), F.col("item_description"))
    both = _words(F.col("name"), F.col("item_description"))
    terms = listings.select("listing_id", F.concat(both, trigrams).alias("words"), F.concat(both, _neighbours(both)).alias("pairs"),
                            everything.alias("weighted"))
    return price_features(listings).drop("tokens").join(terms, "listing_id")


def text_model(terms: str) -> Pipeline:
    """Hashed fields and terms as ``features``; the terms called ``weighted`` count the more, the fewer listings hold them."""
    weighted = terms == "weighted"
    counted = HashingTF(inputCol=terms, outputCol="counts" if weighted else "text", numFeatures=1 << 16, binary=not weighted)
    scaled = [IDF(inputCol="counts", outputCol="scaled"), Normalizer(inputCol="scaled", outputCol="text")] if weighted else []
    return Pipeline(stages=[FeatureHasher(inputCols=FIELDS, outputCol="fields", numFeatures=1 << 13, categoricalCols=FIELDS), counted, *scaled,
                            VectorAssembler(inputCols=["fields", "text"], outputCol="features")])


def blended_prices(listings: DataFrame) -> DataFrame:
    """``listing_id``, ``split``, ``validation``, ``label`` (the logarithm of 1 + price), ``model_prices`` and ``price``
    of all validation and test listings.

    Three models learn ln(1 + price) from training listings outside the validation share, the second with Huber loss.
    The blend is c + Σ w·ln(1 + model price), with weights w >= 0 fitted on the validation listings.
    """
    spark = listings.sparkSession
    path = output_dir(spark, "listing_terms")
    known = (F.col("split") == "train") & (F.col("price") > 0)
    (text_terms(listings).withColumn("label", F.when(known, F.log1p("price")))
     .withColumn("validation", known & (seeded_hash("listing_id") < VALIDATION_CUT))
     .where(known | (F.col("split") == "test")).write.parquet(path))
    rows = spark.read.parquet(path)
    train, asked = rows.where(F.col("label").isNotNull() & ~F.col("validation")), rows.where((F.col("split") == "test") | F.col("validation"))
    found = asked.select("listing_id", "split", "validation", "label")
    for name in MODELS:
        features = text_model(name).fit(train)
        ridge = LinearRegression(regParam=1e-3 if name == "weighted" else 0.03, elasticNetParam=0.0, standardization=False, maxIter=25)
        data = features.transform(train).select("features", "label").persist()
        model = fit_huber(data, ridge, rounds=2) if name == "pairs" else ridge.fit(data)
        data.unpersist()
        price = F.least(F.lit(HIGHEST), F.greatest(F.lit(LOWEST), F.expm1("prediction")))
        found = found.join(model.transform(features.transform(asked)).select("listing_id", price.alias(name)), "listing_id")
    path = output_dir(spark, "listing_model_prices")
    found.withColumns({f"log_{name}": F.log1p(name) for name in MODELS}).write.parquet(path)
    found = spark.read.parquet(path)
    constant, weights = nonnegative_blend(found.where("validation"), [f"log_{name}" for name in MODELS])
    blend = sum((F.lit(float(w)) * F.col(f"log_{name}") for name, w in zip(MODELS, weights)), F.lit(constant))
    return found.select("listing_id", "split", "validation", "label", F.array(*MODELS).alias("model_prices"), F.expm1(blend).alias("price"))


def listing_price_blend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices of all test and validation listings from three text models and their blend.

    Also writes the test listings as a submission, and the validation listings with their squared log errors, the largest first.
    """
    path = output_dir(spark, "blended_listing_prices")
    blended_prices(table(spark, tables_dir, "listings")).write.parquet(f"{path}/prices")
    found = spark.read.parquet(f"{path}/prices")
    (found.where("NOT validation").select(F.col("listing_id").alias("test_id"), "price")
     .write.option("header", True).csv(f"{path}/submission"))
    (found.where("validation").withColumn("squared_log_error", F.pow(F.log1p("price") - F.col("label"), 2))
     .select("listing_id", "price", "squared_log_error").orderBy(F.desc("squared_log_error"), "listing_id")
     .write.option("header", True).csv(f"{path}/validation"))
    return found.select("listing_id", "validation", "model_prices", "price")
