"""Marketplace-listing jobs: text preparation, listing features, profiles, price baselines and models."""

from __future__ import annotations

import math
import unicodedata
from multiprocessing.pool import ThreadPool
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import is_holdout, seeded_hash
from ..operators import stats
from ..operators.ranking import cumulative_sums, global_positions, top_k
from ..operators.scalars import scalars
from ..operators.text import WHITESPACE
from ..session import checkpoint_dir, output_dir
from ..sources.tables import table
from .common import publish

NAME_CHARS, DESCRIPTION_CHARS = 100, 1050
NO_DESCRIPTION = "No description yet"
KEPT_BRANDS = 2500
WORST_ROWS = 100
QUANTILE_BINS = 64
SOFT_SHARPNESS = 80.0
PATTERN_CAP, QUANTITY_CAP = 2000.0, 3000.0
QUANTITY_UNITS = ["gb", "tb", "oz", "ml", "pcs", "inch"]
EMOTICONS = [":)", ":-)", ";)", ":d"]
MENTION_WORDS = ["for", "like", "fits"]
FOLDS = 5

_WORD = r"[\p{L}\p{N}_]"
_NUMBER = r"[0-9]+(?:\.[0-9]+)?"


def _latin_fold_table() -> tuple[str, str]:
    """Accented Latin letters and their base letters, derived from Unicode decompositions.

    Covers Latin-1 Supplement, Latin Extended-A/B and Latin Extended
    Additional; a letter is folded when its canonical decomposition is one
    base character plus combining marks.
    """
    src, dst = [], []
    for lo, hi in ((0x00C0, 0x024F), (0x1E00, 0x1EFF)):
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
            if len(base) == 1 and base != ch:
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


LATIN_FROM, LATIN_TO = _latin_fold_table()


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "listings")


def _train(df: DataFrame) -> DataFrame:
    return df.filter((F.col("split") == "train") & (F.col("price") > 0))


def prepare_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut texts, split the category path into three levels and flag missing or bundled listings."""
    df = _listings(spark, tables_dir)
    levels = F.split(F.col("category_name"), "/")
    cat = [F.coalesce(F.try_element_at(levels, F.lit(i)), F.lit("unk")).alias(f"cat{i}") for i in (1, 2, 3)]
    return df.select(
        "listing_id", F.substring("name", 1, NAME_CHARS).alias("name"),
        F.substring("brand_name", 1, NAME_CHARS).alias("brand_name"),
        F.substring("item_description", 1, DESCRIPTION_CHARS).alias("item_description"), *cat,
        (F.col("item_description").isNull() | (F.col("item_description") == NO_DESCRIPTION)).alias("no_description"),
        F.col("category_name").isNull().alias("no_cat"),
        F.coalesce(F.lower(F.col("name")).contains("bundle"), F.lit(False)).alias("is_bundle"))


def clean_text(text: Column) -> Column:
    """Lower case, accents folded, emoticons to ' smiley ', dashes to spaces, '16gb' to '16 gb',
    white space squeezed and trimmed. Idempotent."""
    s = F.lower(F.coalesce(text, F.lit("")))
    s = F.regexp_replace(s, r"(\p{IsLatin})\p{Mn}+", "$1")
    s = F.translate(s, LATIN_FROM, LATIN_TO)
    for emo in EMOTICONS:
        s = F.replace(s, F.lit(emo), F.lit(" smiley "))
    s = F.replace(s, F.lit("-"), F.lit(" "))
    s = F.regexp_replace(s, r"([0-9])(gb|tb)", "$1 $2")
    return F.trim(F.regexp_replace(s, WHITESPACE, " "))


def clean_listing_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised name and description text of every listing."""
    df = _listings(spark, tables_dir)
    return df.select("listing_id", clean_text(F.col("name")).alias("name_clean"),
                     clean_text(F.col("item_description")).alias("description_clean"))


def _word_count(text: Column) -> Column:
    return F.size(F.filter(F.split(F.coalesce(text, F.lit("")), WHITESPACE), lambda w: w != "")).cast("int")


def listing_text_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and character counts (raw and log-scaled) of name and description, and the latest year."""
    df = _listings(spark, tables_dir)
    desc = F.coalesce(F.col("item_description"), F.lit(""))
    years = F.transform(F.regexp_extract_all(desc, F.lit(f"(?<!{_WORD})([0-9]{{4}})(?!{_WORD})"), 1),
                        lambda y: y.cast("int"))
    in_range = F.filter(years, lambda y: (y >= 1970) & (y <= 2018))
    year = F.coalesce(F.array_max(in_range) / 2000.0, F.lit(0.0))
    out = []
    for prefix, col in (("n", F.col("name")), ("d", F.col("item_description"))):
        words = _word_count(col)
        chars = F.length(F.coalesce(col, F.lit(""))).cast("int")
        out += [words.alias(f"{prefix}_words"), chars.alias(f"{prefix}_chars"),
                (F.log1p(chars) / 100.0).alias(f"{prefix}_log_chars"), F.log1p(words).alias(f"{prefix}_log_words")]
    return df.select("listing_id", *out, year.alias("year"))


def capped_log(x: Column, cap: float) -> Column:
    """ln(1 + x), or 0 when x is missing or above ``cap``."""
    return F.when(x.isNull() | (x > cap), F.lit(0.0)).otherwise(F.log1p(x))


def listing_pattern_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First quoted price ($n) and first storage size (n gb) in the description, log-scaled."""
    desc = F.lower(F.coalesce(F.col("item_description"), F.lit("")))
    price = F.regexp_extract(desc, rf"\$({_NUMBER})", 1)
    storage = F.regexp_extract(desc, rf"({_NUMBER}) *gb", 1)
    return _listings(spark, tables_dir).select(
        "listing_id", capped_log(F.nullif(price, F.lit("")).cast("double"), PATTERN_CAP).alias("price_quoted"),
        capped_log(F.nullif(storage, F.lit("")).cast("double"), PATTERN_CAP).alias("storage_gb"))


def quantity_map(text: Column) -> Column:
    """unit → value of its last mention (values ≤ 3,000) and unit_value → 1.0 per unit found."""
    pattern = rf"({_NUMBER}) *({'|'.join(QUANTITY_UNITS)})(?!{_WORD})"
    values = F.regexp_extract_all(text, F.lit(pattern), 1)
    units = F.regexp_extract_all(text, F.lit(pattern), 2)
    mentions = F.filter(
        F.transform(F.arrays_zip(units.alias("u"), values.alias("v")),
                    lambda e, i: F.struct(e["u"].alias("u"), e["v"].cast("double").alias("v"), i.alias("i"))),
        lambda e: e["v"] <= QUANTITY_CAP)
    last = F.filter(mentions, lambda e: ~F.exists(mentions, lambda f: (f["u"] == e["u"]) & (f["i"] > e["i"])))
    entries = F.concat(F.transform(last, lambda e: F.struct(e["u"].alias("key"), e["v"].alias("value"))),
                       F.transform(last, lambda e: F.struct(F.concat(e["u"], F.lit("_value")).alias("key"),
                                                            F.lit(1.0).alias("value"))))
    return F.map_from_entries(entries)


def listing_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number-and-unit mentions in name and description as a unit-to-value map."""
    text = F.concat_ws(" ", F.lower(F.coalesce(F.col("name"), F.lit(""))),
                       F.lower(F.coalesce(F.col("item_description"), F.lit(""))))
    return _listings(spark, tables_dir).select("listing_id", quantity_map(text).alias("quantities"))


def brand_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the description says 'for', 'like' or 'fits' followed by the listing's own brand."""
    desc = F.lower(F.col("item_description"))
    brand = F.lower(F.col("brand_name"))
    pattern = F.concat(F.lit(f"(?<!{_WORD})({'|'.join(MENTION_WORDS)})\\s+\\Q"),
                       F.replace(brand, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit(f"\\E(?!{_WORD})"))
    mention = F.coalesce(F.rlike(desc, pattern), F.lit(False))
    return _listings(spark, tables_dir).select(
        "listing_id", F.when(desc.isNull() | brand.isNull(), F.lit(False)).otherwise(mention).alias("mention"))


def collapse_rare_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brands outside the 2,500 most frequent training brands become 'Other'."""
    df = _listings(spark, tables_dir)
    counts = (df.filter((F.col("split") == "train") & F.col("brand_name").isNotNull())
                .groupBy("brand_name").agg(F.count(F.lit(1)).alias("_n")))
    kept = top_k(counts, [F.col("_n").desc(), F.col("brand_name")], KEPT_BRANDS).select("brand_name") \
        .withColumn("_kept", F.lit(True))
    return (df.select("listing_id", "brand_name").join(F.broadcast(kept), "brand_name", "left")
              .select("listing_id", F.when(F.col("brand_name").isNull(), None)
                      .when(F.col("_kept"), F.col("brand_name")).otherwise(F.lit("Other")).alias("brand")))


def category_median_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median training price of each listing's category, its squared log error, and the 100 worst rows."""
    df = _listings(spark, tables_dir)
    train = _train(df)
    medians = stats.group_quantiles(train, "category_name", "price", [0.5]).withColumnRenamed("q_0", "_med")
    overall = scalars(stats.group_quantiles(train, None, "price", [0.5]))["q_0"]
    joined = df.join(medians, df["category_name"].eqNullSafe(medians["category_name"]), "left") \
        .select(df["listing_id"], df["split"], df["price"], F.coalesce(F.col("_med"), F.lit(overall)).alias("pred"))
    is_train = (F.col("split") == "train") & (F.col("price") > 0)
    err = F.when(is_train, (F.log1p("price") - F.log1p("pred")) ** 2)
    scored = joined.select("listing_id", "pred", err.alias("sq_log_error"))
    worst = top_k(scored.filter(F.col("sq_log_error").isNotNull()),
                  [F.col("sq_log_error").desc(), F.col("listing_id")], WORST_ROWS).select("listing_id", "rank")
    return scored.join(F.broadcast(worst), "listing_id", "left").select(
        "listing_id", "pred", "sq_log_error", F.col("rank").cast("int"))


def describe_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, moments, quartiles and top values of every listing column."""
    df = _listings(spark, tables_dir)
    numeric = [c for c, t in df.dtypes if t in ("tinyint", "smallint", "int", "bigint", "double", "float")]
    texts = [c for c, t in df.dtypes if t == "string"]
    nums = df.select(*[F.col(c).cast("double").alias(c) for c in numeric]) \
        .unpivot([], numeric, "column_name", "x").filter(F.col("x").isNotNull())
    moments = nums.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"), F.max("x").alias("max"))
    quarts = stats.group_quantiles(nums, "column_name", "x", [0.25, 0.5, 0.75]) \
        .select("column_name", F.col("q_0").alias("q25"), F.col("q_1").alias("q50"), F.col("q_2").alias("q75"))
    num_part = moments.join(quarts, "column_name").select(
        "column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max",
        F.lit(None).cast("bigint").alias("distinct"), F.lit(None).cast("string").alias("top"),
        F.lit(None).cast("bigint").alias("top_count"))
    strs = df.select(*texts).unpivot([], texts, "column_name", "v").filter(F.col("v").isNotNull())
    vc = strs.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("_n"))
    str_part = vc.groupBy("column_name").agg(
        F.sum("_n").alias("count"), F.count(F.lit(1)).alias("distinct"),
        F.min_by(F.struct("v", "_n"), F.struct(-F.col("_n"), F.col("v"))).alias("_top")).select(
        "column_name", "count", *[F.lit(None).cast("double").alias(c) for c in
                                  ("mean", "std", "min", "q25", "q50", "q75", "max")],
        "distinct", F.col("_top.v").alias("top"), F.col("_top._n").alias("top_count"))
    return num_part.unionByName(str_part).withColumn("count", F.col("count").cast("bigint"))


def price_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal fit, quantiles and a 20-bin histogram of training prices, raw and after log1p."""
    prices = _listings(spark, tables_dir).filter((F.col("split") == "train") & F.col("price").isNotNull())
    vals = prices.select(F.lit("raw").alias("scale"), F.col("price").cast("double").alias("x")) \
        .unionByName(prices.select(F.lit("log1p").alias("scale"), F.log1p("price").alias("x")))
    ranges = vals.groupBy("scale").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("std"),
                                       F.min("x").alias("_lo"), F.max("x").alias("_hi"))
    width = F.col("_hi") - F.col("_lo")
    idx = F.when(width > 0, F.least(F.floor((F.col("x") - F.col("_lo")) / width * 20), F.lit(19))).otherwise(0)
    hist = vals.join(F.broadcast(ranges.select("scale", "_lo", "_hi")), "scale").withColumn("_b", idx) \
        .groupBy("scale").agg(F.array(*[F.count_if(F.col("_b") == i) for i in range(20)]).alias("bins"))
    qs = stats.group_quantiles(vals, "scale", "x", [0.05, 0.5, 0.95])
    return (ranges.join(qs, "scale").join(hist, "scale")
                  .select("scale", "mean", "std", F.col("q_0").alias("q05"), F.col("q_1").alias("q50"),
                          F.col("q_2").alias("q95"), "bins"))


def ks_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-sample Kolmogorov–Smirnov statistic and p-value, training vs test listings, per column."""
    df = _listings(spark, tables_dir).filter(F.col("split").isin("train", "test"))
    cols = {"item_condition_id": F.col("item_condition_id").cast("double"),
            "shipping": F.col("shipping").cast("double"),
            "description_length": F.length(F.coalesce(F.col("item_description"), F.lit(""))).cast("double")}
    longf = df.select((F.col("split") == "train").alias("_tr"), *[v.alias(k) for k, v in cols.items()]) \
        .unpivot(["_tr"], list(cols), "column_name", "x").filter(F.col("x").isNotNull())
    counts = longf.groupBy("column_name", "x").agg(F.count_if("_tr").cast("double").alias("a"),
                                                   F.count_if(~F.col("_tr")).cast("double").alias("b"))
    totals = counts.groupBy("column_name").agg(F.sum("a").alias("_na"), F.sum("b").alias("_nb"))
    run = cumulative_sums(counts, ["column_name", "x"], ["a", "b"])
    start = run.groupBy("column_name").agg(F.min(F.col("cum_a") - F.col("a")).alias("_sa"),
                                           F.min(F.col("cum_b") - F.col("b")).alias("_sb"))
    gaps = (run.join(start, "column_name").join(totals, "column_name")
               .select("column_name", "_na", "_nb",
                       F.abs((F.col("cum_a") - F.col("_sa")) / F.col("_na")
                             - (F.col("cum_b") - F.col("_sb")) / F.col("_nb")).alias("_gap")))
    dstat = gaps.groupBy("column_name", "_na", "_nb").agg(F.max("_gap").alias("d")).collect()
    rows = []
    for r in dstat:
        lam = math.sqrt(r["_na"] * r["_nb"] / (r["_na"] + r["_nb"])) * r["d"]
        p = stats.kolmogorov_sf(lam)
        rows.append((r["column_name"], float(r["d"]), p, bool(r["d"] > 0.3 and p <= 0.01)))
    return spark.createDataFrame(rows, "column_name string, d double, p double, drift boolean")


def quantile_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard 64-quantile bin, soft bin weights and their decoded value of each training log price."""
    train = _train(_listings(spark, tables_dir)).select("listing_id", F.log1p("price").alias("y"))
    probs = [k / QUANTILE_BINS for k in range(QUANTILE_BINS + 1)]
    edges_row = scalars(stats.group_quantiles(train, None, "y", probs))
    edges = [edges_row[f"q_{k}"] for k in range(QUANTILE_BINS + 1)]
    mids = [(edges[k] + edges[k + 1]) / 2 for k in range(QUANTILE_BINS)]
    inner = F.array(*[F.lit(e) for e in edges[1:QUANTILE_BINS]])
    bin_ = F.size(F.filter(inner, lambda e: e < F.col("y"))).cast("int")
    raw = F.array(*[F.exp(-SOFT_SHARPNESS * (F.col("y") - F.lit(m)) ** 2) for m in mids])
    total = F.aggregate(raw, F.lit(0.0), lambda a, v: a + v)
    soft = F.transform(raw, lambda v: v / total)
    mid_arr = F.array(*[F.lit(m) for m in mids])
    out = train.select("listing_id", bin_.alias("bin"), soft.alias("soft"))
    decoded = F.aggregate(F.zip_with("soft", mid_arr, lambda w, m: w * m), F.lit(0.0), lambda a, v: a + v)
    return out.select("listing_id", "bin", "soft", decoded.alias("decoded"))


def factorize_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand codes 1000 + 3k in order of first appearance (by listing id) in training; -1 otherwise."""
    df = _listings(spark, tables_dir)
    first = (df.filter((F.col("split") == "train") & F.col("brand_name").isNotNull())
               .groupBy("brand_name").agg(F.min("listing_id").alias("_first")))
    codes = global_positions(first, ["_first"], "_k").select(
        "brand_name", (F.lit(1000) + F.lit(3) * F.col("_k")).cast("int").alias("_code"))
    return (df.select("listing_id", "brand_name").join(codes, "brand_name", "left")
              .select("listing_id", F.coalesce(F.col("_code"), F.lit(-1)).alias("code")))


def categorical_features(listings: DataFrame) -> DataFrame:
    """(listing_id, feature): the categorical fields of each listing as ``field=value``, and ``no_cat``."""
    levels = F.split(F.lower("category_name"), "/")
    values = {"shipping": F.col("shipping").cast("string"), "item_condition_id": F.col("item_condition_id").cast("string"),
              "brand_name": F.coalesce(F.substring("brand_name", 1, 100), F.lit("unk")),
              **{f"cat_{i + 1}": F.coalesce(F.get(levels, F.lit(i)), F.lit("unk")) for i in range(3)}}
    named = [F.concat(F.lit(f"{field}="), value) for field, value in values.items()]
    named.append(F.when(F.col("category_name").isNull(), F.lit("no_cat")))
    return listings.select("listing_id", F.explode(F.array_compact(F.array(*named))).alias("feature"))


def listing_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator features of every listing; only those that a priced training listing has exist."""
    listings = table(spark, tables_dir, "listings", "listing_id", "split", "price", "shipping", "item_condition_id",
                     "brand_name", "category_name")
    known = categorical_features(listings.where("split = 'train' AND price > 0")).select("feature").distinct()
    return (categorical_features(listings).join(known, "feature", "left_semi")
            .select("listing_id", "feature", F.lit(1.0).alias("value")))


_NUMERIC_TOKEN = r"^[0-9]+(\.[0-9]+)?$"
NUMBER_WEIGHT_CAP = 200.0


def description_tokens(df: DataFrame) -> DataFrame:
    """(listing_id, tokens): cleaned description split on spaces."""
    return df.select("listing_id", F.filter(F.split(clean_text(F.col("item_description")), " "),
                                            lambda t: t != "").alias("tokens"))


def fit_word_vocabulary(train: DataFrame) -> DataFrame:
    """(term): all non-numeric description tokens of the training listings."""
    return description_tokens(train).select(F.explode("tokens").alias("term")).filter(~F.col("term").rlike(_NUMERIC_TOKEN)).distinct()


def number_weights(df: DataFrame, vocab: DataFrame) -> DataFrame:
    """(listing_id, term, weight): each number n in (0, 200] gives n/200 to the next vocabulary
    word of the description that has no weight yet.

    A later number before that word replaces the pending weight. Tokens are
    flagged by a join with the vocabulary and folded in order per listing;
    each listing's tokens are its own description.
    """
    toks = description_tokens(df).select("listing_id", F.posexplode("tokens").alias("pos", "tok"))
    flagged = toks.join(vocab.select(F.col("term").alias("tok"), F.lit(True).alias("_v")), "tok", "left")
    seqs = flagged.groupBy("listing_id").agg(F.sort_array(F.collect_list(F.struct(
        "pos", "tok", F.coalesce("_v", F.lit(False)).alias("v")))).alias("seq"))
    init = F.struct(F.lit(None).cast("double").alias("pending"), F.array().cast("array<string>").alias("terms"),
                    F.array().cast("array<double>").alias("weights"))

    def step(acc, e):
        num = F.when(e["tok"].rlike(_NUMERIC_TOKEN), e["tok"].cast("double"))
        is_weight = num.isNotNull() & (num > 0) & (num <= NUMBER_WEIGHT_CAP)
        take = acc["pending"].isNotNull() & e["v"] & ~F.array_contains(acc["terms"], e["tok"])
        return F.when(is_weight, F.struct((num / NUMBER_WEIGHT_CAP).alias("pending"), acc["terms"].alias("terms"),
                                          acc["weights"].alias("weights"))) \
            .when(take, F.struct(F.lit(None).cast("double").alias("pending"),
                                 F.concat(acc["terms"], F.array(e["tok"])).alias("terms"),
                                 F.concat(acc["weights"], F.array(acc["pending"])).alias("weights"))) \
            .otherwise(acc)

    folded = seqs.select("listing_id", F.aggregate("seq", init, step).alias("a"))
    return folded.select("listing_id", F.explode(F.arrays_zip(F.col("a.terms").alias("term"),
                                                              F.col("a.weights").alias("weight"))).alias("w")) \
        .select("listing_id", "w.term", "w.weight")


def number_weighted_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number-weighted vocabulary words of every listing, with the vocabulary fitted on training listings."""
    df = _listings(spark, tables_dir)
    vocab = fit_word_vocabulary(df.filter(F.col("split") == "train"))
    return number_weights(df, vocab)


# --- price models -------------------------------------------------------------

def price_features(df: DataFrame) -> DataFrame:
    """Text tokens, category levels, brand, condition and shipping, ready for hashing."""
    levels = F.split(F.coalesce(F.col("category_name"), F.lit("unk")), "/")
    tokens = F.filter(F.split(F.concat_ws(" ", clean_text(F.col("name")), clean_text(F.col("name")),
                                          clean_text(F.col("item_description"))), " "), lambda t: t != "")
    return df.select(
        "listing_id", "split", "price",
        F.coalesce(F.col("category_name"), F.lit("unk")).alias("category"),
        F.coalesce(F.try_element_at(levels, F.lit(1)), F.lit("unk")).alias("cat1"),
        F.coalesce(F.try_element_at(levels, F.lit(2)), F.lit("unk")).alias("cat2"),
        F.coalesce(F.col("brand_name"), F.lit("unk")).alias("brand"),
        F.col("item_condition_id").cast("string").alias("condition"),
        F.col("shipping").cast("string").alias("ship"),
        F.transform(tokens, lambda t: F.concat(F.lit("w="), t)).alias("tokens"))


CATEGORY_BUCKETS, WORD_BUCKETS = 1 << 14, 1 << 16


def _hashed_text(df: DataFrame) -> DataFrame:
    """Add a ``features`` sparse vector: hashed categoricals plus hashed bag of words.

    Its columns have no names: a description of each would go into every plan and every iteration of a fit.
    """
    from pyspark.ml.feature import HashingTF
    cats = FeatureHasher(inputCols=["category", "cat1", "cat2", "brand", "condition", "ship"], outputCol="_cat",
                         numFeatures=CATEGORY_BUCKETS, categoricalCols=["condition", "ship"])
    words = HashingTF(inputCol="tokens", outputCol="_txt", numFeatures=WORD_BUCKETS)
    out = words.transform(cats.transform(df))
    out = VectorAssembler(inputCols=["_cat", "_txt"], outputCol="features").transform(out)
    return out.withColumn("features", F.col("features").alias("features", metadata={"ml_attr": {"num_attrs": CATEGORY_BUCKETS + WORD_BUCKETS}}))


class PriceModel(NamedTuple):
    """Category medians of the training log prices, their overall median, and a ridge on the residual."""
    medians: DataFrame
    overall: float
    ridge: object


def fit_price_model(train: DataFrame) -> PriceModel:
    """Ridge regression on hashed text and categorical features, predicting the offset of
    ln(1 + price) from the training median of the listing's category."""
    return _fit_hashed(_hashed_text(train))


def _fit_hashed(train: DataFrame) -> PriceModel:
    checkpoint_dir(train.sparkSession)
    logged = train.withColumn("_ly", F.log1p("price"))
    medians = stats.group_quantiles(logged, "category", "_ly", [0.5]).withColumnRenamed("q_0", "_cm").checkpoint()
    overall = scalars(stats.group_quantiles(logged, None, "_ly", [0.5]))["q_0"]
    data = _with_median(logged, medians, overall).withColumn("label", F.col("_ly") - F.col("_cm"))
    ridge = LinearRegression(featuresCol="features", labelCol="label", regParam=0.03, elasticNetParam=0.0,
                             maxIter=100, standardization=False).fit(data)
    return PriceModel(medians, overall, ridge)


def _with_median(df: DataFrame, medians: DataFrame, overall: float) -> DataFrame:
    return df.join(medians, "category", "left").withColumn("_cm", F.coalesce("_cm", F.lit(overall)))


def predict_log_price(model: PriceModel, df: DataFrame) -> DataFrame:
    return _predict_hashed(model, _hashed_text(df))


def _predict_hashed(model: PriceModel, df: DataFrame) -> DataFrame:
    scored = model.ridge.transform(_with_median(df, model.medians, model.overall))
    return scored.select("listing_id", (F.col("_cm") + F.col("prediction")).alias("log_pred"))


def listing_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn log price from text and category outside the seeded hold-out; price every test listing.

    Also writes the submission file (``test_id,price``, three decimals).
    """
    feats = price_features(_listings(spark, tables_dir))
    model = fit_price_model(_train(feats).filter(~is_holdout("listing_id")))
    preds = predict_log_price(model, feats.filter(F.col("split") == "test")) \
        .select("listing_id", F.greatest(F.lit(0.0), F.expm1("log_pred")).alias("price"))
    path = output_dir(spark, "listing_price_submission")
    preds.select(F.col("listing_id").alias("test_id"), F.format_string("%.3f", "price").alias("price")) \
        .write.mode("errorifexists").option("header", True).csv(path)
    return preds


def _base_learners(train: DataFrame):
    """Two base regressors on ln(1 + price): ridge on hashed text, boosted trees on numeric features."""
    return _fit_hashed(train), GBTRegressor(featuresCol="nf", labelCol="label", maxIter=20, maxDepth=4, seed=42).fit(train)


def _base_features(df: DataFrame) -> DataFrame:
    """What both base regressors read: hashed text in ``features``, numbers in ``nf``, and ``label``."""
    numbers = VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="nf").transform(_numeric_frame(df)).select("listing_id", "label", "nf")
    return _hashed_text(price_features(df)).select("listing_id", "split", "price", "category", "features").join(numbers, "listing_id")


NUMERIC_FEATURES = ["item_condition_id", "shipping", "n_words", "d_words", "has_brand", "is_bundle"]


def _numeric_frame(df: DataFrame) -> DataFrame:
    return df.select(
        "listing_id", F.log1p("price").alias("label"), F.col("item_condition_id").cast("double"),
        F.col("shipping").cast("double"), _word_count(F.col("name")).cast("double").alias("n_words"),
        _word_count(F.col("item_description")).cast("double").alias("d_words"),
        F.col("brand_name").isNotNull().cast("double").alias("has_brand"),
        F.coalesce(F.lower(F.col("name")).contains("bundle"), F.lit(False)).cast("double").alias("is_bundle"))


def _base_predictions(models, df: DataFrame) -> DataFrame:
    ridge, gbt = models
    a = _predict_hashed(ridge, df).withColumnRenamed("log_pred", "p_ridge")
    b = gbt.transform(df).select("listing_id", F.col("prediction").alias("p_gbt"))
    return a.join(b, "listing_id")


def stacked_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(listing_id, label, p_ridge, p_gbt, prediction) for every listing.

    Each of five seeded folds of the training rows is predicted by base
    models fitted on the other four; a linear meta-model learns from those
    out-of-fold predictions. Test listings get the mean of the five fold
    models' base predictions, then the meta-model. Texts are cleaned and hashed once, for all models.
    """
    checkpoint_dir(spark)
    raw = publish(spark, _base_features(_listings(spark, tables_dir)), "listing_base_features")
    train = _train(raw).withColumn("_fold", (seeded_hash("listing_id") % FOLDS).cast("int"))
    test = raw.filter(~((F.col("split") == "train") & (F.col("price") > 0)))
    # A fit is a long row of short jobs, so the folds are fitted side by side.
    with ThreadPool(FOLDS) as pool:
        fitted = pool.map(inheritable_thread_target(spark)(lambda k: _base_learners(train.filter(F.col("_fold") != k))), range(FOLDS))
    oof_parts, test_parts = [], []
    for k, models in enumerate(fitted):
        oof_parts.append(_base_predictions(models, train.filter(F.col("_fold") == k)))
        test_parts.append(_base_predictions(models, test))
    oof = oof_parts[0]
    for p in oof_parts[1:]:
        oof = oof.unionByName(p)
    oof = oof.join(train.select("listing_id", "label"), "listing_id").checkpoint()
    rest = test_parts[0]
    for p in test_parts[1:]:
        rest = rest.unionByName(p)
    rest = rest.groupBy("listing_id").agg(F.avg("p_ridge").alias("p_ridge"), F.avg("p_gbt").alias("p_gbt")) \
        .withColumn("label", F.lit(None).cast("double"))
    assemble = VectorAssembler(inputCols=["p_ridge", "p_gbt"], outputCol="mf")
    meta = LinearRegression(featuresCol="mf", labelCol="label", regParam=0.0).fit(assemble.transform(oof))
    cols = ["listing_id", "label", "p_ridge", "p_gbt", "prediction"]
    return (meta.transform(assemble.transform(oof)).select(*cols)
                .unionByName(meta.transform(assemble.transform(rest)).select(*cols)))


def stacked_ensemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stacked log-price prediction per listing, out-of-fold for training rows."""
    return stacked_predictions(spark, tables_dir).select("listing_id", "prediction")


# ---------------------------------------------------------------------------
# SQL statements of the same results, over views named like the tables.

PREPARE_LISTINGS_SQL = """
SELECT listing_id, substring(name, 1, 100) AS name, substring(brand_name, 1, 100) AS brand_name,
       substring(item_description, 1, 1050) AS item_description,
       coalesce(string_split(category_name, '/')[1], 'unk') AS cat1,
       coalesce(string_split(category_name, '/')[2], 'unk') AS cat2,
       coalesce(string_split(category_name, '/')[3], 'unk') AS cat3,
       item_description IS NULL OR item_description = 'No description yet' AS no_description,
       category_name IS NULL AS no_cat,
       coalesce(contains(lower(name), 'bundle'), false) AS is_bundle
FROM listings
"""

LISTING_PATTERN_NUMBERS_SQL = """
WITH x AS (
  SELECT listing_id,
         nullif(regexp_extract(lower(coalesce(item_description, '')), '\\$([0-9]+(?:\\.[0-9]+)?)', 1), '')::DOUBLE AS p,
         nullif(regexp_extract(lower(coalesce(item_description, '')), '([0-9]+(?:\\.[0-9]+)?) *gb', 1), '')::DOUBLE AS g
  FROM listings
)
SELECT listing_id, CASE WHEN p IS NULL OR p > 2000 THEN 0.0 ELSE ln(1 + p) END AS price_quoted,
       CASE WHEN g IS NULL OR g > 2000 THEN 0.0 ELSE ln(1 + g) END AS storage_gb
FROM x
"""

COLLAPSE_RARE_BRANDS_SQL = """
WITH kept AS (
  SELECT brand_name FROM listings WHERE split = 'train' AND brand_name IS NOT NULL
  GROUP BY brand_name ORDER BY count(*) DESC, brand_name COLLATE "C" LIMIT 2500
)
SELECT listing_id, CASE WHEN brand_name IS NULL THEN NULL
                        WHEN brand_name IN (SELECT brand_name FROM kept) THEN brand_name ELSE 'Other' END AS brand
FROM listings
"""

CATEGORY_MEDIAN_PRICE_SQL = """
WITH tr AS (SELECT * FROM listings WHERE split = 'train' AND price > 0),
med AS (SELECT category_name, quantile_cont(price, 0.5) AS m FROM tr GROUP BY category_name),
s AS (
  SELECT l.listing_id, coalesce(med.m, (SELECT quantile_cont(price, 0.5) FROM tr)) AS pred,
         CASE WHEN l.split = 'train' AND l.price > 0
              THEN (ln(1 + l.price) - ln(1 + coalesce(med.m, (SELECT quantile_cont(price, 0.5) FROM tr)))) ^ 2 END
           AS sq_log_error
  FROM listings l LEFT JOIN med ON l.category_name IS NOT DISTINCT FROM med.category_name
), r AS (
  SELECT listing_id, row_number() OVER (ORDER BY sq_log_error DESC, listing_id)::INT AS rank
  FROM s WHERE sq_log_error IS NOT NULL QUALIFY rank <= 100
)
SELECT s.listing_id, s.pred, s.sq_log_error, r.rank FROM s LEFT JOIN r USING (listing_id)
"""

PRICE_DISTRIBUTION_SQL = """
WITH v AS (
  SELECT 'raw' AS scale, price::DOUBLE AS x FROM listings WHERE split = 'train' AND price IS NOT NULL
  UNION ALL SELECT 'log1p', ln(1 + price) FROM listings WHERE split = 'train' AND price IS NOT NULL
), r AS (SELECT scale, min(x) AS lo, max(x) AS hi FROM v GROUP BY scale),
b AS (SELECT v.scale, CASE WHEN hi > lo THEN least(floor((x - lo) / (hi - lo) * 20), 19) ELSE 0 END AS k
      FROM v JOIN r USING (scale)),
c AS (SELECT scale, k, count(*) AS n FROM b GROUP BY 1, 2),
g AS (SELECT r.scale, i.k FROM r, (SELECT unnest(range(20)) AS k) i),
h AS (SELECT g.scale, list(coalesce(c.n, 0) ORDER BY g.k) AS bins FROM g LEFT JOIN c USING (scale, k) GROUP BY 1)
SELECT scale, avg(x) AS mean, stddev_pop(x) AS std, quantile_cont(x, 0.05) AS q05, quantile_cont(x, 0.5) AS q50,
       quantile_cont(x, 0.95) AS q95, any_value(h.bins) AS bins
FROM v JOIN h USING (scale) GROUP BY scale
"""

FACTORIZE_BRANDS_SQL = """
WITH f AS (SELECT brand_name, min(listing_id) AS first FROM listings
           WHERE split = 'train' AND brand_name IS NOT NULL GROUP BY 1),
c AS (SELECT brand_name, (1000 + 3 * (row_number() OVER (ORDER BY first) - 1))::INT AS code FROM f)
SELECT listing_id, coalesce(c.code, -1)::INT AS code FROM listings LEFT JOIN c USING (brand_name)
"""

LISTING_FEATURE_MATRIX_SQL = """
WITH f AS (
  SELECT listing_id, split = 'train' AND price > 0 AS known, unnest(list_filter([
    'shipping=' || shipping, 'item_condition_id=' || item_condition_id, 'brand_name=' || coalesce(left(brand_name, 100), 'unk'),
    'cat_1=' || coalesce(string_split(lower(category_name), '/')[1], 'unk'),
    'cat_2=' || coalesce(string_split(lower(category_name), '/')[2], 'unk'),
    'cat_3=' || coalesce(string_split(lower(category_name), '/')[3], 'unk'),
    CASE WHEN category_name IS NULL THEN 'no_cat' END], lambda x: x IS NOT NULL)) AS feature
  FROM listings)
SELECT listing_id, feature, 1.0::DOUBLE AS value FROM f WHERE feature IN (SELECT feature FROM f WHERE known)
"""
