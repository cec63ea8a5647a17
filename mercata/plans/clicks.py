"""Click-log jobs: features, encodings, splits, profiles, exports and click-rate models.

Every job starts from the distinct impressions: repeated impression ids are
exact copies, so ``dropDuplicates`` on the id (a partial + final aggregate)
keeps one of each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.hashing import TWO_POW_32, seeded_hash, sha224_code
from ..operators import interactions, metrics, profile, screening
from ..operators.ranking import global_positions, top_k, top_k_per_group
from ..operators.scalars import with_scalars
from ..operators.text import WHITESPACE
from ..session import output_dir
from ..sources import sparse_lines
from ..sources.tables import table
from .common import publish

TRAIN_DAYS = (21, 29)
TEST_DAY = 30
BASE_DAY = 21
VALUE_COUNT_FLOOR = 10
ONE_HOT_MIN_COUNT = 30000
BATCH_SIZE = 1000

CATEGORICAL = ["site_id", "site_domain", "site_category", "app_id", "app_domain", "app_category",
               "device_id", "device_ip", "device_model"]
# Fields of the sparse export, in line order.
SPARSE_FIELDS = ["c1", "banner_pos", "site_id", "site_domain", "site_category", "app_id", "app_domain",
                 "app_category", "device_id", "device_ip", "device_model", "device_type", "device_conn_type",
                 "c14", "c15", "c16", "c17", "c18", "c19", "c20", "c21"]


def impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct impressions of the click log."""
    return table(spark, tables_dir, "ad_impressions").dropDuplicates(["impression_id"])


def day_of(hour: Column) -> Column:
    """Day of month from a YYMMDDHH hour."""
    return (F.floor(hour / 100) % 100).cast("int")


def _training(df: DataFrame) -> DataFrame:
    return df.filter(day_of(F.col("hour")).between(*TRAIN_DAYS))


def _test(df: DataFrame) -> DataFrame:
    return df.filter(day_of(F.col("hour")) == TEST_DAY)


def click_hour_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day, hour of day and a continuous hour index (0 at the first hour of day 21)."""
    df = impressions(spark, tables_dir).select("impression_id", "hour")
    day = day_of(F.col("hour"))
    hod = (F.col("hour") % 100).cast("int")
    day_hour = (day - BASE_DAY) * 24 + hod
    return df.select("impression_id", day.alias("day"), hod.alias("hour_of_day"),
                     day_hour.alias("day_hour"), (day_hour - 1).alias("prev_hour"),
                     (day_hour + 1).alias("next_hour"))


def click_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each value of the categorical columns, kept from 10 occurrences."""
    return profile.value_counts(impressions(spark, tables_dir), CATEGORICAL, VALUE_COUNT_FLOOR)


def dominant_value_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per impression, whether site or app, site or device, app or device takes its dominant id."""
    df = impressions(spark, tables_dir)
    top = profile.modes(df, ["site_id", "app_id", "device_id"])
    is_top = {c: F.coalesce(F.col(c) == F.lit(top.get(c)), F.lit(False)) for c in ("site_id", "app_id", "device_id")}
    return df.select("impression_id",
                     (is_top["site_id"] | is_top["app_id"]).cast("int").alias("site_app"),
                     (is_top["site_id"] | is_top["device_id"]).cast("int").alias("site_device"),
                     (is_top["app_id"] | is_top["device_id"]).cast("int").alias("app_device"))


def cross(*cols: str) -> Column:
    """Values joined with '_' in order; a NULL part is written as the empty string."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit("_"))
        parts.append(F.coalesce(F.col(c).cast("string"), F.lit("")))
    return F.concat(*parts)


def click_cross_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two- and three-way crosses of categorical codes per impression."""
    return impressions(spark, tables_dir).select(
        "impression_id", cross("c14", "c17").alias("c14_c17"),
        cross("banner_pos", "device_type").alias("banner_device"),
        cross("site_category", "app_category").alias("site_app_category"),
        cross("c1", "banner_pos", "device_conn_type").alias("c1_banner_conn"))


def device_model_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stable integer code (first four hex digits of SHA-224) per device model."""
    models = table(spark, tables_dir, "ad_impressions", "device_model").distinct()
    blank = F.regexp_replace(F.col("device_model"), f"^{WHITESPACE}|{WHITESPACE}$", "") == ""
    code = F.when(F.col("device_model").isNull() | blank, F.lit(-1)).otherwise(sha224_code(F.col("device_model")))
    return models.select("device_model", code.cast("int").alias("code"))


def click_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded hold-out flag, fold (of 5) and time split of every impression."""
    h = seeded_hash("impression_id")
    return impressions(spark, tables_dir).select(
        "impression_id", (h / F.lit(TWO_POW_32) < 0.2).alias("holdout"),
        (h % 5).cast("int").alias("fold"),
        F.when(day_of(F.col("hour")) == TEST_DAY, F.lit("test")).otherwise(F.lit("train")).alias("time_split"))


def label_encode_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense codes of site ids in text order, fitted on training days; -1 when unseen."""
    log = table(spark, tables_dir, "ad_impressions", "site_id", "hour")
    seen = _training(log).select("site_id").filter(F.col("site_id").isNotNull()).distinct()
    codes = global_positions(seen, ["site_id"], "code")
    return (log.select("site_id").distinct().join(codes, "site_id", "left")
               .select("site_id", F.coalesce(F.col("code"), F.lit(-1)).cast("int").alias("code")))


def frequency_index(train: DataFrame, col: str) -> DataFrame:
    """(value, index): 0 for the most frequent non-null value, then by count, ties by text."""
    counts = train.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    return global_positions(counts, [F.col("_n").desc(), F.col(col)], "_idx").select(
        col, F.col("_idx").cast("int").alias("index"))


def click_frequency_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site categories indexed by training frequency, applied to the test day; unseen dropped."""
    df = impressions(spark, tables_dir)
    index = frequency_index(_training(df), "site_category")
    return (_test(df).select("impression_id", "site_category").join(index, "site_category")
                     .select("impression_id", "site_category", F.col("index").alias("category_index")))


def one_hot_frequent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator array over site categories seen more than 30,000 times in training.

    The kept categories each hold over 30,000 training rows, so their number
    is bounded by the training rows / 30,000; they are gathered once.
    """
    df = impressions(spark, tables_dir)
    frequent = (_training(df).filter(F.col("site_category").isNotNull())
                .groupBy("site_category").agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") > ONE_HOT_MIN_COUNT))
    cats = sorted(r.site_category for r in frequent.collect())
    flags = F.array(*[F.coalesce((F.col("site_category") == F.lit(c)).cast("int"), F.lit(0)) for c in cats]) \
        if cats else F.array().cast("array<int>")
    return df.select("impression_id", flags.alias("indicators"))


def click_log_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the distinct impressions partitioned by day (YYMMDD); report each day's volume."""
    df = impressions(spark, tables_dir).withColumn("day", F.floor(F.col("hour") / 100).cast("int"))
    written = publish(spark, df, "click_log_by_day", partition_by=["day"])
    return written.groupBy("day").agg(F.count(F.lit(1)).alias("impressions"),
                                      F.sum(F.col("click").cast("bigint")).alias("clicks"))


def click_type_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Narrowest safe type per column of the raw click log (all rows)."""
    return profile.type_suggestions(table(spark, tables_dir, "ad_impressions"))


def duplicate_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer columns of the click log equal in every row to an earlier column."""
    df = table(spark, tables_dir, "ad_impressions")
    ints = [c for c, t in df.dtypes if t in ("tinyint", "smallint", "int", "bigint")]
    return profile.duplicate_columns(df, ints)


def site_rate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-30 impressions scored with their site's training click rate.

    The predictor is the mean click of the site over training days, or the
    overall training mean for a site not seen in training.
    """
    df = impressions(spark, tables_dir).select("impression_id", "hour", "site_id", "click")
    train = _training(df)
    rates = train.groupBy("site_id").agg(F.avg(F.col("click").cast("double")).alias("_rate"))
    overall = train.agg(F.avg(F.col("click").cast("double")).alias("_overall"))
    scored = with_scalars(_test(df).join(rates, "site_id", "left"), overall)
    return scored.select("impression_id", "hour", F.col("click").cast("int").alias("click"),
                         F.coalesce(F.col("_rate"), F.col("_overall")).alias("p"))


def site_rate_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC and log loss of the site click-rate predictor on day 30."""
    scored = site_rate_scores(spark, tables_dir)
    area = metrics.auc(scored, "click", "p")
    loss = scored.agg(metrics.log_loss("click", "p").alias("log_loss"))
    return with_scalars(area, loss).select("rows", "auc", "log_loss")


def site_rate_roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points of the site click-rate predictor on day 30."""
    return metrics.roc_curve(site_rate_scores(spark, tables_dir), "click", "p")


def hourly_signed_r(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed square root of R² of the site click-rate predictor per hour of day 30."""
    return metrics.signed_r(site_rate_scores(spark, tables_dir), "click", "p", ["hour"])


def click_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded shuffle into batches of 1,000: order by md5 hash of the id, then the id."""
    df = impressions(spark, tables_dir).select("impression_id", seeded_hash("impression_id").alias("_h"))
    placed = global_positions(df, ["_h", "impression_id"], "position")
    return placed.select("impression_id", "position", F.floor(F.col("position") / BATCH_SIZE).cast("bigint")
                         .alias("batch"))


def sparse_click_lines(df: DataFrame) -> DataFrame:
    """(impression_id, line): ``click idx:1 …`` with one global index per field value.

    Each field's distinct values (NULL written as the empty text) are numbered
    in text order, and fields are laid out one after another; both come from
    one global position over (field, value). Impressions are dealt into parts, and each
    part gets the indices of its own values.
    """
    texts = df.select("impression_id", "click", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in SPARSE_FIELDS])
    dealt, values = interactions.deal(texts, "impression_id", SPARSE_FIELDS, ["click"])
    vocab = global_positions(values.select("field", "value").distinct(), ["field", "value"], "index")

    def number(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        indices = known["index"].to_numpy()[interactions.places_of(rows, known, SPARSE_FIELDS)]
        return rows[["impression_id", "click"]].assign(indices=list(indices))

    types = dict(df.dtypes)
    coded = interactions.in_parts(dealt, values, vocab, number, f"impression_id {types['impression_id']}, click {types['click']}, indices array<bigint>")
    items = F.transform("indices", lambda i: F.concat(i.cast("string"), F.lit(":1")))
    return coded.select("impression_id", F.concat_ws(" ", F.col("click").cast("string"), F.array_join(items, " ")).alias("line"))


def sparse_click_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write impressions as sparse ``label index:value`` text lines and read them back.

    Returns (impression_id, line) for the lines written; the lines read back
    from the text files parse to the same label and index set.
    """
    lines = publish(spark, sparse_click_lines(impressions(spark, tables_dir)), "sparse_click_rows")
    path = output_dir(spark, "sparse_click_lines")
    lines.select(F.col("line").alias("value")).write.mode("errorifexists").text(path)
    back = sparse_lines.read_sparse_lines(spark, path)
    back_lines = back.select(F.concat_ws(" ", F.col("label").cast("int").cast("string"),
                                         F.array_join(F.transform("indices", lambda i: F.concat(
                                             i.cast("string"), F.lit(":1"))), " ")).alias("line"))
    # Hashes of the lines are compared, as the lines are many times longer.
    written, known = (df.select(F.xxhash64("line").alias("line")) for df in (lines, back_lines))
    lost = written.exceptAll(known).count()
    if lost:
        raise ValueError(f"{lost} lines were not read back as written")
    return lines


CLICK_FEATURES = ["c1", "banner_pos", "site_id", "site_domain", "site_category", "app_id", "app_domain",
                  "app_category", "device_model", "device_type", "device_conn_type",
                  "c14", "c15", "c16", "c17", "c18", "c19", "c20", "c21"]


def click_feature_frame(df: DataFrame) -> DataFrame:
    """Categorical, crossed and hour-of-day features as text, ready for hashing."""
    return df.select(
        "impression_id", "hour", F.col("click").cast("double").alias("label"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in CLICK_FEATURES],
        (F.col("hour") % 100).cast("string").alias("hour_of_day"),
        cross("site_category", "app_category").alias("site_app_category"),
        cross("banner_pos", "device_type").alias("banner_device"),
        cross("c14", "c17").alias("c14_c17"))


def click_pipeline() -> Pipeline:
    """Hashed one-hot features of every categorical and crossed field, then logistic regression."""
    inputs = CLICK_FEATURES + ["hour_of_day", "site_app_category", "banner_device", "c14_c17"]
    return Pipeline(stages=[
        FeatureHasher(inputCols=inputs, outputCol="features", numFeatures=1 << 18,
                      categoricalCols=inputs),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001,
                           elasticNetParam=0.0, maxIter=60),
    ])


def fit_click_model(spark: SparkSession, tables_dir: str) -> tuple[PipelineModel, str]:
    """Fit the click model on days 21–29 and save it; returns the model and its folder."""
    train = click_feature_frame(_training(impressions(spark, tables_dir)))
    model = click_pipeline().fit(train)
    path = output_dir(spark, "click_model")
    model.write().save(path)
    return model, path


def score_clicks(model: PipelineModel, df: DataFrame) -> DataFrame:
    """(impression_id, hour, probability) of a click for each impression."""
    return model.transform(click_feature_frame(df)).select(
        "impression_id", "hour", vector_to_array("probability")[1].alias("probability"))


def click_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the click model on days 21–29, save it, and predict every day-30 impression."""
    model, _ = fit_click_model(spark, tables_dir)
    return score_clicks(model, _test(impressions(spark, tables_dir))).select("impression_id", "probability")


def click_fold_scores(spark: SparkSession, tables_dir: str, folds: int = 5) -> DataFrame:
    """Per seeded fold of the training days: rows, log loss and AUC of the click model fitted on
    the other folds. Each fold's model is saved next to the scores' run folder."""
    train = click_feature_frame(_training(impressions(spark, tables_dir))) \
        .withColumn("_fold", (seeded_hash("impression_id") % folds).cast("int"))
    base = output_dir(spark, "click_fold_models")
    parts = None
    for f in range(folds):
        model = click_pipeline().fit(train.filter(F.col("_fold") != f))
        model.write().save(f"{base}/fold{f}")
        held = model.transform(train.filter(F.col("_fold") == f)).select(
            "label", vector_to_array("probability")[1].alias("p"))
        area = metrics.auc(held, "label", "p")
        loss = held.agg(metrics.log_loss("label", "p").alias("log_loss"))
        part = with_scalars(area, loss).select(F.lit(f).alias("fold"), "rows", "log_loss", "auc")
        parts = part if parts is None else parts.unionByName(part)
    return parts


def fit_interaction_models(train: DataFrame) -> tuple[float, DataFrame, np.ndarray]:
    """Vectors of all field values, and a logistic model of the clicks on vectors and interactions.

    Both are saved in one new folder. The second model reads the rows' vectors from disk in each pass and works out their
    products again, which take as much room.
    """
    spark = train.sparkSession
    dealt, values = interactions.deal(train, "impression_id", SPARSE_FIELDS, ["click"])
    constant, factors = interactions.fit_factors(dealt, values, SPARSE_FIELDS, "click")
    path = output_dir(spark, "click_interaction_model")
    factors.withColumn("constant", F.lit(constant)).write.parquet(f"{path}/factors")
    seen = interactions.factor_features(dealt, values, SPARSE_FIELDS, constant, factors, "impression_id", ["click"])
    seen.select("click", "vectors").write.option("compression", "zstd").parquet(f"{path}/rows")
    second = interactions.fit_second(spark.read.parquet(f"{path}/rows"), "click")
    spark.createDataFrame([(second.tolist(),)], "weights array<double>").write.parquet(f"{path}/second")
    return constant, factors, second


def click_interaction_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn a vector for every value of 21 fields on days 21–29; click probabilities for day 30 from
    the vectors' inner products, and from a second model on vectors and products."""
    log = impressions(spark, tables_dir)
    constant, factors, second = fit_interaction_models(_training(log))
    dealt, values = interactions.deal(_test(log), "impression_id", SPARSE_FIELDS)
    return interactions.factor_features(dealt, values, SPARSE_FIELDS, constant, factors, "impression_id", second=second).drop("vectors")


# --- small models of two columns each ----------------------------------------------

LOG_COLUMNS = sorted(["hour", *SPARSE_FIELDS])
STRONG_COLUMN = "device_conn_type"
KEPT_PAIRS = 7


def click_pair_rewards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A click model for each pair of columns, fitted on days 21–29; its signed R per hour of day 30,
    how many hours it wins, and whether it is among the seven that win most."""
    log = impressions(spark, tables_dir).withColumn("day", day_of(F.col("hour"))).where(F.col("day").between(TRAIN_DAYS[0], TEST_DAY))
    rewards = screening.pair_rewards(log, "impression_id", "click", LOG_COLUMNS, F.when(F.col("day") == TEST_DAY, F.col("hour")))
    names = ["column_a", "column_b"]
    won = top_k_per_group(rewards.where("signed_r IS NOT NULL"), ["hour"], [F.col("signed_r").desc(), *map(F.col, names)], 1)
    pairs = (rewards.groupBy(*names).agg(F.avg("signed_r").alias("mean_signed_r"))
             .join(won.groupBy(*names).agg(F.count(F.lit(1)).cast("int").alias("hours_won")), names, "left").fillna(0, ["hours_won"]))
    # One row for each of 231 pairs, so a single task can rank them.
    place = F.row_number().over(Window.orderBy(F.col("hours_won").desc(), F.col("mean_signed_r").desc(), *names))
    return pairs.select(*names, "mean_signed_r", "hours_won", (place <= KEPT_PAIRS).alias("kept"))


def click_feature_screening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each column predicts clicks beside the connection type: mean area under the ROC curve over four folds."""
    features = [c for c in LOG_COLUMNS if c != STRONG_COLUMN]
    areas = screening.feature_areas(impressions(spark, tables_dir), "impression_id", "click", features, STRONG_COLUMN)
    return areas.withColumn("rank", F.row_number().over(Window.orderBy(F.col("auc").desc(), "feature")))


# --- several click models: per-hour winners and a gated ensemble ------------------

RATE_MODELS = ["site_id", "app_id", "device_model", "banner_pos", "c14", "c18"]
GATE_FEATURES = ["hour_of_day", "banner_pos", "device_type", "device_conn_type", "c1", "c15", "c16", "c18"]


def rate_predictions(fit_rows: DataFrame, rows: DataFrame, columns: list[str] = RATE_MODELS) -> DataFrame:
    """One click-rate model per column (mean click per value, overall mean for unseen values),
    applied to ``rows``: adds ``p_<column>`` for each.

    The rates are written first: Spark then knows their size, and sends small ones to the rows instead of shuffling the rows.
    """
    overall = fit_rows.agg(F.avg(F.col("click").cast("double"))).first()[0] or 0.0
    out = rows
    for c in columns:
        rates = publish(rows.sparkSession, fit_rows.groupBy(c).agg(F.avg(F.col("click").cast("double")).alias(f"p_{c}")), "click_rates")
        out = out.join(rates, out[c].eqNullSafe(rates[c]), "left").drop(rates[c]) \
            .withColumn(f"p_{c}", F.coalesce(F.col(f"p_{c}"), F.lit(float(overall))))
    return out


def best_click_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed R of each click-rate model per hour of day 30; the three models that win most hours.

    Returns (rank, model, hours_won); a model wins an hour with the largest
    signed R (ties: model name).
    """
    df = impressions(spark, tables_dir)
    scored = rate_predictions(_training(df), _test(df))
    longf = scored.select("hour", F.col("click").cast("double").alias("y"),
                          F.explode(F.array(*[F.struct(F.lit(c).alias("model"), F.col(f"p_{c}").alias("p"))
                                              for c in RATE_MODELS])).alias("m")) \
        .select("hour", "y", "m.model", "m.p")
    per_hour = metrics.signed_r(longf, "y", "p", ["hour", "model"]).filter(F.col("signed_r").isNotNull())
    winners = per_hour.groupBy("hour").agg(
        F.min_by("model", F.struct(-F.col("signed_r"), F.col("model"))).alias("model"))
    counts = winners.groupBy("model").agg(F.count(F.lit(1)).alias("hours_won"))
    return top_k(counts, [F.col("hours_won").desc(), F.col("model")], 3).select(
        F.col("rank").cast("int"), "model", "hours_won")


def gated_click_ensemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A forest learns which click-rate model is closest on each row; day-30 output is
    Σ P(model)·prediction.

    Rate models are fitted on days 21–27, the gate on days 28–29 (so its
    labels come from out-of-sample errors), and day 30 is scored. The distinct impressions are
    written once, with the columns that the models read.
    """
    df = impressions(spark, tables_dir).withColumn("hour_of_day", (F.col("hour") % 100).cast("int"))
    df = publish(spark, df.select("impression_id", "click", "hour", *dict.fromkeys([*RATE_MODELS, *GATE_FEATURES])), "gated_click_rows")
    day = day_of(F.col("hour"))
    fit_rows, gate_rows, test_rows = df.filter(day.between(21, 27)), df.filter(day.between(28, 29)), _test(df)
    gate = rate_predictions(fit_rows, gate_rows)
    errs = F.array(*[F.struct(F.abs(F.col("click") - F.col(f"p_{c}")).alias("e"), F.lit(i).alias("i"))
                     for i, c in enumerate(RATE_MODELS)])
    gate = gate.withColumn("winner", F.array_min(errs)["i"].cast("double"))
    assembler = VectorAssembler(inputCols=GATE_FEATURES, outputCol="gf", handleInvalid="keep")
    forest = RandomForestClassifier(featuresCol="gf", labelCol="winner", numTrees=40, maxDepth=6, seed=42)
    model = Pipeline(stages=[assembler, forest]).fit(gate)
    scored = model.transform(rate_predictions(fit_rows, test_rows))
    probs = vector_to_array("probability")
    mix = F.aggregate(F.sequence(F.lit(0), F.lit(len(RATE_MODELS) - 1)), F.lit(0.0),
                      lambda acc, i: acc + F.coalesce(F.try_element_at(probs, i + 1), F.lit(0.0))
                      * F.element_at(F.array(*[F.col(f"p_{c}") for c in RATE_MODELS]), i + 1))
    return scored.select("impression_id", mix.alias("probability"))


# ---------------------------------------------------------------------------
# SQL statements of the same results, over views named like the tables.

IMPRESSIONS_CTE = """
imp AS (SELECT DISTINCT * FROM ad_impressions),
imp_day AS (SELECT *, (hour // 100 % 100)::INT AS day FROM imp)
"""

CLICK_HOUR_FEATURES_SQL = "WITH " + IMPRESSIONS_CTE + """
SELECT impression_id, day, (hour % 100)::INT AS hour_of_day, ((day - 21) * 24 + hour % 100)::INT AS day_hour,
       ((day - 21) * 24 + hour % 100 - 1)::INT AS prev_hour, ((day - 21) * 24 + hour % 100 + 1)::INT AS next_hour
FROM imp_day
"""

CLICK_VALUE_COUNTS_SQL = "WITH " + IMPRESSIONS_CTE + """,
l AS (
  SELECT 'site_id' AS column_name, site_id AS value FROM imp
  UNION ALL SELECT 'site_domain' AS column_name, site_domain AS value FROM imp
  UNION ALL SELECT 'site_category' AS column_name, site_category AS value FROM imp
  UNION ALL SELECT 'app_id' AS column_name, app_id AS value FROM imp
  UNION ALL SELECT 'app_domain' AS column_name, app_domain AS value FROM imp
  UNION ALL SELECT 'app_category' AS column_name, app_category AS value FROM imp
  UNION ALL SELECT 'device_id' AS column_name, device_id AS value FROM imp
  UNION ALL SELECT 'device_ip' AS column_name, device_ip AS value FROM imp
  UNION ALL SELECT 'device_model' AS column_name, device_model AS value FROM imp
)
SELECT column_name, value, count(*) AS count FROM l GROUP BY 1, 2 HAVING count(*) >= 10
"""

DOMINANT_VALUE_FLAGS_SQL = "WITH " + IMPRESSIONS_CTE + """,
m AS (SELECT
  (SELECT site_id FROM imp WHERE site_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS s,
  (SELECT app_id FROM imp WHERE app_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS a,
  (SELECT device_id FROM imp WHERE device_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS d)
SELECT impression_id,
       (coalesce(site_id = s, false) OR coalesce(app_id = a, false))::INT AS site_app,
       (coalesce(site_id = s, false) OR coalesce(device_id = d, false))::INT AS site_device,
       (coalesce(app_id = a, false) OR coalesce(device_id = d, false))::INT AS app_device
FROM imp, m
"""

CLICK_CROSS_FEATURES_SQL = "WITH " + IMPRESSIONS_CTE + """
SELECT impression_id,
       coalesce(c14::VARCHAR, '') || '_' || coalesce(c17::VARCHAR, '') AS c14_c17,
       coalesce(banner_pos::VARCHAR, '') || '_' || coalesce(device_type::VARCHAR, '') AS banner_device,
       coalesce(site_category, '') || '_' || coalesce(app_category, '') AS site_app_category,
       coalesce(c1::VARCHAR, '') || '_' || coalesce(banner_pos::VARCHAR, '') || '_'
         || coalesce(device_conn_type::VARCHAR, '') AS c1_banner_conn
FROM imp
"""

CLICK_SPLITS_SQL = "WITH " + IMPRESSIONS_CTE + """,
h AS (SELECT *, ('0x' || substr(md5('42:' || impression_id::VARCHAR), 1, 8))::UBIGINT::BIGINT AS h FROM imp_day)
SELECT impression_id, h / 4294967296.0 < 0.2 AS holdout, (h % 5)::INT AS fold,
       CASE WHEN day = 30 THEN 'test' ELSE 'train' END AS time_split
FROM h
"""

LABEL_ENCODE_SITES_SQL = """
WITH seen AS (SELECT DISTINCT site_id FROM ad_impressions
              WHERE hour // 100 % 100 BETWEEN 21 AND 29 AND site_id IS NOT NULL),
codes AS (SELECT site_id, (row_number() OVER (ORDER BY site_id COLLATE "C") - 1)::INT AS code FROM seen)
SELECT s.site_id, coalesce(c.code, -1)::INT AS code
FROM (SELECT DISTINCT site_id FROM ad_impressions) s LEFT JOIN codes c USING (site_id)
"""

CLICK_FREQUENCY_INDEX_SQL = "WITH " + IMPRESSIONS_CTE + """,
idx AS (SELECT site_category, (row_number() OVER (ORDER BY count(*) DESC, site_category COLLATE "C") - 1)::INT AS i
        FROM imp_day WHERE day BETWEEN 21 AND 29 AND site_category IS NOT NULL GROUP BY site_category)
SELECT impression_id, site_category, i AS category_index FROM imp_day JOIN idx USING (site_category) WHERE day = 30
"""

ONE_HOT_FREQUENT_SQL = "WITH " + IMPRESSIONS_CTE + """,
cats AS (SELECT list(site_category ORDER BY site_category COLLATE "C") AS cats FROM (
  SELECT site_category FROM imp_day WHERE day BETWEEN 21 AND 29 AND site_category IS NOT NULL
  GROUP BY 1 HAVING count(*) > 30000))
SELECT impression_id,
       coalesce(list_transform(cats, lambda c: coalesce((site_category = c)::INT, 0)), []::INT[]) AS indicators
FROM imp, cats
"""

CLICK_LOG_BY_DAY_SQL = "WITH " + IMPRESSIONS_CTE + """
SELECT (hour // 100)::INT AS day, count(*) AS impressions, sum(click)::BIGINT AS clicks FROM imp GROUP BY 1
"""

SITE_RATE_CTE = IMPRESSIONS_CTE + """,
train AS (SELECT * FROM imp_day WHERE day BETWEEN 21 AND 29),
rates AS (SELECT site_id, avg(click::DOUBLE) AS rate FROM train GROUP BY site_id),
scored AS (SELECT t.impression_id, t.hour, t.click::INT AS click,
                  coalesce(r.rate, (SELECT avg(click::DOUBLE) FROM train)) AS p
           FROM imp_day t LEFT JOIN rates r USING (site_id) WHERE t.day = 30)
"""

SITE_RATE_METRICS_SQL = "WITH " + SITE_RATE_CTE + """,
ranked AS (SELECT click, p, rank() OVER (ORDER BY p) AS r, count(*) OVER (PARTITION BY p) AS ties FROM scored),
pos AS (SELECT count(*) FILTER (WHERE click = 1) AS np, count(*) FILTER (WHERE click = 0) AS nn,
               sum(r + (ties - 1) / 2.0) FILTER (WHERE click = 1) AS rs FROM ranked)
SELECT (SELECT count(*) FROM scored) AS rows,
       CASE WHEN np > 0 AND nn > 0 THEN (rs - np * (np + 1) / 2.0) / (np * nn) END AS auc,
       (SELECT -avg(click * ln(least(1 - 1e-15, greatest(1e-15, p)))
                    + (1 - click) * ln(1 - least(1 - 1e-15, greatest(1e-15, p)))) FROM scored) AS log_loss
FROM pos
"""

SITE_RATE_ROC_CURVE_SQL = "WITH " + SITE_RATE_CTE + """,
c AS (SELECT p, sum(click)::DOUBLE AS pos, sum(1 - click)::DOUBLE AS neg FROM scored GROUP BY p),
t AS (SELECT sum(pos) AS tp, sum(neg) AS tn FROM c)
SELECT 'Infinity'::DOUBLE AS threshold, CASE WHEN tn > 0 THEN 0.0 END AS fpr, CASE WHEN tp > 0 THEN 0.0 END AS tpr FROM t
UNION ALL
SELECT p, sum(neg) OVER w / nullif(tn, 0), sum(pos) OVER w / nullif(tp, 0)
FROM c, t WINDOW w AS (ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

HOURLY_SIGNED_R_SQL = "WITH " + SITE_RATE_CTE + """,
m AS (SELECT hour, count(*) AS rows, sum((click - p) * (click - p)) AS sse,
             sum(click::DOUBLE) AS sy, sum(click::DOUBLE * click) AS syy, min(click) AS lo, max(click) AS hi
      FROM scored GROUP BY hour)
SELECT hour, rows,
       CASE WHEN lo = hi THEN NULL
            ELSE sign(1 - sse / (syy - sy * sy / rows)) * sqrt(abs(1 - sse / (syy - sy * sy / rows))) END AS signed_r
FROM m
"""

CLICK_BATCHES_SQL = "WITH " + IMPRESSIONS_CTE + """,
h AS (SELECT impression_id, ('0x' || substr(md5('42:' || impression_id::VARCHAR), 1, 8))::UBIGINT AS h FROM imp),
p AS (SELECT impression_id, (row_number() OVER (ORDER BY h, impression_id) - 1)::BIGINT AS position FROM h)
SELECT impression_id, position, (position // 1000)::BIGINT AS batch FROM p
"""
