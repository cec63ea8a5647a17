"""Event-invitation jobs: interactions, member profiles, similarities, graph features, the interest model.

Pairwise similarities are computed only for pairs that co-occur (members who
answered the same event, events answered by the same member), never for all
pairs; they are worked out block by block, so that the pairs of a large group
are spread over many tasks and none of them is shuffled.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.hashing import is_holdout, seeded_hash, sha224_code
from ..operators import graph
from ..operators.dedupe import latest_by_key
from ..operators.item_pairs import similar_items
from ..operators.ranking import global_positions, top_k_per_group
from ..operators.scalars import with_scalars
from ..operators.text import WHITESPACE
from ..session import checkpoint_dir, output_dir
from ..sources.tables import table
from .common import upsert

PROFILE_COLUMNS = ["locale", "birth_year", "gender", "join_month", "country", "timezone"]
MIN_GROUP = 3
NEIGHBOURS, MEETUPS_LISTED = 40, 10
WORD_COUNTS = 100  # length of a meetup's word_counts
GAMMA, ALPHA, Q_ROUNDS = 0.9, 0.5, 50
REPLAY_CAPACITY, REPLAY_DRAWS = 1000, 256


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "event_responses")


def interactions(responses: DataFrame) -> DataFrame:
    """(user_id, event_id, score, invited, seen_at): the latest response per pair wins."""
    scored = responses.withColumn("score", (F.col("interested") - F.col("not_interested")).cast("int"))
    latest = latest_by_key(scored, ["user_id", "event_id"], ["seen_at", "score"],
                           ["user_id", "event_id", "score", "invited", "seen_at"])
    return latest.select("user_id", "event_id", "score", F.col("invited").cast("int"), "seen_at")


def event_interaction_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert all responses into a matrix table of the current interest per member and event."""
    return upsert(spark, interactions(_responses(spark, tables_dir)), output_dir(spark, "event_interaction_matrix"),
                  ["user_id", "event_id"], ["seen_at", "score"])


# --- member fields ----------------------------------------------------------

def is_missing(col: Column, extra: tuple[str, ...] = ()) -> Column:
    """NULL, or after trimming white space the empty text, 'None' or one of ``extra``."""
    trimmed = F.regexp_replace(col.cast("string"), f"^{WHITESPACE}|{WHITESPACE}$", "")
    return col.isNull() | trimmed.isin("", "None", *extra)


def four_digit_year(col: Column) -> Column:
    return F.when(col.rlike(r"^[0-9]{4}$"), col.cast("int")).otherwise(F.lit(0))


def parse_int(col: Column) -> Column:
    """The integer in a text, or 0 when it does not parse."""
    return F.coalesce(col.try_cast("int"), F.lit(0))


def iso_timestamp(col: Column) -> Column:
    """Timestamp of an ISO-8601 text (UTC unless a zone is given); NULL if it does not parse."""
    return col.try_cast("timestamp")


def raw_profiles(members: DataFrame) -> DataFrame:
    """Member attributes as numbers before normalisation; unknown is 0."""
    loc = F.regexp_replace(F.col("location"), f"^{WHITESPACE}|{WHITESPACE}$", "")
    base = members.select(
        "user_id", "locale", F.element_at(F.split(loc, " "), -1).alias("_country"),
        four_digit_year(F.col("birthyear")).cast("double").alias("birth_year"),
        F.when(F.col("gender") == "male", 1.0).when(F.col("gender") == "female", 2.0).otherwise(0.0).alias("gender"),
        F.coalesce((F.year(iso_timestamp(F.col("joined_at"))) * 100 + F.month(iso_timestamp(F.col("joined_at"))))
                   .cast("double"), F.lit(0.0)).alias("join_month"),
        parse_int(F.col("timezone")).cast("double").alias("timezone"))
    base = base.withColumn("_country", F.when(F.col("_country") == "", None).otherwise(F.col("_country")))
    # Both code tables come from one distributed ranking over (column, value).
    values = (base.select(F.lit("locale").alias("_c"), F.col("locale").alias("_v"))
                  .unionByName(base.select(F.lit("country").alias("_c"), F.col("_country").alias("_v")))
                  .filter(F.col("_v").isNotNull()).distinct())
    placed = global_positions(values, ["_c", "_v"], "_p")
    first = placed.groupBy("_c").agg(F.min("_p").alias("_first"))
    codes = placed.join(first, "_c").select("_c", "_v", (F.col("_p") - F.col("_first") + 1).cast("double")
                                            .alias("_code"))
    locales = codes.filter(F.col("_c") == "locale").select(F.col("_v").alias("locale"), F.col("_code").alias("_lc"))
    countries = codes.filter(F.col("_c") == "country").select(F.col("_v").alias("_country"),
                                                              F.col("_code").alias("_cc"))
    return (base.join(locales, "locale", "left").join(countries, "_country", "left")
                .select("user_id", F.coalesce("_lc", F.lit(0.0)).alias("locale"), "birth_year", "gender",
                        "join_month", F.coalesce("_cc", F.lit(0.0)).alias("country"), "timezone"))


def normalize_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Divide each column by the sum of its absolute values (unchanged when that sum is 0)."""
    sums = df.agg(*[F.sum(F.abs(F.col(c))).alias(f"_s_{c}") for c in cols])
    out = with_scalars(df, sums)
    for c in cols:
        s = F.col(f"_s_{c}")
        out = out.withColumn(c, F.when(s > 0, F.col(c) / s).otherwise(F.col(c)))
    return out.drop(*[f"_s_{c}" for c in cols])


def member_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six numeric member attributes, each column L1-normalised over members."""
    return normalize_columns(raw_profiles(table(spark, tables_dir, "members")), PROFILE_COLUMNS)


# --- co-occurrence and similarities ----------------------------------------

def shared_links(responses: DataFrame, group: str, member: str, min_group: int = MIN_GROUP) -> DataFrame:
    """Each ``group`` with at least ``min_group`` members and each of its members, once."""
    links = responses.select(group, member).distinct()
    sizes = links.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_group)
    return links.join(sizes.select(group), group, "left_semi")


def cooccurring_member_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member pairs who answered the same event, for events with three or more responders."""
    pairs = similar_items(shared_links(_responses(spark, tables_dir), "event_id", "user_id"), "event_id", "user_id", "jaccard")
    return pairs.select(F.col("item_a").alias("user_a"), F.col("item_b").alias("user_b"), F.col("common").alias("shared_events"))


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda a, v: a + v)


def _once(value: Column, then) -> Column:
    """``then(value)`` with ``value`` worked out once, even where a lambda inside ``then`` uses it for every element."""
    return F.transform(F.array(value), then)[0]


def unit_vector(x: Column, centre: bool = False) -> Column:
    """``x`` (optionally centred on its own mean) scaled to unit length; NULL when that length is 0
    or, when centring, when ``x`` is constant."""
    xd = F.transform(x, lambda v: v.cast("double"))
    if centre:
        xd = _once(F.struct(xd.alias("x"), (_sum(xd) / F.size(xd)).alias("mean")),
                   lambda s: F.transform(s["x"], lambda v: v - s["mean"]))
    flat = F.array_min(x) == F.array_max(x) if centre else F.lit(False)
    scaled = _once(xd, lambda d: _once(
        F.struct(d.alias("x"), F.sqrt(_sum(F.transform(d, lambda v: v * v))).alias("norm")),
        lambda s: F.when(s["norm"] > 0, F.transform(s["x"], lambda v: v / s["norm"]))))
    return F.when(~F.coalesce(flat, F.lit(False)), scaled)


def dot_or_zero(a: Column, b: Column) -> Column:
    """Dot product of two unit vectors; 0 when either is NULL."""
    return F.coalesce(_sum(F.zip_with(a, b, lambda x, y: x * y)), F.lit(0.0))


def member_similarity(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Correlation of the profiles of members who answered the same event; ``options`` as in :func:`similar_items`."""
    links = shared_links(_responses(spark, tables_dir), "event_id", "user_id")
    return similar_items(links, "event_id", "user_id", "dot", vectors=profile_units(member_profiles(spark, tables_dir)), **options)


def member_profile_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of profile vectors, for co-occurring member pairs only."""
    return member_similarity(spark, tables_dir).select(F.col("item_a").alias("user_a"), F.col("item_b").alias("user_b"), "sim")


def meetup_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every member the ten unanswered meetups that the 40 members with the most similar profiles liked most."""
    near = member_similarity(spark, tables_dir, k=NEIGHBOURS, digits=9)
    answered = interactions(_responses(spark, tables_dir)).select("user_id", "event_id", "score")
    liked = answered.where("score != 0").join(table(spark, tables_dir, "meetups").select("event_id"), "event_id", "left_semi")
    scored = (near.join(liked, near["item_b"] == liked["user_id"]).groupBy(F.col("item_a").alias("user_id"), "event_id")
              .agg(F.round(F.sum(F.col("sim") * F.col("score")), 9).alias("score")).where("score > 0")
              .join(answered, ["user_id", "event_id"], "left_anti"))
    return top_k_per_group(scored, ["user_id"], [F.col("score").desc(), F.col("event_id")], MEETUPS_LISTED).select("user_id", "rank", "event_id", "score")


def event_similarity(responses: DataFrame, vectors: DataFrame) -> DataFrame:
    """(event_a, event_b, sim): product of the unit ``vectors`` of events answered by one member, among members who answered three or more."""
    pairs = similar_items(shared_links(responses, "user_id", "event_id"), "user_id", "event_id", "dot", vectors=vectors)
    return pairs.select(F.col("item_a").alias("event_a"), F.col("item_b").alias("event_b"), "sim")


def meetup_content_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine similarity of word counts for co-answered event pairs."""
    words = table(spark, tables_dir, "meetups", "event_id", "word_counts").select("event_id", unit_vector(F.col("word_counts")))
    return event_similarity(_responses(spark, tables_dir), words)


PROPERTIES = ["start", "city", "state", "zip", "country", "lat", "lng"]


def event_properties(meetups: DataFrame, responses: DataFrame) -> DataFrame:
    """(event_id, u): start month, hashed city, state, zip and country, latitude and longitude.

    Each is divided by its absolute sum over the answered meetups, and the seven
    values are centred and scaled to a unit vector (NULL if they are equal).
    """
    start = iso_timestamp(F.col("start_time"))
    values = [F.year(start) * 100 + F.month(start), *[sha224_code(F.col(c)) for c in ("city", "state", "zip", "country")],
              F.col("lat"), F.col("lng")]
    raw = meetups.select("event_id", *[F.coalesce(v.cast("double"), F.lit(0.0)).alias(c) for v, c in zip(values, PROPERTIES)])
    sums = raw.join(responses.select("event_id"), "event_id", "left_semi").agg(*[F.sum(F.abs(c)).alias(f"_{c}") for c in PROPERTIES])
    scaled = [F.when(F.col(f"_{c}") > 0, F.col(c) / F.col(f"_{c}")).otherwise(0.0) for c in PROPERTIES]
    return with_scalars(raw, sums).select("event_id", unit_vector(F.array(*scaled), centre=True).alias("u"))


def event_property_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of place and time properties for events answered by the same member."""
    responses = _responses(spark, tables_dir)
    return event_similarity(responses, event_properties(table(spark, tables_dir, "meetups"), responses))


def id_count(col: Column) -> Column:
    """Number of distinct ids in a space-separated list (NULL or empty is 0)."""
    ids = F.filter(F.split(F.coalesce(col, F.lit("")), " "), lambda s: s != F.lit(""))
    return F.size(F.array_distinct(ids)).cast("bigint")


def meetup_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yes minus no attendance per event, L1-normalised over events."""
    m = table(spark, tables_dir, "meetups", "event_id", "yes_ids", "no_ids")
    counts = m.select("event_id", id_count(F.col("yes_ids")).alias("yes"), id_count(F.col("no_ids")).alias("no"))
    raw = counts.withColumn("popularity", (F.col("yes") - F.col("no")).cast("double"))
    return normalize_columns(raw, ["popularity"])


def similarity_weighted(scores: DataFrame, units: DataFrame, group: str, member: str, size: int, name: str) -> DataFrame:
    """Per score of ``member`` in ``group``: the other scores of the group, weighted by similarity.

    Similarities are dot products of the unit vectors ``u`` of ``units``, so no pair is ever built:
    the weighted sum is the product of the member's vector with the group's sum of score times
    vector, less the member's own part. Two members count as similar only if they share a group of
    at least three, which a group of that size grants by itself and a group of two must show elsewhere.
    """
    keys = [group, member]
    rows = scores.select(*keys, F.col("score").cast("double").alias("score")).join(units.select(member, "u"), member, "left")
    part = lambda i: F.sum(F.col("score") * F.coalesce(F.col("u")[i], F.lit(0.0)))
    sums = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), F.array(*[part(i) for i in range(size)]).alias("_all"))
    rows = rows.join(sums, group)
    own = F.when(F.col("u").isNotNull(), F.col("score")).otherwise(0.0)
    rows = rows.withColumn(name, F.when(F.col("_n") > 1, dot_or_zero(F.col("u"), F.col("_all")) - own).otherwise(0.0))

    twos = rows.where("_n = 2").select(*keys)
    couples = (twos.join(twos.withColumnRenamed(member, "_other"), group).where(F.col(member) < F.col("_other"))
                   .select(group, member, "_other"))
    large = rows.where(f"_n >= {MIN_GROUP}").select(F.col(group).alias("_large"), member)
    met = (couples.select(member, "_other").distinct().join(large, member)
                  .join(large.withColumnRenamed(member, "_other"), ["_other", "_large"], "left_semi").select(member, "_other").distinct())
    similar = couples.join(met, [member, "_other"], "left_semi").select(group, F.lit(True).alias("_similar"))
    return (rows.join(similar, group, "left")
                .select(*keys, F.when((F.col("_n") >= MIN_GROUP) | F.col("_similar"), F.col(name)).otherwise(0.0).alias(name)))


def profile_units(profiles: DataFrame) -> DataFrame:
    """(user_id, u): each member's centred profile as a unit vector."""
    return profiles.select("user_id", unit_vector(F.array(*PROFILE_COLUMNS), centre=True).alias("u"))


def member_neighbour_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similarity-weighted interest of a member's profile neighbours in each event they answered."""
    scores = interactions(_responses(spark, tables_dir))
    return similarity_weighted(scores, profile_units(member_profiles(spark, tables_dir)), "event_id", "user_id",
                               len(PROFILE_COLUMNS), "user_reco").select("user_id", "event_id", "user_reco")


def friend_features(links: DataFrame, scores: DataFrame) -> DataFrame:
    """(user_id, friend_share, influence) from friend links (src, dst) and interest scores.

    ``friend_share`` is the member's part of all links. A link weighs the summed interest of
    both friends; each friend's weights are divided by their absolute sum, so a
    friend passes on most to those who are as keen, and ``influence`` adds up what a
    member gets from all friends. Tables with a row for each member are merged, never broadcast:
    several of them at once don't fit into the driver.
    """
    interest = scores.groupBy("user_id").agg(F.sum("score").cast("double").alias("_s"))
    of = lambda end: interest.select(F.col("user_id").alias(end), F.col("_s").alias(f"_{end}")).hint("merge")
    weighted = (links.join(of("src"), "src", "left").join(of("dst"), "dst", "left")
                     .select("src", "dst", (F.coalesce("_src", F.lit(0.0)) + F.coalesce("_dst", F.lit(0.0))).alias("w")))
    totals = weighted.groupBy("dst").agg(F.sum(F.abs("w")).alias("_total"))
    passed = F.when(F.col("_total") > 0, F.col("w") / F.col("_total")).otherwise(0.0)
    sums = weighted.join(totals.hint("merge"), "dst").groupBy(F.col("src").alias("user_id")).agg(F.count(F.lit(1)).alias("_links"), F.sum(passed).alias("influence"))
    return with_scalars(sums, sums.agg(F.sum("_links").alias("_all"))).select(
        "user_id", (F.col("_links") / F.col("_all")).alias("friend_share"), "influence")


def friend_influence(spark: SparkSession, tables_dir: str, scores: DataFrame | None = None) -> DataFrame:
    """Per member: share of all friend links, and friends' weighted interest. Friends must be members."""
    members = table(spark, tables_dir, "members", "user_id", "friends")
    links = graph.adjacency_edges(members, "user_id", "friends", members.select("user_id"))
    scores = scores if scores is not None else interactions(_responses(spark, tables_dir))
    return (members.select("user_id").distinct().join(friend_features(links, scores).hint("merge"), "user_id", "left")
                   .fillna(0.0, ["friend_share", "influence"]))


def recommendation_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per answered (member, event): invited, neighbour and event-similarity scores, popularity,
    friend features, seen-to-start hours, and the interest labels.

    The interaction scores are checkpointed once and reused by every feature.
    """
    checkpoint_dir(spark)
    responses = _responses(spark, tables_dir)
    scores = interactions(responses).checkpoint()
    meetups = table(spark, tables_dir, "meetups")
    words = meetups.select("event_id", unit_vector(F.col("word_counts")).alias("u"))
    user_reco = similarity_weighted(scores, profile_units(member_profiles(spark, tables_dir)), "event_id", "user_id",
                                    len(PROFILE_COLUMNS), "user_reco")
    evt_p = similarity_weighted(scores, event_properties(meetups, responses), "user_id", "event_id", len(PROPERTIES), "evt_p_reco")
    evt_c = similarity_weighted(scores, words, "user_id", "event_id", WORD_COUNTS, "evt_c_reco")
    pop = meetup_popularity(spark, tables_dir).select("event_id", F.col("popularity").alias("evt_pop"))
    friends = friend_influence(spark, tables_dir, scores).select(
        "user_id", F.col("friend_share").alias("user_pop"), F.col("influence").alias("frnd_infl"))
    starts = meetups.select("event_id", iso_timestamp(F.col("start_time")).alias("_start"))
    keys = ["user_id", "event_id"]
    hours = (F.col("_start").cast("double") - F.col("seen_at").cast("double")) / 3600.0
    return (scores.join(user_reco, keys, "left").join(evt_p, keys, "left").join(evt_c, keys, "left")
                  .join(pop, "event_id", "left").join(friends, "user_id", "left").join(starts, "event_id", "left")
                  .select(*keys, "invited", "user_reco", "evt_p_reco", "evt_c_reco", "user_pop", "frnd_infl",
                          "evt_pop", F.coalesce(hours, F.lit(0.0)).alias("hours_to_start"),
                          (F.col("score") == 1).cast("int").alias("interested"),
                          (F.col("score") == -1).cast("int").alias("not_interested"))
                  .fillna(0.0))


def event_recommendation_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training table of the event recommender."""
    return recommendation_features(spark, tables_dir)


MODEL_FEATURES = ["invited", "user_reco", "evt_p_reco", "evt_c_reco", "user_pop", "frnd_infl", "evt_pop",
                  "hours_to_start"]


def event_interest_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted trees on the recommendation features; scores the seeded hold-out pairs."""
    feats = recommendation_features(spark, tables_dir).withColumn("label", F.col("interested").cast("double"))
    held = is_holdout("user_id", "event_id")
    pipe = Pipeline(stages=[VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features"),
                            GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4, seed=42)])
    model = pipe.fit(feats.filter(~held))
    model.write().save(output_dir(spark, "event_interest_model"))
    return model.transform(feats.filter(held)).select(
        "user_id", "event_id", F.col("label").cast("int"), vector_to_array("probability")[1].alias("probability"))


def friend_graph_hops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hops, nearest (smallest) source and smallest predecessor from event creators over friend links."""
    members = table(spark, tables_dir, "members", "user_id", "friends")
    edges = graph.adjacency_edges(members, "user_id", "friends", members.select("user_id")).checkpoint()
    creators = (table(spark, tables_dir, "meetups", "user_id").distinct()
                .join(members.select("user_id"), "user_id", "left_semi"))
    hops = graph.bfs_hops(edges, creators)
    return hops.select(F.col("node").alias("user_id"), F.col("hops").cast("int"), "source", "predecessor")


# --- member profiling ---------------------------------------------------------

def missing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of missing member values per column, highest first (top 30)."""
    members = table(spark, tables_dir, "members")
    cols = members.columns
    agg = members.agg(F.count(F.lit(1)).alias("_rows"),
                      *[F.count_if(is_missing(F.col(c))).alias(c) for c in cols])
    longf = agg.unpivot(["_rows"], cols, "column_name", "missing")
    pct = longf.select("column_name", (F.lit(100.0) * F.col("missing") / F.col("_rows")).alias("percent")) \
        .filter(F.col("percent") > 0)
    w = Window.orderBy(F.col("percent").desc(), F.col("column_name"))
    return pct.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= 30) \
        .select("rank", "column_name", "percent")


def mode_of(df: DataFrame, col: str) -> str | None:
    """Most frequent non-missing value (ties: smallest)."""
    counts = df.filter(~is_missing(F.col(col))).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    row = counts.agg(F.min_by(col, F.struct(-F.col("_n"), F.col(col))).alias("m")).first()
    return row["m"] if row else None


def impute_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gender and locale filled with their modes; birth year, time zone and join date parsed."""
    members = table(spark, tables_dir, "members")
    fills = {c: mode_of(members, c) for c in ("gender", "locale")}
    joined = F.expr("try_to_timestamp(joined_at, \"yyyy-MM-dd'T'HH:mm:ss.SSSX\")")
    return members.select(
        "user_id",
        *[F.when(is_missing(F.col(c)), F.lit(fills[c])).otherwise(F.col(c)).alias(c) for c in ("gender", "locale")],
        four_digit_year(F.col("birthyear")).cast("int").alias("birth_year"),
        parse_int(F.col("timezone")).alias("timezone"),
        F.year(joined).alias("join_year"), F.month(joined).alias("join_month"))


def drop_incomplete_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members with every field present ('?' also counts as missing; an empty friend list is present)."""
    members = table(spark, tables_dir, "members")
    cond = F.lit(True)
    for c in members.columns:
        missing = is_missing(F.col(c), ("?",))
        if c == "friends":
            missing = F.col(c).isNull() | F.regexp_replace(F.col(c), f"^{WHITESPACE}|{WHITESPACE}$", "").isin(
                "None", "?")
        cond = cond & ~missing
    return members.filter(cond).select("user_id")


# --- logged transitions --------------------------------------------------------

def transitions(events: DataFrame) -> DataFrame:
    """(event_id, ts, user_id, state, action, reward, next_state, terminal) from each user's event log.

    Rows that cannot be placed in a user's timeline or carry no state (NULL
    user, time or type), rows without an integer ``props.k`` and repeated copies
    of a row are skipped first; the action is k mod 4. Equal times are ordered by event id, then
    type and k, so the order never depends on partitioning.
    """
    k = F.get_json_object(F.col("props"), "$.k").try_cast("bigint")
    acted = (events.select("event_id", "ts", "user_id", F.col("event_type").alias("state"), k.alias("_k"))
                   .filter(F.col("_k").isNotNull() & F.col("ts").isNotNull() & F.col("user_id").isNotNull()
                           & F.col("state").isNotNull())
                   .distinct())
    w = Window.partitionBy("user_id").orderBy("ts", "event_id", "state", "_k")
    nxt = F.lead("state").over(w)
    out = acted.select("event_id", "ts", "user_id", "state", F.pmod(F.col("_k"), F.lit(4)).cast("int").alias("action"),
                       nxt.alias("next_state")).filter(F.col("next_state").isNotNull())
    reward = F.when(F.col("next_state") == "purchase", 1).when(F.col("next_state") == "error", -1).otherwise(0)
    return out.withColumn("reward", reward.cast("int")).withColumn("terminal", F.col("reward") != 0)


def action_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q values and the greedy action per state, from logged transitions.

    Equal transitions are counted once; each round then joins them with the best value of
    their next state, sums them per state and action, and writes the new values down.
    """
    checkpoint_dir(spark)
    key = ["state", "action"]
    counts = (transitions(table(spark, tables_dir, "events")).groupBy(*key, "reward", "next_state", "terminal")
              .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    values = counts.select(*key).distinct().withColumn("q", F.lit(0.0)).checkpoint()
    for _ in range(Q_ROUNDS):
        best = values.groupBy(F.col("state").alias("next_state")).agg(F.max("q").alias("best"))
        later = F.when(F.col("terminal"), 0.0).otherwise(GAMMA * F.coalesce("best", F.lit(0.0)))
        targets = (counts.join(best, "next_state", "left").groupBy(*key)
                   .agg((F.sum(F.col("n") * (F.col("reward") + later)) / F.sum("n")).alias("target")))
        values = values.join(targets, key).select(*key, (F.col("q") + ALPHA * (F.col("target") - F.col("q"))).alias("q")).checkpoint()
    first = F.row_number().over(Window.partitionBy("state").orderBy(F.col("q").desc(), "action"))
    return values.select(*key, "q", (first == 1).alias("greedy"))


def replay_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """256 seeded draws with replacement from the 1,000 most recent logged transitions."""
    t = transitions(table(spark, tables_dir, "events"))
    order = [F.col("ts").desc(), F.col("event_id").desc(), F.col("state").desc(), F.col("action").desc()]
    recent = t.orderBy(*order).limit(REPLAY_CAPACITY) \
        .withColumn("_pos", (F.row_number().over(Window.orderBy(*order)) - 1).cast("bigint"))
    size = recent.count()
    if size == 0:
        return spark.createDataFrame([], "draw int, event_id bigint, state string, action int, reward int, "
                                         "next_state string")
    draws = spark.range(REPLAY_DRAWS).select(F.col("id").cast("int").alias("draw"),
                                             (seeded_hash(F.col("id")) % F.lit(size)).alias("_pos"))
    return (draws.join(F.broadcast(recent), "_pos")
                 .select("draw", "event_id", "state", "action", "reward", "next_state"))


# ---------------------------------------------------------------------------
# SQL statements of the same results, over views named like the tables.

EVENT_INTERACTION_MATRIX_SQL = """
SELECT user_id, event_id, (interested - not_interested)::INT AS score, invited::INT AS invited, seen_at::TIMESTAMP AS seen_at
FROM event_responses
QUALIFY row_number() OVER (PARTITION BY user_id, event_id
                           ORDER BY seen_at DESC, interested - not_interested DESC) = 1
"""

_WS = r"[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}]+"

PROFILES_CTE = f"""
m AS (
  SELECT user_id, locale,
         CASE WHEN regexp_full_match(birthyear, '[0-9]{{4}}') THEN birthyear::INT ELSE 0 END::DOUBLE AS birth_year,
         CASE gender WHEN 'male' THEN 1.0 WHEN 'female' THEN 2.0 ELSE 0.0 END AS gender,
         coalesce((year(try_cast(joined_at AS TIMESTAMPTZ)) * 100 + month(try_cast(joined_at AS TIMESTAMPTZ)))::DOUBLE,
                  0.0) AS join_month,
         nullif(list_last(string_split(regexp_replace(location, '^{_WS}|{_WS}$', '', 'g'), ' ')), '') AS ctry,
         coalesce(try_cast(timezone AS INT), 0)::DOUBLE AS timezone
  FROM members
), lc AS (SELECT locale, row_number() OVER (ORDER BY locale COLLATE "C")::DOUBLE AS code
          FROM (SELECT DISTINCT locale FROM m WHERE locale IS NOT NULL)),
cc AS (SELECT ctry, row_number() OVER (ORDER BY ctry COLLATE "C")::DOUBLE AS code
       FROM (SELECT DISTINCT ctry FROM m WHERE ctry IS NOT NULL)),
raw AS (SELECT m.user_id, coalesce(lc.code, 0.0) AS locale, birth_year, gender, join_month,
               coalesce(cc.code, 0.0) AS country, timezone
        FROM m LEFT JOIN lc USING (locale) LEFT JOIN cc USING (ctry)),
s AS (SELECT sum(abs(locale)) AS a, sum(abs(birth_year)) AS b, sum(abs(gender)) AS g, sum(abs(join_month)) AS j,
             sum(abs(country)) AS c, sum(abs(timezone)) AS t FROM raw),
profiles AS (
  SELECT user_id, CASE WHEN a > 0 THEN locale / a ELSE locale END AS locale,
         CASE WHEN b > 0 THEN birth_year / b ELSE birth_year END AS birth_year,
         CASE WHEN g > 0 THEN gender / g ELSE gender END AS gender,
         CASE WHEN j > 0 THEN join_month / j ELSE join_month END AS join_month,
         CASE WHEN c > 0 THEN country / c ELSE country END AS country,
         CASE WHEN t > 0 THEN timezone / t ELSE timezone END AS timezone
  FROM raw, s
)
"""

MEMBER_PROFILES_SQL = "WITH " + PROFILES_CTE + "SELECT * FROM profiles"

MEMBER_PAIRS_CTE = """
links AS (SELECT DISTINCT event_id, user_id FROM event_responses),
big AS (SELECT event_id FROM links GROUP BY event_id HAVING count(*) >= 3),
mpairs AS (
  SELECT x.user_id AS user_a, y.user_id AS user_b, count(*) AS shared_events
  FROM links x JOIN links y ON x.event_id = y.event_id AND x.user_id < y.user_id
  WHERE x.event_id IN (SELECT event_id FROM big) GROUP BY 1, 2
)
"""

COOCCURRING_MEMBER_PAIRS_SQL = "WITH " + MEMBER_PAIRS_CTE + "SELECT * FROM mpairs"

MEMBER_SIM_CTE = PROFILES_CTE + "," + MEMBER_PAIRS_CTE + """,
vec AS (SELECT user_id, [locale, birth_year, gender, join_month, country, timezone] AS v FROM profiles),
msim AS (
  SELECT p.user_a, p.user_b,
         CASE WHEN list_min(a.v) = list_max(a.v) OR list_min(b.v) = list_max(b.v) THEN 0.0
              ELSE list_sum(list_transform(range(1, 7), lambda i: (a.v[i] - list_avg(a.v)) * (b.v[i] - list_avg(b.v))))
                   / sqrt(list_sum(list_transform(a.v, lambda x: (x - list_avg(a.v)) ^ 2))
                          * list_sum(list_transform(b.v, lambda x: (x - list_avg(b.v)) ^ 2))) END AS sim
  FROM mpairs p JOIN vec a ON a.user_id = p.user_a JOIN vec b ON b.user_id = p.user_b
)
"""

MEMBER_PROFILE_SIMILARITY_SQL = "WITH " + MEMBER_SIM_CTE + "SELECT * FROM msim"

MEETUP_CONTENT_SIMILARITY_SQL = """
WITH links AS (SELECT DISTINCT user_id, event_id FROM event_responses),
big AS (SELECT user_id FROM links GROUP BY user_id HAVING count(*) >= 3),
ep AS (SELECT DISTINCT x.event_id AS event_a, y.event_id AS event_b
       FROM links x JOIN links y ON x.user_id = y.user_id AND x.event_id < y.event_id
       WHERE x.user_id IN (SELECT user_id FROM big)),
w AS (SELECT event_id, list_transform(word_counts, lambda c: c::DOUBLE) AS v FROM meetups)
SELECT event_a, event_b,
       CASE WHEN list_sum(list_transform(a.v, lambda x: x * x)) = 0 OR list_sum(list_transform(b.v, lambda x: x * x)) = 0
            THEN 0.0 ELSE list_dot_product(a.v, b.v) / sqrt(list_sum(list_transform(a.v, lambda x: x * x))
                                                             * list_sum(list_transform(b.v, lambda x: x * x))) END AS sim
FROM ep JOIN w a ON a.event_id = event_a JOIN w b ON b.event_id = event_b
"""

MEETUP_POPULARITY_SQL = """
WITH c AS (
  SELECT event_id,
         len(list_distinct(list_filter(string_split(coalesce(yes_ids, ''), ' '), lambda s: s <> '')))::BIGINT AS yes,
         len(list_distinct(list_filter(string_split(coalesce(no_ids, ''), ' '), lambda s: s <> '')))::BIGINT AS no
  FROM meetups
), t AS (SELECT sum(abs(yes - no)) AS s FROM c)
SELECT event_id, yes, no, CASE WHEN s > 0 THEN (yes - no) / s ELSE (yes - no)::DOUBLE END AS popularity FROM c, t
"""

# The pairs alone; their similarity has no short statement in SQL.
EVENT_PROPERTY_PAIRS_SQL = """
WITH r AS (SELECT DISTINCT user_id, event_id FROM event_responses),
big AS (SELECT user_id FROM r GROUP BY 1 HAVING count(*) >= 3),
pairs AS (SELECT DISTINCT a.event_id AS event_a, b.event_id AS event_b
          FROM r a JOIN r b ON a.user_id = b.user_id AND a.event_id < b.event_id WHERE a.user_id IN (SELECT user_id FROM big))
SELECT event_a, event_b FROM pairs WHERE event_a IN (SELECT event_id FROM meetups) AND event_b IN (SELECT event_id FROM meetups)
"""

MEMBER_NEIGHBOUR_SCORES_SQL = "WITH " + MEMBER_SIM_CTE + """,
sc AS (""" + EVENT_INTERACTION_MATRIX_SQL + """),
s2 AS (SELECT user_a AS x, user_b AS y, sim FROM msim UNION ALL SELECT user_b, user_a, sim FROM msim)
SELECT sc.user_id, sc.event_id,
       coalesce((SELECT sum(s2.sim * v.score) FROM s2 JOIN sc v ON v.user_id = s2.y AND v.event_id = sc.event_id
                 WHERE s2.x = sc.user_id), 0.0) AS user_reco
FROM sc
"""

MISSING_REPORT_SQL = f"""
WITH l AS (
  SELECT column_name, value FROM (SELECT user_id::VARCHAR AS user_id, locale, birthyear, gender, joined_at, location,
                                         timezone, friends FROM members)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (user_id, locale, birthyear, gender, joined_at, location,
                                                   timezone, friends))
), p AS (
  SELECT column_name,
         100.0 * count(*) FILTER (WHERE value IS NULL OR regexp_replace(value, '^{_WS}|{_WS}$', '', 'g') IN ('', 'None'))
         / count(*) AS percent
  FROM l GROUP BY 1
)
SELECT * FROM (SELECT row_number() OVER (ORDER BY percent DESC, column_name COLLATE "C")::INT AS rank, column_name, percent
               FROM p WHERE percent > 0) WHERE rank <= 30
"""

REPLAY_SAMPLE_SQL = """
WITH e AS (
  SELECT event_id, ts, user_id, event_type AS state,
         CASE WHEN regexp_full_match(json_extract_string(props, '$.k'), '-?[0-9]+')
              THEN json_extract_string(props, '$.k')::BIGINT END AS k
  FROM events
), a AS (SELECT DISTINCT * FROM e WHERE k IS NOT NULL AND ts IS NOT NULL AND user_id IS NOT NULL AND state IS NOT NULL),
t AS (
  SELECT event_id, ts, state, (((k % 4) + 4) % 4)::INT AS action,
         lead(state) OVER (PARTITION BY user_id ORDER BY ts, event_id, state, k) AS next_state FROM a
), tr AS (
  SELECT *, (CASE next_state WHEN 'purchase' THEN 1 WHEN 'error' THEN -1 ELSE 0 END)::INT AS reward
  FROM t WHERE next_state IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (ORDER BY ts DESC, event_id DESC, state DESC, action DESC) - 1 AS pos
  FROM tr QUALIFY pos < 1000
), n AS (SELECT count(*) AS n FROM r),
d AS (SELECT i::INT AS draw, ('0x' || substr(md5('42:' || i::VARCHAR), 1, 8))::UBIGINT % n.n AS pos
      FROM range(256) t(i), n)
SELECT d.draw, r.event_id, r.state, r.action, r.reward, r.next_state FROM d JOIN r USING (pos)
"""
