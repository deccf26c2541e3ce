"""Design-note jobs: behaviour facts, inferred gender and age, measurements, profile card."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsmith.functions.json import as_integer
from tagsmith.functions.scoring import BAND_SUFFIXES
from tagsmith.functions.tags import utc_date
from tagsmith.operators import cdc
from tagsmith.operators import dimensions as dims
from tagsmith.operators import logs as logops
from tagsmith.operators import measurements as meas
from tagsmith.operators.inference import infer_age, infer_gender, signal_averages
from tagsmith.plans import logs as logplans
from tagsmith.plans import orders as orderplans
from tagsmith.plans import tags as tagplans
from tagsmith.plans.settings import RUN_DATE, run_midnight_ms
from tagsmith.sources.keyed import exists, kept_table, work_folder
from tagsmith.sources.tables import Tables

BEHAVIOUR_COLUMNS = ["uid", "ts", "action", "category", "fact_id"]
BEHAVIOUR_TYPES = "uid long, ts timestamp, action string, category string, fact_id string"
LOOKBACK_DAYS = 30


def behaviour_rows(t: Tables) -> DataFrame:
    """Views, cart adds, favourites and purchases with each item's top category."""
    logs = logops.validate(logops.parse_logs(t.page_log))
    page = F.col("env.page")
    detail = logs.filter((page["item_type"] == "sku_id") & (page["page_id"] == "good_detail"))
    uid = as_integer(logops.common("uid"))
    views = detail.select(
        uid.alias("uid"), F.timestamp_millis(as_integer(F.col("env.ts"))).alias("ts"), F.lit("view").alias("action"),
        as_integer(page["item"]).alias("sku"), F.concat(F.lit("log:"), F.col("msg_id").cast("string")).alias("fact_id"))
    acts = detail.select("msg_id", uid.alias("uid"), F.posexplode("env.actions").alias("pos", "a"))
    acts = acts.filter(F.col("a.action_id").isin("cart_add", "favor_add")).select(
        "uid", F.timestamp_millis(as_integer(F.col("a.ts"))).alias("ts"),
        F.when(F.col("a.action_id") == "cart_add", "cart").otherwise("favor").alias("action"),
        as_integer(F.col("a.item")).alias("sku"),
        F.concat(F.lit("act:"), F.col("msg_id").cast("string"), F.lit(":"), F.col("pos").cast("string")).alias("fact_id"))
    kept = orderplans.latest_lines(orderplans.order_pairs(cdc.parse_changes(t.cdc_events)))
    buys = kept.select(
        as_integer(F.col("uid")).alias("uid"), F.timestamp_millis(F.col("create_time")).alias("ts"),
        F.lit("purchase").alias("action"), F.col("sku_id").alias("sku"),
        F.concat(F.lit("buy:"), F.col("detail_id"), F.lit(":"), F.col("create_time").cast("string")).alias("fact_id"))
    facts = views.unionByName(acts).unionByName(buys).filter(F.col("uid").isNotNull())
    cats = orderplans.sku_dimension(t).select(F.col("skuid"), F.col("b1_name").alias("category"))
    return dims.enrich_lines(facts, cats, sku_col="sku", basis=orderplans.sku_basis(t)).select(*BEHAVIOUR_COLUMNS)


def behaviour_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One behaviour table of views, cart adds, favourites and purchases."""
    return behaviour_rows(Tables(spark, base_dir))


def lookback(facts: DataFrame, as_of: dt.date = RUN_DATE, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Rows with as_of - days <= ts < as_of (midnight UTC)."""
    end = run_midnight_ms(as_of)
    start = end - days * 86_400_000
    ms = F.unix_millis(F.col("ts"))
    return facts.filter((ms >= start) & (ms < end))


def write_behaviour_table(facts: DataFrame, path: str) -> None:
    """Write behaviour partitioned by day, so daily runs read only their 30 partitions; a day written again is replaced."""
    days = facts.withColumn("day", utc_date(F.unix_millis("ts"))).filter("day is not null")
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def read_behaviour_window(spark: SparkSession, path: str, as_of: dt.date = RUN_DATE,
                          days: int = LOOKBACK_DAYS) -> DataFrame:
    """The look-back window of a day-partitioned behaviour table (partition pruning on ``day``)."""
    table = spark.read.schema(BEHAVIOUR_TYPES + ", day date").parquet(path)
    return table.filter((F.col("day") >= F.lit(as_of - dt.timedelta(days=days))) & (F.col("day") < F.lit(as_of))).select(*BEHAVIOUR_COLUMNS)


def behaviour_lookback(spark: SparkSession, base_dir: str, as_of: dt.date = RUN_DATE, path: str | None = None) -> DataFrame:
    """Behaviour of the 30 days before the run date, from the day-partitioned table at ``path`` (a new one without it)."""
    path = path or work_folder(spark, "behaviour-days")
    write_behaviour_table(behaviour_facts(spark, base_dir), path)
    return read_behaviour_window(spark, path, as_of)


def roll_window(spark: SparkSession, behaviour_path: str, path: str, as_of: dt.date = RUN_DATE, days: int = LOOKBACK_DAYS) -> DataFrame:
    """How often each user did what in which category in the ``days`` before ``as_of``: uid, category, action, n.

    The counts of every run stay at ``path``. A run adds the newest day to those of the day before and takes away the
    day that leaves the window, so it reads two days of behaviour; the first run reads them all.
    """
    key, yesterday = ["uid", "category", "action"], as_of - dt.timedelta(days=1)
    table = spark.read.schema(BEHAVIOUR_TYPES + ", day date").parquet(behaviour_path)
    kinds = "uid long, category string, action string, n long"
    if not exists(spark, f"{path}/as_of={yesterday}"):
        first = F.col("day") >= F.lit(as_of - dt.timedelta(days=days))
        parts = table.filter(first & (F.col("day") < F.lit(as_of))).select(*key, F.lit(1).cast("long").alias("n"))
    else:
        before = spark.read.schema(kinds).parquet(f"{path}/as_of={yesterday}")
        leaving = yesterday - dt.timedelta(days=days)
        moved = table.filter(F.col("day").isin(yesterday, leaving))
        parts = before.select(*key, "n").unionByName(moved.select(*key, F.when(F.col("day") == F.lit(leaving), -1).otherwise(1).cast("long").alias("n")))
    parts.groupBy(*key).agg(F.sum("n").alias("n")).filter("n != 0").write.mode("overwrite").parquet(f"{path}/as_of={as_of}")
    return spark.read.schema(kinds).parquet(f"{path}/as_of={as_of}")


def gender_inference(spark: SparkSession, base_dir: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Gender from weighted category affinity over the last 30 days."""
    t = Tables(spark, base_dir)
    return infer_gender(lookback(behaviour_rows(t), as_of), t.audience_weights)


def weight_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight readings converted to kg and range-checked."""
    return meas.clean_weights(Tables(spark, base_dir).body_readings)


def weight_resolve(spark: SparkSession, base_dir: str) -> DataFrame:
    """One weight per user."""
    return meas.resolve_weights(weight_clean(spark, base_dir))


def height_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-centimetre height readings in range."""
    return meas.clean_heights(Tables(spark, base_dir).body_readings)


def height_resolve(spark: SparkSession, base_dir: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """One height per user."""
    return meas.resolve_heights(height_clean(spark, base_dir), as_of)


def size_label(label):
    """A clothing size in one spelling: capitals, half-width letters, no outer spaces, ``2XL`` for ``XXL``."""
    plain = F.upper(F.trim(F.translate(label, "ＸＳＭＬ１２３", "XSML123")))
    return F.regexp_replace(F.regexp_replace(plain, "^XXXL$", "3XL"), "^XXL$", "2XL")


def heights_by_size(choices: DataFrame, chart: DataFrame) -> DataFrame:
    """(uid, cm) from each user's latest size choice that says something about height.

    A body size such as ``170/87A`` names the height itself; letter sizes take the middle of the chart's range for
    the garment. A label charted twice counts once, by its smallest id.
    """
    ranges = (chart.filter(F.col("cm_from").isNotNull() & F.col("cm_to").isNotNull())
              .groupBy("garment", size_label(F.col("size_label")).alias("label"))
              .agg(F.min_by(F.round((F.col("cm_from") + F.col("cm_to")) / 2).cast("int"), "id").alias("charted")))
    named = F.regexp_extract("label", r"^(\d{2,3})/\d+[A-Z]?$", 1).try_cast("int")
    found = (choices.select("uid", "ts", "choice_id", "garment", size_label(F.col("size_label")).alias("label"))
             .join(ranges, ["garment", "label"], "left").withColumn("cm", F.coalesce(named, F.col("charted")))
             .filter(F.col("cm").between(50, 250)))
    return found.groupBy("uid").agg(F.max_by("cm", F.struct("ts", "choice_id")).alias("cm"))


def heights_by_age(current: DataFrame, chart: DataFrame) -> DataFrame:
    """(uid, cm) of users under 18: the median height of their age and gender, or of both genders if unknown."""
    median = (chart.filter((F.col("percentile") == 50) & F.col("gender").isNotNull() & F.col("cm").isNotNull())
              .groupBy("age", "gender").agg(F.min_by("cm", "id").alias("cm")))
    both = median.groupBy("age").agg(F.avg("cm").alias("any_cm"), F.max(F.when(F.col("gender") == "M", F.col("cm"))).alias("m_cm"),
                                     F.max(F.when(F.col("gender") == "F", F.col("cm"))).alias("f_cm"))
    cm = F.when(F.col("gender") == "M", F.col("m_cm")).when(F.col("gender") == "F", F.col("f_cm"))
    return (current.filter(F.col("age") < 18).join(both, "age")
            .select(F.col("user_id").alias("uid"), F.round(F.coalesce(cm, "any_cm")).cast("int").alias("cm")))


def height_estimate(spark: SparkSession, base_dir: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Estimated heights (uid, cm, basis) of users without a resolved reading: by clothing size, else by a child's age."""
    t = Tables(spark, base_dir)
    resolved = meas.resolve_heights(meas.clean_heights(t.body_readings), as_of).select("uid")
    current = tagplans.current_tags(tagplans.tag_rows(tagplans.profile_pairs(cdc.parse_changes(t.cdc_events)), as_of))
    by_size = heights_by_size(t.size_choices, t.size_height_chart).withColumn("basis", F.lit("size_choice"))
    by_age = heights_by_age(current, t.child_height_chart).withColumn("basis", F.lit("child_age"))
    best = by_size.unionByName(by_age).groupBy("uid").agg(
        F.max_by(F.struct("cm", "basis"), F.col("basis") == "size_choice").alias("b"))
    return best.join(resolved, "uid", "left_anti").select("uid", "b.cm", "b.basis")


def _band_cols(prefix: str) -> list:
    return [F.col(f"{prefix}_{b}").alias(f"s_{b}") for b in BAND_SUFFIXES]


def scored_signal_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """(uid, signal, s_*) from log snapshots, keyword scores and order lines."""
    uid = as_integer(F.col("uid")).alias("uid")
    logs = logplans.log_scores(spark, base_dir).select(uid, F.lit("device").alias("signal"), *_band_cols("device"))
    kws = logplans.keyword_search_scores(spark, base_dir).select(uid, F.lit("search").alias("signal"),
                                                                 *_band_cols("search"))
    orders = orderplans.order_scores(spark, base_dir)
    # Each line is scored once and gives a row for each of its signals.
    signals = [F.struct(F.lit(sig).alias("signal"), *_band_cols(sig)) for sig in ("pay_time", "amount", "tname", "b1name")]
    lines = orders.select(uid, F.inline(F.array(*signals)))
    return logs.unionByName(kws).unionByName(lines).filter(F.col("uid").isNotNull())


def user_signal_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and signal, the average score of each band."""
    return signal_averages(scored_signal_rows(spark, base_dir))


def age_inference(spark: SparkSession, base_dir: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Age band per user from a valid birth year, else from summed behaviour scores."""
    return infer_age(tagplans.tag_refresh(spark, base_dir, as_of), user_signal_averages(spark, base_dir))


def user_profile_card(spark: SparkSession, base_dir: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """One row per user combining tags, inferred age and gender, weight and height.

    The five sources are stacked and reduced with one grouped aggregate (one
    shuffle) instead of a chain of full outer joins.
    """
    tags = tagplans.tag_refresh(spark, base_dir, as_of).select(
        F.col("user_id").alias("uid"), F.col("gender").alias("tag_gender"), "constellation")
    age = age_inference(spark, base_dir, as_of).select("uid", F.col("band").alias("age_band"))
    gender = gender_inference(spark, base_dir, as_of).select("uid", F.col("gender").alias("inferred_gender"))
    weight = weight_resolve(spark, base_dir).select("uid", F.col("kg").alias("weight_kg"))
    height = height_resolve(spark, base_dir, as_of).select("uid", F.col("cm").alias("height_cm"))
    stacked = tags.unionByName(age, allowMissingColumns=True).unionByName(gender, allowMissingColumns=True) \
        .unionByName(weight, allowMissingColumns=True).unionByName(height, allowMissingColumns=True)
    cols = ["age_band", "tag_gender", "inferred_gender", "constellation", "weight_kg", "height_cm"]
    return stacked.groupBy("uid").agg(*[F.max(c).alias(c) for c in cols]).select(
        "uid", "age_band", "tag_gender", "inferred_gender", "constellation",
        F.col("weight_kg").cast("int").alias("weight_kg"), F.col("height_cm").cast("int").alias("height_cm"))


def user_info_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current profile table merged from the user_info change log."""
    return cdc.user_info_current(cdc.parse_changes(Tables(spark, base_dir).cdc_events))


def current_profiles(spark: SparkSession, base_dir: str, path: str | None = None, as_of: dt.date = RUN_DATE) -> DataFrame:
    """The keyed profile table at ``path`` (a new one without it) after a merge of the current profiles."""
    return kept_table(user_info_current(spark, base_dir), path or work_folder(spark, "profile-table"), "id", as_of.isoformat(), ("ts",))


def profile_cards(spark: SparkSession, base_dir: str, path: str | None = None, as_of: dt.date = RUN_DATE) -> DataFrame:
    """The keyed card table at ``path`` (a new one without it) after a merge of the current cards."""
    return kept_table(user_profile_card(spark, base_dir, as_of), path or work_folder(spark, "card-table"), "uid", as_of.isoformat())


def profile_tag_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users whose tag row is missing, older than their profile, or left over from a deleted account."""
    profiles = user_info_current(spark, base_dir).select("id", F.col("ts").alias("profile_ts"), F.lit(True).alias("current"))
    tagged = tagplans.tag_refresh(spark, base_dir).select(F.col("user_id").alias("id"), F.col("ts").alias("tag_ts"), F.lit(True).alias("tagged"))
    problem = (F.when(F.col("tagged").isNull(), "missing").when(F.col("current").isNull(), "leftover")
               .when(F.col("tag_ts") < F.col("profile_ts"), "stale"))
    return profiles.join(tagged, "id", "full").select("id", problem.alias("problem"), "profile_ts", "tag_ts").filter("problem is not null")


def reach(cards: DataFrame) -> DataFrame:
    """Users for every combination of age band, gender and sign; ``all`` stands for any value, ``none`` for null."""
    names = ["age_band", "gender", "constellation"]
    # Few combinations leave each task, so subtotals are made from them instead of from the cards.
    counts = cards.groupBy(*[F.coalesce(c, F.lit("none")).alias(n) for n, c in zip(names, ["age_band", "tag_gender", "constellation"])]).count()
    return counts.cube(*names).agg(F.sum("count").alias("users")).select(*[F.coalesce(n, F.lit("all")).alias(n) for n in names], "users").filter("users > 0")


def audience_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users that an advertiser can reach by age band, gender and sign, with all subtotals."""
    return reach(user_profile_card(spark, base_dir))
