"""Demographic tags: profiles joined with supplements, tags, refresh and checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagsmith.functions import tags as tagf
from tagsmith.operators.cdc import parse_changes, user_info_rows, user_sup_rows
from tagsmith.operators.joins import interval_join
from tagsmith.plans.settings import PROFILE_JOIN_MS, RUN_DATE
from tagsmith.sources.keyed import kept_table, merge_history, merge_rows, work_folder
from tagsmith.sources.tables import Tables

TAG_COLUMNS = ["user_id", "login_name", "name", "phone", "email", "age", "age_group", "gender",
               "height_cm", "weight_kg", "constellation", "ts"]

# Sign written for users without a birthday in the current tag table.
NOT_FILLED = "未填写"


def _changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_changes(Tables(spark, base_dir).cdc_events)


def user_info_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed profile records from the change log."""
    return user_info_rows(_changes(spark, base_dir))


def user_sup_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed supplement records (height, weight and units as text)."""
    return user_sup_rows(_changes(spark, base_dir))


def profile_pairs(changes: DataFrame, bound_ms: int = PROFILE_JOIN_MS) -> DataFrame:
    """Every (profile, supplement) pair of one user within ``bound_ms`` of event time."""
    p = user_info_rows(changes).withColumnRenamed("msg_id", "user_msg_id").withColumnRenamed("ts", "user_ts")
    s = (user_sup_rows(changes).withColumnRenamed("msg_id", "sup_msg_id").withColumnRenamed("ts", "sup_ts")
         .withColumnRenamed("gender", "sup_gender"))
    return interval_join(p, s, "id", "uid", "user_ts", "sup_ts", bound_ms)


def user_interval_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile-supplement pairs within 30 minutes."""
    return profile_pairs(_changes(spark, base_dir)).select("user_msg_id", "sup_msg_id", "id", "user_ts", "sup_ts")


def tag_rows(pairs: DataFrame, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Tag record per pair, with the supplement time kept as ``sup_ts``."""
    age = tagf.age(F.col("birthday"), as_of)
    return pairs.select(
        F.col("id").alias("user_id"),
        F.coalesce("login_name", F.lit("")).alias("login_name"),
        F.coalesce("name", F.lit("")).alias("name"),
        F.coalesce("phone_num", F.lit("")).alias("phone"),
        F.coalesce("email", F.lit("")).alias("email"),
        age.alias("age"), tagf.age_group(age).alias("age_group"),
        tagf.gender_tag(F.col("gender"), F.col("sup_gender")).alias("gender"),
        tagf.height_cm(F.col("height"), F.col("unit_height")).alias("height_cm"),
        tagf.weight_kg(F.col("weight"), F.col("unit_weight")).alias("weight_kg"),
        tagf.constellation(tagf.utc_date(F.col("birthday"))).alias("constellation"),
        F.col("user_ts").alias("ts"), "sup_ts")


def user_tags(spark: SparkSession, base_dir: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Demographic tags per profile change and supplement within 30 minutes."""
    return tag_rows(profile_pairs(_changes(spark, base_dir)), as_of).select(*TAG_COLUMNS)


def user_age(spark: SparkSession, base_dir: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Age of each profile row (birth year to run year)."""
    p = user_info_parse(spark, base_dir)
    return p.select("msg_id", "id", tagf.age(F.col("birthday"), as_of).alias("age"))


def age_group(spark: SparkSession, base_dir: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Age group label of each profile row."""
    a = user_age(spark, base_dir, as_of)
    return a.select("msg_id", "age", tagf.age_group(F.col("age")).alias("age_group"))


def gender_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gender of each profile-supplement pair."""
    pairs = profile_pairs(_changes(spark, base_dir))
    return pairs.select("user_msg_id", "sup_msg_id",
                        tagf.gender_tag(F.col("gender"), F.col("sup_gender")).alias("gender"))


def height_cm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Height text of each supplement row."""
    s = user_sup_parse(spark, base_dir)
    return s.select("msg_id", tagf.height_cm(F.col("height"), F.col("unit_height")).alias("height_cm"))


def weight_kg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight text of each supplement row."""
    s = user_sup_parse(spark, base_dir)
    return s.select("msg_id", tagf.weight_kg(F.col("weight"), F.col("unit_weight")).alias("weight_kg"))


def constellation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zodiac sign of each profile row."""
    p = user_info_parse(spark, base_dir)
    return p.select("msg_id", tagf.constellation(tagf.utc_date(F.col("birthday"))).alias("constellation"))


def tag_json(tags: DataFrame) -> DataFrame:
    """Tag rows as JSON objects of text values; null tags are left out."""
    text = [F.col(c).cast("string").alias(c) for c in TAG_COLUMNS]
    return tags.select(F.to_json(F.struct(*text)).alias("value"))


def tag_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """user_tags serialised as JSON tag records."""
    return tag_json(user_tags(spark, base_dir))


def current_tags(tag_records: DataFrame) -> DataFrame:
    """One row per user: greatest ts, then greatest supplement time.

    ``max_by`` over a struct aggregates map-side, so each task ships at most
    one candidate per user to the shuffle.
    """
    payload = F.struct(*[c for c in TAG_COLUMNS if c != "user_id"])
    best = tag_records.groupBy("user_id").agg(F.max_by(payload, F.struct("ts", "sup_ts")).alias("r"))
    cols = [F.col(f"r.{c}").alias(c) for c in TAG_COLUMNS if c != "user_id"]
    out = best.select("user_id", *cols)
    return out.withColumn("constellation", F.coalesce("constellation", F.lit(NOT_FILLED))).select(*TAG_COLUMNS)


def tag_refresh(spark: SparkSession, base_dir: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Current tag row per user."""
    return current_tags(tag_rows(profile_pairs(_changes(spark, base_dir)), as_of))


def refreshed_tag_table(spark: SparkSession, base_dir: str, path: str | None = None, as_of: dt.date = RUN_DATE) -> DataFrame:
    """The keyed tag table at ``path`` (a new one without it) after a merge of the current tags."""
    return kept_table(tag_refresh(spark, base_dir, as_of), path or work_folder(spark, "tag-table"), "user_id", as_of.isoformat(), ("ts",))


def merge_days(tag_records: DataFrame, path: str) -> None:
    """Merge each UTC day's tag rows into the keyed tag table at ``path``, one run per day in date order.

    A run reduces its day's rows to one per user, then replaces those users' rows and no others.
    """
    spark, folder = tag_records.sparkSession, f"{path}-days"
    day = tagf.utc_date(F.col("ts"))
    payload = F.struct(*[c for c in TAG_COLUMNS if c != "user_id"])
    daily = tag_records.groupBy(day.alias("day"), "user_id").agg(F.max_by(payload, F.struct("ts", "sup_ts")).alias("r"))
    daily = daily.select("day", "user_id", *[F.col(f"r.{c}").alias(c) for c in TAG_COLUMNS if c != "user_id"])
    daily.withColumn("constellation", F.coalesce("constellation", F.lit(NOT_FILLED))).write.partitionBy("day").parquet(folder)
    daily = spark.read.schema(daily.schema).parquet(folder)
    newest = None
    for (date,) in daily.select("day").distinct().orderBy("day").collect():
        newest = merge_rows(daily.filter(F.col("day") == date).select(*TAG_COLUMNS), path, "user_id", date.isoformat(), buckets=4, ignore=("ts",), newest=newest)


def tag_table_merge(spark: SparkSession, base_dir: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Log of the daily merges of new tag rows into the keyed tag table."""
    path = work_folder(spark, "tag-table")
    merge_days(tag_rows(profile_pairs(_changes(spark, base_dir)), as_of), path)
    return merge_history(spark, path).select(F.col("run").cast("date").alias("day"), "inserted", "changed", "unchanged", "total")


WATCHED_TAGS = ("age_group", "gender", "constellation")


def tag_spread(tag_records: DataFrame) -> DataFrame:
    """Per UTC day with tag rows, tag and value held that day: day, place (1 for the first day), tag, value, users, everyone.

    Only changes are counted: a user whose tag changes takes one from the old value and gives one to the new. Running
    sums of these make each day's spread, without a copy of all tags per day.
    """
    day, order = tagf.utc_date(F.col("ts")), Window.partitionBy("user_id").orderBy("day")
    tags = F.struct(F.coalesce("age_group", F.lit("none")).alias("age_group"), F.coalesce("gender", F.lit("none")).alias("gender"),
                    F.coalesce("constellation", F.lit(NOT_FILLED)).alias("constellation"))
    daily = tag_records.groupBy("user_id", day.alias("day")).agg(F.max_by(tags, F.struct("ts", "sup_ts")).alias("new"))
    steps = [F.struct(F.lit(t).alias("tag"), F.col(f"{side}.{t}").alias("value"), F.lit(sign).alias("step"))
             for t in WATCHED_TAGS for side, sign in (("old", -1), ("new", 1))]
    changes = daily.withColumn("old", F.lag("new").over(order)).select("day", F.inline(F.array(*steps))).filter("value is not null")
    changes = changes.groupBy("day", "tag", "value").agg(F.sum("step").alias("step"))
    # From here on there is a row per day and value.
    days = changes.select("day").distinct().select(
        "day", F.row_number().over(Window.orderBy("day")).alias("place"), F.count("day").over(Window.partitionBy()).alias("last"))
    held = Window.partitionBy("tag", "value").orderBy("place")
    runs = changes.join(days, "day").select(
        "tag", "value", "place", "last", F.sum("step").over(held.rowsBetween(Window.unboundedPreceding, 0)).alias("users"),
        F.lead("place").over(held).alias("until"))
    every = runs.filter("users > 0").withColumn("place", F.explode(F.sequence("place", F.coalesce(F.col("until") - 1, F.col("last").cast("int")))))
    every = every.withColumn("everyone", F.sum("users").over(Window.partitionBy("tag", "place")))
    return every.join(days.select("day", "place"), "place").select("day", "place", "tag", "value", "users", "everyone")


def tag_result_drift(spark: SparkSession, base_dir: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """How users spread over age groups, genders and signs by day; shares that moved by more than half since the day before."""
    spread = tag_spread(tag_rows(profile_pairs(_changes(spark, base_dir)), as_of))
    order = Window.partitionBy("tag", "value").orderBy("place")
    next_day = F.lag("place").over(order) == F.col("place") - 1
    users, everyone = (F.coalesce(F.when(next_day, F.lag(c).over(order)), F.lit(0)) for c in ("users", "everyone"))
    rows = spread.withColumns({"old_users": users, "old_everyone": everyone})
    whole = lambda a, b: F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")
    now, then = whole("users", "old_everyone"), whole("old_users", "everyone")
    first = F.col("place") == 1
    return rows.select(
        "day", "tag", "value", "users", (F.col("users") / F.col("everyone")).alias("share"),
        F.when(~first, F.when(F.col("old_users") > 0, F.col("old_users") / F.nullif("old_everyone", F.lit(0))).otherwise(0.0)).alias("previous"),
        F.when(first, False).otherwise((F.col("old_users") == 0) | (F.abs(now - then) * 2 > then)).alias("alert"))


def quality_report(tags: DataFrame) -> DataFrame:
    """Five plausibility rules over tag rows, one (rule, checked, failed) row each.

    Duplicates are counted by grouping on every column (copies beyond the
    first); the range rules are one pass of conditional counts.
    """
    h = F.col("height_cm").try_cast("double")
    w = F.col("weight_kg").try_cast("double")
    ranges = tags.agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count("age").alias("age_checked"),
        F.count_if((F.col("age") < 0) | (F.col("age") > 120)).alias("age_failed"),
        F.count("height_cm").alias("height_checked"),
        F.count_if((h < 100) | (h > 250)).alias("height_failed"),
        F.count("weight_kg").alias("weight_checked"),
        F.count_if((w < 30) | (w > 200)).alias("weight_failed"),
        F.count_if(~F.coalesce(F.col("gender").isin("M", "F", "home"), F.lit(False))).alias("gender_failed"),
    )
    dups = (tags.groupBy(*tags.columns).agg(F.count(F.lit(1)).alias("n"))
            .agg(F.lit("duplicate_rows").alias("rule"), F.sum("n").alias("checked"),
                 F.sum(F.col("n") - 1).alias("failed")))
    def rule(name: str, checked: str, failed: str):
        return F.struct(F.lit(name).alias("rule"), F.col(checked).alias("checked"), F.col(failed).alias("failed"))

    rules = F.array(rule("age_range", "age_checked", "age_failed"),
                    rule("height_range", "height_checked", "height_failed"),
                    rule("weight_range", "weight_checked", "weight_failed"),
                    rule("gender_value", "all_rows", "gender_failed"))
    out = dups.unionByName(ranges.select(F.inline(rules)))
    return out.select("rule", F.coalesce(F.col("checked"), F.lit(0)).cast("bigint").alias("checked"),
                      F.coalesce(F.col("failed"), F.lit(0)).cast("bigint").alias("failed"))


def tag_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality rules over the user_tags rows."""
    return quality_report(user_tags(spark, base_dir))


def csv_export(spark: SparkSession, base_dir: str, cap: int = 99_999, path: str | None = None) -> DataFrame:
    """The current tag rows with the smallest user ids, at most ``cap``, in id order, as one CSV file; returned as read from it."""
    path = path or work_folder(spark, "tag-export")
    rows = tag_refresh(spark, base_dir).orderBy("user_id").limit(cap)
    write_csv_export(rows, path)
    # Any null mark but the empty text tells missing fields from empty ones.
    options = {"header": True, "multiLine": True, "escape": '"', "nullValue": "\0"}
    return spark.read.schema(rows.schema).options(**options).csv(path).orderBy("user_id")


def write_csv_export(df: DataFrame, path: str) -> None:
    """One CSV file with a header; nulls as empty fields, empty texts as ``""``, quotes doubled."""
    (df.coalesce(1).write.option("header", "true").option("encoding", "UTF-8")
     .option("nullValue", "").option("emptyValue", '""').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
