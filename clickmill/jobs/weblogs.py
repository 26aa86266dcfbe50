"""Flatten nested browsing histories and merge a flat visit log into them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
)

from clickmill.functions.times import daypart, utc_day, utc_hour, weekday_name
from clickmill.functions.urls import host_domain
from clickmill.operators.ranking import with_position
from clickmill.operators.skew import HeavyKeys
from clickmill.operators.visits import (
    flatten_visits,
    filter_identified,
    timed_visits,
    visit_times,
)
from clickmill.plans.scratch import materialize, new_scratch_path
from clickmill.sources.files import read_visit_log, read_weblogs, write_json_lines
from clickmill.sources.tables import load_table, write_table

VISITS_PER_RECORD = 5000


def explode_and_enrich_visits(weblogs: DataFrame) -> DataFrame:
    """Explode histories into one row per visit, adding its domain, day, weekday, hour and daypart."""
    return flatten_visits(weblogs).select(
        "uid",
        col("ms").alias("visit_ms"),
        "url",
        host_domain("url").alias("domain"),
        utc_day("ms").alias("day"),
        weekday_name("ms").alias("weekday"),
        utc_hour("ms").alias("hour"),
        daypart("ms").alias("daypart"),
    )


def run_weblog_flatten(spark: SparkSession, weblogs: str, output: str) -> None:
    """Write the browsing histories as a flat visits table, partitioned by day."""
    write_table(
        explode_and_enrich_visits(read_weblogs(spark, weblogs)), output, split_by="day"
    )


def weblog_visits_flat(spark: SparkSession, tables: str) -> DataFrame:
    """Write all visits in the browsing histories to a scratch table and return it."""
    visits = explode_and_enrich_visits(
        load_table(spark, tables, "weblogs", spread=True)
    )
    return write_table(
        visits, new_scratch_path(spark, "weblog_visits_flat"), split_by="day"
    )


def union_visits(weblogs: DataFrame, log: DataFrame) -> DataFrame:
    """Union the visits of both inputs, flagging log rows as ``is_new`` and dropping rows with nulls."""
    existing_visits = flatten_visits(weblogs).withColumn("is_new", lit(False))
    new_visits = timed_visits(log).withColumn("is_new", lit(True))
    return existing_visits.unionByName(new_visits).dropna()


def nest_visits(
    visits: DataFrame, heavy_keys: HeavyKeys, per_record: int = VISITS_PER_RECORD
) -> DataFrame:
    """Deduplicate visits and nest them by user, ordered by time and then URL, at most ``per_record`` per record.

    ``added`` counts the visits in a record that are flagged ``is_new`` in every occurrence.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy("uid", "ms", "url").agg(bool_and("is_new").alias("is_new"))

    def build_records(numbered: DataFrame) -> DataFrame:
        history = sort_array(collect_list(struct(col("ms").alias("timestamp"), "url")))
        by_record = numbered.groupBy(
            "uid", expr(f"position div {per_record} AS record")
        )
        return by_record.agg(
            history.alias("visits"), count_if("is_new").alias("added")
        ).drop("record")

    regular, skewed = heavy_keys.split(visits)
    position = row_number().over(Window.partitionBy("uid").orderBy("ms", "url")) - 1
    nested = build_records(
        deduplicate(regular.repartition("uid")).withColumn("position", position)
    )
    if not heavy_keys.found:
        return nested
    # Number the visits of skewed users with a distributed sort to spread the work across tasks.
    return nested.unionByName(
        build_records(with_position(deduplicate(skewed).orderBy("uid", "ms", "url")))
    )


def merge_into_histories(weblogs: DataFrame, log: DataFrame, output: str) -> DataFrame:
    """Merge the log into the histories, write the result and return a per-user summary of the written data."""
    visitors = filter_identified(
        visit_times(weblogs).select("uid").unionByName(log.select("uid"))
    )
    histories = materialize(
        nest_visits(union_visits(weblogs, log), HeavyKeys(visitors, "uid"))
    )
    write_json_lines(histories.drop("added"), output)
    summary = visit_times(read_weblogs(weblogs.sparkSession, output)).groupBy("uid")
    summary = summary.agg(
        count("*").alias("visits"),
        F.min("ms").alias("first_ms"),
        F.max("ms").alias("last_ms"),
    )
    added_counts = histories.groupBy("uid").agg(F.sum("added").alias("added"))
    return summary.join(added_counts, "uid").select(
        "uid", "visits", "added", "first_ms", "last_ms"
    )


def run_weblog_merge(
    spark: SparkSession, weblogs: str, visit_log: str, output: str
) -> DataFrame:
    """Merge a flat visit log into the nested browsing histories, deduplicating visits."""
    return merge_into_histories(
        read_weblogs(spark, weblogs), read_visit_log(spark, visit_log), output
    )


def weblogs_merge_visit_log(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the visit log and return each user's visit count, time range and number of added visits."""
    weblogs = load_table(spark, tables, "weblogs")
    log = load_table(spark, tables, "visit_log")
    return merge_into_histories(weblogs, log, new_scratch_path(spark, "merged_weblogs"))
