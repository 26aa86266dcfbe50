"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, expr

from clickmill.catalog import table_queries
from clickmill.jobs.features import with_item_counts
from clickmill.jobs.relevance import count_cohort_visits
from clickmill.operators.events import item_cells, topic_events
from clickmill.operators.visits import cohort_listings
from clickmill.sources.archive import EventArchive
from clickmill.sources.snapshots import SnapshotStore
from clickmill.sources.tables import load_table
from tests.support import computed_plans, physical_plan


@pytest.fixture
def plan_of(spark, awkward):
    """Return a function that gets the physical plan of a named query's result."""
    return lambda name: physical_plan(table_queries()[name](spark, awkward))


@pytest.fixture
def steps_of(spark, awkward):
    """Return a function that captures the plans of all intermediate steps of a named query."""

    def capture_plans(name):
        with computed_plans(spark) as plans:
            table_queries()[name](spark, awkward)
        return plans

    return capture_plans


def shuffle_keys(plan):
    return re.findall(r"Exchange (?:hash|range)partitioning\((\w+)", plan)


def test_log_is_parsed_once_and_only_domain_counts_are_shuffled(spark, awkward):
    members_df = cohort_listings(load_table(spark, awkward, "cohort_lists"))
    plan = physical_plan(
        count_cohort_visits(load_table(spark, awkward, "visit_log"), members_df)
    )
    assert plan.count("UrlCodec.decode") == 1
    assert shuffle_keys(plan) == ["domain"]
    assert "PushedFilters: [IsNotNull(uid), IsNotNull(ts)]" in plan


def test_message_is_parsed_once_when_filtering_on_multiple_fields(spark, awkward):
    assert (
        physical_plan(
            item_cells(topic_events(load_table(spark, awkward, "shop_topic")))
        ).count("from_json")
        == 1
    )


@pytest.mark.parametrize(
    "name", ["web_sessions", "purchase_attribution", "visits_before_purchase"]
)
def test_non_skewed_users_are_shuffled_once_without_joins(plan_of, name):
    plan = plan_of(name)
    assert shuffle_keys(plan) == ["uid"]
    assert not re.search("Join|CartesianProduct|Python", plan)


def test_unused_nested_weblog_fields_are_pruned(plan_of):
    assert "visits:array<struct<timestamp:bigint>>" in plan_of("visits_before_purchase")


def test_top_n_limits_are_applied_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial", plan_of("top_items_per_category")
    )
    assert "TakeOrderedAndProject(limit=200" in plan_of("domain_relevance")


def test_wide_snapshot_is_not_broadcast(spark, awkward, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    store.write("20240101", item_cells(load_table(spark, awkward, "event_archive")))
    users_df = spark.range(10**9).selectExpr("string(id) AS uid")
    assert "Broadcast" not in physical_plan(
        with_item_counts(users_df, store.read("20240101"))
    )


def test_archive_read_prunes_date_partitions(spark, awkward, tmp_path):
    archive = EventArchive(spark, str(tmp_path))
    archive.replace(load_table(spark, awkward, "event_archive"))
    filters = re.findall(
        r"PartitionFilters: \[(.*?)\]", physical_plan(archive.read(["20240304"]))
    )
    assert len(filters) == 2
    assert all("20240304" in partition_filter for partition_filter in filters)


def test_feature_job_scans_weblogs_once(steps_of):
    assert "".join(steps_of("user_features")).count("FileScan json") == 1


def test_drift_shuffles_only_selected_feature_blocks_per_user(steps_of):
    uid_shuffle_pattern = r"Exchange hashpartitioning\(([^)]*uid[^)]*)\)(.*)"
    ((keys, child_plan),) = [
        match
        for plan in steps_of("feature_drift")
        for match in re.findall(uid_shuffle_pattern, plan, re.DOTALL)
    ]
    assert "name" not in keys
    assert "BroadcastHashJoin [name" in child_plan


def test_mart_is_pivoted_only_in_load_step(steps_of):
    (load_plan,) = [plan for plan in steps_of("client_mart") if "AS shop_" in plan]
    assert not re.search("FileScan|Exchange", load_plan)


@pytest.mark.parametrize("name", ["archive_events", "client_mart_upsert"])
def test_topic_offset_range_is_read_once(steps_of, name):
    assert sum("value:binary" in plan for plan in steps_of(name)) == 1


def test_each_archive_writer_reads_only_its_event_type_partition(steps_of):
    writer_plans = [plan for plan in steps_of("archive_events") if "p_date" in plan]
    event_types = [
        re.search(r"PartitionFilters: \[.*event_type#\d+ = (\w+)", plan)[1]
        for plan in writer_plans
    ]
    assert sorted(event_types) == ["buy", "view"]


def test_caller_session_can_apply_mllib_models_after_query(spark, awkward):
    table_queries()["domain_relevance"](spark, awkward).collect()
    train_df = spark.range(10).select(
        array_to_vector(array("id")).alias("features"), expr("int(id > 4) AS label")
    )
    assert (
        LogisticRegression()
        .fit(train_df)
        .transform(train_df)
        .filter("prediction = label")
        .count()
        == 10
    )
