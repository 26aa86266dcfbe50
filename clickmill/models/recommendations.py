"""Recommend popular items from each shopper's preferred categories.

An item's score is the shopper's share of items in its category, smoothed towards the global share, times the item's
share of that category's users. The model has one row per item, is trained on all users, and needs no item-pair table.
Items rank the same for every user within a category, so the top of each ranking yields the exact best unseen items.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    max_by,
    struct,
)

from clickmill.functions.text import slugify
from clickmill.functions.times import WEEK_MS
from clickmill.models.evaluation import report_metrics
from clickmill.operators.events import item_actions
from clickmill.operators.ranking import top_per_group, with_position
from clickmill.operators.skew import join_lookup
from clickmill.plans.scratch import materialize, new_scratch_path
from clickmill.plans.shaping import run_concurrently
from clickmill.sources.tables import load_table, write_table

# Pseudo-count of items added per shopper, distributed according to the global category shares.
SMOOTHING = 5.0
# Ranking positions are generated in batches of this size to avoid huge arrays for users with long histories.
POSITIONS_AT_ONCE = 1024


def item_popularity(actions: DataFrame, seen: DataFrame) -> DataFrame:
    """Build the popularity model: each ``item``'s number of ``users`` and its most frequent ``category``."""
    category_counts = actions.groupBy("item", "category").count()
    top_category = max_by(
        "category", struct(isnotnull("category"), "count", "category")
    )
    categories = category_counts.groupBy("item").agg(
        coalesce(top_category, lit("")).alias("category")
    )
    return seen.groupBy("item").agg(count("*").alias("users")).join(categories, "item")


def generate_popular_candidates(
    seen: DataFrame, model: DataFrame, places: int
) -> DataFrame:
    """Return enough top items from each of a user's categories to include ``places`` unseen ones.

    Each candidate has the item's ``users`` and an ``affinity``: the user's share of the category's user-item pairs.
    """
    rankings = with_position(model.orderBy("category", desc("users"), "item"))
    category_stats = rankings.groupBy("category").agg(
        F.min("position").alias("top"),
        F.max("position").alias("bottom"),
        F.sum("users").alias("everybody"),
    )
    seen_counts = (
        join_lookup(seen, model.select("item", "category"), "item")
        .groupBy("uid", "category")
        .count()
    )
    positions = (
        join_lookup(seen_counts, category_stats, "category")
        .selectExpr(
            "uid",
            "count / everybody AS affinity",
            "top",
            f"least(top + count + {places - 1}, bottom) AS last",
        )
        .selectExpr("*", f"explode(sequence(top, last, {POSITIONS_AT_ONCE})) AS first")
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {POSITIONS_AT_ONCE - 1}, last))) AS position",
        )
    )
    return join_lookup(positions, rankings.drop("category"), "position").select(
        "uid", "item", "users", "affinity"
    )


def top_unseen_items(candidates: DataFrame, seen: DataFrame, places: int) -> DataFrame:
    """Return each user's top ``places`` candidates by ``score``, excluding items they have already seen."""
    combined = candidates.unionByName(
        seen.withColumn("seen", lit(True)), allowMissingColumns=True
    )
    scores = combined.groupBy("uid", "item").agg(
        F.max("score").alias("score"), count("seen").alias("seen")
    )
    top_items = top_per_group(
        scores.filter("seen = 0"), ["uid"], "score", "item", places
    )
    return top_items.select("uid", "place", "item", "score")


def _hit_rates(holdout: DataFrame, **recs: DataFrame) -> dict:
    """Compute each recommender's hit rate: the share of holdout users who were recommended one of their new items."""
    rows = holdout.withColumn("later", lit(True))
    for name, rec_df in recs.items():
        rows = rows.unionByName(
            rec_df.selectExpr("uid", "item", f"true AS {name}"),
            allowMissingColumns=True,
        )
    items = rows.groupBy("uid", "item").agg(
        *(expr(f"count({name}) > 0 AS {name}") for name in ("later", *recs))
    )
    user_hits = (
        items.filter("later")
        .groupBy("uid")
        .agg(*(bool_or(name).alias(name) for name in recs))
    )
    rates = (avg(col(name).cast("int")).alias(f"{name}_hit_rate") for name in recs)
    return user_hits.agg(count("*").alias("tested"), *rates).first().asDict()


def recommend_items(
    shop_visits: DataFrame, output: str, places: int = 10, test_ms: int = WEEK_MS
) -> DataFrame:
    """Write and return ``places`` unseen items per user, holding out the last ``test_ms`` for evaluation."""
    spark = shop_visits.sparkSession
    actions = item_actions(shop_visits, slugify("category").alias("category"))
    cutoff = (actions.agg(F.max("ms")).first()[0] or 0) - test_ms
    history = materialize(
        actions.groupBy("uid", "item").agg((F.min("ms") < cutoff).alias("early"))
    )
    seen = history.filter("early").drop("early")
    holdout = history.filter("NOT early").drop("early")
    model = write_table(
        item_popularity(actions.filter(col("ms") < cutoff), seen), f"{output}/model"
    )

    # Only popularity matters in categories where a user has no history, so one global ranking covers them all.
    prior = SMOOTHING / max(seen.count(), 1)
    overall, by_category = run_concurrently(
        spark,
        lambda: generate_popular_candidates(
            seen, model.withColumn("category", lit("")), places
        ),
        lambda: generate_popular_candidates(seen, model, places),
    )
    popular = materialize(
        top_unseen_items(
            overall.withColumn("score", col("users") * prior), seen, places
        )
    )
    candidates = by_category.select(
        "uid", "item", (col("users") * (col("affinity") + prior)).alias("score")
    )
    top_items = top_unseen_items(
        candidates.unionByName(popular.drop("place")), seen, places
    )
    recommendations = write_table(top_items.drop("score"), f"{output}/recommendations")

    test_set = join_lookup(
        holdout, recommendations.filter("place = 1").select("uid"), "uid", "left_semi"
    )
    report_metrics(
        spark, _hit_rates(test_set, model=recommendations, popular=popular), output
    )
    return recommendations


def item_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Recommend ten items per shopper that they haven't viewed or bought yet, ranked by score."""
    return recommend_items(
        load_table(spark, tables, "shop_visits"),
        new_scratch_path(spark, "item_recommendations"),
    )
