"""Unsupervised models of browsing behaviour: k-means user segments and LDA site topics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    broadcast,
    col,
    count,
    lit,
    log2,
    posexplode_outer,
    zip_with,
)

from clickmill.functions.vectors import collect_sparse_entries, to_sparse_vector
from clickmill.jobs.features import (
    VECTOR_WIDTH,
    build_vocabulary,
    count_domain_visits,
    with_vocabulary_position,
)
from clickmill.models.lda import fit_lda
from clickmill.operators.ranking import with_position
from clickmill.operators.skew import Lookup, join_lookup
from clickmill.operators.visits import domain_categories, web_category_visits
from clickmill.plans.scratch import materialize, materialize_with, new_scratch_path
from clickmill.plans.shaping import run_concurrently
from clickmill.sources.tables import empty_table, load_table, write_table

# Each pass samples as many users as the dataset contains, regardless of data or cluster size.
TOPIC_PASSES = 20
TOPIC_USERS_PER_TASK = 200_000
MIN_TOPIC_TASKS = 8


def segment_users(
    weblogs: DataFrame, domain_cats: DataFrame, output: str, segments: int = 8
) -> DataFrame:
    """Return each user's k-means ``segment`` by web category shares, and the squared ``distance`` to its centroid.

    Writes each segment's user count and mean share of every category to ``<output>/segments``.
    """
    category_names = domain_categories(domain_cats).select("category").distinct()
    categories = Lookup(with_position(category_names.orderBy("category")))
    users, metrics = materialize_with(
        _category_shares(weblogs, domain_cats, categories), count=count("*")
    )
    if not metrics["count"]:
        return empty_table(
            weblogs.sparkSession,
            "uid string, visits bigint, segment int, distance double",
        )

    model = KMeans(
        k=segments, predictionCol="segment", maxIter=30, tol=1e-3, seed=0
    ).fit(users)
    assignments = model.transform(users)
    mean = vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    centroids = materialize(
        assignments.groupBy("segment").agg(count("*").alias("users"), mean)
    )
    profiles = centroids.selectExpr(
        "segment", "users", "posexplode(mean) AS (position, share)"
    )
    write_table(
        join_lookup(profiles, categories, "position").drop("position"),
        f"{output}/segments",
    )

    squared_diffs = zip_with(
        vector_to_array("features"), "mean", lambda x, y: (x - y) ** 2
    )
    distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x).alias(
        "distance"
    )
    return assignments.join(broadcast(centroids), "segment").select(
        "uid", "visits", "segment", distance
    )


def _category_shares(
    weblogs: DataFrame, domain_cats: DataFrame, categories: Lookup
) -> DataFrame:
    """Return each user's total categorised ``visits`` and a ``features`` vector of shares per category."""
    return (
        join_lookup(web_category_visits(weblogs, domain_cats), categories, "category")
        .selectExpr("*", "visits / sum(visits) OVER (PARTITION BY uid) AS share")
        .groupBy("uid")
        .agg(
            F.sum("visits").alias("visits"),
            collect_sparse_entries("position", "share").alias("features"),
        )
        .withColumn("features", to_sparse_vector("features", categories.count))
    )


def user_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster users into eight segments by the distribution of web categories they visit."""
    weblogs = load_table(spark, tables, "weblogs", spread=True)
    domain_cats = load_table(spark, tables, "domain_cats")
    return segment_users(weblogs, domain_cats, new_scratch_path(spark, "user_segments"))


def learn_topics(
    weblogs: DataFrame,
    output: str,
    topics: int = 10,
    sites: int = 10,
    width: int = VECTOR_WIDTH,
) -> DataFrame:
    """Fit a latent Dirichlet allocation (LDA) topic model to the feature table's domain vectors.

    Rows of ``kind`` ``site`` hold a topic's top domains and their probabilities. Rows of kind
    ``user`` hold each topic's ``weight`` for every user who visited a vocabulary domain. Counts
    are log-scaled so that a shared machine doesn't outweigh thousands of people.
    """
    spark = weblogs.sparkSession
    domain_visits = materialize(count_domain_visits(weblogs))
    vocabulary = Lookup(build_vocabulary(domain_visits, width))
    indexed = with_vocabulary_position(domain_visits, vocabulary.rows, width)
    entries = collect_sparse_entries("position", log2(col("visits") + 1.0))
    users = (
        indexed.dropna()
        .groupBy("uid")
        .agg(entries["position"].alias("terms"), entries["value"].alias("counts"))
    )
    users, metrics = materialize_with(users, count=count("*"))
    if not metrics["count"]:
        return empty_table(spark, "kind string, topic int, name string, weight double")

    # Inference takes far longer per byte than Spark assumes when it sizes partitions.
    num_partitions = max(MIN_TOPIC_TASKS, metrics["count"] // TOPIC_USERS_PER_TASK)
    users = materialize(
        users.repartition(num_partitions, "uid").sortWithinPartitions("uid")
    )
    model = fit_lda(users, vocabulary.count, topics, TOPIC_PASSES)

    terms_expr = "inline(arrays_zip(termIndices, termWeights)) AS (position, weight)"
    top_sites = join_lookup(
        model.describeTopics(sites).selectExpr("topic", terms_expr),
        vocabulary,
        "position",
    )
    top_sites = top_sites.select("topic", "domain", "weight")
    mix = posexplode_outer(vector_to_array("topicDistribution")).alias(
        "topic", "weight"
    )
    zipped = arrays_zip(col("terms").alias("position"), col("counts").alias("value"))
    mixes = model.transform(
        users.withColumn("features", to_sparse_vector(zipped, vocabulary.count))
    ).select("uid", mix)
    top_sites, mixes, *_ = run_concurrently(
        spark,
        lambda: write_table(top_sites, f"{output}/topic_sites"),
        lambda: write_table(mixes, f"{output}/user_topics"),
        lambda: write_table(vocabulary.rows, f"{output}/model/vocabulary"),
        lambda: model.write().overwrite().save(f"{output}/model/topics"),
    )
    return top_sites.selectExpr(
        "'site' AS kind", "topic", "domain AS name", "weight"
    ).unionByName(mixes.selectExpr("'user' AS kind", "topic", "uid AS name", "weight"))


def browsing_topics(spark: SparkSession, tables: str) -> DataFrame:
    """Fit ten browsing topics and return each topic's top sites and each user's topic distribution."""
    return learn_topics(
        load_table(spark, tables, "weblogs", spread=True),
        new_scratch_path(spark, "browsing_topics"),
    )
