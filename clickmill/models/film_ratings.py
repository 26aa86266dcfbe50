"""Film rating prediction by matrix factorization: a global mean, film and user biases, and latent factors."""

from dataclasses import dataclass
from itertools import combinations_with_replacement
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    substring,
    xxhash64,
    zeroifnull,
)

from clickmill.functions.vectors import dot_product, solve_linear_system
from clickmill.jobs.ratings import RATING_SCALE, select_valid_ratings
from clickmill.models.evaluation import report_metrics
from clickmill.operators.skew import Lookup, RepeatedJoin, join_lookup
from clickmill.plans.scratch import materialize, materialize_with, new_scratch_path
from clickmill.plans.shaping import run_concurrently
from clickmill.sources.files import read_report, write_report
from clickmill.sources.tables import load_table, write_table

# Pseudo-count of ratings that shrinks each bias towards 0.
BIAS_SHRINKAGE = 3
NUM_FACTORS = 4
FACTOR_REG_PARAM = 0.1
ALS_ITERATIONS = 8


def _solve_factors(ratings: DataFrame, key: str) -> Lookup:
    """Fit each ``key``'s latent factors (``tastes``) to its residuals (``rest``), holding the other side's fixed.

    The normal equations are sums, so map-side partial aggregation avoids skew from very popular films.
    """
    dims = range(NUM_FACTORS)
    gram_exprs = [
        f"sum(tastes[{i}] * tastes[{j}]) AS a{i}_{j}"
        for i, j in combinations_with_replacement(dims, 2)
    ]
    rhs_exprs = [f"sum(tastes[{i}] * rest) AS b{i}" for i in dims]
    sums = ratings.groupBy(key).agg(
        *map(
            expr,
            [*gram_exprs, *rhs_exprs, f"count(*) * {FACTOR_REG_PARAM}D AS penalty"],
        )
    )
    matrix_rows = (
        [f"a{min(i, j)}_{max(i, j)}" + " + penalty" * (i == j) for j in dims]
        + [f"b{i}"]
        for i in dims
    )
    equations = array(*(expr(f"array({', '.join(row)})") for row in matrix_rows))
    return Lookup(
        sums.select(key, solve_linear_system(equations, NUM_FACTORS).alias("tastes"))
    )


@dataclass
class RatingModel:
    """Matrix factorization model. Each row of ``users`` and ``films`` holds a bias and a latent factor vector."""

    mean: float
    users: DataFrame
    films: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame) -> "RatingModel":
        """Train on one ``rating`` per ``user_id`` and ``film``. Each stage fits the previous residuals (``rest``)."""
        ratings, stats = materialize_with(ratings, mean=avg("rating"))
        mean = stats["mean"] or fmean(RATING_SCALE)
        bias = F.sum("rest") / (count("*") + BIAS_SHRINKAGE)

        centred = ratings.withColumn("rest", col("rating") - mean)
        film_biases = Lookup(centred.groupBy("film").agg(bias.alias("film_bias")))
        film_adjusted = join_lookup(centred, film_biases, "film").selectExpr(
            "user_id", "film", "rest - film_bias AS rest"
        )
        user_biases = Lookup(
            film_adjusted.groupBy("user_id").agg(bias.alias("user_bias"))
        )
        residuals = join_lookup(film_adjusted, user_biases, "user_id").selectExpr(
            "user_id", "film", "rest - user_bias AS rest"
        )
        residuals = materialize(residuals)

        # Alternating least squares (ALS), with film factors initialized from a hash of the film name.
        by_film = RepeatedJoin(residuals, "film")
        by_user = RepeatedJoin(residuals, "user_id")
        initial_factors = array(
            *(xxhash64("film", lit(dim)) / 2.0**63 for dim in range(NUM_FACTORS))
        )
        film_factors = Lookup(
            film_biases.rows.select("film", initial_factors.alias("tastes"))
        )
        for _ in range(ALS_ITERATIONS):
            user_factors = _solve_factors(by_film.join(film_factors), "user_id")
            film_factors = _solve_factors(by_user.join(user_factors), "film")
        return cls(
            mean,
            user_biases.rows.join(
                user_factors.rows.toDF("user_id", "user_tastes"), "user_id"
            ),
            film_biases.rows.join(
                film_factors.rows.toDF("film", "film_tastes"), "film"
            ),
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``predicted`` rating to each (``user_id``, ``film``) row. Missing biases and factors default to 0."""
        joined = join_lookup(
            join_lookup(pairs, self.users, "user_id", "left"),
            self.films,
            "film",
            "left",
        )
        interaction = dot_product("user_tastes", "film_tastes")
        estimate = (
            self.mean
            + zeroifnull("user_bias")
            + zeroifnull("film_bias")
            + zeroifnull(interaction)
        )
        clipped = least(greatest(estimate, lit(RATING_SCALE[0])), lit(RATING_SCALE[-1]))
        return joined.select(*pairs.columns, clipped.alias("predicted"))

    def save(self, path: str) -> "RatingModel":
        """Save the model and return a copy backed by the saved tables."""
        spark = self.users.sparkSession
        users, films, _ = run_concurrently(
            spark,
            lambda: write_table(self.users, f"{path}/users"),
            lambda: write_table(self.films, f"{path}/films"),
            lambda: write_report(spark, {"mean": self.mean}, f"{path}/settings"),
        )
        return RatingModel(self.mean, users, films)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RatingModel":
        users = spark.read.parquet(f"{path}/users")
        films = spark.read.parquet(f"{path}/films")
        return cls(read_report(spark, f"{path}/settings")["mean"], users, films)


def predict_ratings(ratings: DataFrame, output: str) -> DataFrame:
    """Return ``actual`` and ``predicted`` ratings per user and film for the 20% holdout (``time`` ends in 0 or 1)."""
    spark = ratings.sparkSession
    held_out = substring("time", -1, 1).isin("0", "1").alias("held_out")
    pairs = materialize(
        ratings.groupBy("user_id", "film", held_out).agg(avg("rating").alias("rating"))
    )
    model = RatingModel.fit(pairs.filter("NOT held_out")).save(f"{output}/model")
    predictions, metrics = materialize_with(
        model.predict(
            pairs.filter("held_out").selectExpr("user_id", "film", "rating AS actual")
        ),
        tested=count("*"),
        rmse=expr("sqrt(avg(pow(predicted - actual, 2)))"),
        rmse_of_mean=expr(f"sqrt(avg(pow({model.mean!r}D - actual, 2)))"),
    )
    report_metrics(spark, metrics, output)
    return predictions


def film_rating_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the rating model and return predicted and actual ratings for the holdout set."""
    ratings = select_valid_ratings(
        load_table(spark, tables_dir, "rating_lines", spread=True)
    )
    return predict_ratings(ratings, new_scratch_path(spark, "film_rating_model"))
