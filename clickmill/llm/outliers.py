"""Robust per-group Mahalanobis distances for any number of groups, using only native Spark expressions.

The minimum covariance determinant (MCD) estimate is fitted by concentration steps (C-steps; Rousseeuw and Van
Driessen, 1999) from two deterministic initial estimates, then reweighted. Each step keeps the closest fraction of
each group under the current estimate. Rows are never sorted: their moments are partially aggregated into narrow
distance bins before the shuffle, and bins are selected in ascending order. Large groups therefore cause no task skew.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expm1,
    expr,
    greatest,
    lit,
    log1p,
    sqrt,
    struct,
    when,
)

from clickmill.operators.skew import Lookup, RepeatedJoin

SUPPORT_FRACTION = 0.6
MAX_STEPS = 10
# The C-steps have converged when no group's log determinant changes by more than this.
TOLERANCE = 0.01
REWEIGHTING_QUANTILE = 0.975

# Number of bins per unit of ``log(1 + squared distance)``.
DISTANCE_BINS_PER_UNIT = 25
# Resolution of the initial medians, as a fraction of each coordinate's minimum spread.
MEDIAN_PRECISION = 0.25


def chi_square_quantile(probability: float, dimension: int) -> float:
    """Return the Wilson-Hilferty approximation of the chi-square quantile."""
    return (
        dimension
        * (
            1
            - 2 / (9 * dimension)
            + NormalDist().inv_cdf(probability) * (2 / (9 * dimension)) ** 0.5
        )
        ** 3
    )


class RobustCovarianceEstimator:
    """Estimate a robust centre and covariance for each stratum.

    ``points`` must be materialized, with a non-null ``stratum`` and a ``point`` array as long as ``min_spreads``.

    The squares of ``min_spreads`` are added to the diagonal of every covariance matrix. This keeps it invertible
    when a coordinate is constant for most of a group, and sets the scale below which deviations are insignificant.
    """

    def __init__(
        self,
        points: DataFrame,
        min_spreads: Sequence[float],
        support: float = SUPPORT_FRACTION,
    ):
        if not 0.5 <= support <= 1 or min(min_spreads) <= 0:
            raise ValueError(
                "the support must lie between a half and 1, and the least spreads above 0"
            )
        self.points = points
        self.by_stratum = RepeatedJoin(points, "stratum")
        self.spreads = list(min_spreads)
        self.support = support
        self.dimension = len(self.spreads)
        self.axes = range(self.dimension)
        self.pairs = list(combinations_with_replacement(self.axes, 2))

    def _matrix(self, cell_template: str) -> str:
        """Build SQL for a row-major symmetric matrix from a template of ``i <= j`` and the variance ``floor``."""
        cells = (
            (min(i, j), max(i, j), self.spreads[i] ** 2 * (i == j))
            for i in self.axes
            for j in self.axes
        )
        return f"array({', '.join(cell_template.format(i=i, j=j, floor=f'{floor!r}D') for i, j, floor in cells)})"

    def _inverted(self, estimates: DataFrame) -> DataFrame:
        """Replace ``covariance`` with its ``precision`` matrix and ``log_determinant``, using the sweep operator."""
        d = self.dimension
        sweep_sql = f"""
            aggregate(sequence(0, {d - 1}), named_struct('m', covariance, 'log', 0D), (s, k) -> named_struct(
                'm', transform(s.m, (value, at) -> CASE
                    WHEN at = k * {d + 1} THEN -1 / value
                    WHEN at div {d} = k OR at % {d} = k THEN value / s.m[k * {d + 1}]
                    ELSE value - s.m[at - at % {d} + k] * s.m[k * {d} + at % {d}] / s.m[k * {d + 1}] END),
                'log', s.log + ln(s.m[k * {d + 1}])))"""
        return estimates.withColumn("swept", expr(sweep_sql)).selectExpr(
            "* EXCEPT (swept, covariance)",
            "transform(swept.m, x -> -x) AS precision",
            "swept.log AS log_determinant",
        )

    def _squared_distance(self) -> Column:
        deltas = [f"(point[{i}] - centre[{i}])" for i in self.axes]
        terms = (
            f"{1 + (i < j)} * precision[{i * self.dimension + j}] * {deltas[i]} * {deltas[j]}"
            for i, j in self.pairs
        )
        return expr(f"greatest({' + '.join(terms)}, 0D)")

    def _moments(self) -> list[Column]:
        """Return aggregate expressions for the count, coordinate sums and sums of pairwise products."""
        sums = [f"sum(point[{i}]) AS m{i}" for i in self.axes]
        products = [f"sum(point[{i}] * point[{j}]) AS m{i}_{j}" for i, j in self.pairs]
        return [expr(moment) for moment in ["count(*) AS n", *sums, *products]]

    def _estimate(
        self, moments: DataFrame, weight_sql: str, *extra_keys: str
    ) -> DataFrame:
        """Compute the ``centre`` and ``covariance`` per ``stratum`` and ``start`` from weighted moments."""
        moment_cols = [
            *(f"m{i}" for i in self.axes),
            *(f"m{i}_{j}" for i, j in self.pairs),
        ]
        weighted = moments.withColumn("weight", expr(weight_sql)).groupBy(
            "stratum", "start", *extra_keys
        )
        means = weighted.agg(
            *(
                expr(f"sum(weight * {name}) / sum(weight * n) AS {name}")
                for name in moment_cols
            )
        )
        centre = f"array({', '.join(f'm{i}' for i in self.axes)}) AS centre"
        covariance = self._matrix("m{i}_{j} - m{i} * m{j} + {floor}") + " AS covariance"
        return means.selectExpr("stratum", "start", *extra_keys, centre, covariance)

    def _shells(self, estimates: Lookup) -> DataFrame:
        """Aggregate moments by distance bin (``shell``).

        ``inside`` counts the points in all closer bins, and ``total`` counts the points in the stratum.
        """
        distance_bin = F.floor(
            log1p(self._squared_distance()) * DISTANCE_BINS_PER_UNIT
        ).alias("shell")
        prev_log_det = col("log_determinant").alias("earlier")
        bins = self.by_stratum.join(estimates).groupBy(
            "stratum", "start", prev_log_det, distance_bin
        )
        window = Window.partitionBy("stratum", "start")
        return bins.agg(*self._moments()).withColumns(
            {
                "inside": F.sum("n").over(window.orderBy("shell")) - col("n"),
                "total": F.sum("n").over(window),
            }
        )

    def _starts(self) -> Lookup:
        """Return two initial estimates: the sample mean and covariance, and the medians with a diagonal covariance."""
        mean_estimate = self._estimate(
            self.points.groupBy("stratum", lit("mean").alias("start")).agg(
                *self._moments()
            ),
            "1",
        )
        bin_width = f"array({', '.join(f'{spread * MEDIAN_PRECISION!r}D' for spread in self.spreads)})[axis]"
        values = self.points.selectExpr("stratum", "posexplode(point) AS (axis, value)")
        histogram = values.groupBy(
            "stratum", "axis", expr(f"rint(value / {bin_width}) * {bin_width} AS value")
        ).count()
        axis_window = Window.partitionBy("stratum", "axis")
        flagged = histogram.withColumn(
            "upper",
            2 * F.sum("count").over(axis_window.orderBy("value"))
            >= F.sum("count").over(axis_window),
        )
        medians = ", ".join(
            f"min(IF(upper AND axis = {i}, value, NULL))" for i in self.axes
        )
        median_estimate = flagged.groupBy("stratum", lit("median").alias("start")).agg(
            expr(f"array({medians}) AS centre"),
            expr(self._matrix("{floor}") + " AS covariance"),
        )
        return Lookup(self._inverted(mean_estimate.unionByName(median_estimate)))

    def concentrated(self) -> DataFrame:
        """Return the raw MCD estimate (``centre``, ``precision``, ``log_determinant``) for each ``stratum``."""
        estimates = self._starts()
        support_size_sql = f"greatest(ceil({self.support!r}D * total), total div 2 + 1)"
        # The boundary bin gets a fractional weight, so equidistant points are treated equally.
        weight_sql = f"greatest(least(({support_size_sql} - inside) / n, 1), 0)"
        for _ in range(MAX_STEPS):
            updated = self._inverted(
                self._estimate(self._shells(estimates), weight_sql, "earlier")
            )
            estimates = Lookup(
                updated, change=expr("max(abs(earlier - log_determinant))")
            )
            if (estimates.figures["change"] or 0) <= TOLERANCE:
                break
        best = F.min(struct("log_determinant", "start", "centre", "precision")).alias(
            "best"
        )
        return estimates.rows.groupBy("stratum").agg(best).select("stratum", "best.*")

    def reweighted(self) -> DataFrame:
        """Refit on all inliers under the raw ``concentrated`` estimate, which underestimates the covariance.

        Distances are first rescaled so that their median matches that of a normally distributed sample.
        """
        chi2_cutoff, chi2_median = (
            chi_square_quantile(p, self.dimension) for p in (REWEIGHTING_QUANTILE, 0.5)
        )
        bin_upper_bound = expm1((col("shell") + 1) / DISTANCE_BINS_PER_UNIT)
        median = F.max(when(expr("2 * inside < total"), bin_upper_bound)).over(
            Window.partitionBy("stratum", "start")
        )
        is_inlier = bin_upper_bound <= greatest(
            median * chi2_cutoff / chi2_median, lit(self.dimension)
        )
        bins = self._shells(Lookup(self.concentrated())).withColumn("within", is_inlier)
        return self._inverted(self._estimate(bins, "int(within)"))

    def distances(self) -> DataFrame:
        """Return the points with their Mahalanobis ``distance`` under their stratum's ``reweighted`` estimate."""
        estimates = Lookup(self.reweighted().select("stratum", "centre", "precision"))
        distance = sqrt(self._squared_distance()).alias("distance")
        return self.by_stratum.join(estimates).select(*self.points.columns, distance)
