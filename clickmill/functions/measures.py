"""Age bands, scores and aggregation helpers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count_if,
    hll_sketch_agg,
    lit,
    when,
    xxhash64,
)

from clickmill.functions.text import ColumnOrName, as_column

# Bounded age bands with inclusive ranges, and the fallback band for all other ages.
AGE_BAND_RANGES = {
    "18-24": (18, 24),
    "25-34": (25, 34),
    "35-44": (35, 44),
    "45-54": (45, 54),
}
OLDEST_AGE_BAND = ">=55"
ADULT_AGE = 18

HLL_LG_CONFIG_K = 13


def age_band(age: ColumnOrName, minors: str | None = OLDEST_AGE_BAND) -> Column:
    """Return the age band, or null if the age is null.

    The mart has no band for ages under 18 and assigns them to ``>=55``. Use ``minors`` to override that label.
    """
    age = as_column(age)
    band = when(age < ADULT_AGE, minors)
    for label, bounds in AGE_BAND_RANGES.items():
        band = band.when(age.between(*bounds), label)
    return band.when(age.isNotNull(), OLDEST_AGE_BAND)


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or null."""
    denominator = as_column(denominator)
    return when(denominator != 0, as_column(numerator) / denominator).otherwise(0.0)


def relevance_score(
    group_visits: ColumnOrName, domain_total: ColumnOrName, group_total: ColumnOrName
) -> Column:
    """Multiply the group's share of a domain's visits by the domain's share of the group's visits.

    Computed in doubles, since the products overflow 64-bit integers on large logs.
    """
    group_visits = as_column(group_visits).cast("double")
    return (
        group_visits
        * group_visits
        / (as_column(domain_total).cast("double") * as_column(group_total))
    )


def jaccard(
    intersection_size: ColumnOrName, size_a: ColumnOrName, size_b: ColumnOrName
) -> Column:
    """Compute the Jaccard similarity: intersection size divided by union size."""
    intersection_size = as_column(intersection_size)
    return intersection_size / (
        as_column(size_a) + as_column(size_b) - intersection_size
    )


def total(values: ColumnOrName) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(values), lit(0))


def histogram(values: ColumnOrName, bins: Iterable[int]) -> Column:
    """Aggregate function: return an array with the count of each value in ``bins``."""
    values = as_column(values)
    return array(*(count_if(values == bin_value) for bin_value in bins))


def user_sketch(uid: ColumnOrName) -> Column:
    """Aggregate function: build a mergeable HyperLogLog sketch of non-null IDs (about 1% error, at most 8 KB)."""
    # Hash the IDs first, because the sketch ignores empty strings.
    return hll_sketch_agg(
        when(as_column(uid).isNotNull(), xxhash64(uid)), HLL_LG_CONFIG_K
    )
