"""Tests for model quality on held-out sample data, data leakage, model persistence and edge-case input."""

import json
import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from clickmill.functions.times import HOUR_MS, WEEK_MS
from clickmill.models import (
    audiences,
    film_ratings,
    forecasts,
    propensity,
    recommendations,
    segments,
    site_categories,
)
from clickmill.models.classifiers import UserClassifier
from clickmill.models.evaluation import is_held_out
from clickmill.operators.events import topic_events
from clickmill.session import session_settings
from clickmill.sources import schemas
from clickmill.sources.snapshots import load_latest_cells
from clickmill.sources.tables import load_table
from clickmill.statements import load_statement
from clickmill.streaming import scoring
from tests.support import (
    assert_same_rows,
    make_df,
    sort_rows,
    read_data_lines,
    collect_sorted,
    run_sql,
)

BROWSING_USERS_SQL = (
    "SELECT DISTINCT uid FROM weblogs WHERE uid IS NOT NULL AND len(visits) > 0"
)


class ModelDataset:
    """A directory of input tables. Model quality is asserted only when there is enough training data."""

    def __init__(self, tables, learnable):
        self.tables = tables
        self.learnable = learnable

    def sql(self, query):
        return sort_rows(run_sql(query, self.tables)[1])


@pytest.fixture(params=["sample", "awkward"])
def data(request, sample_tables, awkward):
    return (
        ModelDataset(sample_tables("sf0.1"), True)
        if request.param == "sample"
        else ModelDataset(awkward, False)
    )


def area_under_roc(scores_and_labels):
    """Compute ROC AUC from (score, label) pairs using the rank sum of the positive examples."""
    scores, labels = map(np.array, zip(*scores_and_labels, strict=True))
    positives = labels.sum()
    u_statistic = (
        pd.Series(scores).rank()[labels].sum() - positives * (positives + 1) / 2
    )
    return u_statistic / positives / (len(labels) - positives)


def test_gender_model(spark, data):
    rows = collect_sorted(audiences.gender_model(spark, data.tables))
    assert [row[:2] for row in rows] == [
        (uid, uid[-1] in "0123") for (uid,) in data.sql(BROWSING_USERS_SQL)
    ]
    assert all(0 <= p <= 1 and (gender == "M") == (p >= 0.5) for *_, p, gender in rows)
    if data.learnable:
        is_male = dict(
            data.sql(
                "SELECT uid, gender = 'M' FROM client_profiles WHERE gender IN ('F', 'M')"
            )
        )
        assert (
            area_under_roc(
                (p, is_male[uid])
                for uid, held_out, p, _ in rows
                if held_out and uid in is_male
            )
            >= 0.85
        )


def test_age_band_model(spark, data):
    rows = collect_sorted(audiences.age_band_model(spark, data.tables))
    assert [row[:1] for row in rows] == data.sql(BROWSING_USERS_SQL)
    assert all(
        band in audiences.BANDS and 0.2 <= confidence <= 1
        for *_, band, confidence in rows
    )
    if data.learnable:
        adults_sql = "SELECT uid FROM client_profiles WHERE age >= 18"
        bands = dict(
            data.sql(
                f"SELECT uid, age_cat FROM ({load_statement('banded_clients')}) WHERE uid IN ({adults_sql})"
            )
        )
        test_pairs = [
            (bands[uid], band)
            for uid, held_out, band, _ in rows
            if held_out and uid in bands
        ]
        majority_class_count = max(Counter(label for label, _ in test_pairs).values())
        assert sum(
            label == band for label, band in test_pairs
        ) - majority_class_count >= 0.15 * len(test_pairs)


def test_cohort_lookalike_model(spark, data):
    rows = collect_sorted(audiences.cohort_lookalike_model(spark, data.tables))
    members = dict(data.sql(load_statement("cohort_listings")))
    users = data.sql("SELECT DISTINCT uid FROM visit_log WHERE uid IS NOT NULL")
    assert [row[:2] for row in rows] == [(uid, uid in members) for (uid,) in users]
    assert all(0 <= score <= 1 for *_, score in rows)
    if data.learnable:
        assert (
            area_under_roc(
                (score, is_member) for _, is_member, held_out, score in rows if held_out
            )
            >= 0.8
        )


def test_gender_scoring_stream(spark, data):
    rows = collect_sorted(scoring.gender_scoring_stream(spark, data.tables))
    counts_sql = f"SELECT uid, count(*) FROM ({load_statement('archive_events')}) WHERE uid IS NOT NULL GROUP BY 1"
    assert [(uid, event_count) for uid, _, event_count, _ in rows] == data.sql(
        counts_sql
    )
    if data.learnable:
        is_male = dict(
            data.sql(
                "SELECT uid, gender = 'M' FROM client_profiles WHERE gender IN ('F', 'M')"
            )
        )
        assert (
            area_under_roc(
                (p, is_male[uid])
                for uid, held_out, _, p in rows
                if held_out and uid in is_male
            )
            >= 0.78
        )
    else:
        table_names = ("event_archive", "client_profiles", "shop_topic")
        archive_df, clients_df, topic_df = (
            load_table(spark, data.tables, name) for name in table_names
        )
        batch_df = scoring.running_predictions(
            topic_events(topic_df), scoring.train_on_shop_events(archive_df, clients_df)
        )
        assert [p for *_, p in rows] == pytest.approx(
            [p for *_, p in collect_sorted(batch_df)], abs=1e-5
        )


def test_held_out_labels_do_not_leak_into_gender_model(spark, awkward, tmp_path):
    weblogs_df = load_table(spark, awkward, "weblogs")
    cells_df = load_latest_cells(spark, awkward)
    results = []
    for gender in ("F", "M"):
        clients_df = load_table(spark, awkward, "client_profiles")
        clients_df = clients_df.withColumn(
            "gender", when(is_held_out(), gender).otherwise(col("gender"))
        )
        results.append(
            [
                row[2]
                for row in collect_sorted(
                    audiences.predict_gender(
                        weblogs_df, cells_df, clients_df, str(tmp_path)
                    )
                )
            ]
        )
    assert results[0] == pytest.approx(results[1], abs=1e-5)
    assert json.loads(*read_data_lines(tmp_path / "quality"))["area_under_roc"] is None


@pytest.mark.parametrize("taught", ["", "b", "ac"])
def test_saved_classifier_scores_new_users(spark, tmp_path, taught):
    schema = "uid string, signal string, n bigint"
    users = [(f"{label}{n}", label) for label in taught for n in range(9)]
    signals_df = make_df(
        spark, [(uid, f"likes {label}", 2) for uid, label in users], schema
    )
    UserClassifier.fit(
        signals_df, make_df(spark, users, "uid string, label string"), list("abc")
    ).save(str(tmp_path))
    new_users_df = make_df(
        spark,
        [("fan", "likes c", 1), ("stranger", "unheard of", 1), ("void", None, 1)],
        schema,
    )
    likes_c_probs, unseen_probs, null_probs = (
        row[1]
        for row in collect_sorted(
            UserClassifier.load(spark, str(tmp_path)).predict(new_users_df)
        )
    )
    prior = {"": [1 / 3] * 3, "b": [0, 1, 0], "ac": [0.5, 0, 0.5]}[taught]
    assert unseen_probs == null_probs == pytest.approx(prior, abs=0.01)
    assert likes_c_probs[2] > 0.8 if taught == "ac" else likes_c_probs == unseen_probs


@pytest.mark.parametrize("width", [1, 1 << 16])
def test_classifier_retains_single_user_signals(spark, width):
    signals_df = make_df(
        spark,
        [("u", "x", 1), ("u", "y", 1), ("v", "z", 1)],
        "uid string, signal string, n bigint",
    )
    labels_df = make_df(spark, [("u", "a"), ("v", "b")], "uid string, label string")
    assert UserClassifier.fit(
        signals_df, labels_df, "ab", width=width
    ).weights.count() == min(width, 3)


def test_recommendations_match_brute_force_ranking(
    spark, either_route, tmp_path, monkeypatch
):
    monkeypatch.setattr(recommendations, "POSITIONS_AT_ONCE", 4)
    rng = np.random.default_rng(0)
    seen = {
        f"u{user}": {int(item) % 60 for item in rng.zipf(1.2, 2 + user)}
        for user in range(40)
    }
    seen["nearly all"] = set(range(58))
    events = [
        (0, f"c{item % 5}", "view", f"{item:02}", 1, 0, uid)
        for uid, items in seen.items()
        for item in items
    ]
    visits_df = make_df(
        spark,
        [*events, (0, "later", "view", "01", 1, 2 * WEEK_MS, "u0")],
        schemas.SHOP_VISITS,
    )
    popularity = Counter(item for items in seen.values() for item in items)
    category_totals = Counter(item % 5 for item in popularity.elements())
    expected = []
    for uid, items in seen.items():
        category_counts, smoothing = (
            Counter(item % 5 for item in items),
            recommendations.SMOOTHING / popularity.total(),
        )
        scores = {
            item: popularity[item]
            * (category_counts[item % 5] / category_totals[item % 5] + smoothing)
            for item in popularity.keys() - items
        }
        top_items = sorted(scores, key=lambda item: (-scores[item], item))[:10]
        expected += [
            (uid, rank, f"{item:02}") for rank, item in enumerate(top_items, start=1)
        ]
    assert collect_sorted(
        recommendations.recommend_items(visits_df, str(tmp_path))
    ) == sorted(expected)


def test_category_sales_forecast(spark, data, tmp_path):
    pdf = forecasts.forecast_sales(
        load_table(spark, data.tables, "shop_visits"), str(tmp_path)
    ).toPandas()
    purchases = data.sql(f"""
        SELECT translate(lower(category), ' -', '__'), floor(timestamp / {HOUR_MS})::BIGINT FROM shop_visits
        WHERE event_type = 'buy' AND category IS NOT NULL AND timestamp IS NOT NULL""")
    counts = Counter(purchases)
    start = max(hour for _, hour in purchases) - 167
    train_categories = {category for category, hour in purchases if hour < start}
    expected = {
        (name, hour * 3600): counts[name, hour]
        for name in train_categories
        for hour in range(start, start + 168)
    }
    assert (
        pdf.set_index(["category", "hour_ts"]).actual.to_dict() == expected
        and (pdf.predicted >= 0).all()
    )
    horizon = (
        spark.read.parquet(str(tmp_path / "forecast"))
        .agg(F.min("hour_ts"), count_distinct("hour_ts"))
        .first()
    )
    assert tuple(horizon) == ((start + 168) * 3600, 168)
    if data.learnable:
        recent_counts = Counter(
            category for category, hour in purchases if start - 504 <= hour < start
        )
        pdf["baseline"] = pdf.category.map(recent_counts) / 504
        totals = pdf.groupby("hour_ts").sum(numeric_only=True)
        assert math.dist(pdf.actual, pdf.predicted) < math.dist(
            pdf.actual, pdf.baseline
        )
        assert math.dist(totals.actual, totals.predicted) < 0.9 * math.dist(
            totals.actual, totals.baseline
        )


def test_purchase_propensity_model(spark, data):
    rows = collect_sorted(propensity.purchase_propensity_model(spark, data.tables))
    assert [row[:2] for row in rows] == data.sql(f"""
        SELECT uid, count(*) FILTER (event_type = 'buy' AND timestamp >= cutoff) > 0
        FROM (SELECT *, max(timestamp) OVER () - {WEEK_MS} AS cutoff FROM shop_visits WHERE uid IS NOT NULL)
        GROUP BY uid HAVING bool_or(timestamp < cutoff)""")
    assert all(0 <= p <= 1 for *_, p in rows)
    if data.learnable:
        assert area_under_roc((p, purchased) for _, purchased, p in rows) >= 0.67


def test_last_week_does_not_leak_into_propensity_model(spark, awkward, tmp_path):
    events_df = load_table(spark, awkward, "shop_visits").dropna(subset=["uid"])
    is_last_week = (
        col("timestamp") >= events_df.agg(F.max("timestamp")).first()[0] - WEEK_MS
    )
    modified_df = events_df.withColumn(
        "event_type", when(is_last_week, "view").otherwise(col("event_type"))
    )
    original_rows, modified_rows = (
        collect_sorted(propensity.predict_purchases(df, str(tmp_path)))
        for df in (events_df, modified_df)
    )
    assert [p for *_, p in original_rows] == pytest.approx(
        [p for *_, p in modified_rows], abs=1e-5
    )


def test_item_recommendations(spark, data):
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    recommended = defaultdict(list)
    for uid, item, is_train in data.sql(
        f"""
        SELECT uid, translate(lower(item_id), ' -', '__'), timestamp < max(timestamp) OVER () - {WEEK_MS}
        FROM shop_visits
        WHERE event_type IN ('view', 'buy') AND uid IS NOT NULL AND item_id IS NOT NULL AND timestamp IS NOT NULL"""
    ):
        (train_items if is_train else test_items)[uid].add(item)
    for uid, rank, item in collect_sorted(
        recommendations.item_recommendations(spark, data.tables)
    ):
        recommended[uid].append(item)
        assert uid in train_items and rank == len(recommended[uid])

    popular_items = [
        item
        for item, _ in Counter(
            item for items in train_items.values() for item in sorted(items)
        ).most_common()
    ]
    hits = baseline_hits = 0
    for uid, items in train_items.items():
        eligible = [item for item in popular_items if item not in items]
        assert (
            len(recommended[uid])
            == len(set(recommended[uid]).intersection(eligible))
            == min(10, len(eligible))
        )
        hits += not test_items[uid].isdisjoint(recommended[uid])
        baseline_hits += not test_items[uid].isdisjoint(eligible[:10])
    if data.learnable:
        assert hits > 1.1 * baseline_hits


def test_film_rating_model(spark, data):
    rows = collect_sorted(film_ratings.film_rating_model(spark, data.tables))
    lines_sql = load_statement("checked_rating_lines")
    valid_sql = f"(SELECT *, right(time, 1) IN ('0', '1') AS held_out FROM ({lines_sql}) WHERE rating > 0)"
    expected = data.sql(
        f"SELECT user_id, film, avg(rating) FROM {valid_sql} WHERE held_out GROUP BY ALL"
    )
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(1 <= predicted <= 5 for *_, predicted in rows)
    if data.learnable:
        ((mean,),) = data.sql(f"SELECT avg(rating) FROM {valid_sql} WHERE NOT held_out")
        *_, actual, predicted = zip(*rows, strict=True)
        assert math.dist(actual, predicted) <= 0.72 * math.dist(
            actual, [mean] * len(rows)
        )


def test_each_film_has_one_factor_vector_regardless_of_popularity(
    spark, either_route, tmp_path
):
    ratings = [
        (f"u{user}", f"f{film}", 5.0 if (user + film) % 2 else 1.0)
        for user in range(40)
        for film in range(6)
    ]
    train_df = make_df(spark, ratings[2:], "user_id string, film string, rating double")
    film_ratings.RatingModel.fit(train_df).save(str(tmp_path))
    model = film_ratings.RatingModel.load(spark, str(tmp_path))
    test_df = make_df(
        spark,
        [("new", "new"), ("u0", "f0"), ("u0", "f1")],
        "user_id string, film string",
    )
    assert model.films.count() == 6
    assert [row[2] for row in collect_sorted(model.predict(test_df))] == pytest.approx(
        [3, 1, 5], abs=0.5
    )


def test_domain_category_model(spark, data, tmp_path):
    min_users = 20 if data.learnable else 3
    log_df, lookup_df = (
        load_table(spark, data.tables, name) for name in ("visit_log", "domain_cats")
    )
    rows = collect_sorted(
        site_categories.predict_categories(log_df, lookup_df, str(tmp_path), min_users)
    )
    expected = data.sql(
        f"""
        SELECT domain, CASE WHEN min(tidy) = max(tidy) THEN min(tidy) END, length(domain) % 5 = 0, count(tidy) = 0
        FROM ({load_statement("log_visits")})
        LEFT JOIN (SELECT domain, translate(lower(category), ' -', '__') AS tidy FROM domain_cats) USING (domain)
        WHERE domain IS NOT NULL GROUP BY domain HAVING count(DISTINCT uid) >= {min_users}"""
    )
    assert [row[:3] for row in rows] == [row[:3] for row in expected]
    assert all(predicted is not None for *_, predicted in rows)
    suggested = collect_sorted(
        spark.read.parquet(str(tmp_path / "suggestions")).select("domain")
    )
    assert suggested == [
        (domain,) for domain, *_, is_uncategorized in expected if is_uncategorized
    ]
    if data.learnable:
        accuracy = np.mean(
            [
                label == predicted
                for _, label, held_out, predicted in rows
                if held_out and label
            ]
        )
        assert json.loads(*read_data_lines(tmp_path / "quality"))[
            "accuracy"
        ] == pytest.approx(accuracy)
        assert accuracy >= 0.6


def test_user_segments(spark, data):
    users = (
        segments.user_segments(spark, data.tables)
        .toPandas()
        .set_index("uid")
        .sort_index()
    )
    counts = (
        pd.DataFrame(data.sql(load_statement("web_category_visits")))
        .pivot(index=0, columns=1, values=2)
        .fillna(0)
    )
    assert users.visits.to_dict() == counts.sum(axis=1).to_dict()
    assert users.segment.between(0, 7).all()
    profiles = counts.div(users.visits, axis=0)
    centroids = profiles.groupby(users.segment).mean()
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert np.allclose(
        users.distance,
        distances[np.arange(len(users)), centroids.index.get_indexer(users.segment)],
    )
    assert np.mean(users.distance <= distances.min(axis=1) + 1e-12) >= 0.95
    if data.learnable:
        assert (
            users.distance.sum()
            <= 0.8 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
        )


def test_browsing_topics(spark, awkward):
    pdf = segments.browsing_topics(spark, awkward).toPandas()
    visits = run_sql(
        f"SELECT uid, host FROM ({load_statement('weblog_visits')}) WHERE host <> 'null'",
        awkward,
    )[1]
    sites = pdf[pdf.kind == "site"]
    users = pdf[pdf.kind == "user"]
    assert sites.groupby("topic").size().to_dict() == dict.fromkeys(range(10), 10)
    assert set(sites.name) <= {host for _, host in visits}
    assert set(users.name) == {uid for uid, _ in visits} - {None}
    assert np.allclose(users.groupby("name").weight.sum(), 1)


def test_topics_are_independent_of_partitioning(spark, awkward, tmp_path):
    weblogs_df = load_table(spark, awkward, "weblogs")
    results = []
    for partitions in (2, 11):
        with session_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
            results.append(
                collect_sorted(
                    segments.learn_topics(
                        weblogs_df.repartition(partitions), str(tmp_path), topics=3
                    )
                )
            )
    assert_same_rows(*results)


def test_topics_recover_synthetic_interests(spark, tmp_path):
    histories = [
        (
            f"{theme}{user}",
            [
                {"timestamp": None, "url": f"http://{theme}{(user + n) % 6}.test"}
                for n in range(4)
            ]
            * 3,
        )
        for theme in ("cars", "cats", "cups")
        for user in range(30)
    ]
    weblogs_df = make_df(
        spark, [*histories, ("lost", [None]), (None, None)], schemas.WEBLOGS
    )
    pdf = segments.learn_topics(weblogs_df, str(tmp_path), topics=5, sites=3).toPandas()
    sites = pdf[pdf.kind == "site"]
    users = pdf[pdf.kind == "user"]
    assert users.name.nunique() == 90
    assert np.allclose(users.groupby("name").weight.sum(), 1)
    themes = sites.name.str[:4].groupby(sites.topic).agg(set)
    for user in users.sort_values("weight").groupby("name").tail(1).itertuples():
        assert themes[user.topic] == {user.name[:4]}
