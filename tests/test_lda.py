"""Tests comparing block-wise LDA fitting with MLlib's per-document implementation."""

import random

import numpy as np
import pytest
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.sql.functions import arrays_zip, col

from clickmill.functions.vectors import to_sparse_vector
from clickmill.models import lda, segments
from clickmill.plans.scratch import materialize
from clickmill.sources import schemas
from tests.support import make_df


@pytest.mark.parametrize("count", [1, 400])
def test_fit_lda_matches_mllib(spark, monkeypatch, count):
    monkeypatch.setattr(lda, "BATCH_DOCUMENTS", 50)
    rng = random.Random(1)
    terms = [
        sorted(rng.sample(range(60), rng.choice([1, 2, 5, 6, 7, 20, 60])))
        for _ in range(count)
    ]
    df = make_df(
        spark,
        [(ids, [rng.uniform(1, 9) for _ in ids]) for ids in terms],
        "t array<int>, c array<double>",
    )
    entries = arrays_zip(col("t").alias("position"), col("c").alias("value"))
    df = df.withColumn("features", to_sparse_vector(entries, 60)).toDF(
        "terms", "counts", "features"
    )
    documents_df = materialize(df.repartition(3))
    estimator = LDA(
        k=4,
        maxIter=6,
        subsamplingRate=1.0,
        learningOffset=1.0,
        optimizeDocConcentration=False,
        seed=5,
    )
    models = lda.fit_lda(documents_df, 60, topics=4, passes=6, seed=5), estimator.fit(
        documents_df
    )
    np.testing.assert_allclose(
        *(model.topicsMatrix().toArray() for model in models), rtol=1e-8
    )
    distributions = (
        [
            row.topicDistribution.toArray()
            for row in model.transform(documents_df).collect()
        ]
        for model in models
    )
    np.testing.assert_allclose(*distributions, rtol=1e-7)


def test_learn_topics_fits_in_blocks_and_saves_mllib_compatible_model(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(LDA, "fit", lambda *_: pytest.fail("fitted one user at a time"))
    histories = [
        (f"u{user}", [{"timestamp": None, "url": f"http://site{user % 4}.test"}])
        for user in range(40)
    ]
    topics_df = segments.learn_topics(
        make_df(spark, histories, schemas.WEBLOGS), str(tmp_path), topics=3
    )
    model = LocalLDAModel.load(str(tmp_path / "model" / "topics"))
    assert (model.getK(), model.getMaxIter(), model.getSeed()) == (
        3,
        segments.TOPIC_PASSES,
        0,
    )
    weights = model.topicsMatrix().toArray()
    sites = topics_df.filter("kind = 'site'").orderBy("name", "topic").collect()
    np.testing.assert_allclose(
        (weights / weights.sum(axis=0)).ravel(), [site.weight for site in sites]
    )
