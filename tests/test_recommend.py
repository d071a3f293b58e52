"""Laws of the ALS recommender: dot products, brute-force top-k, counts and RMSE."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealflow.operators import recommend as R


@pytest.fixture(scope="module")
def ratings(spark):
    # Random ratings made up for the test, with repeated pairs.
    rnd = random.Random(3)
    rows = []
    for c in range(1, 41):
        for a in rnd.sample(range(1, 16), 5):
            rows.append((c, a, float(rnd.choice([5, 6, 7, 8, 9, 10]))))
    rows += [(1, rows[0][1], 9.0), (2, 1, 5.0), (2, 1, 5.0)]
    return spark.createDataFrame(rows, "company_id int, agency_id int, score double")


@pytest.fixture(scope="module")
def model(ratings):
    return R.train(ratings)


def test_prediction_is_factor_dot_product(model, ratings):
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    for r in R.predict(model, ratings).collect():
        assert math.isclose(r.prediction, float(users[r.company_id] @ items[r.agency_id]), rel_tol=1e-4, abs_tol=1e-4)


def test_training_rmse_beats_the_mean(model, ratings):
    rmse = R.training_rmse(R.predict(model, ratings)).first().rmse
    scores = np.array([r.score for r in ratings.collect()])
    assert 0 <= rmse < scores.std()


def test_pair_weighted_rmse_equals_brute_force(model, ratings):
    got = R.pair_weighted_rmse(model, ratings).first()
    pred = R.predict(model, ratings).select("company_id", "agency_id", F.col("prediction").alias("p"))
    brute = ratings.join(pred, ["company_id", "agency_id"]).agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg((F.col("score") - F.col("p")) ** 2)).alias("rmse")).first()
    assert got.matched == brute.n
    assert math.isclose(got.rmse, brute.rmse, rel_tol=1e-6)


def test_top_k_equals_brute_force(model, ratings):
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    recs = R.recommend(model, 10).collect()
    agencies = ratings.select("agency_id").distinct().count()
    by_company = {}
    for r in recs:
        by_company.setdefault(r.company_id, []).append(r)
    assert set(by_company) == set(users)
    for c, rows in by_company.items():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, min(10, agencies) + 1))
        scores = sorted(((float(users[c] @ v), a) for a, v in items.items()), key=lambda t: (-t[0], t[1]))[:10]
        assert [r.agency_id for r in rows] == [a for _, a in scores]


def test_blocks_of_agencies_give_the_same_lists(spark, data_root, monkeypatch):
    """The search in blocks against the product of all pairs that the model itself can form."""
    model = R.train(spark.read.parquet(os.path.join(data_root, "sf0.01", "score_export.parquet")))
    every = model.recommendForAllUsers(10).select("company_id", F.explode("recommendations").alias("r"))
    want = {(r.company_id, r.r.agency_id): r.r.rating for r in every.collect()}
    for block in (R.BLOCK, 70):
        monkeypatch.setattr(R, "BLOCK", block)
        rows = R.recommend(model, 10).collect()
        got = {(r.company_id, r.agency_id): r.score for r in rows}
        assert len(rows) == len(got) and len(set(want) ^ set(got)) <= len(want) // 1000  # but for equal scores, rounded
        assert all(math.isclose(got[pair], want[pair], rel_tol=1e-5) for pair in set(got) & set(want))


def test_short_vectors_are_not_compared():
    rng = np.random.default_rng(4)
    companies, vectors = (rng.normal(size=(n, 6)).astype(np.float32) for n in (300, 4000))
    vectors *= (10 / np.arange(1, 4001, dtype=np.float32) ** 0.5)[:, None]
    order = np.argsort(-np.linalg.norm(vectors, axis=1))
    scores, agencies = np.full((300, 10), -np.inf, np.float32), np.full((300, 10), 2**31 - 1, np.int32)
    formed = R.improve_lists(companies, scores, agencies, order.astype(np.int32), vectors[order])
    assert formed < 300 * 4000 / 4
    products = companies.astype(float) @ vectors.T.astype(float)
    assert np.allclose(scores, -np.sort(-products, axis=1)[:, :10], rtol=1e-4)
    assert np.allclose(np.take_along_axis(products, agencies.astype(int), 1), scores, rtol=1e-4)


def test_fewer_agencies_than_k(spark):
    df = spark.createDataFrame([(1, 1, 5.0), (1, 1, 9.0), (2, 1, 7.0), (2, 2, 6.0), (3, 3, 8.0)],
                               "company_id int, agency_id int, score double")
    recs = R.recommend(R.train(df), 10).collect()
    assert all(len([r for r in recs if r.company_id == c]) == 3 for c in (1, 2, 3))


def test_rating_summary_and_checks(spark):
    df = spark.createDataFrame([(1, 1, 5.0), (1, 1, 9.0), (2, 1, 7.0)], "company_id int, agency_id int, score double")
    assert tuple(R.rating_summary(df).first()) == (3, 2, 1)
    bad = spark.createDataFrame([(1, 1, float("nan"))], "company_id int, agency_id int, score double")
    with pytest.raises(Exception):
        R.check_ratings(bad).collect()
    assert R.check_ratings(df).count() == 3


def test_named_recommendations_cover_every_rated_company(spark, data_root):
    import os

    from dealflow.plans import funding_queries, recommend_queries
    data_dir = os.path.join(data_root, "sf0.001")
    ratings = funding_queries.ratings_from_scores(spark, data_dir)
    dims = funding_queries.company_dimension(spark, data_dir)
    rated = {r.name for r in dims.join(ratings.select("company_id").distinct(), "company_id").collect()}
    agencies = ratings.select("agency_id").distinct().count()
    by_company = {}
    for r in recommend_queries.funding_recommendations_named(spark, data_dir).collect():
        by_company.setdefault(r.company_name, []).append(r)
    assert set(by_company) == rated
    for rows in by_company.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, min(10, agencies) + 1))
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
        assert len({r.agency_name for r in rows}) == len(rows)
