"""Company -> agency recommendation with explicit-feedback ALS.

Ratings are ``(company_id int, agency_id int, score double)``; a pair rated
twice counts twice in training.  Training and prediction are
``pyspark.ml`` (blocked ALS, shuffles per iteration); the best agencies are
searched over its factor vectors, longest first, and everything else is
DataFrame aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.session import scratch_path, ship_package

RANK = 6
ITERATIONS = 5
REG = 0.01


def check_ratings(ratings: DataFrame) -> DataFrame:
    """Pass ratings through unchanged; the job fails on a null id or a null or non-finite score."""
    score = F.col("score")
    bad = (F.col("company_id").isNull() | F.col("agency_id").isNull() | score.isNull() | F.isnan(score)
           | (F.abs(score) == F.lit(float("inf"))))
    failure = F.raise_error(F.concat(F.lit("bad rating row: "), F.to_json(F.struct("*")))).cast("boolean")
    # A filter, unlike a computed column, also runs when no column or only another one is read.
    return ratings.where(F.when(bad, failure).otherwise(True)).select(
        F.col("company_id").cast("int"), F.col("agency_id").cast("int"), score.cast("double").alias("score"))


def rating_summary(ratings: DataFrame) -> DataFrame:
    """Ratings, distinct companies and distinct agencies."""
    return ratings.agg(F.count(F.lit(1)).alias("ratings"),
                       F.countDistinct("company_id").alias("companies"),
                       F.countDistinct("agency_id").alias("agencies"))


def approx_rating_summary(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rating count; HyperLogLog++ estimates of distinct companies and agencies."""
    return ratings.agg(F.count(F.lit(1)).alias("ratings"),
                       F.approx_count_distinct("company_id", rsd).alias("companies"),
                       F.approx_count_distinct("agency_id", rsd).alias("agencies"))


def train(ratings: DataFrame, rank: int = RANK, iterations: int = ITERATIONS, reg: float = REG,
          seed: int = 42) -> ALSModel:
    """Fit explicit-feedback ALS (company = user, agency = item)."""
    als = ALS(rank=rank, maxIter=iterations, regParam=reg, seed=seed, userCol="company_id", itemCol="agency_id",
              ratingCol="score", implicitPrefs=False, nonnegative=False, coldStartStrategy="drop")
    return als.fit(ratings)


def predict(model: ALSModel, ratings: DataFrame) -> DataFrame:
    """Each rating row with its predicted score (the factor dot product, not clipped)."""
    return model.transform(ratings).withColumn("prediction", F.col("prediction").cast("double"))


def training_rmse(predicted: DataFrame) -> DataFrame:
    """One row: ratings and the root mean squared error over them."""
    err = F.col("score") - F.col("prediction")
    return predicted.agg(F.count(F.lit(1)).alias("ratings"), F.sqrt(F.avg(err * err)).alias("rmse"))


def pair_weighted_rmse(model: ALSModel, ratings: DataFrame) -> DataFrame:
    """RMSE where a pair rated ``n`` times counts ``n * n`` times.

    Matching every rating of a pair with every prediction row of the pair
    would emit ``n * n`` rows; instead each pair is summarised once
    (``n``, sum and sum of squares of its scores) and the squared errors are
    summed in closed form: ``n * (sum s^2 - 2 p sum s + n p^2)``.
    """
    pairs = ratings.groupBy("company_id", "agency_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("s1"), F.sum(F.col("score") * F.col("score")).alias("s2"))
    p = predict(model, pairs.withColumn("score", F.lit(0.0))).drop("score")
    sq = F.col("n") * (F.col("s2") - 2 * F.col("prediction") * F.col("s1") + F.col("n") * F.col("prediction") ** 2)
    return p.agg(F.sum(F.col("n") * F.col("n")).cast("long").alias("matched"),
                 F.sqrt(F.sum(sq) / F.sum(F.col("n") * F.col("n"))).alias("rmse"))


def split_ratings(ratings: DataFrame, parts: int = 5) -> tuple[DataFrame, DataFrame]:
    """Training and held-out ratings: about one pair in ``parts`` is held out, always the same ones."""
    held = F.pmod(F.xxhash64("company_id", "agency_id"), F.lit(parts)) == 0
    return ratings.where(~held), ratings.where(held)


def known_ratings(held_out: DataFrame, training: DataFrame) -> DataFrame:
    """Held-out ratings whose company and agency both occur in ``training``."""
    for side in ("company_id", "agency_id"):
        held_out = held_out.join(training.select(side).distinct(), side, "left_semi")
    return held_out.select("company_id", "agency_id", "score")


#: Agencies sent to the companies at a time, and compared in one product.
BLOCK, STEP = 10_000, 256


def improve_lists(companies: np.ndarray, scores: np.ndarray, agencies: np.ndarray, ids: np.ndarray,
                  vectors: np.ndarray) -> int:
    """Enter the agencies ``ids`` into each company's list of best ``scores`` and ``agencies``, both changed in place.

    ``vectors`` come longest first.  No product exceeds the product of both
    lengths, so a company is done when that can't reach its last entry.  Returns
    how many products were formed.
    """
    k, formed = scores.shape[1], 0
    reach = np.linalg.norm(companies, axis=1) * (1 + 1e-5)  # products are rounded
    lengths = np.linalg.norm(vectors, axis=1)
    for low in range(0, len(ids), STEP):
        rows = np.flatnonzero(reach * lengths[low] >= scores[:, -1])
        if not len(rows):
            break
        products = companies[rows] @ vectors[low:low + STEP].T
        formed += products.size
        enters = (products >= scores[rows, -1:]).any(axis=1)
        rows, products = rows[enters], products[enters]
        both = np.concatenate((scores[rows], products), axis=1)
        names = np.concatenate((agencies[rows], np.broadcast_to(ids[low:low + STEP], products.shape)), axis=1)
        best = np.lexsort((names, -both))[:, :k]
        scores[rows], agencies[rows] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
    return formed


def _improved(batches: Iterator[pa.RecordBatch], ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        matrix = lambda name: batch.column(name).flatten().to_numpy().reshape(len(batch), -1)
        scores, agencies = matrix("scores").copy(), matrix("agencies").copy()
        improve_lists(matrix("features"), scores, agencies, ids, vectors)
        ends = pa.array(np.arange(0, scores.size + 1, k, dtype=np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("features"), pa.ListArray.from_arrays(ends, pa.array(scores.ravel())),
             pa.ListArray.from_arrays(ends, pa.array(agencies.ravel()))], ["id", "features", "scores", "agencies"])


def recommend(model: ALSModel, k: int = 10) -> DataFrame:
    """Best ``k`` agencies per company, rated ones included; ties order by agency id.

    Agencies are tried in blocks, those with the longest factor vectors first,
    until none of the rest can enter any company's list.  So the search is exact
    but forms only part of all products, and one block at a time is sent around.
    """
    spark = model.userFactors.sparkSession
    ship_package(spark)
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    agencies = model.itemFactors.select("id", "features", length.alias("length"))
    lists = model.userFactors.select("id", "features", F.array_repeat(F.lit(float("-inf")).cast("float"), k).alias("scores"),
                                     F.array_repeat(F.lit(2**31 - 1), k).alias("agencies"))
    rest = agencies
    while True:
        block = rest.orderBy(F.desc("length"), "id").limit(BLOCK).collect()
        if block:
            ids, vectors = np.array([r.id for r in block], np.int32), np.array([r.features for r in block], np.float32)
            lists = lists.mapInArrow(partial(_improved, ids=ids, vectors=vectors, k=k), lists.schema)
        if len(block) < BLOCK:
            break
        last = block[-1]
        rest = agencies.where((F.col("length") < last.length) | ((F.col("length") == last.length) & (F.col("id") > last.id)))
        path = scratch_path(spark, "recommendation-lists")
        lists.write.parquet(path)
        lists = spark.read.parquet(path)
        if lists.where(length * last.length * (1 + 1e-5) >= F.element_at("scores", -1)).isEmpty():
            break
    return (lists.select(F.col("id").alias("company_id"), F.posexplode(F.arrays_zip("agencies", "scores")).alias("pos", "r"))
            .where(F.col("r.scores") > float("-inf"))
            .select("company_id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("r.agencies").alias("agency_id"),
                    F.col("r.scores").cast("double").alias("score")))


def factors(model: ALSModel) -> DataFrame:
    """Company and agency factor vectors: ``(side, id, features)``."""
    users = model.userFactors.select(F.lit("company").alias("side"), "id", "features")
    items = model.itemFactors.select(F.lit("agency").alias("side"), "id", "features")
    return users.unionByName(items)
