"""Recommender queries: rating checks, ALS training, predictions, RMSE and top-10 lists.

Each public function takes ``(spark, data_dir)``; ``data_dir`` holds the
``score_export`` ratings table (and, for the funding-based recommender,
``fund_rows`` and ``tally_lines``).  Model-dependent results have no fixed
expected rows; their quality laws (training RMSE below the mean predictor's,
top-k equals a brute-force ranking) are checked by the tests.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.operators import funding as FO
from dealflow.operators import recommend as R
from dealflow.operators.scoring import agency_investment_counts, score_rows
from dealflow.operators.skew import lookup_join
from dealflow.session import read_table, scratch_path
from dealflow.sources.sinks import write_recommendation_file
from dealflow.sources.tally import agency_tally


def _ratings(spark, data_dir):
    return R.check_ratings(read_table(spark, data_dir, "score_export"))


def ratings_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings export unchanged; the job fails on any bad row."""
    return _ratings(spark, data_dir)


RATINGS_CHECKED_SQL = "SELECT company_id, agency_id, score FROM score_export"


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, distinct companies and distinct agencies."""
    return R.rating_summary(read_table(spark, data_dir, "score_export"))


RATING_SUMMARY_SQL = ("SELECT CAST(count(*) AS BIGINT) AS ratings, CAST(count(DISTINCT company_id) AS BIGINT) "
                      "AS companies, CAST(count(DISTINCT agency_id) AS BIGINT) AS agencies FROM score_export")


def approx_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rating count with HyperLogLog estimates of the distinct ids."""
    return R.approx_rating_summary(read_table(spark, data_dir, "score_export"))


def rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with the trained model's prediction."""
    ratings = _ratings(spark, data_dir)
    return R.predict(R.train(ratings), ratings).select("company_id", "agency_id", "score", "prediction")


def recommender_training_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training RMSE, one prediction per rating row."""
    ratings = _ratings(spark, data_dir)
    return R.training_rmse(R.predict(R.train(ratings), ratings))


def training_rmse_pair_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training RMSE with a pair rated n times counted n squared times."""
    ratings = _ratings(spark, data_dir)
    return R.pair_weighted_rmse(R.train(ratings), ratings)


def agency_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best-predicted agencies per company, existing investors included."""
    return R.recommend(R.train(_ratings(spark, data_dir)), 10)


def recommender_model_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-6 factors of every company and agency, companies with their top-10 list."""
    model = R.train(_ratings(spark, data_dir))
    recs = (R.recommend(model, 10)
            .groupBy("company_id")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "agency_id", "score"))).alias("recommendations")))
    facs = R.factors(model)
    return (facs.join(recs, (facs.side == F.lit("company")) & (facs.id == recs.company_id), "left")
            .select("side", "id", "features", "recommendations"))


#: Rank and regularization of the models that are compared.
CANDIDATES = ((R.RANK, R.REG), (R.RANK, 0.1), (R.RANK, 0.3), (3, 0.1), (3, 0.3))


def compare_models(ratings: DataFrame, candidates: tuple = CANDIDATES) -> DataFrame:
    """The error of each (rank, regularization) on ratings held out from training; the best one is ``chosen``."""
    spark = ratings.sparkSession
    training, held_out = R.split_ratings(ratings)
    path = scratch_path(spark, "held-out-ratings")
    R.known_ratings(held_out, training).write.parquet(path)
    test = spark.read.parquet(path)
    trained, mean = training.agg(F.count(F.lit(1)), F.avg("score")).first()
    known, mean_rmse = test.agg(F.count(F.lit(1)), F.sqrt(F.avg((F.col("score") - F.lit(mean)) ** 2))).first()
    unscored = held_out.count() - known
    errors = [R.training_rmse(R.predict(R.train(training, rank=rank, reg=reg), test)).first()["rmse"]
              for rank, reg in candidates]
    best = min(range(len(errors)), key=lambda k: (errors[k] is None, errors[k]))
    rows = [(rank, reg, trained, known, unscored, errors[k], mean_rmse, k == best)
            for k, (rank, reg) in enumerate(candidates)]
    return spark.createDataFrame(rows, "rank int, regularization double, training_rows long, test_rows long, "
                                       "unscored_rows long, test_rmse double, mean_rmse double, chosen boolean")


def recommender_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate settings of the recommender with their errors on held-out ratings."""
    return compare_models(_ratings(spark, data_dir))


def run_recommender_job(ratings_raw: DataFrame, out_dir: str, k: int = 10) -> dict:
    """Check ratings, report counts, train, report RMSE and write one sorted recommendation file.

    Writes ``report.json`` (counts and RMSE), ``recommendations`` (Parquet)
    and ``recommendations.txt`` (one ``company_id,agency_id,score`` line per
    recommendation in company and rank order, in a single file).
    """
    spark = ratings_raw.sparkSession
    ratings = R.check_ratings(ratings_raw)
    summary = R.rating_summary(ratings).first().asDict()
    model = R.train(ratings)
    rmse = R.training_rmse(R.predict(model, ratings)).first().asDict()
    paths = {"recommendations": f"{out_dir}/recommendations", "file": f"{out_dir}/recommendations.txt",
             "report": f"{out_dir}/report.json"}
    R.recommend(model, k).write.mode("errorifexists").parquet(paths["recommendations"])
    write_recommendation_file(spark.read.parquet(paths["recommendations"]), paths["file"])
    report = {**summary, "rmse": rmse["rmse"]}
    spark.createDataFrame([(json.dumps(report),)], "value string").coalesce(1).write.mode("errorifexists").text(
        paths["report"])
    return paths


def agency_recommender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recommender job end to end; returns the recommendations it wrote."""
    paths = run_recommender_job(read_table(spark, data_dir, "score_export"), scratch_path(spark, "recommender"))
    return spark.read.parquet(paths["recommendations"])


def funding_recommendations_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score funding rows, train on them and return ten named recommendations per company."""
    funding = read_table(spark, data_dir, "fund_rows")
    companies = FO.company_dimension(funding)
    agencies = FO.agency_dictionary(funding)
    scored = score_rows(funding, agency_tally(read_table(spark, data_dir, "tally_lines")))
    ratings = FO.rated_rows(scored, companies, agencies).select("company_id", "agency_id", "score")
    table = scratch_path(spark, "named-recommendations")
    R.recommend(R.train(ratings), 10).write.parquet(table)
    recs = spark.read.parquet(table)
    cnames = companies.select(F.col("company_id").alias("_cid"), F.col("name").alias("company_name"))
    anames = agencies.select(F.col("agency_id").alias("_aid"), "agency_name")
    named = lookup_join(recs, anames, "agency_id", "_aid", "inner")
    return (named.join(cnames, named.company_id == cnames._cid)
            .select("company_name", "rank", "agency_name", "score"))


def agency_count_quantiles(spark: SparkSession, data_dir: str, qs=(0.25, 0.5, 0.75, 0.9, 0.99),
                           accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of investments per agency, with the exact agency count."""
    counts = agency_investment_counts(read_table(spark, data_dir, "fund_rows"))
    agg = counts.agg(F.percentile_approx("invest_count", list(qs), accuracy).alias("v"),
                     F.count(F.lit(1)).alias("agencies"))
    return agg.select(F.posexplode("v").alias("i", "value"), "agencies").select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("long"), "agencies")


def approx_top_agencies(spark: SparkSession, data_dir: str, k: int = 20, support: float = 0.001) -> DataFrame:
    """The ``k`` agencies with most funding rows, from a frequent-items pass.

    A one-pass frequent-items sketch (``DataFrame.stat.freqItems``) keeps every
    name above ``support`` of the rows - at most ``1 / support`` candidates.
    Only those candidates are then counted, through a broadcast semi-join, so
    there is no exact count per agency and the candidate list is bounded.
    """
    named = read_table(spark, data_dir, "fund_rows").where(F.col("agency_name").isNotNull()).select("agency_name")
    # With many equally rare names the sketch may keep none, so any ``k`` names fill the list up.
    cands = (named.stat.freqItems(["agency_name"], support).select(
        F.explode("agency_name_freqItems").alias("agency_name"))
             .unionByName(named.distinct().limit(k)).distinct())
    counted = (named.join(F.broadcast(cands), "agency_name", "left_semi")
               .groupBy("agency_name").agg(F.count(F.lit(1)).alias("invest_count"))
               .orderBy(F.col("invest_count").desc(), F.col("agency_name").asc()).limit(k))
    # ``counted`` holds at most ``k`` rows, so numbering them in one window is bounded work.
    order = Window.orderBy(F.col("invest_count").desc(), F.col("agency_name").asc())
    return counted.select(F.row_number().over(order).cast("int").alias("position"), "agency_name", "invest_count")
