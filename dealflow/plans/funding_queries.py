"""Scoring and auditing queries over the funding table and the agency count file.

Each public function takes ``(spark, data_dir)``; ``data_dir`` holds the
``fund_rows`` and ``tally_lines`` Parquet tables.  The ``*_SQL`` constants
state the same results in DuckDB SQL and are what the tests check the plans against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.scoring import activity_score
from dealflow.operators import funding as FO
from dealflow.operators.scoring import agency_investment_counts as count_agencies
from dealflow.operators.scoring import score_rows
from dealflow.plans.sqlparts import trim_sql
from dealflow.session import read_table, scratch_path
from dealflow.sources.tally import agency_tally


def _funding(spark, data_dir):
    return read_table(spark, data_dir, "fund_rows")


def _tally(spark, data_dir):
    return agency_tally(read_table(spark, data_dir, "tally_lines"))


def _scored(spark, data_dir):
    return score_rows(_funding(spark, data_dir), _tally(spark, data_dir))


# -- SQL fragments --------------------------------------------------

TALLY_CTE = f"""
tally_text AS (SELECT line_no, regexp_replace(line, '^\\x{{FEFF}}', '') AS t FROM tally_lines),
tally_parsed AS (
  SELECT line_no, {trim_sql("regexp_extract(t, '(?s)^(.*)[,\\t ]([0-9]+)$', 1)")} AS agency_name,
         CAST(regexp_extract(t, '(?s)^(.*)[,\\t ]([0-9]+)$', 2) AS BIGINT) AS invest_count
  FROM tally_text WHERE regexp_matches(t, '(?s)^(.*)[,\\t ]([0-9]+)$')
),
tally AS (
  SELECT agency_name, arg_max(invest_count, line_no) AS invest_count, max(line_no) AS line_no
  FROM tally_parsed WHERE agency_name <> '' GROUP BY agency_name
)"""


def _activity_sql(c: str) -> str:
    return (f"CASE WHEN {c} = 1 THEN 5 WHEN {c} BETWEEN 2 AND 4 THEN 6 WHEN {c} BETWEEN 5 AND 10 THEN 7 "
            f"WHEN {c} BETWEEN 11 AND 19 THEN 8 WHEN {c} BETWEEN 20 AND 2793 THEN 9 ELSE 10 END")


_ROUND_SQL = ("CASE round_rank WHEN 'Pre-A轮' THEN 10 WHEN 'A轮' THEN 9 WHEN 'B轮' THEN 8 "
             "WHEN 'C轮' THEN 7 WHEN 'D轮' THEN 6 WHEN 'IPO' THEN 5 ELSE 7 END")
_ERA_SQL = ("CASE WHEN fund_time IS NULL THEN 5 WHEN year(fund_time) < 1960 THEN 10 "
           "WHEN year(fund_time) < 1970 THEN 9 WHEN year(fund_time) < 1980 THEN 8 "
           "WHEN year(fund_time) < 1990 THEN 7 WHEN year(fund_time) < 2000 THEN 6 ELSE 5 END")


def scored_cte(counts: str = "tally") -> str:
    """CTE ``scored``: every fund_rows column plus the three components and the score."""
    return f"""
with_c AS (
  SELECT f.*, COALESCE(k.invest_count, 1) AS c
  FROM fund_rows f LEFT JOIN {counts} k ON f.agency_name = k.agency_name
),
comp AS (
  SELECT *, CAST({_activity_sql('c')} AS INTEGER) AS activity, CAST({_ROUND_SQL} AS INTEGER) AS round_score,
         CAST({_ERA_SQL} AS INTEGER) AS era
  FROM with_c
),
scored AS (
  SELECT *, 0.5::DOUBLE * activity + 0.4::DOUBLE * round_score + 0.1::DOUBLE * era AS score FROM comp
)"""


SELF_COUNTS_CTE = """
self_counts AS (
  SELECT agency_name, CAST(count(*) AS BIGINT) AS invest_count FROM fund_rows
  WHERE agency_name IS NOT NULL GROUP BY agency_name
)"""

DIMENSIONS_CTE = """
company_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY first_funding_id) AS INTEGER) AS company_id,
         company_name AS name, first_funding_id
  FROM (SELECT company_name, min(id) AS first_funding_id FROM fund_rows
        WHERE company_name IS NOT NULL GROUP BY company_name)
),
agency_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY first_funding_id) AS INTEGER) AS agency_id,
         agency_name, first_funding_id
  FROM (SELECT agency_name, min(id) AS first_funding_id FROM fund_rows
        WHERE agency_name IS NOT NULL GROUP BY agency_name)
)"""


# -- count file ---------------------------------------------------------------

def agency_tally_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One count per agency name from the count file, the last line winning."""
    return _tally(spark, data_dir).select("agency_name", "invest_count", "line_no")


AGENCY_TALLY_PARSED_SQL = f"WITH {TALLY_CTE} SELECT agency_name, invest_count, line_no FROM tally"


def agency_activity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity band of every agency in the count file."""
    return _tally(spark, data_dir).select("agency_name", "invest_count",
                                          activity_score("invest_count").alias("activity"))


AGENCY_ACTIVITY_SCORES_SQL = (f"WITH {TALLY_CTE} SELECT agency_name, invest_count, "
                              f"CAST({_activity_sql('invest_count')} AS INTEGER) AS activity FROM tally")


# -- scores ---------------------------------------------------------------------

def funding_row_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every funding row's components and weighted score, counts from the count file."""
    return _scored(spark, data_dir).select("id", "activity", "round_score", "era", "score")


FUNDING_ROW_SCORES_SQL = f"WITH {TALLY_CTE}, {scored_cte()} SELECT id, activity, round_score, era, score FROM scored"


def funding_row_scores_self_counted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every funding row's score with counts taken from the funding rows themselves."""
    funding = _funding(spark, data_dir)
    return score_rows(funding, count_agencies(funding)).select("id", "activity", "round_score", "era", "score")


FUNDING_ROW_SCORES_SELF_COUNTED_SQL = (f"WITH {SELF_COUNTS_CTE}, {scored_cte('self_counts')} "
                                       "SELECT id, activity, round_score, era, score FROM scored")


def agency_investment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funding rows per exact agency name."""
    return count_agencies(_funding(spark, data_dir))


AGENCY_INVESTMENT_COUNTS_SQL = f"WITH {SELF_COUNTS_CTE} SELECT * FROM self_counts"


def score_band_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funding rows per score band of each component."""
    return FO.band_histogram(_scored(spark, data_dir))


SCORE_BAND_HISTOGRAM_SQL = f"""
WITH {TALLY_CTE}, {scored_cte()}
SELECT 'activity' AS component, activity AS band, CAST(count(*) AS BIGINT) AS rows FROM scored GROUP BY 2
UNION ALL SELECT 'round', round_score, CAST(count(*) AS BIGINT) FROM scored GROUP BY 2
UNION ALL SELECT 'era', era, CAST(count(*) AS BIGINT) FROM scored GROUP BY 2
"""


def round_score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct round text, its round score and its row count."""
    return FO.round_table(_funding(spark, data_dir))


ROUND_SCORE_TABLE_SQL = (f"SELECT round_rank, CAST({_ROUND_SQL} AS INTEGER) AS round_score, "
                         "CAST(count(*) AS BIGINT) AS rows FROM fund_rows GROUP BY round_rank")


def unmatched_agency_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funding agency names the count file does not know (scored as count 1)."""
    return FO.unmatched_agencies(count_agencies(_funding(spark, data_dir)), _tally(spark, data_dir))


UNMATCHED_AGENCY_NAMES_SQL = f"""
WITH {TALLY_CTE}, {SELF_COUNTS_CTE}
SELECT s.agency_name, s.invest_count AS rows,
       EXISTS (SELECT 1 FROM tally t WHERE t.agency_name = {trim_sql('s.agency_name')}) AS trimmed_match
FROM self_counts s WHERE NOT EXISTS (SELECT 1 FROM tally t WHERE t.agency_name = s.agency_name)
"""


def agency_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals, companies, events, count-file activity and mean score per agency."""
    return FO.agency_scorecard(_scored(spark, data_dir), _tally(spark, data_dir))


AGENCY_SCORECARD_SQL = f"""
WITH {TALLY_CTE}, {scored_cte()}
SELECT s.agency_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT s.company_name) AS BIGINT) AS companies,
       CAST(count(DISTINCT s.inf_from) AS BIGINT) AS events,
       max(t.invest_count) AS tally_count, max(s.activity) AS activity, avg(s.score) AS mean_score,
       min(s.fund_time) AS first_deal, max(s.fund_time) AS last_deal
FROM scored s LEFT JOIN tally t ON s.agency_name = t.agency_name
WHERE s.agency_name IS NOT NULL GROUP BY s.agency_name
"""


def company_funding_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds, investors, deal span and mean score per company."""
    return FO.company_summary(_scored(spark, data_dir))


COMPANY_FUNDING_SUMMARY_SQL = f"""
WITH {TALLY_CTE}, {scored_cte()}
SELECT company_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT inf_from) AS BIGINT) AS events,
       CAST(count(DISTINCT CASE WHEN agency_name <> '' THEN agency_name END) AS BIGINT) AS agencies,
       CAST(count(CASE WHEN agency_name = '投资方未透露' THEN 1 END) AS BIGINT) AS placeholder_rows,
       min(fund_time) AS first_deal, max(fund_time) AS last_deal, avg(score) AS mean_score
FROM scored WHERE company_name IS NOT NULL GROUP BY company_name
"""


def deal_activity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal activity per year: rows, events, companies, agencies, undisclosed-investor rows, mean score."""
    return FO.activity_by_year(_scored(spark, data_dir))


DEAL_ACTIVITY_BY_YEAR_SQL = f"""
WITH {TALLY_CTE}, {scored_cte()}
SELECT year(fund_time) AS year, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT inf_from) AS BIGINT) AS events,
       CAST(count(DISTINCT company_name) AS BIGINT) AS companies,
       CAST(count(DISTINCT CASE WHEN agency_name <> '' THEN agency_name END) AS BIGINT) AS agencies,
       CAST(count(CASE WHEN agency_name = '投资方未透露' THEN 1 END) AS BIGINT) AS placeholder_rows,
       avg(score) AS mean_score
FROM scored GROUP BY year(fund_time)
"""


# -- keys -------------------------------------------------------------------------

def company_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dense id per company name, in first-seen order."""
    return FO.company_dimension(_funding(spark, data_dir))


COMPANY_DIMENSION_SQL = f"WITH {DIMENSIONS_CTE} SELECT * FROM company_dim"


def agency_id_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dense id per agency name, in first-seen order."""
    return FO.agency_dictionary(_funding(spark, data_dir))


AGENCY_ID_DICTIONARY_SQL = f"WITH {DIMENSIONS_CTE} SELECT * FROM agency_dim"


def ratings_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored funding rows as recommender ratings with dense company and agency ids."""
    funding = _funding(spark, data_dir)
    scored = score_rows(funding, _tally(spark, data_dir))
    return FO.rated_rows(scored, FO.company_dimension(funding), FO.agency_dictionary(funding))


RATINGS_FROM_SCORES_SQL = f"""
WITH {TALLY_CTE}, {scored_cte()}, {DIMENSIONS_CTE}
SELECT s.id AS funding_id, c.company_id, a.agency_id, s.score
FROM scored s JOIN company_dim c ON s.company_name = c.name JOIN agency_dim a ON s.agency_name = a.agency_name
"""


def run_funding_score_job(funding: DataFrame, tally: DataFrame, out_dir: str) -> dict:
    """Score every funding row and write the score, company and quarantine tables.

    Returns the paths written: ``score`` (funding_id, agency_id, company_id,
    score), ``company`` (one row per company name) and ``quarantine`` (rows
    with a null agency or company name, with the reason).
    """
    scored = score_rows(funding, tally)
    companies = FO.company_dimension(funding)
    rated = FO.rated_rows(scored, companies, FO.agency_dictionary(funding))
    paths = {"score": f"{out_dir}/score", "company": f"{out_dir}/company", "quarantine": f"{out_dir}/quarantine"}
    rated.select("funding_id", "agency_id", "company_id", "score").write.mode("errorifexists").parquet(paths["score"])
    companies.select(F.col("company_id").alias("id"), "name").write.mode("errorifexists").parquet(paths["company"])
    reason = (F.when(F.col("agency_name").isNull() & F.col("company_name").isNull(), "null_agency_and_company")
              .when(F.col("agency_name").isNull(), "null_agency").otherwise("null_company"))
    (funding.where(F.col("agency_name").isNull() | F.col("company_name").isNull())
     .withColumn("reason", reason).write.mode("errorifexists").parquet(paths["quarantine"]))
    return paths


def funding_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring job end to end; returns the written score table."""
    out = scratch_path(spark, "funding-score-job")
    paths = run_funding_score_job(_funding(spark, data_dir), _tally(spark, data_dir), out)
    return spark.read.parquet(paths["score"])


FUNDING_SCORE_JOB_SQL = f"""
WITH {TALLY_CTE}, {scored_cte()}, {DIMENSIONS_CTE}
SELECT s.id AS funding_id, a.agency_id, c.company_id, s.score
FROM scored s JOIN company_dim c ON s.company_name = c.name JOIN agency_dim a ON s.agency_name = a.agency_name
"""


# -- funding table checks -------------------------------------------------------

def funding_id_range(spark: SparkSession, data_dir: str, lo: int = 1, hi: int = 19713) -> DataFrame:
    """Funding rows whose id lies in [lo, hi]."""
    return FO.funding_slice(_funding(spark, data_dir), lo, hi)


FUNDING_ID_RANGE_SQL = ("SELECT id, agency_name, company_name, round_rank, fund_time FROM fund_rows "
                        "WHERE id BETWEEN 1 AND 19713")


def funding_row_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded more than once collapsed to the earliest id, with their copy count."""
    return FO.dedup_copies(_funding(spark, data_dir))


FUNDING_ROW_DEDUP_SQL = """
SELECT min(id) AS id, agency_name, leaderorfollow, company_name, fund_amount, round_rank, fund_time,
       inf_from, project, CAST(count(*) AS BIGINT) AS copies
FROM fund_rows
GROUP BY agency_name, leaderorfollow, company_name, fund_amount, round_rank, fund_time, inf_from, project
"""


def funding_schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funding rows that break the declared column lengths."""
    return FO.schema_violations(_funding(spark, data_dir))


FUNDING_SCHEMA_VIOLATIONS_SQL = """
SELECT id, violations FROM (
  SELECT id, list_filter([
    CASE WHEN length(agency_name) > 100 THEN 'too_long:agency_name' END,
    CASE WHEN length(company_name) > 100 THEN 'too_long:company_name' END,
    CASE WHEN length(round_rank) > 50 THEN 'too_long:round_rank' END,
    CASE WHEN length(inf_from) > 100 THEN 'too_long:inf_from' END,
    CASE WHEN length(project) > 200 THEN 'too_long:project' END], lambda x: x IS NOT NULL) AS violations
  FROM fund_rows)
WHERE len(violations) > 0
"""


def funding_events_rebuilt(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per financing event, investors rejoined in load order."""
    return FO.rebuild_events(_funding(spark, data_dir))


FUNDING_EVENTS_REBUILT_SQL = """
WITH ev AS (
  SELECT inf_from, min(id) AS first_id, CAST(count(*) AS BIGINT) AS rows,
         string_agg(COALESCE(agency_name, ''), ';' ORDER BY id) AS investors
  FROM fund_rows WHERE inf_from IS NOT NULL GROUP BY inf_from
)
SELECT ev.inf_from, ev.first_id, ev.rows, f.company_name, f.round_rank, f.fund_time, f.fund_amount,
       f.project, ev.investors
FROM ev JOIN fund_rows f ON f.id = ev.first_id
"""
