"""The three-part deal score.

A funding row scores ``0.5 * activity + 0.4 * round + 0.1 * era``:

* activity rewards agencies that invest rarely (a small count is a strong signal),
* round rewards early rounds,
* era rewards old deals.

All bands are ``when`` chains, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealflow.functions.text import col_of

# Activity bands by investment count: (lowest count, highest count, score).
# Counts outside every band, including 0 and the placeholder's count, score 10.
ACTIVITY_BANDS = ((1, 1, 5), (2, 4, 6), (5, 10, 7), (11, 19, 8), (20, 2793, 9))
ACTIVITY_OTHER = 10

# Round scores by exact round text; any other text or null scores 7.
ROUND_SCORES = (("Pre-A轮", 10), ("A轮", 9), ("B轮", 8), ("C轮", 7), ("D轮", 6), ("IPO", 5))
ROUND_OTHER = 7

# Era scores by deal year: (first year of the next band, score); 2000 onward or null scores 5.
ERA_BANDS = ((1960, 10), (1970, 9), (1980, 8), (1990, 7), (2000, 6))
ERA_OTHER = 5

WEIGHTS = (0.5, 0.4, 0.1)


def activity_score(count, bands=ACTIVITY_BANDS, other: int = ACTIVITY_OTHER) -> Column:
    count = col_of(count)
    expr = None
    for low, high, score in bands:
        cond = count.between(low, high)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr.otherwise(F.lit(other)).cast("int")


def round_score(round_text, table=ROUND_SCORES, other: int = ROUND_OTHER) -> Column:
    round_text = col_of(round_text)
    expr = None
    for text, score in table:
        cond = round_text == F.lit(text)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr.otherwise(F.lit(other)).cast("int")


def era_score(deal_date, bands=ERA_BANDS, other: int = ERA_OTHER) -> Column:
    year = F.year(col_of(deal_date))
    expr = None
    for next_year, score in bands:
        cond = year < F.lit(next_year)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr.otherwise(F.lit(other)).cast("int")


def deal_score(activity, round_, era, weights=WEIGHTS) -> Column:
    wa, wr, we = weights
    return (F.lit(float(wa)) * col_of(activity) + F.lit(float(wr)) * col_of(round_)
            + F.lit(float(we)) * col_of(era)).cast("double")
