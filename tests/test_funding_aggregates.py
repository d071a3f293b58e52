"""Aggregates over the funding table on rows made up for the tests: results on odd rows, and how often rows are shuffled."""

import contextlib
import datetime
import io

import pytest
from dealflow.operators import funding as FO
from dealflow.operators.scoring import score_rows
from dealflow.operators.skew import crowded_keys
from dealflow.sources.tally import agency_tally

FUNDING = ("id long, agency_name string, leaderorfollow int, company_name string, fund_amount string, "
           "round_rank string, fund_time date, inf_from string, project string")
DAY = datetime.date(1985, 3, 1)


def funding_row(id, agency, company, event, round_rank="A轮", day=DAY):
    return id, agency, 1, company, "1M", round_rank, day, event, "Games"


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def exchanges(df) -> int:
    """Shuffles in the plan; a broadcast is none."""
    return plan(df).count(" Exchange ")


def tally(spark):
    lines = [(1, "Ash,3"), (2, "投资方未透露,2794"), (3, "Elm,12")]
    return agency_tally(spark.createDataFrame(lines, "line_no long, line string"))


ODD_ROWS = [
    funding_row(1, "Ash", "Kite", "e1"), funding_row(1, "Ash", "Kite", "e1"), funding_row(2, "", "Kite", "e1", None, None),
    funding_row(3, None, "Kite", None, "IPO", datetime.date(2001, 1, 1)), funding_row(4, "投资方未透露", "Kite", "e2"),
    funding_row(5, "Elm", None, "e3"), funding_row(6, None, "Owl", None, None, None), funding_row(7, "Oak", "", "e3"),
]


def small_events(spark):
    return spark.createDataFrame([funding_row(i, f"a{i % 7}", f"c{i // 2}", f"e{i // 2}") for i in range(400)], FUNDING)


def test_each_row_of_a_small_event_is_shuffled_once_for_fields_and_once_for_names(spark):
    events = FO.rebuild_events(small_events(spark))
    assert exchanges(events) == 2
    got = {r.inf_from: (r.first_id, r.rows, r.investors) for r in events.collect()}
    assert got == {f"e{k}": (2 * k, 2, f"a{2 * k % 7};a{(2 * k + 1) % 7}") for k in range(200)}


def test_large_and_odd_events_are_rebuilt(spark):
    """One event holds most rows; others have null fields or names, an empty name, or no event at all."""
    rows = [funding_row(i, f"n{i}", "Kite" if i == 3 else "Later", "large") for i in range(3, 303)]
    rows += [funding_row(903, None, None, "odd", None, None), funding_row(901, "", None, "odd", None, None),
             funding_row(902, "Ash", "Owl", "odd"), funding_row(904, "Ash", "Owl", None),
             funding_row(905, "Elm", "Owl", "twice"), funding_row(905, "Elm", "Owl", "twice"),
             funding_row(906, "Oak", "Owl", "")]
    df = spark.createDataFrame(rows, FUNDING).repartition(5)
    want = {("large", 3, 300, "Kite", "A轮", DAY, "1M", "Games", ";".join(f"n{i}" for i in range(3, 303))),
            ("odd", 901, 3, None, None, None, "1M", "Games", ";Ash;"),
            ("twice", 905, 2, "Owl", "A轮", DAY, "1M", "Games", "Elm;Elm"),
            ("", 906, 1, "Owl", "A轮", DAY, "1M", "Games", "Oak")}
    for partitions in (1, 4, 30):
        assert {tuple(r) for r in FO.rebuild_events(df, partitions).collect()} == want
    assert FO.rebuild_events(df.limit(0)).collect() == []


def test_crowded_keys_hold_more_than_an_average_partition(spark):
    rows = [("large" if i % 3 == 0 else None if i % 3 == 1 else f"n{i}",) for i in range(3000)]
    df = spark.createDataFrame(rows, "name string")
    assert crowded_keys(df, "name", 8) == ["large"]
    assert crowded_keys(df, "name", 1) == []
    assert crowded_keys(df.where("name is null"), "name", 8) == []


def test_company_summary_of_odd_rows(spark):
    """Repeated rows, null and empty names, rows without an event, date or round."""
    scored = score_rows(spark.createDataFrame(ODD_ROWS, FUNDING), tally(spark))
    got = {r.company_name: tuple(r)[1:] for r in FO.company_summary(scored).collect()}
    assert got == {
        "Kite": (5, 2, 2, 1, DAY, datetime.date(2001, 1, 1), pytest.approx((7.3 + 7.3 + 5.8 + 5.0 + 9.3) / 5)),
        "Owl": (1, 0, 0, 0, None, None, pytest.approx(5.8)),
        "": (1, 1, 1, 0, DAY, DAY, pytest.approx(6.8))}
    assert FO.company_summary(scored.limit(0)).collect() == []


def test_company_summary_joins_the_count_file_once_and_multiplies_no_rows(spark):
    """The distinct counts are aggregated without the join that scores the rows."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(FO.company_summary(score_rows(small_events(spark), tally(spark))))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Expand" not in text
    assert text.count("LeftOuter") == 1
