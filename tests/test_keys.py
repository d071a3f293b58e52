"""Dense ids equal a brute-force row_number and do not depend on partitioning."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from dealflow.operators.keys import dense_index, first_seen_ids, running_total


def test_dense_index_matches_row_number(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 10**6), f"n{rnd.randint(0, 50)}") for _ in range(3000)]
    rows = list({r[0]: r for r in rows}.values())
    df = spark.createDataFrame(rows, "k long, name string")
    expected = {r.k: r.i for r in df.select("k", F.row_number().over(Window.orderBy("k")).alias("i")).collect()}
    for parts in (1, 3, 17):
        got = {r.k: r.i for r in dense_index(df.repartition(parts), ["k"], "i", partitions=parts).collect()}
        assert got == expected


def test_dense_index_descending_with_ties_broken(spark):
    df = spark.createDataFrame([(3, "b"), (3, "a"), (5, "z"), (1, "c")], "d long, name string")
    got = [r.name for r in dense_index(df, [F.col("d").desc(), F.col("name").asc()], "p").orderBy("p").collect()]
    assert got == ["z", "a", "b", "c"]


def test_first_seen_ids(spark):
    df = spark.createDataFrame([(5, "x"), (2, "y"), (9, "x"), (3, None), (7, "z"), (1, "y")], "id long, name string")
    got = {r.name: (r.nid, r.first_seen) for r in first_seen_ids(df, "name", "id", "nid").collect()}
    assert got == {"y": (1, 1), "x": (2, 5), "z": (3, 7)}


def test_running_total_over_far_apart_keys(spark):
    """Keys in several ranges, below zero too, and a repeated one."""
    keys = [-2**62, -5, -1, 0, 3, 16383, 16384, 2**34 - 1, 2**34, 2**40, 2**40 + 1, 2**62]
    rows = [(k, i % 4) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows[::-1], "k long, n int").repartition(3)
    got = {r.k: r.before for r in running_total(df, "k", F.col("n"), "before").collect()}
    assert got == {k: sum(n for other, n in rows if other < k) for k, _ in rows}
    twice = spark.createDataFrame([(1, 2), (1, 2), (5, 1)], "k long, n int")
    assert sorted(r.before for r in running_total(twice, "k", F.col("n"), "before").collect()) == [0, 2, 4]
    assert running_total(df.limit(0), "k", F.col("n"), "before").count() == 0
