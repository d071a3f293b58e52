"""Joins of many rows to a table with one row per name, and the keys that hold a large share of the rows.

A few names (above all the "investor undisclosed" placeholder) hold a large
share of the funding rows.  The join type is left to adaptive execution: it
measures the lookup when it is ready and broadcasts it if it is small;
otherwise it splits the oversized shuffle partitions of hot and of null names
over several tasks (``spark.sql.adaptive.skewJoin``, on by default and in
``session.build_session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(big: DataFrame, lookup: DataFrame, big_key: str, lookup_key: str, how: str = "left") -> DataFrame:
    """``big`` joined to ``lookup`` (one row per key) on ``big_key == lookup_key``."""
    return big.join(lookup, big[big_key] == lookup[lookup_key], how)


def crowded_keys(df: DataFrame, key: str, partitions: int) -> list:
    """The non-null values of ``key`` with more rows than an average one of ``partitions``: fewer than ``partitions``.

    Frequent items give the candidates, and a count of their rows sorts out the
    others.  Both jobs run when this is called; they read one column and shuffle
    a few values per task.
    """
    known = df.where(F.col(key).isNotNull()).select(key)
    likely = known.stat.freqItems([key], max(1 / partitions, 1e-4)).first()[0]
    counts = known.groupBy(F.when(F.col(key).isin(likely), F.col(key)).alias(key)).count().collect()
    average = sum(rows for _, rows in counts) / partitions
    return [value for value, rows in counts if value is not None and rows > average]
