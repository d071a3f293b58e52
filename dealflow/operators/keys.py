"""Dense, gap-free ids in a global order, without a single-partition window.

``row_number()`` over an un-partitioned window moves every row into one task.
Instead the rows are range-partitioned on the (unique) order key and sorted
inside each partition; ``monotonically_increasing_id`` then yields each row's
position inside its partition.  The staged rows are checkpointed to the
shared ``spark.checkpoint.dir`` (range bounds are sampled, so every later
read must see this one partitioning, also after an executor is lost), the
per-partition row counts - one number per shuffle partition - are collected,
and each row's id is its partition's offset plus its position.  Downstream
plans then read a plain checkpointed relation joined to that short list.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.session import ensure_checkpoint_dir, scratch_path

_PART = "_dense_part"
_LOCAL = "_dense_local"
_OFFSET = "_dense_offset"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dense_index(df: DataFrame, order: list, name: str, start: int = 1,
                partitions: int | None = None, as_int: bool = False) -> DataFrame:
    """Add ``name`` = start, start+1, ... in ``order`` (a unique ordering).

    ``order`` holds column names or sort Columns (``F.col('x').desc()``).
    Ties in ``order`` get distinct, but unspecified, consecutive numbers.
    This runs one job (the checkpoint) and one tiny count job when called.
    """
    cols = [F.col(o) if isinstance(o, str) else o for o in order]
    n = _partitions(df, partitions)
    ensure_checkpoint_dir(df.sparkSession)
    staged = (df.repartitionByRange(n, *cols)
              .sortWithinPartitions(*cols)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_LOCAL, F.monotonically_increasing_id()
                          - F.shiftleft(F.col(_PART).cast("long"), 33))
              .checkpoint(eager=True))
    sizes = dict(staged.groupBy(_PART).count().collect())
    parts = sorted(sizes)
    starts = accumulate((sizes[p] for p in parts), initial=start)
    offsets = df.sparkSession.createDataFrame(list(zip(parts, starts)), f"{_PART} int, {_OFFSET} long")
    out = (staged.join(F.broadcast(offsets.coalesce(1)), _PART)
           .withColumn(name, F.col(_OFFSET) + F.col(_LOCAL)).drop(_PART, _LOCAL, _OFFSET))
    if as_int:
        out = out.withColumn(name, F.col(name).cast("int"))
    return out


def first_seen_ids(df: DataFrame, key: str, order_col: str, id_name: str,
                   first_name: str = "first_seen", as_int: bool = True) -> DataFrame:
    """One row per distinct non-null ``key``: a dense id by its smallest ``order_col``.

    The grouping is a hash aggregate with map-side partial aggregation, so a
    key that holds a third of all rows costs one partial row per input
    partition, not a hot task.
    """
    firsts = (df.where(F.col(key).isNotNull())
              .groupBy(key).agg(F.min(order_col).alias(first_name)))
    return dense_index(firsts, [first_name], id_name, as_int=as_int).select(id_name, key, first_name)


#: Keys of one range differ in these low bits only, so a range of unique keys holds 65,536 rows at most.
_RANGE_BITS = 16


def running_total(df: DataFrame, key: str, amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all rows with a smaller ``key``, a whole number unique per row.

    Amounts are first summed per range of keys.  The short table of these sums (a
    row per 65,536 keys), added up, gives what comes before each range; within it
    the rows are added up where they lie.  Rows move once, and only the sums are
    stored.  Rows that share a key follow each other in unspecified order.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, "range-sums")
    ranged = df.withColumn("_range", F.shiftright(F.col(key), _RANGE_BITS)).withColumn("_amount", amount.cast("long"))
    ranged.groupBy("_range").agg(F.sum("_amount").alias("_sum")).write.parquet(path)
    sums = spark.read.schema("_range long, _sum long").parquet(path)
    before = lambda value, window: F.coalesce(F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sums.select("_range", before("_sum", Window.partitionBy(F.lit(0)).orderBy("_range")).alias("_offset"))
    own = before("_amount", Window.partitionBy("_range").orderBy(key))
    return ranged.join(offsets, "_range").withColumn(name, F.col("_offset") + own).drop("_range", "_amount", "_offset")
