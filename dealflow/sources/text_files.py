"""Raw text and CSV inputs as the crawl tools leave them on disk.

``read_text_lines`` numbers the lines of a folder of text files exactly, at
any file size: Spark's text source splits large files, so each line is keyed
by (file, split start, position inside the split) and numbered with a dense
index, and line numbers inside a file follow from the file's first line id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.operators.keys import dense_index
from dealflow.operators.recommend import check_ratings

RATINGS_SCHEMA = "company_id int, agency_id int, score double"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files -> ``(line_id, file_name, line_no, line)`` in file order."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"))
    numbered = dense_index(raw, ["file_name", "_block", "_pos"], "line_id")
    firsts = numbered.groupBy("file_name").agg(F.min("line_id").alias("_first"))
    return (numbered.join(firsts, "file_name")
            .select("line_id", "file_name", (F.col("line_id") - F.col("_first") + 1).cast("int").alias("line_no"),
                    "line"))


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """``company_id,agency_id,score`` lines with a fixed schema; a malformed line fails the job."""
    raw = spark.read.schema(RATINGS_SCHEMA).option("mode", "FAILFAST").csv(path)
    return check_ratings(raw)
