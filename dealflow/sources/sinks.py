"""Writers for the files the jobs hand on: event, agency and person files,
graph JSON lines and the recommendation file.

All writers are distributed (one part file per task).  Where a single sorted
file is the product, its parts are sorted and written in parallel and then
copied one after the other, unread, into the file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.text import EVENT_FIELDS, EVENT_HEADER
from dealflow.session import scratch_path
from dealflow.streaming.common import file_system

# Drawing area: x in [-100, 749], y in [-200, 99].
X_RANGE = (-100, 850)
Y_RANGE = (-200, 300)


def write_headed_lines(df: DataFrame, header: str, path: str, mode: str = "append") -> None:
    """Write one text column under a header line per part file, without quoting."""
    (df.toDF(header).write.mode(mode)
     .option("header", True).option("sep", "\u0001").option("quote", "")
     .option("escapeQuotes", False).option("quoteAll", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def event_record_lines(records: DataFrame) -> DataFrame:
    """Eight fields joined by ',' unescaped; a null link is ``None``, other nulls empty."""
    parts = [F.coalesce(F.col(f), F.lit("None") if f == "link" else F.lit("")) for f in EVENT_FIELDS]
    return records.select(F.concat_ws(",", *parts).alias("line"))


def write_event_file(records: DataFrame, path: str, mode: str = "append") -> None:
    """Append event records as comma-separated, unquoted lines with a header."""
    write_headed_lines(event_record_lines(records), EVENT_HEADER, path, mode)


AGENCY_FIELDS = ("name", "fund_count", "inf_from", "telephone", "address", "logo_url",
                 "invest_area", "website", "round_rank", "agency_des")


def write_agency_file(records: DataFrame, path: str, mode: str = "append") -> None:
    """Append agency records as ';'-joined lines without a header."""
    line = F.concat_ws(";", *[F.coalesce(F.col(f).cast("string"), F.lit("")) for f in AGENCY_FIELDS])
    records.select(line.alias("value")).write.mode(mode).text(path)


PERSON_FIELDS = ("investor_name", "company_name", "investor_title", "investor_city", "investor_area",
                 "invest_phase", "invest_area", "work_experience", "education_info", "invest_company",
                 "introduction")


def write_person_file(records: DataFrame, path: str, mode: str = "append") -> None:
    """Append person records as a fully quoted CSV with a header."""
    (records.select(*PERSON_FIELDS).write.mode(mode)
     .option("header", True).option("quoteAll", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def _hash_pick(seed: int, key, salt: str, modulus: int):
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), key), F.lit(modulus)).cast("int")


def styled_nodes(nodes: DataFrame, seed: int = 0, keep: tuple = ()) -> DataFrame:
    """Add colour and position; repeatable because they hash the seed and the id."""
    key = F.col("id")
    return nodes.select(
        *keep,
        F.concat(F.lit("#"), F.lpad(F.hex(_hash_pick(seed, key, "colour", 1 << 24)), 6, "0")).alias("color"),
        F.col("label"),
        F.create_map().cast("map<string,string>").alias("attributes"),
        (_hash_pick(seed, key, "y", Y_RANGE[1]) + F.lit(Y_RANGE[0])).alias("y"),
        (_hash_pick(seed, key, "x", X_RANGE[1]) + F.lit(X_RANGE[0])).alias("x"),
        key.alias("id"),
        F.col("size"),
    )


def node_json(nodes: DataFrame, seed: int = 0, keep: tuple = ()) -> DataFrame:
    """``(id, label, size)`` -> one JSON object per line with colour and position (``keep`` columns kept)."""
    styled = styled_nodes(nodes, seed, keep)
    fields = [c for c in styled.columns if c not in keep]
    return styled.select(*keep, F.to_json(F.struct(*fields)).alias("value"))


def edge_json(edges: DataFrame, keep: tuple = ()) -> DataFrame:
    """``(source_id, target_id)`` -> one JSON object per edge line (``keep`` columns kept)."""
    return edges.select(*keep, F.to_json(F.struct(
        F.col("source_id").alias("sourceID"),
        F.create_map().cast("map<string,string>").alias("attributes"),
        F.col("target_id").alias("targetID"),
        F.lit(1).alias("size"),
    )).alias("value"))


def write_json_lines(lines: DataFrame, path: str, trailing_comma: bool = False) -> None:
    """Write JSON lines (``value``) to the new folder ``path``, as they come: no task sorts or holds them.

    ``trailing_comma`` ends every line with ``,`` as older consumers of these files expect.
    """
    if trailing_comma:
        lines = lines.withColumn("value", F.concat("value", F.lit(",")))
    lines.write.mode("errorifexists").text(path)


def join_files(spark: SparkSession, folder: str, path: str) -> None:
    """Copy the part files of ``folder``, in order, into the new file ``path``, which appears when it is complete."""
    files, target = file_system(spark, path)
    if files.exists(target):
        raise FileExistsError(path)
    draft = file_system(spark, f"{path}.{uuid.uuid4().hex}")[1]
    parts = sorted(f.getPath().toString() for f in files.listStatus(file_system(spark, folder)[1])
                   if f.getPath().getName().startswith("part-"))
    out = files.create(draft, False)
    try:
        for part in parts:
            source = files.open(file_system(spark, part)[1])
            try:
                spark.sparkContext._jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, 1 << 20, False)
            finally:
                source.close()
    finally:
        out.close()
    if not files.rename(draft, target):
        raise FileExistsError(path)


def write_recommendation_file(recs: DataFrame, path: str) -> None:
    """One file of ``company_id,agency_id,score`` lines, sorted by company and rank; no task sorts or holds it whole."""
    spark = recs.sparkSession
    line = F.concat_ws(",", F.col("company_id").cast("string"), F.col("agency_id").cast("string"),
                       F.col("score").cast("string"))
    parts = scratch_path(spark, "recommendation-parts")
    (recs.repartitionByRange("company_id", "rank").sortWithinPartitions("company_id", "rank").select(line.alias("value"))
     .write.text(parts))
    join_files(spark, parts, path)
