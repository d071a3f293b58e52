"""Streaming and restartable loads end with exactly the batch result, across stops."""

import os

from pyspark.sql import functions as F

from dealflow.plans.incremental import lines_of, load_pending_files, pending_files, read_loaded_table
from dealflow.plans.load_queries import event_rows
from dealflow.session import read_table
from dealflow.streaming import common, jobs
from dealflow.streaming.common import run_available, stream_parquet, write_batch


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_restartable_load_survives_a_partial_batch(spark, data_root, workdir):
    lines = read_table(spark, os.path.join(data_root, "sf0.01"), "event_lines")
    expected = _rows(event_rows(lines))
    table = os.path.join(workdir, "funding")
    assert load_pending_files(lines, table, max_files=1) == 1
    # A stopped load: data of the next batch written, its manifest never committed.
    write_batch(event_rows(lines).limit(5), f"{table}/data", 1, "stopped")
    write_batch(lines.select("file_name").distinct(), f"{table}/manifest", 1, "stopped")
    assert len(_rows(read_loaded_table(spark, table))) < len(expected)
    while load_pending_files(lines, table, max_files=1):
        pass
    assert _rows(read_loaded_table(spark, table)) == expected


def test_restartable_load_of_all_files(spark, workdir):
    """Lines of no file load once, and a second run adds only what is new."""
    # Deals made up for the test.
    rows = [(1, "b"), (2, "b"), (3, None), (4, "a"), (5, "c")]
    deals = [(i, f, i, f"2016.7.{i},Kite,Games,A轮,Wuhan,1M,Ash;Birch,u{i}") for i, f in rows]
    lines = spark.createDataFrame(deals, "line_id long, file_name string, line_no int, line string")
    table = os.path.join(workdir, "funding")
    assert load_pending_files(lines.where("line_id < 5"), table, max_files=2, loads=None) == 3
    assert load_pending_files(lines, table, max_files=2, loads=None) == 1
    assert load_pending_files(lines, table, loads=None) == 0
    assert _rows(read_loaded_table(spark, table)) == _rows(event_rows(lines))


def test_a_load_reads_the_row_groups_of_its_files(spark, workdir):
    """In a table written in line order, the range of line ids rules out the files of other loads."""
    rows = [(i, f"f{i // 100}", "x") for i in range(1000)]
    path = os.path.join(workdir, "lines")
    spark.createDataFrame(rows, "line_id long, file_name string, line string").write.parquet(path)
    lines = spark.read.parquet(path)
    files = pending_files(lines, os.path.join(workdir, "table")).orderBy("first_line").collect()
    assert [(r.first_line, r.last_line) for r in files] == [(100 * i, 100 * i + 99) for i in range(10)]
    chosen = lines_of(lines, files[3:5])
    assert {r.line_id for r in chosen.collect()} == set(range(300, 500))
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(line_id,300)" in plan and "LessThanOrEqual(line_id,499)" in plan


def test_stream_restart_neither_loses_nor_repeats(spark, data_root, workdir):
    lines = read_table(spark, os.path.join(data_root, "sf0.01"), "event_lines")
    expected = _rows(event_rows(lines))
    landing = os.path.join(workdir, "landing")
    files = [r.file_name for r in lines.select("file_name", "line_id").groupBy("file_name")
             .agg(F.min("line_id").alias("m")).orderBy("m").collect()]
    half = len(files) // 2 or 1
    # Files land in line order, as the crawler writes them.
    for i, name in enumerate(files):
        if i == half:
            break
        lines.where(F.col("file_name") == name).coalesce(1).write.parquet(os.path.join(landing, f"part={i:04d}"))
    table, ckpt = os.path.join(workdir, "table"), os.path.join(workdir, "ckpt")
    schema = lines.schema

    def source():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing).drop("part")

    run_available(jobs.start_event_load(source(), table, ckpt))
    for i, name in enumerate(files[half:], start=half):
        lines.where(F.col("file_name") == name).coalesce(1).write.parquet(os.path.join(landing, f"part={i:04d}"))
    run_available(jobs.start_event_load(source(), table, ckpt))
    run_available(jobs.start_event_load(source(), table, ckpt))
    assert _rows(jobs.read_event_table(spark, table)) == expected


def test_stream_of_single_file_table(spark, data_root, workdir):
    data_dir = os.path.join(data_root, "sf0.001")
    src = stream_parquet(spark, os.path.join(data_dir, "fund_rows.parquet"))
    table = os.path.join(workdir, "counts")
    run_available(jobs.start_agency_counts(src, table, os.path.join(workdir, "ck")))
    funding = read_table(spark, data_dir, "fund_rows")
    expected = _rows(funding.where(F.col("agency_name").isNotNull()).groupBy("agency_name").count())
    assert _rows(jobs.read_agency_counts(spark, table)) == expected


def test_streamed_page_extraction_equals_batch(spark, data_root):
    from dealflow.plans import page_queries, stream_queries
    data_dir = os.path.join(data_root, "sf0.001")
    assert _rows(stream_queries.streaming_page_extraction(spark, data_dir)) == _rows(
        page_queries.event_page_extraction(spark, data_dir))


def test_streamed_degrees_and_scores_across_a_restart(spark, data_root, workdir):
    from dealflow.operators.scoring import score_rows
    from dealflow.plans import graph_queries
    from dealflow.sources.tally import agency_tally
    data_dir = os.path.join(data_root, "sf0.01")
    lines = read_table(spark, data_dir, "event_lines")
    landing = os.path.join(workdir, "lines")
    files = [r.file_name for r in lines.groupBy("file_name").agg(F.min("line_id").alias("m")).orderBy("m").collect()]
    table, ckpt = os.path.join(workdir, "deg"), os.path.join(workdir, "deg-ckpt")

    def land(names, start):
        for i, name in enumerate(names, start=start):
            lines.where(F.col("file_name") == name).coalesce(1).write.parquet(os.path.join(landing, f"part={i:04d}"))

    def source():
        return spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 2).parquet(landing).drop("part")

    land(files[:3], 0)
    run_available(jobs.start_graph_degrees(source(), table, ckpt))
    land(files[3:], 3)
    run_available(jobs.start_graph_degrees(source(), table, ckpt))
    assert _rows(jobs.read_graph_degrees(spark, table)) == _rows(graph_queries.graph_vertex_degrees(spark, data_dir))

    funding = read_table(spark, data_dir, "fund_rows")
    counts = agency_tally(read_table(spark, data_dir, "tally_lines"))
    scores, sckpt = os.path.join(workdir, "scores"), os.path.join(workdir, "scores-ckpt")
    run_available(jobs.start_funding_scores(stream_parquet(spark, os.path.join(data_dir, "fund_rows.parquet")),
                                            counts, scores, sckpt))
    run_available(jobs.start_funding_scores(stream_parquet(spark, os.path.join(data_dir, "fund_rows.parquet")),
                                            counts, scores, sckpt))
    expected = score_rows(funding, counts).select("id", "activity", "round_score", "era", "score")
    assert _rows(spark.read.parquet(scores)) == _rows(expected)


def test_merged_updates_replace_old_batches(spark, workdir, monkeypatch):
    """Readers see the last row of each key, but open only the merged table and the batches after it."""
    monkeypatch.setattr(common, "MERGE_EVERY", 4)
    want = {}
    for batch in range(11):
        rows = [(f"n{batch % 5}", batch), ("all", 10 * batch)]
        common.save_updates(spark.createDataFrame(rows, "name string, n int"), batch, workdir, "name")
        common.save_updates(spark.createDataFrame([("all", -1)], "name string, n int"), batch, workdir, "name")  # a replay
        want.update(rows)
    latest = common.latest_updates(spark, workdir, "name")
    assert {r.name: r.n for r in latest.collect()} == want
    opened = {path.split(workdir)[1].split("/attempt")[0] for path in latest.inputFiles()}
    assert opened == {"/merged/batch=7", "/updates/batch=8", "/updates/batch=9", "/updates/batch=10"}


def test_an_unfinished_commit_mark_is_none(spark, workdir):
    """A stop while the mark was written leaves its folder; the batch is then saved again."""
    os.makedirs(os.path.join(workdir, "commits", "batch=0", "attempt=a1", "_temporary"))
    common.save_updates(spark.createDataFrame([("Ash", 1)], "name string, n int"), 0, workdir, "name")
    assert [tuple(r) for r in common.latest_updates(spark, workdir, "name").collect()] == [("Ash", 1)]
