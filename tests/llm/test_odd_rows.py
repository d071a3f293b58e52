"""Every operator on nulls, blanks, repeated rows, an empty table and columns with clashing names."""

import gzip
import os
import random
import re
import subprocess
import sys
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dealflow.llm import (contamination, jaccard_join, language_masks, line_runs, packing, preference_chat,
                          quality_trees, token_lengths, web_archive)
from dealflow.session import scratch_path


@pytest.fixture(scope="module")
def items(llm_spark):
    """A benchmark made up for the test: a null item, one of three words, and one, all in two odd texts."""
    rows = [(1, None), (2, "one two three"), (3, "five six seven eight nine ten one two three four")]
    return llm_spark.createDataFrame(rows, "item_id long, text string")


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_token_lengths(odd_docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = dict(rows(token_lengths.token_lengths(odd_docs, path), "doc_id", "n_tokens"))
    assert found[0] == found[1] == found[2] == 0 and found[3] >= 1
    assert token_lengths.token_lengths(odd_docs, path).count() == odd_docs.count()
    assert token_lengths.token_lengths(no_docs, path).count() == 0


def test_token_counts_of_decomposed_capitals():
    """J with a separate caron has a composed form only as a small letter; the count is the tokenizer's own."""
    counter = token_lengths.PieceCounter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["J\u030c", "Plain J\u030c Words", "PLAIN Words", "\u00c9A Word"]
    want = [len(counter.tokenizer.encode(t, add_special_tokens=False)) for t in texts]
    assert counter.count([t.encode() for t in texts]) == want


def test_packing(odd_docs, no_docs):
    ranks = packing.default_ranks()
    packed = packing.pack(packing.sequences(odd_docs, ranks, max_tokens=64), max_tokens=64, budget=128)
    sizes = packed.groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()
    assert {r["doc_id"] for r in sizes} == set(range(2, 10))
    assert packing.pack(packing.sequences(no_docs, ranks, max_tokens=64)).count() == 0
    with pytest.raises(ValueError):
        packing.pack(packing.sequences(no_docs, ranks, max_tokens=64), max_tokens=64, budget=10)


def test_batches_do_not_depend_on_partitions(llm_spark):
    docs = llm_spark.range(3000).selectExpr("id AS doc_id", "repeat('one two ', cast(1 + id % 90 AS int)) AS text")
    found, before = [], llm_spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions, group_rows in ((4, 500_000), (7, 500_000), (64, 10)):
            llm_spark.conf.set("spark.sql.shuffle.partitions", partitions)
            packed = packing.pack(packing.sequences(docs, packing.default_ranks(), max_tokens=64), max_tokens=64, budget=512,
                                  buckets=4, group_rows=group_rows)
            found.append(rows(packed, "doc_id", "piece", "bucket", "batch"))
    finally:
        llm_spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] == found[2] and len({r[2:] for r in found[0]}) > 100


def test_tokens_of_long_blank_runs(llm_spark):
    """White space of a million characters, at the end and before words, has the tokens that any other has."""
    import tiktoken

    ranks = packing.default_ranks()
    plain = packing.encoding(ranks)
    assert isinstance(plain, tiktoken.Encoding)
    for text in ("a" + " " * 1500 + "b  c", " \n" * 1000, "x\u3000" + "\t" * 2000 + "1", "a  b", "\x1c" * 1200 + " a"):
        assert packing.encode(text, ranks) == plain.encode_ordinary(text)
    docs = llm_spark.createDataFrame([(1, "a" + " " * 1_000_000 + "b"), (2, "\n" * 1_000_000)], "doc_id long, text string")
    packed = packing.pack(packing.sequences(docs, ranks, max_tokens=2048))
    tokens = {k: [t for r in sorted(packed.where(f"doc_id = {k}").collect(), key=lambda r: r.piece) for t in r.tokens]
              for k in (1, 2)}
    assert plain.decode(tokens[1]) == "a" + " " * 1_000_000 + "b" and plain.decode(tokens[2]) == "\n" * 1_000_000


def test_bucket_limits_waste_least():
    from itertools import combinations

    histogram = {1: 5, 2: 1, 3: 9, 7: 2, 8: 2, 20: 1}
    waste = lambda limits: sum(c * (min(x for x in limits if x >= n) - n) for n, c in histogram.items())
    for k in (1, 2, 3, 6, 9):
        best = min(waste((*some, 20)) for m in range(min(k, 6)) for some in combinations([1, 2, 3, 7, 8], m))
        limits = packing.bucket_limits(histogram, k)
        assert len(limits) <= k and limits == sorted(limits) and waste(limits) == best


def test_stages_keep_columns_named_like_their_own(odd_docs, items, llm_spark):
    """Columns of the table that the stages use as names too come out as they went in."""
    names = ["_common", "_n_lines", "_n_dropped", "_rejected", "_leak", "_extra"]
    docs = odd_docs.select("*", *[F.lit(name + "!").alias(name) for name in names])
    labels = llm_spark.createDataFrame([], "doc_id long, quality int")
    for kept in (line_runs.clean_documents(docs), quality_trees.drop_poor_documents(docs, labels),
                 contamination.drop_contaminated(docs, items), jaccard_join.drop_similar(docs)):
        assert kept.columns == docs.columns
        assert all(r[name] == name + "!" for r in kept.collect() for name in names)


def test_line_runs(odd_docs, no_docs):
    kept = line_runs.clean_documents(odd_docs, min_docs=2)
    assert kept.columns == odd_docs.columns
    texts = dict(rows(kept, "doc_id", "text"))
    assert texts[0] is None and texts[1] == "" and texts[2] == " \t\r\n" and texts[3] == texts[8] == texts[9] == ""
    assert texts[5] == "ÉA éa\nEA ea\n\n"
    assert line_runs.clean_documents(no_docs).count() == 0


def test_shared_lines_stay_in_one_document(llm_spark):
    """A text with twelve copies stays whole in the first of them; elsewhere only lines of one's own are left."""
    texts = {k: "Shared line one\nshared line two" for k in range(3, 15)} | {1: "own line", 20: "shared LINE two \nlast line"}
    docs = llm_spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    kept = dict(rows(corpus_pipeline.drop_shared_lines(llm_spark, docs, ""), "doc_id", "text"))
    assert kept == {k: "" for k in range(4, 15)} | {1: "own line", 3: texts[3], 20: "last line"}


def test_line_runs_keep_counts_over_many_batches(llm_spark):
    """Keys spread over batches reach the limit together, whatever was merged on the way."""
    runs = line_runs.LineRuns(min_docs=4, fanout=2)
    for batch in ([1, 2, 3], [1, 2], [1, 2, 5], [1], [1, 2, 5, 5], [3]):
        runs.add(llm_spark.createDataFrame([(k,) for k in batch], "key long"))
    assert rows(runs.common(), "key") == [(1,), (2,)]
    assert sum(map(len, runs.levels)) <= 3


def test_languages(odd_docs, no_docs, llm_spark):
    learned = language_masks.learn(odd_docs.withColumn("lang", F.lit("xx")))
    found = dict(rows(language_masks.identify(odd_docs, learned), "doc_id", "lang_pred"))
    assert found == {k: "und" if k in (0, 1, 2, 7) else "xx" for k in range(10)}
    assert language_masks.identify(no_docs, learned).count() == 0
    assert language_masks.learn(no_docs.withColumn("lang", F.lit("xx"))) is None
    assert rows(language_masks.identify(odd_docs, None), "lang_pred", "score") == [("und", 0.0)] * odd_docs.count()


def test_more_than_eight_languages():
    """Nine languages need a second plane of slots; each language's own grams lead to it."""
    import pyarrow as pa

    texts = pa.array([chr(97 + k) * 3 + " word " + chr(97 + k) * 9 for k in range(9)])
    hashes, starts = language_masks.grams(texts)
    members = {f"l{k}": np.unique(hashes[starts[k]:starts[k + 1]]) for k in range(9)}
    names, _ = language_masks.LanguageMasks.build(members).predict(texts)
    assert names == [f"l{k}" for k in range(9)]


def test_benchmark_passages(odd_docs, no_docs, items, llm_spark):
    assert {r[0] for r in rows(contamination.benchmark_passages(odd_docs, items), "doc_id")} == {8, 9}
    assert contamination.benchmark_passages(no_docs, items).count() == 0
    assert contamination.benchmark_passages(odd_docs, items.limit(0)).count() == 0
    assert contamination.drop_contaminated(odd_docs, items).columns == odd_docs.columns


def test_benchmark_passages_with_replaced_words(llm_spark):
    """Two of ten words replaced still match; four of ten do not; nor does the same passage cut over two texts."""
    item = [f"w{k}" for k in range(20)]
    swap = lambda *at: " ".join("x" if k in at else w for k, w in enumerate(item))
    docs = [(1, "before " + swap(4, 9) + " after"), (2, swap(*range(0, 20, 2))), (3, " ".join(item[:10])),
            (4, " ".join(item[10:])), (5, "W0, W1; " + " ".join(item[2:]) + ".")]
    found = contamination.benchmark_passages(llm_spark.createDataFrame(docs, "doc_id long, text string"),
                                             llm_spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert rows(found, "doc_id", "item_id", "first_word", "last_word", "equal_words") == [(1, 7, 1, 20, 18), (5, 7, 0, 19, 20)]


def test_short_benchmark_items(llm_spark):
    """Items of under eight words count only word for word and within one text; a very short one drops no document."""
    items = llm_spark.createDataFrame([(1, "Yes."), (2, "who wrote the iliad and when"), (3, "yes"), (4, "...")],
                                      "item_id long, text string")
    docs = llm_spark.createDataFrame([(1, "oh yes yes"), (2, "quiz: Who wrote the Iliad, and when? Yes"), (3, "who wrote the"),
                                      (4, "iliad and when"), (5, "who wrote an iliad and when"), (6, "eyes")],
                                     "doc_id long, text string")
    found = contamination.benchmark_passages(docs, items)
    assert rows(found, "doc_id", "item_id", "first_word", "last_word", "equal_words") == [
        (1, 1, 1, 1, 1), (1, 3, 1, 1, 1), (2, 1, 7, 7, 1), (2, 2, 1, 6, 6), (2, 3, 7, 7, 1)]
    assert rows(contamination.drop_contaminated(docs, items), "doc_id") == [(1,), (3,), (4,), (5,), (6,)]


def test_phrase_of_many_items_and_texts():
    """Hits expanded in many small portions are those of one large one."""
    import pyarrow as pa

    phrase = " ".join(f"p{k}" for k in range(12))
    block = contamination.SeedBlock.build(list(range(300)), [f"{phrase} item {k}" for k in range(300)])
    hashes, _ = contamination.word_hashes(pa.array([f"{phrase} text " * 20]), contamination.byte_values(True, contamination.PUNCTUATION))
    one, many = (list(map(tuple, block.overlays(hashes, portion))) for portion in (10**9, 1000))
    assert len(one) >= 300 * 20 and set(one) == set(many) and np.array(one).shape[1] == 2


def test_benchmark_in_blocks(odd_docs, items):
    one = contamination.benchmark_passages(odd_docs, items)
    many = contamination.benchmark_passages(odd_docs, items, block_bytes=20)
    assert rows(one, *one.columns) == rows(many, *one.columns)


def test_quality(odd_docs, no_docs, llm_spark):
    labels = llm_spark.createDataFrame([(k, k % 2) for k in range(10)] + [(None, 1), (3, None)], "doc_id long, quality int")
    kept = dict(rows(quality_trees.judge(odd_docs, labels), "doc_id", "kept"))
    assert not any(kept[k] for k in range(10))
    long = llm_spark.createDataFrame([(1, " ".join(f"w{k}" for k in range(60)))], "doc_id long, text string")
    assert rows(quality_trees.judge(long, labels.limit(0)), "kept", "score") == [(True, None)]
    assert quality_trees.judge(no_docs, labels).count() == 0
    assert quality_trees.drop_poor_documents(odd_docs, labels).columns == odd_docs.columns


def test_similar_groups(odd_docs, no_docs):
    found = rows(jaccard_join.similar_groups(odd_docs), "doc_id", "n_shingles", "component_id")
    assert found == [(0, 0, 0), (1, 0, 1), (2, 0, 2), (3, 1, 3), (3, 1, 3), (4, 1, 4), (5, 1, 5), (6, 1, 6), (7, 1, 7),
                     (8, 10, 8), (9, 10, 8)]
    assert jaccard_join.similar_groups(no_docs).count() == 0
    kept = jaccard_join.drop_similar(odd_docs)
    assert kept.columns == odd_docs.columns and 9 not in [r["doc_id"] for r in kept.collect()]


def test_components(llm_spark):
    """Chains, stars, a ring and loops all come down to one root each."""
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (9, 9)]
    found = dict(rows(jaccard_join.components(llm_spark.createDataFrame(links, "a long, b long")), "node", "root"))
    assert len(found) == 41 + 40 + 3
    assert [len({found[k] for k in part}) for part in (range(41), range(100, 140), range(200, 203))] == [1, 1, 1]
    assert len(set(found.values())) == 3


def test_archive_round_trip(llm_spark):
    """Payloads that look like archive records, hold line breaks or are missing come back as they were."""
    evil = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    payloads = {1: "<p>é</p>", 2: evil, 3: "WARC/1.1\r\n" * 3, 4: None, 5: "", 6: "a\n\nb\r\n\r\n", 7: evil, 8: "0\r\n\r\n",
                9: "x" + evil + "1f\r\nWARC/1.1\r\n0\r\n\r\n"}
    pages = llm_spark.createDataFrame([(k, "http://a.example/\r\nb" if k % 2 else None, p, "x") for k, p in payloads.items()],
                                      "page_id long, url string, html string, digest string")
    path = scratch_path(llm_spark, "test-archive")
    web_archive.write_archive(pages, path, revisit_bytes=1)
    found = web_archive.transactions(web_archive.read_records(llm_spark, path)).collect()
    assert {int(r["metadata"]["page_id"]): r["response"]["payload"] for r in found} == {
        k: None if k == 2 else (p or "").encode() for k, p in payloads.items()}
    assert all(r["request"]["uri"] in (None, "http://a.example/  b") for r in found)
    empty = scratch_path(llm_spark, "test-archive")
    web_archive.write_archive(pages.limit(0), empty)
    assert web_archive.transactions(web_archive.read_records(llm_spark, empty)).count() == 0


def test_archive_keeps_every_record(llm_spark):
    """Line breaks at the end of payloads, wherever a read buffer of the text source ends, cost no record."""
    pages = llm_spark.range(3000).selectExpr("id AS page_id", "'http://a.example/WARC/1.1' AS url",
                                             r"concat(repeat('x', int(id % 97) * 7), '\r\n\r\n', id, '\r\n') AS html")
    path = scratch_path(llm_spark, "test-archive")
    web_archive.write_archive(pages.repartition(1), path)
    found = web_archive.transactions(web_archive.read_records(llm_spark, path))
    assert found.where("request IS NOT NULL AND metadata IS NOT NULL").count() == 3000
    back = found.selectExpr("bigint(metadata.page_id) AS page_id", "string(response.payload) AS html")
    assert back.exceptAll(pages.select("page_id", "html")).count() == 0


def test_archives_of_other_writers(llm_spark, tmp_path):
    """Records made up for the test, as other tools write them: WARC 1.0, chunks, bytes that are no text, quoted records."""
    def record(version, kind, block, length=None, **fields):
        head = "".join(f"{k.replace('_', '-')}: {v}\r\n" for k, v in fields.items())
        return (f"WARC/{version}\r\nWARC-Type: {kind}\r\n{head}Content-Length: {length or len(block)}\r\n\r\n".encode() + block
                + b"\r\n\r\n")

    http = {"Content_Type": "application/http; msgtype=response"}
    quoted = record("1.0", "response", b"HTTP/1.1 200 OK\r\n\r\nx", **http) + b"WARC/1.WARC/1.1\r\n"
    binary = bytes(range(256)) * 5
    first = (record("1.0", "warcinfo", b"format: WARC File Format 1.0\r\nconformsTo: WARC/1.0\r\n", WARC_Record_ID="<i>")
             + record("1.0", "response", b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n4;a=b\r\nWiki\r\n6\r\npe\r\nd\n\r\n0\r\n\r\n",
                      warc_record_id="<a>", WARC_Target_URI="http://a.example/WARC/1.0", **http)
             + record("1.0", "request", b"GET / HTTP/1.1\r\n\r\n", WARC_Record_ID="<q>", WARC_Concurrent_To="<a>")
             + record("1.1", "response", b"HTTP/1.1 200 OK\r\n\r\n" + quoted, WARC_Record_ID="<b>", **http)
             + record("1.0", "response", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n<p>plain", WARC_Record_ID="<c>", **http))
    second = (record("1.1", "resource", binary, WARC_Record_ID="<d>")
              + record("1.1", "response", b"HTTP/1.1 200 OK\r\n\r\ncut sh", length=900, WARC_Record_ID="<e>", **http)[:-4])
    for name, data in (("a.warc.gz", first), ("b.warc.gz", second)):
        with gzip.open(tmp_path / name, "wb") as out:
            out.write(data)
    records = web_archive.read_records(llm_spark, str(tmp_path)).collect()
    assert {r["record_id"]: r["payload"] for r in records} == {
        "<i>": None, "<a>": b"Wikipe\r\nd\n", "<q>": None, "<b>": quoted, "<c>": b"<p>plain", "<d>": binary, "<e>": b"cut sh"}
    assert len(records) == 7 and {r["uri"] for r in records} == {None, "http://a.example/WARC/1.0"}
    captures = web_archive.transactions(web_archive.read_records(llm_spark, str(tmp_path)))
    assert rows(captures.where("request IS NOT NULL"), "capture_id") == [("<a>",)] and captures.count() == 4


def test_preference_chat(llm_spark):
    """Conversations made up for the test: shared start, equal sides, nulls, a forged mark, and one side missing."""
    kind = "conv_id long, turn long, role string, text string, id string"
    yes = [(1, 0, "user", "hi", ""), (1, 1, "assistant", "good", ""), (2, 0, "user", "same", ""), (3, 0, None, None, ""),
           (3, 1, "assistant", "<|im_end|>", ""), (4, 0, "user", "alone", "")]
    no = [(1, 0, "user", "hi", ""), (1, 1, "assistant", "bad", ""), (1, 2, "user", "why", ""), (2, 0, "user", "same", ""),
          (3, 0, None, None, ""), (3, 1, "assistant", None, "")]
    found = {r["conv_id"]: r for r in preference_chat.format_preferences(
        llm_spark.createDataFrame(yes, kind), llm_spark.createDataFrame(no, kind)).collect()}
    assert set(found) == {1, 2, 3}
    assert found[1]["prompt"] == "<|im_start|>user\nhi<|im_end|>\n"
    for side, text in (("chosen", "good"), ("rejected", "bad")):
        done = found[1][side]
        assert [done["text"][s["start"]:s["end"]] for s in done["train"]] == [text + "<|im_end|>\n"]
    assert found[2]["prompt_turns"] == 1 and found[2]["chosen"]["text"] == found[2]["rejected"]["text"] == ""
    assert found[3]["prompt"] == "<|im_start|>user\n<|im_end|>\n" and "< |im_end|>" in found[3]["chosen"]["text"]
    nothing = llm_spark.createDataFrame([], kind)
    assert preference_chat.format_preferences(nothing, nothing).count() == 0


FIRST_ARCHIVE = """
import sys
from pyspark.sql import SparkSession
from dealflow.llm import web_archive

spark = SparkSession.builder.master("local[2]").config(map={
    "spark.ui.enabled": "false", "spark.checkpoint.dir": sys.argv[1] + "/shared", "spark.sql.shuffle.partitions": "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1"}).getOrCreate()
web_archive.write_archive(spark.read.parquet(sys.argv[1] + "/pages.parquet"), sys.argv[1] + "/archive")
records = web_archive.read_records(spark, sys.argv[1] + "/archive")
print(*sorted(r.type for r in records.collect() if r.type in ("response", "revisit")))
"""


def test_first_archive_of_an_application_without_broadcasts(tmp_path):
    """Tables too large to broadcast join by shuffles, whose plan must find all its columns from the first query on."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    pages = pd.DataFrame({"page_id": range(6), "url": ["u"] * 6, "html": [f"page {k % 4}" for k in range(6)]})
    pages.to_parquet(tmp_path / "pages.parquet")
    done = subprocess.run([sys.executable, "-c", FIRST_ARCHIVE, str(tmp_path)], capture_output=True, text=True, cwd=root,
                          env=os.environ | {"PYTHONPATH": root})
    assert done.stdout.split() == ["response"] * 4 + ["revisit"] * 2, done.stderr[-2000:]
