"""Web pages to WARC archives and back.

A capture is three records: the request, the response (or, for a payload that
another capture already stores, a revisit) and a metadata record with the
page's id.  Request and metadata name the capture they belong to in
``WARC-Concurrent-To``; reading joins the three again into one nested row.
Files are written and read by Spark's text source, so they can lie in any store
that Spark reaches and no archive is held in memory.  Archives of other writers
can be read too: the source cuts them wherever a record might start, and the
stated length of each record tells which of the pieces belong together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from dealflow.llm.tables import staged
from dealflow.session import ship_package

VERSION, BREAK = "WARC/1.1\r\n", "\r\n"
DATE = "2000-01-01T00:00:00Z"
MARK = b"WARC/1."
RECORD_START = re.compile(rb"[0-9]\r?\n")
BLANK_LINE = re.compile(rb"\r?\n\r?\n")
FIELD = re.compile(r"^([^\s:]+):[ \t]*(.*?)[ \t\r]*$", re.M)
CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n")
RECORD = StructType([*[StructField(n, StringType()) for n in ("type", "record_id", "concurrent_to", "refers_to", "uri", "digest")],
                     StructField("payload", BinaryType()), StructField("payload_length", LongType()),
                     StructField("page_id", StringType())])


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of a text or binary column in upper-case base32."""
    digest = F.sha1(data.cast("binary"))
    # Ten hex digits are 40 bits, eight letters; ``conv`` writes base 32 with the digits 0 to V.
    groups = [F.lpad(F.conv(F.substring(digest, 10 * k + 1, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(kind: str, *parts: Column) -> Column:
    name = F.md5(F.concat_ws(":", F.lit(kind), *[p.cast("string") for p in parts]).cast("binary"))
    uuid = F.regexp_replace(name, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    return F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">"))


def _record(fields: dict[str, Column], block: Column) -> Column:
    """One record without its very last line feed, which the text writer adds; null fields are left out."""
    head = [F.concat(F.lit(f"{name}: "), value, F.lit(BREAK)) for name, value in fields.items()]
    size = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.lit(VERSION), *[F.coalesce(h, F.lit("")) for h in head], size, F.lit(BREAK * 2), block,
                    F.lit("\r\n\r"))


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  revisit_bytes: int = 0) -> None:
    """Write a capture for every row of ``pages`` to gzipped archives in the new folder ``path``.

    Of equal payloads of at least ``revisit_bytes`` bytes, the one with the
    largest id is stored and the others refer to it.  A null page has an empty
    payload; line breaks in an address become blanks; repeated rows are one
    capture.
    """
    page = pages.select(pages[id_col].alias("id"), F.coalesce(pages[html_col], F.lit("")).alias("html"),
                        F.translate(F.coalesce(pages[url_col], F.lit("")), "\r\n", "  ").alias("url"))
    page = page.withColumn("digest", base32_sha1(F.col("html")))
    keys = staged(page.where(F.octet_length("html") >= revisit_bytes).select("id", F.col("digest").alias("same")), "payloads")
    kept = keys.groupBy("same").agg(F.max("id").alias("kept"), F.count("*").alias("times")).where("times > 1")
    again = (keys.join(kept, "same").where("id <> kept")
             .select(F.col("id").alias("again"), "same", "kept").distinct())
    page = page.join(again, (F.col("id") == F.col("again")) & (F.col("digest") == F.col("same")), "left")
    capture = _record_id("capture", F.col("id"), F.col("digest"))
    revisit = F.col("kept").isNotNull()
    shared = {"WARC-Date": F.lit(DATE), "WARC-Target-URI": F.concat(F.lit("<"), F.col("url"), F.lit(">"))}
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nX-Payload-Length: "),
                      F.octet_length("html").cast("string"), F.lit(BREAK * 2), F.when(revisit, "").otherwise(F.col("html")))
    records = F.array(
        _record({"WARC-Type": F.lit("request"), "WARC-Record-ID": _record_id("request", F.col("id"), F.col("digest")),
                 "WARC-Concurrent-To": capture, **shared, "Content-Type": F.lit("application/http;msgtype=request")},
                F.concat(F.lit("GET "), F.col("url"), F.lit(" HTTP/1.1\r\n\r\n"))),
        _record({"WARC-Type": F.when(revisit, "revisit").otherwise("response"), "WARC-Record-ID": capture,
                 "WARC-Refers-To": F.when(revisit, _record_id("capture", F.col("kept"), F.col("digest"))), **shared,
                 "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
                 "Content-Type": F.lit("application/http;msgtype=response")}, answer),
        _record({"WARC-Type": F.lit("metadata"), "WARC-Record-ID": _record_id("metadata", F.col("id"), F.col("digest")),
                 "WARC-Concurrent-To": capture, **shared, "Content-Type": F.lit("application/warc-fields")},
                F.concat(F.lit("pageId: "), F.col("id").cast("string"), F.lit(BREAK))))
    page.select(F.explode(records)).write.option("zlib.compress.level", "BEST_SPEED").text(
        path, compression="gzip", lineSep="\n")


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name, the first of each; folded lines are joined."""
    lines = re.sub(r"\r?\n[ \t]+", " ", head.decode("utf-8", "replace"))
    return {name.lower(): value for name, value in reversed(FIELD.findall(lines))}


def _parted(data: bytes) -> tuple[bytes, bytes]:
    """What stands before and after the first blank line."""
    blank = BLANK_LINE.search(data)
    return (data[:blank.start()], data[blank.end():]) if blank else (data, b"")


def unchunked(body: bytes) -> bytes:
    """A chunked body without its chunk marks; one that has none, whatever its header says, stays as it is."""
    parts, at = [], 0
    while size := CHUNK_SIZE.match(body, at):
        n, start = int(size[1], 16), size.end()
        at = start + n + 2
        if n and len(body) >= at and body[at - 2:at] != b"\r\n":
            break
        parts.append(body[start:start + n])
        if not n:
            break
    return b"".join(parts) if parts else body


def _record_row(head: bytes, block: bytes) -> tuple:
    """The values of ``RECORD`` for one record."""
    field = _fields(head)
    kind, payload, length, page = field.get("warc-type"), None, None, None
    if kind in ("response", "revisit") and field.get("content-type", "").startswith("application/http"):
        http_head, body = _parted(block)
        http = _fields(http_head)
        if kind == "response":
            payload = unchunked(body) if "chunked" in http.get("transfer-encoding", "").lower() else body
        elif http.get("x-payload-length", "").isdecimal():
            length = int(http["x-payload-length"])
    elif kind in ("response", "resource", "conversion"):
        payload = block
    elif kind == "metadata":
        page = _fields(block).get("pageid")
    uri = field.get("warc-target-uri", "").removeprefix("<").removesuffix(">")
    return (kind, field.get("warc-record-id"), field.get("warc-concurrent-to"), field.get("warc-refers-to"), uri or None,
            field.get("warc-payload-digest", "").rpartition(":")[2] or None, payload,
            length if payload is None else len(payload), page)


def whole_records(pieces: Iterator[tuple[int, bytes]]) -> Iterator[tuple[bytes, bytes]]:
    """Head and block of each record, from the pieces (file, bytes after a mark) of archives cut at ``MARK``.

    A record goes on over further pieces of its file until it has its stated
    length.  One that its file cuts short comes with what is there.
    """
    held, file, start, need = bytearray(), None, 0, None

    def done() -> Iterator[tuple[bytes, bytes]]:
        if need is not None:
            yield bytes(held[:start]), bytes(held[start:need])

    for where, piece in pieces:
        if where != file or not held:
            yield from done()
            file, need, held = where, None, bytearray(piece if RECORD_START.match(piece) else b"")
            seen = 0
        else:
            seen = max(0, len(held) - 3)
            held += MARK + piece
        if need is None and (blank := BLANK_LINE.search(held, seen)):
            start = blank.end()
            size = _fields(bytes(held[:start])).get("content-length", "")
            need = start + int(size) if size.isdecimal() else len(held)
        if need is not None and len(held) >= need:
            yield from done()
            held, need = bytearray(), None
    yield from done()


def _read_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema, rows, size = to_arrow_schema(RECORD), [], 0
    pieces = ((file.as_py(), piece.as_py()) for batch in batches for file, piece in zip(*batch.columns))
    for head, block in whole_records(pieces):
        rows.append(_record_row(head, block))
        size += len(block) + 1000
        if size > 4_000_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives in ``path``: type, ids, address, digest, payload and its length, and page id.

    Reads WARC 1.0 and 1.1.  The payload is the body of an HTTP response, without
    chunk marks, or all that another record stores; requests, revisits and
    metadata have none.  Archives should be gzipped, as is usual: a plain file of
    more than ``spark.sql.files.maxPartitionBytes`` is read in several parts, and
    a record that quotes the start of another one may be cut where they meet.
    """
    ship_package(spark)
    pieces = spark.read.text(path, lineSep=MARK.decode()).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece"))
    return pieces.mapInArrow(_read_pieces, RECORD)


def transactions(records: DataFrame) -> DataFrame:
    """One row per capture: its ``response`` or revisit record, ``request`` and ``metadata``, each a struct.

    Records meet on the id of the capture that ``WARC-Concurrent-To`` names, in
    one pass over the archives.  A capture without a request or metadata record
    has null there; of several, or of repeated captures, one stays.
    """
    def one(kinds: tuple, *fields: str) -> Column:
        return F.min(F.when(F.col("type").isin(*kinds), F.struct("record_id", *fields)))

    return (records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id"))
            .agg(one(("response", "revisit"), "type", "refers_to", "uri", "digest", "payload_length", "payload").alias("response"),
                 one(("request",), "uri").alias("request"), one(("metadata",), "page_id").alias("metadata"))
            .where("response IS NOT NULL"))
