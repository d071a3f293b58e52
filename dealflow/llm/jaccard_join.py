"""Groups of documents whose word shingles overlap by a given share, found without comparing all pairs.

Two similar sets must share tokens near the front under every global token
order.  Three orders filter here:

1. by hash: each document keeps its first ``HEAD`` shingles.  Documents whose
   kept shingles mostly occur nowhere else cannot have a partner and drop out.
2. by rarity: of the whole sets of the rest, only the rarest few shingles of
   each document open a candidate, so phrases that many documents share open
   none.
3. by hash from the other end: candidates must also share one of their last
   ``TAIL`` shingles.

What passes all three is verified on the whole sets.  Each shingle's documents
are first compared with the most typical one among them and joined up; only
documents still apart are then compared with the rest, and only where their
sizes and their unique shingles leave room for a link.  So a group of n copies
costs about n comparisons, and no group is ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.llm.tables import staged
from dealflow.llm.word_arrays import byte_values, even_slices, scramble, windows, word_hashes

HEAD, TAIL = 64, 32
#: Of HEAD random shingles of a large set, a partner at 0.8 shares fewer than this with a chance below 1e-15.
SURE = 19


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text under ``size`` words is one shingle."""
    hashes, n = word_hashes(texts, byte_values(fold_case=True))
    runs = windows(hashes, size)
    for end, words in zip(np.cumsum(n).tolist(), n.tolist()):
        if words >= size:
            yield np.unique(runs[end - words:end - size + 1].view(np.int64))
        elif words:
            yield scramble(windows(hashes[end - words:end], words)).view(np.int64)
        else:
            yield np.zeros(0, np.int64)


def _lists(sets: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*sets, np.zeros(0, np.int64)])))


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in even_slices(batch, "text"):
            sets = list(shingle_sets(part.column("text")))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 _lists([s[:HEAD] for s in sets]), _lists([s[-TAIL:] for s in sets])],
                ["id", "n", "same", "head", "tail"])


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in even_slices(batch, "text"):
            yield pa.RecordBatch.from_arrays([part.column("id"), _lists(list(shingle_sets(part.column("text"))))],
                                             ["id", "shingles"])


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (one node of its component) for every node of the links ``a``, ``b``.

    Each round every node moves to the neighbour with most neighbours (or
    stays, if it has more), so a star falls together at once; a hash that
    differs by round breaks ties, so chains shrink by a fixed share.  No node
    gathers its neighbours in one task.
    """
    edges = staged(links.select("a", "b").where("a <> b").distinct(), "links")
    roots, number = None, 0
    while roots is None or not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ranks = both.groupBy(F.col("a").alias("b")).agg(F.count("*").alias("links")).select("b", F.struct(
            F.col("links"), F.xxhash64(F.lit(number), "b").alias("hash"), F.col("b").alias("to")).alias("rank"))
        near = both.join(ranks, "b").select(F.col("a").alias("node"), "rank").unionByName(
            ranks.select(F.col("b").alias("node"), "rank"))
        moves = staged(near.groupBy("node").agg(F.max("rank")["to"].alias("root")), "moves")
        if roots is None:
            roots = moves
        else:
            next_ = moves.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = staged(roots.join(next_, "root", "left").select("node", F.coalesce("next", "root").alias("root")),
                           "roots")
        a, b = (moves.select(F.col("node").alias(c), F.col("root").alias(f"to_{c}")) for c in "ab")
        edges = staged(edges.join(a, "a").join(b, "b").where("to_a <> to_b")
                       .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(),
                       "links")
        number += 1
    return roots


def similar_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """Per row: ``id_col``, ``n_shingles``, ``component_id``.

    Documents are linked when 100 times their common five-word shingles are at
    least ``percent`` (80 or more) times all shingles of both;
    ``component_id`` is the smallest id reachable over links.  Texts without
    words link with nothing, and each keeps its own id.  Only ASCII case and
    white space are ignored.  Rows that share an id count as one document.
    """
    if percent < 80:
        raise ValueError("the filters are built for 80 percent or more")
    rows = df.select(df[id_col].alias("id"), df[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    profiles = staged(rows.mapInArrow(_profiles, f"id {kind}, n long, same binary, head array<long>, tail array<long>"),
                      "profiles")
    # Documents with equal sets are one node, named by their smallest id.
    nodes = staged(profiles.where("n > 0").groupBy("same").agg(
        F.min("id").alias("node"), F.first("n").alias("n"), F.first("head").alias("head"), F.first("tail").alias("tail")),
        "nodes")
    sets = staged(rows.join(_with_partners(nodes), "id", "left_semi")
                  .mapInArrow(_whole_sets, f"id {kind}, shingles array<long>"), "shingles")
    openers = staged(_openers(sets), "openers")
    typical = openers.groupBy("token").agg(F.min(F.struct("before", "node", "n")).alias("t"), F.count("*").alias("docs"))
    stars = (openers.join(typical.where("docs > 1"), "token").where("node <> t.node")
             .where(_may_link("n", "before", "t.n", "t.before"))
             .select(F.col("node").alias("a"), F.col("t.node").alias("b")).distinct())
    links = staged(_verified(stars, nodes, sets, percent), "links")
    links = links.unionByName(_verified(_apart(openers, components(links)), nodes, sets, percent))
    found = components(links)
    smallest = found.groupBy("root").agg(F.min("node").alias("component_id"))
    named = found.join(smallest, "root").select("node", "component_id")
    groups = nodes.join(named, "node", "left").select("same", F.coalesce("component_id", "node").alias("component_id"))
    return (profiles.join(groups.groupBy("same").agg(F.min("component_id").alias("component_id")), "same", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))


def _with_partners(nodes: DataFrame) -> DataFrame:
    """The ``id`` of each node whose first shingles occur elsewhere as often as a partner would need."""
    n, kept = F.col("n"), F.least("n", F.lit(HEAD))
    # A partner lacks at most a fifth of them; the list of a larger partner may end earlier.
    must = F.least(kept - F.floor(n / 5), F.when(5 * n > 4 * HEAD, HEAD - F.floor(n / 4)).otherwise(kept))
    posts = nodes.select("node", F.greatest(must, F.least(F.lit(SURE), kept - F.floor(kept / 5))).alias("must"),
                         F.explode("head").alias("token"))
    often = posts.groupBy("token").agg(F.count("*").alias("docs")).where("docs > 1").select("token")
    return (posts.join(often, "token").groupBy("node").agg(F.count("*").alias("shared"), F.min("must").alias("must"))
            .where("shared >= must").select(F.col("node").alias("id")))


def _openers(sets: DataFrame) -> DataFrame:
    """The rarest shared shingles of each set: ``token``, ``node``, size ``n``, and how many rarer ones come ``before``."""
    posts = sets.select(F.col("id").alias("node"), F.size("shingles").alias("n"), F.explode("shingles").alias("token"))
    often = posts.groupBy("token").agg(F.count("*").alias("docs")).where("docs > 1")
    shared = posts.join(often, "token").groupBy("node", "n").agg(
        F.array_sort(F.collect_list(F.struct("docs", "token"))).alias("shared"))
    unique = F.greatest(F.col("n") - F.size("shared"), F.lit(0))
    # A partner lacks at most a fifth of the set, the unique shingles first of all.
    spare = (F.floor(F.col("n") / 5) - F.col("unique") + 1).cast("int")
    return (shared.withColumn("unique", unique).where(spare > 0)
            .select("node", "n", "unique", F.posexplode(F.slice("shared", F.lit(1), spare)))
            .select(F.col("col.token").alias("token"), "node", "n", (F.col("unique") + F.col("pos")).alias("before")))


def _may_link(n_a: str, before_a: str, n_b: str, before_b: str) -> Column:
    """Whether sets of these sizes can overlap by 80 percent if this is their first common shingle by rarity.

    Each then lacks all that come before it in the other's order.
    """
    n_a, before_a, n_b, before_b = map(F.col, (n_a, before_a, n_b, before_b))
    return (9 * before_a <= 5 * n_a - 4 * n_b) & (9 * before_b <= 5 * n_b - 4 * n_a)


def _apart(openers: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs that share an opener but no component: documents outside a shingle's largest component, with the rest."""
    placed = staged(openers.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "placed")
    parts = placed.groupBy("token", "root").agg(F.count("*").alias("docs"))
    mixed = (parts.groupBy("token").agg(F.max(F.struct("docs", "root"))["root"].alias("largest"),
                                        F.count("*").alias("parts")).where("parts > 1"))
    open_ = placed.join(mixed, "token")
    side = lambda df, c: df.select("token", *[F.col(x).alias(f"{x}_{c}") for x in ("node", "root", "n", "before")])
    return (side(open_.where("root <> largest"), "a").join(side(open_, "b"), "token")
            .where(F.col("root_a") != F.col("root_b")).where(_may_link("n_a", "before_a", "n_b", "before_b"))
            .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct())


def _verified(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole sets are similar enough, after the cheap filters."""
    side = lambda c: nodes.select(F.col("node").alias(c), F.col("n").alias(f"n_{c}"), F.col("tail").alias(f"tail_{c}"))
    likely = (pairs.join(side("a"), "a").join(side("b"), "b")
              .where((100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
                     & F.arrays_overlap("tail_a", "tail_b")).select("a", "b"))
    whole = lambda c: sets.select(F.col("id").alias(c), F.col("shingles").alias(f"set_{c}"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (likely.join(whole("a"), "a").join(whole("b"), "b")
            .where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b").distinct())


def drop_similar(df: DataFrame, id_col: str = "doc_id", **search) -> DataFrame:
    """``df`` with one document of each group: the one with the smallest id."""
    extra = (similar_groups(df, id_col, **search).where(F.col("component_id") != F.col(id_col))
             .select(F.col(id_col).alias("_extra")))
    return df.join(extra, df[id_col] == extra["_extra"], "left_anti")
