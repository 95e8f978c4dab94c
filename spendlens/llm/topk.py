"""Exact top-k search by inner product over an impact-ordered index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors and queries that one task holds at a time.
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 4_096
SCALE = 256.0


def top_in_block(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple]:
    """Each query's number, the positions of its ``k`` best vectors and their scores, best first.

    ``vectors`` are in order of their ids, which settles ties; ``own`` holds,
    for each query, the range of positions that are its own.  The index holds a vector's components in
    segments by size, [2^j, 2^(j+1)), the largest first.  One segment at a time
    is added to the scores of all queries still open.  What later segments can
    add is at most the product of the norms of the query and of the vector's
    remaining components; a query is closed once fewer than a quarter of a
    percent of the vectors, or the ``k`` best alone, can still be among its
    best, and those are scored in full.
    """
    size = np.abs(vectors)
    top = int(np.log2(max(size.max(initial=0), 1)))
    scores = np.zeros((len(queries), len(vectors)))
    length = np.sqrt((queries ** 2).sum(1))
    open_ = np.arange(len(queries))
    enough = max(4 * k, len(vectors) // 400)
    for j in range(top, -1, -1):
        segment = np.where(size >= 2 ** j, np.where(size < 2 ** (j + 1), vectors, 0), 0)
        scores[open_] += queries[open_] @ segment.T
        if j > 3:  # the rest is still too long for any query to close
            continue
        rest = np.sqrt((np.where(size < 2 ** j, vectors, 0) ** 2).sum(1))
        still = []
        for q in open_:
            could = length[q] * rest + 1e-6
            low, high = scores[q] - could, scores[q] + could
            low[slice(*own[q])] = high[slice(*own[q])] = -np.inf
            floor = np.partition(low, -k)[-k] if len(low) > k else -np.inf
            members = np.flatnonzero((high >= floor) & (high > -np.inf))
            if j and len(members) > enough:
                still.append(q)
                continue
            exact = vectors[members] @ queries[q]
            best = np.lexsort((members, -exact))[:k]
            yield q, members[best], exact[best]
        open_ = np.array(still, int)
        if not len(open_):
            return


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` best vectors of every query, by integer inner product.

    ``vectors`` has ``vec_id`` and ``embedding``; every row but the query's own
    id is a candidate.  A component x counts as floor(256 x).  Ties go to the
    smaller ``vec_id``.  Vectors that are null or hold null or non-finite
    components take no part; of vectors with different lengths, the shorter is
    filled up with zeros.  Scores are exact up to 2^53.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``.  Repeated rows count once.

    Queries and candidates are dealt to the cells of a grid whose blocks have a
    fixed size, so a task's memory does not depend on the input.
    """
    usable = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (
        F.abs(x) < float("inf")))
    whole = vectors.where(usable).select("vec_id", F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("v"), is_query.alias("asks"))
    # Before the cells cut to their best, or repeated rows would take the places of others.
    whole = whole.groupBy("vec_id", "v").agg(F.bool_or("asks").alias("asks")).withColumn(
        "key", F.xxhash64("vec_id", "v"))
    total = whole.agg(F.count("*").alias("n"), F.count_if("asks").alias("asks")).first()
    rows, cols = -(-total["asks"] // BLOCK_QUERIES) or 1, -(-total["n"] // BLOCK_VECTORS) or 1
    block = lambda n: F.pmod("key", F.lit(n)).cast("int")
    asked = whole.where("asks").select(F.lit(True).alias("asks"), "vec_id", "v", "key", block(rows).alias("r"),
                                       F.explode(F.sequence(F.lit(0), F.lit(cols - 1))).alias("c"))
    given = whole.select(F.lit(False).alias("asks"), "vec_id", "v", "key",
                         F.explode(F.sequence(F.lit(0), F.lit(rows - 1))).alias("r"), block(cols).alias("c"))

    def search(table: pa.Table) -> pa.Table:
        lists = table["v"].combine_chunks()
        lengths = np.diff(lists.offsets.to_numpy())
        flat = np.zeros((len(table), lengths.max(initial=1)))
        flat[np.arange(flat.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
        ids, asks = table["vec_id"].to_numpy(), table["asks"].to_numpy(zero_copy_only=False).astype(bool)
        order = np.flatnonzero(~asks)[np.argsort(ids[~asks], kind="stable")]
        known, keys, questions = ids[order], table["key"].to_numpy()[order], np.flatnonzero(asks)
        out = []
        for at in range(0, len(questions), 256):
            part = questions[at:at + 256]
            own = np.stack([np.searchsorted(known, ids[part], side) for side in ("left", "right")], 1)
            for q, members, exact in top_in_block(flat[part], flat[order], own, k):
                out += [(ids[part[q]], known[m], int(s), keys[m]) for m, s in zip(members, exact)]
        columns = list(zip(*out)) or [[], [], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score", "key"])

    cells = asked.union(given).groupBy("r", "c")
    found = cells.applyInArrow(search, "query_id bigint, vec_id bigint, score bigint, key bigint").distinct()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
