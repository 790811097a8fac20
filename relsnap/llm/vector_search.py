"""Exact nearest vectors by inner product, with a vector-approximation file.

Every vector is stored a second time, coarsely: each component only as the number of its cell. From the
cells alone follow a least and a greatest possible score of each vector for a query. Only vectors whose
greatest score can still reach the k-th best least score are read exactly, those with the best bounds
first, and the search ends once the k-th exact score is at least every bound that is left.

Scores are integers: components are floor(scale * x), so results are exact and ties are real. Ties go to
the smaller id.

Vectors that are null, empty, or hold null or non-finite components take no part, nor do rows without an
id. Vectors are only compared with queries of the same length. Equal vectors are compared once; of
their ids only the k + 1 smallest can appear in a result. If an id occurs several times, each of its
different vectors counts. An empty table gives an empty result.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from relsnap.session import cut_lineage

#: Cells per component: 2**CELL_BITS.
CELL_BITS = 6
#: Vectors and queries that meet in one task at a time; 64 components take about 4 MB and 2 MB.
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 1024


def _integers(embedding: Column, scale: int) -> Column:
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def _usable(embedding: Column) -> Column:
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return embedding.isNotNull() & (F.size(embedding) > 0) & finite


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """The k vectors with the greatest inner product for each query: query_id, rank, vec_id, score.

    Both tables hold vec_id and embedding. A query is never its own result.
    """
    def prepared(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).select(
            "vec_id", _integers(F.col("embedding"), scale).alias("v"))

    # Spark applies this limit before the shuffle as well, so many copies of a vector don't meet in one task.
    distinct = prepared(vectors).distinct()
    copies = Window.partitionBy("v").orderBy("vec_id")
    distinct = distinct.withColumn("nth", F.row_number().over(copies)).where(F.col("nth") <= k + 1)
    held = cut_lineage(distinct.groupBy("v").agg(F.min("vec_id").alias("first"), F.xxhash64("v").alias("code"), F.sort_array(F.collect_list("vec_id")).alias("ids")))
    asked = cut_lineage(prepared(queries).distinct().withColumnsRenamed({"vec_id": "query_id", "v": "q"}))

    limits = held.agg(F.count(F.lit(1)).alias("n"), F.max(F.array_max(F.transform("v", F.abs))).alias("largest")).first()
    n_queries = asked.count()
    width = max(1, ceil((2 * (limits["largest"] or 0) + 1) / 2**CELL_BITS))
    bounds = cut_lineage(_scan_cells(held, asked, ceil(limits["n"] / BLOCK_VECTORS) or 1, ceil(n_queries / BLOCK_QUERIES) or 1, width, k))

    # All blocks together give the k-th best least score, which rules out more.
    per_query = Window.partitionBy("query_id", "q")
    ordered = bounds.withColumn("visit", F.row_number().over(per_query.orderBy(F.desc("greatest"), "first", "code")))
    first = _exact(ordered.where(F.col("visit") <= k + 1), held)
    certain = first.groupBy("query_id", "q").agg(F.min("score").alias("reached"))
    rest = ordered.where(F.col("visit") > k + 1).join(certain, ["query_id", "q"]).where(F.col("greatest") >= F.col("reached"))
    read = first.unionByName(_exact(rest, held))
    hits = read.select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id != query_id")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    hits = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _exact(pairs: DataFrame, held: DataFrame) -> DataFrame:
    products = F.zip_with("q", "v", lambda a, b: a * b)
    return pairs.select("query_id", "q", "first", "code").join(held, ["first", "code"]).select(
        "query_id", "q", "ids", F.aggregate(products, F.lit(0).cast("long"), lambda s, x: s + x).alias("score"))


def _scan_cells(held: DataFrame, asked: DataFrame, vector_blocks: int, query_blocks: int, width: int, k: int) -> DataFrame:
    """For each query the vectors that may be among its best: query_id, q, first and code
    (which name a vector), greatest (possible score).

    Every block of cells meets every block of queries in a task of its own.
    """
    cells = held.select("first", "code", F.transform("v", lambda x: F.floor(x / width).cast("short")).alias("cells"))
    left = cells.withColumn("vb", F.pmod("code", F.lit(vector_blocks))).withColumn(
        "qb", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))).withColumn("qb", F.col("qb").cast("long"))
    right = asked.withColumn("qb", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks))).withColumn(
        "vb", F.explode(F.sequence(F.lit(0), F.lit(vector_blocks - 1)))).withColumn("vb", F.col("vb").cast("long"))

    def scan(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        sizes = vectors["cells"].map(len).to_numpy()
        for size, same in queries.groupby(queries["q"].map(len)):
            rows = np.flatnonzero(sizes == size)
            if not len(rows):
                continue
            lows = np.stack(vectors["cells"].iloc[rows]).astype(float) * width
            ids, codes = vectors["first"].to_numpy()[rows], vectors["code"].to_numpy()[rows]
            for query_id, q in zip(same["query_id"], same["q"], strict=True):
                q = np.asarray(q, float)
                base = lows @ q
                # A component lies between its cell's lower edge and width - 1 above it.
                greatest = base + np.maximum(q, 0).sum() * (width - 1)
                least = base + np.minimum(q, 0).sum() * (width - 1)
                wanted = min(k + 1, len(rows))
                kth = np.partition(least, len(rows) - wanted)[len(rows) - wanted]
                # Rounding to a double must not hide a vector whose score is large.
                near = np.flatnonzero(greatest + np.abs(greatest) * 1e-12 >= kth)
                found.append(pd.DataFrame({
                    "query_id": query_id, "q": [q.astype(np.int64)] * len(near), "first": ids[near], "code": codes[near], "greatest": greatest[near]}))
        return pd.concat(found) if found else pd.DataFrame(columns=["query_id", "q", "first", "code", "greatest"])

    return left.groupBy("qb", "vb").cogroup(right.groupBy("qb", "vb")).applyInPandas(
        scan, "query_id long, q array<long>, first long, code long, greatest double")
