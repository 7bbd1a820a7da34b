"""Exact search for the largest inner products: vectors bucketed by length, pruned, then verified."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitlens.sources.scratch import write_once

BUCKET_ROWS = 10_000
QUERY_ROWS = 2_000
#: Longest vectors that every query is tried on first, for a score that its results must reach.
TRIAL_ROWS = 2_000
#: From this cosine on, partial products over some coordinates rule out more than lengths do.
STEEP_COSINE = 0.3


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids."""
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def survivors(query: np.ndarray, floor: np.ndarray, bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each query, the vectors of a bucket that can score `floor` or more; the longest come first.

    The local threshold is the cosine that the bucket's longest vector needs for that. If it is low or
    the query has none yet, vectors that are too short at any angle go. If it is steep, the product
    over the coordinates with most weight in the bucket is taken first; what the others can add is at
    most the product of the lengths that are left.
    """
    lengths, own = np.linalg.norm(bucket, axis=1), np.linalg.norm(query, axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        local = np.where(own > 0, floor / (own * lengths[0]), -np.inf) if lengths[0] else np.full(len(own), -np.inf)
        needed = np.where((floor > 0) & (own > 0), floor / own, 0) * (1 - 1e-12)
    steep = np.flatnonzero(local >= STEEP_COSINE)
    for i in np.flatnonzero(local < STEEP_COSINE):
        yield int(i), np.arange(np.searchsorted(-lengths, -needed[i], side="right"))
    if len(steep):
        order = np.argsort(-(bucket**2).sum(axis=0), kind="stable")
        first, rest = order[: len(order) // 2], order[len(order) // 2 :]
        most = query[steep][:, first] @ bucket[:, first].T
        most += np.outer(np.linalg.norm(query[steep][:, rest], axis=1), np.linalg.norm(bucket[:, rest], axis=1))
        for i, row in zip(steep, most, strict=True):
            yield int(i), np.flatnonzero(row >= floor[i] * (1 - 1e-12) - 1e-6)


def top_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """For each query its k highest inner products: `query_id`, `rank`, `vec_id`, `score`.

    `vectors` holds `vec_id` and `vector`, an array of whole numbers (long) whose products stay below
    2^53. Queries are the rows that `is_query` picks; candidates are all rows but those with the
    query's own vec_id. Ties go to the smaller vec_id. Queries with fewer candidates get them all.

    Vectors are sorted by length into buckets. Each query is tried on the longest ones, which gives a
    score that its k-th result reaches at least; buckets too short for it are passed over. Queries that need
    vectors of about the same length form a block, and a bucket goes only to the blocks that ask for it. A task
    compares one block of queries with one bucket and keeps k results of each query.

    Rows without a vec_id or vector take no part. Vectors with different numbers of components have no
    product: each number is searched on its own.
    """
    rows = vectors.where("vec_id is not null and vector is not null").withColumn("is_query", F.coalesce(is_query, F.lit(False)))
    square = F.aggregate("vector", F.lit(0).cast("long"), lambda a, x: a + x * x)
    rows = write_once(rows.select("vec_id", "vector", "is_query", square.alias("square")), "products")
    n, sizes = rows.agg(F.count("*"), F.sort_array(F.collect_set(F.size("vector")))).first()
    if len(sizes) > 1:
        own = [top_products(rows.where(F.size("vector") == size), F.col("is_query"), k) for size in sizes]
        return reduce(DataFrame.unionAll, own)
    ranged = rows.repartitionByRange(max(1, round(n / BUCKET_ROWS)), F.desc("square"), "vec_id").withColumn("bucket", F.spark_partition_id())
    ranged = write_once(ranged, "length-buckets")
    trial = [(x["vec_id"], x["vector"]) for x in rows.orderBy(F.desc("square"), "vec_id").limit(TRIAL_ROWS).collect()]
    trial_ids = np.array([x[0] for x in trial], np.int64)
    trial_vectors = np.array([x[1] for x in trial], np.float64)

    def try_first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = np.stack(batch["vector"].to_list()).astype(np.float64) @ trial_vectors.T
            scores[batch["vec_id"].to_numpy()[:, None] == trial_ids[None, :]] = -np.inf
            floor = np.partition(scores, -k, axis=1)[:, -k] if len(trial_ids) >= k else np.full(len(batch), -np.inf)
            yield batch.assign(floor=floor)

    queries = ranged.where("is_query").select("vec_id", "vector", "square").mapInPandas(
        try_first, "vec_id long, vector array<long>, square long, floor double"
    )
    # Two levels per doubling of the length that results must have; queries without one share a level.
    level = F.floor(2 * F.log2(F.when(F.col("floor") > 0, F.col("floor") / F.sqrt("square"))))
    queries = write_once(queries.withColumn("level", F.coalesce(level, F.lit(-(1 << 20)))), "queries")
    parts = queries.groupBy("level").agg(F.ceil(F.count("*") / QUERY_ROWS).alias("parts"))
    queries = queries.join(parts, "level").withColumn("block", F.xxhash64("level", F.pmod(F.xxhash64("vec_id"), "parts")))
    longest = ranged.groupBy("bucket").agg(F.max("square").alias("longest"))
    all_buckets = F.broadcast(longest.agg(F.collect_list(F.struct("bucket", "longest")).alias("buckets")))
    reachable = F.filter(
        "buckets", lambda b: (F.col("floor") <= 0) | (F.sqrt("square") * F.sqrt(b["longest"]) >= F.col("floor") * (1 - 1e-12))
    )
    asked = queries.join(all_buckets).select("vec_id", "vector", "floor", "block", F.explode(reachable["bucket"]).alias("bucket"))
    asked = write_once(asked, "asked")
    meetings = asked.groupBy("bucket", F.col("block").alias("asking")).count()
    offered = ranged.join(meetings, "bucket").select("vec_id", "vector", "bucket", F.col("asking").alias("block"))

    def search(asked: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or offered.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        bucket = np.stack(offered["vector"].to_list()).astype(np.float64)
        order = np.argsort(-(bucket**2).sum(axis=1), kind="stable")
        bucket, ids = bucket[order], offered["vec_id"].to_numpy()[order]
        query, own, floor = np.stack(asked["vector"].to_list()).astype(np.float64), asked["vec_id"].to_numpy(), asked["floor"].to_numpy()
        found = []
        for i, places in survivors(query, floor, bucket):
            places = places[ids[places] != own[i]]
            scores = bucket[places] @ query[i]
            reached = scores >= floor[i]
            places, scores = places[reached], scores[reached]
            top = best(scores, ids[places], k)
            found.append(pd.DataFrame({"query_id": own[i], "vec_id": ids[places[top]], "score": scores[top].astype(np.int64)}))
        return pd.concat(found)

    found = (
        asked.groupBy("bucket", "block")
        .cogroup(offered.groupBy("bucket", "block"))
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def scaled_floor(vector: str, scale: int = 64) -> Column:
    """Components x as floor(scale * x), computed in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
