"""Links between similar rows that share a group key, counted without listing the pairs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitlens.sources.scratch import write_once

#: Rows of a block. Two blocks meet in one task at most, however large their group is.
BLOCK_ROWS = 512


def count_links(
    rows: DataFrame,
    payloads: Callable[[DataFrame], DataFrame],
    similar: Callable[[list], np.ndarray],
    places: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """`id`, `links` and `root` of rows that are similar to another row with a common key.

    `rows` holds `id` (long, unique), `copies` (how many rows it stands for) and `keys` (array of
    long). `payloads` gets the ids that matter and returns `id` and `payload` for them; `similar` gets
    a list of payloads and returns the matrix of which pairs are linked. Per row there may be several
    results: the sum of `links` is the number of linked rows, copies included, and the pairs
    (`id`, `root`) connect what is linked.

    A group larger than a block is cut into blocks, and each pair of blocks is compared by a task of its
    own: no task holds a whole group. A pair of rows counts only under the smallest key that both
    have. If all rows have keys at the same `places`, groups whose pairs all count elsewhere are left
    out before payloads are fetched.
    """
    spread = rows.select("id", "copies", "keys", F.explode("keys").alias("key"))
    groups = spread.groupBy("key").agg(
        F.count("*").alias("n"),
        *[F.min(F.col("keys")[i]).alias(f"low{i}") for i in range(places)],
        *[F.max(F.col("keys")[i]).alias(f"high{i}") for i in range(places)],
    )
    elsewhere = F.lit(False)
    for i in range(places):
        elsewhere |= (F.col(f"low{i}") == F.col(f"high{i}")) & (F.col(f"low{i}") < F.col("key"))
    groups = groups.where((F.col("n") > 1) & ~elsewhere).select("key", "n")
    members = write_once(spread.join(groups, "key"), "group-members")

    blocks = F.ceil(F.col("n") / block_rows).cast("int")
    block = F.pmod(F.xxhash64("id"), blocks).cast("int")
    met = (
        members.join(payloads(members.select("id").distinct()), "id")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        linked = similar(group["payload"].tolist())
        np.fill_diagonal(linked, False)
        side = group["block"].to_numpy()
        if group["low"].iat[0] != group["high"].iat[0]:
            linked &= side[:, None] != side[None, :]
        if linked.any():
            linked &= ~met_before(group["keys"].tolist(), group["key"].iat[0])
        ids = group["id"].to_numpy()
        found = pd.DataFrame({"id": ids, "links": linked @ group["copies"].to_numpy(), "root": roots(linked, ids)})
        return found[found["links"] > 0]

    return met.groupBy("key", "low", "high").applyInPandas(compare, "id long, links long, root long")


def met_before(keys: list[np.ndarray], key: int) -> np.ndarray:
    """Which pairs of rows share a key smaller than `key`."""
    lengths = [len(x) for x in keys]
    flat, row = np.concatenate(keys), np.repeat(np.arange(len(keys), dtype=np.int32), lengths)
    smaller = flat < key
    return shared(flat[smaller], row[smaller], len(keys)) > 0


def shared(values: np.ndarray, row: np.ndarray, n: int, width: int = 4096, slice_values: int = 1 << 19) -> np.ndarray:
    """How many values each pair of `n` rows has in common; a row holds a value at most once.

    Values are taken in slices by their remainder and then in columns, which bounds the memory.
    """
    total = np.zeros((n, n), np.float32)
    slices = len(values) // slice_values + 1
    for remainder in range(slices):
        mine = values % slices == remainder if slices > 1 else slice(None)
        own, own_row = values[mine], row[mine]
        _, column, count = np.unique(own, return_inverse=True, return_counts=True)
        number = np.cumsum(count > 1) - 1
        common = count[column] > 1
        own_row, column = own_row[common], number[column[common]]
        for at in range(0, int(column.max(initial=-1)) + 1, width):
            here = (column >= at) & (column < at + width)
            has = np.zeros((n, width), np.float32)
            has[own_row[here], column[here] - at] = 1
            total += has @ has.T
    return total


def roots(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches within the group."""
    found = ids.copy()
    highest = np.iinfo(ids.dtype).max
    while True:
        lower = np.minimum(found, np.where(linked, found[None, :], highest).min(axis=1))
        if (lower == found).all():
            return found
        found = lower


def components(pairs: DataFrame) -> DataFrame:
    """`id` and `component`, the smallest id reachable, for all ids of the pairs (`id`, `root`).

    Each round points every node at the smallest neighbour it or its neighbours know (large star,
    then small star), until nothing changes; the number of rounds grows with the logarithm of the
    longest chain. Edges are written to the shared folder between rounds. Hubs are only minimised and
    joined, never gathered.
    """
    edges = pairs.where("id <> root").select(F.greatest("id", "root").alias("a"), F.least("id", "root").alias("b"))
    edges, state = write_once(edges.distinct(), "edges"), None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = write_once(small.unionAll(lowest.select("a", F.col("m").alias("b"))).distinct(), "edges")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            roots_too = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(roots_too)
        state = now


def with_components(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Adds `links` and `component` to rows with `id` and `copies`, given what count_links found."""
    found = write_once(found, "links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    return (
        rows.join(links, "id", "left")
        .join(components(found.select("id", "root")), "id", "left")
        .withColumn("links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        .withColumn("component", F.coalesce("component", "id"))
    )
