"""Near-duplicate vectors, compared with those around the same pivots."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitlens.llm.links import with_components
from splitlens.sources.scratch import write_once

#: One pivot for so many vectors of 64 components; longer ones get more.
LEAF_ROWS = 20_000
#: How far a vector looks beyond its own cell, as a share of the distance at which no link can be missed.
REACH = 0.35
#: Cells of more rows than so many pivots stand for are compared in blocks.
BLOCK_CELLS = 5
#: One class in so many, of those that a pivot stands for, tells how large cells are.
COUNTED = 100
TILE = 1024

PLACED = "label int, width int, cell int, low int, high int, block int, home int, cells array<int>, id long, copies long"


def unit_vectors(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision."""
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Lists of equal length as rows."""
    return column.flatten().to_numpy().reshape(len(column), -1) if isinstance(column, pa.Array) else matrix(column.combine_chunks())


def apart(pivots: np.ndarray, cosine: float) -> np.ndarray:
    """Pivots without those that are linked to an earlier one: a dense cluster needs no more than one cell."""
    kept: list[int] = []
    for i, pivot in enumerate(pivots):
        if not (pivots[kept] @ pivot >= cosine).any():
            kept.append(i)
    return pivots[kept]


def nearest_cells(rows: np.ndarray, pivots: np.ndarray, cosine: float, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Each row's own cell, that of its nearest pivot, and a matrix of all cells that it is compared in.

    Linked vectors are at most `sqrt(2 - 2 * cosine)` apart. If they have different cells, one of them is within
    half of that of the border between the two. A row also goes to cells whose border is within `reach` of that half.
    """
    scores = rows @ pivots.T
    home = scores.argmax(axis=1)
    between = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 1e-12))[home]
    near = scores.max(axis=1, keepdims=True) - scores <= between * reach * np.sqrt((1 - cosine) / 2)
    near[np.arange(len(rows)), home] = True
    return home, near


def linked_pairs(rows: np.ndarray, away: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows with at least that cosine, in parts; of rows that are `away`, which come last, no two are paired.

    Single precision decides where its error can't matter, and double precision the rest.
    """
    units = unit_vectors(rows).astype(np.float32)
    slack = (rows.shape[1] + 8) * 2.0**-22
    for a in range(0, len(rows), TILE):
        for b in range(a, len(rows), TILE):
            if away[a] and away[b]:
                continue
            scores = units[a : a + TILE] @ units[b : b + TILE].T
            i, j = np.nonzero(scores >= cosine - slack)
            close = scores[i, j] < cosine + slack
            i, j = i + a, j + b
            linked = (i < j) & ~(away[i] & away[j])
            close &= linked
            linked[close] = (unit_vectors(rows[i[close]]) * unit_vectors(rows[j[close]])).sum(axis=1) >= cosine
            if linked.any():
                yield i[linked], j[linked]


def unite(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give rows that the pairs connect a common root."""
    while len(i):
        a, b = root[i], root[j]
        differ = a != b
        i, j = i[differ], j[differ]
        np.minimum.at(root, np.maximum(a, b)[differ], np.minimum(a, b)[differ])
        while (root[root] != root).any():
            root[:] = root[root]


def compare_cell(table: pa.Table, cosine: float) -> pa.Table:
    """`id`, `links` and `root` of linked rows of a cell or of two of its blocks.

    Two rows are compared in the cells that are one's own and the other's too, and count in the first of them.
    """
    cell, crossing = table["cell"][0].as_py(), table["low"][0] != table["high"][0]
    order = np.argsort(table["home"].to_numpy() != cell, kind="stable")
    home, block, ids, copies = (table[c].to_numpy()[order] for c in ("home", "block", "id", "copies"))
    away = home != cell
    cells = table["cells"].combine_chunks()
    lengths = cells.value_lengths().to_numpy()
    visited = np.full((len(ids), lengths.max()), -1, np.int32)
    visited[np.arange(lengths.max()) < lengths[:, None]] = cells.flatten().to_numpy()
    visited = visited[order]
    links, root = np.zeros(len(ids)), np.arange(len(ids))
    for i, j in linked_pairs(matrix(table["embedding"])[order], away, cosine):
        # Rows at home come first, so only j can be away.
        counts = ~away[j] | (home[j] > cell)
        doubtful = np.flatnonzero(~counts)
        counts[doubtful] = ~(visited[i[doubtful]] == home[j[doubtful], None]).any(axis=1)
        if crossing:
            counts &= block[i] != block[j]
        i, j = i[counts], j[counts]
        links += np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        unite(root, i, j)
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, root, ids)
    found = links > 0
    return pa.table({"id": ids[found], "links": links[found].astype(np.int64), "root": least[root][found]})


def usable(vector: str) -> F.Column:
    """Whether a vector has components, all of them finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93, leaf_rows: int = LEAF_ROWS, reach: float = REACH, seed: int = 5) -> DataFrame:
    """For each row's `vec_id`: `n_links`, `component_id` and `kept`, given `embedding` and `label`.

    Vectors of the same label and length are linked if they meet in a cell and their cosine, in double precision,
    is at least `cosine`. `n_links` counts the others linked directly, `component_id` is the smallest vec_id
    reachable over links, and that vector is `kept`.

    One vector in `leaf_rows` is a pivot. Every vector belongs to the cell of the nearest pivot of its label and is
    also compared in cells that it is close to; see `nearest_cells`. With a `reach` of 1 no link is missed. Labels
    with fewer vectors are one cell, within which all pairs are compared. Equal vectors of a label, told by 128
    bits of hashes, are compared as one. Cells that grow large, as around many near copies, are compared in blocks.

    Vectors that are null, empty, zero or hold null or non-finite components link with nothing, nor
    do those without a label. Rows that share a vec_id are returned each.
    """
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    given = vectors.select("vec_id", F.col("label").cast("int").alias("label"), F.col("embedding").cast("array<float>" if single else "array<double>"))
    good = usable("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    given = given.withColumn("width", F.size("embedding")).withColumns({f"hash{i}": F.when(good, F.xxhash64(F.lit(i), "embedding")) for i in (0, 1)})
    same = ["label", "width", "hash0", "hash1"]
    classes = (
        given.where("hash0 IS NOT NULL")
        .groupBy(*same)
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        .groupBy("id")
        .agg(F.max(F.struct("label", "copies", "width", "hash0", "hash1")).alias("own"))
        .select("id", "own.*")
    )
    classes = write_once(classes, "vector-classes")

    def one_in(rows: int) -> F.Column:
        share = F.ceil(64 * rows / F.greatest(F.lit(64), "width"))
        return F.pmod(F.xxhash64("id", F.lit(seed)), share) == 0

    def with_vectors(chosen: F.Column) -> DataFrame:
        keys = ["id", *same]
        return given.withColumnRenamed("vec_id", "id").where(chosen).join(classes.where(chosen), keys).dropDuplicates(keys)

    pivots: dict[tuple[int, int], np.ndarray] = {}
    found = with_vectors(one_in(leaf_rows)).groupBy("label", "width").agg(F.sort_array(F.collect_list("embedding")).alias("rows"))
    for label, width, rows in found.collect():
        pivots[label, width] = apart(unit_vectors(np.array(rows)), cosine)

    def place(rows: DataFrame, blocks: dict[tuple[int, int, int], int]) -> DataFrame:
        """Rows once for every cell, and for every other block of it, that they are compared in."""
        def of_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kinds = np.column_stack([batch["label"].to_numpy(), batch["width"].to_numpy()])
                for label, width in np.unique(kinds, axis=0).tolist():
                    own = batch.filter(pa.array((kinds == [label, width]).all(axis=1)))
                    home, near = np.zeros(own.num_rows, int), np.ones((own.num_rows, 1), bool)
                    if (label, width) in pivots:
                        home, near = nearest_cells(unit_vectors(matrix(own["embedding"])), pivots[label, width], cosine, reach)
                    row, cell = np.nonzero(near)
                    cells = pa.ListArray.from_arrays(np.r_[0, near.sum(axis=1).cumsum()].astype(np.int32), pa.array(cell, pa.int32()))
                    many = np.array([blocks.get((label, width, c), 1) for c in range(near.shape[1])])[cell]
                    block = ((own["id"].to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(int)[row]) % many
                    other = np.arange(many.sum()) - np.repeat(many.cumsum() - many, many)
                    row, cell, block = (np.repeat(x, many) for x in (row, cell, block))
                    made = [np.full(len(row), label), np.full(len(row), width), cell, np.minimum(block, other), np.maximum(block, other), block, home[row]]
                    own = own.append_column("cells", cells).take(pa.array(row))
                    yield pa.RecordBatch.from_arrays([*[pa.array(x, pa.int32()) for x in made], *[own[c] for c in ("cells", "id", "copies", "embedding")]],
                                                     ["label", "width", "cell", "low", "high", "block", "home", "cells", "id", "copies", "embedding"])
        return rows.select("label", "width", "id", "copies", "embedding").mapInArrow(of_batch, f"{PLACED}, embedding array<{'float' if single else 'double'}>")

    # Few classes are placed to estimate how large the cells are.
    rate = -(-leaf_rows // COUNTED)
    sizes = place(with_vectors(one_in(rate)), {}).groupBy("label", "width", "cell").count() if pivots else None
    blocks = {(r[0], r[1], r[2]): -(-r[3] // (BLOCK_CELLS * COUNTED)) for r in sizes.collect()} if pivots else {}
    met = place(with_vectors(F.lit(True)), blocks).groupBy("label", "width", "cell", "low", "high")
    links = met.applyInArrow(lambda table: compare_cell(table, cosine), "id long, links long, root long")

    linked = with_components(classes, links).select(*same, F.col("links").alias("n_links"), F.col("component").alias("component_id"))
    return given.drop("embedding").join(linked, same, "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )
