"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitlens.sources.scratch import write_once

#: Offsets are multiples of this, so that sums with ranks stay exact in double precision.
OFFSET_STEPS = 1 << 16


def word_count(text: str = "text") -> Column:
    """Words of a text: runs of characters other than space, tab and line breaks. A null text has 0."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Adds each source's `target`: what the mix should take of it.

    `totals` has a row per source with `source` and `source_size`. Sources in code point order, null
    last, take the weights in turn. They share `share` times all sizes by weight; a target stops at
    `most` times its source's size, and the others share the excess by weight.

    A target is the lesser of its cap and weight x level. Taken in order of cap / weight, sources are
    capped as long as the level that the rest would share lies above; the first one below sets it.
    The windows hold one row per source.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = totals.select("*", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double").alias("weight"))
    everything = Window.partitionBy()
    cap = most * F.col("source_size")
    in_order = Window.orderBy(cap / F.col("weight"), F.col("source"))
    capped = F.coalesce(F.sum(cap).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(in_order.rowsBetween(0, Window.unboundedFollowing))
    levels = weighted.select("*", ((share * F.sum("source_size").over(everything) - capped) / rest).alias("own_level"))
    level = F.max(F.when(cap / F.col("weight") > F.col("own_level"), F.col("own_level"))).over(everything)
    target = F.least(cap, F.coalesce(F.col("weight") * level, cap))
    return levels.select("source", "source_size", target.cast("double").alias("target"))


def mix_sources(
    docs: DataFrame,
    size: Column,
    source: str = "source",
    order: str = "doc_id",
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document, so that every source comes near its target size.

    Returns `row` (the document's columns as a struct), `size`, `source_size`, `target` (of the
    document's source) and `copies`. A document's expected copies are target / source size. They are
    summed up along the source's documents in order of size; after one random offset per source, a
    document is taken once for each whole number that its stretch of the sum crosses. So each
    document gets its expected copies rounded up or down, and documents of every size are taken
    evenly. The same rows and seed give the same copies.

    Documents are sorted once, by source and size, into partitions of like size, so a source of any
    size spreads over many. The running count needs only one row per partition and source beyond it.

    Null sizes count as 0; a source without any words gets no copies; a null source is a source;
    rows that are alike are taken each for itself. An empty table gives an empty mix.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        F.col(source).alias("source"),
        F.col(order).alias("tie"),
    )
    keys = ("source", "size", "tie")
    ranged = write_once(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()),
        "mix-order",
    ).withColumn("part", F.shiftright("at", 33))

    spans = ranged.groupBy("source", "part").agg(
        F.min("at").alias("first"), F.count("*").alias("n"), F.sum("size").alias("part_size")
    )
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("*", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    totals = spans.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    targets = source_targets(totals, weights, share, most)
    plan = spans.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("source").alias("of"), F.col("part").alias("in_part"), "first", "before", "source_size", "target"
    )

    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(OFFSET_STEPS)) / OFFSET_STEPS
    rank = F.col("before") + F.col("at") - F.col("first")
    crossed = F.floor((rank + 1) * expected + offset) - F.floor(rank * expected + offset)
    return ranged.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in_part"))).select(
        "row", "size", "source_size", "target", F.least(crossed, F.ceil(expected)).cast("int").alias("copies")
    )


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """The mixed documents themselves: each row as often as the mix takes it."""
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy")).select("row.*")
