"""Packing of documents into token sequences of a fixed length: best-two-fit."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitlens.llm.batches import small_batches, small_transfers
from splitlens.llm.tokens import encoder, read_tokenizer
from splitlens.sources.scratch import write_once

#: Pieces that one task packs. With so many to choose from, nearly every sequence fills up.
GROUP_PIECES = 8192


def cut_pieces(
    docs: DataFrame, capacity: int, tokenizer: str | None = None, end_id: int = 0, with_ids: bool = True
) -> DataFrame:
    """Token ids of each document and an end id, cut into pieces of at most `capacity`.

    Only longer documents are cut: into whole pieces of `capacity`, of which the first may be shorter.
    `start` counts the document's ids before the piece, `ids_crc32` is over the ids as little-endian
    unsigned 32-bit integers, `ids` holds these bytes (null unless `with_ids`). A null or empty text
    is the end id alone; repeated rows are packed each for itself.
    """
    definition = read_tokenizer(tokenizer)
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition)
        for batch in small_batches(batches):
            rows, pieces = [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                ids = encode(text) + end
                n = len(ids) // 4
                bounds = [0, *range(n % capacity or capacity, n + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    own = ids[4 * start : 4 * stop]
                    rows.append(row)
                    pieces.append((piece, start, stop - start, zlib.crc32(own), own if with_ids else None))
            types = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            if pieces:
                columns = [pa.array(x, t) for x, t in zip(zip(*pieces, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(rows)), *columns], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length, none over `capacity`.

    A bin takes the longest item that still fits until none does. Then, if two of the unpacked items
    fit the gap that its smallest item would leave more tightly than that item, they take its place.
    """
    order = np.argsort(-lengths, kind="stable")
    waiting: dict[int, list[int]] = {}
    for i in order[::-1]:
        waiting.setdefault(int(lengths[i]), []).append(int(i))
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)

    def take(length: int) -> int:
        count[length] -= 1
        return waiting[length].pop()

    left, number = len(lengths), 0
    while left:
        gap, items = capacity, []
        while len(fitting := np.flatnonzero(count[: gap + 1])):
            items.append(take(int(fitting[-1])))
            gap -= int(lengths[items[-1]])
        if gap and len(items) > 1 and (pair := tighter_pair(count, int(lengths[items[-1]]), gap)):
            smallest = items.pop()
            items += [take(pair[0]), take(pair[1])]
            count[lengths[smallest]] += 1
            waiting[int(lengths[smallest])].append(smallest)
        at = 0
        for i in items:
            bins[i], offsets[i] = number, at
            at += int(lengths[i])
        left, number = left - len(items), number + 1
    return bins, offsets


def tighter_pair(count: np.ndarray, smallest: int, gap: int) -> tuple[int, int] | None:
    """Two waiting lengths with the largest sum over `smallest` and within `smallest` + `gap`."""
    for total in range(smallest + gap, smallest, -1):
        first = np.arange(1, total // 2 + 1)
        both = (count[first] > 0) & (count[total - first] > 0)
        if total % 2 == 0:
            both[-1] = count[total // 2] > 1
        if both.any():
            a = int(first[both.argmax()])
            return a, total - a
    return None


def pack_pieces(pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Adds `sequence_id` and `offset` to pieces with `doc_id`, `piece`, `length` of at most `capacity`.

    Pieces are dealt at random into groups of about `group_pieces`, each packed by one task; a
    group leaves about one sequence partly empty. Pieces of 0 ids are no pieces and must not occur.
    """
    groups = max(1, round(pieces.count() / group_pieces))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], kind="stable")
        bins, offsets = best_two_fit(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=(group["bucket"].to_numpy() << 32) + bins, offset=offsets).drop(columns="bucket")

    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("bucket").applyInPandas(pack, f"{fields}, sequence_id long, offset long")


def pack_documents(
    docs: DataFrame, capacity: int = 2048, tokenizer: str | None = None, with_ids: bool = True
) -> DataFrame:
    """Pieces of all documents with their places in as few sequences of `capacity` ids as possible.

    Pieces are packed by their lengths alone; the ids join the places afterwards, by a number that
    tells repeated rows apart.
    """
    pieces = cut_pieces(docs, capacity, tokenizer, with_ids=with_ids)
    with small_transfers(docs.sparkSession):
        if not with_ids:
            return pack_pieces(write_once(pieces.drop("ids"), "pieces"), capacity)
        pieces = write_once(pieces.withColumn("number", F.monotonically_increasing_id()), "pieces")
    places = pack_pieces(pieces.select("number", "doc_id", "piece", "length"), capacity)
    placed = pieces.join(places.select("number", "sequence_id", "offset"), "number")
    return placed.drop("number")
