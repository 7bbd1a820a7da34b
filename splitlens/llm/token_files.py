"""Binary files of token ids: byte planes of fixed-size blocks, compressed, with a block index."""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from splitlens.llm.batches import small_batches, small_transfers
from splitlens.llm.frames import read_frames, write_frames
from splitlens.llm.tokens import encoder, read_tokenizer

#: First bytes of a segment. They are random, so that no other bytes of a file are taken for a start.
MARK = bytes.fromhex("f3a1d07e5b9c42e8b6196fd4038c7ae5")
END = b"\n"
HEADER = struct.Struct("<QII")
BLOCK_IDS = 1 << 16
SEGMENT_IDS = 1 << 20
PLANES = 4


def pack_segment(doc_ids: list, texts_ids: list[bytes], position: int) -> bytes:
    """One segment without its END byte.

    MARK; a header with the number of ids in the file before the segment, the sizes of the document
    table and of the block index; the document table (JSON lists of doc_id and number of ids,
    compressed); the block index (size of every compressed plane); the planes. A block of up to
    BLOCK_IDS ids is turned so that the lowest bytes of all its ids come first, then the next: the
    higher planes are nearly constant and take almost no space.
    """
    pack = zstandard.ZstdCompressor(level=1).compress
    ids = np.frombuffer(b"".join(texts_ids), np.uint8).reshape(-1, PLANES)
    planes = [
        pack(np.ascontiguousarray(ids[at : at + BLOCK_IDS, plane]).tobytes())
        for at in range(0, len(ids), BLOCK_IDS)
        for plane in range(PLANES)
    ]
    table = pack(json.dumps([doc_ids, [len(x) // PLANES for x in texts_ids]]).encode())
    index = np.array([len(x) for x in planes], "<u4").tobytes()
    return b"".join([MARK, HEADER.pack(position, len(table), len(index)), table, index, *planes])


def unpack_segment(frame: bytes) -> Iterator[tuple[int | None, int, bytes]]:
    """doc_id, position in the file and ids of every document of a segment, given what follows MARK."""
    unpack = zstandard.ZstdDecompressor().decompress
    position, table_size, index_size = HEADER.unpack_from(frame)
    at = HEADER.size + table_size
    doc_ids, sizes = json.loads(unpack(frame[HEADER.size : at]))
    index = np.frombuffer(frame, "<u4", index_size // 4, at)
    ends = at + index_size + np.cumsum(index, dtype=np.int64)
    planes = [np.frombuffer(unpack(frame[e - n : e]), np.uint8) for e, n in zip(ends.tolist(), index.tolist(), strict=True)]
    ids = b"".join(np.stack(planes[i : i + PLANES], axis=1).tobytes() for i in range(0, len(planes), PLANES))
    start = 0
    for doc_id, n in zip(doc_ids, sizes, strict=True):
        yield doc_id, position + start, ids[PLANES * start : PLANES * (start + n)]
        start += n


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 0) -> None:
    """Write the ids of all documents, each followed by `end_id`, in ascending order of `doc_id`.

    Texts are sorted into ranges of doc_id, one file for each, and encoded by the task that writes the
    file. A null or empty text is the end id alone. Rows without a doc_id come first; rows that share
    one follow each other. A segment ends with the document that fills it, so memory holds about
    SEGMENT_IDS ids or the longest document.
    """
    definition = read_tokenizer(tokenizer)
    end = end_id.to_bytes(PLANES, "little")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition)
        doc_ids, ids, held, position = [], [], 0, 0
        for batch in small_batches(batches):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                doc_ids.append(doc_id)
                ids.append(encode(text) + end)
                held += len(ids[-1]) // PLANES
                if held >= SEGMENT_IDS:
                    yield pa.RecordBatch.from_pydict({"frame": [pack_segment(doc_ids, ids, position)]})
                    doc_ids, ids, held, position = [], [], 0, position + held
        if doc_ids:
            yield pa.RecordBatch.from_pydict({"frame": [pack_segment(doc_ids, ids, position)]})

    ranged = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    with small_transfers(docs.sparkSession):
        write_frames(ranged.mapInArrow(segments, "frame binary"), path, END)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Every document of the files: `doc_id`, `file`, `position` in it, `n_tokens`, `ids_crc32`, `ids`."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, frame in zip(batch["file"].to_pylist(), batch["frame"], strict=True):
                rows = [
                    (doc_id, file, at, len(ids) // PLANES, zlib.crc32(ids), ids if with_ids else None)
                    for doc_id, at, ids in unpack_segment(frame.as_py())
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names
                )

    names = ["doc_id", "file", "position", "n_tokens", "ids_crc32", "ids"]
    types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
    frames = read_frames(spark, path, MARK).where(F.length("frame") > 0)
    return frames.mapInArrow(
        documents, "doc_id long, file string, position long, n_tokens long, ids_crc32 long, ids binary"
    )


def with_starts(tokens: DataFrame) -> DataFrame:
    """Adds `start`: the ids of all documents before, over all files in order of their doc_ids.

    Only one row per file is gathered for that. The rows are read twice; write them down before.
    """
    files = tokens.groupBy("file").agg(F.min_by("doc_id", "position").alias("first"), F.sum("n_tokens").alias("held"))
    before = Window.orderBy(F.col("first").asc_nulls_first(), "held").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    return tokens.join(files, "file").withColumn("start", F.col("before") + F.col("position")).drop("before")
